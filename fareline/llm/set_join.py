"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document's set is its distinct five-word shingles; two documents link when their sets'
Jaccard similarity reaches 0.8. Equal sets are one set throughout.

Hopeless sets first. Of a linked set's first 0.4 n + 2 shingles in hash order, at most 0.2 n
are missing in the partner, so a set with fewer shared ones links with nothing. The same
holds for neighbours: at most a quarter of the common shingles lie between two that are
adjacent in one set only, so 0.6 n of a linked set's adjacent pairs are the partner's too.
Documents that merely share a common line or passage end here.

Index lists. The adjacent pairs of the sets that remain are index keys; linked sets meet in
a list within their first 0.4 n + 2 positions. Entries carry position and size, and pairs
that these rule out are skipped unread.

Answers from similar sets. Every set is compared with the most connected set of its lists,
and with that set's own choice. Sets that link to the same one share a component at once.
What is known of two sets x and y against a third then bounds their overlap: if x does not
link to it, y must make up for that with differences that x and y share. Only pairs of
different components that pass this bound are compared, so a large group of copies costs
about one comparison per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import batch_of, slices, text_rows, written
from fareline.llm.components import connected_components
from fareline.llm.shared_keys import Entries, pieces, shared_entries, text_groups

SHINGLE_WORDS = 5
SIZE_BITS = 31
BIT_WORDS = 8
FIRST_LISTS = 8

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
# A fixed random value for each byte; capital letters share those of small letters.
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_SYMBOLS[ord("A") : ord("Z") + 1] = _SYMBOLS[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOLS[_SPACE] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _ODD[1]
    values = (values ^ (values >> np.uint64(27))) * _ODD[2]
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    table = np.full(n, _ODD[3])
    table[:1] = 1
    return np.multiply.accumulate(table)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and 64-bit hashes of the words in a byte array; A-Z count as a-z."""
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    symbols = _SYMBOLS[data[starts[0] :]]
    widths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(symbols)) - np.repeat(starts - starts[0], widths)
    symbols *= powers(int(widths.max()))[place]
    return starts, mix(np.add.reduceat(symbols, starts - starts[0]))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of one to four words has one shingle, its whole sequence; one without words has none.
    """
    return [found for piece in pieces(texts) for found in piece_sets(texts[piece])]


def piece_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The same for texts that are hashed at once, in arrays of several times their size."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, words = word_hashes(data)
    bounds = np.searchsorted(starts, begins)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = mix(shingles * _ODD[0] + words[i : i + n])
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for word in words[a:b]:
                short = mix(short * _ODD[2] + word)
            sets.append(short)
        else:
            sets.append(shingles[:0])
    return sets


def set_id(hashes: np.ndarray) -> int:
    """A 63-bit id of a set, the same for equal sets."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little") >> 1


def joined(parts: list[Entries]) -> Entries:
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def first_shingles(_: np.ndarray, texts: list[bytes]) -> Entries:
    """The first shingles of each distinct set; infos hold how many of them a linked set must share."""
    parts = []
    for owner, members in {set_id(x): x for x in shingle_sets(texts) if len(x)}.items():
        n = min(len(members), 2 * len(members) // 5 + 2)
        parts.append((members[:n], np.full(n, owner), np.full(n, max(1, n - len(members) // 5))))
    return joined(parts)


def adjacent_pairs(ids: np.ndarray, sets: list[bytes]) -> Entries:
    """All adjacent pairs of each sorted set; infos hold position and size."""
    parts = []
    for owner, raw in zip(ids, sets):
        members = np.frombuffer(raw, np.uint64)
        n = len(members) - 1
        if n > 0:
            keys = mix(members[:-1] * _ODD[0] + members[1:])
            parts.append((keys, np.full(n, owner), (np.arange(n) << SIZE_BITS) + len(members)))
    return joined(parts)


def document_sets(texts: DataFrame, with_hashes: bool = False) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of each text, and on demand the set itself."""
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())]
    fields = pa.schema(fields + [("hashes", pa.binary())] * with_hashes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, group in text_groups(batches):
            sets = shingle_sets(group)
            columns = [ids, [len(x) for x in sets], [set_id(x) if len(x) else None for x in sets]]
            yield batch_of(fields, columns + [[x.tobytes() for x in sets]] * with_hashes)

    return texts.mapInArrow(apply, "doc_id long, n_shingles long, set_id long" + ", hashes binary" * with_hashes)


def difference_bits(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A bitmap of the shingles that only one of two sets has, as ``BIT_WORDS`` 64-bit numbers."""
    bits = np.zeros(64 * BIT_WORDS, np.uint8)
    bits[(np.setxor1d(x, y, assume_unique=True) >> np.uint64(20)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def overlaps(pairs: DataFrame, sets: DataFrame, with_bits: bool = False) -> DataFrame:
    """``a, b, n_a, n_b, common``: the exact overlap of two sets, and on demand ``bits`` of their difference."""
    names = ["a", "b", "n_a", "n_b", "common"]
    fields = pa.schema([(c, pa.int64()) for c in names] + [("bits", pa.list_(pa.int64()))] * with_bits)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for a, b, first, second in zip(*(c.to_pylist() for c in part.columns)):
                    x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
                    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    rows.append((a, b, len(x), len(y), common, *([difference_bits(x, y)] if with_bits else [])))
                yield batch_of(fields, list(zip(*rows)))

    first = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("first"))
    second = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("second"))
    both = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "first", "second")
    schema = ", ".join(f"{c} long" for c in names) + ", bits array<long>" * with_bits
    return both.mapInArrow(apply, schema)


def linked(compared: DataFrame) -> DataFrame:
    """The pairs whose similarity is 0.8 or more."""
    return compared.where("100 * common >= 80 * (n_a + n_b - common)").select("a", "b")


def candidate_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``set_id, hashes`` of the sets that share enough first shingles with others to link."""
    shared = shared_entries(texts, first_shingles).groupBy(F.col("owner").alias("set_id"))
    enough = shared.agg(F.count("*").alias("n"), F.max("info").alias("needed")).where("n >= needed").select("set_id")
    # One document of each set is enough to read the set again.
    listed = members.join(enough, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    readers = written(listed.select("doc_id"), "set-readers")
    sets = document_sets(texts.join(readers, "doc_id", "left_semi"), with_hashes=True)
    return written(sets.select("set_id", "hashes").dropDuplicates(["set_id"]), "candidate-sets", "none")


def index_lists(sets: DataFrame) -> DataFrame:
    """``key, set_id, place, size``: the lists in which linked sets meet."""
    size = F.col("info").bitwiseAND((1 << SIZE_BITS) - 1)
    entries = shared_entries(sets.select("set_id", "hashes"), adjacent_pairs).select(
        "key", F.col("owner").alias("set_id"), F.shiftright("info", SIZE_BITS).alias("place"), size.alias("size")
    )
    entries = written(entries, "adjacent-pairs")
    enough = entries.groupBy("set_id").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    enough = enough.where("5 * (n + 1) >= 3 * size").select("set_id")
    return written(entries.where("5 * place <= 2 * size + 5").join(enough, "set_id", "left_semi"), "set-lists")


def representatives(lists: DataFrame) -> DataFrame:
    """``set_id, leader``: for each set the best connected set that it shares most lists with."""
    sizes = lists.groupBy("key").agg(F.count("*").alias("n"))
    weights = lists.join(sizes, "key").groupBy("set_id").agg(F.sum("n").alias("weight"))
    weighted = lists.select("key", "set_id").join(weights, "set_id")
    tops = weighted.groupBy("key").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("leader"))
    votes = lists.join(tops, "key").where("leader != set_id").groupBy("set_id", "leader").agg(F.count("*").alias("n"))
    return votes.groupBy("set_id").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))


def followed(leaders: DataFrame) -> DataFrame:
    """The same table with each leader replaced by its own leader, where it has one."""
    above = leaders.select(F.col("set_id").alias("leader"), F.col("leader").alias("above"))
    return leaders.join(above, "leader", "left").select("set_id", F.coalesce("above", "leader").alias("leader"))


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id reachable over links, for every row.

    Texts without words (NULL included) have empty sets and link with nothing. Repeated
    rows have equal sets and so share a component.
    """
    texts = text_rows(docs, id_col, text_col)
    members = written(document_sets(texts), "sets")
    sets = candidate_sets(texts, members)
    lists = index_lists(sets)

    near = written(representatives(lists), "leaders")
    far = written(followed(followed(near)).where("leader != set_id"), "far-leaders")
    pairs = near.unionAll(far).distinct().select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    answers = written(overlaps(pairs, sets, with_bits=True), "first-overlaps")
    groups = written(connected_components(linked(answers)), "first-components")

    known = answers.join(far.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), ["a", "b"])
    # Most sets still apart link in their first lists. Only those that do not are looked up in all of them.
    for first_lists in (True, False):
        open_pairs = written(unsettled_pairs(lists, groups, known, first_lists), "open-pairs")
        tree = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = written(connected_components(tree.unionAll(linked(overlaps(open_pairs, sets)))), "set-components")

    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def unsettled_pairs(lists: DataFrame, groups: DataFrame, known: DataFrame, first_lists: bool) -> DataFrame:
    """``a, b``: pairs of different components that share a list and may still link.

    Similar sets share very many lists, but each set names the ``FIRST_LISTS`` smallest keys of
    its own, and two sets that have one of them in common meet in the smallest such list only.
    With ``first_lists`` no other lists are read, which finds nearly all links.

    ``known`` has each set's overlap with its representative r. For two sets with the same
    r, let s be the differences from r that both have. They link only if 9 s reaches
    5 (missing) + 4 (added) - size of r, summed over both. Bits that one set's differences
    have and the other's lack are differences of its own, which bounds s from above.
    """
    firsts = F.slice(F.array_sort(F.collect_set("key")), 1, FIRST_LISTS).alias("firsts")
    own = lists.groupBy("set_id").agg(F.max("size").alias("size"), firsts)
    answers = known.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "n_a", "n_b", "common", "bits")
    missing, added = F.col("n_b") - F.col("common"), F.col("n_a") - F.col("common")
    facts = (
        own.join(answers, "set_id", "left")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "set_id",
            "size",
            "firsts",
            F.coalesce("component", "set_id").alias("component"),
            # A set that represents others is its own representative, without differences.
            F.coalesce("leader", "set_id").alias("leader"),
            F.coalesce("n_b", "size").alias("n_leader"),
            F.coalesce(missing + added, F.lit(0)).alias("differences"),
            F.coalesce(5 * missing + 4 * added, F.lit(0)).alias("cost"),
            *[F.coalesce(F.get("bits", F.lit(i)), F.lit(0)).alias(f"bits_{i}") for i in range(BIT_WORDS)],
        )
    )
    placed = lists.select("key", "set_id", "place").join(facts, "set_id")
    if first_lists:
        placed = placed.where(F.array_contains("firsts", F.col("key")))
    main = placed.groupBy("key").agg(F.mode("component").alias("main"), F.count_distinct("component").alias("n"))
    placed = written(placed.join(main.where("n > 1").select("key", "main"), "key"), "mixed-lists")

    x, y = lambda c: F.col(f"x.{c}"), lambda c: F.col(f"y.{c}")
    only = lambda p, q: sum(
        (F.bit_count(p(f"bits_{i}").bitwiseAND(F.bitwise_not(q(f"bits_{i}")))) for i in range(1, BIT_WORDS)),
        F.bit_count(p("bits_0").bitwiseAND(F.bitwise_not(q("bits_0")))),
    )
    shared = F.least(x("differences") - only(x, y), y("differences") - only(y, x))
    total = x("size") + y("size")
    met_before = F.coalesce(F.array_min(F.array_intersect(x("firsts"), y("firsts"))) < x("key"), F.lit(False))
    # Sets outside the list's main component meet all others, each pair once.
    pairs = placed.where("component != main").alias("x").join(
        placed.alias("y"),
        (x("key") == y("key"))
        & (x("component") != y("component"))
        & ((y("component") == y("main")) | (x("set_id") < y("set_id")))
        & (9 * F.least(x("size"), y("size")) >= 4 * total)
        & (9 * F.abs(x("place") - y("place")) <= total)
        & ((x("leader") != y("leader")) | (9 * shared >= x("cost") + y("cost") - x("n_leader")))
        & ~met_before,
    )
    return pairs.select(x("set_id").alias("a"), y("set_id").alias("b")).distinct()
