"""Removing long passages that an earlier document already has, found with suffix arrays.

Every byte of a text that lies in a 50-byte string which also starts in a document with a
smaller id is removed. The search runs in four steps:

1. Anchors. Each 50-byte window has one anchor, its 24-byte piece with the smallest hash,
   so equal windows have equal anchors. Windows whose anchor no other document has
   cannot repeat and are dropped.
2. Segments. The neighbouring windows of one anchor are one segment of text, and equal
   segments are compared once, under the smallest document that has them.
3. Suffix arrays. Segments are dealt by anchor and read in shards of bounded size. A
   shard is sorted by Larsson-Sadakane refinement, Kasai's method gives the common
   prefixes, and windows with 50 bytes in common are equal. Where an anchor's segments
   straddle two shards, each side's windows are looked up in the other's array by binary
   search.
4. The windows found are joined back to the documents, which lose the covered bytes.

An anchor with very many different segments, such as the end of a common line, is no
task's burden: its windows are compared by an aggregation over their content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import batch_of, map_texts, text_rows, written
from fareline.llm.set_join import joined, mix
from fareline.llm.shared_keys import Entries, group_starts, pieces, shared_entries

MATCH_BYTES = 50
ANCHOR_BYTES = 24
RUN_WINDOWS = 128
CROWDED_ANCHOR = 5_000
# Sorting takes about 100 bytes of memory for each one. All segments of an anchor fit, so it lies in two shards at most.
SHARD_BYTES = CROWDED_ANCHOR * (RUN_WINDOWS + MATCH_BYTES - 1)
LOOK_UP_WINDOWS = 10_000
LATE_IDS = 1 << 62
NEVER_IN_UTF8 = 0xFF
RUN = pa.struct([("from", pa.int32()), ("until", pa.int32()), ("first_doc", pa.int64())])

_ODD = np.uint64(0x9E3779B97F4A7C15)


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window start and number of windows of each run of windows with one anchor."""
    n_windows = len(data) - MATCH_BYTES + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    width, hashes = 1, mix((data.astype(np.uint64) + np.uint64(1)) * _ODD)
    while width < ANCHOR_BYTES:
        further = min(width, ANCHOR_BYTES - width)
        hashes = hashes[:-further] * np.uint64(0xD6E8FEB86659FD93) + hashes[further:]
        hashes ^= hashes >> np.uint64(32)
        width += further
    hashes = mix(hashes)
    span, least, reach = MATCH_BYTES - ANCHOR_BYTES + 1, hashes, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: -(span - reach)], least[span - reach :])
    starts = group_starts(least)
    counts = np.diff(np.append(starts, n_windows))
    # Periodic text keeps one anchor hash for long: such runs are cut into several.
    pieces = -(-counts // RUN_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    keys, starts, counts = (np.repeat(x, pieces) for x in (least[starts], starts, counts))
    return keys, starts + nth * RUN_WINDOWS, np.minimum(counts - nth * RUN_WINDOWS, RUN_WINDOWS)


def anchor_entries(ids: np.ndarray, texts: list[bytes]) -> Entries:
    """The runs of some texts; infos hold the run's start and number of windows."""
    return joined([piece_entries(ids[piece], texts[piece]) for piece in pieces(texts)])


def piece_entries(ids: np.ndarray, texts: list[bytes]) -> Entries:
    """The same for texts that are hashed at once, in arrays of several times their size."""
    separator = bytes([NEVER_IN_UTF8]) * MATCH_BYTES
    data = np.frombuffer(separator.join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths + MATCH_BYTES) - lengths - MATCH_BYTES
    keys, starts, counts = anchored_runs(data)
    # A run may reach from the separator into a text or out of it: keep the part inside.
    doc = np.maximum(np.searchsorted(begins, starts + counts - 1, side="right") - 1, 0)
    first = np.maximum(starts, begins[doc])
    end = np.minimum(starts + counts, begins[doc] + lengths[doc] - MATCH_BYTES + 1)
    inside = end > first
    doc, first, end = doc[inside], first[inside], end[inside]
    return keys[inside], ids[doc], ((first - begins[doc]) << 8) + (end - first)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes of a byte array in order, by Larsson-Sadakane refinement.

    Suffixes are sorted by eight bytes first. Then groups that are still tied are sorted
    by the rank of what follows, which doubles the compared length each time; suffixes
    that are alone in their group are never touched again.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(keys)
    starts = group_starts(keys[order]) if n else np.empty(0, np.int64)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    sizes = np.diff(np.append(starts, n))
    rank[order] = np.repeat(starts, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    depth = 8
    while len(tied):
        suffixes = order[tied]
        follows = rank[np.minimum(suffixes + depth, n)] + 1
        keys = rank[suffixes] * (n + 1) + follows
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[tied] = suffixes
        starts = group_starts(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth *= 2
    return order


def common_prefixes(
    text: np.ndarray, order: np.ndarray, begins: np.ndarray, ends: np.ndarray, limit: int
) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in order, up to ``limit``.

    Kasai's method: the next suffix of a text shares at most one byte less than this one.
    All stretches from ``begins`` to ``ends`` are walked side by side; suffixes outside
    them get 0.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(limit + 1, np.uint8)))
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at = begins.copy()
    height = np.zeros(len(at), np.int64)
    while len(at):
        other = previous[at]
        height = np.where(other >= 0, np.maximum(height - 1, 0), 0)
        active = np.flatnonzero((other >= 0) & (height < limit))
        while len(active):
            h = height[active]
            a, b = at[active] + h, other[active] + h
            same = (padded[a] == padded[b]) & (a < n) & (b < n)
            active = active[same]
            height[active] += 1
            active = active[height[active] < limit]
        shared[at] = height
        at = at + 1
        going = at < ends
        at, ends, height = at[going], ends[going], height[going]
    return shared[order]


class Shard:
    """Segments with the smallest document of each, sorted so that equal windows are neighbours."""

    def __init__(self, keys: list[int], contents: list[bytes], docs: list[int]):
        self.keys, self.contents = np.array(keys), contents
        lengths = np.array([len(c) for c in contents])
        self.text = np.frombuffer(bytes([NEVER_IN_UTF8]).join(contents) + bytes([NEVER_IN_UTF8]), np.uint8)
        self.begins = np.cumsum(lengths + 1) - lengths - 1
        self.windows = lengths - MATCH_BYTES + 1
        self.order = suffix_array(self.text)
        # Only windows have enough bytes left before their segment ends to be equal to others.
        ends = self.begins + self.windows
        equal = common_prefixes(self.text, self.order, self.begins, ends, MATCH_BYTES) >= MATCH_BYTES
        self.group_starts = np.flatnonzero(~equal)
        sizes = np.diff(np.append(self.group_starts, len(equal)))
        owner = np.repeat(np.array(docs), lengths + 1)[self.order]
        self.first = np.empty(len(self.text), np.int64)
        self.first[self.order] = np.repeat(np.minimum.reduceat(owner, self.group_starts), sizes)

    def windows_of(self, key: int) -> np.ndarray:
        """Start positions of the windows of one anchor."""
        own = np.flatnonzero(self.keys == key)
        return np.concatenate([np.arange(self.windows[i]) + self.begins[i] for i in own])

    def look_up(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The smallest document in this shard of each window of another text; -1 if absent."""
        place = np.arange(MATCH_BYTES)
        parts = [starts[i : i + LOOK_UP_WINDOWS] for i in range(0, len(starts), LOOK_UP_WINDOWS)]
        return np.concatenate([self.search(text[part[:, None] + place]) for part in parts])

    def search(self, windows: np.ndarray) -> np.ndarray:
        """The same for windows given as rows of bytes, by binary search."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.order))
        padded = np.concatenate((self.text, np.zeros(MATCH_BYTES, np.uint8)))
        place = np.arange(MATCH_BYTES)

        def compare(at: np.ndarray) -> np.ndarray:
            differs = padded[self.order[at][:, None] + place].astype(np.int16) - windows
            return differs[np.arange(len(at)), (differs != 0).argmax(axis=1)]

        for _ in range(int(len(self.order)).bit_length()):
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            less = (compare(middle) < 0) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
        found = np.minimum(low, len(self.order) - 1)
        return np.where(compare(found) == 0, self.first[self.order[found]], -1)

    def merge(self, later: Shard) -> None:
        """Settles the windows of an anchor whose segments lie in both shards."""
        key = later.keys[0]
        if self.keys[-1] != key:
            return
        mine, theirs = self.windows_of(key), later.windows_of(key)
        from_later = later.look_up(self.text, mine)
        from_mine = self.look_up(later.text, theirs)
        self.first[mine] = np.where(from_later >= 0, np.minimum(self.first[mine], from_later), self.first[mine])
        later.first[theirs] = np.where(from_mine >= 0, np.minimum(later.first[theirs], from_mine), later.first[theirs])

    def results(self) -> list[pa.Array]:
        """Keys, contents, and for each segment the smallest document of its windows as runs."""
        segment = np.repeat(np.arange(len(self.windows)), self.windows)
        nth = np.arange(len(segment)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        first = self.first[self.begins[segment] + nth]
        starts = np.flatnonzero((nth == 0) | np.concatenate(([True], first[1:] != first[:-1])))
        until = np.append(nth[starts[1:] - 1], nth[-1]) + 1
        runs = pa.StructArray.from_arrays(
            [pa.array(nth[starts], pa.int32()), pa.array(until, pa.int32()), pa.array(first[starts])], fields=list(RUN)
        )
        offsets = np.searchsorted(segment[starts], np.arange(len(self.windows) + 1))
        return [pa.array(self.keys), pa.array(self.contents, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)]


RUNS = "array<struct<from:int,until:int,first_doc:long>>"


def first_documents(segments: DataFrame) -> DataFrame:
    """Adds to distinct segments (``key, content, doc_id``) the runs of windows with their smallest document."""
    fields = pa.schema([("key", pa.int64()), ("content", pa.binary()), ("runs", pa.list_(RUN))])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        keys: list[int] = []
        contents: list[bytes] = []
        docs: list[int] = []
        size = 0
        for batch in batches:
            for key, content, doc in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES:
                    yield Shard(keys, contents, docs)
                    keys, contents, docs, size = [], [], [], 0
                keys.append(key)
                contents.append(content)
                docs.append(doc)
                size += len(content)
        if keys:
            yield Shard(keys, contents, docs)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for shard in shards(batches):
            if before:
                before.merge(shard)
                yield batch_of(fields, before.results())
            before = shard
        if before:
            yield batch_of(fields, before.results())

    dealt = segments.select("key", "content", "doc_id").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(apply, f"key long, content binary, runs {RUNS}")


def crowded_first_documents(segments: DataFrame) -> DataFrame:
    """The same for anchors with too many different segments for one task: windows are grouped by content."""
    windows = segments.select(
        "key", "content", "doc_id", F.explode(F.sequence(F.lit(0), F.length("content") - MATCH_BYTES)).alias("at")
    ).withColumn("window", F.substring("content", F.col("at") + 1, F.lit(MATCH_BYTES)))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    runs = F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("until"), "first_doc"))
    return windows.drop("doc_id").join(first, "window").groupBy("key", "content").agg(runs.cast(RUNS).alias("runs"))


def cut_segments(texts: DataFrame, measured: DataFrame) -> DataFrame:
    """``doc_id, start, key, content`` of every run of windows whose anchor another document has too."""
    entries = written(shared_entries(texts, anchor_entries, measured), "anchors")
    by_doc = entries.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list(F.struct("key", "info")).alias("found"))
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("key", pa.int64()), ("content", pa.binary())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
                raw, entries = text.as_py(), found.values.flatten()
                info = entries[1].to_numpy()
                starts, ends = (info >> 8).tolist(), ((info >> 8) + (info & 255) + MATCH_BYTES - 1).tolist()
                contents = [raw[a:b] for a, b in zip(starts, ends)]
                yield batch_of(fields, [pa.repeat(doc_id, len(starts)), starts, entries[0], contents])

    return texts.join(by_doc, "doc_id").select("doc_id", "text", "found").mapInArrow(
        apply, "doc_id long, start long, key long, content binary"
    )


def text_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, text_key, n_bytes`` of all different rows, and the ids that different texts share."""
    keyed = texts.select("doc_id", text_key(), F.octet_length("text").alias("n_bytes"))
    keyed = written(keyed.distinct(), "text-keys")
    return keyed, written(keyed.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id"), "shared-ids")


def text_key() -> Column:
    return F.md5(F.col("text").cast("binary")).alias("text_key")


def with_own_ids(rows: DataFrame, shared_ids: DataFrame, text_key: Column) -> DataFrame:
    """The rows, those under a shared id with a number of their own: one from 2^62 on, by id and text."""
    own = F.xxhash64("doc_id", text_key).bitwiseAND(F.lit(LATE_IDS - 1)).bitwiseOR(F.lit(LATE_IDS))
    marked = rows.join(shared_ids.withColumn("is_shared", F.lit(True)), "doc_id", "left")
    return marked.withColumn("doc_id", F.when(F.col("is_shared"), own).otherwise(F.col("doc_id"))).drop("is_shared")


def repeated_passages(texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges of each document that smaller documents cover; ranges may overlap.

    A document whose whole text an earlier one has is covered as a whole; passages are
    searched in the first document of each text only. ``keyed`` holds the documents' ids and text keys.
    """
    first = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    copies = keyed.join(first.where("first_doc < last_doc"), "text_key").where("doc_id > first_doc")
    copies = written(copies.select("doc_id", "n_bytes"), "repeated-texts")
    whole = copies.where(F.col("n_bytes") >= MATCH_BYTES).select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").cast("long").alias("end")
    )
    segments = written(cut_segments(texts.join(copies, "doc_id", "left_anti"), texts), "segments")
    mark = F.xxhash64("content").alias("mark")
    distinct = written(segments.groupBy("key", "content").agg(F.min("doc_id").alias("doc_id")), "distinct-segments")
    crowded = written(distinct.groupBy("key").count().where(F.col("count") > CROWDED_ANCHOR).select("key"), "crowded")
    found = first_documents(distinct.join(crowded, "key", "left_anti")).unionAll(
        crowded_first_documents(distinct.join(crowded, "key", "left_semi"))
    )
    found = written(found.select("key", mark, "runs"), "first-documents")
    # Anchor and mark together are 128 bits of a segment's content.
    parts = segments.select("doc_id", "start", "key", mark).join(found, ["key", "mark"])
    covered = parts.select("doc_id", "start", F.explode("runs").alias("run")).where("run.first_doc < doc_id")
    end = F.col("start") + F.col("run.until") + MATCH_BYTES - 1
    return covered.select("doc_id", (F.col("start") + F.col("run.from")).alias("start"), end.alias("end")).unionAll(whole)


def without(text: str, ranges: list[dict] | None, whole_characters: bool) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of a text, for byte ranges in any order."""
    raw = text.encode()
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    edges = [0, *(x for span in spans for x in span), len(raw)]
    parts = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
    n_removed = len(raw) - sum(map(len, parts))
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return len(raw), n_removed, len(spans), b"".join(parts)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False, whole_characters: bool = False
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept (binary)`` of every document.

    NULL and empty texts have nothing to remove. Repeated rows are one document. Different texts under one
    id, or several without any, are documents of their own that come after all others.
    ``kept`` may hold part of a character where a passage ended inside it; with ``whole_characters`` such parts go too.
    ``carry`` adds the other columns as the struct ``carried``.
    """
    texts = text_rows(docs, id_col, text_col)
    keyed, shared_ids = text_keys(texts)
    texts, keyed = with_own_ids(texts, shared_ids, text_key()), with_own_ids(keyed, shared_ids, F.col("text_key"))
    covered = written(repeated_passages(texts.select("doc_id", "text"), keyed), "repeated-passages")
    by_doc = covered.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    rows = text_rows(docs, id_col, text_col, carry).withColumn("given_id", F.col("doc_id"))
    rows = with_own_ids(rows, shared_ids, text_key()).join(by_doc, "doc_id", "left")
    left = map_texts(
        rows.select("doc_id", "text", "ranges", "given_id", *(["carried"] if carry else [])),
        lambda texts, ranges: [without(*row, whole_characters) for row in zip(texts, ranges)],
        "n_bytes long, n_removed long, n_spans long, kept binary",
        inputs=2,
    )
    return left.withColumn("doc_id", F.col("given_id")).drop("given_id")
