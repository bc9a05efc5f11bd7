"""Packing tokenised documents into training sequences with little padding.

Documents are cut into full sequences, a piece of whole 64-token steps and a tail
of under 64 tokens. The pieces' lengths form a histogram of fixed size, and packing
them is a cutting-stock problem over it: a linear program chooses how often each
pattern of lengths is used, a knapsack dynamic program prices new patterns until none
helps, and the patterns are rounded down. The few pieces that rounding leaves over go
to the first sequence with room. Pieces are ranked per length, and each rank range
belongs to one pattern, so dealing pieces to sequences is a join with a small table.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import batch_of, kept_in_worker, slices, text_rows, written

SEQUENCE_TOKENS = 4096
STEP = 64
END_OF_DOCUMENT = 2
CACHED_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordEncoder(dict):
    """Maps words to their ids, as little-endian unsigned 32-bit bytes, so a text's ids are its words' bytes in a row.

    For tokenizers that never join words across spaces. Words are encoded when first seen.
    Words of Latin letters, with or without a closing mark, go straight to the BPE model in
    lower case, which is what the tokenizer's other steps would make of them. The last
    ``CACHED_WORDS`` to twice as many words are remembered.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode_word(word)
        self[word] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        # Some letters become a letter and a mark in lower case, which joins what follows.
        if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
            return self[word[:-1]] + self[word[-1]]
        lower = word.lower()
        if lower.isalpha() and max(word) < "\u0250":
            if lower != word:
                return self[lower]
            found = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.characters))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def cut_lengths(n_tokens: int) -> list[int]:
    """Full sequences, then whole steps, then the tail."""
    full, rest = divmod(n_tokens, SEQUENCE_TOKENS)
    return [SEQUENCE_TOKENS] * full + [x for x in (rest - rest % STEP, rest % STEP) if x]


def best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits (unbounded knapsack, by dynamic programming)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = int(np.searchsorted(lengths, room, side="right"))
        gains = best[room - lengths[:fitting]] + values[:fitting]
        k = int(np.argmax(gains))
        if gains[k] > best[room - 1] + 1e-12:
            best[room], choice[room] = gains[k], k
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        k = choice[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= int(lengths[k])
    return float(best[capacity]), pattern


def generate_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Rounded-down uses of each pattern in the optimal linear program: ``(uses, {length: pieces})``.

    Primal simplex over a basis of one pattern per length, with columns generated on
    demand. Every step keeps a feasible plan, so stopping at the step limit costs
    padding only, never a piece.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[x] for x in lengths.tolist()], dtype=float)
    basis = np.diag((capacity // lengths).astype(float))
    for _ in range(40 * len(lengths)):
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        value, pattern = best_pattern(lengths, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        uses, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, pattern)
        ratios = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = pattern
    uses = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-9).astype(int)
    left = dict(histogram)
    plan = []
    for k, n in enumerate(uses.tolist()):
        parts = {int(x): int(c) for x, c in zip(lengths, np.rint(basis[:, k])) if c > 0}
        n = min([n, *(left[x] // c for x, c in parts.items())])
        if n > 0:
            plan.append((n, parts))
            for x, c in parts.items():
                left[x] -= n * c
    return plan


def plan_sequences(histogram: dict[int, int]) -> list[tuple[int, dict[int, int]]]:
    """A plan that places every piece of the histogram: patterns with their number of uses."""
    steps = {x: n for x, n in histogram.items() if x % STEP == 0 and x < SEQUENCE_TOKENS}
    tails = {x: n for x, n in histogram.items() if x % STEP}
    plan = [(histogram[SEQUENCE_TOKENS], {SEQUENCE_TOKENS: 1})] if histogram.get(SEQUENCE_TOKENS) else []
    plan += generate_patterns(steps, SEQUENCE_TOKENS) + generate_patterns(tails, SEQUENCE_TOKENS)
    left = Counter(histogram)
    for n, parts in plan:
        left.subtract({x: n * c for x, c in parts.items()})
    rooms: list[int] = []
    bins: list[Counter] = []
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            k = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
            if k == len(rooms):
                rooms.append(SEQUENCE_TOKENS)
                bins.append(Counter())
            rooms[k] -= length
            bins[k][length] += 1
    return plan + [(1, dict(parts)) for parts in bins]


def rank_ranges(plan: list[tuple[int, dict[int, int]]]) -> list[tuple]:
    """Which ranks of each length go where: ``(length, first_rank, end_rank, per_sequence, first_sequence, first_offset)``."""
    ranges, used, sequence = [], Counter(), 0
    for uses, parts in plan:
        offset = 0
        for length, count in sorted(parts.items(), reverse=True):
            ranges.append((length, used[length], used[length] + uses * count, count, sequence, offset))
            used[length] += uses * count
            offset += length * count
        sequence += uses
    return ranges


def cut_documents(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """The documents' pieces with their ids, numbered per length inside each task's part."""
    fields = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [("doc_tokens", pa.int64()), ("part", pa.int64()), ("part_rank", pa.int64())]
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words {tokenizer_file}", lambda: WordEncoder(tokenizer_file))
        part, ranks = TaskContext.get().partitionId(), Counter()
        end = struct.pack("<I", END_OF_DOCUMENT)
        for batch in batches:
            for rows in slices(batch, 500):
                pieces = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    ids, start = encoder.encode(text.as_py()) + end, 0
                    for length in cut_lengths(len(ids) // 4):
                        piece = ids[4 * start : 4 * (start + length)]
                        pieces.append((doc_id, start, length, piece, len(ids) // 4, part, ranks[length]))
                        ranks[length] += 1
                        start += length
                yield batch_of(fields, list(zip(*pieces)))

    return text_rows(docs, id_col, text_col).mapInArrow(
        apply, "doc_id long, start long, length long, ids binary, doc_tokens long, part long, part_rank long"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: one row per piece.

    ``ids`` holds little-endian unsigned 32-bit token ids; a document ends with id 2, so
    NULL and empty texts are pieces of one token. Repeated rows are packed as documents
    of their own. A sequence holds at most 4096 tokens.
    """
    spark = docs.sparkSession
    pieces = written(cut_documents(docs, tokenizer_file, id_col, text_col), "pieces")
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")),
        "piece-starts",
    )
    # At most one row per possible length: 63 tails, 63 steps and the full sequence.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges = spark.createDataFrame(
        rank_ranges(plan_sequences(histogram)),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    placed = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("part_start") + F.col("part_rank"))
    inside = (placed["rank"] >= ranges["first_rank"]) & (placed["rank"] < ranges["end_rank"])
    nth = F.col("rank") - F.col("first_rank")
    return placed.join(F.broadcast(ranges), (placed["length"] == ranges["length"]) & inside).select(
        "doc_id",
        "start",
        placed["length"],
        "ids",
        "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * placed["length"]).alias("offset"),
    )
