"""Which 64-bit keys occur under more than one owner, over billions of entries.

Entries travel as sorted numpy blocks, one per task batch and key range, so a shuffle
moves a few large rows instead of one row per entry. A key that a batch already has
under several owners is known to be shared there: its entries go ahead to any task, and
only the first owner's are compared with other batches. A key that a third of all
documents hold therefore sends one entry per batch to its range, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import batch_of, shuffle_width

BATCH_CHARS = 4 << 20
PIECE_CHARS = 512 << 10
RANGE_BYTES = 16 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
KNOWN = np.uint64(1)
BLOCKS = "key_range long, keys binary, owners binary, infos binary"
ENTRIES = "key long, owner long, info long"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def text_groups(batches: Iterator[pa.RecordBatch], chars: int = BATCH_CHARS) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and UTF-8 texts of consecutive rows, about ``chars`` bytes together."""
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        binary = batch.column(1).cast(pa.binary())
        for doc_id, text in zip(batch.column(0), binary):
            ids.append(doc_id.as_py() if doc_id.is_valid else -1)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= chars:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def pieces(texts: list[bytes], chars: int = PIECE_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts of about ``chars`` bytes, for work that needs many bytes of memory for each one."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def shared_entries(
    rows: DataFrame, entries_of: Callable[[np.ndarray, list[bytes]], Entries], measured: DataFrame | None = None
) -> DataFrame:
    """``key, owner, info`` of every entry whose key has two or more owners.

    ``rows`` holds ids and texts (or other bytes); ``entries_of`` turns some of them into arrays of keys
    (uint64), owners (int64) and infos (int64, not negative). Repeated entries come once
    per batch. Keys are returned under another number each, so that keys which crowd in a few places
    still fill all ranges evenly.

    A task holds one range at a time, so their number grows with the bytes in the second
    column of ``measured``, by default ``rows``.
    """
    measured = rows if measured is None else measured
    n_bytes = measured.agg(F.sum(F.octet_length(measured.columns[1]).cast("long"))).first()[0] or 0
    ranges = max(4 * shuffle_width(rows.sparkSession), n_bytes // RANGE_BYTES)
    block_fields = pa.schema([("key_range", pa.int64())] + [(c, pa.binary()) for c in ("keys", "owners", "infos")])
    entry_fields = pa.schema([("key", pa.int64()), ("owner", pa.int64()), ("info", pa.int64())])

    def blocks(ranged: np.ndarray, keys: np.ndarray, owners: np.ndarray, infos: np.ndarray) -> list[tuple]:
        if not len(keys):
            return []
        starts = group_starts(ranged)
        ends = np.append(starts[1:], len(ranged))
        # Byte planes: the high bytes of ids are nearly constant and compress away.
        planes = lambda a: np.ascontiguousarray(a.view(np.uint8).reshape(-1, 8).T).tobytes()
        return [(int(ranged[s]), keys[s:e].tobytes(), planes(owners[s:e]), planes(infos[s:e])) for s, e in zip(starts, ends)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, texts) in enumerate(text_groups(batches)):
            keys, owners, infos = entries_of(ids, texts)
            if not len(keys):
                continue
            keys = keys * SPREAD
            order = np.argsort(keys)
            keys, owners, infos = keys[order], owners[order], infos[order]
            starts = group_starts(keys)
            sizes = np.diff(np.append(starts, len(keys)))
            first = np.repeat(np.minimum.reduceat(owners, starts), sizes)
            known = np.repeat(np.maximum.reduceat(owners, starts), sizes) != first
            ahead = known & (owners != first)
            infos = infos.astype(np.uint64) * np.uint64(2) + known.astype(np.uint64)
            compare = ~ahead
            ranged = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            out = blocks(ranged[compare], keys[compare], owners[compare], infos[compare])
            spread = np.full(int(ahead.sum()), ranges + (int(keys[0] >> np.uint64(20)) + n) % ranges)
            out += blocks(spread, keys[ahead], owners[ahead], infos[ahead])
            yield batch_of(block_fields, list(zip(*out)))

    def merge(table: pa.Table) -> pa.Table:
        planes = lambda b: np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
        keys = np.concatenate([np.frombuffer(b.as_py(), np.uint64) for b in table["keys"]])
        owners = np.concatenate([planes(b.as_py()) for b in table["owners"]])
        infos = np.concatenate([planes(b.as_py()) for b in table["infos"]]).view(np.uint64)
        order = np.argsort(keys)
        keys, owners, infos = keys[order], owners[order], infos[order]
        starts = group_starts(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
        shared |= np.maximum.reduceat(infos & KNOWN, starts) == KNOWN
        kept = np.repeat(shared, sizes)
        values = (keys[kept].view(np.int64), owners[kept], (infos[kept] >> KNOWN).astype(np.int64))
        return pa.table([pa.array(v) for v in values], schema=entry_fields)

    return rows.mapInArrow(split, BLOCKS).groupBy("key_range").applyInArrow(merge, ENTRIES)
