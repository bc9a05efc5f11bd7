"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a longest stretch of words with one period: words that far apart are the same.
It is found in an enhanced suffix array of the text's words (order, ranks and common
prefixes). Every boundary in the array parts two groups of suffixes that share a prefix
of d words. If a suffix and the one d words further on lie on either side, the text has
two equal neighbours of d words there, and the repetition ends with them. Only the smaller
side's suffixes look for their partner, so a text of n words costs about n log n steps and
needs no tree. Each such pair of neighbours is rotated back as far as the words agree,
and pairs that fall into a run already found are part of it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from fareline.llm.common import map_texts, text_rows
from fareline.llm.shared_keys import group_starts

GROUP_CHARS = 4 << 20
STEP_SUFFIXES = 1 << 20
COMPARED_AT_ONCE = 1 << 20
WIDEST = 256


def numbered(documents: list[list[bytes]]) -> np.ndarray:
    """The words of all documents in a row as small numbers; no two documents share a number."""
    fresh = itertools.count()
    parts = []
    for words in documents:
        numbers = defaultdict(fresh.__next__)
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return np.concatenate(parts)


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and each one's rank. Only suffixes that are still tied are sorted again."""
    n = len(words)
    keys = words * (n + 1) + np.append(words[1:] + 1, 0)
    order = np.argsort(keys)
    starts = group_starts(keys[order])
    sizes = np.diff(np.append(starts, n))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(starts, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    depth = 2
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + depth, n)] + 1
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[tied] = suffixes
        starts = group_starts(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth *= 2
    return order, rank[:n]


def agreement(words: np.ndarray, first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of different positions on, forward (step 1) or backward (-1)."""
    edge = np.full(WIDEST + 1, -1)
    padded = np.concatenate((edge, words, edge))
    agreed = np.zeros(len(first), np.int64)
    active = np.arange(len(first))
    while len(active):
        width = min(WIDEST, max(2, COMPARED_AT_ONCE // len(active)))
        offsets = len(edge) + step * (agreed[active, None] + np.arange(width))
        same = padded[first[active, None] + offsets] == padded[second[active, None] + offsets]
        whole = same.all(axis=1)
        agreed[active] += np.where(whole, width, same.argmin(axis=1))
        active = active[whole]
    return agreed


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in order.

    Where the words before both suffixes agree too, the answer follows from the suffix that
    starts one word earlier; only the others are compared.
    """
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    previous = np.append(-1, words[:-1])
    compared = np.flatnonzero((before >= 0) & (previous != previous[before]))
    ends = np.zeros(n, np.int64)
    ends[compared] = compared + agreement(words, compared, before[compared], 1)
    shared = np.maximum(np.maximum.accumulate(ends) - np.arange(n), 0)
    return shared[order]


def boundaries(shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, at, right`` of each place where neighbours share ``least`` words or more.

    The suffixes of ranks left to at - 1 and at to right - 1 all share as many words as the two at the boundary.
    """
    at = np.flatnonzero(shared >= least)
    left, right = at - 1, at + 1
    lefts, rights, depths = left.tolist(), right.tolist(), shared[at].tolist()
    open_ones: list[int] = []
    last = -1
    for k, (rank, depth) in enumerate(zip(at.tolist(), depths)):
        if rank != last + 1:
            for j in open_ones:
                rights[j] = last + 1
            open_ones.clear()
        while open_ones and depths[open_ones[-1]] >= depth:
            j = open_ones.pop()
            rights[j], lefts[k] = rank, lefts[j]
        open_ones.append(k)
        last = rank
    for j in open_ones:
        rights[j] = last + 1
    return np.array(lefts, np.int64), at, np.array(rights, np.int64)


def ending_repeats(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``end, period`` of equal neighbours of ``least`` words or more whose repetition ends with them."""
    order, rank = sorted_suffixes(words)
    shared = common_prefixes(words, order)
    left, at, right = boundaries(shared, least)
    depth = shared[at]
    left_is_small = at - left <= right - at
    start, stop = np.where(left_is_small, left, at), np.where(left_is_small, at, right)
    low, high = np.where(left_is_small, at, left), np.where(left_is_small, right, at)
    sizes = stop - start
    ends, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    steps = np.cumsum(sizes) // STEP_SUFFIXES
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(steps)) + 1):
        total = np.cumsum(sizes[part])
        node = np.repeat(part, sizes[part])
        nth = np.arange(len(node)) - np.repeat(total - sizes[part], sizes[part])
        suffix = order[start[node] + nth]
        for way in (1, -1):
            partner = suffix + way * depth[node]
            inside = np.flatnonzero((partner >= 0) & (partner < len(words)))
            at_rank = rank[partner[inside]]
            hit = inside[(at_rank >= low[node[inside]]) & (at_rank < high[node[inside]])]
            periods.append(depth[node[hit]])
            ends.append(np.minimum(suffix[hit], partner[hit]) + 2 * periods[-1])
    return np.concatenate(ends), np.concatenate(periods)


def smallest_period(stretch: np.ndarray, period: int) -> int:
    """The smallest divisor of a stretch's period that is a period too."""
    return next(d for d in range(1, period + 1) if period % d == 0 and (stretch[d:] == stretch[:-d]).all())


def find_runs(words: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs with enough words and repeats, in order."""
    # A run this long has a multiple of its period between a quarter and half of its length.
    least = min_length // 4 + 1
    if len(words) < min_length:
        return []
    ends, periods = ending_repeats(words, least)
    by_end = np.lexsort((periods, ends))
    ends, periods = ends[by_end], periods[by_end]
    found = []
    while len(ends):
        first = group_starts(ends)
        end, period = ends[first], periods[first]
        start = end - 2 * period
        start = start - agreement(words, start - 1, start + period - 1, -1)
        long = np.flatnonzero(end - start >= min_length)
        found += zip(start[long].tolist(), end[long].tolist(), period[long].tolist())
        covered = np.repeat(start, np.diff(np.append(first, len(ends))))
        further = ends - 2 * periods < covered
        ends, periods = ends[further], periods[further]
    runs = []
    for start, end, period in found:
        if period < 2 * least:
            period = smallest_period(words[start:end], period)
        if end - start >= min_repeats * period:
            runs.append((start, end, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def size_groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``GROUP_CHARS`` characters together."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapsed(texts: list[str], min_length: int, min_repeats: int) -> list[tuple]:
    """For each text its number of words, its runs, and the words that no run repeats."""
    results = []
    for group in size_groups(texts):
        # Bytes are split at ASCII white space only.
        documents = [text.encode().split() for text in group]
        begins = np.cumsum([0, *map(len, documents)])
        runs_of = defaultdict(list)
        for start, end, period in find_runs(numbered(documents), min_length, min_repeats):
            doc = int(np.searchsorted(begins, start, side="right")) - 1
            runs_of[doc].append((start - int(begins[doc]), end - start, period))
        for doc, words in enumerate(documents):
            kept, seen = [], 0
            for start, length, period in sorted(runs_of[doc], key=lambda run: run[0] + run[2]):
                kept += words[seen : start + period]
                seen = max(seen, start + length)
            runs = [{"start": s, "length": n, "period": p} for s, n, p in runs_of[doc]]
            results.append((len(words), runs, b" ".join(kept + words[seen:]).decode()))
    return results


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """``doc_id, n_words, runs (array<start, length, period>), collapsed`` of every document.

    Words are parted by ASCII white space and numbered from 0. A run has ``min_length``
    words and ``min_repeats`` (2 or more) periods at least, and no neighbouring word continues it.
    ``collapsed`` joins by one space the words that no run holds after its first period.
    Runs are sorted by start, then period. NULL and empty texts have none. Rows are judged one by one, so repeated rows
    and repeated ids keep a result each.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its first period at least once")
    return map_texts(
        text_rows(docs, id_col, text_col),
        lambda texts: collapsed(texts, min_length, min_repeats),
        "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )
