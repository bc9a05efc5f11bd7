"""Every column of the corpus jobs against plain calculations over the small tables."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from fractions import Fraction

import numpy as np
import pytest

from fareline.llm import jobs
from tests.llm.test_runs_tokens_clusters import all_runs, plain_clusters


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    rows = jobs.read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_unrepeated_bytes(spark, sf0001, texts):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        raw = text.encode()
        windows = [raw[i : i + 50] for i in range(len(raw) - 49)]
        hit = np.zeros(len(raw) + 50, bool)
        for i, window in enumerate(windows):
            if window in seen:
                hit[i : i + 50] = True
        seen.update(windows)
        covered = hit[: len(raw)]
        spans = int((covered & ~np.append(False, covered[:-1])).sum())
        expected.append((doc_id, len(raw), int(covered.sum()), spans, sha(np.frombuffer(raw, np.uint8)[~covered].tobytes())))
    assert sorted(map(tuple, jobs.unrepeated_bytes(spark, sf0001).collect())) == expected


def test_pattern_secrets(spark, sf0001, texts):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for doc_id, text in texts.items():
        found = [("assign", m) for m in re.finditer(assign, text) if len(m[1]) >= 8]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = ("assign", "access", "hex")
        spans = sorted(found, key=lambda f: (f[1].start(), order.index(f[0])))
        counts = [sum(kind == k for kind, _ in found) for k in order]
        expected[doc_id] = (*counts, sha(",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)))
    rows = jobs.secret_spans(spark, sf0001).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == expected


def test_repeated_word_runs(spark):
    song = "one two three four five six " * 5
    texts = {1: song + "and out", 2: "la " * 40 + song, 3: "no runs here", 4: "a b " * 12 + "x " + "c d " * 12, 5: ""}
    expected = []
    for doc_id, text in texts.items():
        words = text.split()
        runs = [(s, e - s, p) for s, e, p in all_runs(words, 24, 3)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((doc_id, len(runs), *figures, sha(listed), sha(kept)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(map(tuple, jobs.repeated_word_runs(docs).collect())) == expected


def test_vector_clusters(spark, sf0001):
    rows = jobs.read_table(spark, sf0001, "embeddings").select("vec_id", "embedding").collect()
    rows = sorted((r for r in rows if r.embedding and len(r.embedding) == 64), key=lambda r: sha(f"1:{r.vec_id}"))
    vectors = np.floor(64 * np.array([r.embedding for r in rows])).astype(np.int64)
    nearest, distances, centroids = plain_clusters(vectors, vectors[:16], 3)
    digests = [sha(",".join(map(str, c))) for c in centroids.tolist()]
    expected = [
        (r.vec_id, int(c), int(d), int(distances[nearest == c].sum()), int(distances.sum()), digests[c])
        for r, c, d in zip(rows, nearest, distances)
    ]
    assert sorted(map(tuple, jobs.vector_clusters(spark, sf0001).collect())) == sorted(expected)
