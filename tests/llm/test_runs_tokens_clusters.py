"""Repeated-word runs, token files and vector clusters against brute-force versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import centroid_clusters, token_files, word_runs

SCHEMA = "doc_id long, text string, runs string, carried int, vec_id long"


def all_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by comparing the text with itself at every shift."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    runs = [(s, e, p) for (s, e), p in found.items() if e - s >= max(min_length, min_repeats * p)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_match_a_comparison_at_every_shift():
    chance = random.Random(1)
    for _ in range(400):
        words = [chance.randrange(chance.choice([1, 2, 5])) for _ in range(chance.randrange(1, 110))]
        start, period = chance.randrange(len(words)), chance.randrange(1, 12)
        for i in range(start + period, min(len(words), start + period * chance.randrange(2, 12))):
            words[i] = words[i - period]
        for limits in ((24, 3), (6, 2), (4, 3)):
            assert word_runs.find_runs(word_runs.numbered([words]), *limits) == all_runs(words, *limits)


def test_documents_lose_what_their_runs_repeat(spark):
    song = "row row row your boat " * 8
    rows = [
        (1, "start " + song + "end", "x", 1, 1),
        (2, "na " * 30, "x", 1, 1),
        (2, "na " * 30, "x", 1, 1),
        (3, "one two three", "x", 1, 1),
        (4, "é b\x0bé b\n" * 12, "x", 1, 1),
        (5, "", None, None, None),
        (None, None, None, None, None),
    ]
    found = word_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    results = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found)
    assert results == [
        (-1, 0, [], ""),
        (1, 42, [(1, 40, 5)], "start row row row your boat end"),
        (2, 30, [(0, 30, 1)], "na"),
        (2, 30, [(0, 30, 1)], "na"),
        (3, 3, [], "one two three"),
        (4, 24, [(0, 24, 1)], "é b"),
        (5, 0, [], ""),
    ]


def test_runs_of_very_long_texts():
    texts = ["a " * 1_000_000, " ".join(str(i % 70_000) for i in range(400_000)), "b" * 2_000_000]
    found = word_runs.collapsed(texts, 24, 3)
    lists = [[tuple(run.values()) for run in runs] for _, runs, _ in found]
    assert lists == [[(0, 1_000_000, 1)], [(0, 400_000, 70_000)], []]
    assert found[2][2] == texts[2]


def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_token_files_give_back_all_ids_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    chance = random.Random(3)
    words = "Ferry naïve 日本語 pier; 37 x-ray\n departs. İ. \t".split(" ")
    rows = [(i, " ".join(chance.choices(words, k=chance.randrange(60))), "x", 1, 1) for i in range(300)]
    # A third of all rows share one id, and some have none.
    rows += [(150, f"copy {i}", "x", 1, 1) for i in range(150)] + [(None, None, "x", 1, 1), (None, "", "x", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    path = token_files.write_tokens(docs, vocabulary(), file_bytes=1000)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    expected, start = [], 0
    for doc_id, text in sorted(((-1 if r[0] is None else r[0], r[1] or "") for r in rows), key=lambda r: r[0]):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    files = spark.read.orc(path).groupBy(F.col("_metadata.file_name")).count().collect()
    assert len(files) > 5 and max(r["count"] for r in files) < len(rows) / 3


def test_token_files_are_searched_by_their_indexes(spark):
    docs = spark.createDataFrame([(i, f"pier {i}") for i in range(50)], "doc_id long, text string")
    one = token_files.read_tokens(spark, token_files.write_tokens(docs, vocabulary())).where("doc_id = 7")
    assert "EqualTo(doc_id,7)" in one._jdf.queryExecution().toString()
    assert [(r.doc_id, r.ids[-1]) for r in one.collect()] == [(7, 2)]


def test_token_files_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_files.read_tokens(spark, token_files.write_tokens(docs, vocabulary())).collect() == []


def plain_clusters(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centroids = centroids.copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            for c in set(nearest.tolist()):
                own = vectors[nearest == c]
                centroids[c] = own.sum(axis=0) // len(own)
    return nearest, distances.min(axis=1), centroids


def test_clusters_match_plain_k_means(spark):
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(9, 5)) * 3
    vectors = (centres[chance.integers(9, size=600)] + chance.normal(size=(600, 5)) * 0.4).tolist()
    # Repeated rows, ties, and rows that cannot be compared.
    rows = [(i, v) for i, v in enumerate(vectors)] + [(3, vectors[3])] * 200
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found, centroids = centroid_clusters.cluster_vectors(table, F.col("vec_id"), k=7, rounds=5, dims=5)
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(np.int64)
    first = [row for row in sorted(range(len(rows)), key=lambda i: rows[i][0])][:7]
    nearest, distances, means = plain_clusters(whole, whole[first], 5)
    expected = sorted(zip([i for i, _ in rows], nearest.tolist(), distances.tolist()))
    assert sorted(map(tuple, found.collect())) == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means.tolist()


def test_clusters_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    none, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame([], schema), F.col("vec_id"), dims=2)
    assert none.collect() == [] and centroids.collect() == []
    huge = spark.createDataFrame([(1, [1e300, -1e300]), (None, [-1e300, 1e300])], schema)
    found, _ = centroid_clusters.cluster_vectors(huge, F.col("vec_id"), k=1, rounds=0, dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 2 * (1 << 28) ** 2)]


def test_bounds_rule_out_most_distances_and_never_a_nearer_centroid():
    chance = np.random.default_rng(8)
    centres = chance.integers(-4000, 4000, (12, 6))
    vectors = centres[chance.integers(12, size=3000)] + chance.integers(-300, 300, (3000, 6))
    centroids = centres + chance.integers(-200, 200, centres.shape)
    cluster, distance, bound = centroid_clusters.scanned(vectors, centroids)
    for _ in range(4):
        moved = centroids + chance.integers(-250, 250, centroids.shape)
        radius = np.array([max([0, *distance[cluster == c]]) ** 0.5 for c in range(12)])
        loosened = centroid_clusters.loosening(centroids, moved, radius)
        drift = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        assert (loosened <= drift.max() + 1e-9).all() and loosened.mean() < 0.95 * drift.max()
        cluster, distance, bound, ambiguous = centroid_clusters.reassigned(vectors, cluster, bound - loosened[cluster], moved)
        nearest, exact, _ = centroid_clusters.scanned(vectors, moved)
        assert (cluster == nearest).all() and (distance == exact).all()
        assert len(ambiguous) < len(vectors) / 2
        centroids = moved
