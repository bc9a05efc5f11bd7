"""k-means clusters of integer vectors, exact, with most distances ruled out by geometry.

Each vector keeps its cluster, the exact distance to that centroid and a lower bound for all
other centroids. When centroids move, the bound must be loosened by as much as any of
them may have come closer. The usual loosening is the full drift of the fastest centroid;
here it is tightened per cluster. The vectors of a cluster lie in a sphere around its old
centroid. Take the plane through that centre and the other centroid's old and new place,
and let m be the middle of that move. A point seen from m at an angle t to the move came
closer by at most drift * cos(t), so the smallest angle under which the sphere is seen bounds all of
its vectors. Vectors whose own distance stays below the bound keep their cluster; only the
ambiguous ones are compared with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import batch_of, written

# Components stay within this bound, so squared distances of up to 128 of them fit a long.
LARGEST = 1 << 27
STATE = "vec_id long, vector array<int>, cluster int, distance long, bound double"


def whole_vectors(rows: DataFrame, dims: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector (array<int>)`` of the rows with ``dims`` finite components; components are floor(scale * x)."""
    vector = F.col("given")
    number = lambda x: F.least(F.greatest(F.floor(F.lit(scale) * x), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = rows.select(rows[id_col].cast("long").alias("vec_id"), rows[vector_col].cast("array<double>").alias("given"))
    kept = given.where((F.size("given") == dims) & F.forall(vector, finite))
    return kept.select("vec_id", F.transform(vector, number).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first in ``order``; ties go by the vector."""
    rows = vectors.orderBy(order, "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer another centroid may have come to any of its vectors."""
    moves = (new - old).astype(float)
    drift = np.sqrt((moves**2).sum(axis=1))
    most = np.zeros(len(old))
    for cluster in range(len(old)):
        others = np.flatnonzero((np.arange(len(old)) != cluster) & (drift > 0))
        if len(others):
            seen = old[cluster] - (old[others] + new[others]) / 2
            away = np.maximum(np.sqrt((seen**2).sum(axis=1)), 1e-9)
            angle = np.arccos(np.clip((seen * moves[others]).sum(axis=1) / (away * drift[others]), -1, 1))
            # Half the angle under which the sphere is seen; from inside, it is everywhere.
            half = np.where(radius[cluster] < away, np.arcsin(np.minimum(radius[cluster] / away, 1)), np.pi)
            most[cluster] = (drift[others] * np.maximum(np.cos(np.maximum(angle - half, 0)), 0)).max()
    return most


def squared(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def scanned(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number), squared distance, and distance to the next one."""
    if not len(vectors):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    distances = np.stack([squared(vectors - c) for c in centroids], axis=1)
    nearest = distances.argmin(axis=1)
    every = np.arange(len(vectors))
    own = distances[every, nearest]
    if len(centroids) == 1:
        return nearest, own, np.full(len(vectors), np.inf)
    distances[every, nearest] = np.iinfo(np.int64).max
    return nearest, own, np.sqrt(distances.min(axis=1).astype(float))


def reassigned(
    vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New cluster, squared distance and bound of each vector, and which ones were compared with all centroids."""
    distance = squared(vectors - centroids[cluster])
    # The margin covers what floating-point bounds may be off by.
    ambiguous = np.flatnonzero(np.sqrt(distance.astype(float)) * (1 + 1e-9) + 1e-5 >= bound * (1 - 1e-9))
    cluster, bound = cluster.copy(), bound.copy()
    cluster[ambiguous], distance[ambiguous], bound[ambiguous] = scanned(vectors[ambiguous], centroids)
    return cluster, distance, bound, ambiguous


def assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """The vectors with their nearest centroids; without ``loosened`` every vector is compared with all of them."""
    fields = pa.schema(
        [("vec_id", pa.int64()), ("vector", pa.list_(pa.int32())), ("cluster", pa.int32()), ("distance", pa.int64())]
        + [("bound", pa.float64())]
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            if loosened is None:
                found = scanned(vectors, centroids)
            else:
                cluster = batch.column(2).to_numpy()
                bound = batch.column(3).to_numpy() - loosened[cluster]
                found = reassigned(vectors, cluster, bound, centroids)[:3]
            yield batch_of(fields, [batch.column(0), batch.column(1), *found])

    columns = ["vec_id", "vector"] + ["cluster", "bound"] * (loosened is not None)
    return written(state.select(*columns).mapInArrow(apply, STATE), "clustered-vectors")


def moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's exact mean, rounded down, and the radius of its vectors; empty clusters stay."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(centroids.shape[1])]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    # One row per centroid.
    for row in state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *sums).collect():
        cluster, n, farthest, *totals = row
        new[cluster] = [total // n for total in totals]
        radius[cluster] = farthest**0.5 * (1 + 1e-9)
    return new, radius


def cluster_vectors(
    rows: DataFrame,
    order: Column,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Assignments (``vec_id, cluster, distance``) and centroids (``cluster, centroid``) after ``rounds`` of k-means.

    Vectors without exactly ``dims`` finite components are left out. Components count as
    floor(scale * x), held within 2^27 either way. The first centroids are the ``k`` vectors
    that come first by ``order``, an expression over ``vec_id``; with fewer vectors
    there are fewer clusters. ``distance`` is squared and exact. Among equally near
    centroids the smaller number wins. Repeated rows count each time, and a NULL id stays NULL.
    """
    vectors = written(whole_vectors(rows, dims, scale, id_col, vector_col), "whole-vectors")
    centroids = first_centroids(vectors, k, order)
    if len(centroids):
        state = assign(vectors, centroids)
        for _ in range(rounds):
            before = centroids
            centroids, radius = moved(state, before)
            state = assign(state, centroids, loosening(before, centroids, radius))
    else:
        state = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    numbered = rows.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>"
    )
    return state.select("vec_id", "cluster", "distance"), numbered
