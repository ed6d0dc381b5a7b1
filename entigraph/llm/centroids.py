"""Clusters around centroids, with most distances ruled out by Ptolemy's inequality.

For a vector, a centroid and two pivots, the products of opposite distances differ by no more than the
product of the last two: so distances to the pivots give a lower bound on the distance between
vector and centroid.  The vectors' distances to the pivots are measured once and kept.  In each
round a vector is compared only with centroids whose bound is not above the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .vectors import matrix

#: Pivots, taken from the first centroids; each makes a pair with this many that follow it.
PIVOTS, PARTNERS = 8, 2


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class Pivots(NamedTuple):
    """Fixed vectors, pairs of them (left, right) and the distance of each pair."""

    vectors: np.ndarray
    left: np.ndarray
    right: np.ndarray
    apart: np.ndarray

    @classmethod
    def choose(cls, vectors: np.ndarray) -> Pivots:
        vectors = np.unique(vectors[:PIVOTS], axis=0)
        left, right = np.triu_indices(len(vectors), 1)
        near = (right - left <= PARTNERS) | (right - left >= len(vectors) - PARTNERS)
        left, right = left[near], right[near]
        return cls(vectors, left, right, np.sqrt(_squared(vectors[left], vectors[right])))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([_squared(vectors, p) for p in self.vectors], axis=1))

    def bounds(self, far: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """What the distances of vectors (``far``) and centroids (``reach``) to the pivots leave as their least distance."""
        least = np.zeros((len(far), len(reach)))
        for p, s, apart in zip(self.left, self.right, self.apart, strict=True):
            a, b = np.outer(far[:, p], reach[:, s]), np.outer(far[:, s], reach[:, p])
            np.maximum(least, (np.abs(a - b) - 1e-12 * (a + b)) / apart, out=least)  # errs on the low side
        return least


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of several, and its squared distance."""
    bounds = pivots.bounds(far, pivots.distances(centroids)) * (1 - 1e-12)
    own = bounds.argmin(axis=1)
    first, best = own.copy(), _squared(vectors, centroids[own])
    for c, centroid in enumerate(centroids):
        at = np.flatnonzero((bounds[:, c] <= np.sqrt(best)) & (first != c))
        distance = _squared(vectors[at], centroid)
        closer = (distance < best[at]) | ((distance == best[at]) & (c < own[at]))
        own[at[closer]], best[at[closer]] = c, distance[closer]
    return own, best


def find_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    Vectors hold whole numbers; null ones and those without ``width`` components take no part.  The
    first centroids are the ``k`` vectors whose IDs have the least digests under ``seed`` (all, if
    there are fewer).  Each of ``rounds`` moves every centroid to the mean of its vectors, rounded down; one
    without vectors stays.  Distances are squared; at equal distance the smaller number wins.  Rows
    with the same ID are vectors of their own.  Distances are exact while they fit into 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v")).where(F.col("v").isNotNull() & (F.size("v") == width))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.orderBy(digest, "v").limit(k).collect()
    kind = rows.schema["id"].dataType.simpleString()
    if not chosen:
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["v"] for r in chosen], np.int64)
    pivots = Pivots.choose(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivots.distances(matrix(batch.column(1)))
            sizes = np.arange(len(far) + 1, dtype=np.int32) * far.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(sizes, far.ravel())], names=["id", "v", "far"])

    measured = stored(rows.mapInArrow(measure, f"id {kind}, v array<long>, far array<double>"), "pivot-distances")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of a task's vectors, their number and the sums of their components by cluster."""
        number, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            v = matrix(batch.column(0))
            own = nearest(v, matrix(batch.column(1)), centroids, pivots)[0]
            number += np.bincount(own, minlength=len(centroids))
            np.add.at(sums, own, v)
        cluster, axis = np.indices(sums.shape)
        yield pa.record_batch([cluster.ravel(), axis.ravel(), np.repeat(number, width), sums.ravel()], names=["cluster", "axis", "n", "sum"])

    for _ in range(rounds):
        parts = measured.select("v", "far").mapInArrow(add_up, "cluster long, axis long, n long, sum long")
        means = parts.groupBy("cluster", "axis").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).where("n > 0").collect()
        centroids = centroids.copy()
        for r in means:
            centroids[r["cluster"], r["axis"]] = r["sum"] // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = nearest(matrix(batch.column(1)), matrix(batch.column(2)), centroids, pivots)
            yield pa.record_batch([batch.column(0), own.astype(np.int32), distance], names=["id", "cluster", "distance"])

    found = stored(measured.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, n in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(about, "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
