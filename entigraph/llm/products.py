"""The largest inner products of a vector with all others, exactly, by buckets of vectors of like length.

A product is the two lengths times the cosine, so a bucket's longest vector says which cosine any of
its vectors needs to get among a query's best; if it is above 1, the query skips the bucket.
Each query first visits the bucket of the longest vectors, whose products set its threshold.  In the
other buckets a needed cosine that is high rules out vectors by single coordinates, a low one by
their length alone.  Whatever remains is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import stored
from .vectors import matrix

#: Vectors a bucket; queries that visit it together.
MEMBERS, TOGETHER = 16_384, 50_000
#: From this cosine on, coordinates rule out vectors; how many of a query's largest coordinates are looked at.
STEEP, FOCUS = 0.6, 4
#: Allowance for rounding.
_SLACK = 1e-9


class Bucket:
    """Vectors of like length, longest first, with the order of their directions along every coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.directions = self.vectors / np.maximum(self.length, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _along(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self.sorted:
            order = np.argsort(self.directions[:, axis])
            self.sorted[axis] = order, self.directions[order, axis]
        return self.sorted[axis]

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Places of all vectors whose product with ``query`` may reach ``least``."""
        if least <= 0 or not length:
            return slice(None)
        cosine = least / (length * max(self.length[0], 1e-300)) - _SLACK
        if cosine > 1:
            return slice(0)
        if cosine < STEEP:
            return slice(np.searchsorted(-self.length, -least / length * (1 - _SLACK), side="right"))
        # Two directions that are close are at similar angles to each axis.
        axes = np.argsort(-np.abs(query))[:FOCUS]
        angle, apart = np.arccos(np.clip(query[axes] / length, -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(np.pi, angle + apart)) - _SLACK, np.cos(np.maximum(0, angle - apart)) + _SLACK
        ranges = [np.searchsorted(self._along(a)[1], (x, y)) for a, x, y in zip(axes, low, high, strict=True)]
        tightest = int(np.argmin([b - a for a, b in ranges]))
        found = self._along(axes[tightest])[0][slice(*ranges[tightest])]
        return found[((self.directions[found[:, None], axes] >= low) & (self.directions[found[:, None], axes] <= high)).all(axis=1)]

    def best(self, own: int, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs and products of the ``k`` best vectors other than ``own`` that reach ``least``; ties go to smaller IDs."""
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        if len(self.ids) and length * self.length[0] < 2**53:
            query = query.astype(float)  # still exact, and faster
        at = self.candidates(query, length, least)
        ids, scores = self.ids[at], (self.vectors[at].astype(query.dtype, copy=False) @ query).astype(np.int64)
        fine = (ids != own) & (scores >= least)
        ids, scores = ids[fine], scores[fine]
        if len(ids) > 4 * k:
            near = scores >= np.partition(scores, -4 * k)[-4 * k]
            if len(np.unique(ids[near])) >= k:
                ids, scores = ids[near], scores[near]
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[order], scores[order]


def _search(vectors: DataFrame, queries: DataFrame, turns: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best of each query's buckets.  ``queries``: (id, v, bucket, least)."""

    def visit(members: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(asking):
            bucket = Bucket(members["id"].to_numpy(), matrix(members["v"]))
            asked = zip(asking["id"].to_pylist(), matrix(asking["v"]), asking["least"].to_pylist(), strict=True)
            found = [(i, *bucket.best(i, q, least, k)) for i, q, least in asked]
        columns = [np.repeat([i for i, _, _ in found], [len(x) for _, x, _ in found]), *(np.concatenate([[], *[f[c] for f in found]]) for c in (1, 2))]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    turn = F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int")
    members = vectors.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asking = queries.select(*[F.col(c).alias(c) for c in queries.columns], turn.alias("turn"))
    found = members.groupBy("bucket", "turn").cogroup(asking.groupBy("bucket", "turn"))
    return found.applyInArrow(visit, "query_id long, vec_id long, score long")


def find_largest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products with other vectors for each row with ``is_query``.

    Vectors hold whole numbers; null ones take no part, and shorter ones count as filled up with zeros.
    Equal products are ranked by ID.  Rows with the same ID count once, with the larger product, and
    are never found for each other.  A query with fewer than ``k`` others gets them all.  Products
    are exact as long as they fit into 64 bits.  A vector is sent once for every 50,000 queries.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and v is not null")
    width, total, asking = rows.agg(F.max(F.size("v")), F.count("*"), F.count_if("asks")).first()
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("v")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = rows.select("id", filled.alias("v"), "asks", length.alias("length"))
    rows = rows.repartitionByRange(max(1, -(-total // MEMBERS)), F.desc("length"), "id")
    dealt = stored(rows.withColumn("bucket", F.spark_partition_id()), "buckets")
    # One number for every bucket.
    longest = {b: n for b, n in dealt.groupBy("bucket").agg(F.max("length")).collect()}
    first = min(longest, default=0)

    turns = max(1, -(-asking // TOGETHER))
    queries = dealt.where("asks").select("id", "v", "length")
    members = dealt.select("id", "v", "bucket")
    start = _search(members.where(F.col("bucket") == first), queries.withColumn("bucket", F.lit(first)).withColumn("least", F.lit(float("-inf"))), turns, k)
    start = stored(start, "first-products")
    reached = start.dropDuplicates(["query_id", "vec_id"]).groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    least = F.when(F.col("n") >= k, F.col("score").cast("double")).otherwise(float("-inf"))
    queries = queries.join(reached.select(F.col("query_id").alias("id"), least.alias("least")), "id", "left").na.fill({"least": float("-inf")})
    rest = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(n).alias("longest")) for b, n in longest.items() if b != first])
    if len(longest) > 1:
        worth = F.filter(rest, lambda b: b["longest"] * F.col("length") * (1 + _SLACK) >= F.col("least"))
        visits = queries.select("id", "v", "least", F.explode(worth["bucket"]).alias("bucket"))
        start = start.union(_search(members.where(F.col("bucket") != first), visits, turns, k))
    found = start.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
