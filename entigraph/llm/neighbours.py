"""Approximate nearest neighbours by an adaptive scan over the dimensions of rotated vectors.

Vectors are dealt to lists around centres, and a query visits its nearest lists.  Within a list
the distance is added up over blocks of rotated dimensions.  After each block a hypothesis test
asks whether the part seen so far already shows a candidate to be too far; most are given up
early.  The scores of those that remain are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import stored

#: Rotated dimensions a block, significance of the test (larger gives up fewer), vectors and queries scanned together.
BLOCK, DOUBT, MEMBERS, QUERIES = 16, 2.1, 8192, 32_768


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


@dataclass
class Lists:
    """Centres of the lists, how many of them a query visits, and the rotation of the dimensions."""

    centres: np.ndarray
    visits: int
    rotation: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-(_unit(vectors) @ self.centres.T), axis=1, kind="stable")[:, :count]


def fit(sample: np.ndarray, total: int, k: int = 5, recall: float = 0.97, per_list: int = 1000, most_lists: int = 4096, seed: int = 0) -> Lists:
    """Find centres in a sample, and how many lists must be visited to find ``recall`` of its true neighbours."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    points = _unit(sample)
    centres = points[rng.choice(len(points), max(1, min(most_lists, total // per_list, len(points) // 4)), replace=False)]
    for _ in range(8):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        long = np.sqrt((sums * sums).sum(axis=1)) > 1e-12
        centres[long] = _unit(sums[long])
    lists = Lists(centres, len(centres), rotation)
    own = lists.nearest(points, 1)[:, 0]
    asked = rng.choice(len(points), min(500, len(points)), replace=False)
    near = points[asked] @ points.T
    near[np.arange(len(asked)), asked] = -np.inf
    true = own[np.argsort(-near, axis=1)[:, :k]]
    order = lists.nearest(points[asked], len(centres))
    place = np.argsort(order, axis=1)[np.arange(len(asked))[:, None], true]
    lists.visits = int(min(len(centres), np.quantile(place, recall, method="higher") + 1))
    return lists


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of different IDs; ties go to the smaller ID."""
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def scan(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, turned: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """IDs and exact cosines of the ``k`` nearest of ``vectors`` to ``query``, other than ``own``.

    ``rotated`` and ``turned`` are the vectors and the query as rotated unit vectors.
    """

    def exact(at: np.ndarray) -> np.ndarray:
        v = vectors[at]
        return (v * query).sum(axis=1) / (np.sqrt((v * v).sum(axis=1)) * np.sqrt((query * query).sum()))

    alive = np.flatnonzero(ids != own)
    first = alive[:: max(1, len(alive) // 256)]
    scores = exact(first)
    top = _best(ids[first], scores, k)
    if len(top) == k:
        reach = max(0.0, 2 - 2 * scores[top[-1]]) + 1e-9
        width, gone = rotated.shape[1], np.zeros(len(alive))
        for start in range(0, width, BLOCK):
            end = min(width, start + BLOCK)
            gone = gone + ((rotated[alive, start:end] - turned[start:end]) ** 2).sum(axis=1)
            bound = reach if end == width else reach * end / width * (1 + DOUBT / np.sqrt(end)) ** 2
            alive, gone = alive[gone <= bound], gone[gone <= bound]
    scores = exact(alive)
    top = _best(ids[alive], scores, k)
    return ids[alive][top], scores[top]


def find_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors by cosine for each row with ``is_query``.

    Vectors that are null, zero, or hold null or non-finite values take no part, nor do those
    that are not as long as most.  Equal scores are ranked by ID.  Rows with the same ID count
    once, with the nearer vector, and are never neighbours of each other.  A query with fewer than
    ``k`` others gets them all.  The lists are fitted on about ``sample`` vectors; all are searched.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(fine & F.col("id").isNotNull())
    usual = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    out = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], out)
    rows, total = rows.where(F.size("v") == usual["width"]), usual["count"]
    place = F.shiftrightunsigned(F.xxhash64("id", "v"), 1) / float(2**63)
    lists = fit(np.array(rows.where(place < min(1.0, sample / total)).orderBy("id", "v").toPandas()["v"].tolist()).reshape(-1, usual["width"]), total, k) if total > 1 else None
    if lists is None:
        return spark.createDataFrame([], out)

    def deal(visits: int):
        """Send each vector to its list, and each query to its nearest ``visits`` lists too."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                near = lists.nearest(data, visits)
                asks = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
                at = np.concatenate([np.arange(len(data)), np.repeat(asks, visits)])
                where = np.concatenate([near[:, 0], near[asks].ravel()])
                role = np.arange(len(at)) >= len(data)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(role), pa.array(where.astype(np.int32))], names=["id", "v", "asks", "list"])

        return run

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        data = np.asarray(table["v"].combine_chunks().flatten()).reshape(len(ids), -1)
        rotated = _unit(data) @ lists.rotation
        members = np.flatnonzero(~asks)
        found = [(q, *scan(data[q], ids[q], ids[members], data[members], rotated[members], rotated[q], k)) for q in np.flatnonzero(asks)] if len(members) else []
        return pa.table(
            {
                "query_id": pa.array(np.repeat([ids[q] for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *[i for _, i, _ in found]])),
                "score": pa.array(np.concatenate([np.zeros(0), *[s for _, _, s in found]])),
            }
        )

    def visit(dealt: DataFrame) -> DataFrame:
        """The best of each list for each query that visits it; large lists and many queries are split."""
        parts = dealt.groupBy("list").agg(
            F.ceil(F.count_if(~F.col("asks")) / MEMBERS).cast("int").alias("parts"), F.ceil(F.count_if("asks") / QUERIES).cast("int").alias("turns")
        )
        spread = dealt.join(parts.where("parts > 0 and turns > 0"), "list")
        own_part = F.pmod(F.xxhash64("id", "v"), F.when(F.col("asks"), F.col("turns")).otherwise(F.col("parts"))).cast("int")
        spread = spread.withColumn("own", own_part).withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("parts")).otherwise(F.col("turns")) - 1)))
        spread = spread.select("id", "v", "asks", "list", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("part"), F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("turn"))
        return spread.groupBy("list", "part", "turn").applyInArrow(search, "query_id long, vec_id long, score double")

    dealt = stored(rows.mapInArrow(deal(lists.visits), "id long, v array<double>, asks boolean, list int"), "lists")
    near = visit(dealt)
    if lists.visits < len(lists.centres):
        # Queries whose lists hold fewer than k others visit all lists.
        near = stored(near, "near")
        enough = near.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
        short = stored(rows.where("asks").join(enough, F.col("id") == F.col("query_id"), "left_anti"), "short")
        if not short.isEmpty():
            wide = short.mapInArrow(deal(len(lists.centres)), "id long, v array<double>, asks boolean, list int").where("asks")
            near = near.union(visit(dealt.where("not asks").union(wide)))
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
