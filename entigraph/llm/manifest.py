"""A Merkle manifest of a table: one root digest vouches for every row, and a short proof ties each row to it.

The rows of a group, in the order of their IDs, are the leaves of a tree that joins up to 16 nodes at
a time; the groups' own roots are joined the same way.  Every joined node is stored as a record
from its digest to the digests of its children.  Proofs are read from these records: requests go
down from the root, one digit of the leaf's rank a step, and pick up the children that they don't
follow.  Requests with the same leading digits go down together, so upper nodes are opened once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import stored

#: Nodes joined into one.
FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is joined with the siblings of its proof, level by level."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all sibling digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


class Manifest(NamedTuple):
    """``leaves``: (the rows' carried columns, leaf, tree, rank); ``trees``: (tree, digest, height, place) of every
    group; ``levels`` and ``top``: records (digest, children), lowest first, of the groups and above them."""

    leaves: DataFrame
    trees: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def _ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree``, from 0, and its ``size``; no task holds a whole tree.

    All rows are sorted together, and a table of counts by tree and task says where each task begins.
    """
    order = [F.col("tree"), *order]
    in_order = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), name)
    in_order = in_order.withColumn("task", F.shiftrightunsigned("at", 33))
    parts = in_order.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (F.col("first") - before).alias("start"), F.sum("n").over(tree).alias("size"))
    return in_order.join(parts, ["tree", "task"]).withColumn("rank", F.col("at") - F.col("start")).drop("at", "task", "start")


def _join_up(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Join runs of (tree, rank, size, digest) until every tree has one node left: its levels, and (tree, digest, height)."""
    levels, roots = [], nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank"), F.ceil(F.col("size") / FANOUT).alias("size"))
        joined = runs.agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        nodes = stored(joined.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), name)
        levels.append(nodes.select("digest", "children"))
        roots = roots.union(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels))))
        most = -(-most // FANOUT)
    return levels, roots


def build(docs: DataFrame, columns: list[str], group_col: str = "source", id_col: str = "doc_id", carry: dict[str, Column] | None = None) -> Manifest:
    """The manifest of the rows of ``docs``, whose leaves cover ``columns``; ``carry`` names further columns to keep.

    Rows without a group form one of their own, which comes first.  Rows without an ID come first in
    their group; rows with the same ID follow the order of their digests, so the root never depends
    on how the table is stored.  Every repeated row is a leaf.  An empty table has no root.
    """
    group = F.col(group_col).cast("string")
    # A null group and the empty one differ; the mark also sorts nulls first.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("-"))
    kept = [c.alias(name) for name, c in (carry or {}).items()]
    rows = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"), *kept)
    leaves = _ranked(stored(rows, "leaves"), [F.col("id"), F.col("digest")], "ranked-leaves")
    levels, trees = _join_up(leaves.select("tree", "rank", "size", "digest"), "level")
    named = trees.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest", "height")
    places = _ranked(named, [F.col("own")], "ranked-trees")
    top, roots = _join_up(places.select("tree", "rank", "size", "digest"), "top-level")
    root = roots.first()
    trees = places.select(F.col("own").alias("tree"), "digest", "height", F.col("rank").alias("place"))
    return Manifest(leaves.drop("size"), trees, levels, top, root["digest"] if root else None)


def _siblings(children: Column, digit: Column) -> Column:
    """A step of a proof: the digests before and after the child that is followed."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def _descend(starts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Lead (tree, subroot, digest, height, path) down to the records right above the leaves: (tree, subroot, rank, children, path)."""
    starts = starts.withColumn("rank", F.lit(0).cast("long"))
    columns = ["tree", "subroot", "rank", "digest", "path"]
    # A tree of one leaf has no record to open.
    last = starts.where("height = 0").select("tree", "subroot", "rank", F.lit(None).cast("array<string>").alias("children"), "path")
    going = None
    for height in range(len(levels), 0, -1):
        here = starts.where(F.col("height") == height).select(columns)
        going = here if going is None else going.union(here)
        opened = going.join(levels[height - 1].dropDuplicates(["digest"]), "digest")
        if height == 1:
            return last.union(opened.select(last.columns))
        steps = opened.select("tree", "subroot", "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
        path = F.array_append("path", _siblings(F.col("children"), F.col("digit")))
        going = steps.select("tree", "subroot", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), "digest", path.alias("path"))
    return last


def _complete(path: Column, children: Column, digit: Column) -> Column:
    """The proof of a child of the record where a path ends, from the leaf up."""
    return F.reverse(F.when(children.isNull(), path).otherwise(F.array_append(path, _siblings(children, digit))))


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf with the ``subroot`` of its group and its ``proof``: a (before, after) pair of sibling digests a level."""
    spark = manifest.leaves.sparkSession
    digit, record = F.expr(f"cast(rank % {FANOUT} as int)"), F.expr(f"rank div {FANOUT}")
    steps = "array<struct<before:string,after:string>>"
    root = spark.createDataFrame([(manifest.root,)], "digest string").where("digest is not null")
    root = root.select(F.lit("").alias("tree"), F.col("digest").alias("subroot"), "digest", F.lit(len(manifest.top)).alias("height"), F.array().cast(steps).alias("path"))
    opened = _descend(root, manifest.top).select(F.col("rank").alias("record"), "children", "path")
    trees = manifest.trees.withColumnRenamed("place", "rank").withColumn("record", record).join(opened, "record")
    above = F.reverse(_complete(F.col("path"), F.col("children"), digit))
    starts = trees.select("tree", F.col("digest").alias("subroot"), "digest", "height", above.alias("path"))
    opened = _descend(starts, manifest.levels).withColumnRenamed("rank", "record")
    proven = manifest.leaves.withColumn("record", record).join(opened, ["tree", "record"])
    proven = proven.withColumn("proof", _complete(F.col("path"), F.col("children"), digit))
    return proven.drop("tree", "record", "rank", "children", "path").withColumnRenamed("digest", "leaf")
