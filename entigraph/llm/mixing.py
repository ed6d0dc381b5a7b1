"""Mix sources to target weights by budgets that flow down a tree of domain, language and source.

A node's budget is dealt to its children by weight.  A child that cannot use its share, even
when every document is taken ``max_epochs`` times, passes the rest to its siblings; only what
a whole subtree cannot use goes to the siblings of its parent.  Every source then takes whole
epochs and, of one more epoch in seeded order, the documents up to its token budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import stored

#: The seeded order of a source is cut into this many slices, so that no task sorts a whole source.
SLICES = 4096


def count_words(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Deal each parent's ``total`` to its nodes by ``weight``, none above its ``capacity``.

    The nodes that fill first are those with the least capacity for their weight.  Walking in
    that order, a node is full if dealing at its own level would use no more than the total.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    used = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    level = (F.col("total") - used) / F.sum("weight").over(after)
    dealt = nodes.withColumn("level", level).withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), F.col("node"), F.col("level")))).over(Window.partitionBy(*parent))
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(rest["level"] * F.col("weight"))
    return dealt.withColumn("budget", budget).drop("level", "full", "total")


def plan_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], total: float | None, max_epochs: int) -> DataFrame:
    """Token budget of each leaf.  ``supply``: the level columns and ``supply`` (tokens of the leaf).

    ``weights`` maps paths such as ``("web",)`` or ``("web", "en")`` to weights among siblings; a
    path that ends in several levels may start with ``None`` to hold under any parent.  Nodes without
    a weight get 1.  ``total`` defaults to all tokens there are.
    """
    def weight(depth: int) -> Column:
        found = F.lit(1.0)
        for path, w in sorted(weights.items(), key=lambda x: sum(p is not None for p in x[0])):
            if len(path) == depth:
                same = reduce(and_, [F.col(c) == p for c, p in zip(levels, path, strict=False) if p is not None])
                found = F.when(same, F.lit(float(w))).otherwise(found)
        return found

    leaves = supply.where("supply > 0").withColumn("capacity", F.col("supply").cast("double") * max_epochs)
    if total is None:
        total = leaves.agg(F.sum("supply")).first()[0] or 0
    parents = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumns({"weight": weight(depth), "node": F.col(path[-1])})
        nodes = nodes.withColumn("total", F.lit(float(total))) if parents is None else nodes.join(parents, above)
        parents = _share(nodes, above).select(*path, F.col("budget").alias("total"))
    return leaves.join(parents, list(levels)).select(*levels, "supply", F.col("total").alias("budget"))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    total: float | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that the mix uses: ``row`` (all columns), the level columns, n_tokens, epochs.

    ``epochs`` says how often the document is to be used (1 to ``max_epochs``).  A null level
    counts as ``(none)``.  Rows with the same ID and source are taken together.  Documents
    without words add no tokens and follow their place in the seeded order.  An empty table
    gives an empty result.
    """
    names = list(levels)
    leaf = {k: F.coalesce(c.cast("string"), F.lit("(none)")) for k, c in levels.items()}
    slim = stored(docs.select(F.col(id_col).alias("id"), *[c.alias(k) for k, c in leaf.items()], count_words(F.col(text_col)).alias("n_tokens")), "mix")
    supply = slim.groupBy(*names).agg(F.sum("n_tokens").alias("supply"))
    plan = plan_budgets(stored(supply, "supply"), names, weights, total, max_epochs)
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    plan = stored(plan.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("supply")).alias("rest")), "budgets")

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", *names, "id"), 1)
    part = F.shiftright("place", 63 - SLICES.bit_length() + 1)
    placed = slim.join(plan.where("rest > 0.5"), names).withColumn("place", place).withColumn("slice", part)
    slices = placed.groupBy(*names, "slice", "rest").agg(F.sum("n_tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")) - F.col("tokens")
    cuts = slices.withColumn("before", so_far).where("before < rest and before + tokens >= rest").select(*names, "slice", "before")
    edge = placed.join(cuts, [*names, "slice"])
    edge = edge.withColumn("running", F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("place", "id")) - F.col("n_tokens"))
    last = edge.where("running < rest").groupBy(*names).agg(F.max("place").alias("last"))
    plan = stored(plan.join(last, names, "left"), "cuts")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), *[c.alias(k) for k, c in leaf.items()], count_words(F.col(text_col)).alias("n_tokens"))
    used = rows.join(plan, names).withColumn("epochs", (F.col("whole") + F.when(place <= F.col("last"), 1).otherwise(0)).cast("int"))
    return used.where("epochs > 0").select("row", *names, "n_tokens", "epochs")


def repeat_by_epochs(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is to be used."""
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "epochs"))).select("row.*")
