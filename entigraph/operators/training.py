"""Training pairs: every judgement with the clusters of both its sides as they stood just before it.

Each cluster goes by its leader, the member whose ID has the least hash.  An entity changes its leader
only when its cluster joins one with a lesser hash, so few times even in a very large cluster; the
whole history of memberships stays about as large as the log.  The log is replayed in blocks of
bounded length, side by side: clusters at the start of each block come from connected
components over the earlier blocks, found by halves.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .clusters import connected_components, counting_judgements

#: Judgements replayed by one task.
BLOCK = 100_000
#: Value types on which two sides can agree or differ.
COMPARED = ["name", "date", "country", "identifier", "address", "email", "phone", "gender"]


def _leader_order(entity: Column) -> Column:
    """An entity ID behind its hash, so that the least of several is a random but fixed one."""
    return F.concat(F.lpad(F.hex(F.xxhash64(entity)), 16, "0"), F.lit(":"), entity)


def _replay(block: pa.Table) -> pa.Table:
    """The leaders of both sides just before each judgement of a block."""
    block = block.sort_by("at")
    leader: dict[str, str] = {}

    def find(node: str) -> str:
        while (above := leader.get(node, node)) != node:
            leader[node] = leader.get(above, above)
            node = above
        return node

    before = []
    for left, right, same in zip(*(block[c].to_pylist() for c in ("left", "right", "same")), strict=True):
        left, right = find(left), find(right)
        before.append((left, right))
        if same and left != right:
            leader[max(left, right)] = min(left, right)
    sides = [pa.array(side, pa.string()) for side in zip(*before, strict=True)]
    return pa.table([block["at"], *sides, block["same"]], names=["at", "left", "right", "same"])


def _at_block_start(log: DataFrame, blocks: int) -> DataFrame:
    """``log`` with each side replaced by its leader at the start of the row's block.

    Halves are halved again: what the first half of a stretch joins holds for all of its second half.
    """
    size = 1 << max(0, (blocks - 1).bit_length())
    while size > 1:
        stretch, half = F.col("block").cast("long") / size, F.col("block") % size >= size // 2
        name = F.concat(F.floor(stretch).cast("string"), F.lit("/"), F.col("node"))
        joined = log.where(~half & F.col("same"))
        sides = [joined.withColumn("node", F.col(c)).select("at", name.alias(c)) for c in ("left", "right")]
        leaders = connected_components(sides[0].join(sides[1], "at").select(F.col("left").alias("src"), F.col("right").alias("dst")))
        leaders = leaders.select(F.col("node").alias("was"), F.expr("substr(comp, instr(comp, '/') + 1)").alias("leader"))
        for c in ("left", "right"):
            now = log.withColumn("node", F.col(c)).withColumn("was", F.when(half, name))
            log = now.join(leaders, "was", "left").withColumn(c, F.coalesce("leader", c)).select(*log.columns)
        log, size = stored(log, "log"), size // 2
    return log


def replay(judgements: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The counting judgements with both sides' leaders, and who led each entity from when on.

    First: at, id, created_at, source, target, same, left, right.  Second: entity_id, leader, since.
    ``at`` and ``since`` count in the order of the log.  Suggestions by machines are left out; unsure
    counts as different.
    """
    log = counting_judgements(judgements).where("judgement in ('positive', 'negative', 'unsure') and a != b")
    blocks = max(1, -(-log.count() // block))
    order = log.repartitionByRange(blocks, "created_at", "id").sortWithinPartitions("created_at", "id")
    log = stored(order.withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.spark_partition_id()), "log")
    sides = log.select("at", "block", _leader_order(F.col("a")).alias("left"), _leader_order(F.col("b")).alias("right"), (F.col("judgement") == "positive").alias("same"))
    replayed = _at_block_start(sides, log.agg(F.max("block")).first()[0] + 1 if blocks > 1 else 1).groupBy("block")
    replayed = stored(replayed.applyInArrow(_replay, "at long, left string, right string, same boolean"), "replayed")

    # A leader is replaced once at most, by one with a lesser hash.
    replaced = replayed.where("same and left != right").select(F.greatest("left", "right").alias("leader"), F.least("left", "right").alias("next"), F.col("at").alias("then"))
    replaced = stored(replaced, "replaced")
    step = stored(sides.select(F.explode(F.array("left", "right")).alias("entity")).distinct().select("entity", F.col("entity").alias("leader"), F.lit(-1).cast("long").alias("since")), "led")
    led = step
    while not step.isEmpty():
        step = stored(step.join(replaced, "leader").select("entity", F.col("next").alias("leader"), F.col("then").alias("since")), "led")
        led = led.unionByName(step)
    led = led.select(F.substring("entity", 18, 1 << 30).alias("entity_id"), "leader", "since")
    log = log.select("at", "id", "created_at", F.col("a").alias("source"), F.col("b").alias("target"))
    return log.join(replayed, "at"), led


def training_pairs(rel: DataFrame, judgements: DataFrame, block: int = BLOCK) -> DataFrame:
    """Labelled pairs of clusters: one row per judgement whose sides were two clusters with statements.

    Rows: judgement_id, created_at, source, target, left_cluster, right_cluster (a member that
    stands for the side's cluster), same (the label) and agreement: for each type of value that both
    clusters held at that time, how many distinct values they shared; 0 means that they differ.
    Values are compared ignoring case.  A judgement inside one cluster tells nothing new and gives no row.
    """
    log, led = replay(judgements, block)
    values = rel.select("entity_id", F.when(F.col("prop_type").isin(COMPARED), F.col("prop_type")).alias("type"), F.lower("value").alias("value"))
    values = values.withColumn("value", F.when(F.col("type").isNotNull(), F.col("value"))).distinct()
    # From when on a cluster holds a value; rows without a type say from when on it has statements.
    held = stored(led.join(values, "entity_id").groupBy("leader", "type", "value").agg(F.min("since").alias("since")), "held")
    types = held.groupBy("leader", "type").agg(F.min("since").alias("since"), F.count("*").alias("n"))
    known = stored(types.groupBy("leader").agg(F.min("since").alias("since"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.when(F.col("type").isNotNull(), F.struct("type", "since")))).alias("types")), "known")
    pairs = log.where(F.col("left") != F.col("right"))
    for c in ("left", "right"):
        side = known.select(F.col("leader").alias(c), F.col("since").alias("known"), F.col("n").alias(f"{c}_n"), F.col("types").alias(f"{c}_types"))
        pairs = pairs.join(side, c).where(F.col("known") < F.col("at")).drop("known")
    pairs = stored(pairs, "pairs")

    # Shared values are looked up from the side that holds fewer.
    few = F.col("left_n") <= F.col("right_n")
    probes = pairs.select("at", F.when(few, F.col("left")).otherwise(F.col("right")).alias("leader"), F.when(few, F.col("right")).otherwise(F.col("left")).alias("other"))
    typed = held.where("value is not null")
    probes = probes.join(typed, "leader").where("since < at").select("at", "type", "value", "other")
    other = typed.select(F.col("leader").alias("other"), "type", "value", "since")
    shared = probes.join(other, ["other", "type", "value"]).where("since < at").groupBy("at", "type").count()
    shared = shared.groupBy("at").agg(F.map_from_entries(F.collect_list(F.struct("type", "count"))).alias("shared"))
    both = F.array_sort(F.array_intersect(*[F.map_keys(F.map_filter(f"{c}_types", lambda _, since: since < F.col("at"))) for c in ("left", "right")]))
    agreement = F.map_from_entries(F.transform(both, lambda t: F.struct(t, F.coalesce(F.col("shared")[t], F.lit(0).cast("long")))))
    return pairs.join(shared, "at", "left").select(
        F.col("id").alias("judgement_id"),
        "created_at",
        "source",
        "target",
        F.substring("left", 18, 1 << 30).alias("left_cluster"),
        F.substring("right", 18, 1 << 30).alias("right_cluster"),
        "same",
        agreement.alias("agreement"),
    )
