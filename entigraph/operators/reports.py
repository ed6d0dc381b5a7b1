"""Analyst reports and search over the statement store and the flat search table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import sorted_set
from .entities import with_key


def dense_rank_desc(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """Global dense rank of ``col`` descending without a single-partition window.

    The distinct values of a count are few; they are ranked on their own and joined
    back, so the rows themselves are never gathered into one task.
    """
    levels = df.select(col).distinct()
    ranked = levels.withColumn(out, F.dense_rank().over(Window.orderBy(F.col(col).desc())))
    return df.join(F.broadcast(ranked), col)


def most_sanctioned(rel: DataFrame) -> DataFrame:
    """People ranked by the number of distinct sanctions against them.

    A sanction counts when a Sanction entity's ``entity`` value is the person's key
    or any source ID of the person's rows.  Rows: entity_id, sanctions, rank, names,
    countries.
    """
    st = with_key(rel)
    people = (
        st.groupBy("key")
        .agg(
            F.max(F.col("schema") == "Person").alias("person"),
            F.collect_set("entity_id").alias("ids"),
            sorted_set(F.when(F.col("prop") == "name", F.col("value"))).alias("names"),
            sorted_set(F.when(F.col("prop").isin("nationality", "country"), F.col("value"))).alias("countries"),
        )
        .where("person")
    )
    aliases = people.select("key", F.explode(F.array_union("ids", F.array("key"))).alias("ref"))
    refs = (
        st.where((F.col("schema") == "Sanction") & (F.col("prop") == "entity"))
        .select(F.col("key").alias("sanction"), F.col("value").alias("ref"))
        .distinct()
    )
    counts = (
        refs.join(aliases, "ref")
        .groupBy("key")
        .agg(F.count_distinct("sanction").alias("sanctions"))
    )
    details = people.select("key", "names", "countries")
    ranked = dense_rank_desc(counts, "sanctions")
    return ranked.join(details, "key").select(
        F.col("key").alias("entity_id"),
        "sanctions",
        F.col("rank").cast("int").alias("rank"),
        "names",
        "countries",
    )


# Reference SQL (DuckDB dialect, tables as views by name) for most_sanctioned.
MOST_SANCTIONED_SQL = """
WITH rel AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external
),
people AS (SELECT DISTINCT key FROM rel WHERE schema = 'Person'),
aliases AS (
    SELECT DISTINCT r.key, r.entity_id AS ref FROM rel r JOIN people p USING (key)
    UNION SELECT key, key FROM people
),
refs AS (SELECT DISTINCT key AS sanction, value AS ref FROM rel WHERE schema = 'Sanction' AND prop = 'entity'),
counts AS (SELECT a.key, count(DISTINCT s.sanction) AS sanctions FROM refs s JOIN aliases a USING (ref) GROUP BY a.key),
details AS (
    SELECT key,
        coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop = 'name'))), []) AS names,
        coalesce(list_sort(list_distinct(list(value) FILTER (WHERE prop IN ('nationality', 'country')))), []) AS countries
    FROM rel WHERE key IN (SELECT key FROM people) GROUP BY key
)
SELECT c.key AS entity_id, c.sanctions, CAST(dense_rank() OVER (ORDER BY c.sanctions DESC) AS INTEGER) AS rank,
       d.names, d.countries
FROM counts c JOIN details d USING (key)
"""


def sanctions_by_program(rel: DataFrame, programs: DataFrame) -> DataFrame:
    """Sanctions per programme key with the parties they target and the lists citing them.

    Rows: program_id, title, url, sanctions, targets, datasets (unknown keys keep a
    null title and url).
    """
    st = with_key(rel).where(F.col("schema") == "Sanction")
    per = st.select(
        "key",
        "dataset",
        F.when(F.col("prop") == "programId", F.col("value")).alias("program_id"),
        F.when(F.col("prop") == "entity", F.col("value")).alias("target"),
    )
    progs = per.where(F.col("program_id").isNotNull()).select("key", "program_id").distinct()
    targets = per.where(F.col("target").isNotNull()).select("key", "target").distinct()
    lists = per.select("key", "dataset").distinct()
    counted = (
        progs.join(targets, "key", "left")
        .groupBy("program_id")
        .agg(F.count_distinct("key").alias("sanctions"), F.count_distinct("target").alias("targets"))
    )
    cited = progs.join(lists, "key").groupBy("program_id").agg(sorted_set("dataset").alias("datasets"))
    meta = programs.select(F.col("key").alias("program_id"), "title", "url")
    return counted.join(cited, "program_id").join(meta, "program_id", "left").select(
        "program_id", "title", "url", "sanctions", "targets", "datasets"
    )


def delta_by_dataset(delta: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Added, modified and deleted entities per dataset between two releases.

    ``delta`` holds (entity_id, op); an entity counts for every dataset it has rows
    in (the current release for ADD and MOD, the previous one for DEL).
    Rows: dataset, op, entities.
    """
    cur = with_key(current).select(F.col("key").alias("entity_id"), "dataset").distinct()
    prev = with_key(previous).select(F.col("key").alias("entity_id"), "dataset").distinct()
    shown = delta.where(F.col("op") != "DEL").join(cur, "entity_id")
    gone = delta.where(F.col("op") == "DEL").join(prev, "entity_id")
    return shown.unionByName(gone).groupBy("dataset", "op").agg(F.count("*").alias("entities"))


# Reference SQL (DuckDB dialect) for sanctions_by_program.
SANCTIONS_BY_PROGRAM_SQL = """
WITH s AS (
    SELECT *, coalesce(canonical_id, entity_id) AS key FROM statements
    WHERE version = (SELECT max(version) FROM statements) AND NOT external AND schema = 'Sanction'
),
progs AS (SELECT DISTINCT key, value AS program_id FROM s WHERE prop = 'programId'),
targets AS (SELECT DISTINCT key, value AS target FROM s WHERE prop = 'entity'),
lists AS (SELECT DISTINCT key, dataset FROM s),
counted AS (
    SELECT p.program_id, count(DISTINCT p.key) AS sanctions, count(DISTINCT t.target) AS targets
    FROM progs p LEFT JOIN targets t USING (key) GROUP BY p.program_id
),
cited AS (SELECT p.program_id, list_sort(list_distinct(list(l.dataset))) AS datasets FROM progs p JOIN lists l USING (key) GROUP BY 1)
SELECT c.program_id, g.title, g.url, c.sanctions, c.targets, d.datasets
FROM counted c JOIN cited d USING (program_id) LEFT JOIN programs g ON g.key = c.program_id
"""
