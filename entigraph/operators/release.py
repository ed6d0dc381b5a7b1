"""Building and publishing a release folder with a manifest.

Every export is written by Spark straight into the release folder; the manifest is
then computed from the written files with the ``binaryFile`` source (size and
SHA-1 per file) and written last, so a reader that sees the manifest sees a
complete release.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import cut_lineage
from .enrich import follow_clusters
from .entities import adjacency, assemble_entities, consolidate_dates, consolidate_names, promote_schema, select_targets
from .exports import (
    export_entities,
    export_linkage_records,
    export_maritime,
    export_names,
    export_securities,
    export_simple_targets,
    export_statements,
    nest_entities,
    search_rows,
)
from .history import publish_delta
from .quality import check_assertions, dangling_references, dataset_statistics, default_assertions

#: Rows of one exported file at most, so that a task can hash any file of a release in memory.
FILE_ROWS = 200_000


def _save(df: DataFrame, folder: str, name: str, kind: str, **options: str) -> None:
    df.write.mode("overwrite").format(kind).options(maxRecordsPerFile=FILE_ROWS, **options).save(os.path.join(folder, name))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size, sha1) of every data file under a folder, paths relative to it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.where(~F.regexp_like("path", F.lit(r"/(_|\.)[^/]*$")))
    base = folder.rstrip("/").split(":", 1)[-1] if folder.startswith("file:") else folder.rstrip("/")
    rel_path = F.substring_index(F.regexp_replace("path", "^file:", ""), base + "/", -1)
    return files.select(rel_path.alias("path"), F.col("length").alias("size"), F.sha1("content").alias("sha1"))


def build_release(spark: SparkSession, written: DataFrame, folder: str, previous: DataFrame | None = None) -> DataFrame:
    """Assemble, validate and export one release of canonical statements into ``folder``.

    ``written`` and ``previous``, the release before it, hold statements with canonical IDs set
    (see ``write_statements``); references follow merged entities.  Exports: entities, nested targets, linkage records and changes since
    ``previous`` as JSON lines; simple targets, statements, securities and vessels as CSV; names; the search
    table; statistics and validation issues.  Returns the manifest, written last.
    """
    # The canonical statements and the entities feed every export: materialise each once.
    written = cut_lineage(follow_clusters(written))
    rel = written.where(~F.col("external"))
    ent = assemble_entities(rel)
    targets = cut_lineage(select_targets(rel))
    ents = cut_lineage(ent.rows)
    adj = cut_lineage(adjacency(rel))
    quoted = {"header": "true", "quoteAll": "true"}
    _save(export_entities(ents, targets).select("line"), folder, "entities.ftm.json", "text")
    _save(nest_entities(ents, adj, targets).select("nested"), folder, "targets.nested.json", "text")
    _save(export_linkage_records(ents, rel, adj).select("record"), folder, "linkage.json", "text")
    _save(export_simple_targets(ents, rel, targets), folder, "targets.simple.csv", "csv", **quoted)
    securities = export_securities(ents, rel)
    joined = [F.array_join(c, ";").alias(c) if k.startswith("array") else c for c, k in securities.dtypes]
    _save(securities.select(*joined), folder, "securities.csv", "csv", **quoted)
    _save(export_maritime(ents, rel), folder, "maritime.csv", "csv", **quoted)
    _save(export_names(rel), folder, "names.txt", "text")
    kept = promote_schema(rel).rows.where(~F.col("conflict")).select("entity_id")
    _save(export_statements(written, kept, consolidate_names(rel), consolidate_dates(rel)), folder, "statements.csv", "csv", header="true")
    _save(search_rows(rel), folder, "search.parquet", "parquet")
    before = rel.limit(0) if previous is None else follow_clusters(previous).where(~F.col("external"))
    _save(publish_delta(rel, before), folder, "delta.json", "json")
    stats = dataset_statistics(rel)
    _save(stats, folder, "statistics.json", "json")
    checks = check_assertions(stats, default_assertions(spark, rel.select("dataset").distinct()))
    issues = (
        dangling_references(written)
        .select("level", F.lit("Dangling reference").alias("message"), "entity_id", F.to_json(F.struct("prop", "value")).alias("data"))
        .unionByName(ent.issues)
        .unionByName(
            checks.where(F.col("level") != "ok").select(
                "level", F.lit("Assertion failed").alias("message"), F.lit(None).cast("string").alias("entity_id"),
                F.to_json(F.struct("dataset", "bound", "facet", "key", "threshold", "value")).alias("data"),
            )
        )
    )
    _save(issues, folder, "issues.json", "json")
    man = manifest(spark, folder)
    man.write.mode("overwrite").json(os.path.join(folder, "_manifest"))
    return spark.read.json(os.path.join(folder, "_manifest"))


def publish_release(spark: SparkSession, rel: DataFrame, issues: DataFrame, folder: str, version: str) -> DataFrame:
    """Publish statements and issues of a release with an index and a manifest.

    A run with error-level issues publishes only its index and issues, no data.
    Returns the manifest (path, size, sha1).
    """
    failed = issues.where(F.col("level") == "error").limit(1).count() > 0
    _save(issues, folder, "issues.json", "json")
    if not failed:
        rel.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).partitionBy("dataset").parquet(os.path.join(folder, "statements"))
    index = spark.createDataFrame([(version, failed)], "version string, failed boolean")
    index.coalesce(1).write.mode("overwrite").json(os.path.join(folder, "index.json"))
    man = manifest(spark, folder)
    man.write.mode("overwrite").json(os.path.join(folder, "_manifest"))
    return spark.read.json(os.path.join(folder, "_manifest"))


def publish_sources(rel: DataFrame, findings: DataFrame, decisions: DataFrame, folder: str) -> None:
    """Write the index and issues of every source, and the statements of those that may be published."""
    decisions.write.json(os.path.join(folder, "index.json"))
    findings.write.json(os.path.join(folder, "issues.json"))
    passed = decisions.where("publish").select("dataset")
    rel.join(passed, "dataset", "left_semi").write.partitionBy("dataset").parquet(os.path.join(folder, "statements"))
