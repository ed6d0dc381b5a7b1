"""Structured Streaming jobs over tables that keep receiving rows.

Every job reads its table with the file stream source, keeps its progress in a
checkpoint folder (restarting resumes from the last committed batch), and writes
its result with idempotent overwrites keyed by batch id, so a replayed batch never
counts twice.  ``run`` drives a stream until it has caught up with its input
(``availableNow``) and returns the result table as a batch DataFrame.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clusters import resolve_clusters
from ..operators.history import drift_from_digests, file_digests
from ..operators.resolution import probe_index


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) as a streaming source."""
    schema = spark.read.parquet(path).schema
    pattern = path.rstrip("/")
    pattern = pattern[:-1] + "[" + pattern[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run(stream: DataFrame, state_dir: str, on_batch, output_mode: str = "append") -> None:
    """Run a stream with a foreachBatch sink until it has consumed all available input."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def issue_counts(spark: SparkSession, issues_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running issue counts per dataset, level and UTC hour; late issues still count.

    The hourly aggregate lives in the stream's state store (no watermark, so nothing
    is dropped as late); each trigger rewrites the complete, small result table.
    Rows: dataset, level, window_start, count.
    """
    src = table_stream(spark, issues_path, max_files_per_trigger)
    agg = src.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "dataset", "level").agg(
        F.count("*").alias("count")
    )
    out = os.path.join(state_dir, "result")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run(agg, state_dir, write, "complete")
    return spark.read.parquet(out).select("dataset", "level", "window_start", "count")


def cluster_updates(
    spark: SparkSession, judgements_path: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the duplicate-cluster mapping current while judgements arrive.

    Each batch lands in the judgement log under its batch id (a replay overwrites
    the same folder).  Only the clusters the batch touches are recomputed: the
    clusters of every ID a new judgement names.  That is exact, because a judgement
    can only change the component of its own two IDs, and no positive judgement
    links a touched cluster to an untouched one.  Arrival order, late decisions and
    soft deletes therefore give exactly the batch result.  Each batch writes the
    whole mapping under its batch id.  Rows: entity_id, canonical_id.
    """
    src = table_stream(spark, judgements_path, max_files_per_trigger)
    log = os.path.join(state_dir, "log")
    out = os.path.join(state_dir, "mapping")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))
        j = spark.read.parquet(log).drop("batch")
        old = _latest_batch(spark, out, below=batch_id)
        if old is None:
            mapping = resolve_clusters(j)
        else:
            ends = batch.select(F.col("source").alias("n")).unionByName(batch.select(F.col("target").alias("n"))).distinct()
            hit = (
                old.join(ends, old["entity_id"] == ends["n"], "left_semi").select("canonical_id")
                .unionByName(old.join(ends, old["canonical_id"] == ends["n"], "left_semi").select("canonical_id"))
                .distinct()
            )
            touched = old.join(hit, "canonical_id", "left_semi")
            affected = (
                ends.unionByName(touched.select(F.col("entity_id").alias("n")))
                .unionByName(touched.select(F.col("canonical_id").alias("n")))
                .distinct()
            )
            local = j.join(affected, j["source"] == affected["n"], "left_semi").unionByName(
                j.join(affected, j["target"] == affected["n"], "left_semi")
            ).distinct()
            kept = old.join(affected, old["entity_id"] == affected["n"], "left_anti")
            mapping = kept.unionByName(resolve_clusters(local))
        mapping.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    run(src, state_dir, write)
    return _latest_batch(spark, out)


def file_drift(spark: SparkSession, files_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag re-fetched files whose bytes or text changed, as files arrive in any order.

    Only digests are kept per file.  'Earlier' means a smaller fetch time, not an
    earlier arrival, so the drift rows of every path a batch touches are recomputed
    from all digests of those paths; other paths keep their rows.  Each batch writes
    the whole result under its batch id.
    Rows: file_id, previous_file_id, path, bytes_changed, text_changed.
    """
    src = table_stream(spark, files_path, max_files_per_trigger)
    log = os.path.join(state_dir, "digests")
    out = os.path.join(state_dir, "drift")

    def write(batch: DataFrame, batch_id: int) -> None:
        file_digests(batch).write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))
        digests = spark.read.parquet(log).drop("batch")
        paths = batch.select("path").distinct()
        fresh = drift_from_digests(digests.join(paths, "path", "left_semi"))
        old = _latest_batch(spark, out, below=batch_id)
        current = fresh if old is None else old.join(paths, "path", "left_anti").unionByName(fresh)
        current.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    run(src, state_dir, write)
    return _latest_batch(spark, out)


def screen_subjects(
    spark: SparkSession,
    statements_path: str,
    index: DataFrame,
    is_subject,
    version: str,
    state_dir: str,
    k: int = 75,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Screen subjects arriving as statements against a fixed index.

    ``index`` is a built blocking index (see ``resolution.build_index``);
    ``is_subject(rows)`` returns the subject keys among the rows seen so far.  Each
    batch is logged under its id; subjects touched by the batch are re-scored from
    all their rows, and their rows in the result are replaced.
    Rows: subject_id, candidate_id, score, rank.
    """
    src = table_stream(spark, statements_path, max_files_per_trigger).where(
        (F.col("version") == F.lit(version)) & ~F.col("external")
    )
    log = os.path.join(state_dir, "log")
    results = os.path.join(state_dir, "results")
    idx_path = os.path.join(state_dir, "index")
    index.write.mode("overwrite").parquet(idx_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))
        rows = spark.read.parquet(log).drop("batch")
        touched = batch.select(F.coalesce("canonical_id", "entity_id").alias("key")).distinct()
        subjects = is_subject(rows).join(touched, "key", "left_semi")
        fresh = probe_index(spark.read.parquet(idx_path), rows, subjects, k)
        old = _latest_batch(spark, results, below=batch_id)
        current = fresh
        if old is not None:
            kept = old.join(touched.withColumnRenamed("key", "subject_id"), "subject_id", "left_anti")
            current = kept.unionByName(fresh)
        current.write.mode("overwrite").parquet(os.path.join(results, f"batch={batch_id}"))

    run(src, state_dir, write)
    return _latest_batch(spark, results)


def _latest_batch(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows of the newest ``batch=N`` folder under ``path`` (below a batch id), or None."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    # Asked of the files, because the newest batch may have no rows.
    batches = {int(b) for f in df.inputFiles() for b in re.findall(r"/batch=(\d+)/", f)}
    batches = [b for b in batches if below is None or b < below]
    if not batches:
        return None
    return df.where(F.col("batch") == max(batches)).drop("batch")
