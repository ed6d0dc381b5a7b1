"""Streaming jobs end where the batch jobs are; the learned scorer beats chance on held-out pairs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from entigraph.operators import clusters, history
from entigraph.sources import statements as stmts
from entigraph.streaming import jobs as streams

from .helpers import rows_of_spark


def test_cluster_stream_equals_batch(spark, sf001):
    state = tempfile.mkdtemp(prefix="stream-clusters-")
    got = streams.cluster_updates(spark, os.path.join(sf001, "judgements.parquet"), state)
    want = clusters.resolve_clusters(spark.read.parquet(os.path.join(sf001, "judgements.parquet")))
    assert rows_of_spark(got.select("entity_id", "canonical_id")) == rows_of_spark(want)


def test_cluster_stream_resumes_without_reprocessing(spark, sf001):
    state = tempfile.mkdtemp(prefix="stream-resume-")
    path = os.path.join(sf001, "judgements.parquet")
    first = rows_of_spark(streams.cluster_updates(spark, path, state))
    again = rows_of_spark(streams.cluster_updates(spark, path, state))
    assert first == again


def test_issue_count_stream_equals_batch(spark, sf001):
    state = tempfile.mkdtemp(prefix="stream-issues-")
    got = streams.issue_counts(spark, os.path.join(sf001, "issues.parquet"), state)
    issues = spark.read.parquet(os.path.join(sf001, "issues.parquet"))
    want = issues.groupBy("dataset", "level", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count("*").alias("count")
    )
    assert rows_of_spark(got) == rows_of_spark(want.select("dataset", "level", "window_start", "count"))


def test_drift_stream_equals_batch(spark, sf001):
    state = tempfile.mkdtemp(prefix="stream-drift-")
    got = streams.file_drift(spark, os.path.join(sf001, "landed_files.parquet"), state)
    want = history.detect_drift(spark.read.parquet(os.path.join(sf001, "landed_files.parquet")))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_stream_over_many_batches_equals_batch(spark, data_dir, folder):
    import random

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, folder, "judgements.parquet"))
    rows = list(range(table.num_rows))
    random.Random(3).shuffle(rows)
    src = tempfile.mkdtemp(prefix="stream-judgements-")
    for k in range(5):
        pq.write_table(table.take(rows[k::5]), os.path.join(src, f"part-{k}.parquet"))
    state = tempfile.mkdtemp(prefix="stream-clusters-many-")
    got = streams.cluster_updates(spark, src, state, max_files_per_trigger=1)
    want = clusters.resolve_clusters(spark.read.parquet(os.path.join(data_dir, folder, "judgements.parquet")))
    assert rows_of_spark(got.select("entity_id", "canonical_id")) == rows_of_spark(want)
    assert spark.read.parquet(os.path.join(state, "mapping")).select("batch").distinct().count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_drift_stream_over_many_batches_equals_batch(spark, data_dir, folder):
    import random

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, folder, "landed_files.parquet"))
    rows = list(range(table.num_rows))
    random.Random(5).shuffle(rows)
    src = tempfile.mkdtemp(prefix="stream-files-")
    for k in range(4):
        pq.write_table(table.take(rows[k::4]), os.path.join(src, f"part-{k}.parquet"))
    state = tempfile.mkdtemp(prefix="stream-drift-many-")
    got = streams.file_drift(spark, src, state, max_files_per_trigger=1)
    want = history.detect_drift(spark.read.parquet(os.path.join(data_dir, folder, "landed_files.parquet")))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_screen_stream_over_many_batches_equals_batch(spark, sf001):
    import random

    import pyarrow.parquet as pq

    from entigraph.operators.resolution import build_index
    from entigraph.plans import jobs

    table = pq.read_table(os.path.join(sf001, "statements.parquet"))
    rows = list(range(table.num_rows))
    random.Random(11).shuffle(rows)
    src = tempfile.mkdtemp(prefix="stream-statements-")
    for k in range(4):
        pq.write_table(table.take(rows[k::4]), os.path.join(src, f"part-{k}.parquet"))
    st = spark.read.parquet(os.path.join(sf001, "statements.parquet"))
    version = stmts.greatest_version(st)
    rel = stmts.release(st, version, False)
    datasets = spark.read.parquet(os.path.join(sf001, "datasets.parquet"))
    sanctions = stmts.scope_leaves(datasets, "sanctions")
    peps = [r[0] for r in stmts.scope_leaves(datasets, "peps").collect()]
    index_keys = rel.join(sanctions, "dataset", "left_semi").select(stmts.entity_key().alias("key")).distinct()

    def is_subject(seen):
        return seen.where(F.col("dataset").isin(peps)).select(stmts.entity_key().alias("key")).distinct()

    state = tempfile.mkdtemp(prefix="stream-screen-many-")
    got = streams.screen_subjects(
        spark, src, build_index(rel, index_keys), is_subject, version, state, max_files_per_trigger=1
    )
    want = jobs.match_candidates(spark, sf001)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_issue_count_stream_over_many_batches_equals_batch(spark, sf001):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf001, "issues.parquet"))
    # Newest issues first, so later batches carry issues of hours already counted.
    order = sorted(range(table.num_rows), key=lambda i: table.column("timestamp")[i].as_py(), reverse=True)
    src = tempfile.mkdtemp(prefix="stream-issues-src-")
    for k in range(4):
        pq.write_table(table.take(order[k * len(order) // 4:(k + 1) * len(order) // 4]), os.path.join(src, f"part-{k}.parquet"))
    state = tempfile.mkdtemp(prefix="stream-issues-many-")
    got = streams.issue_counts(spark, src, state, max_files_per_trigger=1)
    issues = spark.read.parquet(os.path.join(sf001, "issues.parquet"))
    want = issues.groupBy("dataset", "level", F.date_trunc("hour", "timestamp").alias("window_start")).agg(F.count("*").alias("count"))
    assert rows_of_spark(got) == rows_of_spark(want.select("dataset", "level", "window_start", "count"))
