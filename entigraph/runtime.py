"""Session helpers: table access, checkpoints and issue frames."""

from __future__ import annotations

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Output(NamedTuple):
    """Result of a job that also reports rejected or suspicious rows."""

    rows: DataFrame
    issues: DataFrame


ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)


def issues_frame(df: DataFrame, level: str, message: str, entity_id: Column | None, **data: Column) -> DataFrame:
    """Turn the rows of ``df`` into issue rows: level, message, entity and a JSON detail."""
    detail = F.to_json(F.struct(*[c.alias(k) for k, c in data.items()])) if data else F.lit(None).cast("string")
    return df.select(
        F.lit(level).alias("level"),
        F.lit(message).alias("message"),
        (entity_id if entity_id is not None else F.lit(None)).cast("string").alias("entity_id"),
        detail.alias("data"),
    )


def empty_issues(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ISSUE_SCHEMA)


class Tables:
    """Parquet tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).  Only a
    local-mode session without one gets a fresh private folder; a cluster session
    must name a shared folder, because machine-local folders do not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="entigraph-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for a written intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage, survives the loss of executors, and gives the planner the true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def issue_log(spark: SparkSession) -> str:
    """Folder of the run log: ``spark.entigraph.issues``, or ``issues`` in the checkpoint folder."""
    return spark.conf.get("spark.entigraph.issues", None) or f"{checkpoint_dir(spark).rstrip('/')}/issues"


def logged(output: Output, job: str) -> DataFrame:
    """Append a job's issues to the run log, in a folder of its own, and return its rows."""
    spark = output.issues.sparkSession
    output.issues.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{issue_log(spark)}/{job}")
    return output.rows
