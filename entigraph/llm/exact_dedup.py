"""Exact duplicates by an extendible-hash index.

Every text has a 64-bit key.  A directory over the keys' leading bits doubles until no bucket holds
more than ``capacity`` keys.  Texts are filed in their bucket, where rows with the same key are
compared byte by byte; different texts that share a key follow one another in a chain.  Copies are
folded within each task before they are sent to their bucket, so a text with very many copies costs
one row a task, and a bucket's texts spread over tasks by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..runtime import stored

#: White space that is not already a single space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth)


def directory(keys: DataFrame, capacity: int) -> tuple[int, list[tuple[int, int]]]:
    """Global depth and (slot, bucket) pairs of an extendible-hash directory over distinct ``key`` values.

    The directory doubles while a bucket holds over ``capacity`` keys; buckets that are not
    overfull keep their depth, so several slots lead to them.  It has about one slot for
    every ``capacity`` keys and is the only thing the driver holds.
    """
    depth, settled, overfull = 0, [], [0]
    while overfull:
        sizes = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).count()
        if depth:
            sizes = sizes.where(F.shiftright("slot", 1).isin(overfull))
        rows = sizes.collect()
        settled += [(depth, r["slot"]) for r in rows if r["count"] <= capacity]
        overfull = [r["slot"] for r in rows if r["count"] > capacity]
        depth += bool(overfull)
    slots = []
    for bucket, (own, prefix) in enumerate(sorted(settled, key=lambda b: b[1] << (depth - b[0]))):
        slots += [(s, bucket) for s in range(prefix << (depth - own), (prefix + 1) << (depth - own))]
    return depth, slots


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 250_000) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The index, and a function that looks up the bucket of every row: (id, body, key, bucket, more columns).

    The index has one entry per distinct text: bucket, key, chain, digest, keep_id, group_size.
    ``keep_id`` is the smallest ID among the text's rows (null if all are null), ``digest``
    the SHA-256 of the normalised text and ``chain`` its place among texts of the same key.
    """
    keys = stored(docs.select(F.xxhash64(normalised(F.col(text_col))).alias("key")).distinct(), "keys")
    depth, slots = directory(keys, capacity)
    buckets = docs.sparkSession.createDataFrame(slots, T.StructType([T.StructField("slot", T.LongType()), T.StructField("bucket", T.IntegerType())]))

    def file(*more: Column) -> DataFrame:
        rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"), *more).withColumn("key", F.xxhash64("body"))
        return rows.withColumn("slot", _slot(F.col("key"), depth)).join(buckets, "slot").drop("slot")

    # Within a bucket rows with the same key are compared byte by byte; copies fold in their own task first.
    groups = file().groupBy("bucket", "key", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = groups.select("bucket", "key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))
    return stored(entries.withColumn("chain", chain), "index"), file


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 250_000) -> DataFrame:
    """For every row: its ID, keep_id, group_size, kept and text_sha256.

    Texts are equal when they differ in white space only; null equals the empty text.  The
    row with the smallest ID stays.  Rows that repeat both ID and text of the row that stays
    are the same document and are all marked kept.  Other columns are ignored; an empty
    table gives an empty result.
    """
    index, file = build_index(docs, id_col, text_col, capacity)
    probes = file().select("id", "bucket", "key", F.sha2("body", 256).alias("digest"))
    found = probes.join(index, ["bucket", "key", "digest"])
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 250_000) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; a document that is listed twice stays once."""
    index, file = build_index(docs, id_col, text_col, capacity)
    rows = file(F.struct("*").alias("row")).select("row", "id", "bucket", "key", F.sha2("body", 256).alias("digest"))
    kept = rows.join(index.withColumnRenamed("keep_id", "id_kept"), ["bucket", "key", "digest"]).where(F.col("id").eqNullSafe(F.col("id_kept")))
    # The rows lie by these keys already.
    return kept.dropDuplicates(["bucket", "key", "digest"]).select("row.*")
