"""Remove long passages that occur more than once, by ranks of growing length.

As in a suffix array built by prefix doubling, strings are compared by ranks for a short length
first, and only what is still repeated goes on to a greater length; here the rank of a string is
its 64-bit hash.  The first round ranks a sample of places: of each ``length``-byte window the least
of its short strings, which equal windows share.  A window whose least string is unique is unique
too.  The second round ranks the remaining windows in full.

The result is exact: windows overlap, count within one text as well as between texts, and are
judged on the text as it came.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .shingles import BYTE, mix, powers

#: Length of the strings of the first round, and bytes of text whose windows are ranked together.
SHORT, TOGETHER = 50, 4_000_000
_PLACE = np.uint64(0xFFFFFFFF)


class Hasher:
    """Hashes of all strings of one length in a text."""

    def __init__(self) -> None:
        self.up, self.down = powers(1 << 16)

    def __call__(self, raw: bytes, length: int) -> np.ndarray:
        if len(raw) < length:
            return np.zeros(0, np.uint64)
        if len(raw) >= len(self.up):
            self.up, self.down = powers(2 * len(raw))
        data = np.frombuffer(raw, np.uint8)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE[data] * self.up[: len(raw)], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * self.down[: len(raw) - length + 1])


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the place of the least; the first, if several are least."""
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if have < width:
        least = np.minimum(least[: have - width], least[width - have :])
    return (least & _PLACE).astype(np.int64)


def _sampled(hasher: Hasher, raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short strings and, for every window, the place of its least one."""
    short = min(SHORT, length)
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = hasher(raw, short)
    return hashes, least_places(hashes, length - short + 1)


def _windows(hasher: Hasher, texts: list[str], live: list[list[int]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, hash) of the windows whose least short string is repeated."""
    found = []
    for i, (text, repeated) in enumerate(zip(texts, live, strict=True)):
        raw = text.encode()
        hashes, least = _sampled(hasher, raw, length)
        places = np.flatnonzero(np.isin(hashes[least], np.array(repeated, np.int64).view(np.uint64)))
        found.append((np.full(len(places), i), places, hasher(raw, length)[places]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def covered_runs(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes covered by the windows that start at ``places`` (ascending)."""
    if not len(places):
        return []
    gaps = np.flatnonzero(np.diff(places) > length)
    starts, ends = places[np.concatenate([[0], gaps + 1])], places[np.concatenate([gaps, [len(places) - 1]])] + length
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def find_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its ID, n_bytes, n_removed, n_spans, kept_sha256 and the removed ``spans`` (start, end).

    Every byte inside a ``length``-byte string that also starts anywhere else is removed; spans are
    maximal and count UTF-8 bytes.  A null text counts as empty; a text shorter than ``length`` stays
    whole.  Rows listed twice repeat each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    kind = docs.schema[id_col].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            sizes, digests, grams = [], [], []
            for t in batch.column(1):
                raw = t.as_py().encode()
                hashes, least = _sampled(hasher, raw, length)
                sizes.append(len(raw))
                digests.append(hashlib.sha256(raw).hexdigest())
                grams.append(hashes[np.unique(least)].view(np.int64))
            columns = [batch.column(0), batch.column(2), pa.array(sizes), pa.array(digests), pa.array(grams, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["id", "key", "size", "digest", "grams"])

    about = stored(rows.mapInArrow(sample, f"id {kind}, key long, size long, digest string, grams array<long>"), "sample")
    texts = stored(about.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first"), F.any_value("grams").alias("grams")), "texts")
    places = texts.select("key", F.explode("grams").alias("gram"))
    repeated = places.groupBy("gram").count().where("count > 1").select("gram")
    live = places.join(repeated, "gram").groupBy("key").agg(F.collect_set("gram").alias("live"))
    live = live.join(texts.select("key", "copies", "first"), "key")
    left = rows.withColumnRenamed("key", "own").join(live, (F.col("own") == F.col("key")) & F.col("id").eqNullSafe(F.col("first")))
    left = stored(left.select("key", "text", "live", "copies"), "left")
    chunks = max(1, (left.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TOGETHER)
    left = left.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = np.uint64(2**64 // blocks + 1)

    def ranked(table: pa.Table) -> tuple[pa.Table, tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The texts of a chunk in a fixed order, their windows, and the distinct hashes with their counts."""
        table = table.sort_by("key")
        windows = _windows(Hasher(), table["text"].to_pylist(), table["live"].to_pylist(), length)
        return table, windows, np.unique(windows[2], return_inverse=True, return_counts=True)

    def send(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        hashes = ranked(table)[2][0]
        own, starts = np.unique(hashes // step, return_index=True)
        parts = [hashes[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(hashes)], strict=True)]
        return pa.table({"chunk": pa.array([chunk] * len(own), pa.int64()), "block": pa.array(own.astype(np.int32)), "data": pa.array(parts, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """Of a range of hashes, say which ones several chunks hold."""
        sent = [np.frombuffer(x, np.uint64) for x in table["data"].to_pylist()]
        _, which, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        several = np.split(count[which] > 1, np.cumsum([len(x) for x in sent])[:-1])
        return table.set_column(2, "data", pa.array([x.astype(np.uint8).tobytes() for x in several], pa.binary()))

    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        out = {c: [] for c in ("key", "n_removed", "kept", "spans")}
        if len(table) and len(flags):
            table, (text_no, place, _), (_, which, count) = ranked(table)
            several = np.frombuffer(b"".join(flags.sort_by("block")["data"].to_pylist()), np.uint8)
            gone = (count > 1) | (several > 0)
            text_no, place = text_no[gone[which]], place[gone[which]]
            bounds = np.searchsorted(text_no, np.arange(len(table) + 1))
            for i, (key, body, copies) in enumerate(zip(*(table[c].to_pylist() for c in ("key", "text", "copies")), strict=True)):
                runs = covered_runs(place[bounds[i] : bounds[i + 1]], length)
                if runs and copies == 1:
                    raw = body.encode()
                    ends = [0, *[b for _, b in runs]]
                    kept = b"".join(raw[a:b] for a, b in zip(ends, [*[a for a, _ in runs], len(raw)], strict=True))
                    for c, v in zip(out, (key, sum(b - a for a, b in runs), hashlib.sha256(kept).hexdigest(), [{"start": a, "end": b} for a, b in runs]), strict=True):
                        out[c].append(v)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"key": pa.array(out["key"], pa.int64()), "n_removed": pa.array(out["n_removed"], pa.int64()), "kept": pa.array(out["kept"], pa.string()), "spans": pa.array(out["spans"], span)})

    kinds = "chunk long, block int, data binary"
    flags = left.groupBy("chunk").applyInArrow(send, kinds).groupBy("block").applyInArrow(compare, kinds)
    spans = "array<struct<start:long,end:long>>"
    parts = left.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInArrow(cut, f"key long, n_removed long, kept string, spans {spans}")
    results = texts.select("key", "copies").join(parts, "key", "left")
    whole = (F.col("copies") > 1) & (F.col("size") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    found = about.drop("grams").join(results, "key").withColumn("spans", F.when(whole, all_of_it).otherwise(F.coalesce("spans", F.array().cast(spans))))
    return found.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_bytes"),
        F.when(whole, F.col("size")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
        "spans",
    )
