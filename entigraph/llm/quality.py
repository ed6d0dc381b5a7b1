"""Text quality by gradient-boosted trees over document statistics.

Statistics are measured once for every document.  The trees grow from histograms of binned
values and are flattened into arrays, so all documents of a batch go down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import stored
from .sampling import bounded_sample, kept_shares

#: Kinds of bytes: lower case, upper case, digit, blank, line end, sentence marks, other symbols, non-ASCII.
KINDS = 8


def _kinds() -> np.ndarray:
    kind = np.full(256, 6)
    for members, k in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (b" \t\r\v\f", 3), (b"\n", 4), (b".,;:?'\"()-", 5), (range(128, 256), 7)):
        kind[list(members)] = k
    return kind


_KIND = _kinds()


def statistics(text: str | None) -> list[float]:
    """Measures of one text: size, shares of kinds of bytes, word and line lengths, repetition.  Null counts as empty."""
    raw = (text or "").encode()
    shares = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=KINDS) / max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    upper = shares[1] / max(1e-9, shares[0] + shares[1])
    return [
        np.log1p(len(words)),
        *shares,
        upper,
        sum(map(len, words)) / max(1, len(words)),
        len(set(words)) / max(1, len(words)),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1),
    ]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, stats) for every row, written once for learning and scoring."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("stats", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=schema.names)

    return stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema), "stats")


@dataclass
class Forest:
    """Complete trees, level by level: node ``i`` of a tree has the children ``2i+1`` and ``2i+2``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``stats``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(stats), len(trees)), np.int64)
        rows = np.arange(len(stats))[:, None]
        for _ in range(self.feature.shape[1].bit_length()):
            node = 2 * node + 1 + (stats[rows, self.feature[trees, node]] > self.threshold[trees, node])
        margin = self.start + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def grow(stats: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Forest:
    """Boost trees on logistic loss.  Without both labels every score is 0.5 or the one label's share."""
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Forest(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in stats.T]
    binned = np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, stats.T, strict=True)])
    width = stats.shape[1]
    edges = np.full((width, bins), np.inf)
    for f, c in enumerate(cuts):
        edges[f, : len(c)] = c
    cell = binned + np.arange(width) * bins
    margin = np.full(len(labels), start)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (np.bincount(where, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain = np.where((h > 1) & (all_h - h > 1), gain, 0).reshape(count, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(count), best] > 1e-6
            feature[first : first + count] = best // bins
            threshold[first : first + count] = np.where(split, edges.ravel()[best], np.inf)
            node = 2 * node + 1 + (stats[np.arange(len(node)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
        leaf = rate * g / (h + ridge)
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(start, np.array(features), np.array(thresholds), np.array(leaves))


def fit(measured: DataFrame, labels: DataFrame, most: int = 25_000, id_col: str = "doc_id", label_col: str = "quality") -> Forest:
    """Learn from about ``most`` rows of each label.  Null labels and labels of unknown documents don't count.

    Scores are probabilities at the labels' own ratio, also where the sample keeps less of one label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    shares = kept_shares(known, most, "label")
    rows = bounded_sample(known, "id", most, "label", shares).join(measured, "id").orderBy("id", "label").select("stats", "label").toPandas()
    stats = np.array(rows["stats"].tolist()).reshape(len(rows), len(statistics("")))
    forest = grow(stats, rows["label"].to_numpy(float))
    forest.start += float(np.log(shares.get(0, 1.0) / shares.get(1, 1.0)))
    return forest


def score(measured: DataFrame, forest: Forest) -> DataFrame:
    """(id, score) for every measured row: the probability of label 1."""
    schema = T.StructType([measured.schema["id"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, len(statistics("")))
            yield pa.record_batch([batch.column(0), pa.array(forest.score(stats))], names=schema.names)

    return measured.select("id", "stats").mapInArrow(run, schema)
