"""The manifest, the largest products and the clusters against plain versions."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from entigraph.llm import centroids, manifest, products
from entigraph.llm.queries import check_manifest, cluster_embeddings, find_largest_products
from entigraph.llm.vectors import whole
from tests.llm.rows import documents, frame, sorted_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def climb(nodes, proofs):
    """Join nodes up to one, adding to the proof of every leaf below them; a node is (digest, leaves below)."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for n, (_, below) in enumerate(run):
                for x in below:
                    proofs[x].append(([d for d, _ in run[:n]], [d for d, _ in run[n + 1 :]]))
        nodes = [(h(*(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    proofs, subroots, below = {n: [] for n in range(len(rows))}, {}, []
    for source in sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = [n for n, r in enumerate(rows) if r["source"] == source]
        own.sort(key=lambda n: (rows[n]["doc_id"] is not None, rows[n]["doc_id"], leaf(rows[n])))
        below.append(climb([(leaf(rows[n]), [n]) for n in own], proofs))
        subroots |= dict.fromkeys(own, below[-1][0])
    root = climb(below, proofs)[0]
    for n, row in enumerate(rows):
        text, i = row["text"], row["doc_id"]
        if text is not None and i is not None and zlib.crc32(str(i).encode()) % 5 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        folded = leaf({**row, "text": text})
        for before, after in proofs[n]:
            folded = h(*before, folded, *after)
        siblings = h(*(d for before, after in proofs[n] for d in before + after))
        yield i, leaf(row), subroots[n], root, siblings, folded, folded == root


def test_manifest(spark, tmp_path):
    docs = frame(spark, documents() + [(1000 + n, f"Text {n}") for n in range(900)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [r.asDict() for r in docs.collect()]
    assert sorted_rows(check_manifest(spark, str(tmp_path)).collect()) == sorted_rows(plain_manifest(rows))
    again = manifest.build(docs.repartition(7), COLUMNS)
    assert again.root == manifest.build(docs, COLUMNS).root
    assert manifest.build(docs.where("doc_id < 1899"), COLUMNS).root != again.root


@pytest.mark.parametrize("size", [0, 1, 2, 16, 17])
def test_small_manifests(spark, size):
    """One group, with and without siblings; an empty table has no root."""
    docs = frame(spark, [(n, f"text {n}") for n in range(size)]).withColumn("source", manifest.F.lit("one"))
    built = manifest.build(docs, COLUMNS)
    found = manifest.prove(built).withColumn("folded", manifest.fold(manifest.F.col("leaf"), manifest.F.col("proof"))).collect()
    rows = [r.asDict() for r in docs.collect()]
    assert (built.root is None) == (size == 0) and len(found) == size
    assert sorted(r.folded for r in found) == sorted(x[3] for x in (plain_manifest(rows) if rows else []))


def vectors(spark, count=700, width=64):
    """Vectors of very different lengths, some close to each other, with odd rows among them; all made up."""
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, width))
    data = base[rng.integers(0, 20, count)] + rng.standard_normal((count, width)) * rng.choice([0.05, 0.3, 2], (count, 1))
    data *= np.exp(rng.standard_normal((count, 1)) * 2) / 8
    rows = [(n, v.tolist()) for n, v in enumerate(data)]
    rows += [(1000 + n, rows[50][1]) for n in range(60)]
    rows += [(2000, None), (2050, [None] * width), (2100, [float("nan")] * width), (2150, [float("inf")] + [0.0] * (width - 1)), (2200, [0.0] * width), rows[0], (2250, [])]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], "vec_id long, embedding array<double>, id string, v string")


def kept(rows, scale, width=64):
    fine = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    return [(i, np.floor(np.array(v) * scale).astype(np.int64)) for i, v in fine if len(v) == width]


@pytest.mark.parametrize("members", [64, 100_000])
def test_largest_products(spark, tmp_path, monkeypatch, members):
    monkeypatch.setattr(products, "MEMBERS", members)
    monkeypatch.setattr(products, "TOGETHER", 7)
    table = vectors(spark)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = dict(kept(table.collect(), 256)) | {2250: np.zeros(64, np.int64)}
    want = []
    for q in (i for i in rows if i % 50 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, start=1)]
    assert sorted_rows(find_largest_products(spark, str(tmp_path)).collect()) == sorted_rows(want)


def test_few_products(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [-1, -9]), (4, None)], "vec_id long, embedding array<long>")
    found = products.find_largest(table, manifest.F.col("vec_id") == 1)
    assert sorted_rows(found.collect()) == [(1, 1, 2, 3), (1, 2, 3, -19)]
    assert products.find_largest(table.limit(0), manifest.F.lit(True)).count() == 0


def test_buckets_lose_nothing():
    """Whatever reaches a threshold is a candidate, and high thresholds leave few candidates."""
    rng = np.random.default_rng(0)
    data = np.floor(rng.standard_normal((3000, 8)) * 40).astype(np.int64)
    bucket, few = products.Bucket(np.arange(3000), data), 0
    for query in data[:200]:
        length = float(np.sqrt((query**2).sum()))
        scores = bucket.vectors @ query
        for least in (0.0, *np.quantile(scores, [0.5, 0.9, 0.999, 1]), 2.0 * scores.max()):
            at = np.arange(3000)[bucket.candidates(query, length, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(at) or least > scores.max()
            few += len(at) < 1500
    assert few > 400


def plain_clusters(rows, k=16, rounds=3):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centres = [v for _, v in order[:k]]

    def assign():
        far = np.array([[int(((v - c) ** 2).sum()) for c in centres] for _, v in rows])
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(rounds):
        own = assign()[0]
        centres = [np.array([sum(x) // sum(own == c) for x in zip(*(rows[n][1].tolist() for n in np.flatnonzero(own == c)), strict=True)]) if (own == c).any() else v for c, v in enumerate(centres)]
    own, far = assign()
    for (i, _), c, d in zip(rows, own, far, strict=True):
        yield i, c, d, far[own == c].sum(), far.sum(), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()


def test_clusters(spark, tmp_path):
    table = vectors(spark)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = kept(table.collect(), 64)
    found = cluster_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(tuple(x.item() if hasattr(x, "item") else x for x in r) for r in plain_clusters(rows))


def test_few_clusters(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, None)], "vec_id long, embedding array<float>")
    table = table.withColumn("embedding", whole(table.embedding, 64))
    assert [(r.cluster, r.distance, r.inertia) for r in centroids.find_clusters(table, width=2).collect()] == [(0, 0, 0)] * 2
    assert centroids.find_clusters(table).count() == 0


def test_bounds_rule_out_centroids():
    """The bounds never exceed a distance, and leave out most centroids of vectors in tight groups."""
    rng = np.random.default_rng(3)
    centres = np.floor(rng.standard_normal((16, 64)) * 64).astype(np.int64)
    data = centres[rng.integers(0, 16, 2000)] + rng.integers(-4, 5, (2000, 64))
    pivots = centroids.Pivots.choose(centres)
    bounds = pivots.bounds(pivots.distances(data), pivots.distances(centres))
    distance = np.sqrt(((data[:, None] - centres) ** 2).sum(axis=2))
    assert (bounds <= distance + 1e-9).all()
    assert (bounds > distance.min(axis=1, keepdims=True)).mean() > 0.5
