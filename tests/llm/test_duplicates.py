"""Exact duplicates, near duplicates and repeated passages against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np

from entigraph.llm import exact_dedup, ngram_join, repeats
from tests.llm.rows import documents, frame, sorted_rows


def _least(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_duplicates(spark):
    rows = documents()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    want = []
    for body, ids in groups.items():
        want += [(i, _least(ids), len(ids), i == _least(ids), hashlib.sha256(body.encode()).hexdigest()) for i in ids]
    docs = frame(spark, rows)
    assert sorted_rows(exact_dedup.find_duplicates(docs, capacity=10).collect()) == sorted_rows(want)
    kept = exact_dedup.drop_duplicates(docs, capacity=10)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_duplicates(docs.limit(0)).count() == 0


def test_directory_doubles_only_where_full(spark):
    keys = spark.createDataFrame([(n << 60,) for n in range(8)] + [(-1,)], "key long")
    depth, slots = exact_dedup.directory(keys, 2)
    buckets = dict(slots)
    assert depth == 3 and sorted(buckets) == list(range(8))
    assert len({buckets[s] for s in (4, 5, 6, 7)}) == 1 and len({buckets[s] for s in (0, 1, 2, 3)}) == 4


def _shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    texts = sorted({t or "" for _, t in rows})
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    of = dict(zip(texts, group, strict=True))
    return [(i, len(_shingles(t)), i if not _shingles(t) else _least(j for j, u in rows if of[u or ""] == of[t or ""])) for i, t in rows]


def test_near_duplicates(spark, monkeypatch):
    rows = documents()
    docs = frame(spark, rows)
    want = _components(rows)
    assert sorted_rows(ngram_join.find_near_duplicates(docs).collect()) == sorted_rows(want)
    monkeypatch.setattr(ngram_join, "ROWS", 4)  # many blocks of rows
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", 500)
    assert sorted_rows(ngram_join.find_near_duplicates(docs).collect()) == sorted_rows(want)
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(_components([(r.doc_id, r.text) for r in kept.collect()])).most_common(1)[0][1] == 1
    assert ngram_join.find_near_duplicates(docs.limit(0)).count() == 0


def _cut(rows, length):
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    for (doc, _), r in zip(rows, raw, strict=True):
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        yield doc, len(r), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark, monkeypatch):
    rows = documents()
    docs = frame(spark, rows)
    monkeypatch.setattr(repeats, "TOGETHER", 5_000)  # many chunks of texts
    for length in (200, 60, 50):
        assert sorted_rows(repeats.find_repeats(docs, length).drop("spans").collect()) == sorted_rows(_cut(rows, length))
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_links_connect_what_is_near():
    """Row blocks of few and of very many copies: only true links, and the same groups as with all of them."""
    rng = np.random.default_rng(0)

    def groups(count, pairs):
        group = list(range(count))
        for a, b in pairs:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    for trial in range(40):
        bases = [rng.choice(10**6, 80, replace=False) for _ in range(3)]
        grams = []
        for _ in range(rng.integers(2, 80)):
            copy, changed = bases[rng.integers(1 + trial % 3)].copy(), rng.integers(0, 25)
            copy[:changed] = rng.integers(0, 10**6, changed)
            grams.append(np.unique(copy))
        sizes, every = np.array(list(map(len, grams))), np.arange(len(grams))
        left, right = (every, every) if trial % 2 else (every[::2], every[1::2])
        near = lambda a, b: (both := len(np.intersect1d(grams[a], grams[b]))) * 100 >= 80 * (sizes[a] + sizes[b] - both)
        true = {(int(a), int(b)) for a in left for b in right if a != b and near(a, b)}
        found = ngram_join.linked(sizes, grams, left, right, 80)
        assert set(found) <= true and groups(len(grams), found) == groups(len(grams), true)
