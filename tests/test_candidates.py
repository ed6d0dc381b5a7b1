"""Candidate pairs found through score bounds equal those of all pairs; names are made up."""

import random

import pytest
from pyspark.sql import functions as F

from entigraph.operators import resolution
from entigraph.sources.statements import latest


def people(spark):
    """Names from a skewed vocabulary, some with identifiers, and one entity with very many names."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(120)]
    rows = []
    for n in range(250):
        for _ in range(rng.randint(1, 2)):
            rows.append((f"e{n}", "name", "name", " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(120)], k=rng.randint(1, 4)))))
        if n % 3 == 0:
            rows.append((f"e{n}", "taxNumber", "identifier", str(rng.randint(1, 40))))
    rows += [("big", "name", "name", w) for w in words[10:100]]
    return spark.createDataFrame([(i, None, "Person", p, t, v) for i, p, t, v in rows], "entity_id string, canonical_id string, schema string, prop string, prop_type string, value string")


@pytest.mark.parametrize("limit", [5, 60, 100_000])
def test_bounds_lose_no_pair(spark, limit):
    rel = people(spark)
    judged = resolution.candidate_pairs(rel, 3).select("left_id", "right_id")
    want = resolution.candidate_pairs(rel, limit, judged=judged, first=10**6).collect()
    assert resolution.candidate_pairs(rel, limit, judged=judged, first=1).collect() == want
    assert len(want) >= min(limit, 1000)


def test_high_bounds_build_few_pairs(spark, monkeypatch):
    rel = people(spark)
    built = []
    join = resolution._block_join
    monkeypatch.setattr(resolution, "_block_join", lambda *a: built.append(join(*a)) or built[-1])
    tokens = resolution.weighted_tokens(rel)
    tokens = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("held")), "token")
    every = resolution.pairs_above(tokens, 0.0)
    high = resolution.pairs_above(tokens, 12.0)
    assert sorted(high.collect()) == sorted(every.where("score >= 12").collect())
    assert built[1].count() < built[0].count() / 3


def test_letters_rule_out_names(spark, sf001):
    """The bound never exceeds the edit distance and rules out most names that differ."""
    names = latest(spark.read.parquet(f"{sf001}/statements.parquet")).where("prop = 'name'").select(F.lower("value").alias("a")).distinct().orderBy("a").limit(120)
    pairs = names.crossJoin(names.select(F.col("a").alias("b")))
    bound = resolution._least_edits(resolution._letter_groups(F.col("a")), resolution._letter_groups(F.col("b")))
    pairs = pairs.select(bound.alias("bound"), F.levenshtein("a", "b").alias("edits"), (0.4 * F.greatest(F.length("a"), F.length("b"))).alias("most"))
    wrong, apart, out = pairs.agg(F.count_if(F.expr("bound > edits")), F.count_if(F.expr("edits > most")), F.count_if(F.expr("bound > most"))).first()
    assert wrong == 0 and out > apart / 3
