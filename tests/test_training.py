"""Training pairs against a plain replay of a small log; all IDs and names are made up."""

import datetime
import random

import pytest

from entigraph.operators.training import training_pairs


def plain(judgements, statements):
    """Replay the log one judgement at a time and compare whole clusters."""
    last = {}
    for i, a, b, judgement, at, deleted in judgements:
        pair = tuple(sorted((a, b)))
        if deleted is None and (pair not in last or (at, i) > last[pair][:2]):
            last[pair] = (at, i, judgement, pair)
    clusters = {}
    for _, i, judgement, (a, b) in sorted(last.values()):
        if judgement == "no_judgement" or a == b:
            continue
        left, right = clusters.get(a, frozenset([a])), clusters.get(b, frozenset([b]))
        if left != right:
            sides = [[s for s in statements if s[0] in side] for side in (left, right)]
            if all(sides):
                held = [{(t, v.lower()) for _, t, v in side if t in ("name", "country")} for side in sides]
                both = {t for t, _ in held[0]} & {t for t, _ in held[1]}
                yield i, left, right, judgement == "positive", {t: sum(u == t for u, _ in held[0] & held[1]) for t in both}
        if judgement == "positive":
            for x in left | right:
                clusters[x] = left | right


@pytest.mark.parametrize("block", [3, 20, 1000])
def test_sides_are_clusters_just_before_the_judgement(spark, block):
    rng = random.Random(block)
    ids = [f"e{n}" for n in range(40)]
    start = datetime.datetime(2024, 1, 1)
    kinds = ["positive"] * 5 + ["negative", "unsure", "no_judgement"]
    judgements = []
    for i in range(90):
        a, b = rng.choices(ids, k=2)
        judgements.append((i, a, b, rng.choice(kinds), start + datetime.timedelta(hours=rng.randrange(60)), start if i % 11 == 0 else None))
    statements = [(rng.choice(ids[5:]), rng.choice(["name", "country", "text"]), rng.choice(["Ab", "aB", "cd", "ef", "gh"])) for _ in range(60)]
    log = spark.createDataFrame(judgements, "id long, source string, target string, judgement string, created_at timestamp, deleted_at timestamp")
    rel = spark.createDataFrame(statements, "entity_id string, prop_type string, value string")
    found = {r.judgement_id: r for r in training_pairs(rel, log, block).collect()}
    want = list(plain(judgements, statements))
    assert sorted(found) == sorted(i for i, *_ in want)
    for i, left, right, same, agreement in want:
        row = found[i]
        assert row.left_cluster in left and row.right_cluster in right and row.same == same and row.agreement == agreement


def test_empty_log(spark):
    log = spark.createDataFrame([], "id long, source string, target string, judgement string, created_at timestamp, deleted_at timestamp")
    assert training_pairs(spark.createDataFrame([], "entity_id string, prop_type string, value string"), log).count() == 0
