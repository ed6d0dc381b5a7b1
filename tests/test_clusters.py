"""Connected components on long chains, hubs and odd edges."""

import random

import pytest

from entigraph.operators.clusters import connected_components


def _components(spark, edges):
    return {r.node: r.comp for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}


@pytest.mark.parametrize("ids", [list(range(70, 0, -1)), random.Random(3).sample(range(10_000), 10_000)])
def test_long_chain(spark, ids):
    found = _components(spark, list(zip(ids, ids[1:])))
    assert len(found) == len(ids) and set(found.values()) == {min(ids)}


def test_hub_loops_and_nulls(spark):
    edges = [(5, n) for n in range(6, 60)] + [(7, 7), (100, 101), (101, 100), (None, 3), (3, None), (9, 2)]
    found = _components(spark, edges)
    assert found == {n: 2 for n in [2, *range(5, 60)]} | {100: 100, 101: 100}


def test_no_edges(spark):
    assert _components(spark, []) == {}
