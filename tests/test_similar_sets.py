"""Groups of similar sets against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.graph import components
from flowlens.operators.similarity import similar_set_groups
from flowlens.plans import similarity


def plain_groups(sets, threshold):
    """The smallest id that chains of similar sets lead to, by comparing all pairs."""
    group = {k: k for k in sets}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {k: find(k) for k in sets}


@pytest.mark.parametrize("threshold, block", [(0.5, 1000), (0.5, 7), (0.8, 20), (1 / 3, 1000)])
def test_groups_equal_all_pairs(spark, threshold, block):
    rng = random.Random(4)
    sets = {k: frozenset(rng.choices(range(40), [1 / (i + 1) for i in range(40)], k=rng.randint(1, 12))) for k in range(300)}
    rows = spark.createDataFrame([(k, [f"g{i}" for i in s]) for k, s in sets.items()], "id long, items array<string>")
    assert {r.id: r.group_id for r in similar_set_groups(rows, threshold, block).collect()} == plain_groups(sets, threshold)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_connections(spark, request, folder):
    folder = request.getfixturevalue(folder)
    profiles = similarity.presence_profiles(spark, folder).groupBy("conn_a", "conn_b").agg(F.collect_set("gram").alias("g")).collect()
    want = plain_groups({(r.conn_a, r.conn_b): frozenset(r.g) for r in profiles}, 0.5)
    rows = similarity.similar_connection_groups(spark, folder).collect()
    assert {(r.conn_a, r.conn_b): (r.group_a, r.group_b) for r in rows} == want and len(rows) == len(want)
    assert all(r.group_size == list(want.values()).count((r.group_a, r.group_b)) for r in rows)
    assert 1 < len(set(want.values())) < len(want)


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(300) if k % 100 != 99] + [(500, 400), (400, 450)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: k // 100 * 100 for k in range(300)} | {400: 400, 450: 400, 500: 400}
