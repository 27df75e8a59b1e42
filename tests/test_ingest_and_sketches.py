"""NetFlow line parsing, Space-Saving and Count-Min: golden cases and laws."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from flowlens.operators import sketches as sk

# Made-up NetFlow text lines for the test, one per parsing case.
LINES = [
    "Date flow start\tDurat\tProt\tSrc IP Addr:Port\tDir\tDst IP Addr:Port\tFlags\tTos\tPackets\tBytes\tFlows\tLabel",
    "2026-03-02 00:01:41.208\t0.128\tTCP\t10.0.3.6:1234\t->\t198.18.1.20:443\t.AP...\t0\t3\t3093\t1\tBackground",
    "2026-03-02 00:02:15.900\t0.000\tTCP\t10.0.3.1\t->\t198.18.1.22:123\tPA_\t0\t1\t764\t1\tLEGITIMATE",
    "2026-03-02 00:05:19.019\t0.000\tICMP\t10.0.3.2:0\t->\t198.18.1.1:0x00bb\t_FSA\t0\t1\t818\t1\tBackground",
    "2026-03-02 00:04:05.483  2.490  UDP   10.0.3.61:18523    ->    198.18.1.2:80    .AP...    0    32    30880    1    Botnet",
    "2026-03-02 00:10:31.104\t\t0.000\t\tTCP\t\t10.0.1.17:25188\t\t->\t\t198.18.1.2:53\t\tFSPA\t\t0\t\t1\t\t712\t\t1\t\tBotnet",
    "2026-03-02 00:11:00.000\t1.0\tTCP\t10.0.0.1:1",
    "2026-03-02 00:12:00.000\t1.0\tTCP\t10.0.0.1:1\t->\t10.0.0.2:2\tS_\t0\tmany\t10\t1\tBackground",
    "2026-03-02 00:13:00.000\t0.5\tTCP\t10.0.0.5:80\t->\t10.0.0.5:80\tS_\t0\t2\t120\t1\tBotnet",
]


def test_left_over_counts_raise_the_lowest_counters():
    assert sk.fill_counters(np.array([5, 3, 1]), 9).tolist() == [5, 3, 1]
    assert sk.fill_counters(np.array([5, 3, 1]), 12).tolist() == [5, 4, 3]
    assert sk.fill_counters(np.array([5, 3, 1]), 19).tolist() == [7, 6, 6]


def test_space_saving_merge_laws(spark):
    rnd = random.Random(4)
    items = [f"g{min(int(rnd.expovariate(0.3)), 40)}" for _ in range(3000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(items)], "pos long, gram string")
    true = {}
    for x in items:
        true[x] = true.get(x, 0) + 1
    for shard in (3000, 400, 77):
        got = sk.space_saving(df, "gram", "pos", [5, 12], shard_rows=shard, fanin=4).collect()
        for k in (5, 12):
            rows = [r for r in got if r.k == k]
            assert len(rows) <= k and sum(r["count"] for r in rows) == len(items)
            for r in rows:
                assert r["count"] - r.error <= true[r.gram] <= r["count"] <= true[r.gram] + math.ceil(len(items) / k)
            for x, c in true.items():
                if c > len(items) / k:
                    assert x in {r.gram for r in rows}


def test_count_min_merge_and_bound(spark):
    items = spark.createDataFrame([(f"i{i % 37}", i) for i in range(2000)], "item string, i long")
    whole = {(r.row, r.bucket): r["count"] for r in sk.cms_build(sk.item_counts(items, "item"), "item", 16, 4).collect()}
    halves = {}
    for part in (items.filter(F.col("i") < 700), items.filter(F.col("i") >= 700)):
        for r in sk.cms_build(sk.item_counts(part, "item"), "item", 16, 4).collect():
            halves[(r.row, r.bucket)] = halves.get((r.row, r.bucket), 0) + r["count"]
    assert halves == whole
    counts = sk.item_counts(items, "item")
    est = {r.item: r.estimate for r in sk.cms_estimate(sk.cms_build(counts, "item", 16, 4), counts, "item", 16, 4).collect()}
    for r in counts.collect():
        assert est[r.item] >= r.n
    assert sk.cms_shape(0.01, 0.999) == (200, 10)


def test_reservoir_nested_and_exact_size(spark):
    df = spark.range(5000).withColumnRenamed("id", "flow_id")
    small = {r.flow_id for r in sk.reservoir_sample(df, 100, "flow_id", 7).collect()}
    large = {r.flow_id for r in sk.reservoir_sample(df.repartition(13), 1000, "flow_id", 7).collect()}
    assert len(small) == 100 and len(large) == 1000 and small <= large


def test_space_saving_per_key_with_offset_positions(spark):
    rnd = random.Random(8)
    rows = [(key, 6300 + i, f"x{min(int(rnd.expovariate(0.5)), 15)}") for key in ("a", "b") for i in range(900)]
    df = spark.createDataFrame(rows, "key string, pos long, gram string")
    got = sk.space_saving(df, "gram", "pos", [6], shard_rows=50, fanin=4, keys=["key"], key_types="key string").collect()
    for key in ("a", "b"):
        true = {}
        for k_, _, g in rows:
            if k_ == key:
                true[g] = true.get(g, 0) + 1
        mine = [r for r in got if r.key == key]
        assert len(mine) <= 6 and len({r.gram for r in mine}) == len(mine)
        assert sum(r["count"] for r in mine) == 900
        for r in mine:
            assert r["count"] - r.error <= true[r.gram] <= r["count"]
