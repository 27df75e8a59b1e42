"""Exact rank cuts and first-seen codes: golden cases and a brute-force comparison."""

from __future__ import annotations

import math
import random

from flowlens.operators.encode import bin_by_cuts, first_seen_codes, rank_cuts


def _cuts_brute(values, bins):
    s = sorted(values)
    n = len(s)
    return [s[min(math.ceil(i * n / bins), n - 1)] for i in range(1, bins)]


def test_rank_cuts_golden(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 7)], "v long")
    assert rank_cuts(df, "v", 3) == [3, 5]
    got = [r.b for r in df.orderBy("v").select(bin_by_cuts("v", [3, 5]).alias("b")).collect()]
    assert got == [0, 0, 0, 1, 1, 2]
    ties = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 1, 9]], "v long")
    assert rank_cuts(ties, "v", 3) == [1, 1]
    got = [r.b for r in ties.orderBy("v").select(bin_by_cuts("v", [1, 1]).alias("b")).collect()]
    assert got == [0, 0, 0, 0, 0, 2]


def test_rank_cuts_match_brute_force_with_many_values(spark):
    rnd = random.Random(9)
    values = [int(rnd.paretovariate(1.2) * 3) for _ in range(20000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    kept = [v for v in values if v is not None]
    for bins in (2, 3, 7):
        assert rank_cuts(df, "v", bins) == _cuts_brute(kept, bins)


def test_first_seen_codes(spark):
    df = spark.createDataFrame([(1, "udp"), (2, "tcp"), (3, "udp"), (4, "icmp")], "o long, p string")
    got = {r.p: r.code for r in first_seen_codes(df, "p", "o").collect()}
    assert got == {"udp": 0, "tcp": 1, "icmp": 2}
