"""Time-series operators: known coefficients are recovered, and the golden cases hold."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from flowlens.operators import timeseries as ts


def _series(values, key="s"):
    return [(key, i, float(v)) for i, v in enumerate(values)]


def test_ar_least_squares_recovers_coefficients(spark):
    rng = np.random.default_rng(11)
    rows = []
    for key, (c, a1, a2) in {"a": (1.0, 0.6, -0.3), "b": (-2.0, 0.2, 0.5)}.items():
        x = np.zeros(4000)
        for t in range(2, len(x)):
            x[t] = c + a1 * x[t - 1] + a2 * x[t - 2] + rng.normal()
        rows += _series(x, key)
    df = spark.createDataFrame(rows, "k string, t long, v double")
    coefs = {(r.k, r.j): r.coef for r in ts.fit_ar(df, ["k"], "t", "v", [2], "k string").collect()}
    assert abs(coefs[("a", 1)] - 0.6) < 0.05 and abs(coefs[("a", 2)] + 0.3) < 0.05
    assert abs(coefs[("b", 1)] - 0.2) < 0.05 and abs(coefs[("b", 2)] - 0.5) < 0.05


def test_ar_singular_series_gives_no_rows(spark):
    df = spark.createDataFrame(_series([3.0] * 50), "k string, t long, v double")
    assert ts.fit_ar(df, ["k"], "t", "v", [1, 2], "k string").count() == 0


def test_arma_recovers_moving_average_term():
    rng = np.random.default_rng(5)
    e = rng.normal(size=6000)
    x = np.zeros(6000)
    for t in range(1, len(x)):
        x[t] = 0.5 + 0.6 * x[t - 1] + e[t] + 0.3 * e[t - 1]
    const, phi, theta, *_ = ts.arma_hannan_rissanen(x, 1, 1)
    assert abs(phi[0] - 0.6) < 0.05 and abs(theta[0] - 0.3) < 0.06


def test_pacf_matches_yule_walker_solution():
    rng = np.random.default_rng(2)
    x = rng.normal(size=500).cumsum()
    x = x - x.mean()
    r = [float(np.sum(x[k:] * x[:len(x) - k]) / np.sum(x * x)) for k in range(6)]
    got = ts.durbin_levinson(r)
    for k in range(1, 6):
        mat = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        want = np.linalg.solve(mat, np.array(r[1:k + 1]))[-1]
        assert abs(got[k] - want) < 1e-9


def test_pacf_of_many_series_needs_no_group_per_series(spark):
    given = {"a": [1.0, 0.5, 0.1], "b": [1.0, -0.3], "c": [None, None], None: [1.0, 0.2]}
    rows = [(key, lag, r) for key, values in given.items() for lag, r in reversed(list(enumerate(values)))]
    found = ts.pacf(spark.createDataFrame(rows, "k string, lag int, acf double"), ["k"], "k string")
    assert "InPandas" in (plan := found._jdf.queryExecution().toString()) and "FlatMapGroups" not in plan
    got = {(r.k, r.lag): r.pacf for r in found.collect()}
    assert got == {(key, lag): v for key, values in given.items() for lag, v in enumerate(ts.durbin_levinson(values))}


def test_moving_average_golden(spark):
    # 1, 2, 4, 8 with a window of 2 predicts 1.5 and 3
    df = spark.createDataFrame(_series([1, 2, 4, 8]), "k string, t long, v double")
    wins = ts.lag_windows(df, ["k"], "t", "v", 2).filter(F.size("items") == 3).collect()
    preds = sorted((sum(w["items"][:2]) / 2, w["items"][2]) for w in wins)
    assert preds == [(1.5, 4.0), (3.0, 8.0)]
    assert np.mean([(y - p) ** 2 for p, y in preds]) == 15.625


def test_overlapping_windows_flag_each_reading_once(spark):
    hour = dt.datetime(2025, 1, 1)
    readings = spark.createDataFrame([(i, 1, "f", hour + dt.timedelta(hours=i)) for i in range(10)],
                                     "rid long, network_id int, source_file string, ts timestamp")
    windows = spark.createDataFrame([(1, "f", hour + dt.timedelta(hours=2), hour + dt.timedelta(hours=5)),
                                     (1, "f", hour + dt.timedelta(hours=4), hour + dt.timedelta(hours=6)),
                                     (2, "f", hour, hour + dt.timedelta(hours=9))],
                                    "network_id int, source_file string, start_time timestamp, end_time timestamp")
    out = ts.flag_in_intervals(readings, windows, ["network_id", "source_file"], "ts", "hit").collect()
    assert len(out) == 10
    assert sorted(r.rid for r in out if r.hit) == [2, 3, 4, 5, 6]


def test_sax_symbol_breakpoints(spark):
    df = spark.createDataFrame([(-1.0,), (-0.3,), (0.0,), (0.3,), (0.9,)], "v double")
    got = [r.s for r in df.select(ts.sax_symbol("v", 5).alias("s")).collect()]
    assert got == [0, 1, 2, 3, 4]


def test_constant_series_has_no_autocorrelation(spark):
    df = spark.createDataFrame([("s", k, 0.1) for k in range(97)], "key string, t int, v double")
    rows = ts.acf(df, ["key"], "t", "v", 5).collect()
    assert len(rows) == 6 and all(r["acf"] is None for r in rows)


def test_arma_orders_are_compared_over_the_same_points(spark):
    noise = np.random.default_rng(5).normal(size=300)
    df = spark.createDataFrame([("s", k, float(v)) for k, v in enumerate(noise)], "key string, t int, v double")
    fits = ts.fit_arma(df, ["key"], "t", "v", [(0, 0), (1, 0), (3, 2)], "key string").select("p", "points").distinct().collect()
    assert {r["p"]: r["points"] for r in fits} == {0: 297, 1: 297, 3: 297}
