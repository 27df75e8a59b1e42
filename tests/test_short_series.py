"""Short series: one block a key gives the same windows as several, and detectors judge several periods at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.operators import timeseries as ts
from flowlens.operators.sequences import sequence_positions, sequence_windows
from flowlens.plans import sensors


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_one_block_equals_many(spark):
    # keys and orders without a value are left out, but still take up a position
    data = [(k, t * 3, f"v{t}") for k in ("a", "b", None) for t in range(11)] + [("a", None, "x"), ("c", 5, "only")]
    df = spark.createDataFrame(data, "k string, t long, v string")
    for n, least in ((3, None), (3, 1), (1, None), (20, 2)):
        one, many = (sequence_windows(df, ["k"], "t", "v", n, block_size=size, min_len=least) for size in (None, 7))
        assert one.schema.simpleString() == many.schema.simpleString()
        assert rows(one) == rows(many)
    one, many = (sequence_positions(df, ["k"], "t", block_size=size, length="n") for size in (None, 7))
    assert rows(one) == rows(many) and one.count() == 23


def test_periods_judged_together_equal_each_by_itself(spark, mid_dir):
    files = [ts.TEST_FILE, ts.UNLABELLED_FILE]
    series = stored(sensors.series_rows(spark, mid_dir, ts.SENSOR_COLUMNS), "series")

    def ar(*given):
        return sensors._ar_detection(spark, mid_dir, *given)[1].select("network_id", "sensor", "source_file", "ts", "residual", "alarm")

    def sax(*given):
        return sensors.sensor_sax_detection(spark, mid_dir, *given)

    def pca(*given):
        return sensors.sensor_pca_detection(spark, mid_dir, *given)

    for judge, given in ((ar, [series]), (sax, [series]), (pca, [])):
        both = judge(files, *given)
        assert {r[0] for r in both.select("source_file").distinct().collect()} == set(files)
        each = judge(files[:1]).union(judge(files[1:]))
        near = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in both.dtypes]
        assert rows(both.select(near)) == rows(each.select(near))
    assert rows(sax(files[:1]).drop("source_file")) == rows(sax())


def test_symbols_of_a_sensor_are_shuffled_twice(spark, mid_dir):
    series = stored(sensors.series_rows(spark, mid_dir, ts.SENSOR_COLUMNS), "series")
    found = sensors.sensor_sax_detection(spark, mid_dir, [ts.TEST_FILE, ts.UNLABELLED_FILE], series)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1  # with the mean and spread of each sensor
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_residuals_keep_columns_of_the_predicted_point(spark):
    points = spark.createDataFrame([("a", t, float(t * t), f"at {t}") for t in range(5)], "k string, t long, y double, name string")
    fits = spark.createDataFrame([("a", 2, j, c) for j, c in enumerate((2.0, 2.0, -1.0))], "k string, p int, j int, coef double")
    found = ts.ar_residuals(points, fits, ["k"], "t", "y", 2, carry=["name"]).collect()
    assert sorted((r.last_order, r.name, r.residual) for r in found) == [(t, f"at {t}", 0.0) for t in (2, 3, 4)]
