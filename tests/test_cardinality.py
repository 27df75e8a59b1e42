"""Distinct values and null cells per column, over values that are easily taken for one another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators.stats import column_cardinality


def test_equal_values_count_once(spark):
    # made up: the two hours that a clock in Berlin shows twice, whole numbers that no double can tell apart, nearly equal text
    times = [dt.datetime(2024, 10, 27, h, tzinfo=dt.timezone.utc) for h in (0, 1)] * 2 + [None]
    rows = list(zip([1, 1, 1, 1, None], times, [0.0, -0.0, float("nan"), float("nan"), 0.1 + 0.2], [2 ** 60, 2 ** 60 + 1, None, None, 7],
                    ["a", "A", "a ", "", None], [None] * 5))
    df = spark.createDataFrame(rows, "g int, time timestamp, real double, whole long, text string, none string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = column_cardinality(df, ["g"], df.columns[1:])
        got = {(r.g, r.column): (r.distinct, r.nulls) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(1, "time"): (2, 0), (1, "real"): (2, 0), (1, "whole"): (2, 2), (1, "text"): (4, 0), (1, "none"): (0, 4),
                   (None, "time"): (0, 1), (None, "real"): (1, 0), (None, "whole"): (1, 0), (None, "text"): (0, 1), (None, "none"): (0, 1)}
    assert not column_cardinality(df.where("false"), ["g"], ["text"]).collect()


def test_grouped_rows_stay_narrow(spark):
    df = spark.range(9).select(F.lit(1).alias("g"), *(F.col("id").alias(f"c{k}") for k in range(30)))
    plan = column_cardinality(df, ["g"], df.columns[1:])._jdf.queryExecution().optimizedPlan()
    widths = [len(line.split("Aggregate [", 1)[1].split("]")[0].split(",")) for line in plan.toString().splitlines() if "Aggregate [" in line]
    assert widths and max(widths) < 10
