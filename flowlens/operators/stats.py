"""Aggregations and summary statistics over flows and sensor columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, LongType, TimestampType


# One of these holds a cell's value, by the type of its column.
CELL_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def _cell(df: DataFrame, col: str) -> Column:
    """The column's value under one of ``CELL_TYPES``, without loss; the others are null."""
    dtype, value = df.schema[col].dataType, F.col(col)
    if isinstance(dtype, TimestampType):
        dtype, value = LongType(), F.unix_micros(col)
    kind = "real" if isinstance(dtype, (DoubleType, FloatType)) else "whole" if isinstance(dtype, IntegralType) else "text"
    return F.struct(*[(value if k == kind else F.lit(None)).cast(t).alias(k) for k, t in CELL_TYPES.items()])


def column_cardinality(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values and null cells of each column per group: ``by + [column, distinct, nulls]``.

    The different values of a column are grouped as narrow rows, one value each. Several distinct counts in one
    aggregation would instead hold a row as wide as the table for each value.
    """
    cells = df.select(*by, F.posexplode(F.array(*[_cell(df, c) for c in cols])).alias("_place", "_cell")).select(*by, "_place", "_cell.*")
    values = cells.groupBy(*by, "_place", *CELL_TYPES).agg(F.count(F.lit(1)).alias("_n"))
    missing = reduce(and_, (F.col(k).isNull() for k in CELL_TYPES))
    counts = values.groupBy(*by, "_place").agg(
        F.count_if(~missing).alias("distinct"), F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("nulls"))
    return counts.select(*by, F.get(F.array(*map(F.lit, cols)), F.col("_place")).alias("column"), "distinct", "nulls")


def value_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Frequency of each value of each column per group: ``by + [column, value, n]``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    return (df.select(*by, pairs.alias("p")).select(*by, "p.column", "p.value")
            .groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n")))


def measure_stats(df: DataFrame, by: Sequence[str], measures: dict) -> DataFrame:
    """n, mean, population std and sample std of each named measure per group.

    ``measures`` maps an output measure name to a source column.
    """
    longf = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(src).cast("double").alias("v"))
        for name, src in measures.items()])).alias("m")).select(*by, "m.measure", "m.v")
    return longf.groupBy(*by, "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("std_pop"), F.stddev_samp("v").alias("std_samp"))


def category_shares(df: DataFrame, group: str, category: str, categories: DataFrame | None = None) -> DataFrame:
    """Share of each category among each group's rows, zero-filled, with its sample std.

    ``std = sqrt(p (1 - p) n / (n - 1))``, the sample std of the category's 0/1 indicator; null for n = 1.
    Returns ``[group, category, count, total, share, std]``: ``count`` rows of the group in the category,
    ``total`` the group's rows.
    """
    counts = df.groupBy(group, category).agg(F.count(F.lit(1)).alias("c"))
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("total"))
    cats = categories if categories is not None else df.select(category).distinct()
    grid = totals.crossJoin(F.broadcast(cats))
    joined = grid.join(counts, [group, category], "left").fillna(0, ["c"])
    share = F.col("c") / F.col("total")
    std = F.when(F.col("total") > 1, F.sqrt(share * (1 - share) * F.col("total") / (F.col("total") - 1)))
    return joined.select(group, category, F.col("c").cast("long").alias("count"), "total",
                         share.alias("share"), std.alias("std"))


def exact_quantile(values: str, q: float):
    """Linear-interpolated quantile at position q * (count - 1), exact (Spark's ``percentile``)."""
    return F.percentile(F.col(values), F.lit(q))


def describe(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per group and column (nulls skipped)."""
    longf = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("m")
    ).select(*by, "m.column", "m.v").filter(F.col("v").isNotNull())
    return longf.groupBy(*by, "column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), exact_quantile("v", 0.25).alias("q25"),
        exact_quantile("v", 0.5).alias("q50"), exact_quantile("v", 0.75).alias("q75"),
        F.max("v").alias("max"))


def top_k_per_key(counts: DataFrame, keys: Sequence[str], item: str, count: str, k: int) -> DataFrame:
    """The k most frequent items per key, ties by item ascending; adds ``rank`` (1-based)."""
    w = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
