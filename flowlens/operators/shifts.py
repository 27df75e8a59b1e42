"""Lasting shifts of single sensors, found from how the sensors of a network usually move together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.operators.timeseries import pca_fit, standardised_rows

ship_module(__name__)

# Added to the variance of standardised sensors, so that near copies and short training periods give stable weights.
RIDGE = 0.01


def expectation_weights(train: DataFrame, cols: Sequence[str], key: str, key_type: str = "int") -> DataFrame:
    """How to tell each column's departure from what the other columns of the same row suggest.

    One row per key: ``used, mu, sd`` to standardise a row, and ``weights`` with a list of factors per column.
    A standardised row times such a list is the column's departure, in its usual spread.
    """
    prep, parts = pca_fit(train, cols, key, len(cols), key_type)

    def solve(batches):
        for pdf in batches:
            found = []
            for values, vectors in zip(pdf["eigenvalues"], pdf["components"]):
                v = np.vstack(vectors)
                inverse = v.T @ (v / (np.maximum(values, 0) + RIDGE)[:, None])
                found.append((inverse / np.sqrt(np.diag(inverse))[:, None]).tolist())
            yield pd.DataFrame({key: pdf[key], "weights": found})

    return prep.join(parts.mapInPandas(solve, f"{key} {key_type}, weights array<array<double>>"), key)


def shift_scores(rows: DataFrame, weights: DataFrame, cols: Sequence[str], key: str, period: Sequence[str], order: str,
                 reach: int) -> DataFrame:
    """Adds ``score``: the largest lasting departure of any column around each row.

    A departure lasts if it is the median over the row and ``reach`` rows on either side in its period. Missing
    values count as usual ones. A period is one sensor file of a network, so its length is bounded by its hours.
    """
    x = F.array(*(F.col(c).cast("double") for c in cols))
    z = standardised_rows(rows.withColumn("x", x).join(weights, key))
    known = F.transform("z", lambda v: F.coalesce(v, F.lit(0.0)))
    departures = F.transform("weights", lambda w: F.aggregate(F.zip_with(w, "known", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))
    near = Window.partitionBy(*period).orderBy(order).rowsBetween(-reach, reach)
    around = z.withColumn("known", known).withColumn("departure", departures).withColumn("around", F.collect_list("departure").over(near))

    def median(i: int) -> Column:
        values = F.array_sort(F.transform("around", lambda d: d[i]))
        return F.get(values, F.floor(F.size("around") / 2).cast("int"))

    return around.select(*rows.columns, F.greatest(*(F.abs(median(i)) for i in range(len(cols)))).alias("score"))


def runs_of(rows: DataFrame, flag: str, keys: Sequence[str], order: str) -> DataFrame:
    """First and last ``order`` value of every unbroken run of flagged rows: ``keys + [start_time, end_time]``."""
    everything = Window.partitionBy(*keys).orderBy(order)
    calm = F.count_if(~F.col(flag)).over(everything.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("calm", calm).where(flag).groupBy(*keys, "calm")
            .agg(F.min(order).alias("start_time"), F.max(order).alias("end_time")).drop("calm"))
