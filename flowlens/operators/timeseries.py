"""Sensor time series: labelling, long form, ordered series, autoregression, SAX and PCA residuals.

Every operator takes key columns, so that all series of all networks are processed in one job.
Work that needs a whole series in order (lags, moving windows, n-grams) uses the windows of
``flowlens.operators.sequences``. A series is the hours of one sensor, so it is short. Numerical
solves that need a small dense matrix (least squares, Durbin-Levinson, eigen-decomposition) run on
aggregated moments, one small group per series or network, in Python workers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from operator import mul
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.small import broadcast_if_small
from flowlens.functions.workers import ship_module
from flowlens.operators.sequences import sequence_positions, sequence_windows

ship_module(__name__)

# Sensor columns of the readings table, in table order: tank levels, pump flows, pump states,
# valve flow and state, junction pressures.
SENSOR_COLUMNS = ([f"l_t{i}" for i in range(1, 8)] + [f"f_pu{i}" for i in range(1, 12)]
                  + [f"s_pu{i}" for i in range(1, 12)] + ["f_v2", "s_v2"] + [f"p_j{i}" for i in range(1, 13)])
TANK_COLUMNS = [f"l_t{i}" for i in range(1, 8)]
TRAIN_FILE = "train_clean.csv"
TEST_FILE = "train_labelled.csv"
UNLABELLED_FILE = "test_unlabelled.csv"
SINGULAR_COND = 1e12


# ----------------------------------------------------------------------------- labelling and shape

def parse_hour(col: str) -> Column:
    """Parse ``dd/MM/yy HH`` text as a UTC timestamp, whatever the session time zone."""
    return F.to_timestamp(F.concat(F.col(col), F.lit(" +0000")), "dd/MM/yy HH Z")


def disjoint_intervals(intervals: DataFrame, keys: Sequence[str], start: str = "start_time",
                       end: str = "end_time") -> DataFrame:
    """Merge overlapping inclusive intervals per key into disjoint ones ``keys + [start, end]``.

    The interval table is small (a few per key); merging it lets a reading match at most one interval,
    so labelling needs no de-duplication of the large side.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def flag_in_intervals(df: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, out: str,
                      start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Adds boolean ``out``: ts lies in some interval of the same keys, both ends inclusive.

    Overlapping intervals are merged first, so each row matches at most once and keeps its identity.
    """
    keys = list(keys)
    merged = disjoint_intervals(intervals.select(*keys, start, end), keys, start, end)
    merged = broadcast_if_small(merged.select(*[F.col(k).alias(f"_w_{k}") for k in keys],
                                              F.col(start).alias("_w_start"), F.col(end).alias("_w_end")))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_w_{k}")
        cond = c if cond is None else cond & c
    cond = cond & (F.col(ts) >= F.col("_w_start")) & (F.col(ts) <= F.col("_w_end"))
    joined = df.join(merged, cond, "left")
    return joined.withColumn(out, F.col("_w_start").isNotNull()).drop(
        *[f"_w_{k}" for k in keys], "_w_start", "_w_end")


def labelled_wide(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Wide readings with ``ts`` (UTC) and ``attack``: att_flag = 1 or inside a known attack window."""
    wide = readings.withColumn("ts", parse_hour("datetime"))
    flagged = flag_in_intervals(wide, windows, ["network_id", "source_file"], "ts", "_in_window")
    attack = F.coalesce(F.col("att_flag") == 1, F.lit(False)) | F.col("_in_window")
    return flagged.withColumn("attack", attack).drop("_in_window")


def to_long(wide: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """One row per reading and non-null sensor value:
    ``reading_id, sensor, network_id, source_file, ts, value, attack``."""
    ids = ["reading_id", "network_id", "source_file", "ts", "attack"]
    longf = wide.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ids, list(columns), "sensor", "value")
    return longf.filter(F.col("value").isNotNull()).select(
        "reading_id", F.lower("sensor").alias("sensor"), "network_id", "source_file", "ts", "value", "attack")


def dedupe_hours(longf: DataFrame) -> DataFrame:
    """Keep, per (network, sensor, file, ts), the value of the smallest reading_id (a partial aggregate)."""
    return longf.groupBy("network_id", "sensor", "source_file", "ts").agg(
        F.min("reading_id").alias("reading_id"),
        F.min_by("value", "reading_id").alias("value"),
        F.min_by("attack", "reading_id").alias("attack"))


def with_positions(series: DataFrame, keys: Sequence[str], length: str | None = None) -> DataFrame:
    """Adds ``t`` (epoch seconds of ts) and ``idx``, the 0-based position in ts order within keys,
    and with ``length`` the series length under that name."""
    placed = sequence_positions(series, list(keys), "ts", block_size=None, length=length)
    return placed.withColumn("t", F.unix_seconds("ts")).withColumnRenamed("pos", "idx")


# ----------------------------------------------------------------------------- standardisation

def series_stats(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Mean and population std per key ``keys + [mean, std]`` (one small row per series)."""
    return df.groupBy(*keys).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))


def standardise(df: DataFrame, stats: DataFrame, keys: Sequence[str], value: str = "value",
                out: str = "z") -> DataFrame:
    """Adds ``out = (value - mean) / std`` from per-key stats; 0 for std 0, null without stats."""
    joined = df.join(broadcast_if_small(stats), list(keys), "left")
    z = F.when(F.col("std") == 0, F.lit(0.0)).otherwise((F.col(value) - F.col("mean")) / F.col("std"))
    return joined.withColumn(out, z).drop("mean", "std")


# ----------------------------------------------------------------------------- PAA and SAX

def normal_breakpoints(alphabet: int) -> list[float]:
    """Standard-normal quantiles at i / alphabet, i = 1 .. alphabet - 1."""
    nd = NormalDist()
    return [nd.inv_cdf(i / alphabet) for i in range(1, alphabet)]


def paa(df: DataFrame, keys: Sequence[str], value: str, segments: int, out: str = "paa") -> DataFrame:
    """Segment means expanded back to each row. Needs ``idx`` and ``n`` (series length) columns.

    segment = floor(idx * segments / n), so every row belongs to a segment.
    """
    seg = F.floor(F.col("idx") * F.lit(segments) / F.col("n")).cast("int")
    with_seg = df.withColumn("segment", seg)
    w = Window.partitionBy(*keys, "segment")
    return with_seg.withColumn(out, F.avg(value).over(w))


def sax_symbol(col: Column | str, alphabet: int) -> Column:
    """Number of equiprobable standard-normal breakpoints at or below the value (0 .. alphabet - 1)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for b in normal_breakpoints(alphabet):
        expr = expr + F.when(c >= F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def with_lengths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``n``, the number of rows per key (a small per-series table joined back)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return df.join(broadcast_if_small(counts), list(keys))


# ----------------------------------------------------------------------------- autoregression

def lag_windows(series: DataFrame, keys: Sequence[str], order: str, value: str, max_lag: int) -> DataFrame:
    """Windows of up to max_lag + 1 consecutive values starting at each position (at least 2 values)."""
    return sequence_windows(series, keys, order, value, max_lag + 1, min_len=min(2, max_lag + 1))


def ar_moments(windows: DataFrame, keys: Sequence[str], orders: Sequence[int]) -> DataFrame:
    """Sums of products needed by the least-squares AR fits of each order, one row per series.

    For order p, a window holding at least p + 1 values contributes v = (1, x_s, ..., x_{s+p}); the
    row holds ``m{p}_{a}_{b}`` = sum of v_a * v_b for a <= b. All of it is one partial aggregation.
    """
    aggs = []
    for p in orders:
        ok = F.size("items") > p
        v = [F.lit(1.0)] + [F.get(F.col("items"), i) for i in range(p + 1)]
        for a in range(p + 2):
            for b in range(a, p + 2):
                aggs.append(F.sum(F.when(ok, v[a] * v[b])).alias(f"m{p}_{a}_{b}"))
    return windows.groupBy(*keys).agg(*aggs)


def solve_ar(moments: pd.DataFrame, keys: Sequence[str], orders: Sequence[int]) -> pd.DataFrame:
    """Least-squares AR coefficients from moments: rows ``keys, p, j, coef, sigma2`` (j = 0 is the constant).

    The regressors of order p are (1, x_{t-1}, ..., x_{t-p}) for target x_t. Singular designs give no rows.
    """
    out = []
    for _, row in moments.iterrows():
        for p in orders:
            size = p + 2
            m = np.zeros((size, size))
            for a in range(size):
                for b in range(a, size):
                    val = row.get(f"m{p}_{a}_{b}")
                    m[a, b] = m[b, a] = 0.0 if val is None or pd.isna(val) else float(val)
            count = m[0, 0]
            if count <= p + 1:
                continue
            # regressor k (k = 0 constant, k = j lag j) sits at index 0 or p + 1 - j of v; target at p + 1
            idx = [0] + [p + 1 - j for j in range(1, p + 1)]
            xtx = m[np.ix_(idx, idx)]
            xty = m[idx, p + 1]
            if not np.all(np.isfinite(xtx)) or np.linalg.cond(xtx) > SINGULAR_COND:
                continue
            coef = np.linalg.solve(xtx, xty)
            sse = m[p + 1, p + 1] - 2 * coef @ xty + coef @ xtx @ coef
            sigma2 = max(float(sse), 0.0) / count
            for j, c in enumerate(coef):
                out.append([*(row[k] for k in keys), p, j, float(c), sigma2])
    return pd.DataFrame(out, columns=[*keys, "p", "j", "coef", "sigma2"])


def fit_ar(series: DataFrame, keys: Sequence[str], order: str, value: str, orders: Sequence[int],
           key_types: str) -> DataFrame:
    """Least-squares AR(p) fits with a constant for each key and order: ``keys + [p, j, coef, sigma2]``."""
    keys = list(keys)
    orders = [int(p) for p in orders]
    moments = ar_moments(lag_windows(series, keys, order, value, max(orders)), keys, orders)
    schema = f"{key_types}, p int, j int, coef double, sigma2 double"

    def run(batches):
        for pdf in batches:
            yield solve_ar(pdf, keys, orders)

    return moments.mapInPandas(run, schema)


def ar_residuals(series: DataFrame, coefs: DataFrame, keys: Sequence[str], order: str, value: str,
                 p: int, carry: Sequence[str] = ()) -> DataFrame:
    """One-step AR(p) predictions from each point's own p predecessors: adds residual = x_t - prediction.

    Returns ``keys + [first_order, last_order, actual, prediction, residual]``; last_order is the
    predicted point's order value. ``carry`` names further columns to keep of that point.
    """
    keys = list(keys)
    points = series.withColumn("_point", F.struct(F.col(value).alias("_y"), *carry))
    wins = sequence_windows(points, keys, order, "_point", p + 1, block_size=None)
    wide = coefs.filter(F.col("p") == p).groupBy(*keys).agg(
        *[F.max(F.when(F.col("j") == j, F.col("coef"))).alias(f"_a{j}") for j in range(p + 1)])
    joined = wins.join(broadcast_if_small(wide), keys)
    pred = F.col("_a0")
    for j in range(1, p + 1):
        pred = pred + F.col(f"_a{j}") * F.get(F.col("items"), p - j)["_y"]
    last = F.get(F.col("items"), p)
    actual = last["_y"]
    return joined.select(*keys, "first_order", "last_order", actual.alias("actual"), pred.alias("prediction"),
                         (actual - pred).alias("residual"), *[last[c].alias(c) for c in carry])


def ar_order_quality(series: DataFrame, keys: Sequence[str], order: str, value: str, most: int, key_types: str,
                     least: int = 20) -> DataFrame:
    """How well autoregressions of order 0 to ``most`` fit: ``keys + [p, points, sigma2, aic, best]``.

    All orders are least-squares fits with a constant over the same points, those with ``most`` values before
    them. One set of sums over windows serves them all: a Cholesky factor of the lags' covariance takes away
    what each further lag explains, so ``sigma2`` never rises. Series that are constant, shorter than ``least``
    or with collinear lags give no rows.
    """
    keys = list(keys)
    level = series.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.count("*").alias("_n"), F.min(value).alias("_low"),
                                      F.max(value).alias("_high")).where((F.col("_n") >= least) & (F.col("_low") < F.col("_high")))
    centred = series.join(level, keys).select(*keys, order, (F.col(value) - F.col("_mean")).alias("_c"))
    moments = ar_moments(sequence_windows(centred, keys, order, "_c", most + 1), keys, [most])
    names = [f"m{most}_{a}_{b}" for a in range(most + 2) for b in range(a, most + 2)]

    def solve(batches):
        upper = np.triu_indices(most + 2)
        for pdf in batches:
            out = []
            for head, sums in zip(pdf[keys].itertuples(index=False), pdf[names].to_numpy(dtype=float)):
                m = np.zeros((most + 2, most + 2))
                m[upper] = sums
                points, means = int(m[0, 0]), m[0, 1:] / m[0, 0]
                # lag 1 first, the predicted value last
                places = [*range(most - 1, -1, -1), most]
                cov = ((m + np.triu(m, 1).T)[1:, 1:] / points - np.outer(means, means))[np.ix_(places, places)]
                factor = np.zeros_like(cov)
                for k in range(most + 1):
                    left = cov[k:, k] - factor[k:, :k] @ factor[k, :k]
                    if k < most and left[0] <= cov[k, k] / SINGULAR_COND:
                        break
                    factor[k:, k] = left / math.sqrt(max(left[0], np.finfo(float).tiny))
                else:
                    left = cov[most, most] - np.concatenate([[0.0], np.cumsum(factor[most, :most] ** 2)])
                    sigma2 = np.maximum(left, 0.0)
                    aic = [points * (math.log(2 * math.pi * v) + 1) + 2 * (p + 2) if v > 0 else -math.inf for p, v in enumerate(sigma2)]
                    out += [(*head, p, points, v, a, p == int(np.argmin(aic))) for p, (v, a) in enumerate(zip(sigma2, aic))]
            yield pd.DataFrame(out, columns=[*keys, "p", "points", "sigma2", "aic", "best"])

    return moments.mapInPandas(solve, f"{key_types}, p int, points long, sigma2 double, aic double, best boolean")


# ----------------------------------------------------------------------------- correlation functions

def acf(series: DataFrame, keys: Sequence[str], order: str, value: str, lags: int = 40) -> DataFrame:
    """Autocorrelation about the series mean for lags 0..min(lags, n - 1): ``keys + [lag, acf]``.

    Null for a constant series.
    """
    keys = list(keys)
    stats = series.groupBy(*keys).agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n"),
                                      (F.min(value) == F.max(value)).alias("_flat"))
    # rounding of the mean must not leave a constant series with a variance
    centred = series.join(broadcast_if_small(stats), keys).withColumn(
        "_c", F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col(value) - F.col("_m")))
    wins = sequence_windows(centred, keys, order, "_c", lags + 1, min_len=1)
    sums = wins.groupBy(*keys).agg(*[
        F.sum(F.when(F.size("items") > k, F.get(F.col("items"), 0) * F.get(F.col("items"), k))).alias(f"s{k}")
        for k in range(lags + 1)])
    sums = sums.join(broadcast_if_small(stats.select(*keys, "_n")), keys)
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(lags + 1)]))
    out = sums.select(*keys, "_n", "s0", rows.alias("r")).filter(F.col("r.lag") <= F.col("_n") - 1)
    return out.select(*keys, F.col("r.lag").cast("int").alias("lag"),
                      F.try_divide(F.col("r.s"), F.col("s0")).cast("double").alias("acf"))


def durbin_levinson(r: list[float]) -> list[float]:
    """Partial autocorrelations pacf(0..K) from autocorrelations r(0..K) by the Yule-Walker recursion."""
    if not r or r[0] is None or any(x is None or not math.isfinite(x) for x in r):
        return [None] * len(r)
    out = [1.0]
    phi: list[float] = []
    v = 1.0
    for k in range(1, len(r)):
        if v <= 0:
            out.append(None)
            continue
        a = (r[k] - sum(phi[j] * r[k - 1 - j] for j in range(len(phi)))) / v
        phi = [phi[j] - a * phi[k - 2 - j] for j in range(len(phi))] + [a]
        v *= (1 - a * a)
        out.append(a)
    return out


def pacf(acf_rows: DataFrame, keys: Sequence[str], key_types: str) -> DataFrame:
    """Partial autocorrelation per series from its acf rows: ``keys + [lag, pacf]``.

    A series is one row with an array, as a pandas group of its own would take far longer than the recursion.
    """
    keys = list(keys)
    lists = acf_rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("lag", "acf"))).alias("_r"))

    def run(batches):
        for pdf in batches:
            found = [durbin_levinson([None if x is None else float(x) for x in r]) for r in pdf["acf"]]
            yield pdf.drop(columns="acf").assign(pacf=found)

    series = lists.select(*keys, F.col("_r.lag").alias("lag"), F.col("_r.acf").alias("acf"))
    return series.mapInPandas(run, f"{key_types}, lag array<int>, pacf array<double>").select(
        *keys, F.inline(F.arrays_zip("lag", "pacf")))


# ----------------------------------------------------------------------------- PCA residuals

def _array(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def pca_fit(train: DataFrame, cols: Sequence[str], key: str, k: int, key_type: str = "int"):
    """Per-key PCA of standardised training rows.

    Columns constant over the key's training rows are unused; rows with a null in a used column are
    dropped; used columns are standardised by the retained rows' mean and population std. The
    covariance comes from per-partition sums of outer products (numpy in each task, so rows are
    pre-aggregated before any shuffle), added per key; the eigen-decomposition runs per key on that
    d x d matrix. Returns ``(prep, components)``: ``prep`` is one row per key with arrays ``used``,
    ``mu`` and ``sd``; ``components`` holds per key the eigenvalues (all, descending) and the top-k
    eigenvectors, zero on unused columns.
    """
    cols = list(cols)
    d = len(cols)
    ranges = train.groupBy(key).agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)])
    used = ranges.select(key, F.array(*[
        F.coalesce(F.col(f"lo{i}") < F.col(f"hi{i}"), F.lit(False)) for i in range(d)]).alias("used"))
    rows = train.select(key, _array(cols).alias("x")).join(broadcast_if_small(used), key)
    valid = rows.filter(F.forall(F.arrays_zip("used", "x"), lambda e: ~e["used"] | e["x"].isNotNull()))
    stats = valid.groupBy(key).agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(d)]).alias("mu"),
        F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(d)]).alias("sd"))
    prep = used.join(stats, key)
    z = standardised_rows(valid.join(stats, key)).select(key, "z")

    def partial_moments(batches):
        # per partition and key: rows and the d x d sum of outer products (pre-aggregation before the shuffle)
        acc: dict = {}
        for pdf in batches:
            for k, grp in pdf.groupby(key, sort=False):
                mat = np.vstack(grp["z"].to_numpy()).astype(float)
                rows, xtx = acc.get(k, (0, np.zeros((d, d))))
                acc[k] = (rows + len(mat), xtx + mat.T @ mat)
        if acc:
            yield pd.DataFrame({key: list(acc), "rows": [v[0] for v in acc.values()],
                                "xtx": [v[1].ravel().tolist() for v in acc.values()]})

    partial_schema = f"{key} {key_type}, rows long, xtx array<double>"
    cov = z.mapInPandas(partial_moments, partial_schema)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = float(pdf["rows"].sum())
        m = np.sum(np.vstack(pdf["xtx"].to_numpy()), axis=0).reshape(d, d) / max(rows, 1.0)
        vals, vecs = np.linalg.eigh(m)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        comps = [[float(x) for x in vecs[:, c]] for c in range(min(k, d))]
        return pd.DataFrame({key: [pdf[key].iloc[0]], "eigenvalues": [[float(v) for v in vals]],
                             "components": [comps]})

    schema = f"{key} {key_type}, eigenvalues array<double>, components array<array<double>>"
    comps = cov.groupBy(key).applyInPandas(run, schema)
    return prep, comps


def standardised_rows(rows: DataFrame) -> DataFrame:
    """Adds ``z`` from columns ``x, used, mu, sd``: standardised used columns, 0 elsewhere
    (and where the std is 0)."""
    z = F.transform(F.arrays_zip("x", "used", "mu", "sd"), lambda e: F.when(
        e["used"] & (e["sd"] > 0), (e["x"] - e["mu"]) / e["sd"]).otherwise(F.lit(0.0)))
    return rows.withColumn("z", z)


def _with_components(rows: DataFrame, prep: DataFrame, comps: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Rows without a null in a used column, with ``z`` and their key's ``components``."""
    with_x = rows.withColumn("x", _array(cols)).join(broadcast_if_small(prep), key)
    valid = with_x.filter(F.forall(F.arrays_zip("used", "x"), lambda e: ~e["used"] | e["x"].isNotNull()))
    return standardised_rows(valid).join(broadcast_if_small(comps.select(key, "components")), key)


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)


def pca_residuals(rows: DataFrame, prep: DataFrame, comps: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Squared norm of each standardised row minus that of its projection on the key's components.

    Rows with a null in a used column are dropped. Adds ``residual`` (clamped at 0 against rounding).
    """
    z = _with_components(rows, prep, comps, cols, key)
    proj = F.aggregate(F.transform("components", lambda v: F.pow(_dot("z", v), 2)), F.lit(0.0), lambda acc, t: acc + t)
    return z.withColumn("residual", F.greatest(_dot("z", "z") - proj, F.lit(0.0))).drop("x", "used", "mu", "sd", "z",
                                                                                        "components")


def pca_column_errors(rows: DataFrame, prep: DataFrame, comps: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Adds ``errors``: per column, the squared difference of its standardised value and its reconstruction.

    A row's errors sum to its residual. Rows with a null in a used column are dropped.
    """
    z = _with_components(rows, prep, comps, cols, key)
    scaled = F.transform("components", lambda v: F.transform(v, lambda x: x * _dot("z", v)))
    left = F.aggregate(scaled, F.col("z"), lambda acc, part: F.zip_with(acc, part, lambda x, y: x - y))
    return z.withColumn("errors", F.transform(left, lambda e: e * e)).drop("x", "used", "mu", "sd", "z", "components")


# ----------------------------------------------------------------------------- ARMA by Hannan-Rissanen

def _ols(y: np.ndarray, x: np.ndarray):
    """Least squares with a singularity guard: coefficients or None."""
    xtx = x.T @ x
    if x.shape[0] <= x.shape[1] or not np.all(np.isfinite(xtx)) or np.linalg.cond(xtx) > SINGULAR_COND:
        return None
    return np.linalg.solve(xtx, x.T @ y)


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns x_{t-1} .. x_{t-lags} for t = start .. n-1."""
    n = len(x)
    return np.column_stack([x[start - j:n - j] for j in range(1, lags + 1)]) if lags else np.zeros((n - start, 0))


def without_feedback(u: np.ndarray, theta: Sequence[float]) -> np.ndarray:
    """Solves e_t = u_t - sum theta_j e_{t-j} along the first axis, with errors of 0 before the start.

    Blocks of about sqrt(n) values are solved together as if nothing came before them. What the last errors of
    one block add to the next is then passed on from block to block.
    """
    n, q = len(u), len(theta)
    if not q or not n:
        return np.array(u, dtype=float)
    size = max(q, math.isqrt(n))
    blocks = -(-n // size)
    e = np.zeros((blocks * size, u.size // n))
    e[:n] = u.reshape(n, -1)
    terms = [float(m) for m in theta]
    response = [0.0] * (size - 1) + [1.0]  # what a single error adds to later ones
    for _ in range(size - 1):
        response.append(-sum(map(mul, terms, reversed(response))))
    places = np.arange(size)
    spread = np.array(response)[places[:, None] - places + size - 1]
    before = np.zeros((size, q))
    for t in range(q):
        before[t, t:] = [-m for m in reversed(terms[t:])]
    carry = spread @ before
    e = spread @ e.reshape(blocks, size, -1)
    last = e[0, size - q:]
    for block in e[1:]:
        block += carry @ last
        last = block[size - q:]
    return e.reshape(blocks * size, -1)[:n].reshape(u.shape)


def arma_hannan_rissanen(x: np.ndarray, p: int, q: int, skip: int = 0):
    """ARMA(p, q) with a constant by the Hannan-Rissanen two-step least squares.

    A long autoregression gives residual estimates; x_t is then regressed on a constant, p lags of x
    and q lags of those residuals. The fit's innovations come from the conditional recursion
    e_t = x_t - c - sum phi_i x_{t-i} - sum theta_j e_{t-j} (pre-sample innovations 0); sigma2 is their
    mean square over t >= max(p, q, skip) and aic = m ln(sigma2) + 2 (p + q + 1) over those m points.
    Fits whose aic is compared need the same ``skip``, at least their largest p and q.
    Returns ``(const, phi, theta, sigma2, aic, m)`` or None when the design is singular or too short.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if q == 0:
        start = p
        design = np.column_stack([np.ones(n - start), _lagged(x, p, start)])
        coef = _ols(x[start:], design)
        if coef is None:
            return None
        const, phi, theta = coef[0], coef[1:], np.zeros(0)
    else:
        long_order = min(max(2 * (p + q), 10), max(n // 4, 1))
        ar = _ols(x[long_order:], np.column_stack([np.ones(n - long_order), _lagged(x, long_order, long_order)]))
        if ar is None:
            return None
        resid = np.zeros(n)
        resid[long_order:] = x[long_order:] - np.column_stack(
            [np.ones(n - long_order), _lagged(x, long_order, long_order)]) @ ar
        start = long_order + q
        if n - start <= p + q + 1:
            return None
        design = np.column_stack([np.ones(n - start), _lagged(x, p, start), _lagged(resid, q, start)])
        coef = _ols(x[start:], design)
        if coef is None:
            return None
        const, phi, theta = coef[0], coef[1:1 + p], coef[1 + p:]
    plain = x - const
    for i, a in enumerate(phi, 1):
        plain[i:] -= a * x[:n - i]
    e = without_feedback(plain, theta)
    used = e[max(p, q, skip):]
    m = len(used)
    if m == 0:
        return None
    sigma2 = float(np.mean(used ** 2))
    if not np.isfinite(sigma2) or sigma2 <= 0:
        return None
    aic = m * math.log(sigma2) + 2 * (p + q + 1)
    return float(const), [float(v) for v in phi], [float(v) for v in theta], sigma2, float(aic), m


def fit_arma(series: DataFrame, keys: Sequence[str], order: str, value: str, orders: Sequence[tuple[int, int]],
             key_types: str) -> DataFrame:
    """ARMA fits for each key and (p, q): ``keys + [p, q, term, lag, coef, sigma2, aic, points]``.

    Terms are 'const' (lag 0), 'ar' and 'ma' with their lags. A series is one group (it must fit in a
    worker); the job scales with the number of series. Orders whose fit fails give no rows.
    """
    keys = list(keys)
    orders = [(int(p), int(q)) for p, q in orders]
    skip = max((max(o) for o in orders), default=0)  # all orders are judged over the same points

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        x = pdf[value].to_numpy(dtype=float)
        head = [pdf[k].iloc[0] for k in keys]
        out = []
        for p, q in orders:
            fit = arma_hannan_rissanen(x, p, q, skip)
            if fit is None:
                continue
            const, phi, theta, sigma2, aic, m = fit
            terms = [("const", 0, const)] + [("ar", i + 1, c) for i, c in enumerate(phi)] + [
                ("ma", j + 1, c) for j, c in enumerate(theta)]
            for term, lag, c in terms:
                out.append([*head, p, q, term, lag, c, sigma2, aic, m])
        return pd.DataFrame(out, columns=[*keys, "p", "q", "term", "lag", "coef", "sigma2", "aic", "points"])

    schema = f"{key_types}, p int, q int, term string, lag int, coef double, sigma2 double, aic double, points long"
    return series.select(*keys, order, value).groupBy(*keys).applyInPandas(run, schema)
