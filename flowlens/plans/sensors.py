"""Sensor jobs: ingest and label the wide hourly readings, describe and prune sensors, and detect
attacks with autoregressive residuals, PCA reconstruction error and SAX n-gram novelty."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.small import broadcast_if_small
from flowlens.functions.storage import new_output, stored
from flowlens.functions.workers import ship_module
from flowlens.operators import stats as st
from flowlens.operators import timeseries as ts
from flowlens.operators.metrics import confusion_counts, with_metrics
from flowlens.operators.sequences import sequence_windows, join_items
from flowlens.sources import tables
from flowlens.sources.ingest import read_sensor_csv

ship_module(__name__)

SERIES = ["network_id", "sensor"]
SERIES_TYPES = "network_id int, sensor string"
AR_ORDERS = [1, 2, 3, 4]
# ARMA (p, q) orders the project compares, in the order they are tried.
ARMA_ORDERS = [(2, 3), (0, 0), (4, 2), (3, 0), (5, 6), (2, 5), (4, 5)]
ALARM_SIGMAS = 2.0
PCA_COMPONENTS = 15
PCA_HIGH, PCA_LOW = 2.0, 0.5
SAX_SEGMENTS, SAX_ALPHABET, SAX_GRAM = 100, 5, 3
CORRELATION_CUT = 0.8
MA_WINDOWS = [1, 2, 3, 4]
ACF_LAGS = 40
QQ_POINTS = [round(i / 100, 2) for i in range(1, 100)]
SEARCH_ALPHABETS = list(range(2, 21))
SEARCH_SEGMENTS = list(range(10, 131, 10))
SEARCH_GRAMS = list(range(1, 6))
SEARCH_MIN_ALARMS = 21
TRAIN_FILE, TEST_FILE = ts.TRAIN_FILE, ts.TEST_FILE


# ----------------------------------------------------------------------------- shared inputs

def labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Wide readings with UTC ``ts`` and ``attack``."""
    return ts.labelled_wide(tables.sensor_readings(spark, folder), tables.attack_windows(spark, folder))


def long_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Long readings ``reading_id, sensor, network_id, source_file, ts, value, attack``."""
    return ts.to_long(labelled_readings(spark, folder))


def series_rows(spark: SparkSession, folder: str, sensors=ts.TANK_COLUMNS) -> DataFrame:
    """Deduplicated hourly series rows of the given sensors, with epoch seconds ``t``."""
    longf = long_readings(spark, folder).filter(F.col("sensor").isin(list(sensors)))
    return ts.dedupe_hours(longf).withColumn("t", F.unix_seconds("ts"))


# ----------------------------------------------------------------------------- ingest and describe

def ingest_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Long labelled series table (partitioned by network) and the wide labelled form, both written."""
    return save_series(labelled_readings(spark, folder))


def save_series(wide: DataFrame) -> DataFrame:
    """Write labelled wide readings and their long form by network; returns the long form."""
    root, spark = new_output(wide.sparkSession, "sensor_readings"), wide.sparkSession
    wide.write.mode("overwrite").partitionBy("network_id").parquet(f"{root}/wide")
    ts.to_long(wide).write.mode("overwrite").partitionBy("network_id").parquet(f"{root}/long")
    return spark.read.parquet(f"{root}/long").select(
        "reading_id", "sensor", F.col("network_id").cast("int"), "source_file", "ts", "value", "attack")


def load_sensor_csv(spark: SparkSession, path: str, windows: DataFrame) -> DataFrame:
    """Load the sensor CSV files of all networks under ``path`` as one long series table, labelled by attack windows."""
    return save_series(ts.labelled_wide(read_sensor_csv(spark, path), windows))


def sensor_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every sensor per network and file."""
    longf = long_readings(spark, folder)
    return st.describe(longf, ["network_id", "source_file", "sensor"], ["value"]).select(
        "network_id", "source_file", F.col("sensor").alias("column"), F.col("count").cast("long"), "mean", "std",
        "min", "q25", "q50", "q75", "max")


def _train_wide(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sensor_readings(spark, folder).filter(F.col("source_file") == ts.TRAIN_FILE)


def constant_sensor_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor columns with a single value (or none) over a network's clean training readings."""
    train = _train_wide(spark, folder)
    cols = ts.SENSOR_COLUMNS
    ranges = train.groupBy("network_id").agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                                             *[F.max(c).alias(f"hi_{c}") for c in cols])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"lo_{c}").cast("double").alias("lo"),
                                        F.col(f"hi_{c}").cast("double").alias("hi")) for c in cols]))
    flat = ranges.select("network_id", rows.alias("r")).select("network_id", "r.column", "r.lo", "r.hi")
    return flat.filter(F.col("lo").isNull() | (F.col("lo") == F.col("hi"))).select(
        "network_id", "column", F.col("lo").alias("value"))


def _pairwise_correlations(train: DataFrame) -> DataFrame:
    """Pearson r of every unordered pair of sensor columns per network over pairwise-complete rows.

    Each row's values are exploded once per column and again per later column (x is always the
    earlier column), a narrow step with small expressions; the sums come from one partial aggregation.
    """
    cols = ts.SENSOR_COLUMNS
    vals = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("c"), F.col(c).cast("double").alias("v"))
                     for i, c in enumerate(cols)])
    firsts = train.select("network_id", vals.alias("_vals")).select("network_id", "_vals", F.explode("_vals").alias("a"))
    pairs = firsts.select("network_id", "a", F.explode(F.filter("_vals", lambda b: b["i"] > F.col("a")["i"])).alias("b"))
    both = pairs.filter(F.col("a.v").isNotNull() & F.col("b.v").isNotNull()).select(
        "network_id", F.col("a.c").alias("x"), F.col("b.c").alias("y"), F.col("a.v").alias("vx"), F.col("b.v").alias("vy"))
    agg = both.groupBy("network_id", "x", "y").agg(
        F.count(F.lit(1)).alias("rows"), F.regr_sxx("vy", "vx").alias("sxx"),
        F.regr_syy("vy", "vx").alias("syy"), F.regr_sxy("vy", "vx").alias("sxy"))
    r = F.when((F.col("rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select("network_id", "x", "y", r.alias("r"), F.col("rows").cast("long"))


def sensor_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct sensor columns per network (training rows)."""
    half = _pairwise_correlations(_train_wide(spark, folder))
    both = half.unionByName(half.select("network_id", F.col("y").alias("x"), F.col("x").alias("y"), "r", "rows"))
    # pairs with no pairwise-complete row still get a row (rows 0, r null)
    cols = ts.SENSOR_COLUMNS
    grid = spark.createDataFrame([(a, b) for a in cols for b in cols if a != b], "x string, y string")
    nets = tables.sensor_readings(spark, folder).filter(F.col("source_file") == ts.TRAIN_FILE).select(
        "network_id").distinct()
    full = nets.crossJoin(F.broadcast(grid))
    return (full.join(both, ["network_id", "x", "y"], "left")
            .select("network_id", "x", "y", "r", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def prune_correlated_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Columns kept after dropping each one strongly correlated (|r| > 0.8) with any earlier column."""
    cols = ts.SENSOR_COLUMNS
    half = _pairwise_correlations(_train_wide(spark, folder))  # x is always the earlier column
    dropped = (half.filter(F.abs(F.col("r")) > CORRELATION_CUT).select("network_id", F.col("y").alias("column"))
               .distinct().withColumn("_dropped", F.lit(True)))
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _ord int")
    nets = _train_wide(spark, folder).select("network_id").distinct()
    return (nets.crossJoin(F.broadcast(order)).join(dropped, ["network_id", "column"], "left")
            .select("network_id", "column", F.col("_dropped").isNull().alias("kept")))


# ----------------------------------------------------------------------------- standardisation, PAA, SAX

def _zscores(spark: SparkSession, folder: str) -> DataFrame:
    longf = long_readings(spark, folder)
    stats = ts.series_stats(longf.filter(F.col("source_file") == ts.TRAIN_FILE), SERIES)
    return ts.standardise(longf, stats, SERIES)


def sensor_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each long reading standardised by its series' clean training mean and population std."""
    return _zscores(spark, folder).select("reading_id", "sensor", "z")


def _paa_rows(spark: SparkSession, folder: str) -> DataFrame:
    z = _zscores(spark, folder)
    dedup = z.groupBy("network_id", "sensor", "source_file", "ts").agg(
        F.min_by("z", "reading_id").alias("z"))
    keys = ["network_id", "sensor", "source_file"]
    return ts.paa(ts.with_positions(dedup, keys, length="n"), keys, "z", SAX_SEGMENTS)


def sensor_paa(spark: SparkSession, folder: str) -> DataFrame:
    """PAA (100 segments) of every sensor series per file, expanded back to each position."""
    return _paa_rows(spark, folder).select("network_id", "sensor", "source_file", F.col("idx").cast("long"),
                                           "segment", "paa")


def sensor_sax_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """SAX symbol (alphabet 5) of every series position from its segment mean."""
    return _paa_rows(spark, folder).select("network_id", "sensor", "source_file", F.col("idx").cast("long"),
                                           ts.sax_symbol("paa", SAX_ALPHABET).alias("symbol"))


def _sax_series(spark: SparkSession, folder: str, test_files: Sequence[str], series: DataFrame | None = None) -> DataFrame:
    """Train and test series of every sensor, standardised by the deduplicated training series."""
    rows = (series_rows(spark, folder, ts.SENSOR_COLUMNS) if series is None else series).filter(
        F.col("source_file").isin(ts.TRAIN_FILE, *test_files))
    stats = ts.series_stats(rows.filter(F.col("source_file") == ts.TRAIN_FILE), SERIES)
    return ts.standardise(rows, stats, SERIES)


def sensor_sax_detection(spark: SparkSession, folder: str, test_files: Sequence[str] = (),
                         series: DataFrame | None = None) -> DataFrame:
    """Test 3-grams of SAX symbols that never occur in the same sensor's training series.

    With ``test_files``, each of those periods is judged by itself, and the rows also hold ``source_file``.
    ``series`` are the ``series_rows`` of all sensors, if they are at hand.
    """
    keys, periods = ["network_id", "sensor", "source_file"], test_files or [ts.TEST_FILE]
    z = _sax_series(spark, folder, periods, series).filter(F.col("z").isNotNull())
    pos = ts.with_positions(z, keys, length="n")
    sym = ts.paa(pos, keys, "z", SAX_SEGMENTS).withColumn(
        "_v", F.struct(ts.sax_symbol("paa", SAX_ALPHABET).alias("symbol"), "ts", "attack"))
    # each window carries its first row's time and attack flag, so no join back to the rows is needed; windows and
    # their comparison with the training period need only one shuffle, as both stay within a sensor
    grams = sequence_windows(sym.select(*keys, "idx", "_v").repartition(*SERIES), keys, "idx", "_v", SAX_GRAM, block_size=None).select(
        *keys, F.col("first_order").alias("idx"), F.col("items")[0]["ts"].alias("ts"),
        F.col("items")[0]["attack"].alias("attack"),
        join_items(F.transform("items", lambda v: v["symbol"]), "").alias("gram"))
    # at most SAX_ALPHABET ** SAX_GRAM texts a sensor
    known = F.collect_set(F.when(F.col("source_file") == ts.TRAIN_FILE, F.col("gram"))).over(Window.partitionBy(*SERIES))
    flagged = grams.withColumn("alarm", ~F.array_contains(known, F.col("gram"))).filter(F.col("source_file").isin(*periods))
    return flagged.select("network_id", "sensor", F.col("idx").cast("long"), "ts", "alarm", "attack",
                          *(["source_file"] if test_files else []))


def _search_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Best SAX setting of one series: alarms and precision for every (alphabet, segments, gram)."""
    train = pdf[pdf["source_file"] == TRAIN_FILE].sort_values("ts")
    test = pdf[pdf["source_file"] == TEST_FILE].sort_values("ts")
    head = {"network_id": pdf["network_id"].iloc[0], "sensor": pdf["sensor"].iloc[0]}
    empty = pd.DataFrame(columns=["network_id", "sensor", "alphabet", "segments", "gram_length", "alarms",
                                  "precision"])
    if len(train) == 0 or len(test) == 0:
        return empty
    mu, sd = train["value"].mean(), train["value"].std(ddof=0)

    def z(v):
        return np.zeros(len(v)) if sd == 0 or np.isnan(sd) else (v - mu) / sd

    ztr, zte = z(train["value"].to_numpy()), z(test["value"].to_numpy())
    attack = test["attack"].to_numpy().astype(bool)
    best = None
    for s in SEARCH_SEGMENTS:
        means = []
        for vals in (ztr, zte):
            n = len(vals)
            seg = (np.arange(n) * s) // n
            sums = np.bincount(seg, weights=vals)
            cnt = np.bincount(seg)
            means.append((sums / np.maximum(cnt, 1))[seg])
        for a in SEARCH_ALPHABETS:
            cuts = np.array([NormalDist().inv_cdf(i / a) for i in range(1, a)])
            sym_tr = np.searchsorted(cuts, means[0], side="right")
            sym_te = np.searchsorted(cuts, means[1], side="right")
            for g in SEARCH_GRAMS:
                if len(sym_tr) < g or len(sym_te) < g:
                    continue
                code_tr = np.zeros(len(sym_tr) - g + 1, dtype=np.int64)
                code_te = np.zeros(len(sym_te) - g + 1, dtype=np.int64)
                for i in range(g):
                    code_tr = code_tr * a + sym_tr[i:len(sym_tr) - g + 1 + i]
                    code_te = code_te * a + sym_te[i:len(sym_te) - g + 1 + i]
                alarm = ~np.isin(code_te, code_tr)
                alarms = int(alarm.sum())
                if alarms < SEARCH_MIN_ALARMS:
                    continue
                precision = float((alarm & attack[:len(code_te)]).sum()) / alarms
                cand = (precision, a, s, g, alarms)
                if best is None or cand[:4] > best[:4]:
                    best = cand
    if best is None:
        return empty
    precision, a, s, g, alarms = best
    return pd.DataFrame([[head["network_id"], head["sensor"], a, s, g, alarms, precision]], columns=empty.columns)


def sax_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the SAX setting (alphabet, segments, gram length) with the best alarm precision.

    Settings are ordered by alphabet, then segments, then gram length; the last best one wins, and
    only settings with more than twenty alarms qualify. Each series is one group of a grouped map.
    """
    rows = series_rows(spark, folder, ts.SENSOR_COLUMNS).filter(
        F.col("source_file").isin(ts.TRAIN_FILE, ts.TEST_FILE)).select(*SERIES, "source_file", "ts", "value", "attack")
    schema = (f"{SERIES_TYPES}, alphabet int, segments int, gram_length int, alarms long, precision double")
    return rows.groupBy(*SERIES).applyInPandas(_search_series, schema)


# ----------------------------------------------------------------------------- autoregression

def _train_test_series(spark: SparkSession, folder: str, sensors=ts.TANK_COLUMNS, test_files: Sequence[str] = (ts.TEST_FILE,),
                       series: DataFrame | None = None):
    rows = series_rows(spark, folder, sensors) if series is None else series.filter(F.col("sensor").isin(list(sensors)))
    return (rows.filter(F.col("source_file") == ts.TRAIN_FILE),
            rows.filter(F.col("source_file").isin(*test_files)))


def ar_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares AR(p) coefficients with a constant, p = 1..4, per network and tank sensor."""
    train, _ = _train_test_series(spark, folder)
    return ts.fit_ar(train, SERIES, "t", "value", AR_ORDERS, SERIES_TYPES)


def arma_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """ARMA(p, q) coefficients with a constant (Hannan-Rissanen least squares) per training tank series."""
    train, _ = _train_test_series(spark, folder)
    return ts.fit_arma(train, SERIES, "t", "value", ARMA_ORDERS, SERIES_TYPES)


def arma_order_selection(spark: SparkSession, folder: str) -> DataFrame:
    """AIC of each candidate ARMA order per series, its change from the previous order and from (0, 0),
    and the best (lowest AIC, first on ties) order; orders whose fit fails are skipped."""
    train, _ = _train_test_series(spark, folder)
    fits = ts.fit_arma(train, SERIES, "t", "value", ARMA_ORDERS, SERIES_TYPES)
    per = fits.groupBy(*SERIES, "p", "q").agg(F.first("aic").alias("aic"), F.first("sigma2").alias("sigma2"))
    rank = spark.createDataFrame([(p, q, i) for i, (p, q) in enumerate(ARMA_ORDERS)], "p int, q int, tried int")
    per = per.join(F.broadcast(rank), ["p", "q"])
    w = Window.partitionBy(*SERIES).orderBy("tried")
    zero = F.max(F.when((F.col("p") == 0) & (F.col("q") == 0), F.col("aic"))).over(Window.partitionBy(*SERIES))
    best = F.row_number().over(Window.partitionBy(*SERIES).orderBy("aic", "tried")) == 1
    return per.select(*SERIES, "p", "q", "aic", "sigma2", (F.col("aic") - F.lag("aic").over(w)).alias("delta_prev"),
                      (F.col("aic") - zero).alias("delta_zero"), best.alias("best"))


def _ar_detection(spark: SparkSession, folder: str, test_files: Sequence[str] = (ts.TEST_FILE,), series: DataFrame | None = None):
    """AR(2) fits, the residuals and alarms of each test period by itself, and the test series."""
    keys = [*SERIES, "source_file"]
    train, test = _train_test_series(spark, folder, test_files=test_files, series=series)
    coefs = ts.fit_ar(train, SERIES, "t", "value", [2], SERIES_TYPES).cache()
    per_file = coefs.withColumn("source_file", F.explode(F.array(*map(F.lit, test_files))))
    res = ts.ar_residuals(test, per_file, keys, "t", "value", 2, carry=["ts", "attack"])
    spread = res.groupBy(*keys).agg(F.stddev_pop("residual").alias("_sd"), F.avg("residual").alias("_mean"))
    out = res.join(broadcast_if_small(spread), keys).withColumn(
        "alarm", F.col("residual") > F.lit(ALARM_SIGMAS) * F.col("_sd"))
    return coefs, out, test


def sensor_arma_detection(spark: SparkSession, folder: str) -> DataFrame:
    """AR(2) one-step residual alarms (> 2 population std) on labelled-period tank levels.

    Also writes the fitted coefficients and per-series confusion counts.
    """
    coefs, out, _ = _ar_detection(spark, folder)
    root = new_output(spark, "sensor_arma_detection")
    coefs.write.mode("overwrite").parquet(f"{root}/coefficients")
    out.select("network_id", "sensor", "ts", "residual", "alarm", "attack").write.mode("overwrite").parquet(
        f"{root}/alarms")
    stored = spark.read.parquet(f"{root}/alarms")
    confusion_counts(stored, "attack", "alarm", SERIES).write.mode("overwrite").parquet(f"{root}/confusion")
    return stored


def alarm_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled-period point with its centred residual, true attack flag and detected flag."""
    _, out, test = _ar_detection(spark, folder)
    scored = out.select(*SERIES, "ts", (F.col("residual") - F.col("_mean")).alias("centred"),
                        F.col("alarm").alias("_alarm"))
    return (test.select(*SERIES, "ts", "attack").join(scored, SERIES + ["ts"], "left")
            .select("network_id", "sensor", "ts", "centred", "attack",
                    F.coalesce("_alarm", F.lit(False)).alias("alarm")))


def residual_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of standardised AR(2) test residuals beside standard-normal quantiles, per series."""
    _, out, _ = _ar_detection(spark, folder)
    stdz = out.withColumn("_z", F.when(F.col("_sd") > 0, (F.col("residual") - F.col("_mean")) / F.col("_sd")))
    qs = F.array(*[F.lit(q) for q in QQ_POINTS])
    per = stdz.groupBy(*SERIES).agg(F.percentile(F.col("_z"), qs).alias("_qs"))
    nd = NormalDist()
    normals = F.array(*[F.lit(nd.inv_cdf(q)) for q in QQ_POINTS])
    rows = F.explode(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("sample"), normals.alias("normal")))
    return per.select(*SERIES, rows.alias("r")).select(*SERIES, "r.q", "r.sample", "r.normal")


def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-of-previous-w forecasts (w = 1..4) over each tank series of all files, with error measures."""
    rows = series_rows(spark, folder)
    wins = ts.lag_windows(rows, SERIES, "t", "value", max(MA_WINDOWS))
    points = F.explode(F.array(*[F.struct(
        F.lit(w).alias("window"), F.get(F.col("items"), w).alias("y"),
        (F.aggregate(F.slice("items", 1, w), F.lit(0.0), lambda acc, v: acc + v) / F.lit(w)).alias("yhat"),
        (F.size("items") > w).alias("ok")) for w in MA_WINDOWS]))
    flat = wins.select(*SERIES, points.alias("p")).filter("p.ok").select(*SERIES, "p.window", "p.y", "p.yhat")
    err = F.col("y") - F.col("yhat")
    agg = flat.groupBy(*SERIES, "window").agg(
        F.count(F.lit(1)).alias("points"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(F.col("yhat") != 0, F.lit(1.0) / F.col("yhat"))).alias("_inv"))
    return agg.select(*SERIES, F.col("window").cast("int"), F.col("points").cast("long"), "mse", "mae", "bias",
                      (F.abs("bias") * F.col("_inv")).alias("relative_bias"))


def sensor_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation at lags 0..40 of each clean training series."""
    train, _ = _train_test_series(spark, folder, ts.SENSOR_COLUMNS)
    return ts.acf(train, SERIES, "t", "value", ACF_LAGS)


def sensor_partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Partial autocorrelation (Yule-Walker, Durbin-Levinson) at lags 0..40 of each training series."""
    train, _ = _train_test_series(spark, folder, ts.SENSOR_COLUMNS)
    return ts.pacf(ts.acf(train, SERIES, "t", "value", ACF_LAGS), SERIES, SERIES_TYPES)


# ----------------------------------------------------------------------------- PCA

def pca_model(spark: SparkSession, folder: str):
    """Labelled wide readings, and the PCA model of each network's clean ones as ``ts.pca_fit`` gives it."""
    wide = labelled_readings(spark, folder)
    train = wide.filter(F.col("source_file") == ts.TRAIN_FILE)
    prep, comps = ts.pca_fit(train, ts.SENSOR_COLUMNS, "network_id", PCA_COMPONENTS)
    return wide, prep.cache(), comps.cache()


def sensor_pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance ratio and running sum of each principal component per network."""
    _, prep, comps = pca_model(spark, folder)
    used = prep.select("network_id", F.size(F.filter("used", lambda u: u)).alias("_d"))
    joined = comps.join(used, "network_id")
    evs = F.slice(F.col("eigenvalues"), 1, F.col("_d"))
    total = F.aggregate(evs, F.lit(0.0), lambda acc, v: acc + v)
    rows = joined.select("network_id", F.posexplode(evs).alias("i", "ev"), total.alias("_tot"))
    ratio = F.try_divide(F.col("ev"), F.col("_tot"))
    w = Window.partitionBy("network_id").orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("network_id", (F.col("i") + 1).cast("int").alias("component"), ratio.alias("ratio")).withColumn(
        "cumulative", F.sum("ratio").over(w))


def _residuals(spark: SparkSession, folder: str) -> DataFrame:
    wide, prep, comps = pca_model(spark, folder)
    return ts.pca_residuals(wide, prep, comps, ts.SENSOR_COLUMNS, "network_id")


def pca_reconstruction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Squared reconstruction error of every reading against its network's 15-component model."""
    return _residuals(spark, folder).select("reading_id", "network_id", "source_file", "residual")


def sensor_pca_detection(spark: SparkSession, folder: str, test_files: Sequence[str] = ()) -> DataFrame:
    """Labelled-period readings whose residual exceeds 2x the training maximum or is below 0.5x its minimum.

    With ``test_files``, the readings of those periods are judged, and the rows also hold ``source_file``.
    """
    res = _residuals(spark, folder).cache()
    bounds = res.filter(F.col("source_file") == ts.TRAIN_FILE).groupBy("network_id").agg(
        F.max("residual").alias("_hi"), F.min("residual").alias("_lo"))
    test = res.filter(F.col("source_file").isin(*(test_files or [ts.TEST_FILE]))).join(broadcast_if_small(bounds), "network_id", "left")
    alarm = (F.col("residual") > F.lit(PCA_HIGH) * F.col("_hi")) | (F.col("residual") < F.lit(PCA_LOW) * F.col("_lo"))
    return test.select("reading_id", "network_id", "ts", "residual",
                       F.coalesce(alarm, F.lit(False)).alias("alarm"), "attack", *(["source_file"] if test_files else []))


def pca_training_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Training readings without extreme residual (above mean + 3 std), standardised again by themselves."""
    wide, prep, comps = pca_model(spark, folder)
    res = ts.pca_residuals(wide.filter(F.col("source_file") == ts.TRAIN_FILE), prep, comps,
                           ts.SENSOR_COLUMNS, "network_id")
    cut = res.groupBy("network_id").agg((F.avg("residual") + 3 * F.stddev_pop("residual")).alias("_cut"))
    kept = res.join(broadcast_if_small(cut), "network_id").filter(F.col("residual") <= F.col("_cut"))
    used = prep.select("network_id", "used")
    cols = ts.SENSOR_COLUMNS
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"),
                                        F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)]))
    longf = (kept.join(broadcast_if_small(used), "network_id")
             .select("reading_id", "network_id", "used", rows.alias("r"))
             .filter(F.col("used")[F.col("r.i")]).select("reading_id", "network_id", "r.column", "r.v"))
    stats = longf.groupBy("network_id", "column").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    return ts.standardise(longf, stats, ["network_id", "column"], "v").select("reading_id", "column", "z")


# ----------------------------------------------------------------------------- detector comparison

def alarm_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which any sensor of a network alarms, by detector: ``detector, network_id, source_file, ts``.

    The AR, PCA and SAX detectors judge the labelled and the unlabelled period, each by itself. They are trained
    once for both, and AR and SAX share the stored hourly series.
    """
    files = [ts.TEST_FILE, ts.UNLABELLED_FILE]
    series = stored(series_rows(spark, folder, ts.SENSOR_COLUMNS).drop("reading_id"), "sensor-series")
    found = [alarms.where("alarm").select(F.lit(name).alias("detector"), "network_id", "source_file", "ts")
             for name, alarms in (("ar", _ar_detection(spark, folder, files, series)[1]), ("pca", sensor_pca_detection(spark, folder, files)),
                                  ("sax", sensor_sax_detection(spark, folder, files, series)))]
    return stored(reduce(DataFrame.union, found).distinct(), "alarm-hours")


def attack_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and how soon each detector raises an alarm in each known attack window, and how often in quiet hours.

    Overlapping windows are judged one by one. quiet_share is the share of alarming hours among those readings
    of the window's network and period that lie in no window.
    """
    period, files = ["network_id", "source_file"], [ts.TEST_FILE, ts.UNLABELLED_FILE]
    alarms = alarm_hours(spark, folder)
    windows = tables.attack_windows(spark, folder).where(F.col("source_file").isin(files))
    hours = (tables.sensor_readings(spark, folder).where(F.col("source_file").isin(files))
             .select(*period, ts.parse_hour("datetime").alias("ts")).distinct())
    detectors = F.explode(F.array(*map(F.lit, ("ar", "pca", "sax")))).alias("detector")
    quiet = ts.flag_in_intervals(hours, windows, period, "ts", "attacked").where("not attacked").select(*period, "ts", detectors)
    shares = (quiet.join(alarms.withColumn("alarm", F.lit(1)), ["detector", *period, "ts"], "left").groupBy("detector", *period)
              .agg(F.avg(F.coalesce("alarm", F.lit(0))).alias("quiet_share")))
    hits = alarms.join(windows, period).where("ts between start_time and end_time").groupBy("window_id", "detector").agg(
        F.count("*").alias("alarm_hours"), F.min("ts").alias("first_alarm"))
    delay = (F.unix_micros("first_alarm") - F.unix_micros("start_time")) / 3.6e9
    return (windows.select("window_id", *period, "start_time", detectors).join(hits, ["window_id", "detector"], "left")
            .join(shares, ["detector", *period], "left")
            .select("window_id", "detector", *period, F.coalesce("alarm_hours", F.lit(0)).alias("alarm_hours"), "first_alarm",
                    delay.alias("delay_hours"), "quiet_share"))


def sensor_detection_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall and F1 of the AR, PCA and SAX detectors per network."""
    _, ar, _ = _ar_detection(spark, folder)
    rows = (ar.select(F.lit("ar").alias("detector"), "network_id", "alarm", "attack")
            .unionByName(sensor_pca_detection(spark, folder).select(F.lit("pca").alias("detector"), "network_id",
                                                                    "alarm", "attack"))
            .unionByName(sensor_sax_detection(spark, folder).select(F.lit("sax").alias("detector"), "network_id",
                                                                    "alarm", "attack")))
    counts = confusion_counts(rows, "attack", "alarm", ["detector", "network_id"])
    return with_metrics(counts).select("detector", "network_id", *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")],
                                       "accuracy", "precision", "recall", "f1")


# ----------------------------------------------------------------------------- reference SQL
# Single-node statements of the sensor jobs over the stored tables (views named after the tables).

_COLS = ", ".join(ts.SENSOR_COLUMNS)
_TANKS = ", ".join(f"'{c}'" for c in ts.TANK_COLUMNS)
_LONG = f"""wide AS (SELECT r.*, strptime(datetime, '%d/%m/%y %H') AS ts FROM sensor_readings r),
lab AS (SELECT w.*, coalesce(att_flag = 1, false) OR EXISTS (
            SELECT 1 FROM attack_windows a WHERE a.network_id = w.network_id AND a.source_file = w.source_file
            AND w.ts BETWEEN a.start_time AND a.end_time) AS attack FROM wide w),
long AS (SELECT reading_id, lower(sensor) AS sensor, network_id, source_file, ts, CAST(value AS DOUBLE) AS value, attack
         FROM (UNPIVOT (SELECT reading_id, network_id, source_file, ts, attack, {_COLS} FROM lab)
               ON {_COLS} INTO NAME sensor VALUE value))"""
_TRAIN_LONG = f"""twide AS (SELECT reading_id, network_id, {_COLS} FROM sensor_readings WHERE source_file = 'train_clean.csv'),
tlong AS (SELECT network_id, lower(col) AS col, CAST(v AS DOUBLE) AS v, reading_id
          FROM twide UNPIVOT INCLUDE NULLS (v FOR col IN ({_COLS})))"""
_ORDER = "ord AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(ts.SENSOR_COLUMNS)) + ") o(col, i))"
_PAIRS = f"""{_TRAIN_LONG}, {_ORDER},
pairs AS (SELECT a.network_id, a.col AS x, b.col AS y, count(*) AS rows, regr_sxx(b.v, a.v) AS sxx,
                 regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
          FROM tlong a JOIN tlong b ON a.reading_id = b.reading_id AND a.col <> b.col
          WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL),
corr AS (SELECT network_id, x, y, CASE WHEN rows >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, rows
         FROM pairs)"""
_SERIES = f"""{_LONG},
ser AS (SELECT network_id, sensor, source_file, ts, arg_min(value, reading_id) AS value FROM long
        WHERE sensor IN ({_TANKS}) GROUP BY ALL)"""

INGEST_SENSOR_READINGS_SQL = f"""WITH {_LONG}
SELECT reading_id, sensor, network_id, source_file, ts, value, attack FROM long"""

SENSOR_DESCRIBE_SQL = f"""WITH {_LONG}
SELECT network_id, source_file, sensor AS "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY ALL"""

CONSTANT_SENSOR_COLUMNS_SQL = f"""WITH {_TRAIN_LONG}
SELECT network_id, col AS "column", min(v) AS value FROM tlong GROUP BY ALL HAVING min(v) IS NULL OR min(v) = max(v)"""

SENSOR_CORRELATION_MATRIX_SQL = f"""WITH {_PAIRS},
nets AS (SELECT DISTINCT network_id FROM sensor_readings WHERE source_file = 'train_clean.csv')
SELECT n.network_id, a.col AS x, b.col AS y, c.r, coalesce(c.rows, 0) AS rows
FROM nets n CROSS JOIN ord a CROSS JOIN ord b
LEFT JOIN corr c ON c.network_id = n.network_id AND c.x = a.col AND c.y = b.col
WHERE a.col <> b.col"""

PRUNE_CORRELATED_SENSORS_SQL = f"""WITH {_PAIRS},
nets AS (SELECT DISTINCT network_id FROM sensor_readings WHERE source_file = 'train_clean.csv')
SELECT n.network_id, o.col AS "column", NOT EXISTS (
    SELECT 1 FROM corr c JOIN ord e ON e.col = c.x
    WHERE c.network_id = n.network_id AND c.y = o.col AND e.i < o.i AND abs(c.r) > 0.8) AS kept
FROM nets n CROSS JOIN ord o"""

_ZSCORES = f"""{_LONG},
st AS (SELECT network_id, sensor, avg(value) AS m, stddev_pop(value) AS s FROM long
       WHERE source_file = 'train_clean.csv' GROUP BY ALL),
z AS (SELECT l.*, CASE WHEN st.s = 0 THEN 0.0 ELSE (l.value - st.m) / st.s END AS z
      FROM long l LEFT JOIN st USING (network_id, sensor))"""

SENSOR_ZSCORE_SQL = f"""WITH {_ZSCORES}
SELECT reading_id, sensor, z FROM z"""

_PAA = f"""{_ZSCORES},
dz AS (SELECT network_id, sensor, source_file, ts, arg_min(z, reading_id) AS z FROM z GROUP BY ALL),
ix AS (SELECT *, row_number() OVER (PARTITION BY network_id, sensor, source_file ORDER BY ts) - 1 AS idx,
              count(*) OVER (PARTITION BY network_id, sensor, source_file) AS n FROM dz),
sg AS (SELECT *, CAST(floor(idx * 100 / n) AS INTEGER) AS segment FROM ix),
pa AS (SELECT *, avg(z) OVER (PARTITION BY network_id, sensor, source_file, segment) AS paa FROM sg)"""

SENSOR_PAA_SQL = f"""WITH {_PAA}
SELECT network_id, sensor, source_file, CAST(idx AS BIGINT) AS idx, segment, paa FROM pa"""

SENSOR_SAX_SYMBOLS_SQL = f"""WITH {_PAA}
SELECT network_id, sensor, source_file, CAST(idx AS BIGINT) AS idx,
       CAST({" + ".join(f"CAST(paa >= {b!r} AS INTEGER)" for b in ts.normal_breakpoints(SAX_ALPHABET))} AS INTEGER) AS symbol
FROM pa"""

MOVING_AVERAGE_FORECAST_SQL = f"""WITH {_SERIES},
o AS (SELECT network_id, sensor, value,
             {", ".join(f"avg(value) OVER (PARTITION BY network_id, sensor ORDER BY ts ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS p{w}, count(value) OVER (PARTITION BY network_id, sensor ORDER BY ts ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS c{w}" for w in MA_WINDOWS)}
      FROM ser),
pts AS ({" UNION ALL ".join(f'SELECT network_id, sensor, {w} AS "window", value AS y, p{w} AS yhat FROM o WHERE c{w} = {w}' for w in MA_WINDOWS)})
SELECT network_id, sensor, CAST("window" AS INTEGER) AS "window", count(*) AS points, avg((y - yhat) * (y - yhat)) AS mse,
       avg(abs(y - yhat)) AS mae, avg(y - yhat) AS bias,
       abs(avg(y - yhat)) * avg(CASE WHEN yhat <> 0 THEN 1.0 / yhat END) AS relative_bias
FROM pts GROUP BY ALL"""

SENSOR_AUTOCORRELATION_SQL = f"""WITH {_LONG},
ser AS (SELECT network_id, sensor, ts, arg_min(value, reading_id) AS value FROM long
        WHERE source_file = 'train_clean.csv' GROUP BY ALL),
tr AS (SELECT network_id, sensor, value, row_number() OVER (PARTITION BY network_id, sensor ORDER BY ts) - 1 AS t,
              CASE WHEN min(value) OVER s = max(value) OVER s THEN min(value) OVER s ELSE avg(value) OVER s END AS m,
              count(*) OVER s AS n
       FROM ser WINDOW s AS (PARTITION BY network_id, sensor)),
lags AS (SELECT * FROM range(0, {ACF_LAGS + 1}) r(k)),
prod AS (SELECT a.network_id, a.sensor, l.k, sum((a.value - a.m) * (b.value - b.m)) AS s, any_value(a.n) AS n
         FROM tr a CROSS JOIN lags l JOIN tr b ON b.network_id = a.network_id AND b.sensor = a.sensor AND b.t = a.t - l.k
         GROUP BY ALL),
den AS (SELECT network_id, sensor, s AS s0 FROM prod WHERE k = 0)
SELECT p.network_id, p.sensor, CAST(p.k AS INTEGER) AS lag, CASE WHEN d.s0 <> 0 THEN p.s / d.s0 END AS acf
FROM prod p JOIN den d USING (network_id, sensor) WHERE p.k <= p.n - 1"""

_AR2 = f"""{_LONG},
sa AS (SELECT network_id, sensor, source_file, ts, arg_min(value, reading_id) AS value,
              arg_min(attack, reading_id) AS attack FROM long WHERE sensor IN ({_TANKS}) GROUP BY ALL),
tr AS (SELECT network_id, sensor, value AS y, lag(value, 1) OVER w AS x1, lag(value, 2) OVER w AS x2 FROM sa
       WHERE source_file = 'train_clean.csv' WINDOW w AS (PARTITION BY network_id, sensor ORDER BY ts)),
m AS (SELECT network_id, sensor, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x1 * x1) AS s11,
             sum(x1 * x2) AS s12, sum(x2 * x2) AS s22, sum(y) AS sy, sum(x1 * y) AS s1y, sum(x2 * y) AS s2y
      FROM tr WHERE x2 IS NOT NULL GROUP BY ALL),
det AS (SELECT *, n * (s11 * s22 - s12 * s12) - s1 * (s1 * s22 - s12 * s2) + s2 * (s1 * s12 - s11 * s2) AS d FROM m),
coef AS (SELECT network_id, sensor,
                (sy * (s11 * s22 - s12 * s12) - s1 * (s1y * s22 - s12 * s2y) + s2 * (s1y * s12 - s11 * s2y)) / d AS c,
                (n * (s1y * s22 - s12 * s2y) - sy * (s1 * s22 - s12 * s2) + s2 * (s1 * s2y - s1y * s2)) / d AS a1,
                (n * (s11 * s2y - s1y * s12) - s1 * (s1 * s2y - s1y * s2) + sy * (s1 * s12 - s11 * s2)) / d AS a2
         FROM det WHERE n > 3),
te AS (SELECT network_id, sensor, ts, value, attack, lag(value, 1) OVER w AS x1, lag(value, 2) OVER w AS x2 FROM sa
       WHERE source_file = 'train_labelled.csv' WINDOW w AS (PARTITION BY network_id, sensor ORDER BY ts)),
res AS (SELECT te.network_id, te.sensor, te.ts, te.attack, te.value - (c + a1 * te.x1 + a2 * te.x2) AS residual
        FROM te JOIN coef USING (network_id, sensor) WHERE te.x2 IS NOT NULL),
sd AS (SELECT network_id, sensor, stddev_pop(residual) AS s, avg(residual) AS mu FROM res GROUP BY ALL)"""

SENSOR_ARMA_DETECTION_SQL = f"""WITH {_AR2}
SELECT network_id, sensor, ts, residual, residual > 2 * s AS alarm, attack FROM res JOIN sd USING (network_id, sensor)"""

ALARM_TIMELINE_SQL = f"""WITH {_AR2}
SELECT t.network_id, t.sensor, t.ts, r.residual - sd.mu AS centred, t.attack, coalesce(r.residual > 2 * sd.s, false) AS alarm
FROM te t JOIN (SELECT DISTINCT network_id, sensor FROM coef) f USING (network_id, sensor)
LEFT JOIN res r ON r.network_id = t.network_id AND r.sensor = t.sensor AND r.ts = t.ts
LEFT JOIN sd ON sd.network_id = t.network_id AND sd.sensor = t.sensor"""

RESIDUAL_QQ_POINTS_SQL = f"""WITH {_AR2},
zz AS (SELECT network_id, sensor, CASE WHEN s > 0 THEN (residual - mu) / s END AS z FROM res JOIN sd USING (network_id, sensor)),
qs AS (SELECT network_id, sensor, quantile_cont(z, [{", ".join(repr(q) for q in QQ_POINTS)}]) AS vals FROM zz GROUP BY ALL),
normals AS (SELECT i, CAST(q AS DOUBLE) AS q, CAST(normal AS DOUBLE) AS normal FROM (VALUES {", ".join(f"({i + 1}, {q!r}, {NormalDist().inv_cdf(q)!r})" for i, q in enumerate(QQ_POINTS))}) v(i, q, normal))
SELECT network_id, sensor, q, vals[i] AS sample, normal FROM qs CROSS JOIN normals"""

SENSOR_SAX_DETECTION_SQL = f"""WITH {_LONG},
sa AS (SELECT network_id, sensor, source_file, ts, arg_min(value, reading_id) AS value,
              arg_min(attack, reading_id) AS attack FROM long
       WHERE source_file IN ('train_clean.csv', 'train_labelled.csv') GROUP BY ALL),
st AS (SELECT network_id, sensor, avg(value) AS m, stddev_pop(value) AS s FROM sa
       WHERE source_file = 'train_clean.csv' GROUP BY ALL),
z AS (SELECT sa.*, CASE WHEN st.s = 0 THEN 0.0 ELSE (sa.value - st.m) / st.s END AS z
      FROM sa JOIN st USING (network_id, sensor)),
ix AS (SELECT *, row_number() OVER (PARTITION BY network_id, sensor, source_file ORDER BY ts) - 1 AS idx,
              count(*) OVER (PARTITION BY network_id, sensor, source_file) AS n FROM z),
sg AS (SELECT *, floor(idx * 100 / n) AS segment FROM ix),
pa AS (SELECT *, avg(z) OVER (PARTITION BY network_id, sensor, source_file, segment) AS paa FROM sg),
sy AS (SELECT *, {" + ".join(f"CAST(paa >= {b!r} AS INTEGER)" for b in ts.normal_breakpoints(SAX_ALPHABET))} AS sym FROM pa),
gr AS (SELECT network_id, sensor, source_file, idx, ts, attack,
              sym || '' || lead(sym, 1) OVER w || '' || lead(sym, 2) OVER w AS gram
       FROM sy WINDOW w AS (PARTITION BY network_id, sensor, source_file ORDER BY idx))
SELECT t.network_id, t.sensor, CAST(t.idx AS BIGINT) AS idx, t.ts,
       NOT EXISTS (SELECT 1 FROM gr r WHERE r.source_file = 'train_clean.csv' AND r.network_id = t.network_id
                   AND r.sensor = t.sensor AND r.gram = t.gram) AS alarm, t.attack
FROM gr t WHERE t.source_file = 'train_labelled.csv' AND t.gram IS NOT NULL"""
