"""Classification jobs: a flow-level botnet forest on parsed NetFlow text, and host-level forests on
per-host traffic totals with a stratified split and SMOTE oversampling; plus the feature encoders
the project uses (hashed one-hot codes, the K-means elbow of packet counts)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import md5_unit
from flowlens.functions.small import collect_small
from flowlens.functions.storage import new_output, stored
from flowlens.operators import classify as cl
from flowlens.operators import flows as fl
from flowlens.operators.encode import hashed_one_hot, knee_point
from flowlens.operators.metrics import confusion_counts, roc_curve, with_metrics
from flowlens.plans.ingest import HOLDOUT_SEED, HOLDOUT_SHARE, parsed_netflow
from flowlens.sources import tables

FLOW_TREES = 10
HOST_TREES = 100
HOST_SEED = 42
HOST_TEST_SHARE = 0.2
REPEAT_SEEDS = list(range(50))
REPEAT_THREADS = 8
MAX_PROTOCOLS = 1_000
ELBOW_K = list(range(1, 11))


def _protocols(df: DataFrame, col: str = "proto") -> list[str]:
    rows = collect_small(df.select(col).distinct().filter(F.col(col).isNotNull()), MAX_PROTOCOLS, "protocol list")
    return sorted(r[0] for r in rows)


def _proto_columns(protocols: list[str]) -> list[str]:
    """A column name for each protocol, by its place: names may differ in case or punctuation only."""
    return [f"proto_{k}" for k in range(len(protocols))]


# ----------------------------------------------------------------------------- flows

def scored_flows(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Holdout NetFlow rows scored by a forest that tells botnet flows from others: ``line_id, is_botnet, score``.

    The forest (10 trees, balanced class weights) learns from the rows outside the seeded holdout quarter and
    is saved under ``root``. The score is its probability that a row is a botnet flow.
    """
    flows = parsed_netflow(spark, folder).dropna()
    protos = _protocols(flows)
    feats = ["duration", "src_port", "dst_port", "tos", "packets", "bytes"]
    data = flows.select("line_id", *[F.col(c).cast("double").alias(c) for c in feats],
                        *[(F.col("proto") == p).cast("double").alias(c) for p, c in zip(protos, _proto_columns(protos))],
                        (F.col("label") == "Botnet").alias("is_botnet"),
                        (md5_unit(HOLDOUT_SEED, F.col("line_id")) < HOLDOUT_SHARE).alias("_test"))
    feats += _proto_columns(protos)
    # the features are read by the weights, the fit and the scoring: parse the text once
    data = stored(data, "flow-features")
    train = cl.with_label_index(cl.balanced_weights(data.filter(~F.col("_test")), "is_botnet"), "is_botnet")
    model = cl.forest(feats, "is_botnet", FLOW_TREES, HOLDOUT_SEED, weight="weight", max_depth=12).fit(train)
    model.write().overwrite().save(f"{root}/model")
    return model.transform(data.filter(F.col("_test"))).select(
        "line_id", "is_botnet", vector_to_array("_probability")[1].alias("score"))


def flow_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout NetFlow rows with their truth and the forest's verdict; writes the model and the test metrics."""
    root = new_output(spark, "flow_classification")
    scored = stored(scored_flows(spark, folder, root).select("line_id", "is_botnet", (F.col("score") > 0.5).alias("predicted")),
                    "flow_classification-rows")
    with_metrics(confusion_counts(scored, "is_botnet", "predicted")).write.mode("overwrite").parquet(f"{root}/metrics")
    return scored


def flow_classifier_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points and area of the forest's botnet probability on the holdout rows."""
    return roc_curve(scored_flows(spark, folder, new_output(spark, "flow_classifier_roc")), "score", "is_botnet")


def hashed_category_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Two decimal digits of a stable hash of each flow's state, one-hot encoded (20 indicator columns)."""
    flows = tables.flows(spark, folder).select("flow_id", "state")
    return hashed_one_hot(flows, "state", digits=2, seed=0, prefix="state")


def packet_count_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """K-means distortion (within-cluster sum of squares) of clean packet counts for k = 1..10, with the knee.

    k = 1 is the total sum of squares about the mean; k >= 2 are distributed K-means fits.
    """
    clean = fl.clean_flows(tables.flows(spark, folder)).select(F.col("tot_pkts").cast("double").alias("packets"))
    vec = VectorAssembler(inputCols=["packets"], outputCol="features").transform(clean).cache()
    total = clean.agg((F.var_pop("packets") * F.count("packets")).alias("ss")).collect()[0]["ss"]
    costs = [(1, float(total or 0.0))] if 1 in ELBOW_K else []
    for k in [k for k in ELBOW_K if k >= 2]:
        model = KMeans(k=k, seed=1, featuresCol="features", maxIter=50).fit(vec)
        costs.append((k, float(model.summary.trainingCost)))
    knee = knee_point(costs)
    return spark.createDataFrame([(k, c, k == knee) for k, c in costs], "k int, distortion double, knee boolean")


# ----------------------------------------------------------------------------- hosts

def host_table(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Per clean-flow source host: flows, packets, bytes, duration and a count per protocol, and truth.

    The table is stored: splits and fits read it many times, in as few tasks as its size needs.
    """
    clean = fl.clean_flows(tables.flows(spark, folder))
    protos = _protocols(clean)
    feats = (clean.groupBy("src_addr").agg(
        F.count(F.lit(1)).cast("double").alias("flows"), F.sum("tot_pkts").cast("double").alias("packets"),
        F.sum("tot_bytes").cast("double").alias("bytes"), F.sum("dur").alias("duration"),
        *[F.count_if(F.col("proto") == p).cast("double").alias(c) for p, c in zip(protos, _proto_columns(protos))]))
    infected = F.broadcast(fl.infected_hosts(tables.host_labels(spark, folder))
                           .select(F.col("host").alias("src_addr"), F.lit(True).alias("_inf")))
    table = feats.join(infected, "src_addr", "left").withColumnRenamed("src_addr", "host").withColumn(
        "infected", F.coalesce("_inf", F.lit(False))).drop("_inf")
    names = ["flows", "packets", "bytes", "duration"] + _proto_columns(protos)
    return stored(table, "host-table"), names


def _split(table: DataFrame, seed) -> DataFrame:
    n_inf = table.filter(F.col("infected")).limit(2).count()
    if n_inf < 2:
        raise ValueError("a stratified host split needs at least two infected hosts")
    return cl.stratified_split(table, "host", "infected", seed, HOST_TEST_SHARE)


def stratified_host_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts split into train and test within each class (20% test by seeded hash, both sides infected)."""
    table, _ = host_table(spark, folder)
    return _split(table, HOST_SEED).select("host", "infected", "test")


def _oversampled(split: DataFrame, names: list[str], seed) -> DataFrame:
    train = split.filter(~F.col("test")).select(
        (F.xxhash64("host").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).alias("row_id"), "infected",
        F.array(*[F.col(c) for c in names]).alias("features"))
    return cl.smote(train, "row_id", "features", "infected", seed)


def smote_oversampling(spark: SparkSession, folder: str) -> DataFrame:
    """Training host rows plus synthetic infected rows interpolated towards near infected neighbours."""
    table, names = host_table(spark, folder)
    return _oversampled(_split(table, HOST_SEED), names, HOST_SEED).select(
        "row_id", "synthetic", "infected", "features")


def _fit_and_score(split: DataFrame, names: list[str], seed: int) -> DataFrame:
    train = _oversampled(split, names, seed)
    cols = [F.get(F.col("features"), i).alias(c) for i, c in enumerate(names)]
    # a fit reads its rows several times before it keeps them in its own form
    train = cl.with_label_index(train.select("infected", *cols), "infected").cache()
    model = cl.forest(names, "infected", HOST_TREES, seed).fit(train)
    train.unpersist()
    test = split.filter(F.col("test"))
    return model.transform(test).select("host", "infected", (F.col("_prediction") > 0.5).alias("predicted"))


def host_classification(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree forest on oversampled per-host totals; one prediction per test host."""
    table, names = host_table(spark, folder)
    split = _split(table, HOST_SEED).cache()
    return _fit_and_score(split, names, HOST_SEED)


def repeated_host_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Host classification repeated for seeds 0..49; confusion counts per seed, averages written.

    The host table is computed once and cached; the fits run as concurrent Spark jobs. Any failed
    repeat raises.
    """
    table, names = host_table(spark, folder)
    table = table.cache()

    def one(seed: int):
        scored = _fit_and_score(_split(table, seed), names, seed)
        row = confusion_counts(scored, "infected", "predicted").collect()[0]
        return (seed, row["tp"], row["fp"], row["tn"], row["fn"])

    with ThreadPoolExecutor(REPEAT_THREADS) as pool:
        rows = list(pool.map(one, REPEAT_SEEDS))
    result = spark.createDataFrame(rows, "seed int, tp long, fp long, tn long, fn long")
    averaged = with_metrics(result).agg(*[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1")])
    averaged.write.mode("overwrite").parquet(new_output(spark, "repeated_host_holdout"))
    return result


# ----------------------------------------------------------------------------- reference SQL

STRATIFIED_HOST_SPLIT_SQL = """WITH clean AS (SELECT * FROM binetflows WHERE NOT contains(label, 'Background')),
inf AS (SELECT DISTINCT host FROM host_labels WHERE status = 'infected'),
h AS (SELECT DISTINCT src_addr AS host, src_addr IN (SELECT host FROM inf) AS infected,
             CAST(('0x' || substr(md5('42:' || src_addr), 1, 8)) AS BIGINT) AS hh FROM clean),
r AS (SELECT *, row_number() OVER (PARTITION BY infected ORDER BY hh, host) AS rn,
             count(*) OVER (PARTITION BY infected) AS c FROM h)
SELECT host, infected,
       rn <= CASE WHEN c >= 2 THEN least(greatest(floor(0.2 * c + 0.5), 1), c - 1) ELSE floor(0.2 * c + 0.5) END AS test
FROM r"""

HASHED_CATEGORY_ENCODING_SQL = "WITH h AS (SELECT flow_id, state, CAST(('0x' || substr(md5('0:' || state), 1, 8)) AS BIGINT) AS hv FROM binetflows)\nSELECT flow_id, state, " + ", ".join(
    f"CAST((hv // {10 ** d}) % 10 = {v} AS INTEGER) AS state_d{d}_{v}" for d in range(2) for v in range(10)) + " FROM h"
