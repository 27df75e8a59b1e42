"""Sampling and sketching jobs: reservoir samples of a seed host's flows, Count-Min and Space-Saving
summaries of the global flow 3-gram sequence, and their accuracy against exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import flows as fl
from flowlens.operators import sketches as sk
from flowlens.operators.sequences import ngram_counts
from flowlens.plans.flows import global_grams, symbol_flows
from flowlens.sources import tables

SAMPLE_SEED = 42
SAMPLE_K = 1000
SAMPLE_SIZES = [100, 500, 1000, 5000]
SS_COUNTERS = [5, 10, 15, 20, 25, 30]
CMS_ERROR = 0.01
CMS_CERTAINTY = 0.999
SWEEP_WIDTHS = [25, 50, 100, 200, 400]
SWEEP_DEPTHS = [1, 2, 4, 6, 8, 10]
TOP = 10


def seed_population(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow (background included) from or to the seed infected host, with its peer.

    The seed is one address, fetched first so that the flow scan filters on a literal: Parquet
    statistics then skip row groups that cannot hold it.
    """
    labels = tables.host_labels(spark, folder)
    seed = fl.seed_hosts(labels, per_capture=False).collect()[0]["seed"]
    flows = tables.flows(spark, folder).select("flow_id", "src_addr", "dst_addr")
    if seed is None:
        return flows.limit(0).select("flow_id", F.col("src_addr").alias("peer"))
    touching = flows.filter((F.col("src_addr") == F.lit(seed)) | (F.col("dst_addr") == F.lit(seed)))
    peer = F.when(F.col("src_addr") == F.lit(seed), F.col("dst_addr")).otherwise(F.col("src_addr"))
    return touching.select("flow_id", peer.alias("peer"))


def reservoir_flow_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded uniform sample of exactly min(1000, population) of the seed host's flows."""
    sample = sk.reservoir_sample(seed_population(spark, folder), SAMPLE_K, "flow_id", SAMPLE_SEED)
    return sample.select("flow_id", "peer")


def sampled_peer_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten peers of the seed host in nested samples of 100..5000 flows and in the whole population."""
    pop = seed_population(spark, folder)
    largest = sk.reservoir_sample(pop, max(SAMPLE_SIZES), "flow_id", SAMPLE_SEED)
    sizes = spark.createDataFrame([(s,) for s in SAMPLE_SIZES], "size int")
    in_sample = largest.crossJoin(F.broadcast(sizes)).filter(F.col("sample_rank") <= F.col("size"))
    sampled = in_sample.groupBy("size", "peer").agg(F.count(F.lit(1)).alias("n"))
    drawn = in_sample.groupBy("size").agg(F.count(F.lit(1)).alias("drawn"))
    exact = pop.groupBy("peer").agg(F.count(F.lit(1)).alias("n")).withColumn("size", F.lit(0))
    total = pop.agg(F.count(F.lit(1)).alias("drawn")).withColumn("size", F.lit(0))
    counts = sampled.unionByName(exact.select("size", "peer", "n"))
    sizes_n = drawn.unionByName(total.select("size", "drawn"))
    w = Window.partitionBy("size").orderBy(F.col("n").desc(), F.col("peer"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= TOP)
    return (ranked.join(F.broadcast(sizes_n), "size")
            .select(F.col("size").cast("int"), "rank", "peer", F.col("n").cast("long"),
                    (F.lit(100.0) * F.col("n") / F.col("drawn")).alias("pct")))


# ----------------------------------------------------------------------------- global 3-gram summaries

def global_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """The global clean-flow 3-gram sequence ``(pos, gram)``."""
    symbols, _ = symbol_flows(spark, folder)
    return global_grams(symbols).select("pos", "gram")


def exact_top(counts: DataFrame, k: int = TOP) -> DataFrame:
    """The k most frequent grams ``(rank, gram, n)``, ties by gram ascending (a top-k, not a sort)."""
    top = counts.orderBy(F.col("n").desc(), F.col("gram")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("gram"))).cast("int"))


def space_saving_top_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Space-Saving summaries of the global 3-gram sequence for 5, 10, ..., 30 counters."""
    seq = global_sequence(spark, folder)
    return sk.space_saving(seq, "gram", "pos", SS_COUNTERS).select(
        F.col("k").cast("int"), "gram", F.col("count").cast("long"), F.col("error").cast("long"))


def count_min_ngram_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Count-Min estimates (width 200, depth 10) for every distinct global 3-gram."""
    width, depth = sk.cms_shape(CMS_ERROR, CMS_CERTAINTY)
    counts = sk.item_counts(global_sequence(spark, folder), "gram")
    sketch = sk.cms_build(counts, "gram", width, depth)
    est = sk.cms_estimate(sketch, counts, "gram", width, depth)
    return est.select("gram", "estimate", F.lit(width).alias("width"), F.lit(depth).alias("depth"))


def count_min_shape_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count-Min estimates of the exact top-10 grams for widths 25..400 and depths 1..10."""
    counts = sk.item_counts(global_sequence(spark, folder), "gram").cache()
    top = exact_top(counts)
    grid = sk.cms_shape_grid(counts, top, "gram", SWEEP_WIDTHS, max(SWEEP_DEPTHS))
    grid = grid.filter(F.col("depth").isin(SWEEP_DEPTHS))
    return grid.join(F.broadcast(top.select("gram", F.col("n").alias("exact_count"))), "gram").select(
        F.col("width").cast("int"), F.col("depth").cast("int"), "gram", "estimate", "exact_count")


def _sketch_report(spark: SparkSession, folder: str) -> DataFrame:
    seq = global_sequence(spark, folder).cache()
    counts = ngram_counts(seq).cache()
    top = exact_top(counts).cache()
    exact_rows = top.select(F.lit("exact").alias("method"), F.lit(0).alias("size"), "rank", "gram",
                            F.col("n").alias("estimate"), F.col("n").alias("exact_count"))
    ss = sk.space_saving(seq, "gram", "pos", SS_COUNTERS).drop("n")
    w = Window.partitionBy("k").orderBy(F.col("count").desc(), F.col("gram"))
    ss_top = ss.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= TOP)
    ss_rows = (ss_top.join(counts, "gram", "left")
               .select(F.lit("space_saving").alias("method"), F.col("k").alias("size"), "rank", "gram",
                       F.col("count").alias("estimate"), F.coalesce("n", F.lit(0)).alias("exact_count")))
    width, depth = sk.cms_shape(CMS_ERROR, CMS_CERTAINTY)
    sketch = sk.cms_build(counts, "gram", width, depth)
    est = sk.cms_estimate(sketch, top, "gram", width, depth)
    cm_rows = top.join(est, "gram").select(F.lit("count_min").alias("method"), F.lit(width).alias("size"),
                                           "rank", "gram", "estimate", F.col("n").alias("exact_count"))
    return exact_rows.unionByName(ss_rows).unionByName(cm_rows).select(
        "method", F.col("size").cast("int"), F.col("rank").cast("int"), "gram",
        F.col("estimate").cast("long"), F.col("exact_count").cast("long"))


def frequent_ngram_sketch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 global 3-grams found exactly, by Space-Saving (5..30 counters) and by Count-Min (200 x 10)."""
    return _sketch_report(spark, folder)


def sketch_topk_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each sketch's top-10 counts against the exact top 10, matched by rank."""
    report = _sketch_report(spark, folder).cache()
    exact = report.filter(F.col("method") == "exact").select("rank", F.col("gram").alias("xgram"),
                                                             F.col("estimate").alias("xn"))
    methods = report.filter(F.col("method") != "exact").select("method", "size").distinct()
    grid = methods.crossJoin(F.broadcast(exact))
    est = report.filter(F.col("method") != "exact").select("method", "size", "rank", "estimate")
    paired = grid.join(est, ["method", "size", "rank"], "left").fillna(0, ["estimate"])
    found = report.filter(F.col("method") != "exact").select("method", "size", F.col("gram").alias("xgram"))
    missing = grid.join(found, ["method", "size", "xgram"], "left_anti").groupBy("method", "size").agg(
        F.count(F.lit(1)).alias("wrong_items"))
    acc = paired.groupBy("method", "size").agg(
        (F.lit(100.0) - F.lit(100.0) * F.sum(F.abs(F.col("estimate") - F.col("xn"))) / F.sum("xn")).alias("accuracy"))
    return (acc.join(missing, ["method", "size"], "left")
            .select("method", F.col("size").cast("int"), "accuracy",
                    F.coalesce("wrong_items", F.lit(0)).cast("long").alias("wrong_items")))


# ----------------------------------------------------------------------------- reference SQL
# Single-node statements of the sampling jobs over the stored tables (views named after the tables).
# The sampling key is the first 60 bits of md5('42:' || flow_id), the same value Spark computes.

_POPULATION = """seed AS (SELECT min(host) AS seed FROM host_labels WHERE status = 'infected'),
pop AS (SELECT f.flow_id, CASE WHEN f.src_addr = s.seed THEN f.dst_addr ELSE f.src_addr END AS peer,
               CAST(('0x' || substr(md5('42:' || CAST(f.flow_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
        FROM binetflows f, seed s WHERE f.src_addr = s.seed OR f.dst_addr = s.seed)"""

RESERVOIR_FLOW_SAMPLE_SQL = f"""WITH {_POPULATION}
SELECT flow_id, peer FROM pop ORDER BY h, flow_id LIMIT 1000"""

SAMPLED_PEER_FREQUENCIES_SQL = f"""WITH {_POPULATION},
ranked AS (SELECT *, row_number() OVER (ORDER BY h, flow_id) AS r FROM pop),
sizes AS (SELECT * FROM (VALUES (100), (500), (1000), (5000)) v(size)),
samp AS (SELECT s.size, p.peer FROM ranked p JOIN sizes s ON p.r <= s.size),
drawn AS (SELECT size, count(*) AS d FROM samp GROUP BY size UNION ALL SELECT 0, count(*) FROM pop),
cnt AS (SELECT size, peer, count(*) AS n FROM samp GROUP BY ALL UNION ALL SELECT 0, peer, count(*) FROM pop GROUP BY peer),
rk AS (SELECT size, CAST(row_number() OVER (PARTITION BY size ORDER BY n DESC, peer) AS INTEGER) AS rank, peer, n FROM cnt)
SELECT CAST(rk.size AS INTEGER) AS size, rank, peer, n, 100.0 * n / d AS pct FROM rk JOIN drawn USING (size) WHERE rank <= 10"""
