"""Seeded splits and SMOTE: exact class counts, determinism, and synthetic points between parents."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from flowlens.plans.classify import host_table


def _hosts(spark, n_pos, n_neg):
    rows = [(f"p{i}", True, [float(i), float(2 * i)]) for i in range(n_pos)]
    rows += [(f"n{i}", False, [float(100 + i), float(-i)]) for i in range(n_neg)]
    return spark.createDataFrame(rows, "host string, infected boolean, features array<double>")


def test_the_host_table_is_computed_once_for_all_splits_and_fits(spark, tmp_path):
    flows = spark.range(400).select(
        F.col("id").alias("flow_id"), F.concat(F.lit("host"), F.col("id") % 40).alias("src_addr"), F.lit("tcp").alias("proto"),
        F.lit(1).cast("long").alias("tot_pkts"), F.lit(60).cast("long").alias("tot_bytes"), F.lit(0.5).alias("dur"),
        F.lit("flow=From-Host").alias("label"))
    flows.write.parquet(f"{tmp_path}/binetflows.parquet")
    spark.createDataFrame([("host1", 0, "infected"), ("host2", 0, "infected")], "host string, capture_id int, status string").write.parquet(
        f"{tmp_path}/host_labels.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        table, names = host_table(spark, str(tmp_path))
        assert not any("binetflows" in file for file in table.inputFiles())
        kept = table.cache()
        assert kept.count() == 40 and kept.where("infected").count() == 2
        # 50 forests read the table some 20 times each: a few rows must not be spread over a task per shuffle partition
        assert kept.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
