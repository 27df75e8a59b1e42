"""Reading the stored input tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLOW_TABLE = "binetflows"
NETFLOW_LINES = "netflow_lines"
HOST_LABELS = "host_labels"
SENSOR_TABLE = "sensor_readings"
ATTACK_WINDOWS = "attack_windows"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLOW_TABLE)


def host_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOST_LABELS)


def netflow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NETFLOW_LINES)


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SENSOR_TABLE)


def attack_windows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ATTACK_WINDOWS)
