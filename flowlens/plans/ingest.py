"""Ingest jobs: the canonical flow table, parsed NetFlow text with its quarantine, and zipped captures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import md5_unit
from flowlens.functions.small import collect_small
from flowlens.functions.storage import new_output, output_root
from flowlens.sources import ingest as ing
from flowlens.sources import tables

HOLDOUT_SEED = 42
HOLDOUT_SHARE = 0.25
MAX_CAPTURES = 100_000


def flow_table_path(spark: SparkSession) -> str:
    """The session's canonical flow table (partitioned by capture_id)."""
    return os.path.join(output_root(spark), "tables", "flows")


def ingest_binetflows(spark: SparkSession, folder: str) -> DataFrame:
    """Load all captures' flow records with a declared schema into the canonical flow table.

    The table is written partitioned by capture_id with dynamic overwrite, so a rerun of a capture
    replaces only that capture. Returns the rows of the captures just loaded, read back from the table.
    """
    raw = spark.read.schema(ing.BINETFLOW_SCHEMA).parquet(os.path.join(folder, f"{tables.FLOW_TABLE}.parquet"))
    canonical = ing.canonical_flows(raw)
    path = flow_table_path(spark)
    ing.write_partitioned(canonical, path, "capture_id")
    loaded = [r[0] for r in collect_small(raw.select("capture_id").distinct(), MAX_CAPTURES, "capture list")]
    stored = spark.read.parquet(path).filter(F.col("capture_id").isin(loaded))
    return stored.select(*[c for _, c in ing.CANONICAL_FLOW], "is_background").withColumn(
        "capture_id", F.col("capture_id").cast("int"))


def load_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the flow CSV files of all captures under ``path`` into a canonical flow table, partitioned by capture."""
    table = new_output(spark, "flow_csv")
    ing.write_partitioned(ing.canonical_flows(ing.read_flow_csv(spark, path)), table, "capture_id")
    return spark.read.parquet(table).select(*[c for _, c in ing.CANONICAL_FLOW], "is_background").withColumn(
        "capture_id", F.col("capture_id").cast("int"))


def parse_netflow(spark: SparkSession, folder: str) -> str:
    """Classify and parse every NetFlow text line in one pass; returns the folder written (by status)."""
    lines = tables.netflow_lines(spark, folder)
    out = new_output(spark, "netflow_lines")
    ing.classify_netflow_lines(lines).write.mode("overwrite").partitionBy("status").parquet(out)
    return out


def parsed_netflow(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed NetFlow flows (typed columns), without writing anything."""
    classified = ing.classify_netflow_lines(tables.netflow_lines(spark, folder))
    return classified.filter(F.col("status") == "parsed").select(*ing.PARSED_COLUMNS)


def ingest_netflow_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse labelled NetFlow text lines; writes parsed flows, quarantined raw lines and line counts."""
    out = parse_netflow(spark, folder)
    stored = spark.read.parquet(out)
    stored.filter(F.col("status") == "quarantined").select("line_id", "file_name", "line").write.mode(
        "overwrite").parquet(f"{out}-quarantine")
    stored.groupBy("status").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{out}-counts")
    return stored.filter(F.col("status") == "parsed").select(*ing.PARSED_COLUMNS)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed NetFlow row assigned to test when md5(42, line_id) falls in the lowest quarter."""
    flows = parsed_netflow(spark, folder)
    return flows.select("line_id", (md5_unit(HOLDOUT_SEED, F.col("line_id")) < HOLDOUT_SHARE).alias("test"))


# ----------------------------------------------------------------------------- reference SQL

INGEST_BINETFLOWS_SQL = """SELECT flow_id, capture_id, start_time AS ts, dur AS duration, proto, src_addr, sport AS src_port,
       dir AS direction, dst_addr, dport AS dst_port, state AS flags, stos AS tos, dtos AS dst_tos,
       tot_pkts AS packets, tot_bytes AS bytes, src_bytes, label, contains(label, 'Background') AS is_background
FROM binetflows"""

_NETFLOW_PARSED = """a AS (SELECT line_id, file_name, line,
             list_filter(string_split_regex(line, '\\t+'), lambda x: x <> '') AS tb,
             list_filter(string_split_regex(trim(line), ' +'), lambda x: x <> '') AS sp FROM netflow_lines),
b AS (SELECT *, CASE WHEN contains(line, chr(9)) THEN tb
                     WHEN len(sp) >= 2 THEN list_concat([sp[1] || ' ' || sp[2]], sp[3:])
                     ELSE sp END AS tok FROM a),
c AS (SELECT line_id, file_name, line, len(tok) AS n,
             try_strptime(tok[1], '%Y-%m-%d %H:%M:%S.%g') AS ts, TRY_CAST(tok[2] AS DOUBLE) AS duration,
             tok[3] AS proto, tok[4] AS src, tok[6] AS dst, tok[7] AS flags, TRY_CAST(tok[8] AS INTEGER) AS tos,
             TRY_CAST(tok[9] AS BIGINT) AS packets, TRY_CAST(tok[10] AS DOUBLE) AS bytes, tok[12] AS label FROM b),
d AS (SELECT *,
             CASE WHEN contains(src, ':') THEN regexp_extract(src, '^(.*):[^:]*$', 1) ELSE src END AS src_addr,
             CASE WHEN NOT contains(src, ':') OR regexp_extract(src, ':([^:]*)$', 1) = '' THEN 0
                  WHEN regexp_matches(regexp_extract(src, ':([^:]*)$', 1), '^[0-9]+$')
                  THEN TRY_CAST(regexp_extract(src, ':([^:]*)$', 1) AS INTEGER) END AS src_port,
             CASE WHEN contains(dst, ':') THEN regexp_extract(dst, '^(.*):[^:]*$', 1) ELSE dst END AS dst_addr,
             CASE WHEN NOT contains(dst, ':') OR regexp_extract(dst, ':([^:]*)$', 1) = '' THEN 0
                  WHEN regexp_matches(regexp_extract(dst, ':([^:]*)$', 1), '^[0-9]+$')
                  THEN TRY_CAST(regexp_extract(dst, ':([^:]*)$', 1) AS INTEGER) END AS dst_port
      FROM c),
parsed AS (SELECT * FROM d WHERE NOT starts_with(line, 'Date') AND n >= 12 AND ts IS NOT NULL
           AND duration IS NOT NULL AND tos IS NOT NULL AND packets IS NOT NULL AND bytes IS NOT NULL)"""

INGEST_NETFLOW_TEXT_SQL = f"""WITH {_NETFLOW_PARSED}
SELECT line_id, file_name, ts, duration, proto, src_addr, src_port, dst_addr, dst_port, flags, tos, packets, bytes, label
FROM parsed"""

HOLDOUT_SPLIT_SQL = f"""WITH {_NETFLOW_PARSED}
SELECT line_id, CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.25 AS test
FROM parsed"""
