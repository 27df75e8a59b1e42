"""Filters, host sets and connection keys over the flow table.

All functions take the raw flow table (``binetflows`` column names) unless stated otherwise. Host
lists come from a labels table ``(host, capture_id, status)``; they are small but grow with the number
of captures, so joins against them are broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.small import broadcast_if_small

BACKGROUND = "Background"
INFECTED = "infected"
NORMAL = "normal"


def is_background(label: Column | str = "label") -> Column:
    """True when the label contains 'Background' (case-sensitive, untrimmed)."""
    col = F.col(label) if isinstance(label, str) else label
    return col.contains(BACKGROUND)


def clean_flows(flows: DataFrame, label: str = "label") -> DataFrame:
    """Flows whose label does not mark them as background traffic; repeated records are kept."""
    return flows.filter(~is_background(label))


def infected_hosts(labels: DataFrame, per_capture: bool = False) -> DataFrame:
    """Distinct hosts listed with status 'infected' (with capture_id when per_capture)."""
    cols = ["capture_id", "host"] if per_capture else ["host"]
    return labels.filter(F.col("status") == INFECTED).select(*cols).distinct()


def host_status(labels: DataFrame, per_capture: bool = False) -> DataFrame:
    """One row per listed host: infected is true when any of its rows says 'infected'.

    A host listed both ways counts as infected; hosts listed only as normal are benign.
    """
    keys = ["capture_id", "host"] if per_capture else ["host"]
    return labels.groupBy(*keys).agg(
        F.max((F.col("status") == INFECTED).cast("int")).cast("boolean").alias("infected"),
        F.max((F.col("status") == NORMAL).cast("int")).cast("boolean").alias("listed_normal"),
    )


def seed_hosts(labels: DataFrame, candidates: DataFrame | None = None, per_capture: bool = True) -> DataFrame:
    """The seed infected host: the infected host with the smallest address text.

    With ``candidates`` (a table of ``[capture_id,] host`` values), only hosts present there are
    considered, e.g. hosts that send at least one clean flow.
    """
    infected = infected_hosts(labels, per_capture)
    if candidates is not None:
        keys = ["capture_id", "host"] if per_capture else ["host"]
        infected = infected.join(candidates.select(*keys).distinct(), keys, "left_semi")
    if per_capture:
        return infected.groupBy("capture_id").agg(F.min("host").alias("seed"))
    return infected.agg(F.min("host").alias("seed"))


def infected_flow_sides(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Bag union of flows whose source, and of flows whose destination, is in the host set.

    A flow matching on both ends appears twice, once per side.
    """
    hosts = broadcast_if_small(hosts.select("host").distinct())
    src = flows.join(hosts, flows.src_addr == hosts.host, "left_semi").withColumn("side", F.lit("src"))
    dst = flows.join(hosts, flows.dst_addr == hosts.host, "left_semi").withColumn("side", F.lit("dst"))
    return src.unionByName(dst)


def tag_seed_flows(flows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Adds ``touches_seed``: the flow's source or destination is its capture's seed host."""
    seeds = broadcast_if_small(seeds.select("capture_id", "seed"))
    tagged = flows.join(seeds, "capture_id", "left")
    touches = (F.col("src_addr") == F.col("seed")) | (F.col("dst_addr") == F.col("seed"))
    return tagged.withColumn("touches_seed", F.coalesce(touches, F.lit(False))).drop("seed")


def self_connections(flows: DataFrame) -> DataFrame:
    """Flows whose source address equals their destination address (exact text)."""
    return flows.filter(F.col("src_addr") == F.col("dst_addr"))


def peer_flows(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """One row ``(host, peer, ...)`` per flow of each listed host, the peer being the other end.

    A flow between two listed hosts counts for both; a self-connection counts once with peer = host.
    """
    hosts = broadcast_if_small(hosts.select("host").distinct())
    as_src = (flows.join(hosts, flows.src_addr == hosts.host, "inner")
              .withColumn("peer", F.col("dst_addr")))
    as_dst = (flows.filter(F.col("src_addr") != F.col("dst_addr"))
              .join(hosts, flows.dst_addr == hosts.host, "inner")
              .withColumn("peer", F.col("src_addr")))
    return as_src.unionByName(as_dst)


def peer_counts(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Exact number of flows of each listed host with each peer (map-side partial counts)."""
    return (peer_flows(flows, hosts).groupBy("host", "peer")
            .agg(F.count(F.lit(1)).alias("flows")))


def with_connection(flows: DataFrame) -> DataFrame:
    """Adds the unordered address pair ``conn_a <= conn_b`` of each flow."""
    return (flows.withColumn("conn_a", F.least("src_addr", "dst_addr"))
            .withColumn("conn_b", F.greatest("src_addr", "dst_addr")))


def distinct_connections(flows: DataFrame) -> DataFrame:
    """Distinct unordered address pairs with the number of flows in either direction."""
    return (with_connection(flows).groupBy("conn_a", "conn_b")
            .agg(F.count(F.lit(1)).alias("flows")))


def cohort_of_source(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``cohort``: 'infected' or 'normal' by the source's listed status, else 'other'."""
    status = broadcast_if_small(host_status(labels).withColumnRenamed("host", "src_addr"))
    joined = flows.join(status, "src_addr", "left")
    cohort = (F.when(F.col("infected"), F.lit(INFECTED))
              .when(F.col("listed_normal"), F.lit(NORMAL))
              .otherwise(F.lit("other")))
    return joined.withColumn("cohort", cohort).drop("infected", "listed_normal")


def slice_rows(df: DataFrame, position: str, start: int, stop: int) -> DataFrame:
    """Rows whose 0-based ``position`` lies in the half-open range [start, stop)."""
    return df.filter((F.col(position) >= start) & (F.col(position) < stop))
