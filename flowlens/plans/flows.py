"""Jobs over the bidirectional flow table: filters, host sets, counts, symbols and n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.storage import new_output, stored
from flowlens.operators import flows as fl
from flowlens.operators.encode import SymbolModel, first_seen_codes, fit_symbols, bin_by_cuts
from flowlens.operators.sequences import DEFAULT_BLOCK, ngram_counts, ngrams, sequence_positions
from flowlens.operators import stats as st
from flowlens.operators.profiling import mine_fingerprints
from flowlens.sources import tables

FLOW_COLUMNS = ["start_time", "dur", "proto", "src_addr", "sport", "dir", "dst_addr", "dport", "state",
                "stos", "dtos", "tot_pkts", "tot_bytes", "src_bytes", "label"]


BYTE_SEGMENTS = 10


# ----------------------------------------------------------------------------- shared building blocks

def symbol_flows(spark: SparkSession, folder: str) -> tuple[DataFrame, SymbolModel]:
    """Clean flows with proto_code, pkt_bin and symbol, and the fitted encoder."""
    clean = fl.clean_flows(tables.flows(spark, folder))
    model = fit_symbols(clean)
    return model.apply(clean), model


def host_grams(symbols: DataFrame, n: int = 3, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """3-grams of each source host's clean flow sequence in flow_id order."""
    return ngrams(symbols, ["src_addr"], "flow_id", "symbol", n, block_size)


def global_grams(symbols: DataFrame, n: int = 3, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """3-grams of the single global sequence of clean flows in flow_id order."""
    return ngrams(symbols, [], "flow_id", "symbol", n, block_size)


def connection_grams(symbols: DataFrame, n: int = 3, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """3-grams of each connection's clean flows (both directions) in flow_id order."""
    return ngrams(fl.with_connection(symbols), ["conn_a", "conn_b"], "flow_id", "symbol", n, block_size)


# ----------------------------------------------------------------------------- filters and host sets

def flows_without_background(spark: SparkSession, folder: str) -> DataFrame:
    """Flows whose label does not contain 'Background'; every other row unchanged."""
    return fl.clean_flows(tables.flows(spark, folder)).select(
        "flow_id", "capture_id", "start_time", "proto", "src_addr", "dst_addr", "tot_pkts", "tot_bytes", "label")


def infected_host_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows touching a listed infected host, once per matching side."""
    infected = fl.infected_hosts(tables.host_labels(spark, folder))
    return fl.infected_flow_sides(tables.flows(spark, folder), infected).select(
        "flow_id", "side", "capture_id", "src_addr", "dst_addr", "label")


def tag_seed_host_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each flow marked by whether it touches its capture's seed infected host."""
    seeds = fl.seed_hosts(tables.host_labels(spark, folder), per_capture=True)
    return fl.tag_seed_flows(tables.flows(spark, folder), seeds).select("flow_id", "capture_id", "touches_seed")


def self_connection_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows from an address to itself."""
    return fl.self_connections(tables.flows(spark, folder)).select(
        "flow_id", "capture_id", "src_addr", "proto", "label")


def host_peer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of each infected host per peer address."""
    infected = fl.infected_hosts(tables.host_labels(spark, folder))
    return fl.peer_counts(tables.flows(spark, folder), infected)


def distinct_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered address pairs of clean flows with their flow counts."""
    return fl.distinct_connections(fl.clean_flows(tables.flows(spark, folder)))


# ----------------------------------------------------------------------------- counts and profiles

def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values and nulls of every flow column per capture."""
    flows = tables.flows(spark, folder)
    cols = [c for c in flows.columns if c not in ("flow_id", "capture_id")]
    return st.column_cardinality(flows, ["capture_id"], cols)


def label_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each label and each protocol value per capture."""
    return st.value_counts(tables.flows(spark, folder), ["capture_id"], ["label", "proto"])


def host_feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source traffic totals and protocol counts (no label information)."""
    f = tables.flows(spark, folder)
    return f.groupBy("src_addr").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("tot_pkts").alias("packets"), F.sum("tot_bytes").alias("bytes"),
        F.sum("src_bytes").alias("src_bytes"), F.sum("dur").alias("duration"),
        F.count_if(F.col("proto") == "tcp").alias("tcp"), F.count_if(F.col("proto") == "udp").alias("udp"),
        F.count_if(F.col("proto") == "icmp").alias("icmp"))


def cohort_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flows with the cohort ('infected', 'normal', 'other') of their source host."""
    return fl.cohort_of_source(fl.clean_flows(tables.flows(spark, folder)), tables.host_labels(spark, folder))


def reported(table: DataFrame, name: str) -> DataFrame:
    """A small result table, computed once, stored, and written as a single CSV file with a header too."""
    table = stored(table, name)
    table.coalesce(1).write.option("header", True).csv(new_output(table.sparkSession, f"{name}-csv"))
    return table


def cohort_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of duration, packets and bytes per source cohort; also written as CSV."""
    stats = st.measure_stats(cohort_flows(spark, folder), ["cohort"],
                          {"duration": "dur", "packets": "tot_pkts", "bytes": "tot_bytes"})
    return reported(stats.select("cohort", "measure", "n", "mean", "std_pop", "std_samp"), "cohort_profile_report")


def protocol_shares_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each protocol in each cohort's clean flows, zero-filled, with sample std."""
    flows = cohort_flows(spark, folder)
    shares = st.category_shares(flows, "cohort", "proto")
    return shares.select("cohort", "proto", F.col("count").alias("flows"), "share", "std")


def salient_flag_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol, flag and protocol+flag categories holding at least 5% of some cohort; written as CSV."""
    flows = cohort_flows(spark, folder)
    fam = F.explode(F.array(
        F.struct(F.lit("proto").alias("family"), F.col("proto").alias("category")),
        F.struct(F.lit("flags").alias("family"), F.col("state").alias("category")),
        F.struct(F.lit("proto_flags").alias("family"), F.concat_ws("+", "proto", "state").alias("category"))))
    longf = flows.select("cohort", fam.alias("f")).select("cohort", "f.family", "f.category")
    counts = longf.groupBy("family", "category", "cohort").agg(F.count(F.lit(1)).alias("c"))
    totals = flows.groupBy("cohort").agg(F.count(F.lit(1)).alias("total"))
    shares = counts.join(F.broadcast(totals), "cohort").withColumn("share", F.col("c") / F.col("total"))
    kept = shares.filter(F.col("share") >= 0.05).select("family", "category").distinct()
    grid = kept.crossJoin(F.broadcast(totals.select("cohort")))
    result = (grid.join(shares.select("family", "category", "cohort", "share"), ["family", "category", "cohort"], "left")
              .select("family", "category", "cohort",
                      F.bround(F.coalesce(F.col("share"), F.lit(0.0)), 2).alias("share")))
    return reported(result, "salient_flag_categories")


def protocol_bytes_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each protocol and byte level in each cohort's clean flows; written as CSV too.

    The byte counts of all clean flows in order are smoothed to the means of ten equal segments, so that a
    category is a protocol within a segment. Categories that hold at least 5% of some cohort are kept.
    """
    flows = sequence_positions(cohort_flows(spark, folder), [], "flow_id", length="total")
    segment = F.floor(F.col("pos") * BYTE_SEGMENTS / F.col("total")).cast("int")
    cells = stored(flows.groupBy("proto", segment.alias("segment"), "cohort").agg(
        F.count("*").alias("flows"), F.avg("tot_bytes").alias("mean"), F.var_pop("tot_bytes").alias("var")), "byte-cells")
    # everything else follows from the cells: their number is bounded by protocols x segments x cohorts
    mean = F.sum(F.col("mean") * F.col("flows")) / F.sum("flows")
    spread = F.sum(F.col("flows") * (F.col("var") + F.pow(F.col("mean") - F.col("overall"), 2))) / F.sum("flows")
    overall = cells.agg(mean.alias("overall"))
    scale = cells.crossJoin(overall).groupBy("overall").agg(F.sqrt(spread).alias("scale"))
    levels = cells.groupBy("segment").agg(mean.alias("level")).crossJoin(scale).select("segment", F.when(
        F.col("scale") > 0, (F.col("level") - F.col("overall")) / F.col("scale")).otherwise(0.0).alias("level"))
    totals = cells.groupBy("cohort").agg(F.sum("flows").alias("n"))
    kept = cells.join(totals, "cohort").where(20 * F.col("flows") >= F.col("n")).select("proto", "segment").distinct()
    share = F.col("flows") / F.col("n")
    table = (kept.crossJoin(totals).join(cells.select("proto", "segment", "cohort", "flows"), ["proto", "segment", "cohort"], "left")
             .fillna(0, ["flows"]).join(levels, "segment")
             .select("proto", "segment", "cohort", "level", "flows", share.alias("share"),
                     F.when(F.col("n") > 1, F.sqrt(share * (1 - share) * F.col("n") / (F.col("n") - 1))).alias("std")))
    return reported(table, "protocol_bytes_profile")


# ----------------------------------------------------------------------------- symbols and n-grams

def flow_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """One symbol per clean flow: protocol code (first-seen order) x 3 + packet-count bin."""
    symbols, _ = symbol_flows(spark, folder)
    return symbols.select("flow_id", "capture_id", "src_addr", "dst_addr", "proto_code", "pkt_bin", "symbol")


def protocol_codes_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol dictionary numbered in order of first appearance among clean flows."""
    clean = fl.clean_flows(tables.flows(spark, folder))
    return first_seen_codes(clean, "proto", "flow_id").select(
        "proto", "code", F.col("first_order").alias("first_flow_id"))


def packet_rank_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The two rank-based packet cuts of clean flows and the number of flows in each bin."""
    clean = fl.clean_flows(tables.flows(spark, folder))
    model = fit_symbols(clean)
    counts = (clean.select(bin_by_cuts("tot_pkts", model.cuts).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("flows_in_bin")))
    cuts = spark.createDataFrame(
        [(i + 1, model.cuts[i] if i < len(model.cuts) else None, i) for i in range(len(model.cuts) + 1)],
        "cut_index int, cut bigint, bin int")
    return (cuts.join(counts, "bin", "left")
            .select("cut_index", "cut", F.coalesce("flows_in_bin", F.lit(0)).cast("long").alias("flows_in_bin")))


def host_symbol_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping symbol 3-grams of each source host's clean flows."""
    symbols, _ = symbol_flows(spark, folder)
    return host_grams(symbols).select("src_addr", "pos", "gram", F.col("first_order").alias("first_flow_id"))


def global_ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact frequency of each 3-gram of the global clean flow sequence."""
    symbols, _ = symbol_flows(spark, folder)
    return ngram_counts(global_grams(symbols))


def top_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent 3-grams of each source host with count and share of the host's grams."""
    symbols, _ = symbol_flows(spark, folder)
    counts = ngram_counts(host_grams(symbols), ["src_addr"])
    pct = F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("src_addr"))
    return (st.top_k_per_key(counts.withColumn("pct", pct), ["src_addr"], "gram", "n", 10)
            .select("src_addr", "rank", "gram", "n", "pct"))


def connection_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean flow with its connection, position within the connection and symbol."""
    symbols, _ = symbol_flows(spark, folder)
    conn = fl.with_connection(symbols).select("conn_a", "conn_b", "flow_id", "symbol")
    return sequence_positions(conn, ["conn_a", "conn_b"], "flow_id").select(
        "conn_a", "conn_b", "flow_id", "pos", "symbol")


def connection_presence_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct 3-grams of each connection's flow sequence."""
    symbols, _ = symbol_flows(spark, folder)
    return connection_grams(symbols).select("conn_a", "conn_b", "gram").distinct()


def connection_count_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each 3-gram in each connection's flow sequence."""
    symbols, _ = symbol_flows(spark, folder)
    return ngram_counts(connection_grams(symbols), ["conn_a", "conn_b"])


def botnet_fingerprint_mining(spark: SparkSession, folder: str) -> DataFrame:
    """3-grams that occur in at least one infected source host and in no other source host."""
    symbols, _ = symbol_flows(spark, folder)
    infected = fl.infected_hosts(tables.host_labels(spark, folder))
    return mine_fingerprints(host_grams(symbols), infected)


# ----------------------------------------------------------------------------- reference SQL
# Independent SQL statements of what the jobs above return, over the stored tables registered as views
# under their own names. They state the semantics plainly (single-node windows and joins) and serve as
# test oracles for the distributed jobs.

_CLEAN = "clean AS (SELECT * FROM binetflows WHERE NOT contains(label, 'Background'))"
_STATUS = ("status AS (SELECT host, bool_or(status = 'infected') AS inf, bool_or(status = 'normal') AS nor "
           "FROM host_labels GROUP BY host)")
_COHORT = ("cohorts AS (SELECT CASE WHEN s.inf THEN 'infected' WHEN s.nor THEN 'normal' ELSE 'other' END AS cohort, "
           "f.* FROM clean f LEFT JOIN status s ON f.src_addr = s.host)")
_SYMBOLS = """codes AS (SELECT proto, CAST(row_number() OVER (ORDER BY min(flow_id), proto) - 1 AS INTEGER) AS code,
                 min(flow_id) AS first_flow_id FROM clean GROUP BY proto),
ranked AS (SELECT tot_pkts, row_number() OVER (ORDER BY tot_pkts) - 1 AS i, count(*) OVER () AS n FROM clean),
cuts AS (SELECT max(CASE WHEN i = least(ceil(n / 3.0), n - 1) THEN tot_pkts END) AS c1,
                max(CASE WHEN i = least(ceil(2 * n / 3.0), n - 1) THEN tot_pkts END) AS c2 FROM ranked),
symbols AS (SELECT f.*, c.code AS proto_code,
                   CAST((f.tot_pkts > k.c1)::INTEGER + (f.tot_pkts > k.c2)::INTEGER AS INTEGER) AS pkt_bin,
                   CAST(c.code * 3 + (f.tot_pkts > k.c1)::INTEGER + (f.tot_pkts > k.c2)::INTEGER AS INTEGER) AS symbol
            FROM clean f JOIN codes c USING (proto) CROSS JOIN cuts k)"""
_HOST_GRAMS = """hw AS (SELECT src_addr, flow_id, symbol,
                 row_number() OVER w - 1 AS pos, lead(symbol, 1) OVER w AS s1, lead(symbol, 2) OVER w AS s2
          FROM symbols WINDOW w AS (PARTITION BY src_addr ORDER BY flow_id)),
host_grams AS (SELECT src_addr, CAST(pos AS BIGINT) AS pos, symbol || ',' || s1 || ',' || s2 AS gram,
                      flow_id AS first_flow_id FROM hw WHERE s2 IS NOT NULL)"""
_CONN_GRAMS = """cw AS (SELECT least(src_addr, dst_addr) AS conn_a, greatest(src_addr, dst_addr) AS conn_b, flow_id, symbol,
                 row_number() OVER w - 1 AS pos, lead(symbol, 1) OVER w AS s1, lead(symbol, 2) OVER w AS s2
          FROM symbols WINDOW w AS (PARTITION BY least(src_addr, dst_addr), greatest(src_addr, dst_addr) ORDER BY flow_id)),
conn_grams AS (SELECT conn_a, conn_b, symbol || ',' || s1 || ',' || s2 AS gram FROM cw WHERE s2 IS NOT NULL)"""
_INFECTED = "infected AS (SELECT DISTINCT host FROM host_labels WHERE status = 'infected')"

FLOWS_WITHOUT_BACKGROUND_SQL = f"""WITH {_CLEAN}
SELECT flow_id, capture_id, start_time, proto, src_addr, dst_addr, tot_pkts, tot_bytes, label FROM clean"""

INFECTED_HOST_FLOWS_SQL = f"""WITH {_INFECTED}
SELECT flow_id, 'src' AS side, capture_id, src_addr, dst_addr, label FROM binetflows WHERE src_addr IN (SELECT host FROM infected)
UNION ALL
SELECT flow_id, 'dst' AS side, capture_id, src_addr, dst_addr, label FROM binetflows WHERE dst_addr IN (SELECT host FROM infected)"""

TAG_SEED_HOST_FLOWS_SQL = """WITH seeds AS (SELECT capture_id, min(host) AS seed FROM host_labels WHERE status = 'infected' GROUP BY capture_id)
SELECT f.flow_id, f.capture_id, coalesce(f.src_addr = s.seed OR f.dst_addr = s.seed, false) AS touches_seed
FROM binetflows f LEFT JOIN seeds s USING (capture_id)"""

SELF_CONNECTION_FLOWS_SQL = """SELECT flow_id, capture_id, src_addr, proto, label FROM binetflows WHERE src_addr = dst_addr"""

HOST_PEER_COUNTS_SQL = f"""WITH {_INFECTED}
SELECT i.host, CASE WHEN f.src_addr = i.host THEN f.dst_addr ELSE f.src_addr END AS peer, count(*) AS flows
FROM binetflows f JOIN infected i ON f.src_addr = i.host OR f.dst_addr = i.host GROUP BY ALL"""

DISTINCT_CONNECTIONS_SQL = f"""WITH {_CLEAN}
SELECT least(src_addr, dst_addr) AS conn_a, greatest(src_addr, dst_addr) AS conn_b, count(*) AS flows FROM clean GROUP BY ALL"""

FLOW_CARDINALITY_COLUMNS = ["start_time", "dur", "proto", "src_addr", "sport", "dir", "dst_addr", "dport", "state",
                            "stos", "dtos", "tot_pkts", "tot_bytes", "src_bytes", "label"]
COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT capture_id, '{c}' AS "column", count(DISTINCT {c}) AS "distinct", count(*) - count({c}) AS nulls
FROM binetflows GROUP BY capture_id""" for c in FLOW_CARDINALITY_COLUMNS)

LABEL_VALUE_COUNTS_SQL = """SELECT capture_id, 'label' AS "column", label AS value, count(*) AS n FROM binetflows GROUP BY ALL
UNION ALL
SELECT capture_id, 'proto' AS "column", proto AS value, count(*) AS n FROM binetflows GROUP BY ALL"""

HOST_FEATURE_SUMS_SQL = """SELECT src_addr, count(*) AS flows, CAST(sum(tot_pkts) AS BIGINT) AS packets,
  CAST(sum(tot_bytes) AS BIGINT) AS bytes, CAST(sum(src_bytes) AS BIGINT) AS src_bytes, sum(dur) AS duration,
  count(*) FILTER (WHERE proto = 'tcp') AS tcp, count(*) FILTER (WHERE proto = 'udp') AS udp,
  count(*) FILTER (WHERE proto = 'icmp') AS icmp
FROM binetflows GROUP BY src_addr"""

COHORT_PROFILE_REPORT_SQL = f"""WITH {_CLEAN}, {_STATUS}, {_COHORT}
SELECT cohort, 'duration' AS measure, count(dur) AS n, avg(dur) AS mean, stddev_pop(dur) AS std_pop, stddev_samp(dur) AS std_samp FROM cohorts GROUP BY cohort
UNION ALL
SELECT cohort, 'packets', count(tot_pkts), avg(tot_pkts), stddev_pop(tot_pkts), stddev_samp(tot_pkts) FROM cohorts GROUP BY cohort
UNION ALL
SELECT cohort, 'bytes', count(tot_bytes), avg(tot_bytes), stddev_pop(tot_bytes), stddev_samp(tot_bytes) FROM cohorts GROUP BY cohort"""

PROTOCOL_SHARES_BY_COHORT_SQL = f"""WITH {_CLEAN}, {_STATUS}, {_COHORT},
tot AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort),
protos AS (SELECT DISTINCT proto FROM cohorts),
cnt AS (SELECT cohort, proto, count(*) AS k FROM cohorts GROUP BY ALL),
g AS (SELECT t.cohort, p.proto, t.n, coalesce(c.k, 0) AS k FROM tot t CROSS JOIN protos p
      LEFT JOIN cnt c ON c.cohort = t.cohort AND c.proto = p.proto)
SELECT cohort, proto, k AS flows, k / n AS share,
       CASE WHEN n > 1 THEN sqrt((k / n) * (1 - k / n) * n / (n - 1)) END AS std FROM g"""

SALIENT_FLAG_CATEGORIES_SQL = f"""WITH {_CLEAN}, {_STATUS}, {_COHORT},
cats AS (SELECT cohort, 'proto' AS family, proto AS category FROM cohorts
         UNION ALL SELECT cohort, 'flags', state FROM cohorts
         UNION ALL SELECT cohort, 'proto_flags', proto || '+' || state FROM cohorts),
tot AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort),
sh AS (SELECT c.family, c.category, c.cohort, count(*) / any_value(t.n) AS share
       FROM cats c JOIN tot t USING (cohort) GROUP BY ALL),
kept AS (SELECT DISTINCT family, category FROM sh WHERE share >= 0.05)
SELECT k.family, k.category, t.cohort, round_even(coalesce(s.share, 0.0), 2) AS share
FROM kept k CROSS JOIN tot t LEFT JOIN sh s ON s.family = k.family AND s.category = k.category AND s.cohort = t.cohort"""

PROTOCOL_BYTES_PROFILE_SQL = f"""WITH {_CLEAN}, {_STATUS}, {_COHORT},
s AS (SELECT *, CAST(floor((row_number() OVER (ORDER BY flow_id) - 1) * 10 / count(*) OVER ()) AS INTEGER) AS segment,
             avg(tot_bytes) OVER () AS m, stddev_pop(tot_bytes) OVER () AS sd FROM cohorts),
lev AS (SELECT segment, avg(CASE WHEN sd > 0 THEN (tot_bytes - m) / sd ELSE 0 END) AS level FROM s GROUP BY segment),
tot AS (SELECT cohort, count(*) AS n FROM s GROUP BY cohort),
cnt AS (SELECT proto, segment, cohort, count(*) AS flows FROM s GROUP BY ALL),
kept AS (SELECT DISTINCT proto, segment FROM cnt JOIN tot USING (cohort) WHERE 20 * flows >= n)
SELECT k.proto, k.segment, t.cohort, l.level, coalesce(c.flows, 0) AS flows, coalesce(c.flows, 0) / t.n AS share,
       CASE WHEN t.n > 1 THEN sqrt(coalesce(c.flows, 0) / t.n * (1 - coalesce(c.flows, 0) / t.n) * t.n / (t.n - 1)) END AS std
FROM kept k CROSS JOIN tot t JOIN lev l USING (segment) LEFT JOIN cnt c ON c.proto = k.proto AND c.segment = k.segment AND c.cohort = t.cohort"""

FLOW_SYMBOLS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}
SELECT flow_id, capture_id, src_addr, dst_addr, proto_code, pkt_bin, symbol FROM symbols"""

PROTOCOL_CODES_FIRST_SEEN_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}
SELECT proto, code, first_flow_id FROM codes"""

PACKET_RANK_BINS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS},
bins AS (SELECT pkt_bin, count(*) AS k FROM symbols GROUP BY pkt_bin),
rows_ AS (SELECT 1 AS cut_index, c1 AS cut, 0 AS b FROM cuts UNION ALL SELECT 2, c2, 1 FROM cuts
          UNION ALL SELECT 3, NULL, 2)
SELECT CAST(cut_index AS INTEGER) AS cut_index, CAST(cut AS BIGINT) AS cut, coalesce(k, 0) AS flows_in_bin
FROM rows_ LEFT JOIN bins ON bins.pkt_bin = rows_.b"""

HOST_SYMBOL_NGRAMS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS}
SELECT src_addr, pos, gram, first_flow_id FROM host_grams"""

GLOBAL_NGRAM_COUNTS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS},
gw AS (SELECT symbol, lead(symbol, 1) OVER w AS s1, lead(symbol, 2) OVER w AS s2 FROM symbols WINDOW w AS (ORDER BY flow_id))
SELECT symbol || ',' || s1 || ',' || s2 AS gram, count(*) AS n FROM gw WHERE s2 IS NOT NULL GROUP BY 1"""

TOP_NGRAMS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS},
c AS (SELECT src_addr, gram, count(*) AS n FROM host_grams GROUP BY ALL),
r AS (SELECT src_addr, CAST(row_number() OVER (PARTITION BY src_addr ORDER BY n DESC, gram) AS INTEGER) AS rank, gram, n,
             100.0 * n / sum(n) OVER (PARTITION BY src_addr) AS pct FROM c)
SELECT src_addr, rank, gram, n, pct FROM r WHERE rank <= 10"""

CONNECTION_FLOWS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}
SELECT least(src_addr, dst_addr) AS conn_a, greatest(src_addr, dst_addr) AS conn_b, flow_id,
       CAST(row_number() OVER (PARTITION BY least(src_addr, dst_addr), greatest(src_addr, dst_addr) ORDER BY flow_id) - 1 AS BIGINT) AS pos,
       symbol FROM symbols"""

CONNECTION_PRESENCE_PROFILES_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_CONN_GRAMS}
SELECT DISTINCT conn_a, conn_b, gram FROM conn_grams"""

CONNECTION_COUNT_PROFILES_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_CONN_GRAMS}
SELECT conn_a, conn_b, gram, count(*) AS n FROM conn_grams GROUP BY ALL"""

BOTNET_FINGERPRINT_MINING_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS}, {_INFECTED},
hg AS (SELECT DISTINCT g.src_addr, g.gram, i.host IS NOT NULL AS inf FROM host_grams g LEFT JOIN infected i ON g.src_addr = i.host),
per AS (SELECT gram, count(*) FILTER (WHERE inf) AS infected_hosts, count(*) FILTER (WHERE NOT inf) AS others FROM hg GROUP BY gram),
act AS (SELECT count(DISTINCT src_addr) AS a FROM hg WHERE inf)
SELECT gram, infected_hosts, infected_hosts = a AS in_all FROM per CROSS JOIN act WHERE infected_hosts > 0 AND others = 0"""
