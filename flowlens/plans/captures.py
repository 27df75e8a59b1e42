"""Jobs that look into captures one by one: shared control servers, hosts that act like a known bot for a
while, and whether botnet fingerprints carry over from one capture to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.storage import new_output, stored
from flowlens.operators import flows as fl
from flowlens.operators.sequences import ngrams
from flowlens.plans.flows import _CLEAN, _SYMBOLS, symbol_flows
from flowlens.sources import tables

HOST = ["capture_id", "host"]


def contacts(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Who exchanged flows with whom in each capture, one row for each side of a pair of addresses.

    Returns ``[capture_id, address, contact, flows, first_contact, address_role, contact_role]``. A role is
    'infected', 'normal', 'listed' for any other status, or null for hosts that no label names.
    """
    pairs = (flows.where("src_addr != dst_addr")
             .groupBy("capture_id", F.least("src_addr", "dst_addr").alias("a"), F.greatest("src_addr", "dst_addr").alias("b"))
             .agg(F.count("*").alias("flows"), F.min("start_time").alias("first_contact")))
    sides = F.expr("stack(2, a, b, b, a)").alias("address", "contact")
    role = F.when(F.col("infected"), "infected").when(F.col("listed_normal"), "normal").otherwise("listed")
    roles = fl.host_status(labels, per_capture=True).select(*HOST, role.alias("role"))
    found = pairs.select("capture_id", "flows", "first_contact", sides)
    for side in ("address", "contact"):
        found = found.join(roles.withColumnsRenamed({"host": side, "role": f"{side}_role"}), ["capture_id", side], "left")
    return found


def control_server_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that at least half of a capture's active infected hosts contact and no known clean host does.

    Such an address may be a server that controls the bots, or another bot. Also writes the unlisted hosts in
    contact with each candidate, as further suspects.
    """
    found = stored(contacts(tables.flows(spark, folder), tables.host_labels(spark, folder)), "capture-contacts")
    infected = F.col("contact_role") == "infected"
    active = found.where("address_role = 'infected'").groupBy("capture_id").agg(F.count_distinct("address").alias("active"))
    counts = (found.where("address_role is distinct from 'normal'").groupBy("capture_id", "address")
              .agg(F.count_if(infected).alias("infected_hosts"), F.count_if(F.col("contact_role").isNull()).alias("other_hosts"),
                   F.sum(F.when(infected, F.col("flows"))).alias("flows"),
                   F.min(F.when(infected, F.col("first_contact"))).alias("first_contact"),
                   F.count_if(F.col("contact_role") == "normal").alias("normal_hosts"))
              .where("infected_hosts > 0 and normal_hosts = 0"))
    candidates = stored(counts.join(active, "capture_id").where("2 * infected_hosts >= active").drop("normal_hosts", "active"),
                        "control-server-candidates")
    (found.where("contact_role is null").join(candidates.select("capture_id", "address"), ["capture_id", "address"], "left_semi")
     .select("capture_id", "address", F.col("contact").alias("suspect"), "flows", "first_contact")
     .write.parquet(new_output(spark, "control-server-suspects")))
    return candidates


def host_behaviour_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How much each source host behaves like a known bot, in day-long windows that start every six hours.

    The bot is the capture's infected source host with the smallest address. Similarity is the cosine between
    the counts of flow-symbol 3-grams of the host in the window and of the bot in the whole capture. Windows
    with fewer than three flows of a host hold no 3-gram and are left out.
    """
    symbols = symbol_flows(spark, folder)[0].select("capture_id", F.col("src_addr").alias("host"), "flow_id", "start_time", "symbol")
    labels = tables.host_labels(spark, folder)
    seeds = stored(fl.seed_hosts(labels, symbols, per_capture=True).withColumnRenamed("seed", "host"), "seed-hosts")
    profile = stored(ngrams(symbols.join(seeds, HOST, "left_semi"), ["capture_id"], "flow_id", "symbol")
                     .groupBy("capture_id", "gram").agg(F.count("*").alias("seed_n")), "seed-profiles")
    lengths = profile.groupBy("capture_id").agg(F.sqrt(F.sum(F.col("seed_n") ** 2)).alias("seed_length"))
    others = symbols.join(seeds, HOST, "left_anti").join(lengths, "capture_id", "left_semi")
    windows = others.withColumn("window", F.window("start_time", "24 hours", "6 hours")).withColumn("window_start", F.col("window.start"))
    key = [*HOST, "window_start"]
    grams = ngrams(windows, key, "flow_id", "symbol").groupBy(*key, "gram").agg(F.count("*").alias("n"))
    scores = grams.join(profile, ["capture_id", "gram"], "left").groupBy(*key).agg(
        (F.sum("n") + 2).alias("flows"),  # a sequence has two 3-grams fewer than flows
        F.sum(F.col("n") * F.coalesce("seed_n", F.lit(0))).alias("shared"), F.sqrt(F.sum(F.col("n") ** 2)).alias("length"))
    infected = fl.infected_hosts(labels, per_capture=True).withColumn("infected", F.lit(True))
    return scores.join(lengths, "capture_id").join(infected, HOST, "left").select(
        *key, "flows", (F.col("shared") / (F.col("length") * F.col("seed_length"))).alias("similarity"),
        F.coalesce("infected", F.lit(False)).alias("infected"))


def fingerprint_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """How many infected hosts and false alarms each capture gets from fingerprints learned in all others.

    A fingerprint for a capture is a 3-gram of flow symbols that some infected host and no other source host
    has in the remaining captures. They follow from how many captures have the 3-gram on each kind of host,
    less the judged capture itself, so no capture is compared with another.
    """
    symbols = symbol_flows(spark, folder)[0].select("capture_id", F.col("src_addr").alias("host"), "flow_id", "symbol")
    labels = tables.host_labels(spark, folder)
    infected = fl.infected_hosts(labels, per_capture=True).withColumn("listed", F.lit(True))

    def with_truth(hosts: DataFrame) -> DataFrame:
        return hosts.join(infected, HOST, "left").withColumn("infected", F.coalesce("listed", F.lit(False))).drop("listed")

    grams = stored(with_truth(ngrams(symbols, HOST, "flow_id", "symbol").select(*HOST, "gram").distinct()), "capture-grams")
    here = grams.groupBy("capture_id", "gram").agg(F.max(F.col("infected").cast("int")).alias("bad"),
                                                   F.max((~F.col("infected")).cast("int")).alias("good"))
    total = here.groupBy("gram").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    seen = stored(here.join(total, "gram").select(
        "capture_id", "gram", F.expr("all_bad > bad and all_good = good").alias("fingerprint"),
        F.expr("all_bad > 0 and all_good = 0").alias("everywhere")), "gram-captures")
    # 3-grams that only infected hosts have count for every capture, but for one that is alone in having them
    common = seen.where("everywhere").agg(F.count_distinct("gram").alias("common"))
    own = seen.groupBy("capture_id").agg(
        (F.count_if(F.expr("fingerprint and not everywhere")) - F.count_if(F.expr("everywhere and not fingerprint"))).alias("own"))
    flagged = grams.join(seen.where("fingerprint"), ["capture_id", "gram"], "left_semi").select(*HOST, F.lit(True).alias("hit")).distinct()
    judged = with_truth(symbols.select(*HOST).union(labels.select(*HOST)).distinct()).join(flagged, HOST, "left")
    hit, bad = F.coalesce("hit", F.lit(False)), F.col("infected")
    counts = judged.groupBy("capture_id").agg(F.count_if(bad & hit).alias("tp"), F.count_if(~bad & hit).alias("fp"),
                                              F.count_if(~bad & ~hit).alias("tn"), F.count_if(bad & ~hit).alias("fn"))
    return counts.join(own, "capture_id", "left").join(F.broadcast(common)).select(
        "capture_id", (F.col("common") + F.coalesce("own", F.lit(0))).alias("fingerprints"), "tp", "fp", "tn", "fn")


# ----------------------------------------------------------------------------- reference SQL
# What the jobs return, stated over the stored tables (views named after the tables).

_LISTED = """listed AS (SELECT capture_id, host, bool_or(status = 'infected') AS inf,
           bool_or(status = 'normal') AND NOT bool_or(status = 'infected') AS nor FROM host_labels GROUP BY ALL)"""
_CAPTURE_GRAMS = """cg AS (SELECT capture_id, src_addr AS host, symbol || ',' || lead(symbol, 1) OVER w || ',' || lead(symbol, 2) OVER w AS gram
       FROM symbols WINDOW w AS (PARTITION BY capture_id, src_addr ORDER BY flow_id))"""

CONTROL_SERVER_CANDIDATES_SQL = f"""WITH {_LISTED},
ends AS (SELECT capture_id, src_addr AS a, dst_addr AS b, start_time FROM binetflows WHERE src_addr <> dst_addr
         UNION ALL SELECT capture_id, dst_addr, src_addr, start_time FROM binetflows WHERE src_addr <> dst_addr),
active AS (SELECT e.capture_id, count(DISTINCT a) AS n FROM ends e JOIN listed l ON l.capture_id = e.capture_id AND host = a AND inf GROUP BY ALL)
SELECT e.capture_id, a AS address, count(DISTINCT b) FILTER (l.inf) AS infected_hosts,
       count(DISTINCT b) FILTER (l.host IS NULL) AS other_hosts, count(*) FILTER (l.inf) AS flows, min(start_time) FILTER (l.inf) AS first_contact
FROM ends e JOIN active USING (capture_id) LEFT JOIN listed l ON l.capture_id = e.capture_id AND l.host = b
WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.capture_id = e.capture_id AND o.host = a AND o.nor)
GROUP BY e.capture_id, a, active.n
HAVING NOT coalesce(bool_or(l.nor), false) AND count(DISTINCT b) FILTER (l.inf) * 2 >= active.n"""

HOST_BEHAVIOUR_TIMELINE_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_LISTED}, {_CAPTURE_GRAMS},
seeds AS (SELECT capture_id, min(host) AS host FROM listed SEMI JOIN symbols s ON s.capture_id = listed.capture_id AND s.src_addr = host
          WHERE inf GROUP BY capture_id),
profile AS (SELECT capture_id, gram, count(*) AS n FROM cg JOIN seeds USING (capture_id, host) WHERE gram IS NOT NULL GROUP BY ALL),
size AS (SELECT capture_id, sqrt(sum(n * n)) AS len FROM profile GROUP BY ALL),
win AS (SELECT *, time_bucket(INTERVAL 6 HOUR, start_time, TIMESTAMPTZ '2000-01-01 00:00:00+00') - k * INTERVAL 6 HOUR AS ws
        FROM symbols, range(4) r(k)),
wg AS (SELECT capture_id, src_addr AS host, ws, symbol || ',' || lead(symbol, 1) OVER w || ',' || lead(symbol, 2) OVER w AS gram
       FROM win WINDOW w AS (PARTITION BY capture_id, src_addr, ws ORDER BY flow_id)),
counts AS (SELECT capture_id, host, ws, gram, count(*) AS n FROM wg GROUP BY ALL)
SELECT capture_id, c.host, ws AS window_start, CAST(sum(c.n) AS BIGINT) AS flows,
       coalesce(sum(c.n * p.n), 0) / sqrt(sum(c.n * c.n) FILTER (gram IS NOT NULL)) / any_value(len) AS similarity,
       coalesce(any_value(inf), false) AS infected
FROM counts c JOIN size USING (capture_id) LEFT JOIN profile p USING (capture_id, gram) LEFT JOIN listed l USING (capture_id, host)
WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.capture_id = c.capture_id AND s.host = c.host)
GROUP BY capture_id, c.host, ws HAVING sum(c.n) >= 3"""

FINGERPRINT_TRANSFER_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_LISTED}, {_CAPTURE_GRAMS},
known AS (SELECT DISTINCT capture_id, host, gram, coalesce(inf, false) AS inf FROM cg LEFT JOIN listed USING (capture_id, host) WHERE gram IS NOT NULL),
judged AS (SELECT capture_id, src_addr AS host FROM symbols UNION SELECT capture_id, host FROM host_labels),
prints AS (SELECT c.capture_id, gram FROM (SELECT DISTINCT capture_id FROM judged) c JOIN known k ON k.capture_id <> c.capture_id
           GROUP BY ALL HAVING bool_and(inf)),
sizes AS (SELECT capture_id, count(*) AS n FROM prints GROUP BY ALL),
hits AS (SELECT DISTINCT capture_id, host, true AS hit FROM known JOIN prints USING (capture_id, gram)),
rows AS (SELECT capture_id, host, coalesce(inf, false) AS inf, coalesce(hit, false) AS hit
         FROM judged LEFT JOIN listed USING (capture_id, host) LEFT JOIN hits USING (capture_id, host))
SELECT capture_id, coalesce(any_value(n), 0) AS fingerprints, count(*) FILTER (inf AND hit) AS tp, count(*) FILTER (NOT inf AND hit) AS fp,
       count(*) FILTER (NOT inf AND NOT hit) AS tn, count(*) FILTER (inf AND NOT hit) AS fn
FROM rows LEFT JOIN sizes USING (capture_id) GROUP BY capture_id"""
