"""Host profiling jobs: Markov transition models, similarity to a seed host, sweeps and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.small import broadcast_if_small
from flowlens.functions.storage import new_output, stored
from flowlens.operators import flows as fl
from flowlens.operators.metrics import confusion_counts, roc_curve
from flowlens.operators.profiling import markov_scores, seed_model, shared_state_scores
from flowlens.operators.sequences import join_items, ngrams, sequence_windows, transition_counts, transition_model
from flowlens.plans.flows import _CLEAN, _HOST_GRAMS, _SYMBOLS, host_grams, symbol_flows
from flowlens.sources import tables

TOLERANCE = 0.3
MIN_SCORE = 20
SWEEP_TOLERANCES = [0.1, 0.2, 0.3, 0.4, 0.5]
SWEEP_MIN_SCORES = list(range(30, 50, 2))


def _tolerances(spark: SparkSession, values) -> DataFrame:
    return spark.createDataFrame([(float(v),) for v in values], "tolerance double")


def protocol_state_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Markov states of two consecutive protocols in each source host's clean flow sequence."""
    clean = fl.clean_flows(tables.flows(spark, folder))
    w = sequence_windows(clean, ["src_addr"], "flow_id", "proto", 2)
    return w.select("src_addr", "pos", join_items("items", "-").alias("state"))


def host_models(symbols: DataFrame, keys: list) -> DataFrame:
    """3-gram transition model of each key's clean flow sequence: ``keys + [from_state, to_state, n, p]``."""
    counts = transition_counts(symbols, keys, "flow_id", "symbol", 3, sep=",")
    return transition_model(counts, keys)


def host_transition_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per source host, transition probabilities between consecutive 3-gram states with START and END."""
    symbols, _ = symbol_flows(spark, folder)
    return host_models(symbols, ["src_addr"]).select("src_addr", "from_state", "to_state", "n", "p")


def _global_seed(labels: DataFrame, sources: DataFrame) -> DataFrame:
    """The infected host with the smallest address among hosts that send clean flows: one row ``seed``."""
    return fl.seed_hosts(labels, sources.select(F.col("src_addr").alias("host")), per_capture=False)


def markov_similarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity of every source host's 3-gram transition model to the seed infected host's model."""
    symbols, _ = symbol_flows(spark, folder)
    labels = tables.host_labels(spark, folder)
    models = host_models(symbols, ["src_addr"]).withColumnRenamed("src_addr", "host")
    seed = _global_seed(labels, symbols.select("src_addr").distinct())
    seed_cells = seed_model(models.withColumn("_g", F.lit(1)), seed.withColumn("_g", F.lit(1)), ["_g"])
    scores = markov_scores(models.withColumn("_g", F.lit(1)), seed_cells, ["_g"],
                           _tolerances(spark, [TOLERANCE]))
    scores = scores.join(F.broadcast(seed.withColumnRenamed("seed", "host")), "host", "left_anti")
    return scores.select(F.col("host").alias("src_addr"), "score")


def capture_scores(spark: SparkSession, folder: str, tolerances) -> DataFrame:
    """Per capture and tolerance, the score of every host against the capture's seed, with truth.

    Hosts are the capture's clean-flow sources and its listed hosts, except the seed; a host with no
    clean flows scores 0. Captures with no infected clean-flow source have no seed and no rows.
    Returns ``[capture_id, host, tolerance, score, infected]``.
    """
    symbols, _ = symbol_flows(spark, folder)
    labels = tables.host_labels(spark, folder)
    keys = ["capture_id", "host"]
    models = host_models(symbols.withColumnRenamed("src_addr", "host"), keys)
    sources = symbols.select("capture_id", F.col("src_addr").alias("host")).distinct()
    seeds = fl.seed_hosts(labels, sources, per_capture=True)
    seed_cells = seed_model(models, seeds, ["capture_id"])
    tol = _tolerances(spark, tolerances)
    scored = markov_scores(models, seed_cells, ["capture_id"], tol)
    status = fl.host_status(labels, per_capture=True).select("capture_id", "host", "infected")
    hosts = sources.unionByName(labels.select("capture_id", "host")).distinct()
    seeds_b = broadcast_if_small(seeds)
    hosts = (hosts.join(seeds_b, "capture_id", "inner")
             .filter(F.col("host") != F.col("seed")).drop("seed"))
    grid = hosts.crossJoin(F.broadcast(tol))
    return (grid.join(scored, ["capture_id", "host", "tolerance"], "left")
            .join(broadcast_if_small(status), ["capture_id", "host"], "left")
            .select("capture_id", "host", "tolerance",
                    F.coalesce("score", F.lit(0)).cast("long").alias("score"),
                    F.coalesce("infected", F.lit(False)).alias("infected")))


def markov_profile_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts flagged as resembling the capture's seed bot (score >= 20 at tolerance 0.3), with truth.

    Also writes per-capture confusion counts of flagged against infected.
    """
    scores = capture_scores(spark, folder, [TOLERANCE])
    result = scores.select("capture_id", "host", "score", (F.col("score") >= MIN_SCORE).alias("flagged"),
                           "infected")
    root = new_output(spark, "markov_profile_detection")
    result.write.mode("overwrite").parquet(f"{root}/hosts")
    stored = spark.read.parquet(f"{root}/hosts")
    confusion_counts(stored, "infected", "flagged", ["capture_id"]).write.mode("overwrite").parquet(f"{root}/confusion")
    return stored


def infection_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Further infections and false alarms that two methods find from one known infected host per capture.

    'profile' flags hosts whose transition model resembles that of the seed host. 'fingerprint' flags hosts
    with any 3-gram of the seed that no host listed as normal has; these 3-grams are written too. Judged are
    the hosts of the capture but for the seed and those listed as normal. ``only_here`` counts infected hosts
    that the other method misses.
    """
    symbols, _ = symbol_flows(spark, folder)
    labels = tables.host_labels(spark, folder)
    host, gram = ["capture_id", "host"], ["capture_id", "gram"]
    grams = stored(ngrams(symbols.withColumnRenamed("src_addr", "host"), host, "flow_id", "symbol").select(*host, "gram").distinct(),
                   "capture-grams")
    seeds = fl.seed_hosts(labels, symbols.select("capture_id", F.col("src_addr").alias("host")), per_capture=True)
    normal = fl.host_status(labels, per_capture=True).where("listed_normal and not infected").select(*host)
    prints = stored(grams.join(seeds.withColumnRenamed("seed", "host"), host, "left_semi")
                    .join(grams.join(normal, host, "left_semi"), gram, "left_anti"), "seed-fingerprints")
    matched = grams.join(prints.select(*gram), gram, "left_semi").select(*host, F.lit(True).alias("fingerprint")).distinct()
    judged = (markov_profile_detection(spark, folder).join(normal, host, "left_anti").join(matched, host, "left")
              .select(*host, "infected", F.col("flagged").alias("profile"), F.coalesce("fingerprint", F.lit(False)).alias("fingerprint")))
    methods = F.array(*(F.struct(F.lit(a).alias("method"), F.col(a).alias("flagged"), F.col(b).alias("other"))
                        for a, b in (("profile", "fingerprint"), ("fingerprint", "profile"))))
    each = judged.select("capture_id", "infected", F.explode(methods).alias("m")).select("capture_id", "infected", "m.*")
    hit, infected = F.col("flagged"), F.col("infected")
    counts = each.groupBy("capture_id", "method").agg(
        F.count_if(infected & hit).alias("tp"), F.count_if(~infected & hit).alias("fp"), F.count_if(~infected & ~hit).alias("tn"),
        F.count_if(infected & ~hit).alias("fn"), F.count_if(infected & hit & ~F.col("other")).alias("only_here"))
    rows = seeds.select("capture_id", F.explode(F.array(F.lit("profile"), F.lit("fingerprint"))).alias("method"))
    return rows.join(counts, ["capture_id", "method"], "left").fillna(0)


def score_separation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture: score range of infected and benign hosts and confusion counts at the cut."""
    scores = capture_scores(spark, folder, [TOLERANCE])
    flagged = F.col("score") >= MIN_SCORE
    inf = F.col("infected")
    return scores.groupBy("capture_id").agg(
        F.min(F.when(inf, F.col("score"))).alias("min_infected"),
        F.max(F.when(inf, F.col("score"))).alias("max_infected"),
        F.max(F.when(~inf, F.col("score"))).alias("max_benign"),
        F.count_if(inf & flagged).alias("tp"), F.count_if(~inf & flagged).alias("fp"),
        F.count_if(~inf & ~flagged).alias("tn"), F.count_if(inf & ~flagged).alias("fn"))


def profile_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts over tolerances 0.1..0.5 x minimum scores 30..48, ranked by misses then false alarms."""
    scores = capture_scores(spark, folder, SWEEP_TOLERANCES)
    mins = spark.createDataFrame([(m,) for m in SWEEP_MIN_SCORES], "min_score int")
    grid = scores.crossJoin(F.broadcast(mins))
    flagged = F.col("score") >= F.col("min_score")
    inf = F.col("infected")
    counts = grid.groupBy("capture_id", "tolerance", "min_score").agg(
        F.count_if(inf & flagged).alias("tp"), F.count_if(~inf & flagged).alias("fp"),
        F.count_if(~inf & ~flagged).alias("tn"), F.count_if(inf & ~flagged).alias("fn"))
    w = Window.partitionBy("capture_id").orderBy("fn", "fp", "tolerance", "min_score")
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def flow_score_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points and trapezoid AUC of the Markov similarity score as a ranking of infected hosts."""
    return roc_curve(capture_scores(spark, folder, [TOLERANCE]), "score", "infected")


def protocol_markov_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity to the seed over protocol transition models of flows in both directions."""
    clean = fl.clean_flows(tables.flows(spark, folder))
    labels = tables.host_labels(spark, folder)
    hosts = (clean.select(F.col("src_addr").alias("host"))
             .unionByName(labels.select("host")).distinct())
    ends = (clean.select(F.col("src_addr").alias("host"), "flow_id", "proto")
            .unionByName(clean.filter(F.col("src_addr") != F.col("dst_addr"))
                         .select(F.col("dst_addr").alias("host"), "flow_id", "proto")))
    ends = ends.join(hosts, "host", "left_semi")
    models = transition_model(transition_counts(ends, ["host"], "flow_id", "proto", 1), ["host"])
    seed = _global_seed(labels, clean.select("src_addr").distinct())
    seed_cells = (models.join(F.broadcast(seed.withColumnRenamed("seed", "host")), "host", "left_semi")
                  .select("from_state", "to_state", F.col("p").alias("p_seed")))
    scored = shared_state_scores(models, seed_cells, 0.1, host="host")
    others = hosts.join(F.broadcast(seed.withColumnRenamed("seed", "host")), "host", "left_anti")
    return (others.join(scored, "host", "left")
            .select("host", F.coalesce("shared_states", F.lit(0)).cast("long").alias("shared_states"),
                    F.coalesce("score", F.lit(0)).cast("long").alias("score")))


def fingerprint_host_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose sequence contains any of the infected hosts' five most frequent 3-grams."""
    symbols, _ = symbol_flows(spark, folder)
    labels = tables.host_labels(spark, folder)
    grams = host_grams(symbols)
    infected = broadcast_if_small(fl.infected_hosts(labels).withColumnRenamed("host", "src_addr"))
    top = (grams.join(infected, "src_addr", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("gram")).limit(5).select("gram"))
    matched = (grams.join(F.broadcast(top), "gram", "left_semi").select("src_addr", "gram").distinct()
               .groupBy("src_addr").agg(F.count(F.lit(1)).alias("matched")))
    status = fl.host_status(labels).select("host", "infected")
    hosts = symbols.select(F.col("src_addr").alias("host")).unionByName(labels.select("host")).distinct()
    out = (hosts.join(matched.withColumnRenamed("src_addr", "host"), "host", "left")
           .join(broadcast_if_small(status), "host", "left"))
    m = F.coalesce("matched", F.lit(0)).cast("long")
    return out.select("host", m.alias("matched"), (m > 0).alias("flagged"),
                      F.coalesce("infected", F.lit(False)).alias("infected"))


# ----------------------------------------------------------------------------- reference SQL
# Independent single-node statements of what the jobs above return, over the stored tables registered
# as views under their own names; used as test oracles.

_STATES = """seq AS (SELECT src_addr, pos, gram, lead(gram) OVER (PARTITION BY src_addr ORDER BY pos) AS nxt,
                row_number() OVER (PARTITION BY src_addr ORDER BY pos) AS rn FROM host_grams),
trans AS (SELECT src_addr, gram AS from_state, coalesce(nxt, 'END') AS to_state FROM seq
          UNION ALL SELECT src_addr, 'START', gram FROM seq WHERE rn = 1
          UNION ALL SELECT DISTINCT s.src_addr, 'START', 'END' FROM symbols s
                    WHERE NOT EXISTS (SELECT 1 FROM host_grams g WHERE g.src_addr = s.src_addr)),
cnt AS (SELECT src_addr, from_state, to_state, count(*) AS n FROM trans GROUP BY ALL),
model AS (SELECT src_addr, from_state, to_state, n, n / sum(n) OVER (PARTITION BY src_addr, from_state) AS p FROM cnt)"""

PROTOCOL_STATE_WINDOWS_SQL = f"""WITH {_CLEAN},
w AS (SELECT src_addr, proto, lead(proto) OVER (PARTITION BY src_addr ORDER BY flow_id) AS nxt,
             row_number() OVER (PARTITION BY src_addr ORDER BY flow_id) - 1 AS pos FROM clean)
SELECT src_addr, CAST(pos AS BIGINT) AS pos, proto || '-' || nxt AS state FROM w WHERE nxt IS NOT NULL"""

HOST_TRANSITION_MODEL_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS}, {_STATES}
SELECT src_addr, from_state, to_state, n, p FROM model"""

MARKOV_SIMILARITY_SCORES_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS}, {_STATES},
seed AS (SELECT min(host) AS seed FROM host_labels WHERE status = 'infected' AND host IN (SELECT src_addr FROM symbols)),
sm AS (SELECT from_state, to_state, p FROM model WHERE src_addr = (SELECT seed FROM seed)),
others AS (SELECT DISTINCT src_addr FROM symbols WHERE src_addr <> (SELECT seed FROM seed)),
cells AS (SELECT o.src_addr, s.p AS ps, h.p AS ph FROM others o CROSS JOIN sm s
          LEFT JOIN model h ON h.src_addr = o.src_addr AND h.from_state = s.from_state AND h.to_state = s.to_state
          UNION ALL
          SELECT h.src_addr, NULL, h.p FROM model h JOIN others o ON o.src_addr = h.src_addr
          WHERE NOT EXISTS (SELECT 1 FROM sm s WHERE s.from_state = h.from_state AND s.to_state = h.to_state))
SELECT o.src_addr, count(c.src_addr) FILTER (WHERE abs(coalesce(c.ps, 0) - coalesce(c.ph, 0)) < 0.3) AS score
FROM others o LEFT JOIN cells c USING (src_addr) GROUP BY o.src_addr"""

_CAPTURE_SCORES = """cg AS (SELECT capture_id, src_addr, flow_id, symbol,
              lead(symbol, 1) OVER w AS s1, lead(symbol, 2) OVER w AS s2,
              row_number() OVER w AS k FROM symbols WINDOW w AS (PARTITION BY capture_id, src_addr ORDER BY flow_id)),
grams AS (SELECT capture_id, src_addr, k, symbol || ',' || s1 || ',' || s2 AS gram FROM cg WHERE s2 IS NOT NULL),
gseq AS (SELECT capture_id, src_addr, gram, lead(gram) OVER (PARTITION BY capture_id, src_addr ORDER BY k) AS nxt,
                row_number() OVER (PARTITION BY capture_id, src_addr ORDER BY k) AS rn FROM grams),
ctrans AS (SELECT capture_id, src_addr, gram AS f, coalesce(nxt, 'END') AS t FROM gseq
           UNION ALL SELECT capture_id, src_addr, 'START', gram FROM gseq WHERE rn = 1
           UNION ALL SELECT DISTINCT s.capture_id, s.src_addr, 'START', 'END' FROM symbols s
                     WHERE NOT EXISTS (SELECT 1 FROM grams g WHERE g.capture_id = s.capture_id AND g.src_addr = s.src_addr)),
ccnt AS (SELECT capture_id, src_addr, f, t, count(*) AS n FROM ctrans GROUP BY ALL),
cmodel AS (SELECT capture_id, src_addr, f, t, n / sum(n) OVER (PARTITION BY capture_id, src_addr, f) AS p FROM ccnt),
srcs AS (SELECT DISTINCT capture_id, src_addr AS host FROM symbols),
cseed AS (SELECT l.capture_id, min(l.host) AS seed FROM host_labels l JOIN srcs s ON s.capture_id = l.capture_id AND s.host = l.host
          WHERE l.status = 'infected' GROUP BY l.capture_id),
chosts AS (SELECT h.capture_id, h.host FROM (SELECT capture_id, host FROM srcs UNION SELECT capture_id, host FROM host_labels) h
           JOIN cseed s ON s.capture_id = h.capture_id WHERE h.host <> s.seed),
csm AS (SELECT m.capture_id, m.f, m.t, m.p FROM cmodel m JOIN cseed s ON s.capture_id = m.capture_id AND s.seed = m.src_addr),
ccells AS (SELECT o.capture_id, o.host, s.p AS ps, h.p AS ph FROM chosts o JOIN csm s ON s.capture_id = o.capture_id
           LEFT JOIN cmodel h ON h.capture_id = o.capture_id AND h.src_addr = o.host AND h.f = s.f AND h.t = s.t
           WHERE o.host IN (SELECT host FROM srcs x WHERE x.capture_id = o.capture_id)
           UNION ALL
           SELECT o.capture_id, o.host, NULL, h.p FROM chosts o JOIN cmodel h ON h.capture_id = o.capture_id AND h.src_addr = o.host
           WHERE NOT EXISTS (SELECT 1 FROM csm s WHERE s.capture_id = h.capture_id AND s.f = h.f AND s.t = h.t)),
ctruth AS (SELECT capture_id, host, bool_or(status = 'infected') AS infected FROM host_labels GROUP BY ALL),
cscores AS (SELECT o.capture_id, o.host, tol.tolerance,
                   count(c.host) FILTER (WHERE abs(coalesce(c.ps, 0) - coalesce(c.ph, 0)) < tol.tolerance) AS score,
                   coalesce(any_value(tr.infected), false) AS infected
            FROM chosts o CROSS JOIN tols tol LEFT JOIN ccells c ON c.capture_id = o.capture_id AND c.host = o.host
            LEFT JOIN ctruth tr ON tr.capture_id = o.capture_id AND tr.host = o.host
            GROUP BY o.capture_id, o.host, tol.tolerance)"""

_TOL_03 = "tols AS (SELECT CAST(0.3 AS DOUBLE) AS tolerance)"

MARKOV_PROFILE_DETECTION_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_TOL_03}, {_CAPTURE_SCORES}
SELECT capture_id, host, score, score >= 20 AS flagged, infected FROM cscores"""

INFECTION_METHOD_COMPARISON_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_TOL_03}, {_CAPTURE_SCORES},
status AS (SELECT capture_id, host, bool_or(status = 'infected') AS inf FROM host_labels GROUP BY ALL),
hg AS (SELECT DISTINCT capture_id, src_addr AS host, gram FROM grams),
prints AS (SELECT g.capture_id, g.gram FROM hg g JOIN cseed s ON s.capture_id = g.capture_id AND s.seed = g.host
           WHERE NOT EXISTS (SELECT 1 FROM hg o JOIN status t USING (capture_id, host)
                             WHERE NOT t.inf AND o.capture_id = g.capture_id AND o.gram = g.gram)),
judged AS (SELECT c.capture_id, c.infected, c.score >= 20 AS profile,
                  EXISTS (SELECT 1 FROM hg g JOIN prints p USING (capture_id, gram) WHERE g.capture_id = c.capture_id AND g.host = c.host) AS fingerprint
           FROM cscores c LEFT JOIN status t USING (capture_id, host) WHERE coalesce(t.inf, true)),
m AS (SELECT capture_id, 'profile' AS method, infected, profile AS hit, fingerprint AS other FROM judged
      UNION ALL SELECT capture_id, 'fingerprint', infected, fingerprint, profile FROM judged)
SELECT capture_id, method, count(*) FILTER (WHERE infected AND hit) AS tp, count(*) FILTER (WHERE NOT infected AND hit) AS fp,
       count(*) FILTER (WHERE NOT infected AND NOT hit) AS tn, count(*) FILTER (WHERE infected AND NOT hit) AS fn,
       count(*) FILTER (WHERE infected AND hit AND NOT other) AS only_here
FROM m GROUP BY ALL"""

SCORE_SEPARATION_REPORT_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_TOL_03}, {_CAPTURE_SCORES}
SELECT capture_id, min(score) FILTER (WHERE infected) AS min_infected, max(score) FILTER (WHERE infected) AS max_infected,
       max(score) FILTER (WHERE NOT infected) AS max_benign,
       count(*) FILTER (WHERE infected AND score >= 20) AS tp, count(*) FILTER (WHERE NOT infected AND score >= 20) AS fp,
       count(*) FILTER (WHERE NOT infected AND score < 20) AS tn, count(*) FILTER (WHERE infected AND score < 20) AS fn
FROM cscores GROUP BY capture_id"""

PROFILE_THRESHOLD_SWEEP_SQL = f"""WITH {_CLEAN}, {_SYMBOLS},
tols AS (SELECT CAST(x AS DOUBLE) AS tolerance FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5)) v(x)), {_CAPTURE_SCORES},
mins AS (SELECT CAST(m AS INTEGER) AS min_score FROM range(30, 50, 2) r(m)),
c AS (SELECT capture_id, tolerance, min_score,
             count(*) FILTER (WHERE infected AND score >= min_score) AS tp, count(*) FILTER (WHERE NOT infected AND score >= min_score) AS fp,
             count(*) FILTER (WHERE NOT infected AND score < min_score) AS tn, count(*) FILTER (WHERE infected AND score < min_score) AS fn
      FROM cscores CROSS JOIN mins GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY fn, fp, tolerance, min_score) AS INTEGER) AS rank FROM c"""

FLOW_SCORE_ROC_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_TOL_03}, {_CAPTURE_SCORES},
per AS (SELECT score, count(*) FILTER (WHERE infected) AS pos, count(*) FILTER (WHERE NOT infected) AS neg FROM cscores GROUP BY score),
pts AS (SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS P, sum(neg) OVER () AS N
        FROM per WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT score, tp, fp, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr FROM pts),
s AS (SELECT *, (fpr - coalesce(lag(fpr) OVER (ORDER BY score DESC), 0)) * (tpr + coalesce(lag(tpr) OVER (ORDER BY score DESC), 0)) / 2 AS seg FROM r)
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tpr, fpr, sum(seg) OVER () AS auc FROM s"""

FINGERPRINT_HOST_MATCHES_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_HOST_GRAMS},
inf AS (SELECT DISTINCT host FROM host_labels WHERE status = 'infected'),
top AS (SELECT gram FROM host_grams WHERE src_addr IN (SELECT host FROM inf) GROUP BY gram ORDER BY count(*) DESC, gram LIMIT 5),
matched AS (SELECT src_addr AS host, count(DISTINCT gram) AS m FROM host_grams WHERE gram IN (SELECT gram FROM top) GROUP BY 1),
hosts AS (SELECT DISTINCT src_addr AS host FROM symbols UNION SELECT host FROM host_labels),
status AS (SELECT host, bool_or(status = 'infected') AS inf FROM host_labels GROUP BY host)
SELECT h.host, coalesce(m, 0) AS matched, coalesce(m, 0) > 0 AS flagged, coalesce(s.inf, false) AS infected
FROM hosts h LEFT JOIN matched USING (host) LEFT JOIN status s USING (host)"""

PROTOCOL_MARKOV_SIMILARITY_SQL = f"""WITH {_CLEAN},
hosts AS (SELECT DISTINCT src_addr AS host FROM clean UNION SELECT host FROM host_labels),
ends AS (SELECT src_addr AS host, flow_id, proto FROM clean
         UNION ALL SELECT dst_addr, flow_id, proto FROM clean WHERE src_addr <> dst_addr),
e2 AS (SELECT * FROM ends WHERE host IN (SELECT host FROM hosts)),
sq AS (SELECT host, proto, lead(proto) OVER (PARTITION BY host ORDER BY flow_id) AS nxt,
              row_number() OVER (PARTITION BY host ORDER BY flow_id) AS rn FROM e2),
tr AS (SELECT host, proto AS f, coalesce(nxt, 'END') AS t FROM sq UNION ALL SELECT host, 'START', proto FROM sq WHERE rn = 1),
ct AS (SELECT host, f, t, count(*) AS n FROM tr GROUP BY ALL),
model AS (SELECT host, f, t, n / sum(n) OVER (PARTITION BY host, f) AS p FROM ct),
seed AS (SELECT min(host) AS seed FROM host_labels WHERE status = 'infected' AND host IN (SELECT src_addr FROM clean)),
st AS (SELECT DISTINCT host, s FROM (SELECT host, f AS s FROM model UNION SELECT host, t FROM model)),
shared AS (SELECT a.host, a.s FROM st a JOIN st b ON b.host = (SELECT seed FROM seed) AND a.s = b.s),
grid AS (SELECT x.host, x.s AS f, y.s AS t FROM shared x JOIN shared y ON x.host = y.host),
sc AS (SELECT g.host, count(DISTINCT g.f) AS shared_states,
              count(*) FILTER (WHERE abs(coalesce(sm.p, 0) - coalesce(h.p, 0)) < 0.1) AS score
       FROM grid g LEFT JOIN model sm ON sm.host = (SELECT seed FROM seed) AND sm.f = g.f AND sm.t = g.t
       LEFT JOIN model h ON h.host = g.host AND h.f = g.f AND h.t = g.t GROUP BY g.host),
others AS (SELECT host FROM hosts WHERE host <> (SELECT seed FROM seed))
SELECT o.host, coalesce(sc.shared_states, 0) AS shared_states, coalesce(sc.score, 0) AS score
FROM others o LEFT JOIN sc USING (host)"""
