"""Similarity jobs over connection profiles: MinHash and hyperplane signatures, and how well one band
of MinHash values finds connections with identical 3-gram sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.operators import similarity as sim
from flowlens.operators.sequences import ngram_counts
from flowlens.plans.flows import _CLEAN, _CONN_GRAMS, _SYMBOLS, connection_grams, symbol_flows

CONN = ["conn_a", "conn_b"]
MINHASH_SEED = 42
SIGNATURE_HASHES = 10
QUALITY_HASHES = 24
PLANE_SEED = 42
PLANES = 5
SIMILAR = 0.5


def presence_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (connection, gram) rows of every connection with at least one 3-gram."""
    symbols, _ = symbol_flows(spark, folder)
    return connection_grams(symbols).select(*CONN, "gram").distinct()


def count_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """(connection, gram, n) rows: occurrences of each 3-gram in each connection's sequence."""
    symbols, _ = symbol_flows(spark, folder)
    return ngram_counts(connection_grams(symbols), CONN)


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded ten-value MinHash signature of each connection's 3-gram set."""
    return sim.minhash_signatures(presence_profiles(spark, folder), CONN, "gram", SIGNATURE_HASHES, MINHASH_SEED)


def connection_lsh_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Pair confusion of one 24-row MinHash band against identical 3-gram sets, from group sizes.

    Identical sets always share a signature, so every exact pair is a candidate: tp is the number of
    exact pairs, fp the candidates beyond them, fn 0, and tn the rest of all C(C-1)/2 pairs. Both pair
    counts come from the sizes of groups of equal sets and of equal signatures; no pair is listed.
    """
    profiles = presence_profiles(spark, folder).cache()
    sigs = sim.minhash_signatures(profiles, CONN, "gram", QUALITY_HASHES, MINHASH_SEED)
    exact = sim.identical_set_groups(profiles, CONN, "gram").agg(
        sim.pairs_within_groups().alias("exact_pairs"), F.sum("size").alias("connections"))
    cand = sim.identical_signature_groups(sigs).agg(sim.pairs_within_groups().alias("candidates"))
    row = exact.crossJoin(cand)
    c = F.coalesce(F.col("connections"), F.lit(0)).cast("long")
    all_pairs = (c * (c - 1) / 2).cast("long")
    tp = F.col("exact_pairs")
    fp = F.col("candidates") - F.col("exact_pairs")
    return row.select(c.alias("connections"), F.col("exact_pairs").cast("long"), tp.cast("long").alias("tp"),
                      fp.cast("long").alias("fp"), F.lit(0).cast("long").alias("fn"),
                      (all_pairs - F.col("candidates")).cast("long").alias("tn"))


def hyperplane_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Five random-hyperplane bits of each connection's 3-gram count profile."""
    return sim.hyperplane_bits(count_profiles(spark, folder), CONN, "gram", "n", PLANES, PLANE_SEED)


BAND_HASHES = 24
ROWS_PER_BAND = 2


def identical_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each connection with the group of connections sharing its exact 3-gram set, and the group size.

    The group is named by its smallest (conn_a, conn_b). Sets are compared exactly (the sorted set is
    the key, with its hash in front for cheap partitioning). Group names and sizes are partial
    aggregates joined back, so a very common set is split across tasks by the skew-aware join; no pair
    of connections is listed.
    """
    profiles = presence_profiles(spark, folder)
    sets = profiles.groupBy(*CONN).agg(F.array_sort(F.collect_set("gram")).alias("_set")).withColumn(
        "_h", F.xxhash64("_set"))
    groups = sets.groupBy("_h", "_set").agg(F.min(F.struct(*CONN)).alias("_first"),
                                           F.count(F.lit(1)).cast("long").alias("group_size"))
    return sets.join(groups, ["_h", "_set"]).select(
        *CONN, F.col("_first.conn_a").alias("group_a"), F.col("_first.conn_b").alias("group_b"), "group_size")


def similar_connection_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connections grouped by chains of 3-gram sets with a Jaccard index of at least 0.5, and the group sizes.

    A group is named by its smallest (conn_a, conn_b). Connections without a 3-gram have no row.
    """
    # a zero character between the addresses keeps the order of pairs
    sets = presence_profiles(spark, folder).groupBy(F.concat_ws("\0", *CONN).alias("id")).agg(F.collect_set("gram").alias("items"))
    groups = stored(sim.similar_set_groups(sets, SIMILAR), "similar-connections")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    pair, first = F.split("id", "\0"), F.split("group_id", "\0")
    return groups.join(sizes, "group_id").select(pair[0].alias("conn_a"), pair[1].alias("conn_b"),
                                                 first[0].alias("group_a"), first[1].alias("group_b"), "group_size")


def minhash_band_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per connection and MinHash band (24 hashes, 2 rows per band): the band's values and how many
    connections share that bucket. Candidate pairs of a band are the pairs inside its buckets; their
    number per band is the sum of size (size - 1) / 2, so nothing quadratic is materialised."""
    sigs = sim.minhash_signatures(presence_profiles(spark, folder), CONN, "gram", BAND_HASHES, MINHASH_SEED)
    bands = (BAND_HASHES + ROWS_PER_BAND - 1) // ROWS_PER_BAND
    chunks = F.array(*[F.struct(F.lit(b).alias("band"), F.slice("signature", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)
                                .alias("bucket")) for b in range(bands)])
    rows = sigs.select(*CONN, F.explode(chunks).alias("c")).select(*CONN, F.col("c.band").cast("int").alias("band"),
                                                                   F.col("c.bucket").alias("bucket"))
    sizes = rows.groupBy("band", "bucket").agg(F.count(F.lit(1)).cast("long").alias("bucket_size"))
    return rows.join(sizes, ["band", "bucket"])


def hyperplane_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each connection's hyperplane bucket (its five bits) and the number of connections in it.

    There are at most 2^5 buckets, so the bucket sizes are a broadcast table of known bound.
    """
    bits = hyperplane_signatures(spark, folder)
    sizes = bits.groupBy("bits").agg(F.count(F.lit(1)).cast("long").alias("bucket_size"))
    return bits.join(F.broadcast(sizes), "bits").select(*CONN, "bits", "bucket_size")


# ----------------------------------------------------------------------------- reference SQL

IDENTICAL_PROFILE_GROUPS_SQL = f"""WITH {_CLEAN}, {_SYMBOLS}, {_CONN_GRAMS},
sets AS (SELECT conn_a, conn_b, list_sort(list(DISTINCT gram)) AS s FROM conn_grams GROUP BY ALL)
SELECT conn_a, conn_b, first_value(conn_a) OVER w AS group_a, first_value(conn_b) OVER w AS group_b,
       count(*) OVER (PARTITION BY s) AS group_size
FROM sets WINDOW w AS (PARTITION BY s ORDER BY conn_a, conn_b)"""
