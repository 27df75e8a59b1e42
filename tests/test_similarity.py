"""Similarity jobs: exact group and pair counts against brute force, signatures' laws, and SQL."""

from __future__ import annotations

import itertools
import os

from flowlens.operators import similarity as sim
from flowlens.plans import similarity as jobs
from tests.oracle_util import assert_same, duck


def _profiles(spark, folder):
    prof = {}
    for r in jobs.presence_profiles(spark, folder).collect():
        prof.setdefault((r.conn_a, r.conn_b), set()).add(r.gram)
    return prof


def test_lsh_quality_counts_equal_brute_force(spark, small_dir):
    prof = _profiles(spark, small_dir)
    sigs = {(r.conn_a, r.conn_b): tuple(r.signature) for r in
            sim.minhash_signatures(jobs.presence_profiles(spark, small_dir), jobs.CONN, "gram", 24, 42).collect()}
    pairs = list(itertools.combinations(sorted(prof), 2))
    exact = sum(1 for a, b in pairs if prof[a] == prof[b])
    cand = sum(1 for a, b in pairs if sigs[a] == sigs[b])
    row = jobs.connection_lsh_quality(spark, small_dir).collect()[0]
    assert (row.connections, row.exact_pairs, row.tp, row.fp, row.fn) == (len(prof), exact, exact, cand - exact, 0)
    assert row.tp + row.fp + row.fn + row.tn == len(pairs)


def test_minhash_equal_sets_equal_signatures(spark):
    rows = [("a", "x", g) for g in ("1", "2", "3")] + [("b", "y", g) for g in ("3", "2", "1")] + [("c", "z", "9")]
    df = spark.createDataFrame(rows, "conn_a string, conn_b string, gram string")
    sigs = {r.conn_a: r.signature for r in sim.minhash_signatures(df, ["conn_a", "conn_b"], "gram", 10, 7).collect()}
    assert sigs["a"] == sigs["b"] != sigs["c"] and len(sigs["a"]) == 10
    again = {r.conn_a: r.signature for r in sim.minhash_signatures(df.repartition(3), ["conn_a", "conn_b"], "gram", 10, 7).collect()}
    assert again == sigs


def test_hyperplane_bits_scale_invariant(spark):
    rows = [("a", "x", g, n) for g, n in (("1", 2), ("2", 5))] + [("b", "y", g, 3 * n) for g, n in (("1", 2), ("2", 5))]
    df = spark.createDataFrame(rows, "conn_a string, conn_b string, gram string, n long")
    bits = {r.conn_a: r.bits for r in sim.hyperplane_bits(df, ["conn_a", "conn_b"], "gram", "n", 16, 3).collect()}
    assert bits["a"] == bits["b"]


def test_identical_profile_groups_match_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        assert_same(jobs.identical_profile_groups(spark, path), duck(path), jobs.IDENTICAL_PROFILE_GROUPS_SQL)
