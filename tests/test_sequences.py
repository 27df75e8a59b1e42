"""Blocked sequence windows agree with a plain per-key scan, across block boundaries and skew."""

from __future__ import annotations

import random

from flowlens.operators.sequences import ngrams, sequence_positions, sequence_windows, transition_counts, transition_model


def brute_windows(rows, n):
    by_key = {}
    for key, order, value in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(key, []).append((order, value))
    out = set()
    for key, seq in by_key.items():
        for i in range(len(seq) - n + 1):
            out.add((key, i, tuple(v for _, v in seq[i:i + n]), seq[i][0], seq[i + n - 1][0]))
    return out


def test_windows_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    order = 0
    for _ in range(400):
        order += rnd.choice([1, 1, 2, 5, 13])
        # one hot key holds most rows; some keys have one or two rows only
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", "lonely"])
        rows.append((key, order, rnd.randint(0, 5)))
    rows.append(("single", 10_000, 1))
    df = spark.createDataFrame(rows, "k string, o long, v int")
    for n in (1, 2, 3, 4):
        for block in (3, 7, 50, 1 << 20):
            got = sequence_windows(df, ["k"], "o", "v", n, block_size=block).collect()
            got = {(r.k, r.pos, tuple(r.items), r.first_order, r.last_order) for r in got}
            assert got == brute_windows(rows, n), (n, block)


def test_global_sequence_without_key(spark):
    rows = [(i * 3, i % 4) for i in range(100)]
    df = spark.createDataFrame(rows, "o long, v int")
    got = sequence_windows(df, [], "o", "v", 3, block_size=10).collect()
    assert len(got) == 98
    assert {(r.pos, tuple(r.items)) for r in got} == {
        (i, (i % 4, (i + 1) % 4, (i + 2) % 4)) for i in range(98)}


def test_ngram_text_golden(spark):
    df = spark.createDataFrame([("h", i, v) for i, v in enumerate([0, 1, 0, 1, 0])], "k string, o long, v int")
    got = sorted((r.pos, r.gram) for r in ngrams(df, ["k"], "o", "v", 3, block_size=2).collect())
    assert got == [(0, "0,1,0"), (1, "1,0,1"), (2, "0,1,0")]


def test_positions(spark):
    rows = [("a", i * 2) for i in range(30)] + [("b", 5)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r.k, r.o, r.pos) for r in sequence_positions(df, ["k"], "o", block_size=4).collect()}
    assert got == {("a", i * 2, i) for i in range(30)} | {("b", 5, 0)}


def test_transition_golden(spark):
    # symbols 0,1,0,1,0 give grams 010, 101, 010
    df = spark.createDataFrame([("h", i, v) for i, v in enumerate([0, 1, 0, 1, 0])] + [("short", 1, 3)],
                               "k string, o long, v int")
    model = transition_model(transition_counts(df, ["k"], "o", "v", 3, block_size=2, sep=""), ["k"])
    got = {(r.k, r.from_state, r.to_state, round(r.p, 6)) for r in model.collect()}
    assert got == {
        ("h", "START", "010", 1.0), ("h", "010", "101", 0.5), ("h", "010", "END", 0.5),
        ("h", "101", "010", 1.0), ("short", "START", "END", 1.0)}
