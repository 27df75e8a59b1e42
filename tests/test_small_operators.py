"""Letter symbols, trimmed state windows and positional slices: golden cases."""

from __future__ import annotations

from flowlens.operators.encode import letter_symbols
from flowlens.operators.flows import slice_rows
from flowlens.operators.sequences import state_windows


def test_letter_symbols_first_seen_and_sorted(spark):
    df = spark.createDataFrame([(1, "udp"), (2, "tcp"), (3, "udp"), (4, "arp")], "o long, p string")
    seen = {r.p: r.letter for r in letter_symbols(df, "p", "o").collect()}
    assert seen == {"udp": "a", "tcp": "b", "arp": "c"}
    ordered = {r.p: r.letter for r in letter_symbols(df, "p").collect()}
    assert ordered == {"arp": "a", "tcp": "b", "udp": "c"}


def test_state_windows_trim_golden(spark):
    df = spark.createDataFrame([("h", i, v) for i, v in enumerate("abcde")], "k string, o long, v string")
    assert sorted(r.state for r in state_windows(df, ["k"], "o", "v", 1).collect()) == list("abcde")
    assert [r.state for r in state_windows(df, ["k"], "o", "v", 1, trim=True).orderBy("pos").collect()] == ["b", "c", "d"]
    assert [r.state for r in state_windows(df, ["k"], "o", "v", 2, trim=True).collect()] == ["cd"]


def test_slice_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "idx")
    assert [r.idx for r in slice_rows(df, "idx", 3, 6).orderBy("idx").collect()] == [3, 4, 5]
