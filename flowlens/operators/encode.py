"""Encoding and discretisation: dictionaries, rank cuts and flow symbols.

Fitting follows a fit/apply split. A fit runs a distributed aggregation and brings back only a
model-sized result (a dictionary of protocol values, a handful of cut points), checked against a row
bound. Applying the model is then a narrow, code-generated column expression with no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.small import collect_small
from flowlens.functions.hashing import md5_bits

MAX_DICTIONARY = 100_000


def first_seen_codes(df: DataFrame, col: str, order: str) -> DataFrame:
    """Codes from 0 in order of first appearance: ``(value, code, first_order)``.

    The dictionary is one row per distinct value (a partial aggregation), so ranking it needs
    no shuffle of the input rows.
    """
    firsts = df.groupBy(col).agg(F.min(order).alias("first_order"))
    rank = F.row_number().over(Window.orderBy("first_order", col)) - 1
    return firsts.withColumn("code", rank.cast("int")).select(col, "code", "first_order")


def lookup(col: Column | str, mapping: dict, default=None) -> Column:
    """Map a column through a small literal dictionary (missing keys give ``default``)."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return found if default is None else F.coalesce(found, F.lit(default))


RANGES = 256
MAX_RANGE_VALUES = 2_000_000


def rank_cuts(df: DataFrame, col: str, bins: int) -> list:
    """Exact rank-based cut points: cut i (1..bins-1) is the value at 0-based sorted position
    ``min(ceil(i * N / bins), N - 1)``. Repeats are kept, so ties make equal cuts.

    Computed from the value histogram without sorting it in one task: approximate percentiles of the
    distinct values split them into about 256 ranges, exact per-range counts locate the range that holds
    each target position, and only those ranges' histogram rows are read to find the exact value.
    """
    hist = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(col).isNotNull()).cache()
    probs = [i / RANGES for i in range(1, RANGES)]
    head = hist.agg(F.sum("_n").alias("_total"),
                    F.percentile_approx(col, F.array(*[F.lit(p) for p in probs]), 10_000).alias("_b")).collect()[0]
    total = head["_total"] or 0
    if total == 0:
        hist.unpersist()
        return [None] * (bins - 1)
    bounds = sorted(set(head["_b"]))
    range_id = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(col)))
    ranged = hist.withColumn("_r", range_id)
    sizes = sorted((r["_r"], r["_c"]) for r in collect_small(
        ranged.groupBy("_r").agg(F.sum("_n").alias("_c")), len(bounds) + 1, "range table"))
    targets = [min(math.ceil(total * i / bins), total - 1) for i in range(1, bins)]
    where = []
    for pos in targets:
        before = 0
        for rid, c in sizes:
            if pos < before + c:
                where.append((rid, pos - before))
                break
            before += c
    wanted = sorted({rid for rid, _ in where})
    rows = collect_small(ranged.filter(F.col("_r").isin(wanted)).select("_r", col, "_n"), MAX_RANGE_VALUES,
                         "histogram ranges")
    hist.unpersist()
    per_range: dict = {}
    for r in rows:
        per_range.setdefault(r["_r"], []).append((r[col], r["_n"]))
    cuts = []
    for rid, offset in where:
        seen = 0
        for value, n in sorted(per_range[rid]):
            seen += n
            if seen > offset:
                cuts.append(value)
                break
    return cuts


def bin_by_cuts(col: Column | str, cuts: list) -> Column:
    """Number of cuts strictly below the value, so a value equal to a cut goes to the lower bin."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for cut in cuts:
        if cut is not None:
            expr = expr + F.when(c > F.lit(cut), 1).otherwise(0)
    return expr.cast("int")


@dataclass(frozen=True)
class SymbolModel:
    """Fitted flow-symbol encoder: protocol dictionary and packet-count cuts."""

    proto_codes: dict
    cuts: list
    bins: int = 3

    def apply(self, flows: DataFrame, proto: str = "proto", packets: str = "tot_pkts") -> DataFrame:
        """Adds proto_code, pkt_bin and symbol = proto_code * bins + pkt_bin."""
        code = lookup(proto, self.proto_codes).cast("int")
        pkt_bin = bin_by_cuts(packets, self.cuts)
        return (flows.withColumn("proto_code", code)
                .withColumn("pkt_bin", pkt_bin)
                .withColumn("symbol", (F.col("proto_code") * F.lit(self.bins) + F.col("pkt_bin")).cast("int")))

    @property
    def alphabet(self) -> int:
        return len(self.proto_codes) * self.bins


def fit_symbols(clean: DataFrame, bins: int = 3, proto: str = "proto", packets: str = "tot_pkts",
                order: str = "flow_id") -> SymbolModel:
    """Fit the symbol encoder on clean flows (all captures together)."""
    rows = collect_small(first_seen_codes(clean, proto, order), MAX_DICTIONARY, "protocol dictionary")
    codes = {r[proto]: r["code"] for r in rows}
    return SymbolModel(codes, rank_cuts(clean, packets, bins), bins)


def hashed_one_hot(df: DataFrame, col: str, digits: int = 2, seed: int = 0, prefix: str | None = None) -> DataFrame:
    """One-hot encode the last ``digits`` decimal digits of a stable hash of a categorical column.

    Each digit position d gets ten indicator columns ``<prefix>_d<d>_<0..9>``; categories that agree on
    those digits share indicators. The hash is md5-based, so codes are the same in every process.
    """
    prefix = prefix or col
    h = md5_bits(seed, F.col(col))
    out = df
    for d in range(digits):
        digit = F.pmod(F.floor(h / F.lit(10 ** d)), F.lit(10))
        for v in range(10):
            out = out.withColumn(f"{prefix}_d{d}_{v}", (digit == F.lit(v)).cast("int"))
    return out


def knee_point(costs: list[tuple[int, float]]) -> int:
    """The k of the curve point farthest from the chord joining its first and last points."""
    if len(costs) < 3:
        return costs[0][0]
    (x0, y0), (x1, y1) = costs[0], costs[-1]
    xs = [(k - x0) / (x1 - x0) for k, _ in costs]
    span = (y0 - y1) or 1.0
    ys = [(c - y1) / span for _, c in costs]
    best, best_d = costs[0][0], -1.0
    for (k, _), x, y in zip(costs, xs, ys):
        d = abs(y - (1 - x)) / math.sqrt(2)
        if d > best_d:
            best, best_d = k, d
    return best


def letter_symbols(df: DataFrame, col: str, order: str | None = None, out: str = "letter") -> DataFrame:
    """Map each distinct value to a letter: 'a' for the first, 'b' for the next, and so on.

    Values are ranked by first appearance in ``order`` when given, else by sorted value. Past 26
    values the symbol is the rank written as a number. The dictionary is one row per distinct value.
    """
    if order is None:
        ranks = df.select(col).distinct().withColumn("_rank", F.row_number().over(Window.orderBy(col)) - 1)
    else:
        ranks = first_seen_codes(df, col, order).select(col, F.col("code").alias("_rank"))
    letter = F.when(F.col("_rank") < 26, F.char(F.lit(97) + F.col("_rank"))).otherwise(F.col("_rank").cast("string"))
    return df.join(F.broadcast(ranks.select(col, letter.alias(out))), col, "left")
