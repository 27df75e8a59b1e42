"""Samples and stream summaries: seeded reservoir samples, Count-Min sketches and Space-Saving counters.

Scaling notes:

* A reservoir sample of k rows is the k rows with the smallest seeded hash of their id. Without keys
  it is ``orderBy(hash).limit(k)``, which Spark runs as a per-partition top-k followed by a merge of
  k rows per partition; with keys a ``row_number() <= k`` filter, which Spark limits per partition
  before the shuffle. The result does not depend on partitioning or arrival order.
* A Count-Min sketch is a plain aggregate: items are counted first (partial aggregation), then each
  distinct item adds its count to one cell per row. The sketch has at most width x depth rows, a
  bound known before it is built, so joining items to it is a broadcast.
* Space-Saving summaries are made from exact counts per range of positions ("shards"): each shard
  keeps its k most frequent items, and what they leave over raises the lowest counters. Shard
  summaries are merged in a tree of bounded fan-in. The guarantees of Space-Saving hold throughout:
  ``count - error <= true <= count``, every item above N/k is kept, and the counts sum to N.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import md5_bits
from flowlens.functions.workers import ship_module

ship_module(__name__)

DEFAULT_SHARD_ROWS = 1 << 21
MERGE_FANIN = 64


# ----------------------------------------------------------------------------- reservoir samples

def sample_key(seed, id_col: str) -> Column:
    """The seeded, portable sampling key of a row: 60 bits, so that ties stay rare among trillions of rows."""
    return md5_bits(seed, F.col(id_col), 15)


def reservoir_sample(df: DataFrame, k: int, id_col: str, seed=42, keys: Sequence[str] = ()) -> DataFrame:
    """Exactly min(k, rows) rows per key (or overall), uniform without replacement for a random seed.

    Adds ``sample_rank`` (1-based order of the sampling key), so that samples of smaller sizes taken
    with the same seed are prefixes of larger ones.
    """
    keyed = df.withColumn("_h", sample_key(seed, id_col))
    keys = list(keys)
    if not keys:
        top = keyed.orderBy("_h", id_col).limit(k)
        rank = F.row_number().over(Window.orderBy("_h", id_col))
        return top.withColumn("sample_rank", rank.cast("int")).drop("_h")
    w = Window.partitionBy(*keys).orderBy("_h", id_col)
    return (keyed.withColumn("sample_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("sample_rank") <= k).drop("_h"))


# ----------------------------------------------------------------------------- Count-Min

def cms_shape(error: float, certainty: float) -> tuple[int, int]:
    """Width ceil(2 / error) and depth ceil(ln(1 - certainty) / ln(1/2))."""
    return math.ceil(2.0 / error), math.ceil(math.log(1.0 - certainty) / math.log(0.5))


def cms_bucket(item: Column, row: Column, width: Column | int) -> Column:
    """Cell of an item in a sketch row: a row-specific 64-bit hash modulo the width."""
    w = F.lit(width) if isinstance(width, int) else width
    return F.pmod(F.xxhash64(row.cast("int"), item.cast("string")), w.cast("long")).cast("int")


def item_counts(items: DataFrame, item: str) -> DataFrame:
    """Exact count per distinct item ``(item, n)``; the first step of every sketch build."""
    return items.groupBy(item).agg(F.count(F.lit(1)).alias("n"))


def cms_build(counts: DataFrame, item: str, width: int, depth: int, weight: str = "n") -> DataFrame:
    """Count-Min cells ``(row, bucket, count)`` from per-item counts; at most width x depth rows.

    Two sketches of the same shape merge by summing equal cells, so building from the union of two
    inputs equals summing their sketches.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    cells = counts.select(item, weight, rows)
    return (cells.groupBy("row", cms_bucket(F.col(item), F.col("row"), width).alias("bucket"))
            .agg(F.sum(weight).cast("long").alias("count")))


def cms_estimate(sketch: DataFrame, items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """Minimum cell per item: ``(item, estimate)``. The sketch is at most width x depth rows."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    probes = items.select(item).distinct().select(item, rows).withColumn(
        "bucket", cms_bucket(F.col(item), F.col("row"), width))
    joined = probes.join(F.broadcast(sketch), ["row", "bucket"], "left")
    return joined.groupBy(item).agg(F.min(F.coalesce("count", F.lit(0))).cast("long").alias("estimate"))


def cms_shape_grid(counts: DataFrame, probes: DataFrame, item: str, widths: Sequence[int],
                   max_depth: int) -> DataFrame:
    """Estimates of the probe items for every width and every depth 1..max_depth.

    Rows of a deeper sketch extend a shallower one (row i uses the same hash at every depth), so all
    shapes come from one set of cells per width: ``(width, depth, item, estimate)``.
    """
    spark = counts.sparkSession
    grid = spark.createDataFrame([(int(w), r) for w in widths for r in range(max_depth)], "width int, row int")
    cells = (counts.crossJoin(F.broadcast(grid))
             .groupBy("width", "row", cms_bucket(F.col(item), F.col("row"), F.col("width")).alias("bucket"))
             .agg(F.sum("n").cast("long").alias("count")))
    looks = (probes.select(item).distinct().crossJoin(F.broadcast(grid))
             .withColumn("bucket", cms_bucket(F.col(item), F.col("row"), F.col("width"))))
    per_row = looks.join(cells, ["width", "row", "bucket"], "left").select(
        "width", "row", item, F.coalesce("count", F.lit(0)).alias("count"))
    depths = spark.createDataFrame([(d,) for d in range(1, max_depth + 1)], "depth int")
    return (per_row.crossJoin(F.broadcast(depths)).filter(F.col("row") < F.col("depth"))
            .groupBy("width", "depth", item).agg(F.min("count").cast("long").alias("estimate")))


# ----------------------------------------------------------------------------- Space-Saving

def fill_counters(counts: np.ndarray, total: int) -> np.ndarray:
    """Raise the lowest of ``counts`` (falling) to a common level, so that all add up to ``total``.

    The level bounds the count of everything that has no counter: what was left over is spread over the
    lowest counters instead of being lost.
    """
    rising = counts[::-1].astype(np.int64)
    before = np.concatenate(([0], np.cumsum(rising)))
    needed = np.arange(1, len(rising) + 1) * rising - before[1:]
    raised = int(np.searchsorted(needed, total - before[-1], side="right"))
    if raised and total > before[-1]:
        level, more = divmod(int(before[raised] + total - before[-1]), raised)
        rising[:raised] = level
        rising[raised - more:raised] += 1
    return rising[::-1]


def merge_summaries(parts: pd.DataFrame, k: int, item: str) -> pd.DataFrame:
    """Merge Space-Saving summaries ``(part, item, count, error, n)`` into one with k counters.

    An item absent from a full summary (k counters) may still have occurred there up to that
    summary's minimum count, so it is charged that minimum as both count and error; a summary with
    free counters is exact. The k largest merged counts are kept; their sum never exceeds N, and any
    shortfall is spread over the smallest kept counters (count and error alike). So counts sum to N,
    ``count - error <= true <= count`` still holds, and no count exceeds the true one by more than N / k.
    """
    if parts["part"].nunique() == 1:
        return parts[[item, "count", "error"]].assign(n=parts["n"].iloc[0])
    per = parts.groupby("part").agg(size=("count", "size"), low=("count", "min"), n=("n", "first"))
    per["charge"] = per["low"].where(per["size"] >= k, 0)
    total_n = int(per["n"].sum())
    total_charge = int(per["charge"].sum())
    joined = parts.merge(per[["charge"]], left_on="part", right_index=True)
    # start every candidate at the sum of all charges, then replace each present part's charge by its counter
    delta = joined.assign(dc=joined["count"] - joined["charge"], de=joined["error"] - joined["charge"])
    agg = delta.groupby(item, sort=False).agg(dc=("dc", "sum"), de=("de", "sum")).reset_index()
    agg["count"] = agg["dc"] + total_charge
    agg["error"] = agg["de"] + total_charge
    agg = agg.sort_values(["count", item], ascending=[False, True]).head(k).reset_index(drop=True)
    raised = fill_counters(agg["count"].to_numpy(), total_n)
    agg["error"] += raised - agg["count"]
    agg["count"] = raised
    return agg[[item, "count", "error"]].assign(n=total_n)


def space_saving(seq: DataFrame, item: str, pos: str, ks: Sequence[int],
                 shard_rows: int = DEFAULT_SHARD_ROWS, fanin: int = MERGE_FANIN,
                 keys: Sequence[str] = (), key_types: str = "") -> DataFrame:
    """Space-Saving summaries of an ordered sequence for each counter budget k (and each key).

    ``pos`` orders the sequence (a 0-based position, or any increasing number such as a record id);
    shards are its ranges of ``shard_rows``. Returns ``keys + [k, item, count, error, n]``, ``n`` being
    the number of items summarised. ``key_types`` gives the DDL of the key columns.
    """
    ks = [int(k) for k in ks]
    keys = list(keys)
    key_ddl = f"{key_types}, " if keys else ""
    schema = f"{key_ddl}k int, part long, {item} string, count long, error long, n long"
    cols = [*keys, "k", "part", item, "count", "error", "n"]

    def run_shard(top: pd.DataFrame) -> pd.DataFrame:
        top = top.sort_values("_rank").rename(columns={"_shard": "part", "_n": "n"})
        out = []
        for k in ks:
            kept = top.head(k).copy()
            true = kept["count"].to_numpy()
            kept["count"] = fill_counters(true, int(kept["n"].iloc[0]))
            out.append(kept.assign(error=kept["count"] - true, k=k))
        return pd.concat(out)[cols]

    shards = seq.select(*keys, F.col(item).cast("string").alias(item), pos,
                        F.floor(F.col(pos) / F.lit(shard_rows)).cast("long").alias("_shard"))
    per_shard = Window.partitionBy(*keys, "_shard")
    counted = shards.groupBy(*keys, "_shard", item).agg(F.count("*").alias("count"))
    sizes = counted.groupBy(*keys, "_shard").agg(F.sum("count").alias("_n"))
    top = counted.withColumn("_rank", F.row_number().over(per_shard.orderBy(F.desc("count"), item))).where(
        F.col("_rank") <= max(ks))
    summaries = top.join(sizes, [*keys, "_shard"]).groupBy(*keys, "_shard").applyInPandas(run_shard, schema)
    lo, hi = shards.agg(F.min("_shard"), F.max("_shard")).collect()[0]
    lo, hi = (0, 0) if lo is None else (lo, hi)
    level = summaries
    while True:
        level = level.withColumn("_grp", F.floor(F.col("part") / F.lit(fanin)).cast("long"))

        def run_merge(pdf: pd.DataFrame) -> pd.DataFrame:
            k = int(pdf["k"].iloc[0])
            head = {c: pdf[c].iloc[0] for c in keys}
            merged = merge_summaries(pdf, k, item)
            return merged.assign(**head, k=k, part=int(pdf["_grp"].iloc[0]))[cols]

        level = level.groupBy(*keys, "k", "_grp").applyInPandas(run_merge, schema)
        lo, hi = lo // fanin, hi // fanin
        if lo == hi:
            break
    return level.select(*keys, "k", item, "count", "error", "n")
