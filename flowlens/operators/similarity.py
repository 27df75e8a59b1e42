"""Set and vector signatures for similarity search: MinHash over gram sets, random hyperplanes over
gram count profiles, and pair-quality counts computed from group sizes.

Profiles are sparse rows ``(entity..., gram[, n])``. Signatures are one aggregation per entity, so
their cost is linear in the profile rows. Pair statistics use group sizes: the number of unordered
pairs inside a group of s entities is s(s - 1)/2, so counting pairs never enumerates them.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.hashing import xx_normal
from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module
from flowlens.operators.graph import components

ship_module(__name__)

PRIME = 2147483647  # 2^31 - 1
RANGE = 4294967295  # 2^32 - 1
WEIGHT_SCALE = float(1 << 24)


def gram_id(gram: Column) -> Column:
    """A positive integer id of a gram (1 .. 2^31 - 2), the same for the same gram in every run."""
    return (F.pmod(F.xxhash64(gram.cast("string")), F.lit(PRIME - 1)) + 1).cast("long")


def minhash_coefficients(num_hashes: int, seed: int) -> list[tuple[int, int]]:
    """(a_i, b_i) pairs with 1 <= a < p and 0 <= b < p, drawn from the seed."""
    rnd = random.Random(seed)
    return [(rnd.randrange(1, PRIME), rnd.randrange(0, PRIME)) for _ in range(num_hashes)]


def minhash_signatures(profiles: DataFrame, keys: Sequence[str], gram: str, num_hashes: int,
                       seed: int) -> DataFrame:
    """``keys + [signature]``: for each hash i the minimum of ((a_i x + b_i) mod p) mod (2^32 - 1).

    One aggregation per entity; entities with no gram have no row, so empty sets get no signature.
    """
    keys = list(keys)
    x = gram_id(F.col(gram))
    hashed = profiles.select(*keys, x.alias("_x"))
    mins = [F.min(F.pmod(F.pmod(F.lit(a) * F.col("_x") + F.lit(b), F.lit(PRIME)), F.lit(RANGE))).alias(f"_h{i}")
            for i, (a, b) in enumerate(minhash_coefficients(num_hashes, seed))]
    sig = hashed.groupBy(*keys).agg(*mins)
    return sig.select(*keys, F.array(*[F.col(f"_h{i}").cast("long") for i in range(num_hashes)]).alias("signature"))


def hyperplane_bits(profiles: DataFrame, keys: Sequence[str], gram: str, count: str, planes: int,
                    seed: int) -> DataFrame:
    """``keys + [bits]``: bit j is 1 when sum over grams of weight(seed, j, gram) * count >= 0.

    Weights are standard-normal draws keyed by (seed, plane, gram), scaled to integers, so the sums
    are exact and a bit never depends on summation order.
    """
    keys = list(keys)
    sums = [F.sum(F.round(xx_normal(F.lit(seed), F.lit(j), F.col(gram).cast("string")) * F.lit(WEIGHT_SCALE))
                  .cast("long") * F.col(count).cast("long")).alias(f"_s{j}") for j in range(planes)]
    agg = profiles.groupBy(*keys).agg(*sums)
    return agg.select(*keys, F.array(*[(F.col(f"_s{j}") >= 0).cast("int") for j in range(planes)]).alias("bits"))


def pairs_within_groups(size: str = "size") -> Column:
    """Aggregate expression: the number of unordered pairs inside groups of the given sizes."""
    return F.coalesce(F.sum(F.col(size) * (F.col(size) - 1) / 2), F.lit(0)).cast("long")


def identical_set_groups(profiles: DataFrame, keys: Sequence[str], gram: str) -> DataFrame:
    """Groups of entities with identical gram sets: ``[size]`` per distinct set (sets compared exactly)."""
    sets = profiles.groupBy(*keys).agg(F.array_sort(F.collect_set(gram)).alias("_set"))
    return sets.groupBy("_set").agg(F.count(F.lit(1)).alias("size"))


def identical_signature_groups(signatures: DataFrame, col: str = "signature") -> DataFrame:
    """Groups of entities with identical signatures: ``[size]`` per distinct signature."""
    return signatures.groupBy(col).agg(F.count(F.lit(1)).alias("size"))


# ----------------------------------------------------------------------------- groups of similar sets

def link_sets(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the lowest-numbered one that chains of similar sets among the given ones lead to."""
    items, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    holds = np.zeros((len(sets), len(items)), np.float32)
    holds[np.repeat(np.arange(len(sets)), sizes), places] = 1
    shared = (holds @ holds.T).astype(np.int64)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared)
    labels = np.arange(len(sets))
    while True:
        low = np.where(linked, labels, len(sets)).min(axis=1)
        low = low[low]
        if (low == labels).all():
            return labels
        labels = low


def similar_set_groups(sets: DataFrame, threshold: float, block: int = 1_000) -> DataFrame:
    """Groups of sets linked by chains of pairs with a Jaccard index of at least ``threshold``.

    ``sets`` has ``id`` and ``items``, a non-empty array without repeats. Returns ``id, group_id``, the
    smallest id of the group, one row for each row.

    Equal sets are compared as one. Two similar sets share an item among the rarest |A| - ceil(t |A|) + 1 of
    each, so only sets that share such an item meet. A task compares those of one item, or of two blocks of
    them where the item is frequent, and returns a link for each set, not the pairs: the result is linear in
    the sets even where all are similar. The comparisons of a frequent item still grow with the square of the
    number of different sets in which it is among the rarest.
    """
    distinct = stored(sets.select("id", F.array_sort("items").alias("items")), "item-sets")
    unique = distinct.groupBy("items").agg(F.min("id").alias("id"))
    each = unique.select("id", F.explode("items").alias("item"))
    counts = each.groupBy("item").agg(F.count("*").alias("n"))
    size = F.size("items")
    needed = F.ceil(threshold * size - 1e-9)
    ranked = each.join(counts, "item").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("ranked"))
    rare = unique.join(ranked, "id").select("id", "items", F.explode(
        F.transform(F.slice("ranked", F.lit(1), (size - needed + 1).cast("int")), lambda r: r["item"])).alias("item"))
    rare = stored(rare, "rare-items")
    parts = F.ceil(F.col("met") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    met = rare.groupBy("item").agg(F.count("*").alias("met")).where("met > 1").select("item", parts.alias("parts"))
    blocks = (rare.join(met, "item").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "items", "item", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        labels = link_sets(rows["items"].tolist(), threshold)
        moved = labels != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[labels[moved]]})

    kind = sets.schema["id"].dataType.simpleString()
    links = blocks.groupBy("item", "low", "high").applyInPandas(link, f"a {kind}, b {kind}").distinct()
    groups = unique.join(components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "items", F.coalesce("component", "id").alias("group_id"))
    return distinct.join(groups, "items").select("id", "group_id")
