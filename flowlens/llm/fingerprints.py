"""SimHash fingerprints and Hamming search in plain DataFrame operations.

Every word votes on the 64 bits of a text's fingerprint with its own hash: for a bit that is set, against
one that is not, with the word's length as weight. Two bits' votes share a 64-bit sum, which cannot
overflow as the weights of a text add up to less than its length.

All pairs within a radius share whole blocks of bits, so a search looks up each fingerprint in one table
for every choice of blocks that may agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALVES = (1 << 32) + 1


def fingerprint_texts(df: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """SimHash of column ``text``: ``keys``, which must tell all rows apart, and fingerprint (64-bit integer).

    Words are runs of letters and digits, lower-cased. A null text or one without words has fingerprint 0.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    votes = df.select(*keys, F.explode(words).alias("word")).select(
        *keys, F.xxhash64("word").alias("h"), F.char_length("word").cast("long").alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(HALVES)) * F.col("weight")).alias(f"v{k}")
            for k in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def bit(votes_for: Column, k: int) -> Column:
        return F.when(votes_for * 2 > F.col("total"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))

    low = [bit(F.col(f"v{k}").bitwiseAND(F.lit((1 << 32) - 1)), k) for k in range(32)]
    high = [bit(F.shiftrightunsigned(f"v{k}", 32), k + 32) for k in range(32)]
    code = low[0]
    for b in [*low[1:], *high]:
        code = code.bitwiseOR(b)
    return counted.select(*keys, code.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the 64 bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


class DescendingIds:
    """The order of rows by falling doc_id, cut into ranges so that no task holds more than a share of it.

    Rows with a null id come last. Rows that repeat an id are ordered by the columns in ``ties``.
    """

    def __init__(self, docs: DataFrame, ties: Sequence[str], per_range: int = 2000, most_ranges: int = 20_000):
        n, self.top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
        ranges = min(n // per_range + 1, most_ranges)
        cuts = [k / ranges for k in range(1, ranges)]
        found = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, cuts)), 10 * ranges)).first()[0] if cuts else []
        self.cuts, self.ties = sorted(set(found or []) - {self.top}), ties

    def with_next(self, docs: DataFrame, column: str, name: str) -> DataFrame:
        """``docs`` with ``column`` of the next row as ``name``; after the last row comes the first."""
        cuts = F.array(*map(F.lit, self.cuts)).cast("array<bigint>")
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(self.cuts).bit_length()))]).cast("array<int>")
        own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            (at + step <= len(self.cuts)) & (F.get(cuts, at + step - 1) < F.col("doc_id")), at + step).otherwise(at))
        place = F.struct(F.lit(False).alias("after"), F.col("_range").alias("range"))
        heads = F.when(F.col("doc_id") == F.get(cuts, F.col("_range")),
                       F.array(F.struct(F.lit(True).alias("after"), (F.col("_range") + 1).alias("range"))))
        first = F.when(F.col("doc_id").eqNullSafe(F.lit(self.top)),
                       F.array(F.struct(F.lit(True).alias("after"), F.lit(0).alias("range"))))
        none = F.array().cast("array<struct<after:boolean,range:int>>")
        dealt = docs.withColumn("_range", own).withColumn(
            "_place", F.explode(F.concat(F.array(place), F.coalesce(heads, none), F.coalesce(first, none))))
        order = Window.partitionBy("_place.range").orderBy(
            "_place.after", F.col("doc_id").desc_nulls_last(), *self.ties)
        return (dealt.withColumn(name, F.lead(column).over(order)).where("not _place.after").drop("_range", "_place"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How far fingerprints move when half of a text is replaced, for every document.

    The edited text has its last half (rounded down, in characters) replaced by the beginning of the next
    document in falling order of doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (64-bit integers), near_edited (likeness of the two) and near_next (likeness to the
    next document's fingerprint). A null text counts as empty. Rows with a null id come last; repeated
    rows each give a row. Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = DescendingIds(texts.select("doc_id"), ["tie"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (order.with_next(texts.withColumn("tie", F.xxhash64("text")), "text", "next")
              .withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                             F.substring("next", F.lit(1), half))))
    keys = ["row", "doc_id", "tie", "n_chars", "digest"]
    rows = edited.withColumns({"row": F.monotonically_increasing_id(), "digest": F.unhex(F.sha2("edited", 256))})
    rows = rows.select(*keys, F.explode(F.array(F.struct(F.lit(False).alias("changed"), F.col("text").alias("text")),
                                                F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("v"))
    marks = fingerprint_texts(rows.select(*keys, "v.changed", "v.text"), "text", [*keys, "changed"])
    both = marks.groupBy(*keys).agg(F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("fingerprint"),
                                    F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited_fingerprint"))
    return order.with_next(both, "fingerprint", "next").select(
        "doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def count_near(queries: DataFrame, codes: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """How many rows of ``codes`` lie within ``radius`` bits of each distinct fingerprint of ``queries``.

    Returns fingerprint and n_near. Rows with equal fingerprints are counted together first, and a pair
    is verified once, in the first table where it meets.
    """
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, blocks - radius))]

    def tables(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
                         .alias("choice", "bits"))

    found = tables(codes.groupBy("fingerprint").agg(F.count("*").alias("n"))).withColumnRenamed("fingerprint", "other")
    apart = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first = F.array_position(F.array(*[apart.bitwiseAND(F.lit(m)) for m in masks]), F.lit(0).cast("long")) - 1
    asked = queries.select("fingerprint").distinct()
    near = tables(asked).join(found, ["choice", "bits"]).where((F.bit_count(apart) <= radius) & (first == F.col("choice")))
    return near.groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
