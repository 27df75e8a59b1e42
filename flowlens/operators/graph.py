"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Components of the graph of ``edges`` (a, b): one row (node, component) for each node with an edge.

    A component is named by its smallest node. Alternates large-star steps, in which a node's larger
    neighbours, and small-star steps, in which its smaller ones, are linked to the smallest neighbour, until
    every edge leads to the smallest node of its component. The steps grow with the logarithm of the longest
    path; each is written to storage, which keeps plans short and survives lost executors.
    """
    def lowest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    seen, now = None, stored(edges.select("a", "b"), "components")
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        seen = summary
        ways = now.union(now.select("b", "a"))
        large = ways.where("b > a").join(lowest(ways), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
        lows = lowest(down)
        small = down.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows)
        now = stored(small.where("a > b").distinct(), "components")
