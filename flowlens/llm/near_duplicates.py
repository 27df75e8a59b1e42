"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on whole blocks of bits: of
``blocks`` blocks, at least ``blocks - radius`` are equal. Distinct fingerprints are therefore dealt into
shards, one for each choice of that many blocks and each value of theirs, and every linked pair meets in
some shard. A shard's fingerprints form a BK-tree: a node's children are keyed by their Hamming distance
to it, and a search at distance d follows only the edges from d - radius to d + radius. A shard above
``shard_size`` is split into parts that are searched against each other in separate tasks. Each task
returns what it linked as stars, one edge for each fingerprint, never as all pairs; components are then
joined up across shards by alternating star contractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module

ship_module(__name__)


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 3, with_key: bool = False) -> DataFrame:
    """SimHash of every text: doc_id and fingerprint, a 64-bit integer, and text_key if asked for.

    A-Z is lower-cased; words are runs of anything but ASCII white space; each shingle of ``shingle``
    words, repeats included, is hashed with XXH64 (seed 42). A bit is set if it is set in over half the
    hashes. A text of fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    import numpy as np
    import pandas as pd

    def simhash(text: str) -> int:
        from xxhash import xxh64_intdigest

        words = text.encode().lower().split()
        if not words:
            return 0
        if len(words) <= shingle:
            return xxh64_intdigest(b" ".join(words), 42)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle]))
        joined, votes = b" ".join(words), np.zeros(64, np.int64)
        spans = list(zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist()))
        for k in range(0, len(spans), 100_000):
            part = spans[k:k + 100_000]
            hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in part), np.uint64, len(part))
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.fromiter(map(simhash, batch["text"]), np.uint64, len(batch))
            found = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": codes.view(np.int64)})
            yield found.assign(text_key=batch["text_key"]) if with_key else found

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if with_key:
        texts = texts.withColumn("text_key", text_key(F.col("text")))
    return texts.mapInPandas(run, "doc_id long, fingerprint long" + ", text_key long" * with_key)


def shard_masks(radius: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - radius`` blocks, the signed 64-bit mask that keeps their bits."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, blocks - radius))]


def search_shards(shard, codes, radius: int):
    """Link the fingerprints of each shard; the label of each is the first position it is linked to.

    ``shard`` numbers the shard of each of ``codes`` (unsigned 64-bit). The BK-trees of all shards are
    built and searched level by level together.
    """
    import numpy as np

    def first_of(keys):
        """Whether each sorted key differs from the one before it."""
        return np.concatenate(([True], keys[1:] != keys[:-1]))

    n = len(codes)
    order = np.argsort(shard, kind="stable")
    first = first_of(shard[order])
    roots = order[first][np.cumsum(first) - 1]
    start = np.empty(n, np.int64)
    start[order] = roots
    members, parents = order[~first], roots[~first]
    edge_keys, edge_nodes = [], []
    while len(members):
        keys = parents * 65 + np.bitwise_count(codes[members] ^ codes[parents])
        by_key = np.argsort(keys, kind="stable")
        keys, members = keys[by_key], members[by_key]
        first = first_of(keys)
        nodes = members[first]
        edge_keys.append(keys[first])
        edge_nodes.append(nodes)
        members, parents = members[~first], nodes[np.cumsum(first) - 1][~first]
    keys = np.concatenate(edge_keys) if edge_keys else np.empty(0, np.int64)
    nodes = np.concatenate(edge_nodes) if edge_nodes else np.empty(0, np.int64)
    by_key = np.argsort(keys)
    keys, nodes = keys[by_key], nodes[by_key]

    labels = np.arange(n)
    for at in range(0, n, 2000):
        queries = np.arange(at, min(at + 2000, n))
        reached = start[queries]
        while len(queries):
            apart = np.bitwise_count(codes[queries] ^ codes[reached]).astype(np.int64)
            near = apart <= radius
            a, b = queries[near], reached[near]
            while (labels[a] != labels[b]).any():
                low = np.minimum(labels[a], labels[b])
                np.minimum.at(labels, labels[a], low)
                np.minimum.at(labels, labels[b], low)
                labels = labels[labels]
            if not len(keys):
                break
            low = np.searchsorted(keys, reached * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(keys, reached * 65 + np.minimum(apart + radius, 64), side="right")
            counts = high - low
            queries = np.repeat(queries, counts)
            reached = nodes[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    while (labels != labels[labels]).any():
        labels = labels[labels]
    return labels


def linked_stars(codes: DataFrame, radius: int, blocks: int, shard_size: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints of ``codes`` within ``radius`` bits."""
    import pandas as pd

    masks = shard_masks(radius, blocks)
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(masks)])
    dealt = codes.select("fingerprint", F.explode(keys).alias("shard"))
    shared = dealt.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / F.lit(shard_size)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = (dealt.join(shared, "shard").select("fingerprint", "shard", parts.alias("parts"), own.alias("own"))
           .select("fingerprint", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
           .select("fingerprint", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    met = stored(met, "simhash-shards")
    bundles = met.count() // 200_000 + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        codes = rows["fingerprint"].to_numpy()
        labels = search_shards(rows["task"].to_numpy(), codes.view(np.uint64), radius)
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"a": codes[moved], "b": codes[labels[moved]]})

    bundle = F.pmod(F.col("task"), F.lit(bundles)).alias("bundle")
    return met.groupBy(bundle).applyInPandas(link, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Components of the graph of ``edges`` (a, b): one row (node, component) for each node with an edge.

    Alternates large-star and small-star steps until every edge leads to its component's smallest node.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.union(e.select("b", "a"))

    def lowest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    seen, now = None, stored(edges.select("a", "b"), "components")
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = summary
        ways = both_ways(now)
        large = ways.where("b > a").join(lowest(ways), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
        lows = lowest(down)
        small = down.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows)
        now = stored(small.where("a > b").distinct(), "components")


def components(marks: DataFrame, radius: int, blocks: int, shard_size: int) -> DataFrame:
    """Each distinct fingerprint of ``marks`` (doc_id, fingerprint), its lowest doc_id and its component."""
    codes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    parts = connected(linked_stars(codes.select("fingerprint"), radius, blocks, shard_size))
    return codes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int = 5,
                    shard_size: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns doc_id, fingerprint (64-bit integer) and component_id, the smallest doc_id of the group; one
    row for each row of ``docs``, singletons included. Null and wordless texts have fingerprint 0 and are
    linked like any other. Rows with a null id belong to a group but never name it: a group without any
    id has a null component_id. Other columns are left out.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    named = components(marks, radius, blocks, shard_size)
    names = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = named.join(names, "component").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int = 5, shard_size: int = 20_000) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that share an id are told apart by their texts, so each group keeps exactly one row. Rows without
    an id cannot be told apart and all stay.
    """
    marks = stored(fingerprints(docs, shingle, with_key=True), "fingerprints")
    named = marks.where("doc_id is not null").join(components(marks, radius, blocks, shard_size), "fingerprint")
    first = named.groupBy("component").agg(F.min(F.struct("doc_id", "fingerprint", "text_key")).alias("first"))
    chosen = first.select("first.doc_id", F.col("first.text_key").alias("_key"))
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    kept = keyed.join(chosen, ["doc_id", "_key"], "left_semi").dropDuplicates(["doc_id", "_key"])
    return kept.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
