"""Byte-level byte-pair encoding, folded over distinct words by Spark's higher-order functions.

A text is split into words by the vocabulary's pattern, and each word is encoded by itself: its bytes are
the first pieces, and the adjacent pair of lowest rank is merged until no pair has a rank. The fold keeps
the rank of every adjacent pair, so a merge looks up only the two pairs that it changes. A piece is held
as its id, which is its rank, and a constant table gives the rank of two joined pieces by their ids.

The words that occur most are folded once, and their ids are sent to the tasks that put texts together.
Rare words and long ones get the same merges there.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module
from flowlens.llm.columns import bound
from flowlens.llm.workers import kept, portions

ship_module(__name__)

#: The pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cells of the rank table, and a number above every rank.
CELLS = 1 << 17
NO_RANK = 1 << 20
#: Words of more characters are not folded, which takes time that grows with the square of their length.
LONG = 64


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a line for each piece, its bytes in base64 and its rank."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def pair_key(left, right):
    """A number for two adjacent pieces that is above every rank."""
    return (left + 1) * NO_RANK + right


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a constant: ``bytes``, those of single bytes, and ``pairs``, those of two joined pieces.

    A cell of ``pairs`` lists the keys of the pairs that are hashed to it, each followed by the pair's rank.
    """
    cells: list[list[int]] = [[] for _ in range(CELLS)]
    for piece, rank in ranks.items():
        for k in range(1, len(piece)):
            left, right = ranks.get(piece[:k]), ranks.get(piece[k:])
            if left is not None and right is not None:
                cells[(left * 31337 + right) % CELLS] += [pair_key(left, right), rank]
    table = {"bytes": [ranks[bytes([k])] for k in range(256)], "pairs": cells}
    return F.from_json(F.lit(json.dumps(table, separators=(",", ":"))), "bytes array<bigint>, pairs array<array<bigint>>")


def fold_merges(word: Column, table: Column) -> Column:
    """The ids of a word, by merging its bytes; ``table`` is a column of rank_table."""
    none = F.array().cast("array<bigint>")

    def rank(left: Column, right: Column) -> Column:
        """The rank of two joined pieces; null or at least NO_RANK if they have none."""
        cell = F.get(table["pairs"], ((left * 31337 + right) % CELLS).cast("int"))
        return F.get(cell, F.array_position(cell, pair_key(left, right)).cast("int"))

    def merge(state: Column, _: Column) -> Column:
        ids, pairs = state["ids"], state["pairs"]

        def at(k: Column) -> Column:
            new = F.get(pairs, k - 1)
            return F.struct(
                F.concat(F.slice(ids, F.lit(1), k - 1), F.array(new), F.slice(ids, k + 2, F.size(ids))).alias("ids"),
                F.concat(F.slice(pairs, F.lit(1), F.greatest(k - 2, F.lit(0))),
                         F.when(k > 1, F.array(rank(F.get(ids, k - 2), new))).otherwise(none),
                         F.when(k + 1 < F.size(ids), F.array(rank(new, F.get(ids, k + 1)))).otherwise(none),
                         F.slice(pairs, k + 2, F.size(pairs))).alias("pairs"))

        lowest = F.array_min(pairs)
        return F.when(lowest < NO_RANK, bound(F.array_position(pairs, lowest).cast("int"), at)).otherwise(state)

    size = F.octet_length(word)
    ids = bound(F.decode(word.cast("binary"), "ISO-8859-1"), lambda letters: F.transform(
        F.sequence(F.lit(1), size), lambda k: F.get(table["bytes"], F.ascii(F.substring(letters, k, F.lit(1))))))
    start = bound(ids, lambda i: F.struct(i.alias("ids"), F.when(F.size(i) < 2, none).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(i) - 1), lambda k: rank(F.get(i, k - 1), F.get(i, k)))).alias("pairs")))
    return F.aggregate(F.sequence(F.lit(1), size), start, merge, lambda s: s["ids"].cast("array<int>"))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word by the same merges as in a fold."""
    if len(word) > LONG:
        return merge_long(word, ranks)
    pieces = [word[k:k + 1] for k in range(len(word))]
    pairs = [ranks.get(word[k:k + 2], NO_RANK) for k in range(len(word) - 1)]
    while pairs and (low := min(pairs)) < NO_RANK:
        k = pairs.index(low)
        new = pieces[k] = pieces[k] + pieces.pop(k + 1)
        del pairs[k]
        if k:
            pairs[k - 1] = ranks.get(pieces[k - 1] + new, NO_RANK)
        if k < len(pairs):
            pairs[k] = ranks.get(new + pieces[k + 1], NO_RANK)
    return [ranks[piece] for piece in pieces]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a long word, from a heap of its adjacent pairs: n log n steps for n bytes."""
    after, before = [*range(1, len(word) + 1)], [*range(-1, len(word))]

    def pair(k: int) -> tuple[int, int, int] | None:
        """Rank, place and end of the piece at k joined with the next."""
        end = after[after[k]] if after[k] < len(word) else None
        rank = ranks.get(word[k:end]) if end else None
        return None if rank is None else (rank, k, end)

    heap = [p for p in map(pair, range(len(word))) if p]
    heapify(heap)
    while heap:
        found = heappop(heap)
        k = found[1]
        if after[k] is None or pair(k) != found:
            continue  # a piece of this pair has been merged since
        gone, end = after[k], found[2]
        after[k], after[gone] = end, None
        before[end] = k
        for p in (pair(k), pair(before[k]) if k else None):
            if p:
                heappush(heap, p)
    ids, k = [], 0
    while k < len(word):
        ids.append(ranks[word[k:after[k]]])
        k = after[k]
    return ids


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows, one after the other, and the number of each; row k has values[starts[k]:starts[k + 1]]."""
    lengths = starts[rows + 1] - starts[rows]
    return values[np.repeat(starts[rows] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())], lengths


def bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_words(texts: pa.Array, pattern: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the number among them of each word in turn, and where each text ends.

    A space after another character starts a word, unless that is white space too. So texts are cut at such
    spaces, and only the different chunks between them are split by the pattern.
    """
    import regex

    find = regex.compile(pattern).findall
    odd = pc.match_substring(texts, "\0")  # the mark for cuts; texts that hold it stay whole
    cut = pc.split_pattern(pc.replace_substring(pc.if_else(odd, "", texts), " ", "\0 "), "\0")
    sizes = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = cut.flatten().dictionary_encode()
    chunks, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    joins = np.fromiter((c[-1:].isspace() for c in chunks), bool, len(chunks))[codes]
    joins[np.cumsum(sizes) - 1] = False
    whole = texts.filter(odd).to_pylist()
    codes[(np.cumsum(sizes) - sizes)[odd.to_numpy(zero_copy_only=False)]] = len(chunks) + np.arange(len(whole))
    chunks += whole
    if joins.any():
        first = np.concatenate(([True], ~joins[:-1]))
        places = np.flatnonzero(first)
        runs, merged = np.diff(places, append=len(codes)), codes[places]
        for k in np.flatnonzero(runs > 1).tolist():
            merged[k] = len(chunks)
            chunks.append("".join(chunks[c] for c in codes[places[k]:places[k] + runs[k]].tolist()))
        sizes, codes = np.add.reduceat(first, np.cumsum(sizes) - sizes, dtype=np.int64), merged
    words: dict[str, int] = {}
    # letters alone, after a space or not, are a word to every pattern that is used with such vocabularies
    found = [(c,) if c.removeprefix(" ").isalpha() else find(c) for c in chunks]
    flat = np.fromiter((words.setdefault(w, len(words)) for own in found for w in own), np.int64)
    numbers, lengths = gather(flat, bounds(np.fromiter(map(len, found), np.int64, len(found))), codes)
    return list(words), numbers, bounds(lengths)[np.cumsum(sizes)]


def common_words(texts: DataFrame, pattern: str, most: int) -> DataFrame:
    """The most frequent words of up to ``LONG`` characters: as many of equal frequency or nearly so as fit in ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            words, numbers, _ = split_words(part.column("text"), pattern)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(numbers, minlength=len(words)))], ["word", "n"])

    counted = texts.mapInArrow(run, "word string, n long").where(F.length("word") <= LONG).groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.select("word", F.floor(8 * F.log2("n")).alias("often")), "words")
    sizes, least = counted.groupBy("often").count().orderBy(F.desc("often")).collect(), None
    for size in sizes:
        most -= size["count"]
        if most < 0:
            break
        least = size["often"]
    return counted.where(F.col("often") >= least if least is not None else F.lit(False)).select("word")


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN, most_common: int = 400_000) -> DataFrame:
    """Token ids of each text: doc_id and ids, as the vocabulary's own library gives them.

    Up to ``most_common`` words are folded by Spark, each once, and sent to the tasks that put texts together;
    it bounds memory and changes no id. Other words are merged there, once for each few megabytes of text that
    hold them. A null text counts as empty and has no ids. Rows with a null or repeated id are encoded like any
    other; other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    table = rank_table(read_ranks(rank_file))
    folded = common_words(texts, pattern, most_common).repartition(spark.sparkContext.defaultParallelism).select(
        "word", bound(table, lambda t: fold_merges(F.col("word"), t)).alias("ids")).toArrow()
    version = uuid.uuid4().hex
    known = spark.sparkContext.broadcast((folded["word"].combine_chunks(), folded["ids"].combine_chunks()))

    def read_known() -> tuple[dict[str, int], np.ndarray, np.ndarray]:
        words, ids = known.value
        return ({w: k for k, w in enumerate(words.to_pylist())}, ids.flatten().to_numpy().astype(np.int32),
                bounds(ids.value_lengths().to_numpy(zero_copy_only=False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, flat, starts = kept("byte-pairs:words", read_known, version)
        ranks = kept("byte-pairs:ranks", lambda: read_ranks(rank_file), rank_file)
        for part in portions(batches):
            words, numbers, ends = split_words(part.column("text"), pattern)
            rows = np.fromiter((places.get(w, -1) for w in words), np.int64, len(words))
            new = np.flatnonzero(rows < 0)
            own = [merge_word(words[k].encode(), ranks) for k in new.tolist()]
            rows[new] = len(starts) - 1 + np.arange(len(new))
            upto = np.concatenate([starts, starts[-1] + np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))])
            values = np.concatenate([flat, np.fromiter(chain.from_iterable(own), np.int32)])
            ids, lengths = gather(values, upto, rows[numbers])
            ends = np.concatenate(([0], bounds(lengths)[ends])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of token ids: their pieces, one after the other."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return bound(table, lambda t: F.unhex(F.array_join(F.transform(ids, lambda k: F.get(t, k)), "")))
