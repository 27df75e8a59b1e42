"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths, which has one row per possible length however
many documents there are. Pieces longer than a third of a sequence fit at most twice, so they are
matched greedily, the longest with the longest partner that fits. Shorter pieces then fill the smallest
gap that holds them, longest first. Sequences filled alike are planned together as a run, so the plan
has a few thousand rows at any scale. Each piece finds its place from its rank among pieces of its
length; ranks are counted in hashed shares of a length, as one length may hold a third of all pieces.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.llm.workers import WordIds, kept, portions

ship_module(__name__)

PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())

#: A worker keeps the ids of so many parts of words, as different words share parts.
PARTS_KEPT = 150_000

#: The parts of lower-case text in the usual word tokenizers: endings, letters, single digits, and other signs.
USUAL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS_AND_SIGNS = r"'s|'t|'re|'ve|'m|'ll|'d|[^\s\v\p{L}\p{N}]+"
#: White space and Latin signs that stay single when lower-cased and are not composed with others.
NOT_LATIN = r"[^\t-\r -~\x{a1}-\x{12f}\x{131}-\x{24f}]"

RUN_COLUMNS = "run_length int, run_from long, run_upto long, per_sequence int, first_sequence long, first_offset long"


def spaced(texts: pa.Array) -> pa.Array:
    """Latin texts with A-Z in lower case and spaces around endings and signs; other texts as they are.

    The usual parts of a text stay the same, but far fewer of its words are different.
    """
    lower = pc.ascii_lower(texts)
    return pc.if_else(pc.match_substring_regex(texts, NOT_LATIN), texts,
                      pc.replace_substring_regex(lower, ENDINGS_AND_SIGNS, r" \0 "))


def word_ids(path: str) -> WordIds:
    """Token ids of words by the byte-pair tokenizer stored at ``path``, whose tokens mark the end of a part.

    The tokenizer lower-cases a word and splits it into parts. Most words are Latin: for them both are done
    here, and only parts not met before go to its model, many in one call. Other words go to it as they are.
    """
    import regex
    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole, model = Tokenizer.from_file(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = model.encode_special_tokens = True
    settings = json.loads(whole.to_str())
    pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    parts_of = regex.compile(pattern).findall
    model.normalizer = None
    model.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    suffix = settings["model"]["end_of_word_suffix"]
    is_last = np.zeros(whole.get_vocab_size(), bool)
    is_last[[i for token, i in whole.get_vocab().items() if token.endswith(suffix)]] = True
    is_latin = re.compile("[!-~\u00a1-\u024f]+").fullmatch
    known: dict[str, list[int]] = {}

    def parts(word: str) -> list[str] | None:
        if not is_latin(word):
            return None
        word = word.lower()
        return [word] if word.isalpha() else parts_of(word)

    def encode(words: list[str]) -> list[list[int]]:
        split = list(map(parts, words))
        if len(known) > PARTS_KEPT:
            known.clear()
        new = [p for p in dict.fromkeys(chain.from_iterable(filter(None, split))) if p not in known]
        lines = [" ".join(new[k:k + 500]) for k in range(0, len(new), 500)]
        ids = list(chain.from_iterable(e.ids for e in model.encode_batch_fast(lines, add_special_tokens=False)))
        ends = (np.flatnonzero(is_last[ids]) + 1).tolist() if ids else []
        known.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends))))
        rest = iter(whole.encode_batch_fast([w for w, s in zip(words, split) if s is None], add_special_tokens=False))
        return [next(rest).ids if s is None else known[s[0]] if len(s) == 1 else [i for p in s for i in known[p]]
                for s in split]

    return WordIds(encode, prepare=spaced if pattern == USUAL_PARTS else None)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each text, ended by ``end_id`` and cut into pieces of ``capacity`` tokens.

    The tokenizer must drop white space, so that a text's ids are those of its words in a row. Returns
    doc_id, piece (from 0), start (tokens of the document before the piece), length and ids (packed
    little-endian unsigned 32-bit integers). A null text counts as empty: one piece that holds only
    ``end_id``. Documents with a null or repeated id are cut like any other; other columns are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept("words", lambda: word_ids(tokenizer_file), f"packing:{tokenizer_file}")
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for part in portions(batches):
            ids, ends = table.of(part.column("text"))
            packed, at, rows = ids.astype("<u4").tobytes(), 0, []
            for doc, upto in zip(part.column("doc_id").to_pylist(), (4 * ends).tolist()):
                own, at = packed[at:upto] + end, upto
                rows += [(doc, k // width, k // 4, min(len(own) - k, width) // 4, own[k:k + width])
                         for k in range(0, len(own), width)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_runs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of places for a histogram of piece lengths.

    A run (length, from, upto, per_sequence, first_sequence, first_offset) takes the pieces ranked from
    ``from`` up to but not including ``upto`` among those of its length, ``per_sequence`` to a sequence.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    done = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    sequences = 0

    def place(length: int, count: int, each: int, first: int, offset: int) -> None:
        runs.append((length, done[length], done[length] + count, each, first, offset))
        done[length] += count
        left[length] -= count

    def leave(gap: int, first: int, count: int) -> None:
        if gap > 0 and count > 0:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((n for n in reversed(large) if n + length <= capacity and left[n] > (n == length)), 0)
            if partner == length:
                count = left[length] // 2
                place(length, 2 * count, 2, sequences, 0)
            elif partner:
                count = min(left[length], left[partner])
                place(length, count, 1, sequences, 0)
                place(partner, count, 1, sequences, length)
            else:
                count = left[length]
                place(length, count, 1, sequences, 0)
            leave(capacity - length - partner, sequences, count)
            sequences += count

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                gap, first, count = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += count
            else:
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            each = gap // length
            full = min(count, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - gap)
                leave(gap - each * length, first, full)
            rest = left[length] if full < count else 0
            if rest:
                place(length, rest, rest, first + full, capacity - gap)
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), count - full - bool(rest))
    return runs


def pack(pieces: DataFrame, capacity: int = 2048, shares: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` its place: sequence_id and offset, without gaps from 0.

    ``pieces`` needs doc_id, piece and length, 1 to ``capacity``, and is read twice: pass a stored table.
    Its other columns are kept, but for earlier columns named sequence_id and offset. Rows that agree in
    doc_id and piece each get a place of their own. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(plan_runs(counts, capacity), RUN_COLUMNS)

    kept_columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    keyed = pieces.select(*kept_columns, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).alias("share"))
    before = (pieces.select("length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).alias("share"))
              .groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n"))
                      .alias("before")))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("nth", F.row_number().over(order) - 1).join(before, ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    nth = F.col("rank") - F.col("run_from")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                        & (F.col("rank") >= F.col("run_from")) & (F.col("rank") < F.col("run_upto")))
            .select(*kept_columns,
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset")))
