"""How much a text reads like a target collection rather than like the corpus as a whole.

Two bigram models, of the target texts and of all texts, are counted over the ids of one public
vocabulary. A text's score is the mean over its tokens of the loss under the target model less the loss
under the background model: the lower, the more like the target. Every pair of ids has exact counts, kept
in a table that grows with the corpus. Texts are scored in blocks: each block fetches the counts of the
pairs that it holds, so no task needs a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module
from flowlens.llm.workers import WordIds, kept, portions

ship_module(__name__)

#: A block's texts have about so many bytes.
BLOCK_BYTES = 8 << 20


def word_pieces(vocabulary_file: str) -> WordIds:
    """Ids of words by a SentencePiece vocabulary."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    return WordIds(lambda words: pieces.encode(words, num_threads=1))


def pairs(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the id before it (0 at a text's start) and its own id, as one number."""
    before = np.concatenate(([0], ids[:-1])).astype(np.int64)[:len(ids)]
    before[np.concatenate(([0], ends[:-1]))[np.diff(ends, prepend=0) > 0]] = 0
    return before << 32 | ids


def token_blocks(texts: DataFrame, vocabulary_file: str, kind: str) -> DataFrame:
    """``texts`` (doc_id, text) as block, doc_id and ids, numbers of type ``kind``. Only a stored result has fixed blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept("words", lambda: word_pieces(vocabulary_file), f"language-model:{vocabulary_file}")
        first, done = TaskContext.get().partitionId() << 32, 0
        for part in portions(batches, size=BLOCK_BYTES // 4):
            ids, ends = table.of(part.column("text"))
            edges = (np.concatenate(([0], ends)) * np.dtype(kind).itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), first + done // BLOCK_BYTES)), part.column("doc_id"), packed],
                ["block", "doc_id", "ids"])
            done += pc.sum(pc.binary_length(part.column("text"))).as_py()

    return texts.mapInArrow(run, "block long, doc_id long, ids binary")


def tokens(part: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids end."""
    ids = np.frombuffer(b"".join(part["ids"].to_pylist()), kind).astype(np.int64)
    return ids, np.cumsum(pc.binary_length(part["ids"]).to_numpy()).astype(np.int64) // np.dtype(kind).itemsize


def block_pairs(blocks: DataFrame, targets: DataFrame, kind: str) -> DataFrame:
    """How often each pair of ids stands in each block, in all its texts and in those whose doc_id is in ``targets``.

    Only ids of documents are joined to ``targets``; texts stay where they are.
    """
    def run(part: pa.Table, marks: pa.Table) -> pa.Table:
        ids, ends = tokens(part, kind)
        own = pairs(ids, ends)
        marked = pc.is_in(part["doc_id"], value_set=marks["marked_id"].combine_chunks()).to_numpy()
        found, background = np.unique(own, return_counts=True)
        some, counts = np.unique(own[np.repeat(marked, np.diff(ends, prepend=0))], return_counts=True)
        target = np.zeros_like(background)
        target[np.searchsorted(found, some)] = counts
        block = np.full(len(found), part["block"][0].as_py())
        return pa.table([block, found, background, target], ["block", "pair", "background", "target"])

    marks = blocks.select("block", "doc_id").join(targets.select("doc_id"), "doc_id", "left_semi").select(
        F.col("block").alias("marked_block"), F.col("doc_id").alias("marked_id"))
    return blocks.groupBy("block").cogroup(marks.groupBy("marked_block")).applyInArrow(
        run, "block long, pair long, background long, target long")


def count_pairs(held: DataFrame) -> DataFrame:
    """Exact counts of every pair of ids in both models: pair, background and target."""
    return held.groupBy("pair").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))


def count_ids(counts: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Counts in both models of each id (first row) and of each preceding id (second row)."""
    models = {name: np.zeros((2, size)) for name in ("background", "target")}
    for k, key in enumerate((F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("pair", 32))):
        rows = counts.groupBy(key.alias("id")).agg(*[F.sum(name).alias(name) for name in models]).toArrow()
        for name, model in models.items():
            model[k, rows["id"].to_numpy()] = rows[name].to_numpy()
    return models


def score_texts(docs: DataFrame, targets: DataFrame, vocabulary_file: str, weight: float = 50.0) -> DataFrame:
    """Score every text against the target texts: the rows of ``docs`` whose doc_id is in ``targets``.

    Returns doc_id, n_tokens, target_loss and background_loss (mean natural-log loss per token) and score,
    their difference. A pair's probability is its share after the preceding id, smoothed by ``weight``
    tokens drawn from the single-id model. A null or empty text has no tokens and null losses. Rows with
    a null id are never targets but are scored, and repeated rows each count; other columns are left out.
    """
    import sentencepiece

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file).vocab_size()
    kind = np.min_scalar_type(size - 1).str
    blocks = stored(token_blocks(texts, vocabulary_file, kind), "token-blocks")
    held = stored(block_pairs(blocks, targets, kind), "block-pairs")
    counts = stored(count_pairs(held), "pair-counts")
    models = docs.sparkSession.sparkContext.broadcast(count_ids(counts, size))

    def run(part: pa.Table, known: pa.Table) -> pa.Table:
        ids, ends = tokens(part, kind)
        lengths, found = np.diff(ends, prepend=0), pairs(ids, ends)
        order = np.argsort(known["pair"].to_numpy())
        places = order[np.searchsorted(known["pair"].to_numpy(), found, sorter=order)] if len(found) else found
        losses = []
        for name in ("target", "background"):
            own, before = models.value[name]
            single = (own + 1) / (own.sum() + len(own))
            shares = (known[name].to_numpy()[places] + weight * single[ids]) / (before[found >> 32] + weight)
            sums = np.concatenate(([0.0], np.cumsum(-np.log(shares))))[np.concatenate(([0], ends))]
            losses.append(np.diff(sums) / np.maximum(lengths, 1))
        scores = [pa.array(x, mask=lengths == 0) for x in (*losses, losses[0] - losses[1])]
        return pa.table([part["doc_id"], pa.array(lengths), *scores],
                        ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    fetched = held.select("block", "pair").join(counts, "pair")
    return blocks.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        run, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")
