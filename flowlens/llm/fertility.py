"""Quality rules from how a public tokenizer splits a text.

A vocabulary learned from ordinary text cuts ordinary text into few, varied tokens. Text that it cuts
into unusually many or few tokens per character, that it can only spell byte by byte, or whose tokens
hardly vary is markup, encoded data or noise. What is usual depends on the script, so the bands are
kept for three groups of scripts that differ in how many bytes UTF-8 needs for a letter. How varied the
tokens are also depends on the text's length, and matters most where words are cut into short pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.llm.workers import WordIds, kept, portions, split_words

ship_module(__name__)

#: Up to so many bytes per character: lowest and highest characters per token, highest share of byte tokens.
BANDS = {
    1.5: (1.1, 6.0, 0.1),  # Latin
    2.5: (0.6, 6.0, 0.3),  # Greek, Cyrillic, Hebrew, Arabic
    4.0: (0.25, 4.0, 0.9),  # Chinese, Japanese, Korean, Indic
}
#: Lowest entropy of a text's tokens, in bits: eight tokens in equal shares.
LEAST_ENTROPY = 3.0
#: Latin texts with fewer characters per token than ordinary prose need more entropy, by the logarithm of
#: their number of tokens: what 99.9 % of clean English, German, French and Spanish texts have.
SHORT_PIECES = 2.5
LOG_TOKENS = (6, 7, 8, 9, 10, 11, 12)
LEAST_BY_LENGTH = (5.25, 5.54, 5.89, 6.13, 6.35, 6.47, 6.54)
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "chars_per_token": pa.float64(),
            "byte_share": pa.float64(), "token_entropy": pa.float64(), "kept": pa.bool_()}


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    inside = bytearray(len(words))
    for at, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            inside[at:at + 3] = b"\1\1\1"
    return sum(inside)


def least_entropy(bytes_per_char: float, fertility: float, n_tokens: int) -> float:
    """The lowest usual entropy of a text's tokens, in bits."""
    if bytes_per_char > min(BANDS) or fertility >= SHORT_PIECES or not n_tokens:
        return LEAST_ENTROPY
    return float(np.interp(np.log2(n_tokens), LOG_TOKENS, LEAST_BY_LENGTH))


def token_ids(vocabulary_file: str) -> tuple[WordIds, np.ndarray]:
    """Ids of words by a SentencePiece vocabulary, and which of its ids stand for single bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    single = np.array([pieces.is_byte(k) for k in range(pieces.vocab_size())])
    return WordIds(lambda words: pieces.encode(words, num_threads=1)), single


def measure(texts: pa.Array, vocabulary_file: str) -> dict[str, list]:
    """The columns of MEASURES for non-null texts."""
    table, single = kept("words", lambda: token_ids(vocabulary_file), f"fertility:{vocabulary_file}")
    distinct, places, word_ends = split_words(texts)
    empty = distinct.index("") if "" in distinct else -1
    ids, ends = table.of(texts)
    wide = (pc.binary_length(texts).to_numpy(zero_copy_only=False)
            / np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1))
    rows, word_at, at = [], 0, 0
    for text, bytes_per_char, word_upto, upto in zip(texts.to_pylist(), wide, word_ends, ends):
        words = [w for w in places[word_at:word_upto].tolist() if w != empty]
        own, word_at, at = ids[at:upto], word_upto, upto
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        raw = text.encode()
        n, chars, repeats = len(words), len(text) - sum(map(text.count, SPACE)), repeated_words(words)
        failed = n < LEAST_WORDS or 100 * repeats > MOST_REPEATED * n
        shares = np.unique(own, return_counts=True)[1] / max(len(own), 1)
        fertility, spelled = chars / max(len(own), 1), float(single[own].mean()) if len(own) else 0.0
        entropy = float(-(shares * np.log2(shares)).sum()) + 0.0
        low, high, most_spelled = next(b for top, b in BANDS.items() if bytes_per_char <= top)
        usual = (low <= fertility <= high and spelled <= most_spelled
                 and entropy >= least_entropy(bytes_per_char, fertility, len(own)))
        rows.append((n, chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats,
                     failed, fertility, spelled, entropy, usual and not failed))
    return dict(zip(MEASURES, zip(*rows)))


def quality(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Measures and verdict for each text: doc_id and the columns of MEASURES.

    Words are what ASCII white space separates. n_dup_lines counts lines that hold a word and equal an
    earlier line; n_repeat_words, words in a window of three words that the text has twice or more. A text
    of under 50 words, or with over half of them repeated, fails outright (base_failed); another is kept
    if its token measures lie within the bands of its script. A null or empty text has no words and
    fails. Rows with a null or repeated id are measured like any other; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            found = measure(part.column("text"), vocabulary_file)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(v, MEASURES[k]) for k, v in found.items())], ["doc_id", *MEASURES])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, chars_per_token double, "
                                 "byte_share double, token_entropy double, kept boolean")


def keep_good(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows of ``docs`` whose text passes ``quality``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = batch.append_column("_filled", pc.fill_null(batch.column("text"), ""))
            for part in portions(iter([filled]), "_filled"):
                verdict = measure(part.column("_filled"), vocabulary_file)["kept"]
                yield part.filter(pa.array(verdict)).select(batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
