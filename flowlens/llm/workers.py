"""What the Python workers share: state kept between tasks, and words looked up in whole Arrow batches."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.functions.workers import ship_module

ship_module(__name__)

HOLDER = "flowlens_worker_state"


def kept(key: str, make: Callable[[], Any], version: str = "") -> Any:
    """The object under ``key`` in this worker process, made on first use and again for another version."""
    holder = sys.modules.setdefault(HOLDER, types.ModuleType(HOLDER)).__dict__
    if holder.get(key, (None,))[0] != version:
        holder.pop(key, None)  # its memory serves the new object
        holder[key] = (version, make())
    return holder[key][1]


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts, the place among them of each word, and where each text's words end.

    Words are what ASCII white space separates; a text that starts or ends with white space also has an
    empty word there.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
    return words.dictionary.to_pylist(), words.indices.to_numpy(zero_copy_only=False), ends


class WordIds:
    """Token ids of words, each encoded when it is first met and then kept, for at most ``limit`` words.

    ``encode`` turns a list of words into a list of id lists. A full table keeps only the words that were
    met again since; one that was dropped is encoded again, so the limit bounds memory and changes no
    result. ``prepare`` may rewrite the texts first, in ways that keep their ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 500_000,
                 prepare: Callable[[pa.Array], pa.Array] | None = None):
        self.encode, self.limit, self.prepare = encode, limit, prepare
        self.rows: dict[str, int] = {}
        self.ids, self.starts, self.met = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in ``rows``, one after the other, and where each word's ids end."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[rows] - ends + lengths, lengths) + np.arange(lengths.sum())], ends

    def shrink(self) -> None:
        often = np.flatnonzero(self.met > 1)
        often = often if 2 * len(often) < self.limit else often[:0]
        words = list(self.rows)
        self.ids, ends = self.pick(often)
        self.starts, self.met = np.concatenate(([0], ends)), np.ones(len(often), np.int32)
        self.rows = {words[k]: row for row, k in enumerate(often.tolist())}

    def learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.rows]
        if new and len(self.rows) + len(new) > self.limit:
            self.shrink()
            new = [w for w in words if w not in self.rows]
        if new:
            found = self.encode(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.met = np.concatenate([self.met, np.zeros(len(new), np.int32)])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        words, places, ends = split_words(self.prepare(texts) if self.prepare else texts)
        self.learn(words)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.met[rows] += 1
        ids, upto = self.pick(rows[places])
        return ids, np.concatenate(([0], upto))[ends]
