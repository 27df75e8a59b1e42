"""Periodic runs of words: stretches in which a text repeats itself at least twice without a break.

The word sequences of many texts are compressed together into a run-length grammar: blocks of one symbol
are replaced by a symbol each, then pairs of neighbours, in turn, until little is left of any text. As
equal stretches are replaced in the same way, climbing the grammar and coming down again tells how far two
places agree, in a few steps instead of a step a word.

A run of period q covers two neighbouring multiples of q whose words agree. So for each q the multiples of
q are the candidates, n/1 + n/2 + n/3 + ... for n words, and extending each to both sides gives all runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.llm.workers import portions

ship_module(__name__)

LEAST_WORDS = 12
TOP = 4  # symbols of a text at which its compression may stop
CANDIDATES = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """Word sequences, each between two words that occur nowhere else, and their compressed forms.

    ``levels[k]`` has the symbols of one form. ``firsts[k]`` has where in it each symbol of the next form
    begins, ``parents[k]`` to which of them each of its symbols belongs, and ``blocks[k]`` whether those
    stand for blocks or for pairs.
    """

    def __init__(self, words: np.ndarray):
        """``words`` are numbers; the negative ones are borders, each of them different."""
        self.levels, self.firsts, self.parents, self.blocks = [words], [], [], []
        self.next_symbol = int(words.max(initial=0)) + 1
        salt = 0
        while self.longest() > TOP:
            symbols = self.levels[-1]
            self.replace(np.concatenate(([True], symbols[1:] != symbols[:-1])), blocks=True)
            symbols, salt = self.levels[-1], salt + 1
            # a symbol is always first or always second in its pairs, by a bit of its hash
            side = (symbols.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(1)
            inner = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
            joins = [inner & (side[:-1] == one) & (side[1:] != one) for one in (0, 1)]
            self.replace(np.concatenate(([True], ~max(joins, key=np.count_nonzero))), blocks=False)

    def longest(self) -> int:
        """The most symbols between two borders."""
        return int(np.diff(np.flatnonzero(self.levels[-1] < 0)).max(initial=1)) - 1

    def replace(self, begins: np.ndarray, blocks: bool) -> None:
        """Add a form in which a symbol stands for everything from one true value in ``begins`` to the next."""
        if begins.all():
            return
        symbols, first = self.levels[-1], np.flatnonzero(begins)
        sizes = np.diff(first, append=len(symbols))
        named, new = symbols[first], np.flatnonzero(sizes > 1)
        other = sizes[new] if blocks else symbols[first[new] + 1]
        _, names = np.unique(named[new].astype(np.int64) << 32 | other, return_inverse=True)
        named[new] = self.next_symbol + names
        self.next_symbol += int(names.max()) + 1
        self.levels.append(named)
        self.firsts.append(np.append(first, len(symbols)).astype(np.int32))
        self.parents.append(np.cumsum(begins, dtype=np.int32) - 1)
        self.blocks.append(blocks)

    def agree(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places ``left`` and ``right`` on, forwards or, with step -1, backwards."""
        result, top = np.zeros(len(left), np.int64), len(self.firsts)
        stopped: list[list[tuple]] = [[] for _ in range(top + 1)]
        rows, u, v = np.arange(len(left)), left, right

        def room(k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The next form's symbol at a place, the symbols left in it, and whether the place is its near end."""
            parent = self.parents[k][at]
            first, end = self.firsts[k][parent], self.firsts[k][parent + 1]
            return (parent, end - at, at == first) if step > 0 else (parent, at - first + 1, at == end - 1)

        for k in range(top):
            same = self.levels[k][u] == self.levels[k][v]
            stopped[k].append((rows[~same], u[~same], v[~same]))
            rows, u, v = rows[same], u[same], v[same]
            (up, left_u, near_u), (vp, left_v, near_v) = room(k, u), room(k, v)
            inside = ~(near_u & near_v)
            # within a block or pair: go to its end, which both places reach together unless the words differ there
            ahead = inside & (left_u != left_v)
            move = step * np.minimum(left_u, left_v)[ahead]
            stopped[k].append((rows[ahead], u[ahead] + move, v[ahead] + move))
            rows, u, v = rows[~ahead], (up + step * inside)[~ahead], (vp + step * inside)[~ahead]
        while len(rows):
            same = self.levels[top][u] == self.levels[top][v]
            stopped[top].append((rows[~same], u[~same], v[~same]))
            rows, u, v = rows[same], u[same] + step, v[same] + step
        for k in range(top, -1, -1):
            rows, u, v = (np.concatenate(parts) for parts in zip((rows, u, v), *stopped[k]))
            if k:
                firsts, side = self.firsts[k - 1], 0 if step > 0 else 1
                sizes = np.minimum(firsts[u + 1] - firsts[u], firsts[v + 1] - firsts[v]) if self.blocks[k - 1] else 1
                u, v = firsts[u + side] - side, firsts[v + side] - side
                move = step * sizes * (self.levels[k - 1][u] == self.levels[k - 1][v])
                u, v = u + move, v + move
        result[rows] = np.abs(u - left[rows])
        return result


def candidates(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all candidates in sequences of the given sizes, some million at a time."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // 2, 0)
    ends = np.cumsum(periods)
    sequence = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(sequence)) - np.repeat(ends - periods, periods) + 1
    places = (sizes[sequence] - 1) // period
    upto = np.cumsum(places)
    begin = 0
    while begin < len(period):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + CANDIDATES, side="right")))
        count = places[begin:end]
        q = np.repeat(period[begin:end], count)
        nth = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(starts[sequence[begin:end]], count) + nth * q, q
        begin = end


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in word sequences that follow each other: rows of sequence, start, length, period, in this order.

    A run has at least twelve words and two periods, cannot be extended, and has the smallest period that fits.
    """
    starts = np.cumsum(sizes + 1) - sizes
    padded = np.empty(len(words) + len(sizes) + 1, np.int32)
    borders = np.append(starts - 1, len(padded) - 1)
    padded[borders] = -1 - np.arange(len(borders))
    padded[np.delete(np.arange(len(padded)), borders)] = words
    grammar = Grammar(padded)
    found = [np.empty((0, 3), np.int64)]
    for place, q in candidates(starts, sizes):
        hit = padded[place] == padded[place + q]
        place, q = place[hit], q[hit]
        # a run has more than one pair of words that agree, and one of them is next to the candidate
        hit = (padded[place + 1] == padded[place + q + 1]) | (padded[place - 1] == padded[place + q - 1])
        place, q = place[hit], q[hit]
        ahead, behind = grammar.agree(place, place + q, 1), grammar.agree(place - 1, place + q - 1, -1)
        length = behind + ahead + q
        whole = length >= np.maximum(LEAST_WORDS, 2 * q)
        found.append(np.unique(np.column_stack([place - behind, length, q])[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)  # by start, length and period
    smallest = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]
    start, length, q = runs[smallest].T
    sequence = np.searchsorted(starts, start, side="right") - 1
    order = np.lexsort([q, start])
    return np.column_stack([sequence, start - starts[sequence], length, q])[order]


def texts_to_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, which ASCII white space separates, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    ends = np.cumsum(sizes)
    return words.filter(real).dictionary_encode(), (before[ends] - before[ends - sizes]).astype(np.int64)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of each text: ``doc_id, n_words, runs, collapsed``.

    ``runs`` has start (a word number from 0), length and period, by start and then period. ``collapsed`` is
    the text with its words joined by one space, each run cut down to its first period. A null text has no
    words. Rows that repeat are judged each, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, sizes = texts_to_words(batch.column(1))
            runs = find_runs(words.indices.to_numpy(), sizes)
            ends = np.cumsum(sizes)
            start = runs[:, 1] + (ends - sizes)[runs[:, 0]]
            change = np.bincount(start + runs[:, 3], minlength=len(words) + 1) - np.bincount(start + runs[:, 2], minlength=len(words) + 1)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))]
            text = words.filter(pa.array(keep)).dictionary_decode() if len(words) else pa.array([], pa.string())
            upto = np.concatenate(([0], np.cumsum(np.bincount(runs[:, 0], minlength=len(sizes)))))
            structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(upto.astype(np.int32), structs),
                 pc.binary_join(pa.ListArray.from_arrays(kept.astype(np.int32), text), " ")],
                ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")
