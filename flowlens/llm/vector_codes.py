"""Product quantisation of vectors in whole numbers, with nearest entries found by GNAT trees.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its position. Codebooks start from the vectors with the smallest ids and are refined by
averaging, so a result depends on the vectors alone, not on seeds, partitions or the order of rows.

The entries of a codebook lie in a geometric near-neighbour access tree (GNAT): each node has some split
points, every other entry belongs to the nearest of them, and the node keeps the range of distances from
each split point to each child's entries. A part whose distance to a split point is farther outside such
a range than the best entry found so far cannot have its nearest entry in that child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module

ship_module(__name__)

SCALE = 256
DEGREE = 8
LEAF = 6
ROUNDING = 1e-12  # relative error allowed for in distances taken from squared ones


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, in exact 64-bit integers."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for place in range(points.shape[1]):
        apart = points[:, place, None] - entries[None, :, place]
        total += apart * apart
    return total


class Tree:
    """A GNAT node over the entries in ``members``, which are sorted numbers of rows of ``entries``."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.splits, self.children = members, []
        if len(members) > LEAF:
            self.branch(entries, members)
        self.points = entries[self.splits]

    def branch(self, entries: np.ndarray, members: np.ndarray) -> None:
        """Take the entries farthest from each other as split points and give the others to the nearest."""
        chosen, apart = [0], squared(entries[members], entries[members[:1]])
        while len(chosen) < DEGREE and apart.min(axis=1).max() > 0:
            chosen.append(int(apart.min(axis=1).argmax()))
            apart = np.hstack([apart, squared(entries[members], entries[members[chosen[-1:]]])])
        if len(chosen) == 1:
            return
        order = np.argsort(chosen)
        chosen, apart = np.array(chosen)[order], apart[:, order]
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        nearest = apart[rest].argmin(axis=1)
        self.splits = members[chosen]
        for k in np.unique(nearest):
            group = rest[nearest == k]
            away = np.sqrt(apart[group].astype(float))
            self.children.append((Tree(entries, members[group]), away.min(axis=0) * (1 - ROUNDING), away.max(axis=0) * (1 + ROUNDING)))

    def search(self, points: np.ndarray, best: np.ndarray, found: np.ndarray, rows: np.ndarray) -> None:
        """Improve ``found``, the nearest entry of each point in ``rows``, and ``best``, its squared distance.

        Of entries at the same distance the lowest counts. A child is left out only for points that are
        strictly farther from all its entries than from the best one, so none that ties is missed.
        """
        apart = squared(points[rows], self.points)
        column = apart.argmin(axis=1)
        least, entry = apart[np.arange(len(rows)), column], self.splits[column]
        better = (least < best[rows]) | ((least == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], entry[better]
        away = np.sqrt(apart.astype(float)) if self.children else None
        for child, low, high in self.children:
            gap = np.maximum(away * (1 - ROUNDING) - high, low - away * (1 + ROUNDING)).max(axis=1)
            near = rows[gap <= np.sqrt(best[rows].astype(float)) * (1 + ROUNDING)]
            if len(near):
                child.search(points, best, found, near)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest-numbered nearest entry of each point, and its squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        found = np.full(len(points), np.iinfo(np.int64).max)
        self.search(points, best, found, np.arange(len(points)))
        return found, best


def whole_vectors(vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Usable vectors in whole numbers: ``vec_id, *keep, vector``, each component x as floor(256 x).

    Rows whose ``embedding`` is null, empty or holds a null, infinite or undefined component are dropped.
    Components are held within bounds at which no squared distance exceeds 64 bits, about half a million
    for vectors of 64 components.
    """
    most = F.floor(F.sqrt(F.lit(2.0 ** 60) / F.greatest(F.size("embedding"), F.lit(1)))).cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, most), -most)))
    return vectors.where((F.size("embedding") > 0) & usable).select("vec_id", *keep, scaled.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """An array of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> list[np.ndarray]:
    """One codebook per part, from the vectors with the smallest ids; none if there is no vector.

    All vectors are to be as long as the first, in a length that the parts divide.
    """
    ordered = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector")
    first = ordered.limit(entries).collect()
    if not first or len(first[0].vector) % parts:
        return []
    size = len(first[0].vector)
    if any(len(r.vector) != size for r in first):
        first = ordered.where(F.size("vector") == size).limit(entries).collect()
    return np.split(np.array([r.vector for r in first], np.int64), parts, axis=1)


def refined(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them.

    Each task adds up its parts per entry; what reaches the driver is as large as the codebooks.
    """
    width = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book) for book in codebooks]
        sums = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
        for rows in (matrix(batch.column(0)) for batch in batches if len(batch)):
            for part, tree in enumerate(trees):
                points = rows[:, part * width:(part + 1) * width]
                np.add.at(sums[part], tree.nearest(points)[0], np.hstack([points, np.ones((len(points), 1), np.int64)]))
        at = np.nonzero(np.broadcast_to(sums[:, :, -1:] > 0, sums.shape))
        yield pa.RecordBatch.from_arrays([*(pa.array(k.astype(np.int32)) for k in at), pa.array(sums[at])],
                                         ["part", "entry", "place", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "part int, entry int, place int, total long")
    totals = {(r.part, r.entry, r.place): r.total
              for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()}
    books = [book.copy() for book in codebooks]
    for (part, entry, place), total in totals.items():
        if place < width:
            books[part][entry, place] = total // totals[part, entry, width]
    return books


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[np.ndarray]:
    """Codebooks for the vectors of ``whole_vectors``, one matrix of entries for each part."""
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks else 0):
        codebooks = refined(of_length(vectors, codebooks), codebooks)
    return codebooks


def of_length(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The vectors that the codebooks fit; those of another length are dropped."""
    return vectors.where(F.size("vector") == sum(book.shape[1] for book in codebooks))


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Replace ``vector`` by ``codes``, the nearest entry of each part, and ``error``, the squared distances summed.

    Other columns stay. Rows that repeat an id are encoded each. Without codebooks there are no rows.
    """
    others = [c for c in vectors.columns if c not in ("vector", "codes", "error")]
    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others), "codes array<int>", "error long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book) for book in codebooks]
        for batch in (b for b in batches if len(b)):
            rows = matrix(batch.column(len(others)))
            found = [tree.nearest(points) for tree, points in zip(trees, np.split(rows, len(trees), axis=1))]
            codes = np.column_stack([code for code, _ in found]).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(trees), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], lists, pa.array(sum(best for _, best in found))],
                                             [*others, "codes", "error"])

    return of_length(vectors, codebooks).select(*others, "vector").mapInArrow(run, schema)


def decode(codes: Sequence[int], codebooks: list[np.ndarray]) -> list[float]:
    """The vector that a code stands for: the middle of the cell of each component."""
    return [(x + 0.5) / SCALE for book, code in zip(codebooks, codes) for x in book[code].tolist()]


def codebook_text(codebooks: list[np.ndarray]) -> str:
    """All components of the codebooks by part, entry and place, as decimal numbers joined by commas."""
    return ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
