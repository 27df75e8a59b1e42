"""Column expressions over arrays that several text operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` makes of an array of numbers up to each of its places, starting from 0.

    ``step`` is to be associative, with 0 as neutral value, such as a sum, or a maximum of positive numbers. A
    fold copies its result at each place, so about sqrt(n) blocks are folded apart and then put together: n
    values take time in the order of n sqrt(n), which is seconds for a million.
    """
    def fold(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))

    def by_blocks(items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size), lambda k: fold(F.slice(items, k, size)))
        return bound(blocks, lambda b: F.flatten(F.zip_with(
            b, F.slice(fold(F.transform(b, lambda block: F.element_at(block, -1))), F.lit(1), F.size(b)),
            lambda block, before: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda x: step(before, x)))))

    return bound(values, by_blocks)
