"""Size-checked handling of small, model-sized DataFrames.

Fitted state (dictionaries, cut points, seed models, settings grids) is small by construction, but
"small" is checked at run time rather than assumed: a side is broadcast or brought to the driver only
after counting at most ``max_rows + 1`` of its rows. Beyond the bound the caller falls back to a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_COLLECT_ROWS = 100_000
LOCAL_ROWS = 10_000


class TooLargeError(ValueError):
    """Raised when a table that must be model-sized exceeds its row bound."""


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows (counts no more than max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint df when its row count is within max_rows, else leave it to a shuffle join.

    A table of at most ``LOCAL_ROWS`` rows is fetched once and broadcast from those rows, so the size
    check and the join share one computation of it (fitted models, seeds and label lists are this
    size). A larger table is counted up to the bound, then broadcast or left to a shuffle join.
    """
    rows = df.limit(LOCAL_ROWS + 1).collect()
    if len(rows) <= LOCAL_ROWS:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return F.broadcast(df) if is_small(df, max_rows) else df


def collect_small(df: DataFrame, max_rows: int = DEFAULT_COLLECT_ROWS, what: str = "table") -> list:
    """Collect a model-sized table to the driver, refusing if it has more than max_rows rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"{what} has more than {max_rows} rows; it is not model-sized")
    return rows
