"""Ordered sequences: n-grams, positions, sliding states and transition models.

A sequence is the rows of one key (a host, a connection, or the whole table when no key is given)
in a total order. A plain ``Window.partitionBy(key)`` puts every row of a key into one task, which
fails when one key (a proxy, the global sequence) holds a large share of all rows. Instead the order
axis is cut into fixed-width blocks and windows run per ``(key, block)``:

1. one shuffle by ``(key, block)``; within each block ``lead`` gives the next n-1 values;
2. the first n-1 rows of each block ("heads") form a small block table, ordered per key, from which
   each block learns the values that follow its end (``collect_list`` over the next n-1 blocks) and
   its starting offset (running sum of block sizes);
3. the block table is joined back on ``(key, block)``, the side already partitioned that way, so
   only the small table moves; rows near a block's end complete their windows from it.

No task ever holds more than one block of one key, whatever the skew.

Where keys are known to be short, such as the hours of one sensor, ``block_size=None`` makes each key a single
block. Then there is no block table to join, and later steps on the same keys need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20
START = "START"
END = "END"


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def sequence_windows(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int,
                     block_size: int | None = DEFAULT_BLOCK, min_len: int | None = None) -> DataFrame:
    """Every window of ``n`` consecutive values of each key's sequence (step 1, no padding).

    With ``min_len`` below n, windows near the end of a sequence are kept while they hold at least
    ``min_len`` values (their ``items`` are shorter, ``last_order`` is that of their last row), so
    one pass serves several window lengths.

    ``order`` must be numeric and unique within a key; ``value`` must not be null.
    Returns ``keys + [pos, first_order, last_order, items]``: ``pos`` is the 0-based position of the
    window's first row in its key's sequence, ``items`` the n values, ``first_order``/``last_order``
    the order values of the window's first and last rows. Sequences shorter than n give no rows.
    """
    keys = list(keys)
    if not block_size:
        w = _window(keys).orderBy("_ord")
        rows = df.select(*keys, F.col(order).alias("_ord"), F.col(value).alias("_val")).select(
            *keys, "_ord", (F.row_number().over(w) - 1).cast("long").alias("pos"),
            F.count(F.lit(1)).over(_window(keys)).alias("_cnt"),
            F.array(F.col("_val"), *[F.lead("_val", i).over(w) for i in range(1, n)]).alias("_vals"),
            F.array(F.col("_ord"), *[F.lead("_ord", i).over(w) for i in range(1, n)]).alias("_ords"))
        size = F.least(F.lit(n), F.col("_cnt") - F.col("pos")).cast("int")
        return rows.dropna(subset=[*keys, "_ord"]).filter(size >= (n if min_len is None else min_len)).select(
            *keys, "pos", F.col("_ord").alias("first_order"), F.element_at("_ords", size).alias("last_order"),
            F.slice("_vals", F.lit(1), size).alias("items"))
    part = keys + ["_blk"]
    base = df.select(*keys, F.col(order).alias("_ord"), F.col(value).alias("_val")).withColumn(
        "_blk", F.floor(F.col("_ord") / F.lit(block_size)).cast("long"))
    w = Window.partitionBy(*part).orderBy("_ord")
    whole = Window.partitionBy(*part)
    leads_v = [F.lead("_val", i).over(w) for i in range(1, n)]
    leads_o = [F.lead("_ord", i).over(w) for i in range(1, n)]
    win = base.select(
        *part, "_ord", "_val",
        (F.row_number().over(w) - 1).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_cnt"),
        F.array(F.col("_val"), *leads_v).alias("_vals"),
        F.array(F.col("_ord"), *leads_o).alias("_ords"),
    )
    head_len = max(n - 1, 1)
    heads = (win.filter(F.col("_rn") < head_len)
             .groupBy(*part)
             .agg(F.array_sort(F.collect_list(F.struct("_rn", "_val", "_ord"))).alias("_head"),
                  F.max("_cnt").alias("_cnt")))
    wk = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_blk")
    blocks = heads.select(
        *part,
        F.coalesce(F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.slice(F.flatten(F.collect_list("_head").over(wk.rowsBetween(1, head_len))), 1, n - 1).alias("_cont"),
    )
    joined = win.join(blocks, part, "inner")
    own = F.least(F.lit(n), F.col("_cnt") - F.col("_rn"))
    items = F.slice(F.concat(F.slice("_vals", F.lit(1), own),
                             F.transform("_cont", lambda s: s["_val"])), 1, n)
    ords = F.slice(F.concat(F.slice("_ords", F.lit(1), own),
                            F.transform("_cont", lambda s: s["_ord"])), 1, n)
    out = joined.select(
        *keys,
        (F.col("_off") + F.col("_rn")).cast("long").alias("pos"),
        items.alias("items"),
        ords.alias("_orders"),
    ).filter(F.size("items") >= (n if min_len is None else min_len))
    return out.select(*keys, "pos", F.col("_orders")[0].alias("first_order"),
                      F.element_at("_orders", -1).alias("last_order"), "items")


def sequence_positions(df: DataFrame, keys: Sequence[str], order: str, block_size: int | None = DEFAULT_BLOCK,
                       length: str | None = None) -> DataFrame:
    """Adds ``pos``, the 0-based position of each row in its key's sequence, without a per-key task.

    Offsets come from per-block counts (a small table) joined back on ``(key, block)``. With
    ``length``, also adds that column holding the number of rows of the key.
    """
    keys = list(keys)
    if not block_size:
        ranked = df.withColumn("pos", (F.row_number().over(_window(keys).orderBy(order)) - 1).cast("long"))
        if length:
            ranked = ranked.withColumn(length, F.count(F.lit(1)).over(_window(keys)))
        return ranked.dropna(subset=[*keys, order])
    part = keys + ["_blk"]
    base = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    w = Window.partitionBy(*part).orderBy(order)
    ranked = base.withColumn("_rn", F.row_number().over(w) - 1)
    counts = base.groupBy(*part).agg(F.count(F.lit(1)).alias("_cnt"))
    wk = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_blk")
    extra = [F.sum("_cnt").over(Window.partitionBy(*keys) if keys else Window.partitionBy()).cast("long").alias(
        length)] if length else []
    offsets = counts.select(*part, F.coalesce(
        F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"), *extra)
    return (ranked.join(offsets, part, "inner")
            .withColumn("pos", (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_blk", "_rn", "_off"))


def join_items(items: Column | str, sep: str = ",") -> Column:
    """Writes an array of values as text joined by ``sep``."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.transform(c, lambda x: x.cast("string")), sep)


def ngrams(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 3,
           block_size: int = DEFAULT_BLOCK, sep: str = ",") -> DataFrame:
    """Overlapping n-grams of each key's sequence, as text: ``keys + [pos, gram, first_order, last_order]``."""
    w = sequence_windows(df, keys, order, value, n, block_size)
    return w.select(*keys, "pos", join_items("items", sep).alias("gram"), "first_order", "last_order")


def ngram_counts(grams: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact frequency of each gram per key (partial aggregation, so hot grams stay cheap)."""
    return grams.groupBy(*keys, "gram").agg(F.count(F.lit(1)).alias("n"))


def transition_counts(df: DataFrame, keys: Sequence[str], order: str, value: str, state_len: int,
                      block_size: int = DEFAULT_BLOCK, sep: str = ",") -> DataFrame:
    """Transition counts between consecutive states, with START and END, per key.

    States are windows of ``state_len`` consecutive values (``state_len`` = 1 uses the values
    themselves). The transitions are START -> first state, each state -> the next, last state -> END;
    a key with rows but no complete state has START -> END. Returns ``keys + [from_state, to_state, n]``.

    All of them come from one pass over the windows: a full window holds a state and the next one, a
    window one value shorter is the last state, and a sequence's first window tells how it starts.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("transition models need at least one key column")
    windows = sequence_windows(df, keys, order, value, state_len + 1, block_size, min_len=1)
    size = F.size("items")
    state = F.when(size >= state_len, join_items(F.slice("items", 1, state_len), sep)).otherwise(F.lit(END))
    following = F.when(size > state_len, join_items(F.slice("items", 2, state_len), sep)).otherwise(F.lit(END))

    def step(applies: Column, source: Column, target: Column) -> Column:
        return F.when(applies, F.struct(source.alias("from_state"), target.alias("to_state")))

    steps = F.array_compact(F.array(step(F.col("pos") == 0, F.lit(START), state), step(size >= state_len, state, following)))
    return (windows.select(*keys, F.explode(steps).alias("_step")).select(*keys, "_step.*")
            .groupBy(*keys, "from_state", "to_state").agg(F.count(F.lit(1)).alias("n")))


def transition_model(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``p = n / (sum of n over the key's rows with the same from_state)``."""
    keys = list(keys)
    total = F.sum("n").over(Window.partitionBy(*keys, "from_state"))
    return counts.withColumn("p", F.col("n") / total)


def state_windows(df: DataFrame, keys: Sequence[str], order: str, value: str, size: int, trim: bool = False,
                  sep: str = "", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Concatenated sliding windows of ``size`` values used as Markov states: ``keys + [pos, state]``.

    With ``trim`` the first ``size`` start positions and the last window are left out, the literal form
    of an older windowing; by default every window is kept.
    """
    keys = list(keys)
    wins = sequence_windows(df, keys, order, value, size, block_size)
    states = wins.select(*keys, "pos", join_items("items", sep).alias("state"))
    if not trim:
        return states
    last = states.groupBy(*keys).agg(F.max("pos").alias("_last"))
    return (states.join(last, keys).filter((F.col("pos") >= size) & (F.col("pos") < F.col("_last")))
            .drop("_last"))
