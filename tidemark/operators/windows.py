"""Event-time windows over tables: tumbling, sliding, cumulating, early firing.

Windows are half-open ``[start, end)``, aligned to the epoch in UTC; empty
windows produce no row. Every operator counts in two steps: first per pane
(the greatest common step of the window shape), which shrinks the data with a
map-side partial aggregate, then the small pane table is fanned out to the
windows that contain each pane. A row therefore never gets copied once per
window, and a key that is hot inside one window is still pre-aggregated on
every executor before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import Duration, epoch_ms, floor_to, ms_to_ts, to_ms
from tidemark.operators.batches import whole_groups

# Length of a block of time, in windows.
BLOCK_WINDOWS = 360


def _lit_ms(v: int) -> Column:
    return F.lit(v).cast("long")


def with_window(df: DataFrame, time_col: str, size: Duration) -> DataFrame:
    """Add the tumbling ``window_start``/``window_end`` of ``time_col``."""
    s = to_ms(size)
    start = floor_to(epoch_ms(time_col), s)
    return df.withColumn("window_start", ms_to_ts(start)).withColumn("window_end", ms_to_ts(start + _lit_ms(s)))


def tumbling_agg(df: DataFrame, time_col: str, size: Duration, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window: ``keys, window_start, window_end, aggs``."""
    s = to_ms(size)
    start_ms = floor_to(epoch_ms(time_col), s)
    out = df.groupBy(*keys, start_ms.alias("_ws")).agg(*aggs)
    return out.select(
        *keys,
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + _lit_ms(s)).alias("window_end"),
        *[c for c in out.columns if c not in keys and c != "_ws"],
    )


def _pane_windows(pane_ms: Column, size: int, slide: int) -> Column:
    """Starts of all sliding windows (multiples of ``slide``) holding the pane; none in the gap that a slide above the size leaves."""
    first = floor_to(pane_ms - _lit_ms(size), slide) + _lit_ms(slide)
    last = floor_to(pane_ms, slide)
    return F.when(first <= last, F.sequence(first, last, _lit_ms(slide)))


def sliding_counts(
    df: DataFrame, time_col: str, size: Duration, slide: Duration, keys: list[str], count_col: str | None = None
) -> DataFrame:
    """Rows (or non-null ``count_col``) per key and sliding window.

    Returns ``keys, window_start, window_end, cnt``. Counts are summed per
    pane of width gcd(size, slide) first, then each pane is credited to the
    size/slide windows that contain it.
    """
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    pane = math.gcd(size_ms, slide_ms)
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    panes = df.groupBy(*keys, floor_to(epoch_ms(time_col), pane).alias("_p")).agg(counted.alias("_c"))
    fanned = panes.select(*keys, "_c", F.explode(_pane_windows(F.col("_p"), size_ms, slide_ms)).alias("_ws"))
    out = fanned.groupBy(*keys, "_ws").agg(F.sum("_c").alias("cnt"))
    return out.select(
        *keys,
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + _lit_ms(size_ms)).alias("window_end"),
        "cnt",
    )


def sliding_views_per_visitor(df: DataFrame, time_col: str, user_col: str, size: Duration, slide: Duration) -> DataFrame:
    """Views, distinct visitors and views per visitor in sliding windows.

    Views are counted per pane and visitor. A visitor counts in a window at
    the last of their panes inside it, so no task holds a visitor once per
    window. Finding the next pane works on blocks of time: each block also
    sees the first panes of the following one, and no visitor's whole history
    meets in one task.
    """
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    pane, block = math.gcd(size_ms, slide_ms), BLOCK_WINDOWS * size_ms
    p = floor_to(epoch_ms(time_col), pane).alias("_p")
    per_user = df.groupBy(p, F.col(user_col).alias("_u")).agg(F.count(F.lit(1)).alias("_c"))
    own, seen_by = floor_to(F.col("_p"), block), floor_to(F.col("_p") - _lit_ms(size_ms), block)
    blocks = per_user.select("*", F.explode(F.array_distinct(F.array(own, seen_by))).alias("_b"))
    following = F.lead("_p").over(Window.partitionBy("_u", "_b").orderBy("_p"))
    panes = blocks.withColumn("_next", following).where(F.col("_b") == own)
    fanned = panes.select("_c", "_next", F.explode(_pane_windows(F.col("_p"), size_ms, slide_ms)).alias("_ws"))
    last = F.col("_next").isNull() | (F.col("_next") >= F.col("_ws") + _lit_ms(size_ms))
    out = fanned.groupBy("_ws").agg(F.sum("_c").alias("pv"), F.count_if(last).alias("uv"))
    return out.select(
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + _lit_ms(size_ms)).alias("window_end"),
        F.col("pv").cast("long").alias("pv"),
        F.col("uv").cast("long").alias("uv"),
        (F.col("pv") / F.col("uv")).cast("double").alias("ratio"),
    )


def cumulate_counts(
    df: DataFrame, time_col: str, step: Duration, size: Duration, keys: list[str], count_col: str | None = None
) -> DataFrame:
    """Cumulating windows: from each cycle start to every ``step`` up to ``size``.

    Returns ``keys, window_start, window_end, cnt`` with one row per key and
    window ``[cycle_start, end)`` that holds at least one row of the key.
    ``size`` must be a multiple of ``step``.
    """
    step_ms, size_ms = to_ms(step), to_ms(size)
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    ms = epoch_ms(time_col)
    panes = df.groupBy(*keys, floor_to(ms, step_ms).alias("_p")).agg(counted.alias("_c"))
    cycle = floor_to(F.col("_p"), size_ms)
    fanned = panes.select(
        *keys,
        "_c",
        cycle.alias("_cs"),
        F.explode(F.sequence(F.col("_p") + _lit_ms(step_ms), cycle + _lit_ms(size_ms), _lit_ms(step_ms))).alias("_we"),
    )
    out = fanned.groupBy(*keys, "_cs", "_we").agg(F.sum("_c").alias("cnt"))
    return out.select(
        *keys,
        ms_to_ts(F.col("_cs")).alias("window_start"),
        ms_to_ts(F.col("_we")).alias("window_end"),
        F.col("cnt").cast("long").alias("cnt"),
    )


def early_firing_counts(df: DataFrame, time_col: str, size: Duration, tick: Duration, keys: list[str]) -> DataFrame:
    """Per key and tumbling window, the count of rows before each tick.

    Ticks are ``window_start + tick, + 2 tick, ... window_end``; a tick is
    reported once its count is above zero. Returns
    ``keys, window_start, window_end, tick, cnt``.
    """
    size_ms, tick_ms = to_ms(size), to_ms(tick)
    if size_ms % tick_ms:
        raise ValueError("size must be a multiple of tick")
    n_ticks = size_ms // tick_ms
    ms = epoch_ms(time_col)
    per_tick = df.groupBy(*keys, floor_to(ms, size_ms).alias("_ws"), floor_to(ms, tick_ms).alias("_tp")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    first_tick = (F.col("_tp") - F.col("_ws")) / F.lit(tick_ms) + F.lit(1)
    fanned = per_tick.select(
        *keys, "_ws", "_c", F.explode(F.sequence(first_tick.cast("long"), F.lit(n_ticks).cast("long"))).alias("_k")
    )
    out = fanned.groupBy(*keys, "_ws", "_k").agg(F.sum("_c").alias("cnt"))
    return out.select(
        *keys,
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + _lit_ms(size_ms)).alias("window_end"),
        ms_to_ts(F.col("_ws") + F.col("_k") * F.lit(tick_ms)).alias("tick"),
        F.col("cnt").cast("long").alias("cnt"),
    )


def top_n(
    df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order``, numbered 1..n.

    ``row_number() <= n`` is planned as a window group limit, which trims
    each partition to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def window_aggregate(df: DataFrame, keys: list[str], time_col: str, size: Duration, aggs: list[Column]) -> DataFrame:
    """Incremental user logic per key and tumbling window: any aggregate columns.

    Aggregates combine map-side before the shuffle, so memory per window is
    the aggregate's, not the window's rows.
    """
    return tumbling_agg(df, time_col, size, keys, aggs)


def window_apply(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: Duration,
    fn,
    schema,
) -> DataFrame:
    """User logic over all rows of each key and tumbling window.

    ``fn(pdf)`` receives whole windows (all rows of each key and window it
    contains, usually many windows at once) as a pandas DataFrame with
    ``window_start`` and ``window_end`` columns (the bounds), and returns a
    pandas DataFrame matching ``schema``; group by the keys and bounds inside
    it. A window's rows are bounded by the window length, not by the key's
    history, so a busy key never piles up in one call.
    """
    windowed = with_window(df, time_col, size)
    return whole_groups(windowed, [*keys, "window_start"], [time_col], fn, schema)
