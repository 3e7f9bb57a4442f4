"""Watermark audits over a delivery log.

Given rows in arrival order, these show the watermark each row met when it
arrived and whether a window operator would have dropped it. The watermark
after a row is a running maximum over all rows so far in arrival order,
computed slice by slice (see :mod:`tidemark.operators.ordered`), so the
whole log is never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import Duration, epoch_ms, floor_to, ms_to_ts, plus, to_ms
from tidemark.operators.ordered import running


def bounded_watermarks(df: DataFrame, order: list[str], ts: str, delay: Duration) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` for a bounded-disorder watermark.

    The watermark after a row is the largest ``ts`` so far minus ``delay``
    minus 1 ms; ``wm_before`` is the one left by the previous row (null for
    the first row).
    """
    seen = running(df, [], order, {"_max_before": ("max", F.col(ts))}, exclusive=True)
    lag_ms = to_ms(delay) + 1
    return seen.select(
        "*",
        plus(F.col("_max_before"), -lag_ms).alias("wm_before"),
        plus(F.greatest(F.col("_max_before"), F.col(ts)), -lag_ms).alias("wm_after"),
    ).drop("_max_before")


def marker_watermarks(df: DataFrame, order: list[str], ts: str, is_marker: Column) -> DataFrame:
    """Add ``wm_before``: the largest marker ``ts`` before the row, minus 1 ms."""
    seen = running(
        df, [], order, {"_m": ("max", F.when(F.coalesce(is_marker, F.lit(False)), F.col(ts)))}, exclusive=True
    )
    return seen.withColumn("wm_before", plus(F.col("_m"), -1)).drop("_m")


def supplied_watermarks(df: DataFrame, order: list[str], watermark: str) -> DataFrame:
    """Add ``wm_before``: the largest non-null supplied watermark before the row."""
    seen = running(df, [], order, {"wm_before": ("max", F.col(watermark))}, exclusive=True)
    return seen


def late_flag(ts: str, wm: str = "wm_before") -> Column:
    """A row is behind the watermark when it is not after it."""
    return F.coalesce(F.col(ts) <= F.col(wm), F.lit(False))


def window_late_flag(window_start_ms: Column, size: Duration, wm: str = "wm_before") -> Column:
    """A row is late when the watermark reached its window's end minus 1 ms."""
    close = ms_to_ts(window_start_ms + F.lit(to_ms(size) - 1))
    return F.coalesce(F.col(wm) >= close, F.lit(False))


def first_reaching(thresholds: DataFrame, values: DataFrame, threshold: str, value: str, out: str) -> DataFrame:
    """For each threshold, the least value at or above it (null if none).

    For a non-decreasing watermark this is the first watermark that reached
    the threshold. Thresholds and values are merged in descending order and
    a running minimum of the values is read at each threshold; ties put
    values first, so a value equal to a threshold reaches it. Thresholds
    should be distinct.
    """
    merged = thresholds.select(F.col(threshold).alias("_x"), F.lit(0).alias("_kind")).unionByName(
        values.select(F.col(value).alias("_x"), F.lit(1).alias("_kind"))
    )
    seen = running(
        merged, [], ["_x", "_kind"], {out: ("min", F.when(F.col("_kind") == 1, F.col("_x")))}, descending=True
    )
    return seen.where(F.col("_kind") == 0).select(F.col("_x").alias(threshold), out)


def window_counts_with_close(
    df: DataFrame, order: list[str], ts: str, key: str, size: Duration, delay: Duration
) -> DataFrame:
    """Per key and tumbling window: rows counted while the window was open,
    and the watermark that closed it.

    Rows are taken in ``order``; all rows move the watermark, rows whose
    window had already closed are not counted, and rows with a null key
    count for nobody. ``close_watermark`` is the first watermark at or past
    ``window_end - 1 ms``, or null when the input ends first.
    """
    s = to_ms(size)
    wm = bounded_watermarks(df, order, ts, delay)
    wm = wm.withColumn("_ws", floor_to(epoch_ms(ts), s))
    counted = wm.where(~window_late_flag(F.col("_ws"), s) & F.col(key).isNotNull())
    counts = counted.groupBy(key, "_ws").agg(F.count(F.lit(1)).alias("cnt"))
    ends = counts.select(ms_to_ts(F.col("_ws") + F.lit(s - 1)).alias("_close_at")).distinct()
    closes = first_reaching(ends, wm.select("wm_after").distinct(), "_close_at", "wm_after", "close_watermark")
    out = counts.withColumn("_close_at", ms_to_ts(F.col("_ws") + F.lit(s - 1))).join(closes, "_close_at", "left")
    return out.select(
        key,
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + F.lit(s)).alias("window_end"),
        "cnt",
        "close_watermark",
    )
