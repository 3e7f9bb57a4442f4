"""Time columns: epoch milliseconds, aligned buckets and deadlines.

All buckets are aligned to the Unix epoch in UTC and use floor division, so
times before 1970 fall in the bucket below them rather than rounding toward
zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Duration = int | dt.timedelta


def to_ms(d: Duration) -> int:
    """A duration as integer milliseconds (ints are taken as milliseconds)."""
    if isinstance(d, dt.timedelta):
        return int(d / dt.timedelta(milliseconds=1))
    return int(d)


SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def floor_to(ms: Column, size: Duration) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``ms``."""
    s = to_ms(size)
    return ms - F.pmod(ms, F.lit(s).cast("long"))


def bucket_start(ts: Column | str, size: Duration) -> Column:
    return ms_to_ts(floor_to(epoch_ms(ts), size))


def plus(ts: Column | str, d: Duration) -> Column:
    """``ts`` shifted by ``d`` (negative allowed), exact to the microsecond."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(col) + F.lit(to_ms(d) * 1000).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def add_time_bucket_columns(df, ts: str, size: Duration, delay: Duration):
    """Add ``ts_ms``, ``bucket_start``, ``bucket_end`` and ``deadline``."""
    ms = epoch_ms(ts)
    start = floor_to(ms, size)
    return df.select(
        "*",
        ms.alias("ts_ms"),
        ms_to_ts(start).alias("bucket_start"),
        ms_to_ts(start + F.lit(to_ms(size))).alias("bucket_end"),
        plus(ts, delay).alias("deadline"),
    )
