"""Readable text renderings of click records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, utc_date


def timestamp_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS.f`` in UTC; ``f`` is the milliseconds without
    trailing zeros and at least one digit (``.0``, ``.5``, ``.25``, ``.123``).

    Built from epoch arithmetic, so the text is UTC whatever the session
    time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    ms_total = epoch_ms(col)
    of_day = F.pmod(ms_total, F.lit(86_400_000))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat(
        two(F.floor(of_day / 3_600_000)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(60_000)) / 1000)),
    )
    ms = F.lpad(F.pmod(ms_total, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(ms, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(utc_date(col).cast("string"), F.lit(" "), clock, F.lit("."), frac)


def click_line(user: Column | str, url: Column | str, ts: Column | str) -> Column:
    """``Event{user='U', url='L', timestamp=T}``; nulls print as ``null``."""
    u = F.col(user) if isinstance(user, str) else user
    l = F.col(url) if isinstance(url, str) else url
    return F.concat(
        F.lit("Event{user='"),
        F.coalesce(u, F.lit("null")),
        F.lit("', url='"),
        F.coalesce(l, F.lit("null")),
        F.lit("', timestamp="),
        timestamp_text(ts),
        F.lit("}"),
    )
