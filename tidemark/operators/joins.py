"""Joins of two event streams: by window, by time interval, cogroup, as-of rule.

Every join carries a time component next to the key, so a key that is hot
overall (one very active user) is spread across many join partitions
instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import Duration, epoch_ms, floor_to, ms_to_ts, plus, to_ms

BROADCAST_ROW_LIMIT = 1_000_000


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size: Duration) -> DataFrame:
    """Inner join of rows with equal ``key`` whose times fall in the same tumbling window.

    Both sides must name their time columns differently. Adds ``window_start``.
    """
    s = to_ms(size)
    lw = left.withColumn("_ws", floor_to(epoch_ms(left_ts), s))
    rw = right.withColumn("_ws", floor_to(epoch_ms(right_ts), s))
    joined = lw.join(rw, [key, "_ws"])
    return joined.withColumn("window_start", ms_to_ts(F.col("_ws"))).drop("_ws")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower: Duration,
    upper: Duration,
    bucket: Duration | None = None,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    The right side is cut into time buckets (by default as wide as the
    interval) and each left row is copied to the few buckets its interval
    touches, so the join is an equi-join on ``(key, bucket)`` plus a range
    check. Each pair is found in exactly one bucket.
    """
    lo, hi = to_ms(lower), to_ms(upper)
    if hi < lo:
        raise ValueError("upper must not be below lower")
    width = to_ms(bucket) if bucket is not None else max(hi - lo, 1000)
    r = right.withColumn("_b", floor_to(epoch_ms(right_ts), width))
    lms = epoch_ms(left_ts)
    first = floor_to(lms + F.lit(lo), width)
    last = floor_to(lms + F.lit(hi), width)
    lx = left.withColumn("_b", F.explode(F.sequence(first, last, F.lit(width).cast("long"))))
    cond = (F.col(right_ts) >= plus(F.col(left_ts), lo)) & (F.col(right_ts) <= plus(F.col(left_ts), hi))
    return lx.join(r, [key, "_b"]).where(cond).drop("_b")


def window_cogroup(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size: Duration, left_name: str, right_name: str
) -> DataFrame:
    """Per key and tumbling window, both sides' sorted time lists (either may be empty)."""
    s = to_ms(size)
    tagged = left.select(key, F.col(left_ts).alias("_t"), F.lit(0).alias("_side")).unionByName(
        right.select(key, F.col(right_ts).alias("_t"), F.lit(1).alias("_side"))
    )
    tagged = tagged.withColumn("_ws", floor_to(epoch_ms("_t"), s))
    out = tagged.groupBy(key, "_ws").agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_t")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_t")))).alias(right_name),
    )
    return out.select(
        key,
        ms_to_ts(F.col("_ws")).alias("window_start"),
        ms_to_ts(F.col("_ws") + F.lit(s)).alias("window_end"),
        left_name,
        right_name,
    )


def versioned(rules: DataFrame, valid_from: str) -> DataFrame:
    """Add ``_valid_to``: the next version's ``valid_from`` (null for the last).

    Rule tables hold a handful of versions; their size is checked before
    they are broadcast by :func:`as_of_rule_join`.
    """
    nxt = F.lead(valid_from).over(Window.orderBy(valid_from))
    return rules.withColumn("_valid_to", nxt)


def as_of_rule_join(
    events: DataFrame,
    rules: DataFrame,
    ts: str,
    valid_from: str,
    on: list[tuple[Column, str]],
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each event to the rule version active at its time, if it matches.

    The active version at ``t`` has the greatest ``valid_from <= t``. The
    join also requires ``event_expr == rule_col`` for each pair in ``on``.
    The rule table is broadcast only when it has at most ``broadcast_limit``
    rows; a larger table is joined by shuffle on the equality columns.
    """
    spans = versioned(rules, valid_from)
    n_rules = spans.count()
    side = F.broadcast(spans) if n_rules <= broadcast_limit else spans
    cond = (F.col(ts) >= F.col(valid_from)) & (F.col("_valid_to").isNull() | (F.col(ts) < F.col("_valid_to")))
    for expr, rule_col in on:
        cond = cond & (expr == F.col(rule_col))
    return events.join(side, cond).drop("_valid_to")
