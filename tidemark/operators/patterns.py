"""Sequence detection per key: runs of failures, repeated steps, follow-ups.

Patterns are found without buffering a key's rows in one place:

- A run of consecutive matching rows ending at a row has length
  ``position - position of the last non-matching row``; both positions are
  running aggregates, so a match of ``n`` steps is any row whose run length
  is at least ``n``. Overlapping matches fall out naturally (four failures
  give two matches of three).
- The rows of a match are fetched back by joining on ``(key, position)``,
  which spreads even a very busy key evenly over the cluster.
- "The next B after each A" is a running minimum over the rows after it,
  taken in descending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import Duration, plus
from tidemark.operators.ordered import running
from tidemark.session import checkpoint

POS = "_pos"
RUN = "run_length"


def failure_runs(df: DataFrame, key: str, order: list[str], matches: Column) -> DataFrame:
    """Add ``_pos`` (1-based position in the key) and ``run_length``.

    ``run_length`` is the number of consecutive rows ending at this one for
    which ``matches`` holds (0 where it does not; null counts as not).
    """
    hit = F.coalesce(matches, F.lit(False))
    one = F.lit(1).cast("long")
    # The second pass reads this twice (window and carry), so cut the lineage.
    positioned = checkpoint(running(df, [key], order, {POS: ("sum", one)}, keep_keys=True))
    last_break = F.when(hit, F.lit(0).cast("long")).otherwise(F.col(POS))
    broken = running(positioned, [key], order, {"_lb": ("max", last_break)}, bucketed=True)
    return broken.withColumn(RUN, F.when(hit, F.col(POS) - F.col("_lb")).otherwise(F.lit(0).cast("long"))).drop("_lb")


def repeated_matches(
    df: DataFrame, key: str, order: list[str], matches: Column, n: int, carry: list[str]
) -> DataFrame:
    """Every ``n`` adjacent rows of a key that all match, overlaps included.

    Returns one row per match: ``key``, ``_last_pos`` and ``steps``, an array
    of ``n`` structs (``_pos`` and the ``carry`` columns) in order.
    """
    # Both the match ends and the rows they fetch come from here.
    runs = checkpoint(failure_runs(df, key, order, matches).select(key, POS, RUN, *carry))
    ends = runs.where(F.col(RUN) >= n).select(key, F.col(POS).alias("_last_pos"))
    wanted = ends.select(key, "_last_pos", F.explode(F.sequence(F.col("_last_pos") - (n - 1), F.col("_last_pos"))).alias(POS))
    rows = runs.select(key, POS, *carry)
    joined = wanted.join(rows, [key, POS])
    steps = F.sort_array(F.collect_list(F.struct(POS, *carry)))
    return joined.groupBy(key, "_last_pos").agg(steps.alias("steps"))


def next_match_within(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    is_start: Column,
    is_end: Column,
    within: Duration,
) -> DataFrame:
    """Pair each start row with the key's first end row after it in ``(ts, tie)``.

    Adds ``_next`` (struct of the end row's ``ts`` and ``tie``, or null) and
    ``status``: ``paid`` when that end comes less than ``within`` after the
    start, else ``timeout``; other rows are dropped. One end may complete
    several starts; ends before any start produce nothing.
    """
    later_end = F.when(F.coalesce(is_end, F.lit(False)), F.struct(F.col(ts).alias("ts"), F.col(tie).alias("id")))
    nxt = running(df, [key], [ts, tie], {"_next": ("min", later_end)}, exclusive=True, descending=True)
    starts = nxt.where(F.coalesce(is_start, F.lit(False)))
    paid = F.col("_next").isNotNull() & (F.col("_next.ts") < plus(ts, within))
    return starts.withColumn("status", F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")))
