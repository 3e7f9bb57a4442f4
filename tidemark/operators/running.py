"""Running per-key aggregates over an arrival order, with a value per row.

All of these emit one row per input row (or per qualifying row), carrying
the aggregate of the key's rows so far. They are built on
:func:`tidemark.operators.ordered.running`, which splits every key across
order-range slices, so a key holding a large share of all rows is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import first_by, running
from tidemark.session import checkpoint


def _one() -> Column:
    return F.lit(1).cast("long")


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str = "cnt") -> DataFrame:
    """Number of the key's rows up to and including each row."""
    return running(df, keys, order, {name: ("sum", _one())})


def every_nth(df: DataFrame, keys: list[str], order: list[str], n: int, name: str = "n_views") -> DataFrame:
    """The rows whose 1-based position within their key is a multiple of ``n``."""
    counted = running_count(df, keys, order, name)
    return counted.where(F.col(name) % n == 0)


def average_every_nth(
    df: DataFrame, keys: list[str], order: list[str], value: Column, n: int
) -> DataFrame:
    """On every ``n``-th row of a key, the truncated mean of all its values so far.

    The sum is kept as ``decimal(38,0)`` so that it cannot overflow; the
    mean is truncated toward zero. Adds ``n_views`` and ``avg``.
    """
    out = running(
        df,
        keys,
        order,
        {"n_views": ("sum", _one()), "_sum": ("sum", value.cast("decimal(38,0)"))},
    )
    out = out.where(F.col("n_views") % n == 0)
    return out.withColumn("avg", F.expr("_sum div n_views").cast("long")).drop("_sum")


def running_min_with_first(
    df: DataFrame, keys: list[str], order: list[str], value: str, first_of: str
) -> DataFrame:
    """Running minimum of ``value`` (nulls skipped) and ``first_of`` of the key's first row."""
    out = running(
        df,
        keys,
        order,
        {"_min": ("min", F.col(value)), "_first": ("min", first_by(order, F.col(first_of)))},
    )
    return out.withColumn("_first", F.col("_first.v"))


def running_leader(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """After every row, the key with the most rows so far.

    A tie goes to the key that reached the count at the latest row. Every
    key's standing after row ``i`` is (count, row where it was reached), and
    the largest such pair is the largest (running count, position) over rows
    up to ``i``, so the leader is a global running maximum of that struct.
    Adds ``leader`` and ``leader_cnt``.
    """
    counted = checkpoint(running(df, [key], order, {"_cnt": ("sum", _one())}))
    led = running(counted, [], order, {"_lead": ("max", standing(key, order))}, bucketed=True)
    return with_leader(led).drop("_cnt")


def standing(key: str, order: list[str]) -> Column:
    """A row's standing for its key: the running count ``_cnt`` that it reached, where, and the key."""
    return F.struct(F.col("_cnt").alias("c"), *(F.col(o).alias(f"_o{i}") for i, o in enumerate(order)), F.col(key).alias("k"))


def with_leader(led: DataFrame) -> DataFrame:
    """Read ``leader`` and ``leader_cnt`` off the largest standing ``_lead``."""
    return led.select(*(c for c in led.columns if c != "_lead"), F.col("_lead.k").alias("leader"), F.col("_lead.c").alias("leader_cnt"))


def count_changelog(df: DataFrame, key: str, order: list[str], counted: Column) -> DataFrame:
    """Changelog of each group's running count of rows where ``counted`` holds.

    The group's first row emits ``+I`` with the count; a later row that
    raises the count emits ``-U`` with the old count and ``+U`` with the new
    one; other rows emit nothing. Null keys form one group. Adds ``op`` and
    ``cnt``, one output row per change.
    """
    out = running(
        df,
        [key],
        order,
        {"_rn": ("sum", _one()), "_cnt": ("sum", F.when(counted, _one()).otherwise(F.lit(0).cast("long")))},
    )
    changes = (
        F.when(F.col("_rn") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("_cnt").alias("cnt"))))
        .when(
            counted,
            F.array(
                F.struct(F.lit("-U").alias("op"), (F.col("_cnt") - 1).alias("cnt")),
                F.struct(F.lit("+U").alias("op"), F.col("_cnt").alias("cnt")),
            ),
        )
        .otherwise(F.array().cast("array<struct<op:string,cnt:bigint>>"))
    )
    exploded = out.select("*", F.explode(changes).alias("_ch"))
    return exploded.select(
        *[c for c in out.columns if c not in ("_rn", "_cnt")], F.col("_ch.op").alias("op"), F.col("_ch.cnt").alias("cnt")
    )
