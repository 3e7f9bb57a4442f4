"""Per-key timers replayed over a table: periodic reports.

A key's first row arms a timer at its time plus ``period``; the timer
fires at that deadline and reports the key's lifetime count of rows up to
then; the next row after the firing arms a new timer, and rows at or before
a pending deadline arm nothing. Each deadline depends on the previous one,
so the chain cannot be written as a window expression.

To keep a busy key from landing in one task, each key's rows are cut into
blocks of at most ``block_rows`` rows by their running position (computed
slice by slice, see :mod:`tidemark.operators.ordered`). What a block does
depends only on the deadline pending when it starts, and that lies within one
period of the block's first row. So three passes suffice, whatever the number
of blocks:

1. Every block of a key that has several finds, side by side with the others,
   which deadline it leaves pending for each one it may be handed. Chains that
   meet stay together, so this is a short step function.
2. Each key applies the functions of its blocks one after another, which tells
   every block the deadline it is really handed.
3. Every block walks its chain and reports the timers that fire in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecols import Duration, to_ms
from tidemark.operators.batches import whole_groups
from tidemark.operators.ordered import running
from tidemark.session import checkpoint

BLOCK_ROWS = 1_000_000


def _groups(pdf: pd.DataFrame, columns: list[str]) -> Iterator[tuple[int, int]]:
    """Where each run of rows with equal ``columns`` starts and ends."""
    changed = np.zeros(len(pdf), dtype=bool)
    changed[:1] = True
    for c in columns:
        values = pdf[c].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(changed).tolist()
    return zip(starts, [*starts[1:], len(pdf)])


def _handovers(period_us: int):
    """For every block, the deadline it leaves pending as a step function of the one it is handed.

    A deadline before ``_until[i]`` (and not before the previous step) leads to
    ``_left[i]``. A deadline at or after the last step outlives the block.
    """

    def find(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for a, b in _groups(pdf, ["_key", "_block"]):
            t = pdf["_t"].to_numpy()[a:b]
            deadlines = (t + period_us).tolist()
            after = np.searchsorted(t, t + period_us, side="right").tolist()
            left = deadlines
            for i in range(len(t) - 1, -1, -1):
                if after[i] < len(t):
                    left[i] = left[after[i]]
            # No deadline from before the block lies more than a period after its first row.
            first = min(after[0] + 1, len(t))
            ends = np.append(np.flatnonzero(np.diff(left[:first])), first - 1)
            rows.append((pdf["_key"].iat[a], pdf["_block"].iat[a], t[ends], np.array(left)[ends]))
        return pd.DataFrame(rows, columns=["_key", "_block", "_until", "_left"])

    return find


def _hand_on(pdf: pd.DataFrame) -> pd.DataFrame:
    """The deadline that each block is handed (none for a key's first), and whether it is the key's last block."""
    handed, last = [], np.zeros(len(pdf), dtype=bool)
    for a, b in _groups(pdf, ["_key"]):
        pending = None
        for until, left in zip(pdf["_until"].iloc[a:b], pdf["_left"].iloc[a:b]):
            handed.append(pending)
            step = 0 if pending is None else int(np.searchsorted(until, pending, side="right"))
            pending = int(left[step]) if step < len(left) else pending
        last[b - 1] = True
    return pd.DataFrame({"_key": pdf["_key"], "_block": pdf["_block"], "_handed": pd.array(handed, dtype="Int64"), "_last": last})


def _firings(period_us: int, block_rows: int):
    """Every timer that fires before a later row of its block, or at the end of the key's last block, and the count then."""

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, fires, counts = [], [], []
        times, handed, last = pdf["_t"].to_numpy(), pdf["_handed"], pdf["_last"].to_numpy()
        for a, b in _groups(pdf, ["_key", "_block"]):
            t = times[a:b]
            after = np.searchsorted(t, t + period_us, side="right").tolist()
            key, before = pdf["_key"].iat[a], int(pdf["_block"].iat[a]) * block_rows
            pending, at = (int(t[0]) + period_us, after[0]) if pd.isna(handed.iat[a]) else (int(handed.iat[a]), int(np.searchsorted(t, handed.iat[a], side="right")))
            while at < len(t):
                keys.append(key)
                fires.append(pending)
                counts.append(before + at)
                pending, at = int(t[at]) + period_us, after[at]
            if last[a]:
                keys.append(key)
                fires.append(pending)
                counts.append(before + at)
        return pd.DataFrame({"_key": keys, "_t": np.array(fires, np.int64), "cnt": np.array(counts, np.int64)})

    return walk


def periodic_counts(
    df: DataFrame, key: str, time_col: str, tie: str, period: Duration, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """One row per timer firing: ``key``, ``fire_ts`` and the lifetime ``cnt``.

    Rows with a null key are ignored; rows are taken in ``(time_col, tie)``
    order and every armed timer fires, including the last one.
    """
    period_us = to_ms(period) * 1000
    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(time_col).alias("_t"), F.col(tie).alias("_tie")
    )
    positioned = running(rows, ["_key"], ["_t", "_tie"], {"_pos": ("sum", F.lit(1).cast("long"))})
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long").alias("_block")
    blocked = checkpoint(positioned.select("_key", "_t", block))

    key_field, number = T.StructField("_key", rows.schema["_key"].dataType), T.LongType()
    several = blocked.where("_block = 1").select("_key").distinct()
    steps = whole_groups(
        blocked.join(several, "_key", "left_semi"), ["_key", "_block"], ["_t"], _handovers(period_us),
        T.StructType([key_field, T.StructField("_block", number), T.StructField("_until", T.ArrayType(number)), T.StructField("_left", T.ArrayType(number))]),
    )
    handed = whole_groups(
        steps, ["_key"], ["_block"], _hand_on,
        T.StructType([key_field, T.StructField("_block", number), T.StructField("_handed", number), T.StructField("_last", T.BooleanType())]),
    )
    fed = blocked.join(handed, ["_key", "_block"], "left").withColumn("_last", F.coalesce("_last", F.lit(True)))
    firings = whole_groups(
        fed, ["_key", "_block"], ["_t"], _firings(period_us, block_rows), T.StructType([key_field, T.StructField("_t", number), T.StructField("cnt", number)])
    )
    return firings.select(F.col("_key").alias(key), F.timestamp_micros("_t").alias("fire_ts"), "cnt")
