"""Periodic per-user reports driven by event time or by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timecols import SECOND, Duration
from tidemark.operators.timers import periodic_counts
from tidemark.sources.tables import read_table


def periodic_user_count(spark: SparkSession, base_dir: str, period: Duration = 10 * SECOND) -> DataFrame:
    """Each user's lifetime view count at every firing of a re-armed event-time timer."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "user_id", "ts"])
    return periodic_counts(pv, "user_id", "ts", "seq", period)


def periodic_user_count_wall_clock(spark: SparkSession, base_dir: str, period: Duration = 10 * SECOND) -> DataFrame:
    """The same periodic report driven by the collectors' arrival time."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "user_id", "arrival_ts"])
    return periodic_counts(pv, "user_id", "arrival_ts", "seq", period)
