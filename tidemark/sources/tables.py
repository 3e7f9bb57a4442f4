"""Readers for the click-stream tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Readers select only the columns a job needs so that the scan reads
just those (``ReadSchema`` in the plan), and filters written after them reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The click-stream tables and their columns, in stored order.
TABLE_COLUMNS = {
    "page_views": ["seq", "event_id", "user_id", "url", "ts", "arrival_ts", "dwell_ms", "source_watermark"],
    "raw_lines": ["line_id", "file_name", "line_no", "line"],
    "logins": ["login_id", "user_id", "ip_address", "event_type", "ts"],
    "order_events": ["event_id", "user_id", "order_id", "event_type", "ts"],
    "app_payments": ["pay_id", "order_id", "source", "ts"],
    "provider_payments": ["txn_id", "order_id", "source", "status", "ts"],
    "user_actions": ["action_id", "user_id", "action", "ts"],
    "action_rules": ["rule_id", "action1", "action2", "valid_from"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def distinct_order_events(df: DataFrame) -> DataFrame:
    """Order events delivered at least once, one row per ``event_id``.

    Copies of an event are equal in every column, so keeping any one of them
    is exact; ``dropDuplicates`` on the id aggregates map-side first.
    """
    return df.dropDuplicates(["event_id"])
