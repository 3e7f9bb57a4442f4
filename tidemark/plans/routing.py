"""Projection, filtering, fan-out, merging and partitioning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.routing import even_partitions, partition_by_expr, route
from tidemark.sources.tables import TABLE_COLUMNS, read_table

MARKER_USER = "u0000000001"
SECOND_USER = "u0000000002"


def filter_user_clicks(spark: SparkSession, base_dir: str, user: str = MARKER_USER) -> DataFrame:
    """Views of one user by SQL equality; the filter reaches the Parquet scan."""
    read_table(spark, base_dir, "page_views", ["seq", "user_id", "url", "ts"]).createOrReplaceTempView("page_views")
    return spark.sql("SELECT seq, user_id, url, ts FROM page_views WHERE user_id = :user", args={"user": user})


FILTER_USER_CLICKS_SQL = "SELECT seq, user_id, url, ts FROM page_views WHERE user_id = 'u0000000001'"


def split_by_user(spark: SparkSession, base_dir: str, user_a: str = MARKER_USER, user_b: str = SECOND_USER) -> DataFrame:
    """Which of three outputs (``a``, ``b``, ``other``) every view goes to."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "user_id"])
    routed = route(pv, [("a", F.col("user_id") == user_a), ("b", F.col("user_id") == user_b)], "other", "output")
    return routed.select("seq", "output")


SPLIT_BY_USER_SQL = """
SELECT seq, CASE WHEN user_id = 'u0000000001' THEN 'a' WHEN user_id = 'u0000000002' THEN 'b' ELSE 'other' END AS output
FROM page_views
"""


def route_side_outputs(spark: SparkSession, base_dir: str, user_a: str = MARKER_USER, user_b: str = SECOND_USER) -> DataFrame:
    """One-pass routing of two users' views to side outputs; the rest stay main."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "user_id", "url", "ts"])
    routed = route(pv, [("side_a", F.col("user_id") == user_a), ("side_b", F.col("user_id") == user_b)], "main")
    return routed.select("seq", "route", "user_id", "url", "ts")


ROUTE_SIDE_OUTPUTS_SQL = """
SELECT seq, CASE WHEN user_id = 'u0000000001' THEN 'side_a' WHEN user_id = 'u0000000002' THEN 'side_b' ELSE 'main' END AS route,
       user_id, url, ts
FROM page_views
"""

SIDE_OUTPUT_COLUMNS = {"side_a": ["user_id", "url", "ts"], "side_b": ["user_id", "url", "ts"]}


def merge_typed_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins and user actions merged into one activity stream."""
    logins = read_table(spark, base_dir, "logins", ["login_id", "user_id", "event_type", "ts"]).select(
        F.lit("login").alias("source"), F.col("login_id").alias("id"), "user_id", F.col("event_type").alias("kind"), "ts"
    )
    actions = read_table(spark, base_dir, "user_actions", ["action_id", "user_id", "action", "ts"]).select(
        F.lit("action").alias("source"), F.col("action_id").alias("id"), "user_id", F.col("action").alias("kind"), "ts"
    )
    return logins.unionByName(actions)


MERGE_TYPED_STREAMS_SQL = """
SELECT 'login' AS source, login_id AS id, user_id, event_type AS kind, ts FROM logins
UNION ALL
SELECT 'action' AS source, action_id AS id, user_id, action AS kind, ts FROM user_actions
"""


def rebalance_before_write(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """All views spread over ``n`` partitions whose sizes differ by at most one."""
    pv = read_table(spark, base_dir, "page_views", TABLE_COLUMNS["page_views"])
    return even_partitions(pv, n, ["seq"])


REBALANCE_BEFORE_WRITE_SQL = "SELECT * FROM page_views"


def custom_partition_write(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Every view placed in partition ``event_id mod n`` before writing."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "event_id"])
    tagged = pv.withColumn("part", F.pmod(F.col("event_id"), F.lit(n)).cast("int"))
    return partition_by_expr(tagged, n, F.col("part"))


CUSTOM_PARTITION_WRITE_SQL = "SELECT seq, event_id, CAST(((event_id % 2) + 2) % 2 AS INTEGER) AS part FROM page_views"
