"""Per-key running jobs over page views in arrival order.

Arrival order is ascending ``(arrival_ts, seq)``; every job emits a value
per view, computed from the rows that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import SECOND, Duration, epoch_ms, plus
from tidemark.operators import running as R
from tidemark.sources.tables import read_table


def _arrival() -> list[str]:
    return ["arrival_ts", "seq"]


def _known_users(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(["seq", "arrival_ts", "user_id", *columns]))
    return read_table(spark, base_dir, "page_views", cols).where(F.col("user_id").isNotNull())


def running_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's view count so far, one value per view."""
    out = R.running_count(_known_users(spark, base_dir, []), ["user_id"], _arrival())
    return out.select("seq", "user_id", "cnt")


RUNNING_VIEW_COUNT_SQL = """
SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM page_views WHERE user_id IS NOT NULL
"""


def occurrence_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many times each view's event id has been delivered so far."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "event_id", "arrival_ts"])
    out = R.running_count(pv, ["event_id"], _arrival(), "occurrence")
    return out.select("seq", "event_id", "occurrence")


OCCURRENCE_NUMBER_SQL = """
SELECT seq, event_id,
       count(*) OVER (PARTITION BY event_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS occurrence
FROM page_views
"""


def running_min_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's least dwell time so far, with the URL of their first view."""
    pv = _known_users(spark, base_dir, ["dwell_ms", "url"])
    out = R.running_min_with_first(pv, ["user_id"], _arrival(), "dwell_ms", "url")
    return out.select("seq", "user_id", F.col("_min").alias("min_dwell_ms"), F.col("_first").alias("first_url"))


RUNNING_MIN_DWELL_SQL = """
SELECT seq, user_id,
       min(dwell_ms) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS min_dwell_ms,
       first_value(url) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS first_url
FROM page_views WHERE user_id IS NOT NULL
"""


def running_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every view, the user with the most views so far (latest wins ties)."""
    out = R.running_leader(_known_users(spark, base_dir, []), "user_id", _arrival())
    return out.select("seq", F.col("leader").alias("leader_user_id"), "leader_cnt")


RUNNING_LEADER_SQL = """
WITH c AS (
  SELECT seq, arrival_ts, user_id,
         count(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS cnt
  FROM page_views WHERE user_id IS NOT NULL),
l AS (
  SELECT seq, max((cnt, arrival_ts, seq, user_id)) OVER (ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS lead
  FROM c)
SELECT seq, lead[4] AS leader_user_id, lead[1] AS leader_cnt FROM l
"""


def every_tenth_view(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """A notice on every ``n``-th view of each user, counted in arrival order."""
    out = R.every_nth(_known_users(spark, base_dir, []), ["user_id"], _arrival(), n)
    return out.select("seq", "user_id", "n_views")


EVERY_TENTH_VIEW_SQL = """
SELECT seq, user_id, n_views FROM (
  SELECT seq, user_id,
         count(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS n_views
  FROM page_views WHERE user_id IS NOT NULL)
WHERE n_views % 10 = 0
"""


def average_every_fifth(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """On every ``n``-th view of a user, the mean event time of all their views so far."""
    pv = _known_users(spark, base_dir, ["ts"])
    out = R.average_every_nth(pv, ["user_id"], _arrival(), epoch_ms("ts"), n)
    return out.select("seq", "user_id", "n_views", F.col("avg").alias("avg_ts_ms"))


AVERAGE_EVERY_FIFTH_SQL = """
SELECT seq, user_id, n_views, CAST(s // n_views AS BIGINT) AS avg_ts_ms FROM (
  SELECT seq, user_id,
         count(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS n_views,
         sum(CAST(epoch_ms(ts) AS HUGEINT)) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM page_views WHERE user_id IS NOT NULL)
WHERE n_views % 5 = 0
"""


def url_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog (+I, -U, +U) of each user's running count of non-null URLs."""
    pv = read_table(spark, base_dir, "page_views", ["seq", "arrival_ts", "user_id", "url"])
    out = R.count_changelog(pv, "user_id", _arrival(), F.col("url").isNotNull())
    return out.select("user_id", "seq", "op", "cnt")


URL_COUNT_CHANGELOG_SQL = """
WITH c AS (
  SELECT seq, user_id, url,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS rn,
         count(url) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS cnt
  FROM page_views)
SELECT user_id, seq, '+I' AS op, cnt FROM c WHERE rn = 1
UNION ALL SELECT user_id, seq, '-U' AS op, cnt - 1 AS cnt FROM c WHERE rn > 1 AND url IS NOT NULL
UNION ALL SELECT user_id, seq, '+U' AS op, cnt FROM c WHERE rn > 1 AND url IS NOT NULL
"""


def _followups(df: DataFrame, time_col: str, delay: Duration) -> DataFrame:
    arrivals = df.select("user_id", F.lit("arrival").alias("kind"), F.col(time_col).alias("at"), "seq")
    timers = (
        df.select("user_id", plus(time_col, delay).alias("at"))
        .distinct()
        .select("user_id", F.lit("timer").alias("kind"), "at", F.lit(None).cast("long").alias("seq"))
    )
    return arrivals.unionByName(timers)


def event_time_followups(spark: SparkSession, base_dir: str, delay: Duration = 10 * SECOND) -> DataFrame:
    """Every view passed through, plus one timer per user and view time + delay."""
    return _followups(_known_users(spark, base_dir, ["ts"]), "ts", delay)


EVENT_TIME_FOLLOWUPS_SQL = """
SELECT user_id, 'arrival' AS kind, ts AS at, seq FROM page_views WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, 'timer' AS kind, ts + INTERVAL 10 SECOND AS at, CAST(NULL AS BIGINT) AS seq
FROM page_views WHERE user_id IS NOT NULL
"""


def processing_time_followups(spark: SparkSession, base_dir: str, delay: Duration = 10 * SECOND) -> DataFrame:
    """Every view passed through, plus one timer per user and arrival time + delay."""
    return _followups(_known_users(spark, base_dir, []), "arrival_ts", delay)


PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT user_id, 'arrival' AS kind, arrival_ts AS at, seq FROM page_views WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, 'timer' AS kind, arrival_ts + INTERVAL 10 SECOND AS at, CAST(NULL AS BIGINT) AS seq
FROM page_views WHERE user_id IS NOT NULL
"""
