"""Windowed counts and rankings over page views and logins.

Each job is a function of ``(spark, base_dir)`` reading the click-stream
tables under ``base_dir``. Where a job's result can be stated in plain SQL,
the SQL (DuckDB dialect, tables as views under their names) sits beside it
as ``<NAME>_SQL`` and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import DAY, HOUR, MINUTE, SECOND, Duration
from tidemark.operators import windows as W
from tidemark.sources.tables import read_table


def _views(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, base_dir, "page_views", columns)


def window_click_counts(spark: SparkSession, base_dir: str, size: Duration = 5 * SECOND) -> DataFrame:
    """Page views per user in tumbling event-time windows (default 5 s)."""
    pv = _views(spark, base_dir, ["user_id", "ts"]).where(F.col("user_id").isNotNull())
    return W.tumbling_agg(pv, "ts", size, ["user_id"], [F.count(F.lit(1)).alias("cnt")])


WINDOW_CLICK_COUNTS_SQL = """
WITH b AS (
  SELECT user_id, epoch_ms(ts) - (((epoch_ms(ts) % 5000) + 5000) % 5000) AS ws
  FROM page_views WHERE user_id IS NOT NULL)
SELECT user_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 5000) * 1000) AS window_end, count(*) AS cnt
FROM b GROUP BY user_id, ws
"""


def tumbling_url_counts(spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND) -> DataFrame:
    """Views per URL in tumbling event-time windows (default 10 s)."""
    pv = _views(spark, base_dir, ["url", "ts"]).where(F.col("url").isNotNull())
    return W.tumbling_agg(pv, "ts", size, ["url"], [F.count(F.lit(1)).alias("cnt")])


TUMBLING_URL_COUNTS_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) AS ws
  FROM page_views WHERE url IS NOT NULL)
SELECT url, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end, count(*) AS cnt
FROM b GROUP BY url, ws
"""


def sliding_url_counts(
    spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, slide: Duration = 5 * SECOND
) -> DataFrame:
    """Views per URL in sliding windows (10 s every 5 s), with window bounds."""
    pv = _views(spark, base_dir, ["url", "ts"]).where(F.col("url").isNotNull())
    out = W.sliding_counts(pv, "ts", size, slide, ["url"])
    return out.select("url", "cnt", "window_start", "window_end")


SLIDING_URL_COUNTS_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) - (((epoch_ms(ts) % 5000) + 5000) % 5000) AS p
  FROM page_views WHERE url IS NOT NULL),
w AS (SELECT url, p AS ws FROM b UNION ALL SELECT url, p - 5000 AS ws FROM b)
SELECT url, count(*) AS cnt, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end
FROM w GROUP BY url, ws
"""


def sliding_top_urls(
    spark: SparkSession,
    base_dir: str,
    size: Duration = 10 * SECOND,
    slide: Duration = 5 * SECOND,
    n: int = 2,
) -> DataFrame:
    """The ``n`` most viewed URLs per sliding window; ties by URL ascending."""
    counts = sliding_url_counts(spark, base_dir, size, slide)
    ranked = W.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "url", "cnt")


SLIDING_TOP_URLS_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) - (((epoch_ms(ts) % 5000) + 5000) % 5000) AS p
  FROM page_views WHERE url IS NOT NULL),
w AS (SELECT url, p AS ws FROM b UNION ALL SELECT url, p - 5000 AS ws FROM b),
c AS (SELECT ws, url, count(*) AS cnt FROM w GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url ASC) AS rank FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 2
"""


def window_unique_visitors(spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND) -> DataFrame:
    """Exact distinct users per tumbling window across all users."""
    pv = _views(spark, base_dir, ["user_id", "ts"]).where(F.col("user_id").isNotNull())
    return W.tumbling_agg(pv, "ts", size, [], [F.countDistinct("user_id").alias("uv")])


WINDOW_UNIQUE_VISITORS_SQL = """
WITH b AS (
  SELECT user_id, epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) AS ws
  FROM page_views WHERE user_id IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM b GROUP BY ws
"""


def sliding_views_per_visitor(
    spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, slide: Duration = 2 * SECOND
) -> DataFrame:
    """Views, distinct visitors and their ratio in sliding windows (10 s / 2 s)."""
    pv = _views(spark, base_dir, ["user_id", "ts"]).where(F.col("user_id").isNotNull())
    return W.sliding_views_per_visitor(pv, "ts", "user_id", size, slide)


SLIDING_VIEWS_PER_VISITOR_SQL = """
WITH b AS (
  SELECT user_id, epoch_ms(ts) - (((epoch_ms(ts) % 2000) + 2000) % 2000) AS p
  FROM page_views WHERE user_id IS NOT NULL),
w AS (SELECT user_id, p - k * 2000 AS ws FROM b, range(0, 5) t(k)),
c AS (SELECT ws, count(*) AS pv, count(DISTINCT user_id) AS uv FROM w GROUP BY ws)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       pv, uv, pv / uv AS ratio
FROM c
"""


def early_firing_url_counts(
    spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, tick: Duration = 1 * SECOND
) -> DataFrame:
    """Each URL's running count inside a tumbling window at every tick."""
    pv = _views(spark, base_dir, ["url", "ts"]).where(F.col("url").isNotNull())
    return W.early_firing_counts(pv, "ts", size, tick, ["url"])


EARLY_FIRING_URL_COUNTS_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) AS ms, epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) AS ws
  FROM page_views WHERE url IS NOT NULL),
t AS (SELECT url, ws, ws + k * 1000 AS tk, count(*) FILTER (WHERE ms < ws + k * 1000) AS cnt
      FROM b, range(1, 11) r(k) GROUP BY url, ws, k)
SELECT url, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       make_timestamp(tk * 1000) AS tick, cnt
FROM t WHERE cnt > 0
"""


def hourly_user_counts(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """COUNT(url) per user per tumbling window, with the window end, in SQL."""
    _views(spark, base_dir, ["user_id", "url", "ts"]).createOrReplaceTempView("page_views")
    return spark.sql(
        f"""
        SELECT user_id, window.end AS window_end, count(url) AS cnt
        FROM page_views
        GROUP BY window(ts, '{size}'), user_id
        """
    )


HOURLY_USER_COUNTS_SQL = """
WITH b AS (
  SELECT user_id, url, epoch_ms(ts) - (((epoch_ms(ts) % 3600000) + 3600000) % 3600000) AS ws FROM page_views)
SELECT user_id, make_timestamp((ws + 3600000) * 1000) AS window_end, count(url) AS cnt
FROM b GROUP BY user_id, ws
"""


def hourly_top_users(spark: SparkSession, base_dir: str, size: str = "1 hour", n: int = 3) -> DataFrame:
    """Window top-N in SQL: the ``n`` users with most views per tumbling window."""
    _views(spark, base_dir, ["user_id", "url", "ts"]).createOrReplaceTempView("page_views")
    return spark.sql(
        f"""
        SELECT window_start, window_end, row_num, user_id, cnt
        FROM (
          SELECT *, ROW_NUMBER() OVER (
                   PARTITION BY window_start, window_end
                   ORDER BY cnt DESC, user_id ASC NULLS LAST) AS row_num
          FROM (
            SELECT window.start AS window_start, window.end AS window_end, user_id, count(url) AS cnt
            FROM page_views
            GROUP BY window(ts, '{size}'), user_id))
        WHERE row_num <= {int(n)}
        """
    )


HOURLY_TOP_USERS_SQL = """
WITH b AS (
  SELECT user_id, url, epoch_ms(ts) - (((epoch_ms(ts) % 3600000) + 3600000) % 3600000) AS ws FROM page_views),
c AS (SELECT ws, user_id, count(url) AS cnt FROM b GROUP BY ws, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_id ASC NULLS LAST) AS row_num FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       CAST(row_num AS INTEGER) AS row_num, user_id, cnt
FROM r WHERE row_num <= 3
"""


def cumulative_user_counts(
    spark: SparkSession, base_dir: str, step: Duration = 30 * MINUTE, size: Duration = HOUR
) -> DataFrame:
    """Per user, non-null URL views from each cycle start to every step."""
    pv = _views(spark, base_dir, ["user_id", "url", "ts"])
    return W.cumulate_counts(pv, "ts", step, size, ["user_id"], count_col="url")


CUMULATIVE_USER_COUNTS_SQL = """
WITH b AS (
  SELECT user_id, url, epoch_ms(ts) AS ms,
         epoch_ms(ts) - (((epoch_ms(ts) % 3600000) + 3600000) % 3600000) AS cs
  FROM page_views),
e AS (SELECT user_id, url, cs, cs + k * 1800000 AS we, ms FROM b, range(1, 3) r(k) WHERE ms < cs + k * 1800000)
SELECT user_id, make_timestamp(cs * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(url) AS cnt
FROM e GROUP BY user_id, cs, we
"""


def cumulative_top_urls(
    spark: SparkSession, base_dir: str, step: Duration = HOUR, size: Duration = DAY, n: int = 3
) -> DataFrame:
    """Within each day, the ``n`` most viewed URLs from midnight to every hour."""
    pv = _views(spark, base_dir, ["url", "ts"]).where(F.col("url").isNotNull())
    counts = W.cumulate_counts(pv, "ts", step, size, ["url"])
    ranked = W.top_n(counts, ["window_start", "window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "url", "cnt")


CUMULATIVE_TOP_URLS_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) AS ms,
         epoch_ms(ts) - (((epoch_ms(ts) % 86400000) + 86400000) % 86400000) AS d
  FROM page_views WHERE url IS NOT NULL),
e AS (SELECT url, d, d + k * 3600000 AS we FROM b, range(1, 25) r(k) WHERE ms < d + k * 3600000),
c AS (SELECT d, we, url, count(*) AS cnt FROM e GROUP BY d, we, url),
r AS (SELECT *, row_number() OVER (PARTITION BY d, we ORDER BY cnt DESC, url ASC) AS rank FROM c)
SELECT make_timestamp(d * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 3
"""


def approx_window_unique_visitors(
    spark: SparkSession, base_dir: str, size: Duration = HOUR, lg_nom_entries: int = 14
) -> DataFrame:
    """Approximate distinct users per tumbling window from a theta sketch.

    The sketch keeps up to 2^lg_nom_entries hashes, so it is exact below that
    many users and has a relative standard error near 2^(-lg/2) above it
    (0.8 % at the default); sketches merge map-side, so memory per window is
    fixed however many users there are.
    """
    pv = _views(spark, base_dir, ["user_id", "ts"]).where(F.col("user_id").isNotNull())
    user = F.concat(F.lit("u"), "user_id")  # the sketch would ignore an empty string
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(user, lg_nom_entries)).cast("double")
    return W.tumbling_agg(pv, "ts", size, [], [sketch.alias("uv_estimate")])


APPROX_WINDOW_UNIQUE_VISITORS_SQL = """
WITH b AS (
  SELECT user_id, epoch_ms(ts) - (((epoch_ms(ts) % 3600000) + 3600000) % 3600000) AS ws
  FROM page_views WHERE user_id IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS uv_estimate
FROM b GROUP BY ws
"""


def brute_force_window_alerts(
    spark: SparkSession, base_dir: str, size: Duration = MINUTE, threshold: int = 5
) -> DataFrame:
    """Users with at least ``threshold`` failed logins in a tumbling window."""
    fails = read_table(spark, base_dir, "logins", ["user_id", "ip_address", "event_type", "ts"]).where(
        F.col("user_id").isNotNull() & (F.col("event_type") == "fail")
    )
    out = W.tumbling_agg(
        fails, "ts", size, ["user_id"], [F.count(F.lit(1)).alias("fails"), F.countDistinct("ip_address").alias("ips")]
    )
    return out.where(F.col("fails") >= threshold)


BRUTE_FORCE_WINDOW_ALERTS_SQL = """
WITH b AS (
  SELECT user_id, ip_address, epoch_ms(ts) - (((epoch_ms(ts) % 60000) + 60000) % 60000) AS ws
  FROM logins WHERE user_id IS NOT NULL AND event_type = 'fail')
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS fails, count(DISTINCT ip_address) AS ips
FROM b GROUP BY user_id, ws HAVING count(*) >= 5
"""


def ip_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source address: failed logins, distinct users and the failure span."""
    fails = read_table(spark, base_dir, "logins", ["user_id", "ip_address", "event_type", "ts"]).where(
        F.col("ip_address").isNotNull() & (F.col("event_type") == "fail")
    )
    return fails.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("fails"),
        F.countDistinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


IP_FAILURE_SUMMARY_SQL = """
SELECT ip_address, count(*) AS fails, count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM logins WHERE ip_address IS NOT NULL AND event_type = 'fail'
GROUP BY ip_address
"""



def _dwell_profile(pdf):
    """Per user and window: views, distinct URLs and the median dwell time (needs all rows)."""
    g = pdf.groupby(["user_id", "window_start", "window_end"], sort=False)
    out = g.agg(views=("user_id", "size"), urls=("url", "nunique"), median_dwell_ms=("dwell_ms", "median"))
    out = out.reset_index()
    out["median_dwell_ms"] = out["median_dwell_ms"].astype("float64")
    return out[["user_id", "window_start", "window_end", "views", "urls", "median_dwell_ms"]]


def window_user_function(spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND) -> DataFrame:
    """A user function over all rows of each user's tumbling window.

    The example function needs every row of the window (a median), so it
    runs as vectorised pandas code over batches of whole windows, with the
    window bounds as columns; incremental logic would use
    :func:`tidemark.operators.windows.window_aggregate`.
    """
    pv = _views(spark, base_dir, ["user_id", "url", "dwell_ms", "ts"]).where(F.col("user_id").isNotNull())
    schema = (
        "user_id string, window_start timestamp, window_end timestamp, views bigint, urls bigint, "
        "median_dwell_ms double"
    )
    return W.window_apply(pv, ["user_id"], "ts", size, _dwell_profile, schema)


WINDOW_USER_FUNCTION_SQL = """
WITH b AS (
  SELECT user_id, url, dwell_ms, epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) AS ws
  FROM page_views WHERE user_id IS NOT NULL)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS views, count(DISTINCT url) AS urls, CAST(median(dwell_ms) AS DOUBLE) AS median_dwell_ms
FROM b GROUP BY user_id, ws
"""
