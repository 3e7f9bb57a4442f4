"""Grouped summaries: ordered concatenation per order, daily user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sql_functions import register_concat_in_order
from tidemark.functions.timecols import utc_date
from tidemark.sources.tables import distinct_order_events, read_table


def order_event_concat_udaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's event types joined with ', ' in arrival order, repeats kept.

    Uses the built-in ordered ``listagg``; :func:`order_event_concat_sql`
    runs the same job through the registered aggregate ``concat_in_order``.
    """
    ev = distinct_order_events(read_table(spark, base_dir, "order_events", ["event_id", "order_id", "event_type"]))
    return ev.groupBy("order_id").agg(
        F.expr("listagg(event_type, ', ') WITHIN GROUP (ORDER BY event_id)").alias("events"),
        F.count("event_type").alias("n_events"),
    )


def order_event_concat_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order concatenation in SQL through the registered aggregate."""
    ev = distinct_order_events(read_table(spark, base_dir, "order_events", ["event_id", "order_id", "event_type"]))
    ev.createOrReplaceTempView("order_events")
    fn = register_concat_in_order(spark)
    # A grouped pandas aggregate cannot share its GROUP BY with built-in
    # aggregates, so the count is a second aggregate joined on the key.
    return spark.sql(
        f"""
        SELECT c.order_id, c.events, n.n_events
        FROM (SELECT order_id, {fn}(event_id, event_type) AS events FROM order_events GROUP BY order_id) c
        JOIN (SELECT order_id, count(event_type) AS n_events FROM order_events GROUP BY order_id) n
          ON c.order_id = n.order_id
        """
    )


ORDER_EVENT_CONCAT_UDAF_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, event_type FROM order_events)
SELECT order_id, string_agg(event_type, ', ' ORDER BY event_id) AS events, count(event_type) AS n_events
FROM e GROUP BY order_id
"""


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day: views, distinct URLs, orders created and paid, failed logins.

    Each source is aggregated on its own (map-side first), and the small
    per-day results are merged with a union and one more aggregate.
    """
    zero = F.lit(0).cast("long")
    pv = read_table(spark, base_dir, "page_views", ["user_id", "url", "ts"]).where(F.col("user_id").isNotNull())
    views = pv.groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("url").alias("urls")
    )
    ev = read_table(spark, base_dir, "order_events", ["user_id", "order_id", "event_type", "ts"]).where(
        F.col("user_id").isNotNull() & F.col("event_type").isin("create", "pay")
    )
    orders = ev.groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.countDistinct(F.when(F.col("event_type") == "create", F.col("order_id"))).alias("created"),
        F.countDistinct(F.when(F.col("event_type") == "pay", F.col("order_id"))).alias("paid"),
    )
    lg = read_table(spark, base_dir, "logins", ["user_id", "event_type", "ts"]).where(
        F.col("user_id").isNotNull() & (F.col("event_type") == "fail")
    )
    fails = lg.groupBy("user_id", utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("failed_logins"))
    cols = ["views", "urls", "created", "paid", "failed_logins"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select("user_id", "day", *[(F.col(c) if c in df.columns else zero).cast("long").alias(c) for c in cols])

    merged = widen(views).unionByName(widen(orders)).unionByName(widen(fails))
    return merged.groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in cols])


USER_DAILY_ACTIVITY_SQL = """
WITH v AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS views, count(DISTINCT url) AS urls
           FROM page_views WHERE user_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id, CAST(ts AS DATE) AS day,
             count(DISTINCT CASE WHEN event_type = 'create' THEN order_id END) AS created,
             count(DISTINCT CASE WHEN event_type = 'pay' THEN order_id END) AS paid
      FROM order_events WHERE user_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS failed_logins
      FROM logins WHERE user_id IS NOT NULL AND event_type = 'fail' GROUP BY 1, 2),
k AS (SELECT user_id, day FROM v UNION SELECT user_id, day FROM o UNION SELECT user_id, day FROM f)
SELECT k.user_id, k.day,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(urls, 0) AS BIGINT) AS urls,
       CAST(coalesce(created, 0) AS BIGINT) AS created, CAST(coalesce(paid, 0) AS BIGINT) AS paid,
       CAST(coalesce(failed_logins, 0) AS BIGINT) AS failed_logins
FROM k LEFT JOIN v USING (user_id, day) LEFT JOIN o USING (user_id, day) LEFT JOIN f USING (user_id, day)
WHERE coalesce(views, 0) + coalesce(created, 0) + coalesce(paid, 0) + coalesce(failed_logins, 0) > 0
"""
