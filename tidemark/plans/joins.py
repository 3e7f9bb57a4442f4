"""Two-stream jobs: orders with views, app with provider payments, actions with rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import SECOND, Duration, utc_date
from tidemark.operators import joins as J
from tidemark.operators.ordered import running
from tidemark.operators.reconcile import reconcile
from tidemark.sources.tables import distinct_order_events, read_table


def _creates(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_table(spark, base_dir, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"])
    ev = ev.where((F.col("event_type") == "create") & F.col("user_id").isNotNull())
    return distinct_order_events(ev).select(
        F.col("event_id").alias("order_event_id"), "order_id", "user_id", F.col("ts").alias("order_ts")
    )


def _views(spark: SparkSession, base_dir: str, extra: list[str]) -> DataFrame:
    pv = read_table(spark, base_dir, "page_views", ["seq", "user_id", "ts", *extra])
    return pv.where(F.col("user_id").isNotNull()).withColumnRenamed("ts", "view_ts")


def window_join_orders_clicks(spark: SparkSession, base_dir: str, size: Duration = 5 * SECOND) -> DataFrame:
    """Order creations joined to the same user's views in the same tumbling window."""
    j = J.window_join(_creates(spark, base_dir), _views(spark, base_dir, []), "user_id", "order_ts", "view_ts", size)
    return j.select("order_event_id", "order_id", "seq", "user_id", "window_start", "order_ts", "view_ts")


_CREATES_DUCK = """
c AS (SELECT DISTINCT event_id AS order_event_id, order_id, user_id, ts AS order_ts FROM order_events
      WHERE event_type = 'create' AND user_id IS NOT NULL),
v AS (SELECT seq, user_id, url, ts AS view_ts FROM page_views WHERE user_id IS NOT NULL)"""

WINDOW_JOIN_ORDERS_CLICKS_SQL = f"""
WITH {_CREATES_DUCK}
SELECT order_event_id, order_id, seq, c.user_id,
       make_timestamp((epoch_ms(order_ts) - (((epoch_ms(order_ts) % 5000) + 5000) % 5000)) * 1000) AS window_start,
       order_ts, view_ts
FROM c JOIN v ON c.user_id = v.user_id
 AND epoch_ms(order_ts) - (((epoch_ms(order_ts) % 5000) + 5000) % 5000)
   = epoch_ms(view_ts) - (((epoch_ms(view_ts) % 5000) + 5000) % 5000)
"""


def interval_join_orders_clicks(
    spark: SparkSession, base_dir: str, lower: Duration = -5 * SECOND, upper: Duration = 10 * SECOND
) -> DataFrame:
    """Order creations joined to the same user's views from 5 s before to 10 s after."""
    j = J.interval_join(
        _creates(spark, base_dir), _views(spark, base_dir, ["url"]), "user_id", "order_ts", "view_ts", lower, upper
    )
    return j.select("order_event_id", "order_id", "user_id", "order_ts", "seq", "url", "view_ts")


INTERVAL_JOIN_ORDERS_CLICKS_SQL = f"""
WITH {_CREATES_DUCK}
SELECT order_event_id, order_id, c.user_id, order_ts, seq, url, view_ts
FROM c JOIN v ON c.user_id = v.user_id
 AND view_ts >= order_ts - INTERVAL 5 SECOND AND view_ts <= order_ts + INTERVAL 10 SECOND
"""


def window_cogroup_orders_clicks(spark: SparkSession, base_dir: str, size: Duration = 5 * SECOND) -> DataFrame:
    """Per user and window, the sorted creation times and view times."""
    return J.window_cogroup(
        _creates(spark, base_dir), _views(spark, base_dir, []), "user_id", "order_ts", "view_ts", size, "order_ts", "view_ts"
    )


WINDOW_COGROUP_ORDERS_CLICKS_SQL = f"""
WITH {_CREATES_DUCK},
u AS (SELECT user_id, order_ts AS t, 0 AS side FROM c UNION ALL SELECT user_id, view_ts AS t, 1 AS side FROM v),
w AS (SELECT *, epoch_ms(t) - (((epoch_ms(t) % 5000) + 5000) % 5000) AS ws FROM u)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       coalesce(list_sort(list(t) FILTER (WHERE side = 0)), []) AS order_ts,
       coalesce(list_sort(list(t) FILTER (WHERE side = 1)), []) AS view_ts
FROM w GROUP BY user_id, ws
"""


def order_click_attribution(spark: SparkSession, base_dir: str, lookback: Duration = 10 * SECOND) -> DataFrame:
    """Per URL, how many order creations it preceded (same user, within ``lookback``)."""
    views = _views(spark, base_dir, ["url"]).where(F.col("url").isNotNull())
    j = J.interval_join(_creates(spark, base_dir), views, "user_id", "order_ts", "view_ts", -lookback, 0)
    return j.groupBy("url").agg(F.countDistinct("order_event_id").alias("orders"))


ORDER_CLICK_ATTRIBUTION_SQL = f"""
WITH {_CREATES_DUCK}
SELECT url, count(DISTINCT order_event_id) AS orders
FROM c JOIN v ON c.user_id = v.user_id
 AND view_ts >= order_ts - INTERVAL 10 SECOND AND view_ts <= order_ts
WHERE url IS NOT NULL
GROUP BY url
"""


def history_join_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app payment paired with every provider notice of the same order."""
    app = read_table(spark, base_dir, "app_payments", ["pay_id", "order_id", "ts"]).withColumnRenamed("ts", "app_ts")
    prov = read_table(spark, base_dir, "provider_payments", ["txn_id", "order_id", "status", "ts"]).withColumnRenamed(
        "ts", "provider_ts"
    )
    return app.join(prov, "order_id").select("order_id", "pay_id", "txn_id", "app_ts", "provider_ts", "status")


HISTORY_JOIN_PAYMENTS_SQL = """
SELECT a.order_id, pay_id, txn_id, a.ts AS app_ts, p.ts AS provider_ts, status
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def payment_reconciliation(spark: SparkSession, base_dir: str, wait: Duration = 5 * SECOND) -> DataFrame:
    """Matched payments, and app or provider records left without a counterpart."""
    app = read_table(spark, base_dir, "app_payments", ["pay_id", "order_id", "ts"])
    prov = read_table(spark, base_dir, "provider_payments", ["txn_id", "order_id", "ts"])
    out = reconcile(app, prov, "order_id", "pay_id", "txn_id", wait)
    return out.select(
        "order_id",
        "pay_id",
        F.col("left_ts").alias("app_ts"),
        "txn_id",
        F.col("right_ts").alias("provider_ts"),
        "status",
    )


def reconciliation_daily_summary(spark: SparkSession, base_dir: str, wait: Duration = 5 * SECOND) -> DataFrame:
    """Daily counts of matched payments and of records missing their counterpart."""
    rep = payment_reconciliation(spark, base_dir, wait)
    day = utc_date(F.coalesce(F.col("app_ts"), F.col("provider_ts")))
    return rep.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("n"))


def _matched_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    acts = read_table(spark, base_dir, "user_actions", ["action_id", "user_id", "action", "ts"]).where(
        F.col("user_id").isNotNull() & F.col("action").isNotNull()
    )
    prev = F.struct(F.col("ts").alias("ts"), F.col("action_id").alias("id"), F.col("action").alias("action"))
    with_prev = running(acts, ["user_id"], ["ts", "action_id"], {"_prev": ("max", prev)}, exclusive=True)
    with_prev = with_prev.where(F.col("_prev").isNotNull())
    rules = read_table(spark, base_dir, "action_rules", ["rule_id", "action1", "action2", "valid_from"])
    return J.as_of_rule_join(
        with_prev, rules, "ts", "valid_from", [(F.col("_prev.action"), "action1"), (F.col("action"), "action2")]
    )


def broadcast_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose previous and current actions equal the rule active at that time."""
    m = _matched_actions(spark, base_dir)
    return m.select(
        "user_id", "rule_id", "action1", "action2", F.col("_prev.id").alias("prev_action_id"), "action_id", "ts"
    )


_RULES_DUCK = """
a AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY ts, action_id) AS prev_action,
             lag(action_id) OVER (PARTITION BY user_id ORDER BY ts, action_id) AS prev_action_id
      FROM user_actions WHERE user_id IS NOT NULL AND action IS NOT NULL),
r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to FROM action_rules),
m AS (SELECT a.*, r.rule_id, r.action1, r.action2 FROM a JOIN r
      ON a.ts >= r.valid_from AND (r.valid_to IS NULL OR a.ts < r.valid_to)
     AND a.prev_action = r.action1 AND a.action = r.action2)"""

BROADCAST_RULE_MATCH_SQL = f"""
WITH {_RULES_DUCK}
SELECT user_id, rule_id, action1, action2, prev_action_id, action_id, ts FROM m
"""


def rule_match_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily number of rule matches per rule."""
    m = _matched_actions(spark, base_dir)
    return m.groupBy(utc_date("ts").alias("day"), "rule_id").agg(F.count(F.lit(1)).alias("matches"))


RULE_MATCH_COUNTS_BY_DAY_SQL = f"""
WITH {_RULES_DUCK}
SELECT CAST(ts AS DATE) AS day, rule_id, count(*) AS matches FROM m GROUP BY 1, 2
"""
