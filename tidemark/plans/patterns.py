"""Login-failure and order-payment pattern jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import HOUR, MINUTE, Duration, floor_to, epoch_ms, ms_to_ts, plus
from tidemark.operators.patterns import RUN, failure_runs, next_match_within, repeated_matches
from tidemark.sources.tables import distinct_order_events, read_table


def _known_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "logins", ["login_id", "user_id", "event_type", "ts"]).where(
        F.col("user_id").isNotNull()
    )


def _is_fail() -> F.Column:
    return F.col("event_type") == "fail"


def login_fail_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three adjacent failed logins of a user in event-time order, overlaps included."""
    m = repeated_matches(
        _known_logins(spark, base_dir), "user_id", ["ts", "login_id"], _is_fail(), 3, ["login_id", "ts"]
    )
    s = F.col("steps")
    return m.select(
        "user_id",
        s[0]["login_id"].alias("first_login_id"),
        s[1]["login_id"].alias("second_login_id"),
        s[2]["login_id"].alias("third_login_id"),
        s[0]["ts"].alias("first_ts"),
        s[1]["ts"].alias("second_ts"),
        s[2]["ts"].alias("third_ts"),
    )


_RUNS_DUCK = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, login_id) AS pos,
         coalesce(event_type = 'fail', false) AS hit
  FROM logins WHERE user_id IS NOT NULL),
r AS (
  SELECT *, pos - max(CASE WHEN hit THEN 0 ELSE pos END) OVER (PARTITION BY user_id ORDER BY ts, login_id
                                                                ROWS UNBOUNDED PRECEDING) AS run_length,
         list(login_id) OVER (PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ids,
         list(ts) OVER (PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tss
  FROM o)
"""

LOGIN_FAIL_SEQUENCE_SQL = (
    _RUNS_DUCK
    + """
SELECT user_id, ids[1] AS first_login_id, ids[2] AS second_login_id, ids[3] AS third_login_id,
       tss[1] AS first_ts, tss[2] AS second_ts, tss[3] AS third_ts
FROM r WHERE hit AND run_length >= 3
"""
)


def login_fail_repeated(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """A failure repeated ``n`` times in a row, with the matched logins as lists."""
    m = repeated_matches(
        _known_logins(spark, base_dir), "user_id", ["ts", "login_id"], _is_fail(), n, ["login_id", "ts"]
    )
    return m.select(
        "user_id",
        F.element_at("steps", -1)["login_id"].alias("last_login_id"),
        F.transform("steps", lambda x: x["login_id"]).alias("login_ids"),
        F.transform("steps", lambda x: x["ts"]).alias("fail_ts"),
    )


LOGIN_FAIL_REPEATED_SQL = (
    _RUNS_DUCK
    + """
SELECT user_id, login_id AS last_login_id, ids AS login_ids, tss AS fail_ts
FROM r WHERE hit AND run_length >= 3
"""
)


def login_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts on the third and every further consecutive failure, in arrival order."""
    runs = failure_runs(_known_logins(spark, base_dir), "user_id", ["login_id"], _is_fail())
    return runs.where(F.col(RUN) >= 3).select("user_id", "login_id", F.col(RUN).alias("run_length"))


LOGIN_STATE_MACHINE_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_id) AS pos,
         coalesce(event_type = 'fail', false) AS hit
  FROM logins WHERE user_id IS NOT NULL),
r AS (
  SELECT *, pos - max(CASE WHEN hit THEN 0 ELSE pos END) OVER (PARTITION BY user_id ORDER BY login_id
                                                                ROWS UNBOUNDED PRECEDING) AS run_length
  FROM o)
SELECT user_id, login_id, run_length FROM r WHERE hit AND run_length >= 3
"""


def order_pay_timeout(spark: SparkSession, base_dir: str, within: Duration = 15 * MINUTE) -> DataFrame:
    """Each order creation paired with the order's next payment, or a timeout."""
    events = distinct_order_events(
        read_table(spark, base_dir, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"])
    )
    paired = next_match_within(
        events, "order_id", "ts", "event_id", F.col("event_type") == "create", F.col("event_type") == "pay", within
    )
    paid = F.col("status") == "paid"
    return paired.select(
        "order_id",
        "user_id",
        F.col("event_id").alias("create_event_id"),
        F.col("ts").alias("create_ts"),
        "status",
        F.when(paid, F.col("_next.id")).alias("pay_event_id"),
        F.when(paid, F.col("_next.ts")).alias("pay_ts"),
        F.when(~paid, plus("ts", within)).alias("timeout_ts"),
    )


ORDER_PAY_TIMEOUT_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
n AS (
  SELECT *, min(CASE WHEN event_type = 'pay' THEN (ts, event_id) END)
              OVER (PARTITION BY order_id ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM e),
c AS (SELECT *, np IS NOT NULL AND np[1] < ts + INTERVAL 15 MINUTE AS paid FROM n WHERE event_type = 'create')
SELECT order_id, user_id, event_id AS create_event_id, ts AS create_ts,
       CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN paid THEN np[2] END AS pay_event_id,
       CASE WHEN paid THEN np[1] END AS pay_ts,
       CASE WHEN NOT paid THEN ts + INTERVAL 15 MINUTE END AS timeout_ts
FROM c
"""


def unpaid_orders_by_hour(spark: SparkSession, base_dir: str, within: Duration = 15 * MINUTE) -> DataFrame:
    """Creations not paid within ``within``, counted by the hour they timed out."""
    t = order_pay_timeout(spark, base_dir, within).where(F.col("status") == "timeout")
    hour = ms_to_ts(floor_to(epoch_ms("timeout_ts"), HOUR))
    return t.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("timeouts"))


UNPAID_ORDERS_BY_HOUR_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
n AS (
  SELECT *, min(CASE WHEN event_type = 'pay' THEN (ts, event_id) END)
              OVER (PARTITION BY order_id ORDER BY ts, event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM e),
t AS (SELECT epoch_ms(ts + INTERVAL 15 MINUTE) AS ms FROM n
      WHERE event_type = 'create' AND NOT (np IS NOT NULL AND np[1] < ts + INTERVAL 15 MINUTE))
SELECT make_timestamp((ms - (((ms % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start, count(*) AS timeouts
FROM t GROUP BY 1
"""
