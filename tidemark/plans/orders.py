"""Orders across systems: a ledger of what each system knows, and orders that follow suspicious logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import HOUR, Duration, plus
from tidemark.operators.patterns import POS, RUN, failure_runs
from tidemark.plans.journeys import latest_mark
from tidemark.session import checkpoint
from tidemark.sources.tables import distinct_order_events, read_table


def order_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order from its events, the app's payments and the provider's notices.

    ``agree`` is false where the three disagree about whether the order was paid.
    """
    events = distinct_order_events(read_table(spark, base_dir, "order_events", ["event_id", "order_id", "event_type", "ts"]))
    app = read_table(spark, base_dir, "app_payments", ["order_id", "ts"])
    provider = read_table(spark, base_dir, "provider_payments", ["order_id", "status", "ts"])
    rows = events.select("order_id", F.concat(F.lit("event "), "event_type").alias("what"), "ts")
    rows = rows.unionByName(app.select("order_id", F.lit("app").alias("what"), "ts")).unionByName(provider.select("order_id", F.concat(F.lit("notice "), "status").alias("what"), "ts"))
    first = lambda what: F.min(F.when(F.col("what") == what, F.col("ts")))
    ledger = rows.groupBy("order_id").agg(
        first("event create").alias("created_ts"),
        first("event pay").alias("paid_ts"),
        first("event cancel").alias("cancelled_ts"),
        F.count_if(F.col("what") == "event modify").alias("modifications"),
        first("app").alias("app_ts"),
        first("notice success").alias("provider_ts"),
        F.bool_or(F.col("what") == "notice refunded").alias("refunded"),
    )
    known = [F.col(c).isNotNull() for c in ("paid_ts", "app_ts", "provider_ts")]
    return ledger.withColumn("agree", (known[0] == known[1]) & (known[1] == known[2]))


ORDER_LEDGER_SQL = """
WITH e AS (
  SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_ts, min(ts) FILTER (event_type = 'pay') AS paid_ts,
         min(ts) FILTER (event_type = 'cancel') AS cancelled_ts, count(DISTINCT event_id) FILTER (event_type = 'modify') AS modifications
  FROM order_events GROUP BY order_id),
a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments GROUP BY order_id),
p AS (SELECT order_id, min(ts) FILTER (status = 'success') AS provider_ts, bool_or(status = 'refunded') AS refunded FROM provider_payments GROUP BY order_id)
SELECT order_id, created_ts, paid_ts, cancelled_ts, coalesce(modifications, 0) AS modifications, app_ts, provider_ts, coalesce(refunded, false) AS refunded,
       (paid_ts IS NULL) = (app_ts IS NULL) AND (app_ts IS NULL) = (provider_ts IS NULL) AS agree
FROM e FULL JOIN a USING (order_id) FULL JOIN p USING (order_id)
"""


def takeover_orders(spark: SparkSession, base_dir: str, fails: int = 3, within: Duration = HOUR) -> DataFrame:
    """Orders created soon after a login that succeeded right after several failures, which hints at a taken-over account."""
    logins = read_table(spark, base_dir, "logins", ["login_id", "user_id", "ip_address", "event_type", "ts"]).where("user_id is not null")
    runs = checkpoint(failure_runs(logins, "user_id", ["ts", "login_id"], F.col("event_type") == "fail"))
    before = runs.where(F.col(RUN) >= fails).select("user_id", (F.col(POS) + 1).alias(POS), F.col(RUN).alias("failures"))
    suspicious = runs.where("event_type = 'success'").drop(RUN).join(before, ["user_id", POS])
    events = distinct_order_events(read_table(spark, base_dir, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"]))
    created = events.where("event_type = 'create' and user_id is not null").select(F.col("event_id").alias("create_event_id"), "order_id", "user_id", F.col("ts").alias("create_ts"))
    login = F.struct(F.col("ts").alias("login_ts"), "login_id", "ip_address", "failures")
    flagged = latest_mark(created, suspicious, "user_id", "create_ts", "ts", login).where(F.col("create_ts") < plus("mark.login_ts", within))
    return flagged.select("create_event_id", "order_id", "user_id", "create_ts", "mark.login_id", "mark.login_ts", "mark.ip_address", "mark.failures")


TAKEOVER_ORDERS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, login_id) AS pos FROM logins WHERE user_id IS NOT NULL),
r AS (
  SELECT *, pos - 1 - coalesce(max(CASE WHEN event_type = 'fail' THEN NULL ELSE pos END) OVER (
              PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures
  FROM o),
s AS (SELECT * FROM r WHERE event_type = 'success' AND failures >= 3),
c AS (SELECT DISTINCT event_id, order_id, user_id, ts FROM order_events WHERE event_type = 'create')
SELECT c.event_id AS create_event_id, c.order_id, c.user_id, c.ts AS create_ts, s.login_id, s.ts AS login_ts, s.ip_address, s.failures
FROM c JOIN s ON s.user_id = c.user_id AND s.ts <= c.ts AND c.ts < s.ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY s.ts DESC, s.login_id DESC) = 1
"""
