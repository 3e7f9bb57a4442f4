"""How visitors move through the shop: sessions, page moves, searches, funnels and returning users.

Rows of one user are compared with the rows before or after them by running aggregates
(see :mod:`tidemark.operators.ordered`), so an account with a large share of all views
is spread over all tasks. Retried deliveries of a view count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import HOUR, MINUTE, Duration, plus, utc_date
from tidemark.operators.ordered import running
from tidemark.sources.tables import read_table

SEARCH, PRODUCT = "./search?q=", "./prod?id="


def _first_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """``seq``, ``user_id``, ``url`` and ``ts`` of each view with a user, as first delivered."""
    views = read_table(spark, base_dir, "page_views", ["event_id", "arrival_ts", "seq", "user_id", "url", "ts"])
    first = views.groupBy("event_id").agg(F.min(F.struct("arrival_ts", "seq", "user_id", "url", "ts")).alias("v"))
    return first.select("v.seq", "v.user_id", "v.url", "v.ts").where("user_id is not null")


_VIEWS_DUCK = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, seq) AS d FROM page_views)
  WHERE d = 1 AND user_id IS NOT NULL)
"""


def latest_mark(rows: DataFrame, marks: DataFrame, key: str, row_ts: str, mark_ts: str, mark: Column) -> DataFrame:
    """Each of ``rows`` with the greatest ``mark`` of its key at or before its time (null if none), as ``mark``."""
    kind = marks.select(mark.alias("m")).schema["m"].dataType
    held = F.struct(*rows.columns)
    both = marks.select(key, F.col(mark_ts).alias("_t"), F.lit(0).alias("_kind"), mark.alias("_mark"), F.lit(None).cast(rows.select(held.alias("h")).schema["h"].dataType).alias("_row"))
    both = both.unionByName(rows.select(key, F.col(row_ts).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(kind).alias("_mark"), held.alias("_row")))
    seen = running(both, [key], ["_t", "_kind"], {"mark": ("max", F.col("_mark"))})
    return seen.where("_kind = 1").select("_row.*", "mark")


def session_conversion(spark: SparkSession, base_dir: str, gap: Duration = 30 * MINUTE) -> DataFrame:
    """Browsing sessions with entry and exit page and the orders created and paid from them.

    A session ends with the last view before a pause longer than ``gap``; an order belongs to it
    if the user created it from its start until ``gap`` after its end.
    """
    order = ["ts", "seq"]
    views = running(_first_deliveries(spark, base_dir), ["user_id"], order, {"_before": ("max", F.col("ts"))}, exclusive=True, keep_keys=True)
    starts = F.when(F.col("_before").isNull() | (F.col("ts") > plus("_before", gap)), F.col("ts"))
    placed = running(views, ["user_id"], order, {"session_start": ("max", starts)}, bucketed=True)
    view = F.struct("ts", "seq", "url")
    sessions = placed.groupBy("user_id", "session_start").agg(F.max("ts").alias("session_end"), F.count("*").alias("views"), F.min(view)["url"].alias("entry_url"), F.max(view)["url"].alias("exit_url"))

    events = read_table(spark, base_dir, "order_events", ["user_id", "order_id", "event_type", "ts"])
    created = events.where("event_type = 'create' and user_id is not null").select("user_id", "order_id", "ts")
    during = latest_mark(created, sessions, "user_id", "ts", "session_start", F.struct("session_start", "session_end"))
    during = during.where(F.col("ts") <= plus("mark.session_end", gap)).select("user_id", "mark.session_start", "order_id").distinct()
    paid = events.where("event_type = 'pay'").select("order_id", F.lit(1).alias("paid")).distinct()
    orders = during.join(paid, "order_id", "left").groupBy("user_id", "session_start").agg(F.count("*").alias("orders"), F.count("paid").alias("paid_orders"))
    return sessions.join(orders, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", "views", "entry_url", "exit_url", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "paid_orders"))
    )


SESSION_CONVERSION_SQL = (
    _VIEWS_DUCK
    + """,
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM v),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, seq) AS s FROM b),
e AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views,
         list(url ORDER BY ts, seq)[1] AS entry_url, list(url ORDER BY ts, seq)[-1] AS exit_url
  FROM n GROUP BY user_id, s)
SELECT e.user_id, session_start, session_end, views, entry_url, exit_url, count(DISTINCT o.order_id) AS orders, count(DISTINCT p.order_id) AS paid_orders
FROM e LEFT JOIN order_events o ON o.event_type = 'create' AND o.user_id = e.user_id AND o.ts BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
LEFT JOIN (SELECT DISTINCT order_id FROM order_events WHERE event_type = 'pay') p ON p.order_id = o.order_id
GROUP BY ALL
"""
)


def page_transitions(spark: SparkSession, base_dir: str, gap: Duration = 30 * MINUTE) -> DataFrame:
    """For every page, which pages visitors open next within ``gap``, how often, and which share of its moves that is."""
    views = _first_deliveries(spark, base_dir).where("url is not null")
    view = F.struct("ts", "seq", "url")
    moves = running(views, ["user_id"], ["ts", "seq"], {"_before": ("max", view)}, exclusive=True).where(F.col("ts") <= plus("_before.ts", gap))
    by_user = moves.groupBy(F.col("_before.url").alias("from_url"), F.col("url").alias("to_url"), "user_id").agg(F.count("*").alias("n"))
    pairs = by_user.groupBy("from_url", "to_url").agg(F.sum("n").alias("moves"), F.count("*").alias("users"))
    totals = pairs.groupBy("from_url").agg(F.sum("moves").alias("_all"))
    return pairs.join(totals, "from_url").select("from_url", "to_url", "moves", "users", (F.col("moves") / F.col("_all")).alias("share"))


PAGE_TRANSITIONS_SQL = (
    _VIEWS_DUCK
    + """,
m AS (
  SELECT user_id, url AS from_url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts
  FROM v WHERE url IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT from_url, to_url, count(*) AS moves, count(DISTINCT user_id) AS users FROM m WHERE next_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_url) AS share FROM c
"""
)


def search_success(spark: SparkSession, base_dir: str, within: Duration = 30 * MINUTE) -> DataFrame:
    """How often visitors search for each term, and how often they then open a product before they search again."""
    views = _first_deliveries(spark, base_dir).where(F.col("url").startswith(SEARCH) | F.col("url").startswith(PRODUCT))
    following = F.struct("ts", "seq", F.col("url").startswith(PRODUCT).alias("product"))
    seen = running(views, ["user_id"], ["ts", "seq"], {"_next": ("min", following)}, exclusive=True, descending=True)
    term = F.lower(F.trim(F.replace(F.substring_index(F.substr("url", F.lit(len(SEARCH) + 1)), "&", 1), F.lit("+"), F.lit(" "))))
    found = F.coalesce(F.col("_next.product") & (F.col("_next.ts") <= plus("ts", within)), F.lit(False))
    searches = seen.where(F.col("url").startswith(SEARCH)).select(term.alias("term"), "user_id", found.cast("int").alias("found"))
    by_user = searches.groupBy("term", "user_id").agg(F.count("*").alias("n"), F.sum("found").alias("found"))
    terms = by_user.groupBy("term").agg(F.sum("n").alias("searches"), F.count("*").alias("users"), F.sum("found").alias("successes"))
    return terms.withColumn("rate", F.col("successes") / F.col("searches"))


SEARCH_SUCCESS_SQL = (
    _VIEWS_DUCK
    + """,
s AS (
  SELECT *, starts_with(url, './search?q=') AS searches, lead(url) OVER w AS next_url, lead(ts) OVER w AS next_ts
  FROM v WHERE starts_with(url, './search?q=') OR starts_with(url, './prod?id=') WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
t AS (
  SELECT lower(trim(replace(split_part(url[12:], '&', 1), '+', ' '))) AS term, user_id,
         coalesce(starts_with(next_url, './prod?id=') AND next_ts - ts <= INTERVAL 30 MINUTE, false) AS found
  FROM s WHERE searches)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users, count(*) FILTER (found) AS successes, count(*) FILTER (found) / count(*) AS rate
FROM t GROUP BY term
"""
)


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the users first seen on each day, how many came back on every later day."""
    views = read_table(spark, base_dir, "page_views", ["user_id", "ts"]).where("user_id is not null")
    active = views.select("user_id", utc_date("ts").alias("day")).distinct()
    # A user has one row per day here, so no group is large.
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("active_users"))
    sizes = counts.where("days_after = 0").select("cohort_day", F.col("active_users").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select("cohort_day", "days_after", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("rate"))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM page_views WHERE user_id IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM a),
n AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS active_users FROM c GROUP BY ALL)
SELECT cohort_day, days_after, first_value(active_users) OVER w AS cohort_size, active_users, active_users / first_value(active_users) OVER w AS rate
FROM n WINDOW w AS (PARTITION BY cohort_day ORDER BY days_after)
"""


def purchase_funnel(spark: SparkSession, base_dir: str, steps: tuple[str, ...] = ("login", "cart", "pay"), within: Duration = HOUR) -> DataFrame:
    """Per day, how many attempts that began with the first step led on to each further step in time.

    Steps are looked up backwards: every action learns when the next step after it came and,
    through that, when the steps after that one did.
    """
    rows = read_table(spark, base_dir, "user_actions", ["action_id", "user_id", "action", "ts"]).where("user_id is not null and action is not null")
    for k in range(len(steps) - 1, 0, -1):
        later = [f"t{i}" for i in range(k + 1, len(steps))]
        reached = F.when(F.col("action") == steps[k], F.struct("ts", "action_id", *later))
        found = running(rows, ["user_id"], ["ts", "action_id"], {"_next": ("min", reached)}, exclusive=True, descending=True, bucketed=k < len(steps) - 1, keep_keys=True)
        rows = found.select(*(c for c in found.columns if c not in ("_next", *later)), F.col("_next.ts").alias(f"t{k}"), *(F.col(f"_next.{c}").alias(c) for c in later))
    in_time = [F.lit(1), *(F.when(F.col(f"t{k}") <= plus("ts", within), 1).otherwise(0) for k in range(1, len(steps)))]
    by_user = rows.where(F.col("action") == steps[0]).groupBy(utc_date("ts").alias("day"), "user_id").agg(*(F.sum(x).alias(f"n{k}") for k, x in enumerate(in_time)))
    days = by_user.groupBy("day").agg(*(F.struct(F.lit(k + 1).alias("step_no"), F.lit(step).alias("step"), F.sum(f"n{k}").alias("attempts"), F.count_if(F.col(f"n{k}") > 0).alias("users")).alias(f"s{k}") for k, step in enumerate(steps)))
    return days.select("day", F.col("s0.attempts").alias("_all"), F.explode(F.array(*(f"s{k}" for k in range(len(steps))))).alias("s")).select("day", "s.*", (F.col("s.attempts") / F.col("_all")).alias("rate"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT * FROM user_actions WHERE user_id IS NOT NULL AND action IS NOT NULL),
p AS (SELECT *, min(CASE WHEN action = 'pay' THEN ts END) OVER (PARTITION BY user_id ORDER BY ts, action_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_ts FROM a),
c AS (
  SELECT *, min(CASE WHEN action = 'cart' THEN {'ts': ts, 'id': action_id, 'pay_ts': pay_ts} END)
              OVER (PARTITION BY user_id ORDER BY ts, action_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cart
  FROM p),
l AS (
  SELECT CAST(ts AS DATE) AS day, user_id, unnest([1, 2, 3]) AS step_no,
         unnest([true, coalesce(cart.ts - ts <= INTERVAL 1 HOUR, false), coalesce(cart.pay_ts - ts <= INTERVAL 1 HOUR, false)]) AS reached
  FROM c WHERE action = 'login')
SELECT day, step_no, ['login', 'cart', 'pay'][step_no] AS step, count(*) FILTER (reached) AS attempts, count(DISTINCT user_id) FILTER (reached) AS users,
       count(*) FILTER (reached) / count(*) AS rate
FROM l GROUP BY day, step_no
"""
