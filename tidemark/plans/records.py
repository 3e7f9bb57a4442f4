"""Per-record jobs over page views: renderings, sink payloads, derived columns.

Each sink job returns exactly the rows its store receives; the writers in
``tidemark.sinks`` deliver them from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import click_line
from tidemark.functions.sql_functions import register_hash_label
from tidemark.functions.timecols import SECOND, Duration, add_time_bucket_columns
from tidemark.sources.tables import read_table


def _views(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, base_dir, "page_views", columns)


def click_file_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page view as a readable text line (the rows a file sink writes)."""
    pv = _views(spark, base_dir, ["seq", "user_id", "url", "ts"])
    return pv.select("seq", click_line("user_id", "url", "ts").alias("line"))


_LINE_DUCK = """
  'Event{user=''' || coalesce(user_id, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
  || strftime(ts, '%Y-%m-%d %H:%M:%S') || '.'
  || coalesce(nullif(rtrim(lpad(CAST(((epoch_ms(ts) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0')
  || '}'"""

CLICK_FILE_SINK_SQL = f"SELECT seq, {_LINE_DUCK} AS line FROM page_views"


def click_kafka_sink(spark: SparkSession, base_dir: str, topic: str = "clicks") -> DataFrame:
    """Unkeyed messages for ``topic``: the UTF-8 text line of every page view."""
    pv = _views(spark, base_dir, ["seq", "user_id", "url", "ts"])
    return pv.select(
        "seq",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(click_line("user_id", "url", "ts"), "UTF-8").alias("value"),
    )


CLICK_KAFKA_SINK_SQL = f"""
SELECT seq, 'clicks' AS topic, CAST(NULL AS BLOB) AS key, encode({_LINE_DUCK}) AS value FROM page_views
"""


def click_jdbc_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``(user_id, url)`` rows a relational ``clicks`` table receives."""
    return _views(spark, base_dir, ["seq", "user_id", "url"])


CLICK_JDBC_SINK_SQL = "SELECT seq, user_id, url FROM page_views"


def latest_url_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the URL of the last delivery in arrival order (last write wins).

    ``max_by`` aggregates partially on every executor, so a hot user costs
    one row per task before the shuffle.
    """
    pv = _views(spark, base_dir, ["seq", "user_id", "url", "arrival_ts"]).where(F.col("user_id").isNotNull())
    last = F.max_by(F.struct("url", "seq"), F.struct("arrival_ts", "seq"))
    out = pv.groupBy("user_id").agg(last.alias("_l"))
    return out.select("user_id", F.col("_l.url").alias("url"), F.col("_l.seq").alias("seq"))


LATEST_URL_PER_USER_SQL = """
SELECT user_id, arg_max_null(url, (arrival_ts, seq)) AS url, arg_max_null(seq, (arrival_ts, seq)) AS seq
FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id
"""


def click_document_index(spark: SparkSession, base_dir: str, index: str = "clicks") -> DataFrame:
    """One-member JSON documents ``{user: url}`` keyed by the view's ``seq``."""
    pv = _views(spark, base_dir, ["seq", "user_id", "url"])
    doc = F.to_json(F.create_map(F.coalesce(F.col("user_id"), F.lit("null")), F.col("url")))
    return pv.select(F.col("seq").cast("string").alias("doc_id"), F.lit(index).alias("index"), doc.alias("doc"))


CLICK_DOCUMENT_INDEX_SQL = """
SELECT CAST(seq AS VARCHAR) AS doc_id, 'clicks' AS "index",
       CAST(json_object(coalesce(user_id, 'null'), url) AS VARCHAR) AS doc
FROM page_views
"""


def wide_column_cells(spark: SparkSession, base_dir: str, row_key: str = "rowkey", family: str = "info") -> DataFrame:
    """The cells left in one fixed row after putting every non-null URL."""
    urls = _views(spark, base_dir, ["url"]).where(F.col("url").isNotNull()).distinct()
    return urls.select(
        F.encode(F.lit(row_key), "UTF-8").alias("row_key"),
        F.encode(F.lit(family), "UTF-8").alias("family"),
        F.encode(F.col("url"), "UTF-8").alias("qualifier"),
        F.encode(F.lit("1"), "UTF-8").alias("value"),
    )


WIDE_COLUMN_CELLS_SQL = """
SELECT DISTINCT encode('rowkey') AS row_key, encode('info') AS family, encode(url) AS qualifier, encode('1') AS value
FROM page_views WHERE url IS NOT NULL
"""


def hash_label_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view's user labelled by a registered SQL function with its string hash."""
    _views(spark, base_dir, ["seq", "user_id"]).createOrReplaceTempView("page_views")
    fn = register_hash_label(spark)
    return spark.sql(f"SELECT seq, {fn}(user_id) AS label FROM page_views")


def time_bucket_columns(spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, delay: Duration = 10 * SECOND) -> DataFrame:
    """Epoch milliseconds, aligned bucket bounds and a deadline for each view."""
    pv = _views(spark, base_dir, ["seq", "ts"])
    return add_time_bucket_columns(pv, "ts", size, delay).select("seq", "ts_ms", "bucket_start", "bucket_end", "deadline")


TIME_BUCKET_COLUMNS_SQL = """
SELECT seq, epoch_ms(ts) AS ts_ms,
       make_timestamp((epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) * 1000) AS bucket_start,
       make_timestamp((epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) + 10000) * 1000) AS bucket_end,
       ts + INTERVAL 10 SECOND AS deadline
FROM page_views
"""


def dedup_retried_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of every event id, with its number of deliveries."""
    pv = _views(spark, base_dir, ["seq", "event_id", "user_id", "url", "ts", "arrival_ts", "dwell_ms"])
    first = F.min_by(F.struct("seq", "arrival_ts", "user_id", "url", "ts", "dwell_ms"), F.struct("arrival_ts", "seq"))
    out = pv.groupBy("event_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
    return out.select(
        "event_id",
        *[F.col(f"_f.{c}").alias(c) for c in ["seq", "arrival_ts", "user_id", "url", "ts", "dwell_ms"]],
        "deliveries",
    )


DEDUP_RETRIED_VIEWS_SQL = """
SELECT event_id, arg_min_null(seq, (arrival_ts, seq)) AS seq, arg_min_null(arrival_ts, (arrival_ts, seq)) AS arrival_ts,
       arg_min_null(user_id, (arrival_ts, seq)) AS user_id, arg_min_null(url, (arrival_ts, seq)) AS url,
       arg_min_null(ts, (arrival_ts, seq)) AS ts, arg_min_null(dwell_ms, (arrival_ts, seq)) AS dwell_ms,
       count(*) AS deliveries
FROM page_views GROUP BY event_id
"""
