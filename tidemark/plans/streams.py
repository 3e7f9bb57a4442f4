"""Jobs that run as streams over a replay of the page-view log.

Each job replays ``page_views`` in arrival order as a folder of files (one
slice per micro-batch), runs a Structured Streaming query over it to the
end of the input, and returns the resulting table. Work folders are created
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import HOUR, SECOND, Duration, epoch_ms, ms_to_ts, plus, to_ms
from tidemark.session import checkpoint_dir
from tidemark.sinks.stores import chunk_rows
from tidemark.sinks.upsert import merge_counts, read_counts
from tidemark.sources.tables import TABLE_COLUMNS, read_table, table_path
from tidemark.streaming.jobs import as_sql_view
from tidemark.streaming.reports import flag_late_rows
from tidemark.streaming.sources import replay_slices, table_stream

REPLAY_SLICES = 4


def _work_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _replay_views(spark: SparkSession, base_dir: str, work: str, slices: int, each: Callable[[DataFrame, int], None]) -> None:
    """Stream ``page_views`` in arrival order through ``each(batch, batch_id)``, one slice per micro-batch."""
    pv = read_table(spark, base_dir, "page_views", TABLE_COLUMNS["page_views"])
    for _ in replay_slices(pv, ["arrival_ts", "seq"], f"{work}/landing", slices):
        writer = table_stream(spark, f"{work}/landing", pv.schema).writeStream.foreachBatch(each)
        writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def project_url_user(spark: SparkSession, base_dir: str, delay: Duration = 5 * SECOND) -> DataFrame:
    """The view stream exposed to SQL with its event time, projected to ``url`` then the user.

    The stream appends the rows of all landed views to a table and ends.
    """
    work = _work_dir(spark, "projected-views")
    schema = read_table(spark, base_dir, "page_views", TABLE_COLUMNS["page_views"]).schema
    as_sql_view(table_stream(spark, table_path(base_dir, "page_views"), schema), "page_view_stream", "ts", delay)
    projected = spark.sql("SELECT seq, url, user_id FROM page_view_stream")
    writer = projected.writeStream.outputMode("append").option("checkpointLocation", f"{work}/checkpoint")
    writer.trigger(availableNow=True).format("parquet").start(f"{work}/out").awaitTermination()
    return spark.read.schema(projected.schema).parquet(f"{work}/out")


PROJECT_URL_USER_SQL = "SELECT seq, url, user_id FROM page_views"


def streaming_late_dropping_counts(
    spark: SparkSession,
    base_dir: str,
    size: Duration = 10 * SECOND,
    delay: Duration = 5 * SECOND,
    slices: int = REPLAY_SLICES,
) -> DataFrame:
    """Live per-user window counts from a stream behind a watermark.

    A row whose window the watermark had closed when the row arrived is
    dropped. Each micro-batch carries on from the latest event time that the
    ones before it saw, and adds its counts as a folder of its own, which a
    repeated batch writes anew; so neither restarts nor the size of
    micro-batches change the result.
    """
    work = _work_dir(spark, "late-dropping-counts")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = flag_late_rows(batch.select("arrival_ts", "seq", "user_id", "ts"), batch_id, ["arrival_ts", "seq"], "ts", size, delay, f"{work}/seen")
        counted = rows.where(~F.col("is_late") & F.col("user_id").isNotNull()).groupBy("user_id", "window_start")
        counted.agg(F.count("*").alias("cnt")).write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    _replay_views(spark, base_dir, work, slices, each)
    counts = spark.read.schema("user_id string, window_start timestamp, cnt long").parquet(f"{work}/out").groupBy("user_id", "window_start")
    return counts.agg(F.sum("cnt").alias("cnt")).select("user_id", "window_start", plus(F.col("window_start"), size).alias("window_end"), "cnt")


def hourly_url_counts_upsert(
    spark: SparkSession, base_dir: str, size: Duration = HOUR, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Views per URL and hour, merged into a table micro-batch by micro-batch.

    Each batch's counts are merged on (url, hour); late rows update old
    hours, and a replayed batch leaves the table unchanged.
    """
    work = _work_dir(spark, "hourly-url-counts")
    target = f"{work}/table"
    s = to_ms(size)

    def each(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(epoch_ms("ts") / F.lit(s)).cast("long").alias("hour_key")
        rows = batch.where(F.col("url").isNotNull()).select("url", hour, F.lit(1).cast("long").alias("cnt"))
        merge_counts(target, rows, ["url", "hour_key"], "cnt", "hour_key", batch_id)

    _replay_views(spark, base_dir, work, slices, each)
    table = read_counts(spark, target)
    return table.select("url", ms_to_ts(F.col("hour_key").cast("long") * F.lit(s).cast("long")).alias("hour_start"), "cnt")


HOURLY_URL_COUNTS_UPSERT_SQL = """
WITH b AS (
  SELECT url, epoch_ms(ts) - (((epoch_ms(ts) % 3600000) + 3600000) % 3600000) AS h FROM page_views WHERE url IS NOT NULL)
SELECT url, make_timestamp(h * 1000) AS hour_start, count(*) AS cnt FROM b GROUP BY url, h
"""


def buffered_chunk_sink(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Page views numbered into delivery chunks of ``size`` rows in arrival order.

    Every chunk is full except the last; :func:`tidemark.sinks.stores.deliver_chunks`
    sends each chunk as one call keyed by its id, so a redelivery after a
    restart replaces rather than repeats it.
    """
    pv = read_table(spark, base_dir, "page_views", ["seq", "arrival_ts", "user_id", "url", "ts"])
    chunked = chunk_rows(pv, ["arrival_ts", "seq"], size)
    return chunked.select("seq", "chunk_id", "chunk_pos", "user_id", "url", "ts")


BUFFERED_CHUNK_SINK_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY arrival_ts, seq) - 1 AS p FROM page_views)
SELECT seq, CAST(p // 10 AS BIGINT) AS chunk_id, CAST(p % 10 + 1 AS INTEGER) AS chunk_pos, user_id, url, ts FROM o
"""
