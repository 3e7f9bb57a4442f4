"""Continuous reports whose exceptions land apart from their regular rows.

Each report is one query that writes below ``path`` a folder per output: late views,
orders that timed out, payments that one side lacks, runs of failed logins. Two rankings
work the same way: the top keys of each window, and the leader after every row. Every
micro-batch has folders of its own, which a repeated batch writes anew; so a restart from
the same ``checkpoint`` neither loses nor repeats rows. With ``available_now`` a
report ends with the input at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timecols import Duration, epoch_ms, floor_to, ms_to_ts, plus, to_ms
from tidemark.operators.ordered import running
from tidemark.operators.reconcile import LEFT_ALONE, MATCHED, RIGHT_ALONE
from tidemark.operators.running import standing, with_leader
from tidemark.operators.watermarks import bounded_watermarks, window_late_flag
from tidemark.operators.windows import top_n
from tidemark.streaming.jobs import _interval, start_batches, window_counts_stream, write_batch_outputs, write_outputs
from tidemark.streaming.state import consecutive_stream, pay_timeout_stream, reconcile_stream, running_count_stream


def flag_late_rows(batch: DataFrame, batch_id: int, order: list[str], ts: str, size: Duration, delay: Duration, seen: str) -> DataFrame:
    """A micro-batch with ``window_start``, ``wm_before`` and ``is_late`` of each row, as if all rows had come one by one.

    The watermark carries on from the latest ``ts`` of all earlier batches, which is kept
    below the folder ``seen``.
    """
    spark, s = batch.sparkSession, to_ms(size)
    before = spark.read.schema("latest timestamp").parquet(f"{seen}/after={batch_id - 1}").head()[0] if batch_id else None
    latest = batch.agg(F.greatest(F.max(ts), F.lit(before).cast("timestamp")).alias("latest"))
    latest.write.mode("overwrite").parquet(f"{seen}/after={batch_id}")
    carried = plus(F.lit(before).cast("timestamp"), -to_ms(delay) - 1)
    rows = bounded_watermarks(batch, order, ts, delay).withColumn("wm_before", F.greatest("wm_before", carried)).drop("wm_after")
    start = floor_to(epoch_ms(ts), s)
    return rows.withColumn("window_start", ms_to_ts(start)).withColumn("is_late", window_late_flag(start, s))


def report_top_keys(stream: DataFrame, path: str, checkpoint: str, ts: str, key: str, size: Duration, slide: Duration, delay: Duration, n: int, available_now: bool = False) -> StreamingQuery:
    """``top``: the ``n`` keys with most rows per sliding window, once the watermark closes it; ties by key.

    All counts of a window come in the micro-batch in which it closes, where they are
    ranked as a table: every task passes on its first ``n`` keys of a window at most,
    and the ranking merges those.
    """
    counts = window_counts_stream(stream.where(F.col(key).isNotNull()), ts, [key], size, delay, slide)

    def each(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_start"], [F.col("cnt").desc(), F.col(key)], n)
        write_batch_outputs(ranked, {"top": F.lit(True)}, path, batch_id)

    return start_batches(counts, each, checkpoint, available_now)


def report_leader(stream: DataFrame, path: str, checkpoint: str, key: str, order: list[str], available_now: bool = False) -> StreamingQuery:
    """``leaders``: every row with the key that has most rows after it (``leader``, ``leader_cnt``); ties go to the key that got there last.

    Counts per key are state of the stream. The best standing so far is one row, which
    each micro-batch takes over from the one before, below ``path/_best``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark, best = batch.sparkSession, f"{path.rstrip('/')}/_best"
        rows = running(batch, [], order, {"_lead": ("max", standing(key, order))})
        kind = rows.schema["_lead"].dataType
        before = spark.read.schema(T.StructType([T.StructField("best", kind)])).parquet(f"{best}/after={batch_id - 1}").head()[0] if batch_id else None
        carried = F.struct(*(F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(before, kind))) if before else F.lit(None).cast(kind)
        rows = rows.withColumn("_lead", F.greatest("_lead", carried)).persist()
        rows.agg(F.greatest(F.max("_lead"), carried).alias("best")).write.mode("overwrite").parquet(f"{best}/after={batch_id}")
        write_batch_outputs(with_leader(rows).drop("_cnt"), {"leaders": F.lit(True)}, path, batch_id)
        rows.unpersist()

    return start_batches(running_count_stream(stream.where(F.col(key).isNotNull()), key, order, "_cnt"), each, checkpoint, available_now)


def report_late_views(
    views: DataFrame, path: str, checkpoint: str, size: Duration, delay: Duration, order: tuple[str, ...] = ("arrival_ts", "seq"), available_now: bool = False
) -> StreamingQuery:
    """``late``: views whose window the watermark had closed when they arrived; ``on_time``: all others."""

    def each(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_late_rows(batch, batch_id, list(order), "ts", size, delay, f"{path.rstrip('/')}/_seen")
        write_batch_outputs(flagged, {"late": F.col("is_late"), "on_time": ~F.col("is_late")}, path, batch_id)

    return start_batches(views, each, checkpoint, available_now)


def report_order_payments(events: DataFrame, path: str, checkpoint: str, within: Duration, delay: Duration, available_now: bool = False) -> StreamingQuery:
    """``paid``: orders paid in time; ``timeouts``: those that were not, once the watermark passes their deadline."""
    outcomes = pay_timeout_stream(events.withWatermark("ts", _interval(delay)), to_ms(within))
    return write_outputs(outcomes, {"paid": F.col("status") == "paid", "timeouts": F.col("status") == "timeout"}, path, checkpoint, available_now)


def reconcile_streams(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, wait: Duration, delay: Duration) -> DataFrame:
    """Two sources of records, each read as a stream of its own, reconciled per key.

    Columns and rows are those of :func:`tidemark.operators.reconcile.reconcile`. The sources may
    run apart: records wait until the watermarks of both have passed them.
    """
    side = lambda df, n, rid: df.withWatermark("ts", _interval(delay)).select(key, F.lit(n).alias("side"), F.col(rid).cast("long").alias("rid"), "ts")
    found = reconcile_stream(side(left, 0, left_id).unionByName(side(right, 1, right_id)), key, to_ms(wait))
    is_left, is_matched = F.col("side") == 0, F.col("status") == "matched"
    return found.select(
        key,
        F.when(is_left, F.col("rid")).otherwise(F.col("other_rid")).alias(left_id),
        F.when(is_left, F.col("ts")).otherwise(F.col("other_ts")).alias("left_ts"),
        F.when(is_left, F.col("other_rid")).otherwise(F.col("rid")).alias(right_id),
        F.when(is_left, F.col("other_ts")).otherwise(F.col("ts")).alias("right_ts"),
        F.when(is_matched, MATCHED).when(is_left, LEFT_ALONE).otherwise(RIGHT_ALONE).alias("status"),
    )


def report_unmatched_payments(app: DataFrame, provider: DataFrame, path: str, checkpoint: str, wait: Duration, delay: Duration, available_now: bool = False) -> StreamingQuery:
    """``matched``: payments that app and provider both recorded; ``alerts``: those that only one of them did."""
    found = reconcile_streams(app, provider, "order_id", "pay_id", "txn_id", wait, delay)
    return write_outputs(found, {"matched": F.col("status") == MATCHED, "alerts": F.col("status") != MATCHED}, path, checkpoint, available_now)


def report_failed_logins(logins: DataFrame, path: str, checkpoint: str, delay: Duration, n: int = 3, available_now: bool = False) -> StreamingQuery:
    """``alerts``: ``n`` failed logins of a user in a row, in order of event time once the watermark has passed them."""
    known = logins.where(F.col("user_id").isNotNull()).withColumn("_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    runs = consecutive_stream(known.withWatermark("ts", _interval(delay)), "user_id", "ts", "login_id", "_fail", n)
    alerts = runs.select("user_id", F.col("ids").alias("login_ids"), F.col("times").alias("fail_ts"))
    return write_outputs(alerts, {"alerts": F.lit(True)}, path, checkpoint, available_now)
