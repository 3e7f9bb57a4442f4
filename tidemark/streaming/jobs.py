"""Streaming forms of the jobs, on Structured Streaming's built-in operators.

Windows use ``withWatermark`` and emit in ``append`` mode once closed (or in
``update`` mode for live counts); stream-stream joins bound their state with
watermarks on both sides; exactly-once file outputs write each micro-batch
into a folder named after its batch id, so a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timecols import Duration, plus, to_ms
from tidemark.operators.text import parse_click_lines, token_occurrences
from tidemark.sources.text import number_lines
from tidemark.streaming.state import running_count_stream


def _interval(d: Duration) -> str:
    return f"{to_ms(d)} milliseconds"


def word_count_stream(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Running count per word, one row per occurrence, kept across restarts."""
    occ = token_occurrences(lines, id_col, line_col)
    return running_count_stream(occ, "word", [id_col, "pos"], "cnt")


def window_counts_stream(
    stream: DataFrame, ts: str, keys: list[str], size: Duration, delay: Duration, slide: Duration | None = None
) -> DataFrame:
    """Rows per key and event-time window behind a bounded-disorder watermark.

    In ``append`` mode each window is emitted once, when the watermark
    passes its end; rows that arrive after that are dropped.
    """
    w = F.window(ts, _interval(size), _interval(slide)) if slide else F.window(ts, _interval(size))
    counted = stream.withWatermark(ts, _interval(delay)).groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "cnt"
    )


def unique_keys_stream(stream: DataFrame, ts: str, key: str, size: Duration, delay: Duration) -> DataFrame:
    """Exact number of distinct non-null keys per tumbling window, once the window closes.

    The first stateful step passes each key once per window, the second counts what
    is passed. State is one row per key and window, spread over all tasks; no window
    is ever held as a set.
    """
    placed = stream.where(F.col(key).isNotNull()).withWatermark(ts, _interval(delay)).select(F.window(ts, _interval(size)).alias("window"), key)
    counted = placed.dropDuplicates(["window", key]).groupBy("window").agg(F.count("*").alias("uv"))
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "uv")


def interval_join_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower: Duration,
    upper: Duration,
    left_delay: Duration,
    right_delay: Duration,
) -> DataFrame:
    """Stream-stream interval join; the time bounds plus both watermarks let
    Spark drop join state that no future row can match."""
    lw = left.withWatermark(left_ts, _interval(left_delay)).alias("l")
    rw = right.withWatermark(right_ts, _interval(right_delay)).withColumnRenamed(key, "_rkey").alias("r")
    cond = (
        (F.col(key) == F.col("_rkey"))
        & (F.col(right_ts) >= plus(F.col(left_ts), lower))
        & (F.col(right_ts) <= plus(F.col(left_ts), upper))
    )
    return lw.join(rw, cond).drop("_rkey")


def dedup_stream(stream: DataFrame, key: str, event_ts: str | None = None, delay: Duration | None = None) -> DataFrame:
    """Drop repeats of ``key`` across micro-batches and restarts.

    With ``event_ts`` and ``delay``, state is kept only while a repeat can
    still arrive within the watermark; without them every key seen stays in
    state.
    """
    if event_ts and delay is not None:
        return stream.withWatermark(event_ts, _interval(delay)).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])


def as_sql_view(stream: DataFrame, name: str, ts: str | None = None, delay: Duration | None = None) -> None:
    """Register a stream as a SQL view, with an event-time column when given."""
    if ts and delay is not None:
        stream = stream.withWatermark(ts, _interval(delay))
    stream.createOrReplaceTempView(name)


def start_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Run ``each(batch, batch_id)`` for every micro-batch, to the end of the input at hand with ``available_now``."""
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_batch_outputs(batch: DataFrame, outputs: dict[str, Column], path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch that meet each condition to ``path/<name>/batch=<id>``, replacing them on replay."""
    batch = batch.persist()
    for name, condition in outputs.items():
        batch.where(condition).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}/batch={batch_id}")
    batch.unpersist()


def write_outputs(stream: DataFrame, outputs: dict[str, Column], path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write the rows that meet each condition to a folder of their own, ``path/<name>``.

    This keeps late rows, timeouts, unmatched payments or alerts apart from the
    regular reports. The stream runs once for all outputs, and a restart from
    ``checkpoint`` neither loses nor repeats rows.
    """
    return start_batches(stream, lambda batch, batch_id: write_batch_outputs(batch, outputs, path, batch_id), checkpoint, available_now)


def ingest_logs(logs: DataFrame, clicks_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Parse collector log lines into a click table and a quarantine folder.

    ``logs`` comes from :func:`tidemark.streaming.sources.log_file_stream`. Each micro-batch
    writes both outputs into folders named after its batch id, replacing
    them on replay, so a restart from ``checkpoint`` neither loses nor
    repeats lines.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(number_lines(batch), "line").persist()
        valid = parsed.where(F.col("error").isNull()).select("file_name", "line_no", "user_id", "url", "ts")
        bad = parsed.where(F.col("error").isNotNull()).select("file_name", "line_no", "line", "error")
        valid.write.mode("overwrite").parquet(f"{clicks_path.rstrip('/')}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        parsed.unpersist()

    return logs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()


def to_batch_folders(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch's output to ``path/batch=<id>``, replacing it on replay.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running, triggered ``every`` interval when given.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def cumulate_stream(
    stream: DataFrame, ts: str, keys: list[str], step: Duration, size: Duration, delay: Duration, count_col: str | None = None
) -> DataFrame:
    """Cumulating windows on a stream: each step is emitted once the watermark passes it.

    Every row is placed in the ``size/step`` sliding windows of width
    ``size`` and slide ``step`` that contain it, and only windows that end
    inside the row's own cycle are kept: window ``[e - size, e)`` with
    ``e`` in the cycle stands for the cumulating window ``[cycle start, e)``.
    Each is a real event-time window, so append mode emits it when the
    watermark passes its end.
    """
    size_ms = to_ms(size)
    if size_ms % to_ms(step):
        raise ValueError("size must be a multiple of step")
    w = F.window(ts, _interval(size), _interval(step))
    counted = F.count(count_col) if count_col else F.count(F.lit(1))
    placed = stream.withWatermark(ts, _interval(delay)).select("*", w.alias("window"))
    cycle_of_row = F.floor(F.unix_millis(ts) / F.lit(size_ms))
    cycle_of_end = F.floor((F.unix_millis(F.col("window.end")) - F.lit(1)) / F.lit(size_ms))
    same_cycle = placed.where(cycle_of_row == cycle_of_end)
    out = same_cycle.groupBy("window", *keys).agg(counted.alias("cnt"))
    start = F.timestamp_millis(F.floor((F.unix_millis(F.col("window.end")) - F.lit(1)) / F.lit(size_ms)) * F.lit(size_ms))
    return out.select(*keys, start.alias("window_start"), F.col("window.end").alias("window_end"), "cnt")


def threshold_alerts_stream(
    stream: DataFrame, ts: str, key: str, size: Duration, delay: Duration, threshold: int, distinct_col: str
) -> DataFrame:
    """Keys with at least ``threshold`` rows in a tumbling window, emitted when it closes.

    Also counts distinct non-null ``distinct_col`` values (distinct counts
    are not supported on streams, so a set per window is sized instead).
    """
    w = F.window(ts, _interval(size))
    out = (
        stream.withWatermark(ts, _interval(delay))
        .groupBy(w.alias("window"), key)
        .agg(F.count(F.lit(1)).alias("fails"), F.size(F.collect_set(distinct_col)).cast("long").alias("ips"))
    )
    return out.where(F.col("fails") >= threshold).select(
        key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "fails", "ips"
    )


def early_firing_stream(stream: DataFrame, ts: str, keys: list[str], size: Duration, delay: Duration, out: str, checkpoint: str) -> StreamingQuery:
    """Live window counts, re-emitted every second of processing while windows are open."""
    counts = window_counts_stream(stream, ts, keys, size, delay)
    return to_batch_folders(counts, out, checkpoint, mode="update", available_now=False, every="1 second")


def history_join_stream(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join of two streams over all history: both sides stay in state."""
    return left.join(right, key)


def ordered_concat_stream(stream: DataFrame, key: str, seq: str, value: str, sep: str = ", ") -> DataFrame:
    """Per key, the values joined with ``sep`` in ``seq`` order, updated per micro-batch.

    Run in ``update`` mode: every micro-batch emits the new value of each
    key it touched, so the output is a changelog of the concatenation.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))))
    out = stream.groupBy(key).agg(pairs.alias("_p"), F.count(value).alias("n_events"))
    return out.select(key, F.array_join(F.transform("_p", lambda p: p["v"]), sep).alias("events"), "n_events")


def rule_match_stream(actions: DataFrame, rules_path: str, out: str, checkpoint: str, delay: Duration) -> StreamingQuery:
    """Flag users whose previous and current actions equal the rule active at that time.

    ``actions`` has ``action_id, user_id, action, ts``. Each user's previous
    action is kept in state (rows are placed in event order once the
    watermark passes them); every micro-batch re-reads the rule table at
    ``rules_path``, so rule changes are picked up while the stream runs,
    and joins it as of the action's time (broadcast after a size check).
    """
    from tidemark.operators.joins import as_of_rule_join
    from tidemark.streaming.state import previous_row_stream

    known = actions.where(F.col("user_id").isNotNull() & F.col("action").isNotNull())
    pairs = previous_row_stream(known.withWatermark("ts", _interval(delay)), "user_id", "ts", "action_id", "action")

    def each(batch: DataFrame, batch_id: int) -> None:
        rules = batch.sparkSession.read.parquet(rules_path).select("rule_id", "action1", "action2", "valid_from")
        matched = as_of_rule_join(
            batch, rules, "ts", "valid_from", [(F.col("prev_action"), "action1"), (F.col("action"), "action2")]
        )
        matched.select(
            "user_id", "rule_id", "action1", "action2", F.col("prev_action_id"), "action_id", "ts"
        ).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return pairs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
