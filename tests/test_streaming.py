"""Streaming forms agree with the table forms on replayed input.

Inputs are replayed from the sf0.001 tables, a few micro-batches at a time.
Where an event-time stream would leave its last windows or timers open at
the end of a finite input, the test appends one made-up row far in the
future to move the watermark past everything, and drops its own output.
"""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.text import running_word_count
from tidemark.plans import patterns, windows
from tidemark.sinks.upsert import merge_counts, read_counts
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs, reports, state
from tidemark.streaming.sources import log_file_stream, replay_folder, table_stream


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-", dir="/tmp")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_word_count_stream_survives_restart(spark, sf0001):
    work = _scratch()
    lines = read_table(spark, sf0001, "raw_lines", ["line_id", "line"])
    replay_folder(lines, ["line_id"], f"{work}/all", 4)
    schema = lines.schema
    out, ckpt, landing = f"{work}/out", f"{work}/ckpt", f"{work}/landing"
    # First run sees two slices, the restart sees the other two.
    for part in (["slice_00000", "slice_00001"], ["slice_00002", "slice_00003"]):
        for p in part:
            spark.read.parquet(f"{work}/all/{p}").write.mode("overwrite").parquet(f"{landing}/{p}")
        stream = table_stream(spark, landing, schema, max_files_per_trigger=1)
        q = jobs.to_batch_folders(jobs.word_count_stream(stream), out, ckpt, mode="append")
        q.awaitTermination()
    got = spark.read.parquet(out)
    want = running_word_count(lines)
    cols = ["line_id", "pos", "word", "cnt"]
    assert _rows(got, cols) == _rows(want, cols)


def test_window_counts_stream_equals_table(spark, sf0001):
    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "user_id", "ts"])
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 3)
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1).where(F.col("user_id").isNotNull())
    counts = jobs.window_counts_stream(stream, "ts", ["user_id"], 5000, 10**9)
    jobs.to_batch_folders(counts, f"{work}/out", f"{work}/ckpt", mode="update").awaitTermination()
    got = spark.read.parquet(f"{work}/out").groupBy("user_id", "window_start").agg(F.max("cnt").alias("cnt"))
    want = windows.window_click_counts(spark, sf0001)
    assert _rows(got, ["user_id", "window_start", "cnt"]) == _rows(want, ["user_id", "window_start", "cnt"])


def test_pay_timeout_stream_equals_table(spark, sf0001):
    work = _scratch()
    ev = read_table(spark, sf0001, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"])
    far = spark.createDataFrame(
        [(-1, "sentinel", -1, "modify")], "event_id long, user_id string, order_id long, event_type string"
    ).withColumn("ts", F.to_timestamp(F.lit("2100-01-01 00:00:00")))
    replay_folder(ev, ["event_id"], f"{work}/landing", 3)
    far.write.parquet(f"{work}/landing/slice_99999")
    stream = table_stream(spark, f"{work}/landing", ev.schema, 1).withWatermark("ts", "1 hour")
    out = state.pay_timeout_stream(stream, 15 * 60 * 1000)
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("order_id") >= 0)
    want = patterns.order_pay_timeout(spark, sf0001)
    cols = ["order_id", "create_event_id", "status", "pay_event_id", "pay_ts", "timeout_ts"]
    assert _rows(got, cols) == _rows(want, cols)


def test_ingest_logs_matches_table_parse(spark, sf0001):
    work = _scratch()
    raw = read_table(spark, sf0001, "raw_lines", ["file_name", "line_no", "line"]).collect()
    files = {}
    for r in raw:
        # A landed line holding a newline would become two lines of a file.
        if "\n" not in r["line"]:
            files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(work, "logs", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    logs = log_file_stream(spark, f"{work}/logs")
    q = jobs.ingest_logs(logs, f"{work}/clicks", f"{work}/quarantine", f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    clicks = spark.read.parquet(f"{work}/clicks")
    bad = spark.read.parquet(f"{work}/quarantine")
    assert clicks.count() + bad.count() == sum(len(v) for v in files.values())
    from tidemark.operators.text import parse_click_lines

    # The small table keeps only some lines of each file, so a line's number
    # in the written file is its rank within the file.
    ranked = [(name, i + 1, line) for name, lines in files.items() for i, (_, line) in enumerate(sorted(lines))]
    table = spark.createDataFrame(ranked, "file_name string, line_no int, line string")
    want_bad = parse_click_lines(table).where(F.col("error").isNotNull())
    assert _rows(bad, ["file_name", "line_no", "error"]) == _rows(want_bad, ["file_name", "line_no", "error"])


def test_merge_counts_is_idempotent(spark):
    work = _scratch()
    target = f"{work}/table"
    b0 = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("b", 2, 1)], "url string, hour_key long, cnt long")
    b1 = spark.createDataFrame([("a", 1, 1), ("c", 3, 1)], "url string, hour_key long, cnt long")
    merge_counts(target, b0, ["url", "hour_key"], "cnt", "hour_key", 0)
    merge_counts(target, b1, ["url", "hour_key"], "cnt", "hour_key", 1)
    merge_counts(target, b1, ["url", "hour_key"], "cnt", "hour_key", 1)
    got = _rows(read_counts(spark, target), ["url", "hour_key", "cnt"])
    assert got == [("a", 1, 3), ("b", 2, 1), ("c", 3, 1)]


def test_dedup_stream_keeps_first_delivery(spark, sf0001):
    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "event_id", "arrival_ts"])
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 3)
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1)
    jobs.to_batch_folders(jobs.dedup_stream(stream, "event_id"), f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    assert got.count() == pv.select("event_id").distinct().count()
    assert got.select("event_id").distinct().count() == got.count()


def test_top_n_stream_equals_table(spark, sf0001):
    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "url", "ts"]).where(F.col("url").isNotNull())
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 3)
    # Made-up row far in the future: it closes every real window.
    far = spark.createDataFrame([(-1, "./closing-row")], "seq long, url string").select(
        "seq", F.to_timestamp(F.lit("2100-01-01 00:00:00")).alias("arrival_ts"), "url",
        F.to_timestamp(F.lit("2100-01-01 00:00:00")).alias("ts"),
    )
    far.write.parquet(f"{work}/landing/slice_99999")
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1)
    reports.report_top_keys(stream, f"{work}/out", f"{work}/ckpt", "ts", "url", 10_000, 5_000, 10**9, 2, available_now=True).awaitTermination()
    got = spark.read.parquet(f"{work}/out/top").where(F.col("url") != "./closing-row")
    want = windows.sliding_top_urls(spark, sf0001)
    cols = ["window_start", "rank", "url", "cnt"]
    assert _rows(got, cols) == _rows(want, cols)


def test_interval_join_stream_equals_table(spark, sf0001):
    from tidemark.plans import joins

    work = _scratch()
    creates = read_table(spark, sf0001, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"])
    creates = creates.where((F.col("event_type") == "create") & F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    creates = creates.select(F.col("event_id").alias("order_event_id"), "order_id", "user_id", F.col("ts").alias("order_ts"))
    views = read_table(spark, sf0001, "page_views", ["seq", "user_id", "url", "ts"]).where(F.col("user_id").isNotNull())
    views = views.withColumnRenamed("ts", "view_ts")
    replay_folder(creates, ["order_ts", "order_event_id"], f"{work}/orders", 2)
    replay_folder(views, ["view_ts", "seq"], f"{work}/views", 2)
    o = table_stream(spark, f"{work}/orders", creates.schema, 1)
    v = table_stream(spark, f"{work}/views", views.schema, 1)
    j = jobs.interval_join_stream(o, v, "user_id", "order_ts", "view_ts", -5_000, 10_000, 3_600_000, 3_600_000)
    jobs.to_batch_folders(j, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    want = joins.interval_join_orders_clicks(spark, sf0001)
    cols = ["order_event_id", "seq"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_lines_rolls_and_commits(spark, sf0001):
    from tidemark.functions.records import click_line
    from tidemark.sinks.files import stream_lines

    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "user_id", "url", "ts"])
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 2)
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1).select(click_line("user_id", "url", "ts").alias("line"))
    q = stream_lines(stream, f"{work}/out", f"{work}/ckpt", roll_every="1 second", max_bytes=50_000)
    q.processAllAvailable()
    q.stop()
    back = spark.read.text(f"{work}/out")
    assert back.count() == pv.count()
    assert len(glob.glob(f"{work}/out/*/*.txt")) >= 4


def test_late_dropping_counts_never_exceed_table_counts(spark, sf0001):
    from tidemark.plans import streams

    live = streams.streaming_late_dropping_counts(spark, sf0001, size=10_000, delay=5_000, slices=3)
    full = windows.window_click_counts(spark, sf0001, size=10_000)
    joined = live.join(full.withColumnRenamed("cnt", "all_cnt"), ["user_id", "window_start"], "left")
    assert joined.where(F.col("all_cnt").isNull() | (F.col("cnt") > F.col("all_cnt"))).count() == 0
    # With a delay longer than any disorder nothing is late, so the counts are the table counts.
    relaxed = streams.streaming_late_dropping_counts(spark, sf0001, size=10_000, delay=10**10, slices=3)
    assert _rows(relaxed, ["user_id", "window_start", "cnt"]) == _rows(full, ["user_id", "window_start", "cnt"])
