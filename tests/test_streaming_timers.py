"""Periodic reports on a stream: equal to the table form, and fired by the clock without a further row."""

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from tidemark.plans import timers as plans
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs
from tidemark.streaming.sources import replay_folder, table_stream
from tidemark.streaming.timers import periodic_count_stream


def _scratch():
    return tempfile.mkdtemp(prefix="tidemark-timers-", dir="/tmp")


def test_event_time_reports_equal_the_table_form(spark):
    base, work = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), _scratch()
    views = read_table(spark, base, "page_views", ["seq", "arrival_ts", "user_id", "ts"])
    replay_folder(views, ["arrival_ts", "seq"], f"{work}/landing", 3)
    # A made-up row far ahead lets the watermark pass all others.
    spark.sql("select -1L as seq, timestamp'2100-01-01' as arrival_ts, 'zz-closing-row' as user_id, timestamp'2100-01-01' as ts").write.parquet(f"{work}/landing/slice_99999")
    stream = table_stream(spark, f"{work}/landing", views.schema, 1).withWatermark("ts", "6 hours")
    reports = periodic_count_stream(stream, "user_id", 10_000, "ts")
    jobs.to_batch_folders(reports, f"{work}/out", f"{work}/checkpoint", mode="append").awaitTermination()
    got = [(r.user_id, r.fire_ts, r.cnt) for r in spark.read.parquet(f"{work}/out").where(F.col("user_id") != "zz-closing-row").collect()]
    assert sorted(got) == sorted(map(tuple, plans.periodic_user_count(spark, base).collect()))


def test_clock_timers_fire_without_rows_and_after_a_restart(spark):
    work = _scratch()
    land = lambda name, users: spark.createDataFrame([(u,) for u in users], "user_id string").coalesce(1).write.parquet(f"{work}/landing/{name}")

    def run(until):
        stream = table_stream(spark, f"{work}/landing", spark.createDataFrame([], "user_id string").schema)
        query = jobs.to_batch_folders(periodic_count_stream(stream, "user_id", 3_000), f"{work}/out", f"{work}/checkpoint", mode="append", available_now=False)
        end = time.monotonic() + 90
        while not until(query) and time.monotonic() < end:
            time.sleep(0.2)
        query.stop()

    def reports():
        done = [os.path.dirname(p) for p in glob.glob(f"{work}/out/*/_SUCCESS")]
        return sorted((r.user_id, r.cnt) for r in spark.read.schema("user_id string, fire_ts timestamp, cnt long").parquet(*done).collect()) if done else []

    land("a", ["u1", "u1", "u2", None])
    run(lambda query: len(reports()) == 2)
    assert reports() == [("u1", 2), ("u2", 1)]
    land("b", ["u1"])
    run(lambda query: any(p["numInputRows"] for p in query.recentProgress))
    run(lambda query: len(reports()) == 3)  # armed before the restart
    assert reports() == [("u1", 2), ("u1", 3), ("u2", 1)]
