"""Edge cases of parsing, sketches, windows and chunked delivery. All rows are made up for the tests."""

import datetime as dt
import glob
import json
import os
import random
import re
import shutil
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.functions.timecols import SECOND
from tidemark.operators.text import parse_click_lines
from tidemark.operators.windows import BLOCK_WINDOWS, sliding_counts, sliding_views_per_visitor
from tidemark.plans import streams, watermarks, windows
from tidemark.sinks import stores
from tidemark.sinks.upsert import merge_counts, read_counts
from tidemark.streaming.sources import table_stream


def test_times_ending_in_line_separators_are_bad(spark):
    lines = [f"u, ./home, 17{end}" for end in ("", "\u0085", " ")]
    df = parse_click_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.error for r in df.collect()] == [None, "bad_time", "bad_time"]


def test_empty_user_id_is_a_visitor(spark):
    base, now = tempfile.mkdtemp(prefix="tidemark-", dir="/tmp"), dt.datetime(2024, 3, 1, 12)
    spark.createDataFrame([("", now), ("a", now), ("b", now), ("a", now), (None, now)], "user_id string, ts timestamp").write.parquet(f"{base}/page_views.parquet")
    assert [r.uv_estimate for r in windows.approx_window_unique_visitors(spark, base).collect()] == [3.0]


def test_slide_longer_than_size_leaves_gaps(spark):
    times = spark.range(10).select(F.timestamp_seconds("id").alias("ts"))
    out = sliding_counts(times, "ts", 2 * SECOND, 5 * SECOND, []).orderBy("window_start").collect()
    assert [(r.window_start.second, r.cnt) for r in out] == [(0, 2), (5, 2)]


def test_visitors_are_not_copied_once_per_window(spark):
    rng, border = random.Random(4), 10 * BLOCK_WINDOWS
    rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(border - 40, border + 40)) for _ in range(60)]
    views = spark.createDataFrame(rows, "user_id string, s long").select("user_id", F.timestamp_seconds("s").alias("ts"))
    for size, slide in ((10, 2), (10, 4), (2, 5)):
        out = sliding_views_per_visitor(views, "ts", "user_id", size * SECOND, slide * SECOND)
        users = {w: [u for u, s in rows if w <= s < w + size] for w in range(0, border + 50, slide)}
        found = {r.w: (r.pv, r.uv) for r in out.select(F.unix_seconds("window_start").alias("w"), "pv", "uv").collect()}
        assert found == {w: (len(u), len(set(u))) for w, u in users.items() if u}
        keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", out._jdf.queryExecution().executedPlan().toString())
        assert keys and not [k for k in keys if "_ws#" in k and "_u#" in k]


class Receiver:
    """Writes every delivered chunk to a new file, named by its id."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return self

    def deliver(self, chunk_id, rows):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, prefix=f"{chunk_id}-", delete=False) as fh:
            json.dump([r["id"] for r in rows], fh)

    def close(self):
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_chunk_ids_go_on_after_a_batch_without_leftovers(spark):
    work = tempfile.mkdtemp(prefix="tidemark-", dir="/tmp")
    os.mkdir(f"{work}/out")
    at = 0
    for size in (10, 10, 12, 8, 5):
        spark.range(at, at + size, 1, 1).write.mode("append").parquet(f"{work}/in")
        at += size
        stream = table_stream(spark, f"{work}/in", spark.range(0).schema)
        query = stores.deliver_stream_in_chunks(stream, Receiver(f"{work}/out"), ["id"], ["id"], f"{work}/pending", f"{work}/checkpoint")
        query.processAllAvailable()
        query.stop()
    stores.flush_pending_chunks(spark, Receiver(f"{work}/out"), ["id"], ["id"], f"{work}/pending")
    chunks = {int(os.path.basename(p).split("-")[0]): json.load(open(p)) for p in glob.glob(f"{work}/out/*")}
    assert [chunks[i] for i in sorted(chunks)] == [list(range(i, min(i + 10, 45))) for i in range(0, 45, 10)]


def test_late_rows_are_dropped_alike_however_the_stream_is_cut(spark, sf001):
    key = lambda r: (r.user_id, r.window_start)
    want = {key(r): r.cnt for r in watermarks.watermark_window_report(spark, sf001).collect()}
    everything = spark.read.parquet(f"{sf001}/page_views.parquet").where("user_id is not null").count()
    assert sum(want.values()) < everything
    for slices in (2, 9):
        assert {key(r): r.cnt for r in streams.streaming_late_dropping_counts(spark, sf001, slices=slices).collect()} == want


def test_merge_survives_an_empty_batch_and_a_lost_bucket(spark):
    target = tempfile.mkdtemp(prefix="tidemark-", dir="/tmp") + "/table"
    rows = lambda *r: spark.createDataFrame(r, "url string, hour_key long, cnt long")
    merge = lambda batch, i: merge_counts(target, batch, ["url", "hour_key"], "cnt", "hour_key", i)
    merge(rows(("a", 1, 1)).limit(0), 0)
    merge(rows(("a", 1, 1), ("b", 2, 1)), 1)
    merge(rows(("a", 1, 2), ("a", 2, 5)), 2)
    shutil.rmtree(f"{target}/hour_key=1")  # as if the second merge had stopped between removing and writing it
    merge(rows(("a", 1, 2), ("a", 2, 5)), 2)
    assert sorted(tuple(r) for r in read_counts(spark, target).select("url", "hour_key", "cnt").collect()) == [("a", 1, 3), ("a", 2, 5), ("b", 2, 1)]
