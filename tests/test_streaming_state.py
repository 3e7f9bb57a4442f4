"""Keyed-state stream forms agree with the table forms on replayed input.

Each stream gets one made-up row far in the future, for a key that does not
occur in the data, so that the watermark passes every real row and every
timer fires; rows of that key are dropped before comparing.
"""

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.plans import joins, patterns, running
from tidemark.sinks import stores
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs, state
from tidemark.streaming.sources import replay_folder, table_stream

CLOSING_KEY = "zz-closing-row"
FAR = "2100-01-01 00:00:00"


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _scratch():
    return tempfile.mkdtemp(prefix="tidemark-state-", dir="/tmp")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _replay_with_closing_row(spark, df, order, work, closing: dict, slices=3):
    replay_folder(df, order, f"{work}/landing", slices)
    values = []
    for f in df.schema.fields:
        values.append(F.lit(closing.get(f.name)).cast(f.dataType).alias(f.name))
    spark.range(1).select(*values).write.parquet(f"{work}/landing/slice_99999")
    return table_stream(spark, f"{work}/landing", df.schema, 1)


def test_changelog_stream_equals_table(spark, sf0001):
    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "user_id", "url"])
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 3)
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1).withColumn("_hit", F.col("url").isNotNull())
    out = state.changelog_stream(stream, "user_id", ["arrival_ts", "seq"], "_hit")
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    want = running.url_count_changelog(spark, sf0001)
    cols = ["user_id", "seq", "op", "cnt"]
    assert _rows(got, cols) == _rows(want, cols)


def test_event_time_followups_stream_equals_table(spark, sf0001):
    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "user_id", "ts"]).where(F.col("user_id").isNotNull())
    stream = _replay_with_closing_row(
        spark, pv, ["arrival_ts", "seq"], work, {"seq": -1, "arrival_ts": FAR, "user_id": CLOSING_KEY, "ts": FAR}
    )
    out = state.followups_stream(stream.withWatermark("ts", "1 hour"), "user_id", "ts", "seq", 10_000)
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("user_id") != CLOSING_KEY)
    want = running.event_time_followups(spark, sf0001)
    cols = ["user_id", "kind", "at", "seq"]
    assert _rows(got, cols) == _rows(want, cols)


def test_consecutive_failures_stream_equals_table(spark, sf0001):
    work = _scratch()
    lg = read_table(spark, sf0001, "logins", ["login_id", "user_id", "event_type", "ts"]).where(F.col("user_id").isNotNull())
    stream = _replay_with_closing_row(
        spark, lg, ["login_id"], work, {"login_id": -1, "user_id": CLOSING_KEY, "event_type": "success", "ts": FAR}
    )
    stream = stream.withColumn("_hit", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    out = state.consecutive_stream(stream.withWatermark("ts", "1 hour"), "user_id", "ts", "login_id", "_hit", 3)
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("user_id") != CLOSING_KEY)
    want = patterns.login_fail_repeated(spark, sf0001).select(
        "user_id", F.col("last_login_id").alias("last_id"), F.col("login_ids").alias("ids")
    )
    got = got.select("user_id", "last_id", F.col("ids"))
    assert _rows(got, ["user_id", "last_id", "ids"]) == _rows(want, ["user_id", "last_id", "ids"])


def test_reconcile_stream_equals_table(spark, sf001):
    work = _scratch()
    app = read_table(spark, sf001, "app_payments", ["pay_id", "order_id", "ts"])
    prov = read_table(spark, sf001, "provider_payments", ["txn_id", "order_id", "ts"])
    recs = app.select("order_id", F.lit(0).alias("side"), F.col("pay_id").alias("rid"), "ts").unionByName(
        prov.select("order_id", F.lit(1).alias("side"), F.col("txn_id").alias("rid"), "ts")
    )
    stream = _replay_with_closing_row(spark, recs, ["ts", "side", "rid"], work, {"order_id": -1, "side": 0, "rid": -1, "ts": FAR})
    out = state.reconcile_stream(stream.withWatermark("ts", "1 hour"), "order_id", 5_000)
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("order_id") >= 0)
    shaped = got.select(
        "order_id",
        F.when(F.col("side") == 0, F.col("rid")).otherwise(F.col("other_rid")).alias("pay_id"),
        F.when(F.col("side") == 1, F.col("rid")).otherwise(F.col("other_rid")).alias("txn_id"),
        F.when(F.col("status") == "matched", F.lit("matched"))
        .when(F.col("side") == 0, F.lit("provider_missing"))
        .otherwise(F.lit("app_missing"))
        .alias("status"),
    )
    want = joins.payment_reconciliation(spark, sf001)
    cols = ["order_id", "pay_id", "txn_id", "status"]
    assert _rows(shaped, cols) == _rows(want, cols)


def test_rule_match_stream_equals_table(spark, sf0001):
    work = _scratch()
    acts = read_table(spark, sf0001, "user_actions", ["action_id", "user_id", "action", "ts"])
    stream = _replay_with_closing_row(
        spark, acts, ["action_id"], work, {"action_id": -1, "user_id": CLOSING_KEY, "action": "logout", "ts": FAR}
    )
    q = jobs.rule_match_stream(stream, f"{sf0001}/action_rules.parquet", f"{work}/out", f"{work}/ckpt", 3_600_000)
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("user_id") != CLOSING_KEY)
    want = joins.broadcast_rule_match(spark, sf0001)
    cols = ["user_id", "rule_id", "prev_action_id", "action_id"]
    assert _rows(got, cols) == _rows(want, cols)


class ChunkClient:
    """A stand-in chunk receiver writing each chunk to its own JSON file."""

    def __init__(self, folder):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def deliver(self, chunk_id, rows):
        import json

        with open(os.path.join(self.folder, f"chunk-{chunk_id:09d}.json"), "w", encoding="utf-8") as fh:
            json.dump([r["seq"] for r in rows], fh)


class ChunkFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return ChunkClient(self.folder)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_chunked_stream_delivers_every_row_once(spark, sf0001):
    import json

    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts"])
    replay_folder(pv, ["arrival_ts", "seq"], f"{work}/landing", 3)
    stream = table_stream(spark, f"{work}/landing", pv.schema, 1)
    factory = ChunkFactory(f"{work}/chunks")
    q = stores.deliver_stream_in_chunks(stream, factory, ["seq"], ["arrival_ts", "seq"], f"{work}/pending", f"{work}/ckpt")
    q.processAllAvailable()
    q.stop()
    stores.flush_pending_chunks(spark, factory, ["seq"], ["arrival_ts", "seq"], f"{work}/pending")
    delivered = []
    sizes = []
    for name in sorted(os.listdir(f"{work}/chunks")):
        with open(os.path.join(f"{work}/chunks", name), encoding="utf-8") as fh:
            rows = json.load(fh)
        sizes.append(len(rows))
        delivered += rows
    assert sorted(delivered) == sorted(r["seq"] for r in pv.collect())
    assert all(s == 10 for s in sizes[:-1]) and 1 <= sizes[-1] <= 10


def test_cumulate_stream_equals_table(spark, sf0001):
    from tidemark.plans import windows

    work = _scratch()
    pv = read_table(spark, sf0001, "page_views", ["seq", "arrival_ts", "user_id", "url", "ts"])
    stream = _replay_with_closing_row(
        spark, pv, ["arrival_ts", "seq"], work, {"seq": -1, "arrival_ts": FAR, "user_id": CLOSING_KEY, "url": "x", "ts": FAR}
    )
    out = jobs.cumulate_stream(stream, "ts", ["user_id"], 30 * 60_000, 60 * 60_000, 10**9, count_col="url")
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("user_id").isNull() | (F.col("user_id") != CLOSING_KEY))
    want = windows.cumulative_user_counts(spark, sf0001)
    cols = ["user_id", "window_start", "window_end", "cnt"]
    assert _rows(got, cols) == _rows(want, cols)


def test_threshold_alerts_stream_equals_table(spark, sf001):
    from tidemark.plans import windows

    work = _scratch()
    lg = read_table(spark, sf001, "logins", ["login_id", "user_id", "ip_address", "event_type", "ts"])
    fails = lg.where(F.col("user_id").isNotNull() & (F.col("event_type") == "fail"))
    stream = _replay_with_closing_row(
        spark, fails, ["login_id"], work, {"login_id": -1, "user_id": CLOSING_KEY, "event_type": "fail", "ts": FAR}
    )
    out = jobs.threshold_alerts_stream(stream, "ts", "user_id", 60_000, 10**9, 5, "ip_address")
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="append").awaitTermination()
    got = spark.read.parquet(f"{work}/out").where(F.col("user_id") != CLOSING_KEY)
    want = windows.brute_force_window_alerts(spark, sf001)
    cols = ["user_id", "window_start", "fails", "ips"]
    assert _rows(got, cols) == _rows(want, cols)


def test_ordered_concat_stream_equals_table(spark, sf0001):
    from tidemark.plans import aggregates

    work = _scratch()
    ev = read_table(spark, sf0001, "order_events", ["event_id", "order_id", "event_type"]).dropDuplicates(["event_id"])
    replay_folder(ev, ["event_id"], f"{work}/landing", 3)
    stream = table_stream(spark, f"{work}/landing", ev.schema, 1)
    out = jobs.ordered_concat_stream(stream, "order_id", "event_id", "event_type")
    jobs.to_batch_folders(out, f"{work}/out", f"{work}/ckpt", mode="update").awaitTermination()
    changes = spark.read.parquet(f"{work}/out")
    final = changes.groupBy("order_id").agg(F.max_by(F.struct("events", "n_events"), "batch").alias("v"))
    got = final.select("order_id", "v.events", "v.n_events")
    want = aggregates.order_event_concat_udaf(spark, sf0001)
    cols = ["order_id", "events", "n_events"]
    assert _rows(got, cols) == _rows(want, cols)
