"""Continuous reports over two landings with a restart between them, against the table forms."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timecols import MINUTE, SECOND
from tidemark.plans import joins, patterns, running, watermarks, windows
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs, reports
from tidemark.streaming.sources import table_stream

HOURS = 6 * 60 * MINUTE
FAR = "2100-01-01 00:00:00"


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def landings(spark, df, order, folder, **closing):
    """Land the first half, then the rest with a made-up row far ahead that lets the watermark pass all others."""
    middle = df.approxQuantile(order, [0.5], 0.0)[0]
    df.where(F.col(order) <= middle).write.parquet(f"{folder}/1")
    yield table_stream(spark, folder, df.schema)
    last = spark.range(1).select(*(F.lit(closing.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema))
    df.where(F.col(order) > middle).write.parquet(f"{folder}/2")
    yield table_stream(spark, folder, df.schema)
    if closing:
        last.write.parquet(f"{folder}/3")
        yield table_stream(spark, folder, df.schema)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_late_views_land_apart(spark, base, tmp_path):
    views = read_table(spark, base, "page_views", ["seq", "arrival_ts", "user_id", "ts"])
    cut = F.timestamp_micros(F.lit(int(views.agg(F.median(F.unix_micros("arrival_ts"))).head()[0])))
    out, landing = str(tmp_path / "out"), str(tmp_path / "in")
    for i, part in enumerate((F.col("arrival_ts") <= cut, F.col("arrival_ts") > cut)):
        views.where(part).write.parquet(f"{landing}/{i}")
        stream = table_stream(spark, landing, views.schema)
        reports.report_late_views(stream, out, str(tmp_path / "progress"), 10 * SECOND, 5 * SECOND, available_now=True).awaitTermination()
    audit = watermarks.late_row_audit(spark, base)
    for name, late in (("late", True), ("on_time", False)):
        columns = ("seq", "window_start", "wm_before")
        assert rows(spark.read.parquet(f"{out}/{name}"), *columns) == rows(audit.where(F.col("is_late") == late), *columns)


def test_visitors_of_a_window_are_counted_once(spark, base, tmp_path):
    views = read_table(spark, base, "page_views", ["seq", "user_id", "ts"])
    out = str(tmp_path / "out")
    for stream in landings(spark, views, "seq", str(tmp_path / "in"), seq=-1, user_id="zz", ts=FAR):
        visitors = jobs.unique_keys_stream(stream, "ts", "user_id", 10 * SECOND, HOURS)
        jobs.to_batch_folders(visitors, out, str(tmp_path / "progress"), mode="append").awaitTermination()
    table = windows.window_unique_visitors(spark, base)
    assert rows(spark.read.parquet(out), *table.columns) == rows(table, *table.columns)


def test_leader_lives_on_between_batches(spark, base, tmp_path):
    views = read_table(spark, base, "page_views", ["seq", "arrival_ts", "user_id"])
    times = views.select(F.expr("percentile(unix_micros(arrival_ts), array(0.1, 0.3, 0.7))")).head()[0]
    bounds, out = [0, *map(int, times), 1 << 62], str(tmp_path / "out")
    table = running.running_leader(spark, base).collect()
    seen = 0
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        views.where(f"unix_micros(arrival_ts) > {low} and unix_micros(arrival_ts) <= {high}").write.parquet(str(tmp_path / "in" / str(i)))
        stream = table_stream(spark, str(tmp_path / "in"), views.schema)
        reports.report_leader(stream, out, str(tmp_path / "progress"), "user_id", ["arrival_ts", "seq"], available_now=True).awaitTermination()
        found = {r.seq: (r.leader, r.leader_cnt) for r in spark.read.parquet(f"{out}/leaders").collect()}
        assert len(found) > seen and found == {r.seq: (r.leader_user_id, r.leader_cnt) for r in table if r.seq in found}
        seen = len(found)
    assert seen == len(table)


def test_timeouts_land_apart(spark, base, tmp_path):
    events = read_table(spark, base, "order_events", ["event_id", "user_id", "order_id", "event_type", "ts"])
    out = str(tmp_path / "out")
    for stream in landings(spark, events, "event_id", str(tmp_path / "in"), event_id=-1, order_id=-1, event_type="cancel", ts=FAR):
        reports.report_order_payments(stream, out, str(tmp_path / "progress"), 15 * MINUTE, HOURS, available_now=True).awaitTermination()
    table = patterns.order_pay_timeout(spark, base)
    for name, status in (("paid", "paid"), ("timeouts", "timeout")):
        assert rows(spark.read.parquet(f"{out}/{name}"), *table.columns) == rows(table.where(F.col("status") == status), *table.columns)


def test_two_payment_streams_are_reconciled(spark, base, tmp_path):
    app = read_table(spark, base, "app_payments", ["pay_id", "order_id", "ts"])
    provider = read_table(spark, base, "provider_payments", ["txn_id", "order_id", "ts"])
    out = str(tmp_path / "out")
    sources = [landings(spark, df, rid, str(tmp_path / rid), order_id=-1, ts=FAR, **{rid: -1}) for df, rid in ((app, "pay_id"), (provider, "txn_id"))]
    for one, other in zip(*sources):
        reports.report_unmatched_payments(one, other, out, str(tmp_path / "progress"), 5 * SECOND, 400 * HOURS, available_now=True).awaitTermination()
    table = joins.payment_reconciliation(spark, base)
    columns = ("order_id", "pay_id", "txn_id", "status")
    real = lambda name: spark.read.parquet(f"{out}/{name}").where("order_id >= 0")
    assert rows(real("matched"), *columns) == rows(table.where("status = 'matched'"), *columns)
    assert rows(real("alerts"), *columns) == rows(table.where("status != 'matched'"), *columns) != []


def test_login_alerts_land_apart(spark, base, tmp_path):
    logins = read_table(spark, base, "logins", ["login_id", "user_id", "event_type", "ts"])
    out = str(tmp_path / "out")
    for stream in landings(spark, logins, "login_id", str(tmp_path / "in"), login_id=-1, user_id="zz", event_type="success", ts=FAR):
        reports.report_failed_logins(stream, out, str(tmp_path / "progress"), HOURS, available_now=True).awaitTermination()
    table = patterns.login_fail_repeated(spark, base)
    assert rows(spark.read.parquet(f"{out}/alerts"), "user_id", "login_ids", "fail_ts") == rows(table, "user_id", "login_ids", "fail_ts") != []
