"""Jobs whose result SQL cannot state simply, checked against direct simulation.

Each simulation follows the job's definition literally, row by row, in
plain Python over the same tables.
"""

import os
from collections import defaultdict

import pandas as pd
import pytest

from compare import spark_rows
from tidemark.plans import joins, records, timers

WAIT_US = 5_000_000


def _read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _us(ts):
    return int(pd.Timestamp(ts).value // 1000)


def simulate_reconciliation(base):
    app = _read(base, "app_payments")
    prov = _read(base, "provider_payments")
    recs = defaultdict(list)
    for r in app.itertuples():
        recs[r.order_id].append((_us(r.ts), 0, int(r.pay_id)))
    for r in prov.itertuples():
        recs[r.order_id].append((_us(r.ts), 1, int(r.txn_id)))
    out = []

    def alone(order_id, rec):
        ts, side, rid = rec
        if side == 0:
            out.append((order_id, rid, ts, None, None, "provider_missing"))
        else:
            out.append((order_id, None, None, rid, ts, "app_missing"))

    for order_id, rows in recs.items():
        pending = {0: None, 1: None}
        for rec in sorted(rows):
            ts, side, rid = rec
            for s in (0, 1):
                p = pending[s]
                if p is not None and p[0] + WAIT_US < ts:
                    alone(order_id, p)
                    pending[s] = None
            other = pending[1 - side]
            if other is not None:
                a, b = (rec, other) if side == 0 else (other, rec)
                out.append((order_id, a[2], a[0], b[2], b[0], "matched"))
                pending[1 - side] = None
            else:
                pending[side] = rec
        for s in (0, 1):
            if pending[s] is not None:
                alone(order_id, pending[s])
    return out


def _as_rows(df):
    got = spark_rows(df)
    rows = []
    for rec in got.itertuples(index=False, name=None):
        rows.append(tuple(_us(v) if isinstance(v, pd.Timestamp) else (None if pd.isna(v) else v) for v in rec))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_reconciliation(spark, scale, sf001, odd_dir):
    base = sf001 if scale == "sf0.01" else odd_dir
    got = _as_rows(joins.payment_reconciliation(spark, base))
    got = [tuple(None if v is None else (int(v) if isinstance(v, float) else v) for v in r) for r in got]
    want = simulate_reconciliation(base)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[-1] for r in want} == {"matched", "provider_missing", "app_missing"}


def test_reconciliation_daily_summary(spark, sf001):
    want = defaultdict(int)
    for r in simulate_reconciliation(sf001):
        t = r[2] if r[2] is not None else r[4]
        want[(pd.Timestamp(t * 1000).date(), r[5])] += 1
    got = {(r["day"], r["status"]): r["n"] for r in joins.reconciliation_daily_summary(spark, sf001).collect()}
    assert got == dict(want)


def simulate_periodic(base, time_col, period_us=10_000_000):
    pv = _read(base, "page_views")
    pv = pv[pv.user_id.notna()]
    out = []
    for user, g in pv.groupby("user_id"):
        times = sorted((_us(t), s) for t, s in zip(g[time_col], g["seq"]))
        ts = [t for t, _ in times]
        deadline = None
        for t in ts:
            if deadline is None or t > deadline:
                if deadline is not None:
                    out.append((user, deadline, sum(1 for x in ts if x <= deadline)))
                deadline = t + period_us
        out.append((user, deadline, sum(1 for x in ts if x <= deadline)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,col", [(timers.periodic_user_count, "ts"), (timers.periodic_user_count_wall_clock, "arrival_ts")])
def test_periodic_counts(spark, sf001, odd_dir, scale, fn, col):
    base = sf001 if scale == "sf0.01" else odd_dir
    got = sorted((r[0], _us(r[1]), r[2]) for r in fn(spark, base).collect())
    assert got == sorted(simulate_periodic(base, col))


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hash_label_udf(spark, sf001, odd_dir, scale):
    base = sf001 if scale == "sf0.01" else odd_dir
    rows = records.hash_label_udf(spark, base).collect()
    pv = _read(base, "page_views").set_index("seq")
    for r in rows:
        user = pv.loc[r["seq"], "user_id"]
        if user is None or pd.isna(user):
            assert r["label"] is None
        else:
            assert r["label"] == f"{user}, hashCode: {java_hash(user)}"


def test_hash_label_unusual_strings(spark):
    from tidemark.functions.sql_functions import register_hash_label

    register_hash_label(spark)
    samples = ["", "abc", "tide", "mark", "Ünïcødé", "日本語テキスト", "emoji 😀 pair", "a" * 300, "\t\r\n"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    df.createOrReplaceTempView("hash_samples")
    got = {r["s"]: r["l"] for r in spark.sql("SELECT s, hash_label(s) AS l FROM hash_samples").collect()}
    for s in samples:
        assert got[s] == f"{s}, hashCode: {java_hash(s)}"
    assert got["abc"] == "abc, hashCode: 96354"
    assert got["tide"] == f"tide, hashCode: {java_hash('tide')}"




def test_periodic_counts_across_many_blocks(spark, sf001):
    from tidemark.operators.timers import periodic_counts
    from tidemark.sources.tables import read_table

    pv = read_table(spark, sf001, "page_views", ["seq", "user_id", "ts"])
    got = sorted((r[0], _us(r[1]), r[2]) for r in periodic_counts(pv, "user_id", "ts", "seq", 10_000, block_rows=7).collect())
    assert got == sorted(simulate_periodic(sf001, "ts"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registered_concat_aggregate_matches_listagg(spark, sf001, odd_dir, scale):
    from tidemark.plans import aggregates

    base = sf001 if scale == "sf0.01" else odd_dir
    via_udaf = {r["order_id"]: (r["events"], r["n_events"]) for r in aggregates.order_event_concat_sql(spark, base).collect()}
    via_listagg = {r["order_id"]: (r["events"], r["n_events"]) for r in aggregates.order_event_concat_udaf(spark, base).collect()}
    assert via_udaf == via_listagg


def test_timer_chains_that_never_meet_take_a_fixed_number_of_passes(spark, monkeypatch):
    """A view every 7 s under a 10 s timer leaves two chains side by side for ever, whatever the block."""
    from tidemark.operators import timers as operator

    seen = []
    whole_groups = operator.whole_groups
    monkeypatch.setattr(operator, "whole_groups", lambda *args: seen.append(1) or whole_groups(*args))
    passes = set()
    for n, block_rows in ((40, 3), (2000, 3), (2000, 1), (500, 10_000)):
        views = [(user, i * 7_000_000 + user, i) for user in (0, 1) for i in range(n)] + [(2, i // 5, i) for i in range(100)]
        df = spark.createDataFrame(views, "user_id long, us long, seq long").selectExpr("user_id", "timestamp_micros(us) as ts", "seq")
        seen.clear()
        got = sorted((r[0], _us(r[1]), r[2]) for r in operator.periodic_counts(df, "user_id", "ts", "seq", 10_000, block_rows).collect())
        passes.add(len(seen))
        want = []
        for user in (0, 1):
            want += [(user, i * 7_000_000 + user + 10_000_000, min(i + 2, n)) for i in range(0, n, 2)]
        assert got == [*want, (2, 10_000_000, 100)]
    assert passes == {3}
