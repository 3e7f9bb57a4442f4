"""Per-key state kept across micro-batches with ``applyInPandasWithState``.

Each function keeps the smallest state that the job needs (a count, or
the rows still waiting for the watermark), is called once per key and
micro-batch with that key's new rows, and survives restarts through the
query's checkpoint. Rows of one call are sorted by the job's order before
use, since Spark does not order them.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def running_count_stream(stream: DataFrame, key: str, order: list[str], out: str = "cnt") -> DataFrame:
    """Per key, the running count of rows, one value per row, across micro-batches.

    Output rows carry the input columns plus ``out``. Within a batch rows
    are counted in ``order``; batches are counted in arrival order.
    """
    fields = [f for f in stream.schema.fields]
    out_schema = T.StructType(fields + [T.StructField(out, T.LongType())])
    state_schema = T.StructType([T.StructField("count", T.LongType())])
    names = [f.name for f in fields]

    def fn(_key, pdfs, state):
        base = state.get[0] if state.exists else 0
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        n = len(pdf)
        pdf[out] = np.arange(base + 1, base + n + 1, dtype=np.int64)
        state.update((base + n,))
        yield pdf[names + [out]]

    return stream.groupBy(key).applyInPandasWithState(
        fn, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def pay_timeout_stream(events: DataFrame, within_ms: int) -> DataFrame:
    """Streaming form of the order payment timeout, fired by the watermark.

    ``events`` has ``event_id, user_id, order_id, event_type, ts`` and a
    watermark on ``ts``. Per order, rows wait in state until the watermark
    passes them, so out-of-order rows are placed correctly; a create is
    reported ``paid`` once its first later pay is known and no earlier one
    can still arrive, and ``timeout`` once the watermark passes
    ``create_ts + within`` with no pay before it. Copies of an event id are
    counted once.
    """
    out_schema = T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("create_event_id", T.LongType()),
            T.StructField("create_ts", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("pay_event_id", T.LongType()),
            T.StructField("pay_ts", T.TimestampType()),
            T.StructField("timeout_ts", T.TimestampType()),
        ]
    )
    state_schema = T.StructType([T.StructField("rows", T.StringType())])
    within_us = within_ms * 1000

    def to_row(order_id, c, status, pay):
        ts = pd.Timestamp(c["ts"], unit="us")
        return {
            "order_id": order_id,
            "user_id": c["user"],
            "create_event_id": c["id"],
            "create_ts": ts,
            "status": status,
            "pay_event_id": pay["id"] if pay else None,
            "pay_ts": pd.Timestamp(pay["ts"], unit="us") if pay else None,
            "timeout_ts": pd.Timestamp(c["ts"] + within_us, unit="us") if status == "timeout" else None,
        }

    def fn(key, pdfs, state):
        order_id = int(key[0])
        rows = {r["id"]: r for r in json.loads(state.get[0])} if state.exists else {}
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                ts_us = int(pd.Timestamp(r.ts).value // 1000)
                rows.setdefault(int(r.event_id), {"id": int(r.event_id), "user": r.user_id, "type": r.event_type, "ts": ts_us})
        wm_us = state.getCurrentWatermarkMs() * 1000
        ordered = sorted(rows.values(), key=lambda r: (r["ts"], r["id"]))
        emitted, keep = [], []
        for i, r in enumerate(ordered):
            if r["type"] != "create":
                continue
            pay = next((p for p in ordered[i + 1 :] if p["type"] == "pay"), None)
            if pay is not None and pay["ts"] <= wm_us:
                status = "paid" if pay["ts"] - r["ts"] < within_us else "timeout"
                emitted.append(to_row(order_id, r, status, pay if status == "paid" else None))
            elif r["ts"] + within_us <= wm_us:
                emitted.append(to_row(order_id, r, "timeout", None))
            else:
                keep.append(r)
        pending_deadlines = [r["ts"] + within_us for r in keep]
        # Pays stay while a create could still precede them.
        keep += [r for r in ordered if r["type"] == "pay" and r["ts"] > wm_us]
        if keep:
            state.update((json.dumps(keep),))
            if pending_deadlines:
                state.setTimeoutTimestamp(max(min(pending_deadlines) // 1000, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if emitted:
            yield pd.DataFrame(emitted, columns=[f.name for f in out_schema.fields])

    return events.groupBy("order_id").applyInPandasWithState(
        fn, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def _rows_state(state) -> list[dict]:
    return json.loads(state.get[0]) if state.exists else []


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def changelog_stream(stream: DataFrame, key: str, order: list[str], counted: str) -> DataFrame:
    """Changelog of each key's running count of rows where ``counted`` is true.

    The key's first row emits ``+I`` with the count; a later counted row
    emits ``-U`` (old) and ``+U`` (new); other rows emit nothing. Rows of a
    micro-batch are taken in ``order``; state is (rows seen, count).
    """
    out_schema = T.StructType(
        [
            T.StructField(key, stream.schema[key].dataType),
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )
    state_schema = T.StructType([T.StructField("seen", T.LongType()), T.StructField("count", T.LongType())])

    def fn(k, pdfs, state):
        seen, count = state.get if state.exists else (0, 0)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        out = []
        for seq, hit in zip(pdf[order[-1]], pdf[counted]):
            if seen == 0:
                count += int(bool(hit))
                out.append((k[0], int(seq), "+I", count))
            elif bool(hit):
                out.append((k[0], int(seq), "-U", count))
                count += 1
                out.append((k[0], int(seq), "+U", count))
            seen += 1
        state.update((seen, count))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return stream.groupBy(key).applyInPandasWithState(fn, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def followups_stream(stream: DataFrame, key: str, time_col: str, seq: str, delay_ms: int, wall_clock: bool = False) -> DataFrame:
    """Every row passed through, plus one timer row per key and deadline.

    Deadlines are ``time_col + delay`` (event time, fired when the watermark
    passes them) or, with ``wall_clock``, the processing time of arrival plus
    the delay (fired on the clock). Equal deadlines of a key fire once.
    """
    out_schema = T.StructType(
        [
            T.StructField(key, stream.schema[key].dataType),
            T.StructField("kind", T.StringType()),
            T.StructField("at", T.TimestampType()),
            T.StructField(seq, T.LongType()),
        ]
    )
    state_schema = T.StructType([T.StructField("rows", T.StringType())])
    delay_us = delay_ms * 1000
    timeout = GroupStateTimeout.ProcessingTimeTimeout if wall_clock else GroupStateTimeout.EventTimeTimeout

    def fn(k, pdfs, state):
        pending = set(_rows_state(state))
        out = []
        now_us = (state.getCurrentProcessingTimeMs() if wall_clock else state.getCurrentWatermarkMs()) * 1000
        for pdf in pdfs:
            for t, s in zip(pdf[time_col], pdf[seq]):
                out.append((k[0], "arrival", pd.Timestamp(t), int(s)))
                base = state.getCurrentProcessingTimeMs() * 1000 if wall_clock else _us(t)
                pending.add(base + delay_us)
        due = sorted(d for d in pending if d <= now_us)
        for d in due:
            out.append((k[0], "timer", pd.Timestamp(d, unit="us"), None))
            pending.discard(d)
        if pending:
            state.update((json.dumps(sorted(pending)),))
            if wall_clock:
                state.setTimeoutDuration(max(1, (min(pending) - now_us) // 1000))
            else:
                state.setTimeoutTimestamp(max(min(pending) // 1000, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if out:
            frame = pd.DataFrame(out, columns=[f.name for f in out_schema.fields])
            frame[seq] = frame[seq].astype("Int64")
            yield frame

    return stream.groupBy(key).applyInPandasWithState(fn, out_schema, state_schema, "append", timeout)


def consecutive_stream(stream: DataFrame, key: str, ts: str, tie: str, hit: str, n: int) -> DataFrame:
    """Matches of ``n`` adjacent rows of a key (in ``(ts, tie)`` order) that all hit.

    Rows wait in state until the watermark passes them, so rows that arrive
    out of order are placed correctly before matching; only the last
    ``n - 1`` hits of the current run are kept after that. Output per match:
    ``key, last_id, ids, times``.
    """
    out_schema = T.StructType(
        [
            T.StructField(key, stream.schema[key].dataType),
            T.StructField("last_id", T.LongType()),
            T.StructField("ids", T.ArrayType(T.LongType())),
            T.StructField("times", T.ArrayType(T.TimestampType())),
        ]
    )
    state_schema = T.StructType([T.StructField("buffer", T.StringType()), T.StructField("run", T.StringType())])

    def fn(k, pdfs, state):
        buffer, run = ([], []) if not state.exists else (json.loads(state.get[0]), json.loads(state.get[1]))
        for pdf in pdfs:
            for t, i, h in zip(pdf[ts], pdf[tie], pdf[hit]):
                buffer.append([_us(t), int(i), bool(h) if h is not None and not pd.isna(h) else False])
        wm_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort()
        ready = [r for r in buffer if r[0] < wm_us]
        buffer = [r for r in buffer if r[0] >= wm_us]
        out = []
        for t, i, h in ready:
            if not h:
                run = []
                continue
            run = (run + [[t, i]])[-n:]
            if len(run) == n:
                out.append((k[0], i, [r[1] for r in run], [pd.Timestamp(r[0], unit="us") for r in run]))
        state.update((json.dumps(buffer), json.dumps(run[-(n - 1):] if n > 1 else [])))
        if buffer:
            state.setTimeoutTimestamp(max(buffer[0][0] // 1000, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return stream.groupBy(key).applyInPandasWithState(
        fn, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def reconcile_stream(records: DataFrame, key: str, wait_ms: int) -> DataFrame:
    """Streaming reconciliation of two sides with at most one pending record.

    ``records`` has ``key, side`` (0 for the first side, 1 for the other),
    ``rid``, ``ts`` and a watermark on ``ts``. Records wait until the
    watermark passes them and are then processed in ``(ts, side, rid)``
    order; a pending record is reported alone as soon as the watermark is
    more than ``wait`` past it, so alerts do not wait for the next record.
    Output: ``key, side, rid, ts, other_rid, other_ts, status``.
    """
    out_schema = T.StructType(
        [
            T.StructField(key, records.schema[key].dataType),
            T.StructField("side", T.IntegerType()),
            T.StructField("rid", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("other_rid", T.LongType()),
            T.StructField("other_ts", T.TimestampType()),
            T.StructField("status", T.StringType()),
        ]
    )
    state_schema = T.StructType([T.StructField("buffer", T.StringType()), T.StructField("pending", T.StringType())])
    wait_us = wait_ms * 1000

    def fn(k, pdfs, state):
        buffer, pending = ([], None) if not state.exists else (json.loads(state.get[0]), json.loads(state.get[1]))
        for pdf in pdfs:
            for t, s, r in zip(pdf["ts"], pdf["side"], pdf["rid"]):
                buffer.append([_us(t), int(s), int(r)])
        wm_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort()
        ready = [r for r in buffer if r[0] < wm_us]
        buffer = [r for r in buffer if r[0] >= wm_us]
        out = []

        def alone(p):
            out.append((k[0], p[1], p[2], pd.Timestamp(p[0], unit="us"), None, None, "alone"))

        for rec in ready:
            if pending is not None and pending[0] + wait_us < rec[0]:
                alone(pending)
                pending = None
            if pending is not None and pending[1] != rec[1]:
                out.append((k[0], pending[1], pending[2], pd.Timestamp(pending[0], unit="us"), rec[2], pd.Timestamp(rec[0], unit="us"), "matched"))
                pending = None
            else:
                pending = rec
        if pending is not None and pending[0] + wait_us < wm_us and not any(b[0] <= pending[0] + wait_us for b in buffer):
            alone(pending)
            pending = None
        state.update((json.dumps(buffer), json.dumps(pending)))
        deadlines = [b[0] for b in buffer] + ([pending[0] + wait_us] if pending is not None else [])
        if deadlines:
            state.setTimeoutTimestamp(max(min(deadlines) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out:
            frame = pd.DataFrame(out, columns=[f.name for f in out_schema.fields])
            frame["other_rid"] = frame["other_rid"].astype("Int64")
            yield frame

    return records.groupBy(key).applyInPandasWithState(
        fn, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def previous_row_stream(stream: DataFrame, key: str, ts: str, tie: str, value: str) -> DataFrame:
    """Each row with the key's previous row in ``(ts, tie)`` order, once the watermark passes it.

    Output: ``key, tie, ts, value, prev_tie, prev_ts, prev_value``; a key's
    first row has no previous row and is not emitted. Only the last row of
    each key is kept once rows are emitted.
    """
    vtype = stream.schema[value].dataType
    out_schema = T.StructType(
        [
            T.StructField(key, stream.schema[key].dataType),
            T.StructField(tie, T.LongType()),
            T.StructField(ts, T.TimestampType()),
            T.StructField(value, vtype),
            T.StructField("prev_" + tie, T.LongType()),
            T.StructField("prev_" + ts, T.TimestampType()),
            T.StructField("prev_" + value, vtype),
        ]
    )
    state_schema = T.StructType([T.StructField("buffer", T.StringType()), T.StructField("last", T.StringType())])

    def fn(k, pdfs, state):
        buffer, last = ([], None) if not state.exists else (json.loads(state.get[0]), json.loads(state.get[1]))
        for pdf in pdfs:
            for t, i, v in zip(pdf[ts], pdf[tie], pdf[value]):
                buffer.append([_us(t), int(i), None if v is None or (isinstance(v, float) and np.isnan(v)) else v])
        wm_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in buffer if r[0] < wm_us]
        buffer = [r for r in buffer if r[0] >= wm_us]
        out = []
        for r in ready:
            if last is not None:
                out.append((k[0], r[1], pd.Timestamp(r[0], unit="us"), r[2], last[1], pd.Timestamp(last[0], unit="us"), last[2]))
            last = r
        state.update((json.dumps(buffer), json.dumps(last)))
        if buffer:
            state.setTimeoutTimestamp(max(buffer[0][0] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return stream.groupBy(key).applyInPandasWithState(
        fn, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def use_disk_backed_state(spark) -> None:
    """Keep streaming state in RocksDB, so per-key state can exceed memory."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
