"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "page_views",
    "raw_lines",
    "logins",
    "order_events",
    "app_payments",
    "provider_payments",
    "user_actions",
    "action_rules",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, np.datetime64):
        return ("ts", int(pd.Timestamp(v).value // 1000))
    if hasattr(v, "isoformat") and hasattr(v, "year") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if hasattr(v, "hour"):
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ("ts", int(ts.value // 1000))
        return ("date", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def normalize(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    rows.sort(key=lambda r: repr(r))
    return cols, rows


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()], columns=df.columns)


def assert_same(spark_df, sql: str, base_dir: str, float_tol: float = 1e-9):
    expected = duck(sql, base_dir)
    got = spark_rows(spark_df)
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in expected.columns:
            expected[field.name] = [None if v is None or v is pd.NaT else pd.Timestamp(v).date() for v in expected[field.name]]
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    gcols, grows = normalize(got)
    ecols, erows = normalize(expected)
    assert len(grows) == len(erows), f"row count {len(grows)} != expected {len(erows)}"
    mismatches = [(g, e) for g, e in zip(grows, erows) if g != e]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
