"""Watermark and late-data audits over the page-view delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import SECOND, Duration, epoch_ms, floor_to, ms_to_ts
from tidemark.operators import watermarks as WM
from tidemark.sources.tables import read_table

MARKER_USER = "u0000000001"


def _arrival() -> list[str]:
    return ["arrival_ts", "seq"]


def _views(spark: SparkSession, base_dir: str, extra: list[str]) -> DataFrame:
    return read_table(spark, base_dir, "page_views", ["seq", "arrival_ts", "ts", *extra])


def watermark_audit(spark: SparkSession, base_dir: str, delay: Duration = 5 * SECOND) -> DataFrame:
    """For every delivery, the bounded-disorder watermark before and after it."""
    out = WM.bounded_watermarks(_views(spark, base_dir, []), _arrival(), "ts", delay)
    return out.select("seq", "wm_before", "wm_after")


_WM_DUCK = """
w AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             max(ts) OVER (ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS ma
      FROM page_views)"""

WATERMARK_AUDIT_SQL = f"""
WITH {_WM_DUCK}
SELECT seq, mb - INTERVAL 5001 MILLISECOND AS wm_before, ma - INTERVAL 5001 MILLISECOND AS wm_after FROM w
"""


def punctuated_watermark_audit(spark: SparkSession, base_dir: str, marker: str = MARKER_USER) -> DataFrame:
    """The watermark only marker rows move (to their time minus 1 ms), and late rows."""
    out = WM.marker_watermarks(_views(spark, base_dir, ["user_id"]), _arrival(), "ts", F.col("user_id") == marker)
    return out.select("seq", "wm_before", WM.late_flag("ts").alias("is_late"))


PUNCTUATED_WATERMARK_AUDIT_SQL = """
WITH w AS (
  SELECT *, max(CASE WHEN user_id = 'u0000000001' THEN ts END)
              OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 MILLISECOND AS wm_before
  FROM page_views)
SELECT seq, wm_before, coalesce(ts <= wm_before, false) AS is_late FROM w
"""


def source_watermark_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sender-stamped watermark each delivery met, and whether it was behind."""
    out = WM.supplied_watermarks(_views(spark, base_dir, ["source_watermark"]), _arrival(), "source_watermark")
    return out.select("seq", "wm_before", WM.late_flag("ts").alias("is_late"))


SOURCE_WATERMARK_AUDIT_SQL = """
WITH w AS (
  SELECT *, max(source_watermark) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before
  FROM page_views)
SELECT seq, wm_before, coalesce(ts <= wm_before, false) AS is_late FROM w
"""


def late_row_audit(
    spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, delay: Duration = 5 * SECOND
) -> DataFrame:
    """Which deliveries a tumbling window behind a bounded watermark drops as late."""
    out = WM.bounded_watermarks(_views(spark, base_dir, []), _arrival(), "ts", delay)
    ws = floor_to(epoch_ms("ts"), size)
    return out.select(
        "seq", ms_to_ts(ws).alias("window_start"), "wm_before", WM.window_late_flag(ws, size).alias("is_late")
    )


LATE_ROW_AUDIT_SQL = f"""
WITH {_WM_DUCK},
x AS (SELECT seq, make_timestamp((epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000)) * 1000) AS window_start,
             mb - INTERVAL 5001 MILLISECOND AS wm_before FROM w)
SELECT seq, window_start, wm_before,
       coalesce(wm_before >= window_start + INTERVAL 9999 MILLISECOND, false) AS is_late
FROM x
"""


def watermark_window_report(
    spark: SparkSession, base_dir: str, size: Duration = 10 * SECOND, delay: Duration = 5 * SECOND
) -> DataFrame:
    """Per-user window counts without late rows, with the watermark that closed each window."""
    pv = _views(spark, base_dir, ["user_id"])
    return WM.window_counts_with_close(pv, _arrival(), "ts", "user_id", size, delay)


WATERMARK_WINDOW_REPORT_SQL = f"""
WITH {_WM_DUCK},
x AS (SELECT user_id, epoch_ms(ts) - (((epoch_ms(ts) % 10000) + 10000) % 10000) AS ws,
             mb - INTERVAL 5001 MILLISECOND AS wm_before, ma - INTERVAL 5001 MILLISECOND AS wm_after FROM w),
c AS (SELECT user_id, ws, count(*) AS cnt FROM x
      WHERE user_id IS NOT NULL
        AND NOT coalesce(wm_before >= make_timestamp((ws + 9999) * 1000), false)
      GROUP BY user_id, ws)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, cnt,
       (SELECT min(wm_after) FROM x WHERE wm_after >= make_timestamp((c.ws + 9999) * 1000)) AS close_watermark
FROM c
"""
