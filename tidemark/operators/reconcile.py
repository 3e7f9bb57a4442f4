"""Reconciliation of two record streams per key with at most one pending record.

Records of both sides are taken per key in ``(ts, side, id)`` order. A
record first reports alone any pending record more than ``wait`` older than
it; then it matches the pending record of the other side, or becomes the
pending record of its own side (silently replacing one already there).
Records still pending at the end are reported alone.

After any record, the state is either empty (it matched) or that record
itself pending, so the machine reduces to window arithmetic: a record
matches its predecessor when the predecessor was left pending and the two
are of different sides within ``wait``. Along a maximal stretch of rows that
satisfy the second condition, "left pending" alternates, so a row matches
exactly when its 1-based position in that stretch is odd. Positions and
stretch starts are running aggregates, and the successor of a pending
record is fetched by joining on ``(key, position + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import Duration, plus
from tidemark.operators.ordered import running
from tidemark.session import checkpoint

MATCHED = "matched"
LEFT_ALONE = "provider_missing"
RIGHT_ALONE = "app_missing"


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    wait: Duration,
    left_alone: str = LEFT_ALONE,
    right_alone: str = RIGHT_ALONE,
) -> DataFrame:
    """Report matched pairs and unmatched records of two sides per key.

    ``left`` has ``key, left_id, ts``; ``right`` has ``key, right_id, ts``.
    Left records come first at equal times. Returns ``key, left_id, left_ts,
    right_id, right_ts, status``.
    """
    recs = left.select(key, F.lit(0).alias("side"), F.col(left_id).cast("long").alias("rid"), "ts").unionByName(
        right.select(key, F.lit(1).alias("side"), F.col(right_id).cast("long").alias("rid"), "ts")
    )
    order = ["ts", "side", "rid"]
    one = F.lit(1).cast("long")
    prev = F.struct(F.col("ts").alias("ts"), F.col("side").alias("side"), F.col("rid").alias("rid"))
    r1 = running(recs, [key], order, {"_before": ("sum", one), "_prev": ("max", prev)}, exclusive=True, keep_keys=True)
    r1 = checkpoint(r1)
    r1 = r1.withColumn("_pos", F.col("_before") + 1)
    follows = (
        F.col("_prev").isNotNull()
        & (F.col("_prev.side") != F.col("side"))
        & (F.col("ts") <= plus(F.col("_prev.ts"), wait))
    )
    stretch_break = F.when(follows, F.lit(0).cast("long")).otherwise(F.col("_pos"))
    r2 = running(r1.withColumn("_follows", follows), [key], order, {"_sb": ("max", stretch_break)}, bucketed=True)
    r2 = r2.withColumn("_matches_prev", ((F.col("_pos") - F.col("_sb")) % 2) == 1)

    # Both the pending records and their successors come from here.
    base = checkpoint(r2.select(key, "_pos", "side", "rid", "ts", "_matches_prev"))
    pending = base.where(~F.col("_matches_prev"))
    successor = base.select(
        key,
        (F.col("_pos") - 1).alias("_pos"),
        F.col("side").alias("n_side"),
        F.col("rid").alias("n_rid"),
        F.col("ts").alias("n_ts"),
        F.col("_matches_prev").alias("n_matches"),
    )
    p = pending.join(successor, [key, "_pos"], "left")

    matched = p.where(F.coalesce(F.col("n_matches"), F.lit(False)))
    alone = p.where(F.col("n_rid").isNull() | (F.col("n_ts") > plus(F.col("ts"), wait)))

    def side_cols(is_left, rid, ts):
        return (
            F.when(is_left, rid).alias(left_id),
            F.when(is_left, ts).alias("left_ts"),
            F.when(~is_left, rid).alias(right_id),
            F.when(~is_left, ts).alias("right_ts"),
        )

    pend_left = F.col("side") == 0
    matched_out = matched.select(
        key,
        F.when(pend_left, F.col("rid")).otherwise(F.col("n_rid")).alias(left_id),
        F.when(pend_left, F.col("ts")).otherwise(F.col("n_ts")).alias("left_ts"),
        F.when(pend_left, F.col("n_rid")).otherwise(F.col("rid")).alias(right_id),
        F.when(pend_left, F.col("n_ts")).otherwise(F.col("ts")).alias("right_ts"),
        F.lit(MATCHED).alias("status"),
    )
    alone_out = alone.select(
        key,
        *side_cols(pend_left, F.col("rid"), F.col("ts")),
        F.when(pend_left, F.lit(left_alone)).otherwise(F.lit(right_alone)).alias("status"),
    )
    return matched_out.unionByName(alone_out)
