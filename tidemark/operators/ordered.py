"""Running aggregates in a total order, without funnelling a key into one task.

Many jobs need, for every row, an aggregate over all earlier rows of its key
(a running count, the previous action, the watermark seen so far). The plain
form, ``Window.partitionBy(key).orderBy(order)``, puts each key in one task;
with no key it puts the whole table in one task, and a hot key (a monitoring
account with a tenth of all rows) turns into a straggler.

Here the rows are first range-partitioned on the order columns into
``buckets`` slices of near-equal size, and each slice number is kept as a
column (see :func:`order_buckets`). A running aggregate is then the
combination of

- a window over ``(key, slice)``, bounded by the slice size, and
- a carry: the aggregate of the key over all earlier slices, from a summary
  table with at most one row per key and slice.

Only associative aggregates decompose this way: ``sum``, ``min`` and ``max``
(``min``/``max`` of a struct give first/last-by-order values). Previous-row
lookups use the running row number as a join key instead of ``lag``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint


BUCKET = "_bucket"

_COMBINE = {
    "sum": lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    "min": lambda local, carry: F.least(local, carry),
    "max": lambda local, carry: F.greatest(local, carry),
}
_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

_NULL_STANDIN = {
    T.StringType: lambda: F.lit(""),
    T.LongType: lambda: F.lit(0).cast("long"),
    T.IntegerType: lambda: F.lit(0),
    T.TimestampType: lambda: F.timestamp_micros(F.lit(0).cast("long")),
}


def default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def order_buckets(df: DataFrame, order: list[str], buckets: int | None = None, descending: bool = False) -> DataFrame:
    """Range-partition ``df`` on ``order`` and number the slices in ``_bucket``.

    Slice numbers increase along the order (descending when asked). Spark
    samples the order to place the range boundaries, so slices hold about
    the same number of rows whatever the key distribution. The result is
    checkpointed so that every consumer sees the same slices and a lost
    executor recomputes from the checkpoint.
    """
    n = buckets or default_buckets(df)
    sort = [F.col(c).desc() if descending else F.col(c) for c in order]
    ranged = df.repartitionByRange(n, *sort).withColumn(BUCKET, F.spark_partition_id())
    return checkpoint(ranged)


def _key_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each nullable key by (value or stand-in, is-null flag).

    Groups then follow SQL (null is one group) while every join stays a plain
    equi-join that can reuse the window's partitioning.
    """
    names = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        standin = _NULL_STANDIN.get(type(types[k]), None)
        if standin is None:
            raise TypeError(f"unsupported key type for {k}: {types[k]}")
        df = df.withColumn(f"_k{i}", F.coalesce(F.col(k), standin())).withColumn(f"_n{i}", F.col(k).isNull())
        names += [f"_k{i}", f"_n{i}"]
    return df, names


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, tuple[str, Column]],
    *,
    exclusive: bool = False,
    buckets: int | None = None,
    bucketed: bool = False,
    descending: bool = False,
    keep_keys: bool = False,
) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(op, value)`` with ``op`` one of
    ``sum``, ``min``, ``max``. The aggregate covers the rows of the same key
    (nulls form one group) up to and including the row in ``order``, or only
    the rows before it when ``exclusive``. Running sums start at 0; running
    minima and maxima skip nulls and are null when there is nothing to take.
    ``order`` names the order columns (ascending, or all descending with
    ``descending``); it must be a total order (end it with a unique column)
    and the leading column must be numeric or a timestamp and not null.

    Pass ``bucketed=True`` when ``df`` already carries ``_bucket`` from
    ``order_buckets`` (or an earlier call) with the same order. A call with
    ``keep_keys=True`` leaves its internal key columns in the output; a
    following ``bucketed`` call on the same keys then reuses them, and with
    them the partitioning on (key, slice), so its window needs no shuffle.
    """
    b = df if bucketed else order_buckets(df, order, buckets, descending)
    sort = [F.col(c).desc() if descending else F.col(c) for c in order]
    reuse = bucketed and all(f"_k{i}" in b.columns and f"_n{i}" in b.columns for i in range(len(keys)))
    if reuse:
        kcols = [c for i in range(len(keys)) for c in (f"_k{i}", f"_n{i}")]
    else:
        b, kcols = _key_columns(b, keys)
    names = list(aggs)
    values = [aggs[n][1].alias(f"_v_{n}") for n in names]
    tmp = b.select("*", *values)

    frame_end = -1 if exclusive else Window.currentRow
    w_local = Window.partitionBy(*kcols, BUCKET).orderBy(*sort).rowsBetween(Window.unboundedPreceding, frame_end)
    local = tmp.select("*", *[_AGG[aggs[n][0]](f"_v_{n}").over(w_local).alias(f"_l_{n}") for n in names])

    summary = tmp.groupBy(*kcols, BUCKET).agg(*[_AGG[aggs[n][0]](f"_v_{n}").alias(f"_t_{n}") for n in names])
    w_carry = Window.partitionBy(*kcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *kcols, BUCKET, *[_AGG[aggs[n][0]](f"_t_{n}").over(w_carry).alias(f"_c_{n}") for n in names]
    )

    out = local.join(carry, on=[*kcols, BUCKET], how="inner")
    kept = [c for c in b.columns if keep_keys or c not in kcols]
    out = out.select(*kept, *[_COMBINE[aggs[n][0]](F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in names])
    return out


def first_by(order: list[str], value: Column) -> Column:
    """A struct whose minimum in ascending ``order`` carries the first row's ``value``.

    Use with op ``min`` and read field ``v``; a null ``value`` is kept,
    unlike ``first(ignorenulls)``.
    """
    return F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], value.alias("v"))
