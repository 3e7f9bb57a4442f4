"""Filters, fan-out, routing, merging and explicit partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import default_buckets
from tidemark.session import checkpoint, shared_folder


def route(df: DataFrame, routes: list[tuple[str, Column]], default: str, col: str = "route") -> DataFrame:
    """Tag each row with the first route whose predicate holds, else ``default``.

    A null predicate counts as false, so rows with null keys take the
    default route.
    """
    expr = None
    for name, pred in routes:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(col, expr)


def write_routes(
    df: DataFrame,
    path: str,
    col: str = "route",
    schemas: dict[str, list[str]] | None = None,
    fmt: str = "parquet",
    routes: list[str] | None = None,
) -> None:
    """Write each route to its own folder ``path/<col>=<route>``.

    With ``schemas``, a route keeps only its listed columns (side outputs
    with their own shape) and is written even when empty; other routes keep
    all columns. Without ``schemas`` one pass writes all routes. ``routes``
    names the routes to write; by default the routes present in ``df``.
    """
    if not schemas and routes is None:
        df.write.mode("overwrite").partitionBy(col).format(fmt).save(path)
        return
    if routes is None:
        routes = [r[col] for r in df.select(col).distinct().collect()]
    for r in sorted(set(routes) | set(schemas or {})):
        part = df.where(F.col(col) == r)
        cols = (schemas or {}).get(r)
        part = part.select(*cols) if cols else part.drop(col)
        part.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{col}={r}")


def even_partitions(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """Repartition into ``n`` partitions whose row counts differ by at most one.

    Round-robin repartitioning starts every input partition at its own
    offset, so totals can differ by up to the number of input partitions.
    Here each row gets its global position in ``order`` (its place in a sorted
    slice, after the rows of all earlier slices) and lands in partition
    ``position mod n``. Each partition is a folder of Parquet files below
    ``spark.checkpoint.dir``: few tasks read much of the data each, and columns
    take far fewer bytes than shuffled rows.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(default_buckets(df), *order).sortWithinPartitions(*order)
    slices = checkpoint(ranged).withColumn("_slice", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    sizes = slices.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    earlier = F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_slice", (earlier - F.col("_first")).alias("_start"))
    placed = slices.join(F.broadcast(starts), "_slice").withColumn("_part", F.pmod(F.col("_start") + F.col("_place"), F.lit(n)).cast("int"))
    path = shared_folder(spark, "even-partitions")
    rows = placed.select(*df.columns, "_part")
    rows.write.partitionBy("_part").option("compression", "zstd").parquet(path)
    back = spark.read.schema(rows.schema).parquet(path)
    # Spark merges a union of plans that it knows to be one partition each into a single partition.
    # The second coalesce hides that from it, and the filter, which all rows pass, keeps the two apart.
    single = [back.where(F.col("_part") == i).drop("_part").coalesce(1).where(F.spark_partition_id() >= 0).coalesce(2) for i in range(n)]
    return reduce(DataFrame.union, single)


def partition_by_expr(df: DataFrame, n: int, part: Column) -> DataFrame:
    """Place every row in partition ``part`` (an int in ``[0, n)``) as given."""
    return df.repartitionById(n, part)
