"""Streaming readers: landed tables, text lines and collector log files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordered import BUCKET, order_buckets
from tidemark.sources.text import line_pieces


def table_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` (and its subfolders) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def log_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of collector log files landing below ``folder``: ``file_name``, ``piece`` and ``line``.

    Large files are read in pieces by many tasks. All pieces of a file come in one
    micro-batch, where :func:`tidemark.sources.text.number_lines` numbers the lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return line_pieces(reader, folder)


def replay_slices(df: DataFrame, order: list[str], folder: str, slices: int) -> Iterator[str]:
    """Write ``df`` slice by slice in ``order``, each with many tasks, and yield after each slice.

    A stream over ``folder`` that runs to the end of its input after each slice
    takes that slice as one micro-batch.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // slices + 1
    ranged = order_buckets(df, order, slices * tasks)
    for i in range(slices):
        path = f"{folder.rstrip('/')}/slice_{i:05d}"
        ranged.where(F.col(BUCKET).between(i * tasks, (i + 1) * tasks - 1)).drop(BUCKET).write.parquet(path)
        yield path


def replay_folder(df: DataFrame, order: list[str], folder: str, slices: int) -> list[str]:
    """Write ``df`` as ``slices`` consecutive files in ``order``, oldest first.

    A file-watching stream over ``folder`` with ``maxFilesPerTrigger=1``
    then replays the table one slice per micro-batch, in order, as a
    collector would have delivered it. Slices come from a range partition
    of ``order`` and are written one after another, so file times follow
    the order.
    """
    ranged = order_buckets(df, order, slices)
    paths = []
    for i in range(slices):
        path = f"{folder.rstrip('/')}/slice_{i:05d}"
        ranged.where(F.col(BUCKET) == i).drop(BUCKET).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths
