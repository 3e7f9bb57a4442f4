"""Plain text inputs: lines of log files with their exact numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tidemark.session import checkpoint


def line_pieces(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """``file_name`` (path below ``folder``), ``piece`` and ``line`` of all lines in the files below ``folder``.

    Large files are split by byte ranges and read by many tasks; ``piece`` is the
    byte at which the range of a line starts. Lines end with a newline only, so a
    carriage return stays in its line, and a final newline makes no extra line.
    """
    files = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    root = folder.rstrip("/").split("://")[-1] + "/"
    name = F.regexp_replace(F.col("_metadata.file_path"), "^.*?\\Q" + root + "\\E", "")
    return files.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("piece"), F.col("value").alias("line"))


def number_lines(pieces: DataFrame) -> DataFrame:
    """``file_name``, 1-based ``line_no`` and ``line`` of the lines that ``line_pieces`` read.

    A line's number is its place in its piece plus the lines of all earlier pieces of
    the file, which are summed over one row per piece. The lines are checkpointed
    first, since another scan might split the files elsewhere.
    """
    read = checkpoint(pieces.withColumn("_place", F.monotonically_increasing_id()))
    sizes = read.groupBy("file_name", "piece").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "piece", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return read.join(offsets, ["file_name", "piece"]).select("file_name", (F.col("_place") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the log files below ``folder`` with their file and line number, in no order."""
    return number_lines(line_pieces(spark.read, folder))
