"""Text-file and message-topic sinks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

GIBIBYTE = 1 << 30


def number_files(df: DataFrame, line_col: str, max_bytes: int) -> DataFrame:
    """The lines, and for each the number of the file it belongs to (``file``), counted by task.

    A task sums up the bytes of its lines in order and starts a new file at every
    ``max_bytes``, so a file exceeds the limit by less than one line.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            ends = written + np.cumsum(pc.fill_null(pc.binary_length(batch[0]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            starts = np.append(written, ends[:-1])[: len(ends)]
            written = int(ends[-1]) if len(ends) else written
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(starts // max_bytes)], [line_col, "file"])

    return df.select(F.col(line_col).cast("string").alias(line_col)).mapInArrow(number, T.StructType([T.StructField(line_col, T.StringType()), T.StructField("file", T.LongType())]))


def write_lines(df: DataFrame, path: str, line_col: str = "line", max_bytes: int = GIBIBYTE, mode: str = "overwrite") -> None:
    """Write one UTF-8 line per row to files of about ``max_bytes`` at most, below ``path/file=<n>``.

    Spark commits a job's files atomically at the end, so a failed or
    retried job leaves no partial lines.
    """
    number_files(df, line_col, max_bytes).write.mode(mode).partitionBy("file").text(path)


def stream_lines(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    line_col: str = "line",
    roll_every: str = "15 minutes",
    max_bytes: int = GIBIBYTE,
) -> StreamingQuery:
    """Stream lines to text files, starting new files every ``roll_every`` and at ``max_bytes``.

    Every micro-batch writes new files and records them in the sink's
    commit log under ``path/_spark_metadata``; readers that use that log
    (Spark's file source) see no partial or duplicate files after a restart
    from ``checkpoint``.
    """
    writer = number_files(stream, line_col, max_bytes).writeStream.format("text").partitionBy("file")
    return writer.option("path", path).option("checkpointLocation", checkpoint).trigger(processingTime=roll_every).start()


def publish_messages(df: DataFrame, bootstrap_servers: str, topic: str | None = None, **options: str) -> None:
    """Publish ``(key, value)`` rows (plus ``topic`` if present) with Spark's Kafka writer.

    Needs the Kafka connector on the classpath. Delivery is at least once:
    a retried task sends its rows again.
    """
    cols = [c for c in ("topic", "key", "value") if c in df.columns and not (topic and c == "topic")]
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def stream_messages(stream: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None) -> StreamingQuery:
    """Streaming form of :func:`publish_messages`; at least once across restarts."""
    cols = [c for c in ("topic", "key", "value") if c in stream.columns and not (topic and c == "topic")]
    writer = (
        stream.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
