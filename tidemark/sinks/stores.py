"""Executor-side writers for key-value, document, wide-column and chunked sinks.

Client protocol (any object with these methods; ``close`` is optional):

- key-value: ``hset(name, mapping)`` sets fields of hash ``name``.
- documents: ``bulk_index(index, docs)`` with ``docs`` a list of
  ``(doc_id, json_text)``; the id makes a retry overwrite.
- wide-column: ``put(table, cells)`` with ``cells`` a list of
  ``(row_key, family, qualifier, value)`` byte strings.
- chunks: ``deliver(chunk_id, rows)`` with ``rows`` a list of dicts; the
  chunk id makes a redelivery idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import running


def _close(client) -> None:
    close = getattr(client, "close", None)
    if callable(close):
        close()


def _batched(rows: Iterable, size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def upsert_hash(df: DataFrame, factory: Callable, name: str, field: str, value: str, batch_size: int = 1000) -> None:
    """``HSET name field value`` for every row, one client per task.

    Feed it one row per field (for last-write-wins, the latest row per key,
    as the shaping job computes), so the final state does not depend on the
    order tasks run in and a replay writes the same values again.
    """

    def write(rows):
        client = factory()
        try:
            for batch in _batched(rows, batch_size):
                client.hset(name, {r[field]: r[value] for r in batch})
        finally:
            _close(client)

    df.select(field, value).foreachPartition(write)


def bulk_index(df: DataFrame, factory: Callable, batch_size: int = 500) -> None:
    """Bulk-index ``(doc_id, index, doc)`` rows, one client per task."""

    def write(rows):
        client = factory()
        try:
            for batch in _batched(rows, batch_size):
                by_index: dict[str, list] = {}
                for r in batch:
                    by_index.setdefault(r["index"], []).append((r["doc_id"], r["doc"]))
                for index, docs in by_index.items():
                    client.bulk_index(index, docs)
        finally:
            _close(client)

    df.select("doc_id", "index", "doc").foreachPartition(write)


def put_cells(df: DataFrame, factory: Callable, table: str, batch_size: int = 1000) -> None:
    """Put ``(row_key, family, qualifier, value)`` cells; one connection per task."""

    def write(rows):
        client = factory()
        try:
            for batch in _batched(rows, batch_size):
                client.put(
                    table,
                    [(bytes(r["row_key"]), bytes(r["family"]), bytes(r["qualifier"]), bytes(r["value"])) for r in batch],
                )
        finally:
            _close(client)

    df.select("row_key", "family", "qualifier", "value").foreachPartition(write)


def chunk_rows(df: DataFrame, order: list[str], size: int = 10) -> DataFrame:
    """Number rows into chunks of ``size`` in ``order``: adds ``chunk_id`` and ``chunk_pos``.

    Every chunk is full except the last, which holds the remainder. The
    global position is a running count computed slice by slice, so no task
    sees more than its slice.
    """
    ranked = running(df, [], order, {"_pos": ("sum", F.lit(1).cast("long"))})
    return (
        ranked.withColumn("chunk_id", F.floor((F.col("_pos") - 1) / size).cast("long"))
        .withColumn("chunk_pos", (F.pmod(F.col("_pos") - 1, F.lit(size)) + 1).cast("int"))
        .drop("_pos", "_bucket")
    )


def deliver_chunks(chunked: DataFrame, factory: Callable, columns: list[str]) -> None:
    """Deliver each chunk as one call, in chunk-position order, one client per task."""
    rows = chunked.select("chunk_id", "chunk_pos", *columns).repartition("chunk_id").sortWithinPartitions(
        "chunk_id", "chunk_pos"
    )

    def write(it):
        client = factory()
        try:
            current, buf = None, []
            for r in it:
                if current is not None and r["chunk_id"] != current:
                    client.deliver(current, buf)
                    buf = []
                current = r["chunk_id"]
                buf.append({c: r[c] for c in columns})
            if buf:
                client.deliver(current, buf)
        finally:
            _close(client)

    rows.foreachPartition(write)


def latest_per_key(df: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """The last row per key in ``order`` (map-side ``max_by``), for upserts."""
    last = F.max_by(F.struct(*value_cols), F.struct(*order))
    out = df.groupBy(key).agg(last.alias("_l"))
    return out.select(key, *[F.col(f"_l.{c}").alias(c) for c in value_cols])



def deliver_stream_in_chunks(
    stream: DataFrame, factory: Callable, columns: list[str], order: list[str], pending_path: str, checkpoint: str, size: int = 10
):
    """Deliver a stream in chunks of ``size`` rows; a partial chunk waits for more rows.

    Each micro-batch takes the rows left over by the previous batch (kept
    under ``pending_path``), numbers them with the new rows in ``order``,
    delivers the full chunks (ids continue across batches) and keeps the
    remainder for the next batch. A batch replayed after a restart reads the
    same leftovers and delivers the same chunk ids, so delivery is
    idempotent; call :func:`flush_pending_chunks` to deliver a final
    partial chunk.
    """
    spark = stream.sparkSession
    cols = list(dict.fromkeys([*order, *columns]))

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = f"{pending_path.rstrip('/')}/after={batch_id - 1}"
        base = 0
        rows = batch.select(*cols)
        if _path_exists(spark, prev):
            left = spark.read.parquet(prev)
            base = left.select(F.max("_base")).first()[0] or 0
            rows = left.where("_pending").select(*cols).unionByName(rows)
        chunked = chunk_rows(rows, order, size).withColumn("chunk_id", F.col("chunk_id") + F.lit(base))
        sizes = chunked.groupBy("chunk_id").count()
        full = chunked.join(sizes.where(F.col("count") == size).select("chunk_id"), "chunk_id", "left_semi")
        deliver_chunks(full, factory, columns)
        rest = chunked.join(sizes.where(F.col("count") < size).select("chunk_id"), "chunk_id", "left_semi")
        n_full = full.select("chunk_id").distinct().count()
        # One more row keeps the next chunk id even when no row is left over.
        mark = spark.range(1).select(F.lit(False).alias("_pending"))
        kept = rest.select(*cols, F.lit(True).alias("_pending")).unionByName(mark, allowMissingColumns=True)
        kept.withColumn("_base", F.lit(base + n_full).cast("long")).write.mode("overwrite").parquet(
            f"{pending_path.rstrip('/')}/after={batch_id}"
        )

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()


def flush_pending_chunks(spark, factory: Callable, columns: list[str], order: list[str], pending_path: str) -> None:
    """Deliver the rows left pending by the latest micro-batch as a final partial chunk."""
    latest = _latest_pending(spark, pending_path)
    if latest is None:
        return
    left = spark.read.parquet(latest)
    base = left.select(F.max("_base")).first()[0] or 0
    chunked = chunk_rows(left.where("_pending").drop("_base", "_pending"), order, 10**9).withColumn("chunk_id", F.col("chunk_id") + F.lit(base))
    deliver_chunks(chunked, factory, columns)


def _latest_pending(spark, pending_path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(pending_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("after="):
            ids.append(int(name.split("=", 1)[1]))
    return f"{pending_path.rstrip('/')}/after={max(ids)}" if ids else None


def _path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
