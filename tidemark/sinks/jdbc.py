"""Relational sink: batched inserts that a replay cannot duplicate.

Rows go from the executors straight to the database with Spark's JDBC
writer (``batchsize`` rows per round trip, one transaction per task). To
make a whole batch idempotent, it is first written to a staging table named
after the batch (overwritten on retry), then moved into the target by one
transaction that also records the batch id; a batch whose id is already
recorded is skipped. Only that transaction runs on the driver, and no row
passes through it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def move_statements(
    spark: SparkSession, url: str, table: str, columns: list[str], staging: str, ledger: str, batch_id: int
) -> list[str]:
    """SQL that records a batch and moves its staged rows to ``table``, with column names quoted as the database of ``url`` wants."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    cols = ", ".join(dialect.quoteIdentifier(c) for c in columns)
    return [
        f"INSERT INTO {ledger} (batch_id) VALUES ({int(batch_id)})",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
    ]


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str], unless: str | None = None) -> None:
    """Run all statements in one transaction, or none if the query ``unless`` finds a row."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if not (unless and stmt.executeQuery(unless).next()):
            for sql in statements:
                stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def insert_batch(
    df: DataFrame,
    url: str,
    table: str,
    columns: dict[str, str],
    batch_id: int,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    retries: int = 5,
    ledger: str | None = None,
) -> None:
    """Insert ``df`` into ``table`` exactly once for ``batch_id``.

    ``columns`` maps target column names to DataFrame columns, e.g.
    ``{"user": "user_id", "url": "url"}``. ``ledger`` (default
    ``<table>_batches``) is a table with one ``batch_id BIGINT`` column that
    records applied batches. A failed move is retried up to ``retries``
    times with a growing pause.
    """
    props = dict(properties or {})
    ledger = ledger or f"{table}_batches"
    staging = f"{table}_staging_{int(batch_id)}"
    shaped = df.selectExpr(*[f"`{src}` AS `{dst}`" for dst, src in columns.items()])
    shaped.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, staging, properties=props)
    move = move_statements(df.sparkSession, url, table, list(columns), staging, ledger, batch_id)
    applied = f"SELECT batch_id FROM {ledger} WHERE batch_id = {int(batch_id)}"
    for attempt in range(retries + 1):
        try:
            _execute(df.sparkSession, url, props, move, unless=applied)
            break
        except Exception:
            if attempt == retries:
                raise
            time.sleep(0.2 * (2**attempt))
    _execute(df.sparkSession, url, props, [f"DROP TABLE {staging}"])


def stream_inserts(stream: DataFrame, url: str, table: str, columns: dict[str, str], checkpoint: str, **kwargs):
    """Streaming form: each micro-batch is inserted once, keyed by its batch id.

    A trigger of 200 ms with ``maxOffsetsPerTrigger``/``maxFilesPerTrigger``
    on the source bounds a batch by time and size.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        insert_batch(batch, url, table, columns, batch_id, **kwargs)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="200 milliseconds")
        .start()
    )
