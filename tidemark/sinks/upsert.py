"""Count tables merged batch by batch, idempotent under replays.

The table is Parquet, partitioned by an integer time bucket. Merging a
batch rewrites only the buckets the batch touches (dynamic partition
overwrite): their current rows plus the batch's counts, summed per key.
Every row records the last batch applied to its bucket, and a bucket that
already saw the batch id is left alone, so replaying a batch after a
failure, or merging a late row into an old bucket, never double counts.
The merged buckets are staged in full before any is replaced, so an attempt
that breaks off halfway loses no counts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint

BATCH_COL = "last_batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def merge_counts(target: str, batch: DataFrame, keys: list[str], count_col: str, bucket: str, batch_id: int) -> None:
    """Add ``batch`` counts into the table at ``target``.

    ``batch`` has ``keys`` (one of them the integer ``bucket`` column used
    for partitions) and ``count_col``. Batch ids must increase from one
    merge to the next, as micro-batch ids do.
    """
    spark = batch.sparkSession
    schema = T.StructType([*(batch.schema[k] for k in keys), T.StructField(count_col, T.LongType()), T.StructField(BATCH_COL, T.LongType())])
    staged = f"{target.rstrip('/')}_staging/batch={int(batch_id)}"
    current = spark.read.schema(schema).parquet(target) if _exists(spark, target) else spark.createDataFrame([], schema)
    applied = current.groupBy(bucket).agg(F.max(BATCH_COL).alias("_applied"))
    # A complete staging folder is from an attempt that broke off while it replaced buckets: only that step is repeated.
    if not _exists(spark, f"{staged}/_SUCCESS"):
        delta = batch.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(count_col))
        fresh = delta.join(applied, bucket, "left").where(F.col("_applied").isNull() | (F.col("_applied") < int(batch_id)))
        fresh = fresh.select(*keys, count_col).persist()
        kept = current.join(fresh.select(bucket).distinct(), bucket, "left_semi").select(*keys, count_col)
        merged = kept.unionByName(fresh).groupBy(*keys).agg(F.sum(count_col).cast("long").alias(count_col))
        merged.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(staged)
        fresh.unpersist()
    merged = spark.read.schema(schema).parquet(staged).join(applied, bucket, "left")
    merged = merged.where(F.col("_applied").isNull() | (F.col("_applied") <= int(batch_id))).select(*schema.names)
    # Rows of one bucket go to a few tasks, so that files grow with the buckets and not with tasks times buckets.
    merged = merged.repartition(bucket, F.pmod(F.hash(*keys), F.lit(4)))
    # Which buckets were replaced already can't be read while they are being replaced.
    merged = checkpoint(merged)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(target)


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(BATCH_COL)
