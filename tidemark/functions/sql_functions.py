"""SQL functions registered in a session.

- ``hash_label(s)``: scalar, ``s`` labelled with its 32-bit string hash.
- ``split_fields(line)``: table function, one row ``(pos, field)`` per
  comma-separated field, for ``LATERAL`` joins.
- ``concat_in_order(seq, value)``: aggregate joining values with ``', '`` in
  ``seq`` order, keeping repeats.

The scalar and table functions are SQL functions, so Spark inlines their
bodies into the calling plan and they run JVM-side in generated code. The
aggregate is a grouped-aggregate Pandas UDF (Spark has no SQL-defined
aggregates); the built-in ``listagg ... WITHIN GROUP (ORDER BY ...)``
computes the same value without Python and is what the batch jobs use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import hash_label_sql
from tidemark.functions.text import split_keep_inner_sql


def register_hash_label(spark: SparkSession, name: str = "hash_label") -> str:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {hash_label_sql('s')}"
    )
    return name


def register_split_fields(spark: SparkSession, name: str = "split_fields", sep: str = ",") -> str:
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING)
        RETURNS TABLE (pos INT, field STRING)
        RETURN SELECT CAST(p + 1 AS INT), f FROM (SELECT posexplode({split_keep_inner_sql('line', sep)}) AS (p, f))"""
    )
    return name


@F.pandas_udf(T.StringType())
def _concat_in_order(seq: pd.Series, value: pd.Series) -> str:
    frame = pd.DataFrame({"s": seq, "v": value}).dropna(subset=["v"]).sort_values("s", kind="stable")
    return ", ".join(frame["v"].astype(str))


def register_concat_in_order(spark: SparkSession, name: str = "concat_in_order") -> str:
    spark.udf.register(name, _concat_in_order)
    return name


def register_all(spark: SparkSession) -> None:
    register_hash_label(spark)
    register_split_fields(spark)
    register_concat_in_order(spark)
