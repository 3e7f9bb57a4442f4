"""The 32-bit polynomial string hash (h = 31 * h + c over UTF-16 code units).

Spark's ``hash`` is Murmur3, a different function. The polynomial hash is
exactly the JVM's own ``String.hashCode``, so it is computed JVM-side by
calling ``java.util.Objects.hashCode`` through Spark's ``reflect`` function:
no Python, and no per-character loop in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_hash_sql(arg: str) -> str:
    """SQL expression for the signed 32-bit polynomial hash of ``arg`` (null for null)."""
    return f"CASE WHEN {arg} IS NULL THEN NULL ELSE CAST(reflect('java.util.Objects', 'hashCode', {arg}) AS INT) END"


def string_hash(name: str) -> Column:
    """Column form of :func:`string_hash_sql` for the column ``name``."""
    return F.expr(string_hash_sql(f"`{name}`"))


def hash_label_sql(arg: str) -> str:
    """``arg`` followed by ``, hashCode: `` and its hash; null for null."""
    return f"concat({arg}, ', hashCode: ', CAST({string_hash_sql(arg)} AS STRING))"
