"""Jobs over the landed collector log lines (``raw_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sql_functions import register_split_fields
from tidemark.operators.text import parse_click_lines, running_word_count, word_count
from tidemark.sources.tables import read_table


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every space-separated token over all raw log lines."""
    lines = read_table(spark, base_dir, "raw_lines", ["line"]).select(F.col("line").alias("value"))
    return word_count(lines, "value")


_TOKENS_DUCK = """
  CASE WHEN line = '' THEN ['']
       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(line, ' '), ' ') END"""

BATCH_WORD_COUNT_SQL = f"""
WITH t AS (SELECT {_TOKENS_DUCK} AS toks FROM raw_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word, one row per token occurrence, in line order.

    The table form of the streaming word count: the same rows a stream
    over the lines in ascending ``line_id`` emits, one per occurrence.
    """
    lines = read_table(spark, base_dir, "raw_lines", ["line_id", "line"])
    return running_word_count(lines, "line_id", "line")


STREAMING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, {_TOKENS_DUCK} AS toks FROM raw_lines),
u AS (SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM u
"""


def click_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks parsed from every raw log line, with an error for rejects."""
    raw = read_table(spark, base_dir, "raw_lines", ["line_id", "line"])
    return parse_click_lines(raw, "line").select("line_id", "user_id", "url", "ts", "error")


_FIELDS_DUCK = """
  CASE WHEN line = '' THEN ['']
       WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(line, ','), ',') END"""

CLICK_INGEST_SQL = f"""
WITH t AS (SELECT line_id, {_FIELDS_DUCK} AS f FROM raw_lines),
c AS (SELECT line_id, len(f) AS n,
             regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS u,
             regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS l,
             regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tm FROM t),
e AS (SELECT *, CASE WHEN n <> 3 THEN 'field_count'
                     WHEN u = '' OR l = '' THEN 'empty_field'
                     WHEN NOT regexp_full_match(tm, '[+-]?[0-9]{{1,18}}') THEN 'bad_time' END AS error FROM c)
SELECT line_id,
       CASE WHEN error IS NULL THEN u END AS user_id,
       CASE WHEN error IS NULL THEN l END AS url,
       CASE WHEN error IS NULL THEN make_timestamp(CAST(tm AS BIGINT) * 1000) END AS ts,
       error
FROM e
"""


def split_line_fields_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma fields of every raw line through a SQL table function and LATERAL."""
    read_table(spark, base_dir, "raw_lines", ["line_id", "line"]).createOrReplaceTempView("raw_lines")
    fn = register_split_fields(spark)
    return spark.sql(f"SELECT r.line_id, f.pos, f.field FROM raw_lines r, LATERAL {fn}(r.line) f")


SPLIT_LINE_FIELDS_UDTF_SQL = f"""
WITH t AS (SELECT line_id, {_FIELDS_DUCK} AS f FROM raw_lines)
SELECT line_id, CAST(generate_subscripts(f, 1) AS INTEGER) AS pos, unnest(f) AS field FROM t
"""
