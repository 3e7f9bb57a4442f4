"""Line-oriented operators: word counts and parsing of landed click lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_keep_inner, tokens, trim_control
from tidemark.operators.ordered import running

TIME_FIELD = r"^[+-]?[0-9]{1,18}\z"


def word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Occurrences of every token over all lines: ``word, cnt``.

    Tokens are counted with a map-side partial aggregate, so a very common
    token (the empty one, say) never gathers its rows in one task.
    """
    words = lines.select(F.explode(tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def token_occurrences(lines: DataFrame, id_col: str, line_col: str) -> DataFrame:
    """One row per token occurrence: ``id_col, pos`` (1-based), ``word``."""
    exploded = lines.select(id_col, F.posexplode(tokens(F.col(line_col))).alias("p", "word"))
    return exploded.select(id_col, (F.col("p") + 1).cast("int").alias("pos"), "word")


def running_word_count(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Running count of each word in (line id, position) order.

    ``cnt`` is the word's occurrences in all earlier lines plus those at or
    before this position of the line. Counting is split across order-range
    slices, so a frequent word is not counted in a single task.
    """
    occ = token_occurrences(lines, id_col, line_col)
    out = running(occ, ["word"], [id_col, "pos"], {"cnt": ("sum", F.lit(1).cast("long"))})
    return out.select(id_col, "pos", "word", "cnt")


def parse_click_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``user, url, epoch_ms`` lines into typed clicks.

    Adds ``user_id``, ``url``, ``ts`` and ``error``. The line is split at
    every comma (trailing empty fields dropped) and each field trimmed of
    characters at or below U+0020. ``error`` is null for a valid line, else
    the first of ``field_count`` (not exactly 3 fields), ``empty_field``
    (empty user or url) and ``bad_time`` (third field not an optional sign
    and 1 to 18 digits). Invalid lines keep null ``user_id``, ``url``, ``ts``.
    A time outside the timestamp range gives a null ``ts``.
    """
    fields = split_keep_inner(F.col(line_col), ",")
    n = F.size(fields)
    f = [trim_control(F.element_at(fields, i)) for i in (1, 2, 3)]
    error = (
        F.when(n != 3, F.lit("field_count"))
        .when((f[0] == "") | (f[1] == ""), F.lit("empty_field"))
        .when(~f[2].rlike(TIME_FIELD), F.lit("bad_time"))
    )
    ok = error.isNull()
    ms = F.when(ok, f[2]).try_cast("long")
    ts: Column = F.timestamp_micros(F.try_multiply(ms, F.lit(1000).cast("long")))
    return df.select(
        "*",
        F.when(ok, f[0]).alias("user_id"),
        F.when(ok, f[1]).alias("url"),
        F.when(ok, ts).alias("ts"),
        error.alias("error"),
    )
