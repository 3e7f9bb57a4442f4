"""Text splitting and trimming with the conventions of the landed log lines.

Lines are split the way Java's ``String.split`` splits on one literal
character: every separator splits, trailing empty tokens are dropped,
leading and inner empty tokens are kept, an empty string yields one empty
token and a string of only separators yields none. Spark's ``split`` keeps
trailing empty tokens, so trailing separators are stripped first. Patterns
anchor on ``\\z`` (the very end) rather than ``$``, which in Java regular
expressions also matches before a final line terminator such as a trailing
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_keep_inner(s: Column, sep: str) -> Column:
    """Split ``s`` at every ``sep``, dropping trailing empty tokens only."""
    stripped = F.regexp_replace(s, f"(?:{_quote(sep)})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _quote(sep), -1))
    )


def split_keep_inner_sql(arg: str, sep: str) -> str:
    """The same split as a SQL expression over the SQL expression ``arg``."""
    q = _quote(sep).replace("\\", "\\\\")
    return (
        f"CASE WHEN {arg} = '' THEN array('') "
        f"WHEN regexp_replace({arg}, '(?:{q})+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split(regexp_replace({arg}, '(?:{q})+\\\\z', ''), '{q}', -1) END"
    )


def trim_control(s: Column) -> Column:
    """Trim leading and trailing characters at or below U+0020 (spaces, tabs, CR, LF)."""
    return F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def tokens(line: Column) -> Column:
    """Words of a line: split at U+0020 only; tabs and CR stay inside tokens."""
    return split_keep_inner(line, " ")
