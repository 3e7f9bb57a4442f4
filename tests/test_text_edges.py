"""Splitting and trimming follow the literal rules on awkward strings.

The expected values come from a direct Python statement of the rules:
split at every separator, drop trailing empty tokens, an empty string gives
one empty token; trim characters at or below U+0020 at both ends.
"""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.sql_functions import register_split_fields
from tidemark.functions.text import split_keep_inner, trim_control

SAMPLES = [
    "", " ", "   ", "a", "a b", " a", "a ", "a  b ", "a \r", "a b \r\n", "a,b,\r", "a,b,,", ",,,", ",a",
    "a,\n", "x\u0085", "x \u0085", " \t a b \r", "ünï, cødé ,", "a ,",
]


def split_rule(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_rule(s):
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 32:
        a += 1
    while b > a and ord(s[b - 1]) <= 32:
        b -= 1
    return s[a:b]


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame([(s,) for s in SAMPLES], "s string")


def test_split_and_trim_follow_the_rules(samples):
    rows = samples.select(
        "s",
        split_keep_inner(F.col("s"), " ").alias("words"),
        split_keep_inner(F.col("s"), ",").alias("fields"),
        trim_control(F.col("s")).alias("trimmed"),
    ).collect()
    for r in rows:
        assert list(r.words) == split_rule(r.s, " "), repr(r.s)
        assert list(r.fields) == split_rule(r.s, ","), repr(r.s)
        assert r.trimmed == trim_rule(r.s), repr(r.s)


def test_sql_table_function_follows_the_rule(spark, samples):
    register_split_fields(spark)
    samples.createOrReplaceTempView("split_samples")
    got = spark.sql(
        "SELECT s, sort_array(collect_list(struct(f.pos, f.field))) AS fs FROM split_samples, LATERAL split_fields(s) f GROUP BY s"
    ).collect()
    by_line = {r.s: [x.field for x in r.fs] for r in got}
    for s in SAMPLES:
        assert by_line.get(s, []) == split_rule(s, ","), repr(s)
