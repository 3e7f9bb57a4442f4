"""Quality rules whose thresholds adapt to each language and source.

Fixed rules reject very short and very repetitive texts. For the rest, three
features are summarised per (lang, source) in quantile sketches: counts of values
in logarithmic buckets, which give every quantile within 2 %. Such sketches merge
by adding counts, in any order and with the same result. A text is rejected when a
feature lies beyond the fences of its group: a quartile and three spreads. The
quartiles of a group are blended with those of its language, and these with those of
all texts; the more texts a group has, the more its own count, without a jump.

Everything runs in DataFrame functions. Null texts count as empty, null languages
and sources form groups of their own, and equal rows are judged alike. Columns that
an input already has under the name of a result are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SPACE = "[ \\t-\\r]+"
NO_SPACE = "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Feature -> the least spread its fences assume, so that a group of equal values still tolerates some variation.
FEATURES = {"symbols_per_word": 0.05, "word_length": 0.5, "duplicate_lines": 0.08}
SPREADS = 3
# Added to the lines of every text, so that one repeated line of a short text is no large share.
EXTRA_LINES = 4
BUCKET_GROWTH = 1.02
# The quartiles of a wider group weigh as much as those of this many texts of the group itself.
WIDER_TEXTS = 200
# Limits of at most this many groups are broadcast; beyond, the join shuffles.
BROADCAST_GROUPS = 50_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Positions covered by 3-word windows that have an equal one: sort by hash, keep equal neighbours, unite their spans."""

    def spans(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, i: x["h"].eqNullSafe(F.get(ranked, i + 1)["h"]) | x["h"].eqNullSafe(F.get(ranked, i - 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def length(places: Column) -> Column:
        steps = F.transform(places, lambda x, k: F.coalesce(F.least(F.get(places, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ranked, spans), length)


def _repeated_words(words: Column) -> Column:
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each whole text, and base_failed.

    Lines without words don't count.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = _let(
        F.array_remove(F.split(whole, SPACE), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = _let(
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(NO_SPACE)),
        lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")),
    )
    docs = docs.withColumns({"_found": found, "_lines": lines})
    docs = docs.withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "word_chars": F.col("_found.word_chars"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.col("_lines.n"),
            "n_dup_lines": F.col("_lines.repeated"),
            "n_repeat_words": F.col("_found.n_repeat_words"),
        }
    ).drop("_found", "_lines")
    too_short, repetitive = F.col("n_words") < MIN_WORDS, 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return docs.withColumn("base_failed", too_short | repetitive)


def _values() -> dict[str, Column]:
    """The adaptive features, all at least 0."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "word_length": F.col("word_chars") / words,
        "duplicate_lines": F.col("n_dup_lines") / (F.col("n_lines") + EXTRA_LINES),
    }


def quantile_sketches(features: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts per group, feature and logarithmic bucket; sketches merge by adding the counts of equal buckets."""
    bucket = lambda v: F.when(v > 0, F.ceil(F.log(v) / math.log(BUCKET_GROWTH)).cast("int"))  # null: the value 0
    rows = F.explode(F.array(*(F.struct(F.lit(k).alias("feature"), bucket(v).alias("bucket")) for k, v in _values().items())))
    picked = features.where(~F.col("base_failed")).select(F.col(lang).alias("lang"), F.col(source).alias("source"), rows.alias("x"))
    return picked.groupBy("lang", "source", "x.feature", "x.bucket").agg(F.count("*").alias("n"))


def _quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """The number of texts and both quartiles per feature and group, in columns n, q1 and q3."""
    merged = sketches.groupBy(*keys, "feature", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "feature")
    upto, size = F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first())), F.sum("n").over(group)
    value = F.coalesce(F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") - 0.5), F.lit(0.0))
    ranked = merged.select(*keys, "feature", value.alias("value"), (upto / size).alias("share"), size.alias("size"))
    quartile = lambda q: F.min(F.when(F.col("share") >= q, F.col("value")))
    return ranked.groupBy(*keys, "feature").agg(F.first("size").alias("n"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))


def _blended(groups: DataFrame, wider: DataFrame, *keys: str) -> DataFrame:
    """``groups`` with quartiles drawn towards those of the wider group with equal ``keys``."""
    wider = wider.select(F.struct(*keys, "feature", "q1", "q3").alias("_wider"))
    same = F.col("feature") == F.col("_wider.feature")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_wider.{key}"))
    mean = lambda q: (F.col("n") * F.col(q) + WIDER_TEXTS * F.col(f"_wider.{q}")) / (F.col("n") + WIDER_TEXTS)
    return groups.join(wider, same).withColumns({q: mean(q) for q in ("q1", "q3")}).drop("_wider")


def group_limits(sketches: DataFrame) -> DataFrame:
    """The fences of every (lang, source), from its own and wider sketches: a struct (low, high) per feature."""
    langs = _blended(_quartiles(sketches, "lang"), _quartiles(sketches))
    quartiles = _blended(_quartiles(sketches, "lang", "source"), langs, "lang")
    least = F.create_map(*(F.lit(x) for kv in FEATURES.items() for x in kv))[F.col("feature")]
    spread = SPREADS * F.greatest(F.col("q3") - F.col("q1"), least)
    fence = F.struct((F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    fences = quartiles.select("lang", "source", "feature", fence.alias("fence"))
    return fences.groupBy("lang", "source").pivot("feature", list(FEATURES)).agg(F.first("fence"))


def judge(features: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: whether the text passes the fixed rules and the fences of its group.

    ``features`` is read twice, so pass a stored table.
    """
    sketches = stored(quantile_sketches(features, lang, source), "quality-sketches")
    limits = stored(group_limits(sketches), "quality-limits")
    limits = limits.select(F.struct("*").alias("_limits"))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    same = F.col(lang).eqNullSafe(F.col("_limits.lang")) & F.col(source).eqNullSafe(F.col("_limits.source"))
    inside = [v.between(F.col(f"_limits.{k}.low"), F.col(f"_limits.{k}.high")) for k, v in _values().items()]
    passed = F.coalesce(inside[0] & inside[1] & inside[2], F.lit(False))
    return features.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & passed).drop("_limits")
