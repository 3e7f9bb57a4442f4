"""Spelling variants against comparison of all words. The words are made up for the tests."""

import random
import re

import pytest

from tidemark.llm.spelling import spelling_forms, word_counts, words_of


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms_by_comparison(counts):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters, seed", [("ab", 1), ("abcé", 2), ("abcdefghijkléÿ", 3)])
def test_forms_match_comparison_of_all_words(spark, letters, seed):
    rng = random.Random(seed)
    counts = {"".join(rng.choices(letters, k=rng.choice([1, 2, 4, 5, 6, 7, 9]))): rng.choice([3, 4, 5, 7, 12, 30, 90, 800]) for _ in range(500)}
    same = "".join(rng.choices(letters, k=90))  # long words that begin alike
    counts |= {same + "".join(rng.choices(letters, k=3)): rng.randrange(3, 40) for _ in range(40)}
    counts |= {"x" * 5 + "y" * i: 3 * 2**i for i in range(12)}  # each is the form of the one before
    table = spark.createDataFrame([(w, n, -1) for w, n in counts.items()], "word string, n long, id int").repartition(5)
    out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(table).collect()}
    assert out == forms_by_comparison(counts)


def test_words_are_taken_and_counted(spark):
    texts = ["Über ÉTÉ naïve-Naïve x9naive", "", None, " \n", "a" * 50_000, "Naïve"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", words_of("text").alias("words"))
    found = {r.i: r.words for r in rows.collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t)
    assert found == {i: None if t is None else re.findall("[a-zÀ-ÿ]+", lower(t)) for i, t in enumerate(texts)}
    counted = word_counts(rows.selectExpr("explode(words) as word"), 5, 3).collect()
    assert [(r.word, r.n) for r in counted] == [("naïve", 3)]


def test_no_words_no_forms(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
