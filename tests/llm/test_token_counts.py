"""Token counts against the tokenizers library. All texts are made up for the tests."""

import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import token_counts
from tidemark.llm.token_counts import TokenCounter, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", " ", "a", "The", "\n", "\t", "'s", "'", "12", "²", "é", ".", "<|endoftext|>", "\r", "中", "\xa0", "\x85", "՘", "😀", "word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_agree_with_the_library(name, monkeypatch):
    monkeypatch.setattr(token_counts, "CUT_CHARS", 7)  # texts are cut into many pieces
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    rng, counter, library = random.Random(3), TokenCounter(os.path.join(FOLDER, name)), tokenizers.Tokenizer.from_file(os.path.join(FOLDER, name))
    for text in ["", "ab" * 5000, " " * 3000, *("".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(4000))]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_strings_held_to_be_whole_are_one_token():
    counter = TokenCounter(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert {" the", "word", "'s", "\n"} <= set(counter.whole) and " thequick" not in counter.whole and len(counter.whole) > 40_000
    assert counter._library([" the"]) == [1]


def test_counts_in_spark(spark):
    rows = [(1, None, 9), (2, "", 9), (3, "two words", 9), (3, "two words", 9)]  # a repeated row, and a column with the name of the result
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = docs.select("*", token_count(F.col("text"), os.path.join(FOLDER, "byte_bpe_50k.json")).alias("found"))
    assert sorted((r.doc_id, r.found) for r in counted.collect()) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert counted.limit(0).count() == 0
