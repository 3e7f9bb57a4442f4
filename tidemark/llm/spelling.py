"""Spelling variants: words one letter apart, and the common form each belongs to.

All words are kept in two tries, one read forwards and one backwards, whose nodes are
numbered. A word passes one node for each of its beginnings and one for each of its
ends. Left out at one position, it is a pair of integers: the node before the position
and the node after it. Two words are one replaced letter apart exactly if they share
such a pair, and one inserted letter apart if the longer one with a position skipped
shares its pair with the shorter one, cut without a skip. No word is compared with
another, and words that share a pair differ in one letter only, so a pair has at most as
many words as the alphabet has letters. Their counts and the most frequent of them are
found by aggregation; the words of a pair are never combined with each other.

The tries are built in slices of the sorted words, side by side. A node that several
slices share is the beginning of the first word of a slice. Those few nodes are numbered
beforehand, all others inside their slice.

Null words are left out, and so are further columns; repeated words add up. An empty
table has no variants.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.operators.ordered import BUCKET, order_buckets

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Slices are cut by the first letters of words, so that nodes below these lie in one slice.
SLICE_LETTERS = 64

# Words of a slice have numbers from its own range.
SLICE_BITS = 36

# The parts that a word plays for a pair of nodes: cut in two; with the first or only letter of a run of
# equal letters skipped; or with another letter of such a run skipped, which gives the same shorter word.
CUT, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def words_of(text: Column) -> Column:
    """All runs of Latin letters of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def word_counts(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """How often each ``word`` occurs (``n``), for words long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _trie_slices(words: DataFrame, spelled: Column) -> tuple[DataFrame, dict[str, int]]:
    """The words in sorted slices, and the numbers of all nodes that can lie in more than one."""
    sliced = order_buckets(words.withColumn("_spelled", spelled).withColumn("_start", F.left("_spelled", F.lit(SLICE_LETTERS))), ["_start"])
    firsts = [r[0] for r in sliced.groupBy(BUCKET).agg(F.min("_start")).select("min(_start)").collect()]
    shared = {start: -i for i, start in enumerate(sorted({first[:k] for first in firsts for k in range(1, len(first) + 1)}), 1)}
    return sliced.sortWithinPartitions("_spelled"), shared


def _paths(shared: dict[str, int], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, list[list[int]]]]:
    """Each batch of a sorted slice with the number of its first word and the nodes that each word passes, the root first."""
    before, path, nodes, number = "", [0], 0, 0
    for batch in batches:
        paths = []
        first = 0
        for word, bucket in zip(batch["_spelled"].to_pylist(), batch[BUCKET].to_pylist()):
            first = bucket + 1 << SLICE_BITS
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            path = path[: same + 1]
            while len(path) <= len(word) and (path[-1] <= 0) and (known := shared.get(word[: len(path)])):
                path.append(known)
            new = len(word) + 1 - len(path)
            path += range(first + nodes, first + nodes + new)
            nodes += new
            before = word
            paths.append(path)
        yield batch, first + number, paths
        number += len(batch)


def _flat(paths: list[list[int]]) -> pa.Array:
    offsets = np.zeros(len(paths) + 1, np.int32)
    np.cumsum([len(p) for p in paths], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *(np.array(p, np.int64) for p in paths)]))


def _number_beginnings(shared: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each word's number, ascending in the order of words, and its nodes in the forward trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, paths in _paths(shared, batches):
            ids = pa.array(np.arange(first, first + len(batch)))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], ids, _flat(paths)], ["word", "n", "id", "heads"])

    return run


def _pair_with_ends(shared: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per word and pair of nodes: ``head`` and ``tail``, the word's part in it, its number and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, paths in _paths(shared, batches):
            if not len(batch):
                continue
            sizes = np.array([len(p) for p in paths])
            heads, tails = batch["heads"].flatten().to_numpy(), np.concatenate([np.array(p[::-1], np.int64) for p in paths])
            ends = np.cumsum(sizes)
            no_last, no_first = np.delete(heads, ends - 1), np.delete(tails, ends - sizes)
            letters = np.frombuffer("".join(batch["word"].to_pylist()).encode("utf-32-le"), "<u4")
            again = np.append(False, letters[1:] == letters[:-1])
            again[(ends - sizes - np.arange(len(sizes)))] = False
            part = np.concatenate([np.full(len(heads), CUT, np.int8), np.where(again, SKIPPED_AGAIN, SKIPPED).astype(np.int8)])
            own = [np.concatenate([np.repeat(x, sizes), np.repeat(x, sizes - 1)]) for x in (batch["id"].to_numpy(), batch["n"].to_numpy())]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.concatenate([heads, no_last]), np.concatenate([tails, no_first]), part, *own)], ["head", "tail", "part", "id", "n"])

    return run


def near_words(counts: DataFrame) -> DataFrame:
    """``word`` and ``n`` with the word's number ``id``, the number of its near words ``n_near``, and the most frequent of these (``form_id``, ``form_n``).

    Of equally frequent ones the first in code-point order counts. A form less frequent than the word may be left out.
    """
    sliced, shared = _trie_slices(counts.select("word", "n"), F.col("word"))
    numbered = stored(sliced.mapInArrow(_number_beginnings(shared), "word string, n long, id long, heads array<long>"), "beginnings")
    sliced, shared = _trie_slices(numbered, F.reverse("word"))
    pairs = sliced.mapInArrow(_pair_with_ends(shared), "head long, tail long, part byte, id long, n long")
    pair = Window.partitionBy("head", "tail")
    skipped, once, cut = F.col("part") != CUT, F.col("part") == SKIPPED, F.col("part") == CUT
    order = F.struct((-F.col("n")).alias("rank"), F.col("id").alias("id"))  # the least is the most frequent, then the first
    found = pairs.select(
        "id", "part", order.alias("own"), F.count("*").over(pair).alias("words"),
        F.count(F.when(skipped, 1)).over(pair).alias("skipped"), F.min(F.when(skipped, order)).over(pair).alias("best_skipped"),
        F.count(F.when(once, 1)).over(pair).alias("once"), F.min(F.when(once, order)).over(pair).alias("best_once"),
        F.min(F.when(cut, order)).over(pair).alias("cut"),
    ).where("words > 1")
    shorter = F.when(once, F.col("cut"))
    near = F.when(cut, F.col("once")).otherwise(F.col("skipped") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
    best = F.when(cut, F.col("best_once")).otherwise(F.least(F.when(F.col("best_skipped") != F.col("own"), F.col("best_skipped")), shorter))
    best_of = found.select("id", near.alias("near"), best.alias("best")).groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    joined = numbered.select("word", "n", "id").join(best_of, "id", "left")
    return joined.select("word", "n", "id", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.id").alias("form_id"), (-F.col("best.rank")).alias("form_n"))


def spelling_forms(counts: DataFrame, times: int = 2) -> DataFrame:
    """The common form of each ``word`` that occurs ``n`` times.

    ``form`` is its most frequent near word, if that occurs at least ``times`` (2 or more) as often;
    ``form_n`` says how often. ``root`` is where the forms of forms end, or the word itself.
    """
    near = near_words(counts)
    keeps = F.col("form_n") >= times * F.col("n")
    words = stored(near.select("word", "n", "id", "n_near", F.when(keeps, F.col("form_id")).alias("form_id"), F.when(keeps, F.col("form_n")).alias("form_n")), "near-words")
    links = words.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    # Each form is ``times`` as frequent as the word before it, which bounds the steps to a root; every round doubles those taken.
    most, least = words.agg(F.max("n"), F.min("n")).head()
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most / least, times)))) if most else 0):
        further = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        links = stored(links.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")), "roots")
    names = words.select(F.col("id").alias("name_id"), F.col("word").alias("name"))
    named = links.join(names.withColumnsRenamed({"name_id": "root_id", "name": "root"}), "root_id").select("id", "root")
    formed = words.where("form_id is not null").join(names.withColumnsRenamed({"name_id": "form_id", "name": "form"}), "form_id").join(named, "id").select("id", "form", "root")
    return words.join(formed, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
