"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-case words and their first four and five bytes, hashed into buckets;
a text either has a term or not. Beside a weight for each term, the machine learns a
small vector for each, whose products weigh pairs of terms: an insult counts for more
next to a group that it is aimed at.

It is fitted on a bounded sample of labelled texts, over the terms whose share of toxic
texts differs clearly from the average, and then scores every whole text. Null and empty
texts have no terms and get the score of the intercept. Without labels of both kinds,
every text gets the smoothed share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import blocks, word_hashes

BUCKETS = 1 << 22
PREFIXES = (None, 4, 5)
# At most this many labelled texts are used, those with the smallest hash of their id.
SAMPLE_TEXTS = 10_000
MIN_TEXTS = 3
MIN_DEVIATIONS = 3.0
MAX_TERMS = 2_000
FACTORS = 4
STEPS = 300
DECAY = 1e-4


class Machine(NamedTuple):
    """Intercept, sorted term buckets, and their weights and factors."""

    intercept: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (text number, bucket) pairs of the texts' terms, repeats included."""
    owners, buckets = [], []
    for prefix in PREFIXES:
        hashes, offsets = word_hashes(texts, letters=True, prefix=prefix)
        owners.append(np.repeat(np.arange(len(texts)), np.diff(offsets)))
        buckets.append(((hashes ^ np.uint64(prefix or 0)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def _pairs(owners: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(owners * n + terms), n)


def _raw(machine: Machine, owners: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and each text's sum of factors."""
    linear = np.bincount(owners, machine.weights[terms], n)
    sums = np.stack([np.bincount(owners, v[terms], n) for v in machine.factors.T], 1)
    squares = np.bincount(owners, (machine.factors[terms] ** 2).sum(1), n)
    return machine.intercept + linear + ((sums**2).sum(1) - squares) / 2, sums


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Machine:
    """Fit on texts given as arrays of distinct buckets, with labels 0 and 1."""
    n, labels = len(rows), np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (n + 1)
    texts, toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for row, label in zip(rows, labels, strict=True):
        texts[row] += 1
        toxic[row] += int(label)
    found = np.flatnonzero(texts >= MIN_TEXTS)
    deviations = np.abs(toxic[found] - texts[found] * share) / np.sqrt(texts[found] * share * (1 - share))
    best = np.argsort(-deviations, kind="stable")[:MAX_TERMS]
    chosen = np.sort(found[best[deviations[best] >= MIN_DEVIATIONS]])
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    known = [place[row] for row in rows]
    known = [x[x >= 0] for x in known]
    owners, terms = np.repeat(np.arange(n), [len(x) for x in known]), np.concatenate([np.zeros(0, np.int32), *known])

    first = np.random.default_rng(seed).normal(0, 0.01, (len(chosen), FACTORS))
    machine = Machine(float(np.log(share / (1 - share))), chosen, np.zeros(len(chosen)), first)
    state = [np.zeros(()), machine.weights * 0, first * 0]
    speed = [np.zeros(()), machine.weights * 0, first * 0]
    for step in range(1, STEPS + 1 if len(chosen) else 1):
        raw, sums = _raw(machine, owners, terms, n)
        error = (_logistic(raw) - labels) / n
        by_term = np.bincount(terms, error[owners], len(chosen))
        cross = np.stack([np.bincount(terms, error[owners] * s[owners], len(chosen)) for s in sums.T], 1)
        slopes = [error.sum(), by_term + DECAY * machine.weights, cross - by_term[:, None] * machine.factors + DECAY * machine.factors]
        values = [machine.intercept, machine.weights, machine.factors]
        for i, slope in enumerate(slopes):  # Adam
            state[i] = 0.9 * state[i] + 0.1 * slope
            speed[i] = 0.999 * speed[i] + 0.001 * slope**2
            values[i] = values[i] - 0.05 * (state[i] / (1 - 0.9**step)) / (np.sqrt(speed[i] / (1 - 0.999**step)) + 1e-8)
        machine = Machine(float(values[0]), machine.terms, values[1], values[2])
    return machine


def fit_labelled(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Machine:
    """Fit on the texts of ``docs`` (doc_id, text) whose ids have a label in ``labels`` (doc_id, label 0 or 1)."""
    order = F.xxhash64("doc_id")
    chosen = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().orderBy(order, "doc_id").limit(sample_texts)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            owners, terms = _pairs(*term_buckets(batch["text"]), BUCKETS)
            parts = np.split(terms.astype("<u4"), np.searchsorted(owners, np.arange(1, len(batch))))
            yield pa.record_batch([batch["label"], pa.array([x.tobytes() for x in parts], pa.binary())], ["label", "terms"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = texts.mapInArrow(buckets, "label int, terms binary").limit(sample_texts).collect()
    return fit([np.frombuffer(r.terms, "<u4") for r in rows], np.array([r.label for r in rows]))


def score(text: Column, machine: Machine) -> Column:
    """The probability, from 0 to 1, that each whole text is toxic."""

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        place = np.full(BUCKETS, -1, np.int16)
        place[machine.terms] = np.arange(len(machine.terms))
        out = []
        for block in blocks(iter([pa.record_batch([texts], ["text"])]), "text"):
            owners, buckets = term_buckets(block["text"])
            known = place[buckets] >= 0
            owners, terms = _pairs(owners[known], place[buckets[known]].astype(np.int64), max(1, len(machine.terms)))
            out.append(_logistic(_raw(machine, owners, terms, len(block))[0]))
        return pa.array(np.concatenate([np.zeros(0), *out]))

    return scores(text)
