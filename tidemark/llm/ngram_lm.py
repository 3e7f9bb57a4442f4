"""A word bigram model with Katz backoff, trained and evaluated on tables of n-gram hashes.

Tokens are the words of a text, A-Z in lower case, and one end. Every bigram counts,
also one seen a single time; small counts are discounted by Good-Turing. The mass that
discounting frees in a history goes to the unigram distribution, scaled by the
history's backoff weight so that its probabilities sum to exactly one over all known
words, the end and "any unknown word".

The model is a table of buckets, dealt by the hash of the n-gram, so that bigrams of a
frequent history spread over all of them. A bucket holds sorted arrays: of words, with
count, total as a history and log backoff weight, or of bigrams, with count.

Texts are worked on in blocks. A block asks each bucket once for all n-grams that it
holds of it; the answers come back in the order of the hashes and meet the block's texts
again. Each token is then evaluated recursively: by its bigram if that was seen, else by
its word times the backoff weight of the word before it.

Null and empty texts consist of the end alone. Repeated rows count, and are scored, each
time. Columns other than ``doc_id`` and ``text`` are ignored. Without training texts, all
words are unknown and have the probability one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import free_shuffles, stored
from tidemark.llm.words import blocks, mix, word_hashes

START, END = np.uint64(1), np.uint64(2)
# Counts above this are not discounted.
MAX_DISCOUNTED = 5
# N-grams sent to one bucket, on average.
BUCKET_TOKENS = 2_000_000
# Columns of a bucket of words (hash, count, total as a history, log backoff weight) and of one of bigrams.
COLUMNS = ("<u8", "<u8", "<f8", "<f8"), ("<u8", "<u8")
MESSAGE = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("data", pa.binary())])
MESSAGE_DDL = "bucket long, block long, data binary"


class Model(NamedTuple):
    """The table of buckets (bucket, data) and what holds for all words.

    Buckets from 0 hold words and those from ``1 << bits`` bigrams, by the first ``bits`` bits of their hashes.
    """

    table: DataFrame | None
    bits: int
    tokens: int
    types: int
    whole: float
    unknown: float
    of_words: np.ndarray
    of_pairs: np.ndarray

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        """Unigram probabilities of words with these counts; 0 stands for any unknown word."""
        return np.where(n > 0, discounted(n, self.of_words) / self.whole, self.unknown)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each bigram of word hashes.

    Keys have 56 bits, and a last byte of zeros that takes no space once compressed. Even
    beside 10^13 seen bigrams, only one unseen bigram in 7,000 is taken for a seen one.
    """
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right) & ~np.uint64(0xFF)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, preceding word (or start) and word (or end) of every token."""
    words, offsets = word_hashes(texts)
    ends = offsets[1:] + np.arange(len(texts))  # places of the ends once they are added
    tokens = np.insert(words, offsets[1:], END)
    before = np.roll(tokens, 1)
    before[offsets[:-1] + np.arange(len(texts))] = START
    return np.repeat(np.arange(len(texts)), np.diff(ends, prepend=-1)), before, tokens


def _squeeze(*columns: np.ndarray) -> bytes:
    """Compress equally long columns, byte plane by byte plane."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), 1)


def _expand(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    n, at, out = len(raw) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for kind in map(np.dtype, kinds):
        out.append(np.ascontiguousarray(raw[at : at + n * kind.itemsize].reshape(kind.itemsize, n).T).view(kind).ravel())
        at += n * kind.itemsize
    return out


def _squeeze_keyed(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress columns of which the first is ascending and takes less space as differences."""
    return _squeeze(np.diff(keys, prepend=np.uint64(0)), *columns)


def _expand_keyed(data: bytes, *kinds: str) -> list[np.ndarray]:
    steps, *columns = _expand(data, *kinds)
    return [np.cumsum(steps, dtype=np.uint64), *columns]


def _messages(kind: int, bits: int, block: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Ascending keys and their columns, cut by the first ``bits`` bits of the keys, which name the bucket."""
    found, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    cuts = [slice(*cut) for cut in zip(first, [*first[1:], len(keys)])]
    data = pa.array([_squeeze_keyed(keys[c], *(x[c] for x in columns)) for c in cuts], pa.binary())
    return pa.record_batch([pa.array(found.astype(np.int64) + (kind << bits)), pa.array(np.full(len(cuts), block)), data], schema=MESSAGE)


def _bucket_bits(docs: DataFrame) -> int:
    """Enough buckets for the words of all texts, at about six bytes each."""
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    return max(1, (size // 6 // BUCKET_TOKENS).bit_length())


def _counted(docs: DataFrame, bits: int) -> DataFrame:
    """Buckets of all words, the start included, and bigrams, with sums over each: tokens, n-grams, and n-grams by count."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            _, before, tokens = _ngrams(batch["text"])
            for kind, grams in enumerate((np.concatenate([tokens, np.full(len(batch), START)]), pair_keys(before, tokens))):
                keys, n = np.unique(grams, return_counts=True)
                yield _messages(kind, bits, 0, keys, n.astype("<u8"))

    schema = pa.schema([("bucket", pa.int64()), ("data", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64()), ("by_count", pa.list_(pa.int64()))])

    def total(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, n = (np.concatenate(c) for c in zip(*(_expand_keyed(x.as_py(), "<u8", "<u8") for x in table["data"])))
        keys, place = np.unique(keys, return_inverse=True)
        n = np.bincount(place, n).astype("<u8")
        words = bucket < 1 << bits
        own = n[keys != START] if words else n
        by_count = np.bincount(own[own <= MAX_DISCOUNTED + 1].astype(np.int64), minlength=MAX_DISCOUNTED + 2)
        data = _squeeze_keyed(keys, n, *(np.zeros(len(n)),) * (2 if words else 0))
        return pa.Table.from_pylist([dict(bucket=bucket, data=data, tokens=int(own.sum()), types=len(own), by_count=by_count.tolist())], schema)

    parts = docs.select("text").mapInArrow(partial, MESSAGE_DDL).groupBy("bucket")
    return stored(parts.applyInArrow(total, "bucket long, data binary, tokens long, types long, by_count array<long>"), "ngram-counts")


def discounts(types: dict[int, int]) -> dict[int, float]:
    """Katz's factors for counts from 1 to ``MAX_DISCOUNTED``, given how many n-grams have each count.

    Where a small corpus gives no factor between 0 and 1, half a count is taken off.
    """
    get, out = lambda r: types.get(r, 0), {}
    shared = (MAX_DISCOUNTED + 1) * get(MAX_DISCOUNTED + 1) / max(get(1), 1)
    for r in range(1, MAX_DISCOUNTED + 1):
        ratio = (r + 1) * get(r + 1) / (r * get(r)) if get(r) else 0.0
        factor = (ratio - shared) / (1 - shared) if shared < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after discounting; ``factors`` are those for 0, 1 and so on, the last for all higher counts."""
    return n * factors[np.minimum(n, len(factors) - 1).astype(np.int64)]


class Block(NamedTuple):
    """A block of texts with what the model knows of each token: its text, history and word, and the values of these."""

    ids: pa.Array
    owners: np.ndarray
    before: np.ndarray
    word_n: np.ndarray
    pair_n: np.ndarray
    history_total: np.ndarray
    log_backoff: np.ndarray


def _over_blocks(docs: DataFrame, model: Model, use: Callable[[Block], Iterator[pa.RecordBatch]], schema: pa.Schema, ddl: str) -> DataFrame:
    """Look up the n-grams of all texts and apply ``use`` to each block of them."""
    own_bits = model.bits
    bits = max(own_bits, _bucket_bits(docs))
    free_shuffles(docs.sparkSession)  # those of the steps before, which are stored by now

    def finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, data in zip(batch["bucket"].to_pylist(), batch["data"].to_pylist()):
                kind = bucket >> own_bits
                yield _messages(kind, bits, 0, *_expand_keyed(data, *COLUMNS[kind])).select(["bucket", "data"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text"):
            block += 1
            owners, before, tokens = _ngrams(batch["text"])
            words, place, n = np.unique(np.append(tokens, START), return_inverse=True, return_counts=True)
            order = np.argsort(-n).astype("<u4")  # small numbers for frequent words take less space
            ranks = np.empty_like(order)
            ranks[order] = np.arange(len(order))
            texts = pickle.dumps((batch["doc_id"].to_pylist(), np.bincount(owners), _squeeze(order), _squeeze(ranks[place])))
            # The texts, as ranks in the list of their words, pass by the table in a group of their own.
            yield pa.record_batch([pa.array([-block]), pa.array([block]), pa.array([texts])], schema=MESSAGE)
            yield _messages(0, bits, block, words)
            yield _messages(1, bits, block, np.unique(pair_keys(before, tokens)))

    def answered(table: pa.Table, rows: pa.Table) -> pa.Table:
        """The values of all n-grams asked for, zeros for unknown ones, in the order of their keys; words keep their keys."""
        if not len(rows) or rows["bucket"][0].as_py() < 0:
            return rows
        pairs = rows["bucket"][0].as_py() >> bits
        kinds = COLUMNS[pairs]
        keys, *values = _expand_keyed(table["data"][0].as_py(), *kinds) if len(table) else [np.zeros(0, k) for k in kinds]
        values, out = [np.append(v, v.dtype.type(0)) for v in values], []
        for data in rows["data"]:
            (wanted,) = _expand_keyed(data.as_py(), "<u8")
            place = np.searchsorted(keys, wanted)
            place[np.append(keys, np.uint64(0))[place] != wanted] = len(keys)
            found = [v[place] for v in values]
            out.append(_squeeze(*found) if pairs else _squeeze_keyed(wanted, *found))
        return pa.Table.from_arrays([rows["bucket"], rows["block"], pa.array(out, pa.binary())], schema=MESSAGE)

    def used(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        texts, *answers = rows["data"]
        parts = [], []
        for bucket, data in zip(rows["bucket"].to_pylist()[1:], answers):
            pairs = bucket >> bits
            parts[pairs].append(_expand(data.as_py(), *COLUMNS[1][1:]) if pairs else _expand_keyed(data.as_py(), *COLUMNS[0]))
        (words, n, total, log_backoff), (pair_n,) = ([np.concatenate(c) for c in zip(*p)] for p in parts)
        ids, lengths, order, ranks = pickle.loads(texts.as_py())
        (order,), (ranks,) = _expand(order, "<u4"), _expand(ranks, "<u4")
        place, start = order[ranks[:-1]], order[ranks[-1]]
        history = np.roll(place, 1)
        history[np.cumsum(lengths) - lengths] = start
        pair_n = pair_n[np.unique(pair_keys(words[history], words[place]), return_inverse=True)[1]]
        block = Block(pa.array(ids, pa.int64()), np.repeat(np.arange(len(ids)), lengths), words[history], n[place], pair_n, total[history], log_backoff[history])
        return pa.Table.from_batches(use(block), schema)

    table = model.table if bits == own_bits else model.table.mapInArrow(finer, "bucket long, data binary")
    requests = docs.select("doc_id", "text").mapInArrow(asked, MESSAGE_DDL)
    answers = table.groupBy("bucket").cogroup(requests.groupBy("bucket")).applyInArrow(answered, MESSAGE_DDL)
    return answers.groupBy("block").applyInArrow(used, ddl)


def train(docs: DataFrame) -> Model:
    """Train on all texts of ``docs`` (doc_id, text)."""
    bits = _bucket_bits(docs)
    counts = _counted(docs, bits)
    by_count = [F.sum(F.col("by_count")[r]) for r in range(1, MAX_DISCOUNTED + 2)]
    sums = {r[0]: r[1:] for r in counts.groupBy(F.col("bucket") >= 1 << bits).agg(F.sum("tokens"), F.sum("types"), *by_count).collect()}
    (tokens, types, *of_words), (_, _, *of_pairs) = (sums.get(pairs, (0,) * (MAX_DISCOUNTED + 3)) for pairs in (False, True))
    factors = [np.array([0.0, *discounts(dict(enumerate(x, 1))).values(), 1.0]) for x in (of_words, of_pairs)]
    mass = tokens - sum(n * r * (1 - factors[0][r]) for r, n in enumerate(of_words[:MAX_DISCOUNTED], 1))
    whole = max(tokens, mass + 0.5)  # leaves something for unknown words even if no word occurs once
    rates = Model(None, bits, tokens, types, whole, (whole - mass) / whole, *factors)  # without a table, it can be sent to tasks
    model = rates._replace(table=counts.select("bucket", "data"))

    def seen(block: Block) -> Iterator[pa.RecordBatch]:
        """What the bigrams of each history take of its mass and of the unigrams'; each occurrence adds its share."""
        histories, place = np.unique(block.before, return_inverse=True)
        less = np.bincount(place, discounted(block.pair_n, rates.of_pairs) / block.pair_n)
        yield _messages(0, bits, 0, histories, less, np.bincount(place, rates.word_probability(block.word_n) / block.pair_n))

    def weighted(table: pa.Table, sums: pa.Table) -> pa.Table:
        keys, n, *_ = _expand_keyed(table["data"][0].as_py(), *COLUMNS[0])
        less, p = np.zeros((2, len(keys)))
        for data in sums["data"]:
            histories, *more = _expand_keyed(data.as_py(), "<u8", "<f8", "<f8")
            place = np.searchsorted(keys, histories)
            less[place] += more[0]
            p[place] += more[1]
        # Half a count is left for unseen words even if no bigram of a history is discounted.
        total = np.maximum(n, less + 0.5)
        log_backoff = np.where(less > 0, np.log10(1 - less / total) - np.log10(1 - p), 0.0)
        return table.select(["bucket"]).append_column("data", pa.array([_squeeze_keyed(keys, n, total, log_backoff)], pa.binary()))

    shares = _over_blocks(docs, model, seen, MESSAGE, MESSAGE_DDL)
    words = model.table.where(F.col("bucket") < 1 << bits).groupBy("bucket").cogroup(shares.groupBy("bucket"))
    words = stored(words.applyInArrow(weighted, "bucket long, data binary"), "words")
    return model._replace(table=words.union(model.table.where(F.col("bucket") >= 1 << bits)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

    ``base_score`` is the add-one unigram log probability, ``score`` that of the model.
    """
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_tokens", "n_known")] + [(c, pa.float64()) for c in ("base_score", "score")])
    whole = model.tokens + model.types + 1
    rates = model._replace(table=None)

    def evaluated(block: Block) -> Iterator[pa.RecordBatch]:
        log_p = np.log10(rates.word_probability(block.word_n)) + block.log_backoff
        seen = block.pair_n > 0
        log_p[seen] = np.log10(discounted(block.pair_n[seen], rates.of_pairs) / block.history_total[seen])
        known = np.bincount(block.owners, block.word_n > 0).astype(np.int64)
        base = np.bincount(block.owners, np.log10((block.word_n + 1.0) / whole))
        yield pa.record_batch([block.ids, pa.array(np.bincount(block.owners)), pa.array(known), pa.array(base), pa.array(np.bincount(block.owners, log_p))], schema=schema)

    return _over_blocks(docs, model, evaluated, schema, "doc_id long, n_tokens long, n_known long, base_score double, score double")
