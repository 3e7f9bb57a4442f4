"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact confirmation.

A text is the set of its 5-word shingles (all its words, if fewer). Texts with equal
sets are one class and are compared once. Classes that agree in a band of MinHash
values are candidates. Their signatures are compared batch by batch; a pair is dropped
as soon as the posterior probability that its similarity reaches the limit falls below
``MISS``. Survivors are confirmed on the full sets, and links are joined to components.

Large groups never expand into all their pairs. First, each class is compared with the
smallest id of every band it shares. Classes that are still in different components
but share a band are then compared with each other inside the tasks, in chunks.

Ids are never null for linked texts: rows without id, and texts without words, stand
alone. Rows that share an id count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import blocks, mix, weights, word_hashes

SHINGLE = 5
MIN_PERCENT = 75
# A pair of similarity 0.75 shares no band with probability (1 - 0.75^5)^40 = 0.00002.
BANDS, ROWS = 40, 5
# Chance to drop a pair that reaches the limit, at each look at a signature batch.
MISS = 1e-6
BATCH = 40
# Classes of one band are compared in chunks of this many.
CHUNK = 2_000
# Rows of small bands that one task compares, and pairs that it compares at once.
TASK_ROWS = 4_000
PAIRS = 200_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and the offsets of each text."""
    words, offsets = word_hashes(texts)
    sizes = np.diff(offsets)
    steps = weights(SHINGLE, seed=1)
    whole = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        whole[: len(words) - i] += words[i:] * steps[i]
    owners = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], sizes)
    full = place + SHINGLE <= sizes[owners]
    for text in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):  # its only shingle has fewer words
        first = offsets[text]
        full[first] = True
        whole[first] = (words[first : offsets[text + 1]] * steps[: sizes[text]]).sum() + np.uint64(sizes[text])
    owners, shingles = owners[full], mix(whole[full])
    order = np.lexsort((shingles, owners))
    owners, shingles = owners[order], shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (sets x hashes) of non-empty sets that begin at ``starts``."""
    factors = weights(2 * BANDS * ROWS, seed=2).astype(np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * (a | np.uint32(1)) + b, starts) for a, b in factors.reshape(-1, 2)], 1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: id, size of its set, a 128-bit hash of the set, band keys, and one byte of each MinHash value."""
    for batch in blocks(batches, "text", 2_000_000):
        shingles, offsets = shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        some = sizes > 0
        if some.any():
            starts = offsets[:-1][some]
            found = signatures(shingles, starts)
            sums = [np.add.reduceat(mix(shingles ^ np.uint64(seed)), starts) for seed in (1, 2)]
            same = np.stack(sums, 1).tobytes()
            keyed = found.reshape(len(starts), BANDS, ROWS).astype(np.uint64) * weights(ROWS, seed=3)
            bands = mix(keyed.sum(2, dtype=np.uint64) + weights(BANDS, seed=4)).view(np.int64)
            sketch = found.astype(np.uint8).tobytes()
            ids = batch["doc_id"].filter(pa.array(some))
            columns = [ids, pa.array(sizes[some]), _binary(same, 16), pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * BANDS, bands.ravel()), _binary(sketch, BANDS * ROWS)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "same", "bands", "sketch"])
        none = batch["doc_id"].filter(pa.array(~some))
        yield pa.record_batch([none, pa.array(np.zeros(len(none), np.int64)), *(pa.nulls(len(none), t) for t in (pa.binary(), pa.list_(pa.int64()), pa.binary()))], ["doc_id", "n_shingles", "same", "bands", "sketch"])


def _binary(data: bytes, width: int) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(data) // width, [None, pa.py_buffer(data)]).cast(pa.binary())


@cache
def least_matches() -> np.ndarray:
    """After each batch of compared values, the fewest matches with which a pair stays.

    With a uniform prior on the similarity s, n values of which m match leave a
    posterior proportional to p^m (1 - p)^(n - m), where p is s plus the chance of
    1/256 that differing values agree in the byte kept.
    """
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(p) + (n - m) * np.log1p(-p)
        likely = np.exp(log - log.max(1, keepdims=True))
        above = likely[:, s >= MIN_PERCENT / 100].sum(1) / likely.sum(1)
        out.append(int(np.argmax(above >= MISS)))
    return np.array(out)


def _alike(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs (row a of ``left``, row b of ``right``) survive all batches, as positions in ``a``, and their matches."""
    rest, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(least_matches()):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (left[a[rest], part] == right[b[rest], part]).sum(1)
        stay = matches >= least
        rest, matches = rest[stay], matches[stay]
    return rest, matches


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = np.arange(len(batch))
            yield batch.select(["a", "b"]).take(pa.array(_alike(_sketches(batch["sketch_a"]), rows, _sketches(batch["sketch_b"]), rows)[0]))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= MIN_PERCENT * (len(a) + len(b) - common)


def _across(table: pa.Table) -> pa.Table:
    """Links that join the components of classes sharing a band, among rows (band, doc_id, component, bands, sketch, shingles).

    Likely pairs are confirmed from the best match down, unless links found before
    already join them. A pair that shares several bands is compared in the first alone.
    """
    table = table.sort_by("band")
    band, ids, component = (table[c].to_numpy() for c in ("band", "doc_id", "component"))
    bands = np.concatenate([c.flatten().to_numpy() for c in table["bands"].chunks]).reshape(len(band), BANDS)
    sketches, sets = _sketches(table["sketch"]), [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    group = {c: c for c in component.tolist()}

    def root(c: int) -> int:
        while group[c] != c:
            group[c] = c = group[group[c]]
        return c

    partners = np.searchsorted(band, band, "right") - np.arange(len(band)) - 1  # later rows of the same band
    upto = np.cumsum(partners)
    links, at = [], 0
    while at < len(band):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] - partners[at] + PAIRS)))
        left = np.repeat(np.arange(at, to), partners[at:to])
        right = left + 1 + np.arange(len(left)) - np.repeat(upto[at:to] - partners[at:to] - upto[at] + partners[at], partners[at:to])
        apart = component[left] != component[right]
        left, right = left[apart], right[apart]
        shared = bands[left] == bands[right]
        first = bands[left, shared.argmax(1)] == band[left] if len(left) else apart[:0]
        left, right = left[first], right[first]
        alike, matches = _alike(sketches, left, sketches, right)
        for i in alike[np.argsort(-matches, kind="stable")].tolist():
            a, b = left[i], right[i]
            one, other = root(int(component[a])), root(int(component[b]))
            if one != other and _similar(sets[a], sets[b]):
                group[one] = other
                links.append((int(ids[a]), int(ids[b])))
        at = to
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch[c]] for c in ("set_a", "set_b"))
        keep = [_similar(a, b) for a, b in zip(*sets, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", 2_000_000):
        shingles, offsets = shingle_sets(batch["text"])
        parts = [shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        yield pa.record_batch([batch["doc_id"], pa.array(parts, pa.binary())], ["doc_id", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of all linked ids: the smallest id each can reach over links (a, b).

    Every id is hooked to the smallest id around it, in turn among larger and among
    smaller neighbours, until each component is a star around its smallest id.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()
        if state == before:
            return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).union(links.select("v", "v").distinct())
        before = state
        # Larger neighbours of each id go to the smallest id around it.
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        # Smaller neighbours of each id, and the id itself, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").union(least)
        links = stored(small.distinct(), "links")


def _with_both(pairs: DataFrame, rows: DataFrame, column: str, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{name}_{side}")), side)
    return pairs


def _missing_links(shared: DataFrame, joined: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a band but are in different components so far."""
    labelled = shared.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = labelled.join(mixed.select("band"), "band", "left_semi")
    last = F.floor((F.col("n") - 1) / CHUNK)
    own = F.pmod(F.xxhash64("doc_id"), last + 1)
    other = F.explode(F.when(last == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), last), own)))
    chunked = open_rows.withColumn("own", own).withColumn("other", other)
    small = F.pmod("band", F.lit(shared.count() // TASK_ROWS + 1))
    task = F.when(F.col("n") <= CHUNK, small).otherwise(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")))
    rows = chunked.select(task.alias("task"), "band", "doc_id", "component").join(classes.select("doc_id", "bands", "sketch"), "doc_id").join(sets, "doc_id")
    return rows.groupBy("task").applyInArrow(_across, "a long, b long")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    row that carries it.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signed, "doc_id long, n_shingles long, same binary, bands array<long>, sketch binary"), "signatures")
    linkable = signed.where("doc_id is not null and same is not null")
    first = F.min_by(F.struct("bands", "sketch"), "doc_id").alias("x")
    classes = stored(linkable.groupBy("same").agg(F.min("doc_id").alias("doc_id"), first).select("same", "doc_id", "x.*"), "classes")

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(shared, "band"), "shared-bands")

    # The sets of classes that share a band; a repeated id keeps the set of the class.
    sets = stored(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"), "sets")

    stars = shared.where("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = _with_both(stars, classes, "sketch", "sketch").mapInArrow(_likely, "a long, b long")
    near = stored(_with_both(likely, sets, "shingles", "set").mapInArrow(_confirmed, "a long, b long"), "links")
    joined = components(near)
    linked = stored(components(near.union(_missing_links(shared, joined, classes, sets))), "components")

    members = classes.select("same", F.col("doc_id").alias("class_id")).join(linked.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
    members = members.select("same", F.coalesce("component_id", "class_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "same").join(members, "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
