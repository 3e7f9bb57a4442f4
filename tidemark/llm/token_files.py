"""Binary files of token ids with a shared compression dictionary.

A dataset is a folder with ``dictionary`` (one zstandard dictionary, trained on the
serialised ids of a bounded sample of texts) and ``shards``. Each shard file holds, in
little-endian order:

- 8 bytes ``TOKENS1\\n`` and the SHA-256 of the dictionary (32 bytes)
- three 64-bit integers: shard number, number of texts n, bytes of one id (2 or 4)
- n 64-bit document ids, ascending; n 64-bit counts of ids; n + 1 64-bit offsets
- the texts' ids, each compressed on its own, at those offsets from here

One short text is thus read by its offset alone. Shard numbers ascend with the document
ids. Files are written by Spark's own writer, so they can lie in any file system that
Spark reaches, and a retried task leaves no half-written file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import file_encoder, token_ids

MAGIC = b"TOKENS1\n"
HEAD = struct.Struct("<8s32sqqq")
SHARD_BYTES = 16_000_000
DICTIONARY_BYTES = 64_000
# The dictionary is trained on this many texts; all texts are encoded with it.
SAMPLE_TEXTS = 1000
NO_ID = -(2**63)  # stands for a null document id


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for such byte strings; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


class Shard(NamedTuple):
    """An opened shard; ``ids(i)`` decompresses the i-th text alone."""

    number: int
    width: int
    doc_ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    data: memoryview
    codec: zstandard.ZstdDecompressor | None

    def ids(self, i: int) -> np.ndarray:
        frame = self.data[self.offsets[i] : self.offsets[i + 1]]
        return np.frombuffer(self.codec.decompress(frame, max_output_size=int(self.counts[i]) * self.width), f"<u{self.width}").astype("<u4")


def pack_shard(number: int, width: int, dictionary: bytes, rows: list[tuple[int, int, bytes]]) -> bytes:
    """The bytes of a shard from rows (document id, count of ids, compressed ids)."""
    head = HEAD.pack(MAGIC, hashlib.sha256(dictionary).digest(), number, len(rows), width)
    index = [np.array([r[0] for r in rows], "<i8"), np.array([r[1] for r in rows], "<i8"), np.cumsum([0, *(len(r[2]) for r in rows)]).astype("<i8")]
    return b"".join([head, *(x.tobytes() for x in index), *(r[2] for r in rows)])


def open_shard(content: bytes, dictionary: bytes | None = None) -> Shard:
    """Read the index of a shard; with its dictionary, texts can be read too."""
    magic, digest, number, n, width = HEAD.unpack_from(content)
    if magic != MAGIC or dictionary is not None and digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token file, or written with another dictionary")
    doc_ids, counts, offsets = (np.frombuffer(content, "<i8", size, HEAD.size + 8 * start) for start, size in ((0, n), (n, n), (2 * n, n + 1)))
    codec = None if dictionary is None else zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return Shard(number, width, doc_ids, counts, offsets, memoryview(content)[HEAD.size + 8 * (3 * n + 1) :], codec)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the ids of all whole texts and an end id each, in ascending order of ``doc_id``."""
    width = 2 if file_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
    docs = docs.select("doc_id", "text")
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(token_ids(F.col("text"), tokenizer)).limit(SAMPLE_TEXTS)
    dictionary = train_dictionary([np.frombuffer(r[0], "<u4").astype(f"<u{width}").tobytes() for r in sample.toLocalIterator()])
    docs.sparkSession.createDataFrame([(dictionary,)], "dictionary binary").write.parquet(f"{folder}/dictionary")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer)
        codec = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        number, rows, size = TaskContext.get().partitionId() << 24, [], 0
        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids = np.append(np.frombuffer(packed.as_buffer(), "<u4"), end_id)
                frame = codec.compress(ids.astype(f"<u{width}").tobytes())
                if rows and size + len(frame) > shard_bytes:
                    yield pa.record_batch([pa.array([pack_shard(number, width, dictionary, rows)], pa.binary())], ["value"])
                    number, rows, size = number + 1, [], 0
                rows.append((NO_ID if doc_id.as_py() is None else doc_id.as_py(), len(ids), frame))
                size += len(frame)
        if rows:
            yield pa.record_batch([pa.array([pack_shard(number, width, dictionary, rows)], pa.binary())], ["value"])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer copies the bytes of a string as they are; one record a file makes each shard a file.
    ordered.mapInArrow(shards, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per text: doc_id, start (ids of all texts before it), n_tokens and ids, packed as 32-bit integers."""
    dictionary = spark.read.parquet(f"{folder}/dictionary").head()[0]
    files = spark.read.format("binaryFile").load(f"{folder}/shards").select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [open_shard(x.as_py()) for x in batch["content"]]
            yield pa.record_batch([pa.array([s.number for s in found], pa.int64()), pa.array([int(s.counts.sum()) for s in found], pa.int64())], ["number", "size"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = open_shard(content.as_py(), dictionary)
                before = np.cumsum(shard.counts) - shard.counts
                for at in range(0, len(shard.counts), 1000):
                    part = slice(at, at + 1000)
                    doc_ids = pa.array(shard.doc_ids[part], mask=shard.doc_ids[part] == NO_ID)
                    ids = pa.array([shard.ids(i).tobytes() for i in range(*part.indices(len(shard.counts)))], pa.binary())
                    number = pa.array(np.full(len(ids), shard.number))
                    yield pa.record_batch([number, doc_ids, pa.array(before[part]), pa.array(shard.counts[part]), ids], ["number", "doc_id", "start", "n_tokens", "ids"])

    # One row per shard, so the running sum over all of them stays small.
    earlier = F.sum("size").over(Window.orderBy("number")) - F.col("size")
    shards = files.mapInArrow(sizes, "number long, size long").select("number", earlier.alias("earlier"))
    read = files.mapInArrow(texts, "number long, doc_id long, start long, n_tokens long, ids binary").join(shards, "number")
    return read.select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")
