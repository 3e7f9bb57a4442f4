"""Token ids of whole texts from a tokenizer file, each distinct piece of text encoded once while it is remembered."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A space inside or at the end of a run of white space, where cutting a text would change its tokens.
SPLIT_RUN = r"[\t-\r\x{85}\p{Z}] ([\t-\r\x{85}\p{Z}]|$)"

# Texts are encoded together up to this many bytes.
BLOCK_BYTES = 4_000_000

# Bytes of pieces and their ids that a Python worker remembers; beyond them it starts afresh.
REMEMBERED_BYTES = 32_000_000


def packed_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per count: that many of the ids as little-endian 32-bit integers."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(4 * offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The texts in slices of about ``limit`` bytes at most; a longer text stands alone, null becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield texts.slice(at, upto - at)
        at = upto


class PieceTable:
    """Ids of pieces of text, kept in Arrow arrays and looked up for many pieces at once.

    ``encode`` turns a list of new distinct pieces into their ids, one after another, and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def find(self, pieces: pa.Array) -> pa.Array:
        """The packed ids of each piece, all in one buffer in the order of the pieces."""
        coded = pieces.dictionary_encode()
        if self.pieces.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        at = pc.index_in(coded.dictionary, self.pieces)
        if at.null_count:
            new = coded.dictionary.filter(pc.is_null(at))
            at = at.to_numpy(zero_copy_only=False)
            at = pa.array(np.where(np.isnan(at), len(self.pieces) + np.cumsum(np.isnan(at)) - 1, at).astype(np.int64))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = pa.concat_arrays([self.ids, packed_rows(*self.encode(new.to_pylist()))])
        return self.ids.take(at.take(coded.indices))


def joined_ids(found: pa.Array, ends: np.ndarray) -> pa.Array:
    """The ids of texts from those of their pieces; ``ends`` counts the pieces up to the end of each text."""
    _, offsets, data = found.buffers()
    offsets = np.frombuffer(offsets, np.int64)[found.offset : found.offset + len(found) + 1] if len(found) else np.zeros(1, np.int64)
    limits = offsets[np.append(0, ends)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.ascontiguousarray(limits)), data or pa.py_buffer(b"")])


class FileEncoder:
    """Whole-text ids as the ``tokenizers`` library gives them, without special tokens added.

    Byte-level tokenizers with the usual split pattern never join text across a
    single space before a word, so such texts are encoded word by word, each distinct
    word once. Texts with longer runs of white space, and other tokenizers, are encoded in one piece.
    """

    # Words encoded in one call of the library.
    TOGETHER = 20_000

    def __init__(self, path: str):
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use every core
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kind = self.tokenizer.pre_tokenizer
        self.by_word = isinstance(kind, tokenizers.pre_tokenizers.ByteLevel) and not kind.add_prefix_space and kind.use_regex and self.tokenizer.normalizer is None
        self.first_words, self.words = PieceTable(self._encode), PieceTable(self._encode_words)
        # Whether each token begins with a space, which byte-level vocabularies write as U+0120.
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], "<u4"), np.array([len(x) for x in ids], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word after a space. Words that begin with white space could join the space before them, so they go alone."""
        found = []
        for at in range(0, len(words), self.TOGETHER):
            part = words[at : at + self.TOGETHER]
            if all(x and not x[0].isspace() for x in part):
                ids, _ = self._encode([" " + " ".join(part)])
                starts = np.flatnonzero(self.spaced[ids])
                if len(starts) == len(part):
                    found.append((ids, np.diff(np.append(starts, len(ids)))))
                    continue
            found.append(self._encode([" " + x for x in part]))
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        """Ids of texts that can be cut at every space."""
        words = pc.split_pattern(texts, " ")
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        words = words.flatten()
        first = np.zeros(len(words), bool)
        first[np.append(0, ends[:-1])] = True
        found = [self.first_words.find(words.filter(pa.array(first))), self.words.find(words.filter(pa.array(~first)))]
        # Back to the order of the text: first words come before all others in the joined array.
        place = np.where(first, np.cumsum(first) - 1, len(texts) + np.cumsum(~first) - 1)
        return joined_ids(pa.concat_arrays(found).take(pa.array(place)), ends)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts, packed as little-endian 32-bit integers; null and empty texts have none."""
        out = []
        for block in text_blocks(texts):
            whole = pc.match_substring_regex(block, SPLIT_RUN) if self.by_word else pa.array(np.ones(len(block), bool))
            apart = block.filter(whole)
            found = [packed_rows(*self._encode(apart.to_pylist())) if len(apart) else pa.array([], pa.large_binary())]
            if len(apart) < len(block):
                found.append(self._encode_block(block.filter(pc.invert(whole))))
            whole = whole.to_numpy(zero_copy_only=False)
            place = np.where(whole, np.cumsum(whole) - 1, len(apart) + np.cumsum(~whole) - 1)
            out.append(pa.concat_arrays(found).take(pa.array(place)) if len(apart) else found[-1])
        pa.default_memory_pool().release_unused()  # idle workers then hold little
        return pa.concat_arrays(out) if out else pa.array([], pa.large_binary())

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one text."""
        return np.frombuffer(self.encode(pa.array([text], pa.string()))[0].as_py(), "<u4")


_encoders: dict[str, FileEncoder] = {}


def file_encoder(path: str) -> FileEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = FileEncoder(path)
    return _encoders[path]


def token_ids(text: Column, path: str) -> Column:
    """The ids of whole texts, packed as little-endian 32-bit integers; null and empty texts have none."""

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return file_encoder(path).encode(texts).cast(pa.binary())

    return encode(text)
