"""Byte-pair encoding and decoding of words over contiguous rank arrays.

For vocabularies with word ends (``</w>``): text is normalised (NFC, white space,
lower case), split into runs of letters, single digits and runs of other signs, and
each distinct word is merged on its own. A word is an array of parts and an array of
the ranks of adjacent parts; the lowest rank, leftmost first, is merged by deleting
one boundary and refreshing the two ranks beside it. Words of many parts use a heap
over the same ranks, so that a very long word takes no quadratic time.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.encoding import PieceTable, joined_ids, text_blocks

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
NO_MERGE = 1 << 60
# Words of more parts are merged with a heap.
SHORT_WORD = 200


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordEncoder:
    """Vocabulary, merge ranks and special tokens of a tokenizer file."""

    # Bytes of text whose words are held as Python strings at once.
    TOGETHER = 1_000_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        # A pair of adjacent ids -> (rank, id of the merged part) in one integer.
        self.ranks = {(vocab[a], vocab[b]): rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.inner = [vocab[s] for s in byte_signs()]
        self.final = [vocab[s + WORD_END] for s in byte_signs()]
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.words = PieceTable(self._merge_all)

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            at = ranks.index(best)
            parts[at] = best & 0xFFFFF
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts) and (found := self.ranks.get((parts[at], parts[after[at]]))) is not None:
                heapq.heappush(heap, (found, at, parts[at], parts[after[at]]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            found, at, left, right = heapq.heappop(heap)
            if parts[at] != left or after[at] >= len(parts) or parts[after[at]] != right:
                continue  # one of the two parts has been merged since
            gone = after[at]
            parts[at], parts[gone], after[at] = found & 0xFFFFF, -1, after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def _merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[self.special[x]] if x in self.special else self.merge(x) for x in words]
        return np.array([i for x in ids for i in x], "<u4"), np.array([len(x) for x in ids], np.int64)

    def _split(self, text: str) -> Iterator[list[str]]:
        """The words and special tokens of a text."""
        at = 0
        for m in self.split.finditer(text) if self.split else ():
            yield from (self._split_plain(text[at : m.start()]), [m.group()])
            at = m.end()
        yield self._split_plain(text[at:])

    def _split_plain(self, text: str) -> list[str]:
        # A final sigma is no other letter here.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts as lists. Special tokens in them keep their own ids."""
        out = []
        for block in text_blocks(texts, self.TOGETHER):
            found, ends = [], []
            for text in block.to_pylist():
                for words in self._split(text):
                    found += words
                ends.append(len(found))
            packed = joined_ids(self.words.find(pa.array(found, pa.large_string())), np.array(ends))
            _, offsets, data = packed.buffers()
            out.append(pa.ListArray.from_arrays((np.frombuffer(offsets, np.int64) // 4).astype(np.int32), np.frombuffer(data, np.int32)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The tokens of each list joined by spaces, special ones included; null for null."""
        sizes = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
        tokens = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), self.tokens.take(lists.flatten()))
        return pc.if_else(lists.is_valid(), pc.binary_join(tokens, " "), None)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode(text: Column, path: str) -> Column:
    """Ids of whole texts as an array; null and empty texts have none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return word_encoder(path).encode(texts)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array of ids; null for null."""

    @F.arrow_udf(T.StringType())
    def text(lists: pa.Array) -> pa.Array:
        return word_encoder(path).decode(lists).cast(pa.string())

    return text(ids)
