"""Token counts of whole texts, without building their tokens.

Most of what a byte-level tokenizer does to a text is to find that a word is in its
vocabulary. Which strings of the vocabulary stay one token when encoded alone is
therefore proved once, when the tokenizer file is loaded. A text is then split as the
tokenizer splits it; each part that is proved to be whole counts as one token, and
only the others are merged, each distinct one once while it is remembered.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level tokenizers split a text before they merge.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A single space between two words always begins a part, so a text may be cut before it.
WORD_GAP = regex.compile(r"(?<=\S) (?=\S)")
CUT_CHARS = 500_000

# Merged parts that a Python worker remembers, and the longest such part: some 30 MB in all.
REMEMBERED = 250_000
LONGEST = 60


def cut_text(text: str) -> Iterator[str]:
    """A long text in pieces that are split one by one as the text would be."""
    at = 0
    while gap := WORD_GAP.search(text, at + CUT_CHARS) if len(text) - at > CUT_CHARS else None:
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library gives them for a tokenizer file, without special tokens added.

    Texts that hold an added token, or letters that Python's Unicode tables don't know yet,
    are encoded by the library as a whole; so are all texts of tokenizers that split otherwise.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use every core
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kind = self.tokenizer.pre_tokenizer
        self.by_part = isinstance(kind, tokenizers.pre_tokenizers.ByteLevel) and not kind.add_prefix_space and kind.use_regex and self.tokenizer.normalizer is None
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self._prove_whole() if self.by_part else {}
        self.sizes = dict(self.whole)

    def _library(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _prove_whole(self) -> dict[str, int]:
        """The strings of the vocabulary that are one part and encode alone as one token."""
        strings = {self.tokenizer.decode([i], skip_special_tokens=False) for i in self.tokenizer.get_vocab(with_added_tokens=False).values()}
        strings = [s for s in strings if PARTS.fullmatch(s) and len(PARTS.findall(s)) == 1]
        return {s: 1 for s, n in zip(strings, self._library(strings), strict=True) if n == 1}

    def _merge(self, parts: list[str]) -> dict[str, int]:
        """The number of tokens of each part, merged apart from the others."""
        words = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False).word_ids
        return dict(zip(parts, np.bincount(np.array(words, np.int64), minlength=len(parts)).tolist(), strict=True))

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        if not self.by_part or any(token in text for token in self.added):
            return self._library([text])[0]
        total = 0
        for piece in cut_text(text):
            parts = PARTS.findall(piece)
            sizes = list(map(self.sizes.get, parts))
            if None in sizes:
                new = list({part for part, size in zip(parts, sizes) if size is None})
                if any(not part.isascii() and "Cn" in map(unicodedata.category, part) for part in new):
                    return self._library([text])[0]
                merged = self._merge(new)
                total += sum(merged[part] for part, size in zip(parts, sizes) if size is None)
                sizes = filter(None, sizes)
                if len(self.sizes) > len(self.whole) + REMEMBERED:
                    self.sizes = dict(self.whole)
                self.sizes.update((part, n) for part, n in merged.items() if len(part) <= LONGEST)
            total += sum(sizes)
        return total


_counters: dict[str, TokenCounter] = {}


def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per Python process."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def token_count(text: Column, path: str) -> Column:
    """How many tokens each whole text has (long). Null and empty texts have 0; a repeated text counts alike each time."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = token_counter(path)
        return pa.array([counter.count(x.as_py()) for x in texts], pa.int64())

    return count(text)
