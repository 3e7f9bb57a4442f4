"""Hashes of the words of many texts at once, computed on Arrow buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in pieces of this many bytes, which bounds the temporary arrays.
PIECE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weights(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; null counts as empty."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, letters: bool = False, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one offset more than texts).

    A-Z count as lower case. Words are separated by ASCII white space or, with
    ``letters``, by every ASCII character that is no letter. ``prefix`` hashes
    only that many first bytes of each word.
    """
    data, offsets = text_bytes(texts)
    data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    gap = ((data - np.uint8(97)) >= 26) & (data < 128) if letters else (data == 32) | ((data - np.uint8(9)) < 5)
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = gap[:-1]
    first[offsets] = True
    starts = np.flatnonzero(first[:-1] & ~gap)
    ends = np.append(starts[1:], len(data))
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        low, high = starts[at], ends[upto - 1]
        own = starts[at:upto] - low
        place = np.arange(high - low) - np.repeat(own, ends[at:upto] - starts[at:upto])
        values = np.where(gap[low:high], 0, data[low:high].astype(np.uint64) + np.uint64(1))
        if prefix:
            values[place >= prefix] = 0
        longest = int(place.max()) + 1
        out[at:upto] = np.add.reduceat(values * weights(longest)[place], own)
        at = upto
    return mix(out), np.searchsorted(starts, offsets)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column`` take about ``limit`` bytes at most; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto
