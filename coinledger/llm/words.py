"""Vectorised word hashing over Arrow string columns.

Texts are handled as one UTF-8 buffer per slice, so the cost per word is a few
numpy passes instead of a Python call. A word is a run of letters and digits
(any byte above ASCII counts as a letter); case is folded first. Slices hold a
bounded number of bytes, except that one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.zeros(256, dtype=bool)
_WORD[128:] = True
for _first, _last in ("09", "AZ", "az"):
    _WORD[ord(_first) : ord(_last) + 1] = True


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[starts[i]:starts[i + 1]]`` belong to text ``first + i``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible integer hash)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def mix_one(x: int) -> int:
    """``mix`` of a single number."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> shift) * factor & 0xFFFFFFFFFFFFFFFF
    return x ^ x >> 31


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large-string array, nulls read as empty texts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column.cast(pa.large_string()), "")


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text offsets into them) for runs of texts of about ``limit`` bytes."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


_powers = np.ones(1, dtype=np.uint64)


def _powers_of_base(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 1 << 12) - 1, _BASE, dtype=np.uint64)], dtype=np.uint64)
    return _powers


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[starts[i]:ends[i]]``; equal runs get equal hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    shift = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(shift, lengths)
    values = data[np.repeat(starts, lengths) + inside].astype(np.uint64) + np.uint64(1)
    values *= _powers_of_base(int(lengths.max()) + 1)[inside]
    return mix(np.add.reduceat(values, shift) + lengths.astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_words: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and how many words lie before each text offset.

    ``in_words`` tells for each byte value whether it belongs to a word.
    """
    is_word = in_words[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cut] = is_word[cut]
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = is_word
    stops[:-1] &= ~is_word
    stops[cut] |= is_word[cut] & is_word[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """Word hashes of every text, in slices."""
    for first, data, offsets in byte_slices(text_array(pc.utf8_lower(text_array(column))), limit):
        starts, ends, counts = word_bounds(data, offsets)
        yield Words(first, run_hashes(data, starts, ends), counts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : len(words) - size + 1 + k]
    return np.unique(mix(total))
