"""Vectorised hashing of words and word n-grams over Arrow string columns.

Words are maximal runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Hashes have 64 bits and
depend on nothing but the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts are hashed in slices of about this size, to stay in the CPU cache
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEPS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts as (first row, word hashes, bounds): row ``first + i`` has words ``bounds[i]:bounds[i + 1]``.

    Null and empty texts have no words. Long texts are never cut.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield (row, *_slice_hashes(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]))
        row = end


def _slice_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = ~_BLANK[data]
    if not word.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]])
    after = np.concatenate([word[1:], [False]])
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    back = np.full(len(data), _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct n-word shingles of one text; a shorter text is one shingle as a whole."""
    if len(words) == 0:
        return words
    return np.unique(window_hashes(words, min(n, len(words))))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, in text order."""
    total = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for i in range(n):
        total += words[i : i + len(total)] * _STEPS[i]
    return mix(total)
