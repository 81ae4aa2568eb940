"""Words and word n-grams of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a run of bytes that are not separators.  Its hash is a polynomial over its bytes modulo 2^64, read off one
running sum over the batch, so the cost per byte does not depend on the number of words.  Hashes depend on the bytes
alone: they are equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
#: Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of n texts: text i owns words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a permutation)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
    if lower:
        values[65:91] = values[97:123]
    return values


def _inside(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, one after another, and the n + 1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that cover the texts, each of about ``limit`` bytes or one longer text."""
    offsets = text_bytes(texts)[1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, min(high, len(texts))
        low = min(high, len(texts))


def words(texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    inside = _inside(separators)[data]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * _powers(_RATIO, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(_INVERSE, len(data))[start])
    return Words(np.searchsorted(start, offsets), hashes)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; the caller leaves out runs that cross a text's end."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_RATIO)
        out += hashes[k : k + n]
    return mix(out)


def whole_runs(found: Words, size: int) -> np.ndarray:
    """For each run of ``size`` neighbouring words, whether it lies within one text."""
    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(len(found.hashes))
    return (left >= size)[: max(0, len(found.hashes) - size + 1)]


def shingle_sets(texts: pa.Array, size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each text its sorted distinct n-gram hashes; a shorter text is one n-gram, one without words has none."""
    found = words(texts, lower=lower)
    every = grams(found.hashes, size)
    for low, high in zip(found.first[:-1], found.first[1:]):
        if high - low >= size:
            own = np.sort(every[low : high - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            yield grams(found.hashes[low:high], int(high - low))
        else:
            yield np.zeros(0, dtype=np.uint64)
