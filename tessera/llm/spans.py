"""Hashes of any byte spans of whole Arrow batches: words, phrases, windows and chunks, without a Python object each.

A span's hash is a polynomial over its bytes modulo 2^64, read off one running sum over the batch.  It depends on the
span's bytes alone, so equal spans have equal hashes on every executor and in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.tokens import mix, text_bytes

_RATIO = 0xD6E8FEB86659FD93
_INVERSE = pow(_RATIO, -1, 1 << 64)
_USUAL_BYTES = (2 << 20) + 1


#: For each base, the longest run of powers that a batch has needed so far.
_kept: dict[int, np.ndarray] = {}


def _all_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps, out=steps)


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; those of the usual batch size are kept for the next batch."""
    if n > _USUAL_BYTES:
        return _all_powers(base, n)
    if base not in _kept or len(_kept[base]) < n:
        _kept[base] = _all_powers(base, min(1 << n.bit_length(), _USUAL_BYTES))
    return _kept[base][:n]


class TextSpans:
    """Bytes of n texts, one after another: text i is ``data[offsets[i]:offsets[i + 1]]``; null counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            letters = np.arange(256, dtype=np.uint8)
            letters[65:91] += 32
            self.data = letters.take(self.data)
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
        self._total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        weighted = values.take(self.data)
        weighted *= _powers(_RATIO, len(self.data))
        np.cumsum(weighted, out=self._total[1:])
        self._inverse = _powers(_INVERSE, len(self.data) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span ``data[start:end]``."""
        return mix((self._total[end] - self._total[start]) * self._inverse[start])

    def owners(self, at: np.ndarray) -> np.ndarray:
        """The text that each byte position belongs to."""
        return np.searchsorted(self.offsets, at, side="right") - 1

    def words(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of bytes other than ``separators``; no run crosses a text's border."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        table = np.ones(256, dtype=bool)
        table[list(separators)] = False
        inside = table.take(self.data)
        breaks = np.zeros(len(inside) + 1, dtype=bool)
        breaks[self.offsets] = True
        before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
        return np.flatnonzero(inside & (~before | breaks[:-1])), np.flatnonzero(inside & (~after | breaks[1:])) + 1


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans as strings."""
    sizes = end - start
    ends = np.append(0, np.cumsum(sizes))
    at = np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at]))
