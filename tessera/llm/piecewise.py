"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over the text, and every place where its lowest bits are zero ends a chunk.  The borders depend on the last
few bytes only, so an edit changes the chunks that it touches and leaves all others as they were.  The fingerprint holds
one sign for each chunk, and two fingerprints are as alike as the edit distance of their signs says.

Form: ``level:signs:coarser signs``.  Chunks of level n are 2^n bytes long on average.  The level grows with the text,
so a fingerprint holds 32 to 64 signs and half as many coarser ones on average, whatever the text's length.
Texts are comparable at a level that both fingerprints hold: their own, or one above.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.llm.spans import TextSpans, gather
from tessera.llm.tokens import slices

WINDOW = 7
LEAST_LEVEL = 2
#: Most signs that a text's length lets expect; no fingerprint holds over five times as many.
MEAN_SIGNS = 64
#: A chunk of level n is cut after this many times 2^n bytes, as repeated text may hold no border at all.
LONGEST_CHUNK = 4
_LEVELS = 64
#: Signs are the 16,384 ideographs from U+4E00 on, so that one character stands for one chunk.
_FIRST_SIGN, _SIGN_BITS = 0x4E00, 14


def _signs(spans: TextSpans, borders: np.ndarray, level: np.ndarray) -> list[str]:
    """For each text the signs of its chunks, which end at ``borders``, at the text's end or when they are too long."""
    filled = spans.offsets[1:][np.diff(spans.offsets) > 0]
    ends = np.union1d(borders, filled)
    starts = np.append(0, ends[:-1])[: len(ends)]
    longest = LONGEST_CHUNK << level[spans.owners(starts)]
    pieces = (ends - starts + longest - 1) // longest
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends, longest = (np.repeat(x, pieces) for x in (starts, ends, longest))
    starts = starts + number * longest
    ends = np.minimum(ends, starts + longest)
    codes = _FIRST_SIGN + (spans.hashes(starts, ends) >> np.uint64(64 - _SIGN_BITS)).astype(np.int64)
    utf8 = np.stack([0xE0 | codes >> 12, 0x80 | codes >> 6 & 0x3F, 0x80 | codes & 0x3F], axis=1).astype(np.uint8).reshape(-1)
    places = 3 * np.searchsorted(ends, spans.offsets, side="right")
    return gather(utf8, places[:-1], places[1:]).to_pylist()


def fingerprints(texts: pa.Array) -> list[str]:
    """One fingerprint for each text; a null or empty text has no signs."""
    spans, n = TextSpans(texts), len(texts)
    ends = np.arange(1, len(spans.data) + 1)
    sizes = np.diff(spans.offsets)
    owner = np.repeat(np.arange(n), sizes)
    rolling = spans.hashes(np.maximum(ends - WINDOW, spans.offsets[owner]), ends)
    at = np.flatnonzero(rolling & np.uint64((1 << LEAST_LEVEL) - 1) == 0)
    ends, owner, rolling = ends[at], owner[at], rolling[at]
    zeros = np.bitwise_count((rolling & (~rolling + np.uint64(1))) - np.uint64(1)).clip(max=_LEVELS - 1).astype(np.int64)
    # The level follows from the text's length, unless its borders are far more than chance would set.
    counts = np.bincount(owner * _LEVELS + zeros, minlength=n * _LEVELS).reshape(n, _LEVELS)[:, ::-1].cumsum(axis=1)[:, ::-1]
    high = (sizes[:, None] >> np.arange(_LEVELS) >= MEAN_SIGNS) | (counts >= 4 * MEAN_SIGNS)
    level = LEAST_LEVEL + high[:, LEAST_LEVEL:].sum(axis=1)
    fine, coarse = (_signs(spans, ends[zeros >= level[owner] + k], level + k) for k in (0, 1))
    return [f"{k}:{a}:{b}" for k, a, b in zip(level.tolist(), fine, coarse)]


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column."""
    column = pa.array(texts, pa.large_string(), from_pandas=True)
    return pd.Series([f for low, high in slices(column) for f in fingerprints(column[low:high])], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of chunk signs that need no edit.

    Equal fingerprints give 1.  Fingerprints without a common level give 0, and so does a null or an empty text beside
    another one.
    """
    (level_a, fine_a, coarse_a), (level_b, fine_b, coarse_b) = ([F.get(F.split(x, ":"), F.lit(k)) for k in range(3)] for x in (a, b))

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    step = level_b.cast("int") - level_a.cast("int")
    found = (
        F.when(a == b, 1.0)
        .when(step == 0, F.greatest(alike(fine_a, fine_b), alike(coarse_a, coarse_b)))
        .when(step == 1, alike(coarse_a, fine_b))
        .when(step == -1, alike(fine_a, coarse_b))
    )
    return F.coalesce(found, F.lit(0.0))
