"""Fuzzy line deduplication by MinHash.

Every distinct line gets a signature over its character shingles.  Bands of the signature bring similar lines together,
the exact overlap of their shingles decides, and connected lines form a component.  Short lines have too few shingles for
that and are grouped only when they are equal.  Of each component one line stays:
the first in the order of documents and lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linking import distinct_values, free_prefix, link, outlines, overlapping, shared_keys, spread_outline, stored
from tessera.llm.near_documents import row_key
from tessera.llm.spans import _powers
from tessera.llm.tokens import _INVERSE, _RATIO, PUNCTUATION, _byte_values, mix, slices, text_bytes

SHINGLE = 8
#: 12 bands of 4 hashes find a pair of 80 percent overlap with a chance of 99.8 percent, one of 90 percent always.
BANDS, BAND_ROWS = 12, 4
#: Text bytes handled at once; every byte takes some hundred bytes of working memory.
SLICE_BYTES = 1 << 20
#: The same for one side of a list of pairs: small arrays stay in the processor's cache.
PAIR_BYTES = 1 << 16
#: Shorter lines (headings, "Yes.") are compared as a whole.
LEAST_CHARACTERS = 20


class Lines(NamedTuple):
    """Lines of several texts; line i owns ``shingles[first[i]:last[i]]``."""

    text: np.ndarray
    number: np.ndarray
    hashes: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _wordy() -> np.ndarray:
    """For each byte, whether it is part of a letter, a digit or any other character outside ASCII."""
    table = np.ones(256, dtype=bool)
    table[:33] = table[127] = table[list(PUNCTUATION)] = False
    return table


def line_table(texts: pa.Array, with_shingles: bool = True, short: bool = False) -> Lines:
    """Lines of the texts with LEAST_CHARACTERS or more; A-Z reads as a-z.

    ``short`` adds the shorter lines, which have no shingles of use, but not those of white space and punctuation alone:
    brackets and rules give a text its structure.
    """
    data, offsets = text_bytes(texts)
    begin = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    owner = np.searchsorted(offsets, begin, side="right") - 1
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10) if len(data) else end
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    weighted = _byte_values(True)[data]
    weighted *= _powers(_RATIO, len(data))
    np.cumsum(weighted, out=total[1:])
    inverse = _powers(_INVERSE, len(data) + 1)
    plain = not len(data) or data.max() < 128  # one byte a character: places need no translation
    characters = slice(None) if plain else np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    low, high = (begin, end) if plain else (np.searchsorted(characters, begin), np.searchsorted(characters, end))
    number = np.arange(len(begin)) - np.searchsorted(owner, owner)
    some = high - low >= LEAST_CHARACTERS
    if short:
        some |= np.logical_or.reduceat(_wordy()[data], begin) if len(begin) else False
    shingles = np.zeros(0, np.uint64)
    if with_shingles:
        total_at, inverse_at = total[characters], inverse[characters]
        shingles = mix((total_at[SHINGLE:] - total_at[:-SHINGLE]) * inverse_at[:-SHINGLE])
    lines = mix((total[end[some]] - total[begin[some]]) * inverse[begin[some]]).astype(np.int64)
    return Lines(owner[some], number[some], lines, shingles, low[some], high[some] - SHINGLE + 1)


def _runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after another."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def minima(shingles: np.ndarray, first: np.ndarray, last: np.ndarray, functions: int) -> np.ndarray:
    """Lines x functions: the smallest shingle hash of each line under each hash function (an odd factor)."""
    factors = (mix(np.arange(1, functions + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((functions, len(first)), dtype=np.uint32)
    ends, low = np.cumsum(last - first), 0
    while low < len(first):  # blocks that fit the processor's cache
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + (1 << 16))))
        flat, starts = short[_runs(first[low:high], last[low:high])], ends[low:high] - last[low:high] + first[low:high]
        hashed = np.empty_like(flat)
        for k, factor in enumerate(factors):
            np.minimum.reduceat(np.multiply(flat, factor, out=hashed), starts - starts[0], out=out[k, low:high])
        low = high
    return out.T


def band_keys(shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Lines x BANDS keys; each joins BAND_ROWS minima."""
    rows = minima(shingles, first, last, BANDS * BAND_ROWS).reshape(len(first), BANDS, BAND_ROWS)
    keys = np.zeros((len(first), BANDS), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = keys * np.uint64(_RATIO) + rows[:, :, k] + np.uint64(1)
    return mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(_INVERSE)).astype(np.int64)


def _outlines(batches):
    """Add ``size``, the number of distinct shingles, and their ``outline``."""
    for whole in batches:
        for start, end in slices(whole.column("content"), SLICE_BYTES):
            batch = whole.slice(start, end - start)
            lines = line_table(batch.column("content"))
            values = distinct_values(lines.shingles[_runs(lines.first, lines.last)], np.repeat(lines.text, lines.last - lines.first))
            size = np.bincount((values >> np.uint64(44)).astype(np.int64), minlength=len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(size), outlines(values, len(batch))], ["node", "content", "size", "outline"])


def _bands(batches):
    for batch in batches:
        texts = batch.column("text")
        for low, high in slices(texts, SLICE_BYTES):
            lines = line_table(texts.slice(low, high - low))
            own, at = np.unique(lines.hashes, return_index=True)
            if len(own):
                keys = band_keys(lines.shingles, lines.first[at], lines.last[at])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, BANDS))], ["key", "node"])


def _places(batches):
    for batch in batches:
        texts = batch.column("text")
        for low, high in slices(texts, SLICE_BYTES):
            text, number, lines, *_ = line_table(texts.slice(low, high - low), with_shingles=False, short=True)
            rows = batch.column("row").slice(low, high - low), batch.column("doc_id").slice(low, high - low)
            yield pa.RecordBatch.from_arrays([*[r.take(pa.array(text)) for r in rows], pa.array(number.astype(np.int32)), pa.array(lines)], ["row", "doc_id", "line", "node"])


def _contents(batches):
    """(node, content): each distinct line's text, once for each slice."""
    for batch in batches:
        texts = batch.column("text")
        for low, high in slices(texts, SLICE_BYTES):
            part = texts.slice(low, high - low)
            text, number, lines, *_ = line_table(part, with_shingles=False)
            own, first = np.unique(lines, return_index=True)
            order = first[np.argsort(text[first], kind="stable")]
            content, last, split = [], -1, []
            for at in order:
                if text[at] != last:
                    last, split = text[at], part[int(text[at])].as_py().split("\n")
                content.append(split[number[at]])
            yield pa.RecordBatch.from_arrays([pa.array(lines[order]), pa.array(content, pa.string())], ["node", "content"])


def _similar(batches, percent: int):
    def sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lines = line_table(column)
        return lines.shingles[_runs(lines.first, lines.last)], np.repeat(lines.text, lines.last - lines.first)

    for batch in batches:
        for low, high in slices(batch.column("text_a"), PAIR_BYTES):
            part = batch.slice(low, high - low)
            similar = overlapping(*sets(part.column("text_a")), *sets(part.column("text_b")), len(part), percent)
            yield part.select(["high", "low"]).filter(pa.array(similar))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(row, line) of every line that repeats an earlier one: equal, or of ``percent`` overlap, directly or through others.

    Lines under LEAST_CHARACTERS characters repeat only equal ones; without a letter or digit they repeat none.

    "Earlier" means a smaller doc_id (null last), then a smaller line number.  Repeated rows count as one document.
    """
    keyed = documents.select(row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = keyed.select("text").mapInArrow(_bands, "key long, node long")
    shared = stored(bands.repartition("key").sortWithinPartitions("key", "node").mapInArrow(shared_keys, "key long, node long"))
    wanted = shared.select("node").distinct()
    contents = keyed.select("text").mapInArrow(_contents, "node long, content string").join(wanted, "node", "left_semi")
    contents = contents.groupBy("node").agg(F.first("content").alias("content"))
    contents = stored(contents.mapInArrow(_outlines, "node long, content string, size long, outline array<long>"))
    keys = shared.join(shared.groupBy("node").agg(F.count("*").alias("weight")), "node").join(spread_outline(contents.drop("content")), "node")

    def check(pairs: DataFrame) -> DataFrame:
        side = lambda name, end: contents.select(F.col("content").alias(name), F.col("node").alias(end))
        return pairs.join(side("text_a", "high"), "high").join(side("text_b", "low"), "low").mapInArrow(lambda b: _similar(b, percent), "high long, low long")

    groups = link(keys, check, percent)
    places = stored(keyed.mapInArrow(_places, "row long, doc_id long, line int, node long"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    firsts = places.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(groups, "node", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "node"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    several = firsts.select("node", "component").join(kept, "component").select("node", F.col("kept.row").alias("kept_row"), F.col("kept.line").alias("kept_line"))
    return places.join(several, "node").where("row != kept_row or line != kept_line").select("row", "line").distinct()


def drop_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without their repeated lines; adds ``n_lines`` and ``n_removed``.

    Empty lines and short ones of punctuation alone, such as brackets, stay.  A null text stays null.  A document may end up
    empty; it is still returned.  Input columns named like the added ones are replaced.
    """
    own = free_prefix(documents, "_row")
    gone = f"{own}_removed"
    removed = repeated_lines(documents, percent).groupBy("row").agg(F.collect_list("line").alias(gone)).withColumnRenamed("row", own)

    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, lines):
            if drop.is_valid and text.is_valid:
                numbers = set(drop.as_py())
                out.append("\n".join(line for k, line in enumerate(text.as_py().split("\n")) if k not in numbers))
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    joined = documents.withColumn(own, row_key()).join(removed, own, "left")
    counted = joined.withColumns({"n_lines": F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)), "n_removed": F.coalesce(F.size(gone), F.lit(0))})
    return counted.withColumn("text", without("text", gone)).drop(own, gone)
