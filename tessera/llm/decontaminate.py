"""Benchmark decontamination by spaced seeds.

A window of 13 words is hashed several times, each time under a mask that ignores some of its positions.  The masks are
chosen so that any two substituted words are ignored by at least one of them.  Windows of the documents that share a
masked hash with a benchmark window are then compared word by word, and neighbouring matches grow into one span.

Benchmark windows reach the tasks as lookup tables.  A benchmark larger than ``block_bytes`` is cut into blocks of that
size, and each document is held against every block, so what a task receives stays bounded.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import _RATIO, PUNCTUATION, WHITESPACE, mix, slices, whole_runs, words

SPAN = 13
GROUPS = 4
#: Each mask keeps the positions of two of the four groups (position modulo 4) and ignores the others.
MASKS = tuple(combinations(range(GROUPS), 2))
SUBSTITUTIONS = 2
FILTER_BITS = 20


class Index(NamedTuple):
    """Masked hashes of one benchmark block, sorted for each mask, with the window each belongs to."""

    items: np.ndarray  # item id of each window
    windows: np.ndarray  # windows x SPAN word hashes
    keys: list[np.ndarray]
    owners: list[np.ndarray]
    present: list[np.ndarray]  # by the hash's first bits: whether any key has them


def _word_hashes(texts: pa.Array):
    """Words in lower case; punctuation separates words like a space."""
    return words(texts, WHITESPACE + PUNCTUATION, lower=True)


def masked_hashes(hashes: np.ndarray) -> list[np.ndarray]:
    """For each mask the hash of every run of SPAN words."""
    n = max(0, len(hashes) - SPAN + 1)
    groups = [np.zeros(n, dtype=np.uint64) for _ in range(GROUPS)]
    power = 1
    for j in range(SPAN):
        groups[j % GROUPS] += hashes[j : j + n] * np.uint64(power)
        power = power * _RATIO % (1 << 64)
    return [mix(groups[a] + groups[b]) for a, b in MASKS]


def build_index(ids: list[int], texts: list[str]) -> Index:
    found = _word_hashes(pa.array(texts, pa.string()))
    start = np.flatnonzero(whole_runs(found, SPAN))
    owner = np.searchsorted(found.first, start, side="right") - 1
    windows = found.hashes[start[:, None] + np.arange(SPAN)]
    keys, owners, present = [], [], []
    for hashed in masked_hashes(found.hashes):
        order = np.argsort(hashed[start], kind="stable")
        keys.append(hashed[start][order])
        owners.append(order)
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        table[hashed[start] >> np.uint64(64 - FILTER_BITS)] = True
        present.append(table)
    return Index(np.array(ids, dtype=np.int64)[owner], windows, keys, owners, present)


def overlaps(index: Index, texts: pa.Array) -> list[list[dict]]:
    """For each text its spans (item_id, start, end in words) that match a benchmark item but for a few substitutions."""
    found = _word_hashes(texts)
    result: list[list[dict]] = [[] for _ in range(len(texts))]
    inner = whole_runs(found, SPAN)
    hits = []
    for keys, owners, present, hashed in zip(index.keys, index.owners, index.present, masked_hashes(found.hashes)):
        at = np.flatnonzero(present[hashed >> np.uint64(64 - FILTER_BITS)] & inner)
        low, high = np.searchsorted(keys, hashed[at], side="left"), np.searchsorted(keys, hashed[at], side="right")
        times = high - low
        rank = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hits.append(np.stack([np.repeat(at, times), owners[np.repeat(low, times) + rank]], axis=1))
    at, window = np.unique(np.concatenate(hits), axis=0).T if hits else (np.zeros(0, int),) * 2
    same = (found.hashes[at[:, None] + np.arange(SPAN)] == index.windows[window]).sum(axis=1)
    good = same >= SPAN - SUBSTITUTIONS
    spans: dict[tuple[int, int], list[int]] = {}
    text = np.searchsorted(found.first, at[good], side="right") - 1
    for row, item, start in sorted(zip(text.tolist(), index.items[window[good]].tolist(), (at[good] - found.first[text]).tolist())):
        last = spans.get((row, item))
        if last and start <= last[1]:
            last[1] = max(last[1], start + SPAN)
        else:
            spans[row, item] = last = [start, start + SPAN]
            result[row].append({"item_id": item, "span": last})
    return [[{"item_id": s["item_id"], "start": s["span"][0], "end": s["span"][1]} for s in row] for row in result]


def leaks(benchmark: DataFrame, text: Column, block_bytes: int = 4 << 20) -> Column:
    """Array of (item_id, start, end) for a text column: where it repeats a benchmark item, in words.

    Null and empty texts have no leaks.  Items of fewer than 13 words identify nothing and take no part; neither do
    items without an id.  A benchmark without usable items finds nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shape = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(index: Index) -> Column:
        sent = benchmark.sparkSession.sparkContext.broadcast(tuple(index))

        @F.arrow_udf("array<struct<item_id bigint, start int, end int>>")
        def find(texts: pa.Array) -> pa.Array:
            table = Index(*sent.value)
            return pa.array([spans for low, high in slices(texts) for spans in overlaps(table, texts.slice(low, high - low))], shape)

        return find(text)

    blocks = max(1, ceil(total / block_bytes))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(scan(build_index([r.item_id for r in rows], [r.text for r in rows])))
    return F.concat(*found) if len(found) > 1 else found[0]
