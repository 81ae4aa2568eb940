"""Substring deduplication: passages of 13 or more words that an earlier document already holds.

The corpus is read as a de Bruijn graph whose edges are the 13-word windows.  Every window belongs to its anchor, the
4-word run in it with the smallest hash; neighbouring windows mostly share one, so they travel together as one row that
holds the anchor's hash and a hash of each window, 64 bits each: very many windows can share an anchor, so their own
hashes have to tell them apart.  Spark brings equal anchors together, where each window finds its source: the first place
that has it, by document and position.  As long as a document's windows and their sources run on
side by side, the path does not branch and is compacted into one passage with the coordinates of its source.

Most windows occur in one document only.  So the anchors travel first, without their windows, and only runs whose anchor
another document has as well follow with a hash of each window.

Tasks settle repeats among their own documents first, so even a passage that every document holds arrives only once from
each slice of the input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.linking import free_prefix, shared_keys
from tessera.llm.tokens import _RATIO, grams, mix, slices, whole_runs, words

WINDOW, ANCHOR = 13, 4


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor; run i owns ``codes[first[i]:first[i + 1]]``, one for each window."""

    key: np.ndarray
    doc: np.ndarray
    tag: np.ndarray  # tells apart several texts under one id
    at: np.ndarray  # first word of the run in its document
    first: np.ndarray
    codes: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        size = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(size)])
        from_ = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], size)
        return Runs(*(x[rows] for x in self[:4]), first, self.codes[from_])


class Pieces(NamedTuple):
    doc: np.ndarray
    tag: np.ndarray
    at: np.ndarray
    length: np.ndarray  # windows
    source: np.ndarray
    source_at: np.ndarray


RUN_FIELDS = "key long, doc long, tag int, at int, codes binary"
PIECE_FIELDS = "doc long, tag int, at int, length int, source long, source_at int"


def read_runs(doc: np.ndarray, tag: np.ndarray, texts: pa.Array) -> Runs:
    found = words(texts)
    anchors, n = grams(found.hashes, ANCHOR), max(0, len(found.hashes) - WINDOW + 1)
    high = np.uint64(0xFFFFFFFFFFFFFFF0)  # the last four bits hold the anchor's place in the window
    best = anchors[:n] & high
    for j in range(1, WINDOW - ANCHOR + 1):
        np.minimum(best, (anchors[j : n + j] & high) | np.uint64(j), out=best)
    start = np.flatnonzero(whole_runs(found, WINDOW))
    anchor = start + (best[start] & np.uint64(15)).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(start)))
    at, anchor = start[begin], anchor[begin]
    text = np.searchsorted(found.first, at, side="right") - 1
    first = np.concatenate([[0], np.cumsum(size)])
    codes = grams(found.hashes, WINDOW)[start]
    return Runs(anchors[anchor].astype(np.int64), doc[text], tag[text], (at - found.first[text]).astype(np.int32), first, codes)


def settle(runs: Runs) -> tuple[Pieces, np.ndarray, np.ndarray]:
    """Find earlier sources among runs sorted by (key, doc, at).

    Returns the repeated pieces, the run each comes from, and for each run whether a window of it has no source yet.
    """
    pending = np.ones(len(runs.key), dtype=bool)
    same = runs.key[1:] == runs.key[:-1]
    shared = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(pending) else np.zeros(0, int)
    own = runs.take(shared)
    count = np.diff(own.first)
    run = np.repeat(np.arange(len(shared)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    order = np.argsort(own.codes, kind="stable")
    window, key = own.codes[order], own.key[run[order]]
    group = np.ones(len(order), dtype=bool)
    group[1:] = (window[1:] != window[:-1]) | (key[1:] != key[:-1])
    source = np.empty(len(order), dtype=np.int64)
    source[order] = order[np.flatnonzero(group)][np.cumsum(group) - 1]
    repeated = own.doc[run[source]] < own.doc[run]
    goes_on = np.zeros(len(run), dtype=bool)
    goes_on[1:] = repeated[1:] & repeated[:-1] & (run[1:] == run[:-1]) & (source[1:] == source[:-1] + 1) & (run[source[1:]] == run[source[:-1]])
    head = np.flatnonzero(repeated & ~goes_on)
    length = np.bincount(np.cumsum(repeated & ~goes_on)[repeated] - 1, minlength=len(head)).astype(np.int32)
    pending[shared] = np.bincount(run[~repeated], minlength=len(shared)) > 0
    at, from_ = run[head], source[head]
    pieces = Pieces(own.doc[at], own.tag[at], own.at[at] + step[head].astype(np.int32), length, own.doc[run[from_]], own.at[run[from_]] + step[from_].astype(np.int32))
    return pieces, shared[at], pending


def _batch(runs: Runs, pieces: Pieces) -> pa.RecordBatch:
    """Runs and pieces as rows of one table; pieces get a key of their own, so that they spread over all tasks."""
    n, p = len(runs.key), len(pieces.doc)
    spread = mix(pieces.doc.astype(np.uint64) + pieces.at.astype(np.uint64) * np.uint64(_RATIO)).astype(np.int64)
    codes = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((8 * runs.first).astype(np.int32)), pa.py_buffer(runs.codes)])
    both = lambda a, b: pa.array(np.concatenate([a, b]))
    none = lambda kind: pa.nulls(n, kind)
    return pa.RecordBatch.from_arrays(
        [
            both(runs.key, spread), both(runs.doc, pieces.doc), both(runs.tag, pieces.tag), both(runs.at, pieces.at),
            pa.concat_arrays([codes, pa.nulls(p, pa.binary())]),
            pa.concat_arrays([none(pa.int32()), pa.array(pieces.length)]), pa.concat_arrays([none(pa.int64()), pa.array(pieces.source)]),
            pa.concat_arrays([none(pa.int32()), pa.array(pieces.source_at)]),
        ],
        ["key", "doc", "tag", "at", "codes", "length", "source", "source_at"],
    )


def _short(key: np.ndarray) -> np.ndarray:
    """The first 40 bits of anchors: enough to leave most runs out, as two anchors taken for one only let more runs pass."""
    return (key.astype(np.uint64) >> np.uint64(24)).astype(np.int64)


def _anchors(batches):
    """(key, node, known): each slice's anchors with the first and the last document that has them.

    An anchor that several documents of the slice have is known to be shared: it comes once more for each of them, as
    ``known``, under a key of its own.
    """
    for batch in batches:
        texts, doc = batch.column("text"), batch.column("doc").to_numpy(zero_copy_only=False)
        for low, high in slices(texts):
            runs = read_runs(doc[low:high], np.zeros(high - low, np.int32), texts.slice(low, high - low))
            key, node = _short(runs.key), runs.doc
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            key, node = key[new], node[new]
            same = key[1:] == key[:-1]
            before, after = np.append(False, same)[: len(key)], np.append(same, False)[: len(key)]
            ends, several = ~before | ~after, before | after
            spread = mix(key[several].astype(np.uint64) + node[several].astype(np.uint64) * np.uint64(_RATIO)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([key[ends], spread])), pa.array(np.concatenate([node[ends], node[several]])),
                    pa.concat_arrays([pa.nulls(int(ends.sum()), pa.int64()), pa.array(key[several])]),
                ],
                ["key", "node", "known"],
            )


def _shared_anchors(batches):
    """(key, node) for the anchors of each document that another one has too, from rows sorted by key and node."""
    known = []

    def open_rows():
        for batch in batches:
            sure = batch.column("known").is_valid()
            rows = batch.filter(sure)
            known.append(pa.RecordBatch.from_arrays([rows.column("known"), rows.column("node")], ["key", "node"]))
            yield batch.filter(batch.column("known").is_null())

    for found in shared_keys(open_rows()):
        yield known.pop()
        yield found


def _read(batches):
    for batch in batches:
        batch = batch.filter(batch.column("shared").is_valid())
        texts, shared = batch.column("text"), batch.column("shared")
        doc, tag = batch.column("doc").to_numpy(zero_copy_only=False), batch.column("tag").to_numpy(zero_copy_only=False)
        for low, high in slices(texts):
            runs = read_runs(doc[low:high], tag[low:high], texts.slice(low, high - low))
            runs = runs.take(np.flatnonzero(np.isin(_short(runs.key), shared.slice(low, high - low).flatten().to_numpy())))
            runs = runs.take(np.lexsort((runs.at, runs.doc, runs.key)))
            pieces, _, pending = settle(runs)
            yield _batch(runs.take(np.flatnonzero(pending)), pieces)


def _flat(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = codes.cast(pa.large_binary()).buffers()
    first = np.frombuffer(offsets, np.int64)[codes.offset : codes.offset + len(codes) + 1]
    return (first - first[0]) // 8, np.frombuffer(data, np.uint64)[first[0] // 8 : first[-1] // 8]


def _settle_sorted(batches):
    """Settle runs that arrive sorted by key; of an unfinished key only the runs that can still be a source are kept."""
    kept: Runs | None = None
    names = [f.split()[0] for f in PIECE_FIELDS.split(", ")]
    for batch in batches:
        yield batch.select(names).filter(batch.column("codes").is_null())
        rows = batch.filter(batch.column("codes").is_valid())
        if not len(rows):
            continue
        first, flat = _flat(rows.column("codes"))
        runs = Runs(*(rows.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc", "tag", "at")), first, flat)
        old = 0
        if kept is not None:
            old = len(kept.key)
            ends = np.concatenate([kept.first, kept.first[-1] + runs.first[1:]])
            runs = Runs(*(np.concatenate(pair) for pair in zip(kept[:4], runs[:4])), ends, np.concatenate([kept.codes, runs.codes]))
        pieces, run, pending = settle(runs)
        yield pa.RecordBatch.from_arrays([pa.array(column[run >= old]) for column in pieces], names)
        kept = runs.take(np.flatnonzero(pending & (runs.key == runs.key[-1])))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, tag, start, end, source_id, source_start): passages, in words, that start in a document of smaller id.

    Words are separated by white space and compared as they are.  Passages of one document can overlap when their words
    come from different sources.  Rows without an id are neither searched nor used as sources.  ``tag`` is the hash of
    the row's text, for rows that share an id.
    """
    doc, text = F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    anchors = documents.where("doc_id is not null").select(doc, text).mapInArrow(_anchors, "key long, node long, known long")
    shared = anchors.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared_anchors, "key long, node long")
    shared = shared.groupBy("node").agg(F.collect_list("key").alias("shared"))
    # Documents are shuffled by id alone, here and where the passages are cut out, so that Spark can use one shuffle for both.
    rows = documents.select("doc_id", "text").join(shared, F.col("doc_id") == F.col("node"), "left")
    runs = rows.select(doc, F.hash("text").alias("tag"), text, "shared").mapInArrow(_read, f"{RUN_FIELDS}, length int, source long, source_at int")
    pieces = runs.repartition("key").sortWithinPartitions("key", "doc", "at").mapInArrow(_settle_sorted, PIECE_FIELDS)
    pieces = pieces.repartition("doc")  # serves every step from here to the join with the documents
    # Pieces of one path were cut where the anchor changes: join those that run on in document and source alike.
    path = Window.partitionBy("doc", "tag", "source", F.col("at") - F.col("source_at")).orderBy("at")
    end = F.max(F.col("at") + F.col("length")).over(path.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("new", F.when(F.col("at") <= end, 0).otherwise(1)).withColumn("path", F.sum("new").over(path))
    joined = marked.groupBy("doc", "tag", "source", (F.col("at") - F.col("source_at")).alias("shift"), "path").agg(
        F.min("at").alias("start"), (F.max(F.col("at") + F.col("length")) + WINDOW - 1).alias("end"), F.min("source_at").alias("source_start")
    )
    return joined.select(F.col("doc").alias("doc_id"), "tag", "start", "end", F.col("source").alias("source_id"), "source_start")


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, and what is left of them.

    Adds ``kept_text`` (the kept words, joined by single spaces), ``n_words`` and ``n_removed``; input columns of these
    names are replaced.  Null and empty texts keep nothing and lose nothing.
    """
    spans = repeated_passages(documents).groupBy("doc_id").agg(F.collect_set(F.struct("tag", "start", "end")).alias("spans"))
    own = free_prefix(documents, "_cut")
    doc, found_spans = f"{own}_doc", f"{own}_spans"
    spans = spans.toDF(doc, found_spans)

    @F.arrow_udf("struct<kept string, n_words bigint, n_removed bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(texts, found):
            own = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(own))
            if spans.is_valid:
                stays = np.ones(len(own), dtype=bool)
                for span in spans.as_py():
                    stays[span["start"] : span["end"]] = False
                own = [own[k] for k in np.flatnonzero(stays)]
            kept.append(b" ".join(own).decode())
            n_removed.append(n_words[-1] - len(own))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])

    joined = documents.join(spans, F.col("doc_id") == F.col(doc), "left")
    joined = joined.withColumn(own, cut("text", F.filter(found_spans, lambda span: span["tag"] == F.hash("text"))))
    return joined.withColumns({"kept_text": F.col(f"{own}.kept"), "n_words": F.col(f"{own}.n_words"), "n_removed": F.col(f"{own}.n_removed")}).drop(doc, found_spans, own)
