"""Ranked lexical search over bit-sliced signatures.

Each document's terms are set in a Bloom signature.  Signatures of documents of like size are stored side by side as bit
slices: one bitmap over the documents for each signature bit.  The slices of a query's terms, combined, show which
documents may hold each term; they never miss one.  Terms are also entered for occurring at least 2, 4 and 8 times.  So
the slices, weighted and summed, bound every document's score from above, without its text.

A search first scores the documents with the highest bounds exactly.  The k-th best of their scores is then a floor, and
every document whose bound reaches it is scored exactly too.  All others are proven to rank lower.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import top_k
from tessera.llm.linking import stored
from tessera.llm.spans import TextSpans
from tessera.llm.tokens import mix, slices

#: All ASCII but digits and letters parts terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Occurrences for which a term has an entry of its own in the signature.
LEVELS = (1, 2, 4, 8)
BITS_PER_ENTRY = 10
HASHES = 3
BLOCK_DOCUMENTS = 256
BLOCK_ITEMS = 256
#: Terms of a block of items that are looked up at once.
TERMS_AT_ONCE = 4096
SLICE_BYTES = 2 << 20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times): the distinct terms of each text, A-Z lower-cased, as 64-bit hashes."""
    spans = TextSpans(texts, lower=True)
    start, end = spans.words(SEPARATORS)
    owner, terms = spans.owners(start), spans.hashes(start, end)
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1]))[: len(owner)])
    return owner[new], terms[new], np.diff(np.append(new, len(owner)))


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """Signature bits of each term's entry for ``level``: one row for each hash."""
    entry = mix(terms + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (entry >> np.uint64(32)) | np.uint64(1)
    return np.stack([((entry & np.uint64(0xFFFFFFFF)) + np.uint64(k) * step) % np.uint64(width) for k in range(HASHES)]).astype(np.int64)


def _blocks(batches):
    """Signature blocks of documents that hold terms, each of documents of like size."""
    for batch in batches:
        for low, high in slices(batch["text"], SLICE_BYTES):
            ids = batch["doc_id"][low:high].to_numpy(zero_copy_only=False)
            owner, terms, times = _terms(batch["text"][low:high])
            entries = sum(np.bincount(owner[times >= level], minlength=len(ids)) for level in LEVELS)
            sizes = np.bincount(owner, weights=times, minlength=len(ids)).astype(np.int64)
            scale = np.frexp(entries.astype(np.float64))[1]
            for kind in np.unique(scale[entries > 0]):
                alike = np.flatnonzero(scale == kind)
                for members in np.split(alike, range(BLOCK_DOCUMENTS, len(alike), BLOCK_DOCUMENTS)):
                    place = np.full(len(ids), -1)
                    place[members] = np.arange(len(members))
                    here = place[owner] >= 0
                    width, row = int(entries[members].max()) * BITS_PER_ENTRY, (len(members) + 7) // 8
                    bits = np.zeros(width * row, dtype=np.uint8)
                    for level in LEVELS:
                        now = here & (times >= level)
                        at = place[owner[now]]
                        np.bitwise_or.at(bits, _bits(terms[now], level, width) * row + at // 8, (1 << (at % 8)).astype(np.uint8))
                    yield pa.RecordBatch.from_pylist([{"ids": ids[members].astype(np.int64).tobytes(), "sizes": sizes[members].tobytes(), "slices": bits.tobytes(), "documents": len(members), "terms": int(sizes[members].sum())}])


def build_index(documents: DataFrame) -> DataFrame:
    """Signature blocks of (doc_id, text), stored: about a fifth of the texts' size."""
    return stored(documents.mapInArrow(_blocks, "ids binary, sizes binary, slices binary, documents long, terms long"))


def _item_terms(batches):
    """The terms of each item: item_id, term, times."""
    for batch in batches:
        for low, high in slices(batch["text"], SLICE_BYTES):
            owner, terms, times = _terms(batch["text"][low:high])
            yield pa.RecordBatch.from_arrays([batch["item_id"][low:high].take(pa.array(owner)), pa.array(terms.view(np.int64)), pa.array(times)], ["item_id", "term", "times"])


def _term_lists(batches):
    """Blocks of documents with their exact terms: the term of entry i occurs ``times[i]`` times in document ``at[i]``."""
    for batch in batches:
        for low, high in slices(batch["text"], SLICE_BYTES):
            owner, terms, times = _terms(batch["text"][low:high])
            ids = batch["doc_id"][low:high].to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = np.bincount(owner, weights=times, minlength=len(ids)).astype(np.int64)
            for first in range(0, len(ids), BLOCK_DOCUMENTS):
                own = slice(*np.searchsorted(owner, [first, first + BLOCK_DOCUMENTS]))
                some = slice(first, first + BLOCK_DOCUMENTS)
                arrays = {"ids": ids[some], "sizes": sizes[some], "at": owner[own] - first, "terms": terms[own], "times": times[own]}
                yield pa.RecordBatch.from_pylist([{name: a.tobytes() for name, a in arrays.items()}])


def _holders(batches):
    """How many documents hold each term: term, documents."""
    for batch in batches:
        for low, high in slices(batch["text"], SLICE_BYTES):
            terms, n = np.unique(_terms(batch["text"][low:high])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "documents"])


def _pack(key, table):
    """One row for a block of items: their floors, and their weights in the order of the terms."""
    items, item = np.unique(table["item_id"].to_numpy(), return_inverse=True)
    terms, term = np.unique(table["term"].to_numpy(), return_inverse=True)
    floors = np.zeros(len(items))
    floors[item] = table["floor"].to_numpy()
    order = np.argsort(term, kind="stable")
    arrays = {"items": items, "floors": floors, "query_terms": terms, "item": item[order], "term": term[order], "weights": table["weight"].to_numpy()[order].astype(np.float64)}
    return pa.table({name: [a.tobytes()] for name, a in arrays.items()})


class _Items:
    """A block of items: ids, floors, distinct terms and the items' weights for them."""

    def __init__(self, row: dict):
        self.ids, self.terms, self._item, self._term = (np.frombuffer(row[c], np.int64) for c in ("items", "query_terms", "item", "term"))
        self.floors, self._weights = (np.frombuffer(row[c], np.float64) for c in ("floors", "weights"))

    def parts(self, kind: type):
        """(terms, weights by item and term), for a bounded number of terms at a time."""
        for low in range(0, len(self.terms), TERMS_AT_ONCE):
            some = self.terms[low : low + TERMS_AT_ONCE]
            own = slice(*np.searchsorted(self._term, [low, low + len(some)]))
            matrix = np.zeros((len(self.ids), len(some)), dtype=kind)
            matrix[self._item[own], self._term[own] - low] = self._weights[own]
            yield some, matrix


def _upper_bounds(items: _Items, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each item and document of a pair of blocks, the highest score that the slices allow."""
    n = len(lengths)
    # What a term adds when it occurs up to 1, 3, 7 or any number of times, each beyond the one before.
    most = [np.int64(10**9 * (level - 1)) // (1000 * (level - 1) + 12 * lengths) for level in LEVELS[1:]] + [np.full(n, 10**6)]
    gains = np.diff(np.stack([np.zeros(n, np.int64), *most]), axis=0).astype(np.float32)
    total = np.zeros((len(items.ids), n), dtype=np.float32)
    for terms, weights in items.parts(np.float32):
        held = np.bitwise_and.reduce(bits[_bits(terms.view(np.uint64), 1, len(bits))], axis=0)
        present = np.flatnonzero(held.any(axis=1))
        terms, held = terms[present].view(np.uint64), held[present]
        impact = np.zeros((len(present), n), dtype=np.float32)
        for level, gain in zip(LEVELS, gains):
            if level > 1:
                held &= np.bitwise_and.reduce(bits[_bits(terms, level, len(bits))], axis=0)
            impact += np.unpackbits(held, axis=1, count=n, bitorder="little") * gain
        total += weights[:, present] @ impact
    # A little slack covers rounding, so that no document is left out for it.
    return total * np.float32(1.0001)


def _exact_scores(items: _Items, row: dict, lengths: np.ndarray) -> np.ndarray:
    """For each item and document of a pair of blocks, the score.  All numbers are whole and below 2^53, so sums are exact."""
    at, found, times = (np.frombuffer(row[c], np.int64) for c in ("at", "terms", "times"))
    gains = (10**9 * times) // (1000 * times + 12 * lengths[at])
    total = np.zeros((len(items.ids), len(lengths)))
    for terms, weights in items.parts(np.float64):
        place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        asked = terms[place] == found
        impact = np.zeros((len(terms), len(lengths)))
        impact[place[asked], at[asked]] = gains[asked]
        total += weights @ impact
    return total.astype(np.int64)


def _bounds(row: dict, documents: int, terms: int) -> tuple[np.ndarray, _Items, np.ndarray]:
    """A pair of blocks: the documents' ids, the items, and the upper bounds of their scores."""
    ids, sizes, items = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64), _Items(row)
    bits = np.frombuffer(row["slices"], np.uint8).reshape(-1, (len(ids) + 7) // 8)
    return ids, items, _upper_bounds(items, bits, relative_length(sizes, documents, terms))


def _highest(ids: np.ndarray, scores: np.ndarray, items: np.ndarray, k: int) -> pa.RecordBatch:
    """Each item's ``k`` highest scores above 0 among a block's documents; ties go to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :k]]
    best = np.take_along_axis(scores, order, axis=1)
    item, at = np.nonzero(best > 0)
    return pa.RecordBatch.from_arrays([pa.array(items[item]), pa.array(ids[order[item, at]]), pa.array(best[item, at].astype(np.int64))], ["item_id", "doc_id", "score"])


def relative_length(size, documents: int, terms: int):
    """A document's length in percent of the average, drawn towards 100: a quarter of the difference counts."""
    return 75 + (25 * size * documents) // terms


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank, doc_id, score.

    Takes (doc_id, text) and (item_id, text) with integer ids.  A term is a run of letters, digits and other non-ASCII
    characters.  Rare terms weigh more, repeated ones count less each time, and long documents are marked down.  Only
    scores above 0 rank, ties go to the smaller doc_id.  Rows without an id take no part, and null texts have no terms.
    Each row is a document of its own, also where ids repeat.  Texts that share an item_id form one item; exact copies of
    an item's row count once.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    index = build_index(rows)
    n, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    asked = asked.mapInArrow(_item_terms, "item_id long, term long, times long").groupBy("item_id", "term").agg(F.sum("times").alias("times"))
    holders = rows.mapInArrow(_holders, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("df"))
    rarity = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1)))
    weights = stored(asked.join(holders, "term").select("item_id", "term", (F.col("times") * rarity).alias("weight")))
    parts = -(-weights.agg(F.count_distinct("item_id")).first()[0] // BLOCK_ITEMS) or 1

    def packed(floors: DataFrame | None = None) -> DataFrame:
        known = weights.withColumn("floor", F.lit(0.0)) if floors is None else weights.join(floors, "item_id", "left").fillna(0.0, ["floor"])
        blocks = known.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))).groupBy("part")
        return stored(blocks.applyInArrow(_pack, "items binary, floors binary, query_terms binary, item binary, term binary, weights binary"))

    def promising(batches):
        """Each signature block's documents with the highest bounds."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked, bounds = _bounds(row, n, total)
                yield _highest(ids, bounds, asked.ids, k)

    def possible(batches):
        """The documents whose bound reaches the floor of any item."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked, bounds = _bounds(row, n, total)
                yield pa.RecordBatch.from_arrays([pa.array(ids[((bounds > 0) & (bounds >= asked.floors[:, None])).any(axis=0)])], ["doc_id"])

    def scores(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), _Items(row)
                found = _exact_scores(asked, row, relative_length(np.frombuffer(row["sizes"], np.int64), n, total))
                yield _highest(ids, found, asked.ids, k)

    def best(found: DataFrame) -> DataFrame:
        return top_k(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, ["doc_id"])

    def ranked(ids: DataFrame) -> DataFrame:
        """The best of the documents named, by exact scores read off their texts."""
        texts = rows.join(stored(ids.select("doc_id").distinct()), "doc_id", "left_semi")
        lists = texts.mapInArrow(_term_lists, "ids binary, sizes binary, at binary, terms binary, times binary")
        return best(lists.crossJoin(queries).mapInArrow(scores, result))

    # Every block of items meets every block of documents.  Spark broadcasts the items if their table is small.
    result = "item_id long, doc_id long, score long"
    queries, signatures = packed(), index.select("ids", "sizes", "slices")
    first = ranked(best(signatures.crossJoin(queries).mapInArrow(promising, result)))
    floors = first.where(F.col("rank") == k).select("item_id", F.col("score").cast("double").alias("floor"))
    found = ranked(signatures.crossJoin(packed(floors)).mapInArrow(possible, "doc_id long"))
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
