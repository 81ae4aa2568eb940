"""Phrase collocations by dynamic itemset counting.

The texts are dealt to shards, which are scanned in turn, over and over.  A phrase is counted from the scan after the
one in which both of its shorter parts (all words but the last, all but the first) reached the least count, and for one
full cycle of scans, so its count is complete without a pass of its own for each length.  Words are counted from the
start.

Which phrases have reached the least count is told to the tasks by a table of fixed size (``Reached``).  It may also
name others, which are then counted for nothing, but it never misses one.  Phrases are told apart by 64-bit hashes of
language and words while they are counted; their texts are read for those that are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import top_k
from tessera.llm.linking import stored
from tessera.llm.spans import TextSpans, gather
from tessera.llm.tokens import mix, slices

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
LONGEST = 3
SHARDS = 2
#: Cells of the table that tells which phrases of one length are frequent: a byte each, whatever the input's size.
CELLS = 1 << 24
#: Text bytes handled at once; every byte takes some hundred bytes of working memory.
SLICE_BYTES = 1 << 18
#: Places of a task's memory of the phrases that it has named already.
REMEMBERED = 1 << 20


class Reached:
    """For phrases of one length, the scan in which they reached the least count (0: not yet).

    A phrase owns two cells, and each cell keeps the first scan in which one of its phrases got there.  Sharing cells
    can only make a phrase look frequent earlier than it was.
    """

    def __init__(self) -> None:
        self.cells = np.zeros(CELLS, dtype=np.uint8)

    def __getstate__(self) -> bytes:
        """Tasks receive the cells compressed."""
        return pa.compress(self.cells.tobytes(), codec="zstd", asbytes=True)

    def __setstate__(self, state: bytes) -> None:
        self.cells = np.frombuffer(pa.decompress(state, decompressed_size=CELLS, codec="zstd", asbytes=True), np.uint8)

    def since(self, keys: np.ndarray) -> np.ndarray:
        first, second = (self.cells[(keys >> np.uint64(shift)) & np.uint64(CELLS - 1)] for shift in (0, 40))
        return np.where((first == 0) | (second == 0), 0, np.maximum(first, second)).astype(np.int64)


def _mark(reached: list[Reached], frequent: DataFrame, scan: int) -> bool:
    """Enter (size, key) rows; whether a cell that longer phrases depend on is new.  Cells reach the driver as bitmaps."""
    at = [F.shiftrightunsigned("key", shift).bitwiseAND(CELLS - 1) + 1 for shift in (0, 40)]
    cells = frequent.select("size", F.explode(F.array(*at)).alias("at")).groupBy("size", F.bitmap_bucket_number("at").alias("part"))
    longer = False
    for size, part, bits in cells.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at"))).collect():
        own = reached[size - 1].cells[(part - 1) << 15 : part << 15]
        new = (np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[: len(own)] == 1) & (own == 0)
        own[new] = scan
        longer |= size < LONGEST and bool(new.any())
    return longer


class Phrases:
    """All phrases of a batch: ``keys[k - 1]`` are the hashes of language and k words from each word on."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.spans = TextSpans(texts, lower=True)
        self.start, self.end = self.spans.words(PIECE_ENDS + BLANKS)
        self.owner = self.spans.owners(self.start)
        names = TextSpans(langs)
        self.lang = names.hashes(names.offsets[:-1], names.offsets[1:])
        ends = np.zeros(256, dtype=np.uint8)
        ends[list(PIECE_ENDS)] = 1
        ends = np.append(np.int32(0), np.cumsum(ends.take(self.spans.data), dtype=np.int32))
        joined = (ends[self.end[:-1]] == ends[self.start[1:]]) & (self.owner[1:] == self.owner[:-1]) if len(self.start) else np.zeros(0, bool)
        words = self.spans.hashes(self.start, self.end)
        running, self.keys, self.whole = self.lang[self.owner], [], [np.ones(len(words), dtype=bool)]
        for size in range(1, LONGEST + 1):
            n = max(0, len(words) - size + 1)
            running = mix(running[:n] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :])
            self.keys.append(running)
            if size > 1:
                self.whole.append(self.whole[-1][:n] & joined[size - 2 :])

    def line(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one blank after each, so that every phrase is one span, and where each word starts."""
        sizes = self.end - self.start
        starts = np.append(0, np.cumsum(sizes + 1))
        out = np.full(starts[-1], 0x20, np.uint8)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(starts[:-1], sizes) + within] = self.spans.data[np.repeat(self.start, sizes) + within]
        return out, starts


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        for low, high in slices(batch["text"], SLICE_BYTES):
            yield batch["lang"][low:high], batch["text"][low:high]


def _tally(size: int, since: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, n = np.unique(keys, return_counts=True)
    same = [pa.array(np.full(len(keys), value, np.int8)) for value in (size, since)]
    return pa.RecordBatch.from_arrays([*same, pa.array(keys.view(np.int64)), pa.array(n)], ["size", "since", "key", "n"])


def _count(documents: DataFrame, scan: int, shards: int, reached: list[Reached]) -> DataFrame:
    """(size, since, key, n): occurrences in this scan's shard of all phrases that are being counted, in parts.

    ``since`` is the first scan that counts the phrase.  Size 0 counts all words of a language.
    """
    parts = reached[: LONGEST - 1]  # tasks need no table of the longest phrases

    def run(batches):
        for langs, texts in _batches(batches):
            found = Phrases(langs, texts)
            if scan <= shards:
                yield _tally(0, 1, found.lang[found.owner])
                yield _tally(1, 1, found.keys[0])
            for size in range(2, LONGEST + 1):
                keys, known = found.keys[size - 1], parts[size - 2].since(found.keys[size - 2])
                first, second = known[: len(keys)], known[1:]
                since = np.where((first == 0) | (second == 0), 0, np.maximum(first, second) + 1)
                since[~found.whole[size - 1]] = 0
                for begun in range(max(2, scan - shards + 1), scan + 1):
                    yield _tally(size, begun, keys[since == begun])

    shard = documents.where(F.pmod(F.col("shard"), F.lit(shards)) == scan % shards)
    return shard.select("lang", "text").mapInArrow(run, "size byte, since byte, key long, n long")


def _texts(documents: DataFrame, reached: list[Reached]) -> DataFrame:
    """(key, lang, size, phrase) of the frequent phrases, and an empty phrase for each language."""

    def run(batches):
        named = np.zeros(REMEMBERED, np.uint64)
        for langs, texts in _batches(batches):
            found = Phrases(langs, texts)
            line, starts = found.line()
            for size in range(LONGEST + 1):
                keys = found.keys[size - 1] if size else found.lang
                at = np.flatnonzero(found.whole[size - 1] & (reached[size - 1].since(keys) > 0)) if size else np.arange(len(langs))
                at = at[named[keys[at] % np.uint64(REMEMBERED)] != keys[at]]
                new, first = np.unique(keys[at], return_index=True)
                named[new % np.uint64(REMEMBERED)] = new
                at = at[first]
                names = langs.take(pa.array(found.owner[at] if size else at)).cast(pa.large_string())
                words = gather(line, starts[at], starts[at + size] - 1) if size else pa.array([""] * len(new), pa.large_string())
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array(np.full(len(new), size, np.int8)), names, words], ["key", "size", "lang", "phrase"])

    return documents.select("lang", "text").mapInArrow(run, "key long, size byte, lang string, phrase string").distinct()


def count_phrases(documents: DataFrame, least: int = 10, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, n): exact counts of all phrases of up to three words that occur ``least`` times or more.

    Only A-Z is lower-cased.  A phrase lies within one piece of text (``PIECE_ENDS`` part them), and overlapping
    occurrences all count.  The row of size 0 counts all words of a language.  A null language counts as ``und``, a null
    text as empty; repeated rows count as often as they occur.
    """
    rows = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("shard")
    )
    reached = [Reached() for _ in range(LONGEST)]
    totals, scan, last = None, 0, shards
    while scan < last:
        scan += 1
        counts = _count(rows, scan, shards, reached)
        counts = (counts if totals is None else totals.union(counts)).groupBy("size", "since", "key").agg(F.sum("n").alias("n"))
        # Phrases whose cycle is over are settled: the rare ones go.
        totals = stored(counts.where((F.col("n") >= least) | (F.col("since") + shards - 1 > scan) | (F.col("size") == 0)))
        if _mark(reached, totals.where((F.col("size") > 0) & (F.col("n") >= least)).select("size", "key"), scan):
            last = max(last, scan + shards)
    # Most frequent phrases occur in any quarter of the texts; only the others are looked up in all of them.
    totals = totals.select("size", "key", "n")
    near = stored(totals.join(_texts(rows.where(F.pmod("shard", F.lit(4)) == 0), reached), ["key", "size"], "left"))
    missing, left = near.where("phrase is null").select("size", "key", "n"), [Reached() for _ in range(LONGEST)]
    _mark(left, missing.where("size > 0").select("size", "key"), 1)
    found = near.where("phrase is not null").unionByName(missing.join(_texts(rows, left), ["key", "size"]))
    return found.select("lang", "size", "phrase", "n")


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that hold together most: lang, rank, phrase, a, l, r, n, score.

    A phrase of count a that is cut into parts of counts l and r scores floor(10^6 a^2 / (l r)); its weakest cut counts,
    the first of equal ones.  A phrase goes if a longer frequent phrase holds it and has ``covered`` percent of its count.
    Ties in the score go to the larger count, then to the phrase that sorts first by its bytes.
    """
    counts = stored(count_phrases(documents, least))
    known = counts.select("lang", "phrase", "n")
    cuts = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left_part": _part(1, F.col("k")), "right_part": _part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumn("score", F.call_function("div", wide["a"] * wide["a"] * F.lit(1000000).cast("decimal(7,0)"), wide["l"] * wide["r"]))
    scored = cuts.groupBy("lang", "size", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
    longer = counts.where(F.col("size") == LONGEST).select("lang", "n", F.explode(F.array(_part(1, 2), _part(2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    best = top_k(left.select("lang", "phrase", "a", "cut.*"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, ["phrase"])
    words = counts.where("size = 0").select("lang", F.col("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
