"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's sketch is the ``KEPT`` smallest hashes of its word shingles.  Inverted lists of the sketch values bring
similar documents together, the sketch of a pair's union estimates how similar they are, and the full shingle sets
decide.  Values common to many documents say little, so each document is listed only under its rarest ones: two
documents that share ``SHARED`` values are bound to meet there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.linking import distinct_values, free_prefix, link, outlines, overlapping, spread_outline, stored
from tessera.llm.tokens import mix, shingle_sets, slices

KEPT = 64
#: Sketch values that two documents of 80 percent overlap share at least: 51 are expected, and fewer than 36 come up
#: about once in 100,000 such pairs.
SHARED = 36


def row_key() -> Column:
    """Identity of a document row; repeated rows have the same."""
    return F.xxhash64("doc_id", "text")


def _sets(texts: pa.Array, size: int):
    """(node, set) of each text; the node identifies the set and is 0 for an empty one."""
    for low, high in slices(texts):
        for own in shingle_sets(texts.slice(low, high - low), size):
            yield int(mix(own + np.uint64(len(own))).sum(dtype=np.uint64).astype(np.int64)) if len(own) else 0, own


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, node, n_shingles, sketch, outline) for each document row."""
    longs = pa.list_(pa.int64())

    def outline(own: np.ndarray) -> np.ndarray:
        return outlines(distinct_values(own, np.zeros(len(own), np.int64)), 1).values.to_numpy()

    def sketch(batches):
        for batch in batches:
            found = [(node, len(own), (own[:KEPT] >> np.uint64(1)).astype(np.int64), outline(own)) for node, own in _sets(batch.column("text"), size)]
            columns = zip(*found) if found else [[]] * 4
            arrays = [pa.array(values, kind) for values, kind in zip(columns, [pa.int64(), pa.int64(), longs, longs])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *arrays], ["row", "doc_id", "node", "n_shingles", "sketch", "outline"])

    rows = documents.select(row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "row long, doc_id long, node long, n_shingles long, sketch array<long>, outline array<long>")


def _listed(nodes: DataFrame, percent: int) -> DataFrame:
    """(key, node, weight): the inverted lists that hold two or more documents."""
    values = nodes.select("node", "n_shingles", F.explode("sketch").alias("key"))
    common = values.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = values.join(common, "key")
    own = Window.partitionBy("node")
    # Values that no other document has come first in the order of rarity; only the number of them matters.
    kept = F.least("n_shingles", F.lit(KEPT))
    rank = kept - F.count("*").over(own) + F.row_number().over(own.orderBy("uses", "key"))
    # A whole set needs no sketch: a similar set lacks no more than ``lacking`` of its values.  If the other set is too
    # large to show all of its values, it has up to ``more`` others, which can take the place of shared ones in its sketch.
    size = F.col("n_shingles")
    lacking, more = F.floor(size * (100 - percent) / 100), F.floor(size * (100 - percent) / percent)
    limit = F.when(size < KEPT, F.greatest(lacking, size + more - KEPT) + 1).otherwise(KEPT - SHARED + 1)
    ranked = shared.withColumn("weight", F.sum(F.log("uses")).over(own)).withColumn("rank", rank).where(F.col("rank") <= limit)
    return ranked.select("key", "node", "weight")


def _overlap(batches, percent: int):
    def sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        own = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column]
        return np.concatenate([np.zeros(0, np.uint64), *own]), np.repeat(np.arange(len(own)), [len(x) for x in own])

    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            similar = overlapping(*sets(part.column("set_a")), *sets(part.column("set_b")), len(part), percent)
            yield part.select(["high", "low"]).filter(pa.array(similar))


def group_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, kept, stays) for each row of (doc_id, text).

    Two documents are linked when their sets of ``size``-word shingles (A-Z in lower case) overlap by ``percent`` of
    their union.  A shorter text is one shingle; texts without words, and nulls, are linked with nothing.  A component
    is named by its smallest doc_id, and the documents with that id are kept.  Null ids count as largest.  ``stays`` is true for one text of each component only,
    also where rows with one id hold several texts.
    """
    rows = stored(sketches(documents, size))
    filled = rows.where("n_shingles > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("outline").alias("outline")))
    keys = _listed(nodes, percent)
    keys = stored(keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key", "left_semi"))

    def fill(batches):
        for batch in batches:
            found = list(_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([s.tobytes() for _, s in found], pa.binary())], ["node", "set"])

    wanted = nodes.join(keys.select("node").distinct(), "node", "left_semi").select("row")
    texts = documents.select(row_key().alias("row"), "text").join(wanted, "row", "left_semi")
    sets = stored(texts.select("text").mapInArrow(fill, "node long, set binary").groupBy("node").agg(F.first("set").alias("set")))

    def check(pairs: DataFrame) -> DataFrame:
        """Pairs whose full sets overlap enough; those whose union sketch is eight standard errors below are not read."""
        side = lambda table, column, name, end: table.select(F.col("node").alias(end), F.col(column).alias(name))
        sketched = pairs.join(side(nodes, "sketch", "mine", "high"), "high").join(side(nodes, "sketch", "other", "low"), "low")
        union = F.slice(F.array_sort(F.array_union("mine", "other")), 1, KEPT)
        shared = F.size(F.array_intersect(F.array_intersect("mine", "other"), union))
        likely = sketched.where(shared >= F.size(union) * (percent / 100 - 0.4)).select("high", "low")
        full = likely.join(side(sets, "set", "set_a", "high"), "high").join(side(sets, "set", "set_b", "low"), "low")
        return full.mapInArrow(lambda batches: _overlap(batches, percent), "high long, low long")

    sized = spread_outline(nodes.select("node", F.col("n_shingles").alias("size"), "outline"))
    groups = link(keys.join(sized, "node"), check, percent)
    labelled = filled.select("row", "doc_id", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first_row")
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"), first)
    names = labelled.select("node", "component").distinct().join(names, "component").drop("component")
    named = rows.drop("sketch", "outline").join(names, "node", "left")
    own = F.col("n_shingles") == 0
    named = named.withColumn("component_id", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")))
    kept, stays = F.col("doc_id").eqNullSafe(F.col("component_id")), own | (F.col("row") == F.col("first_row"))
    return named.select("row", "doc_id", "n_shingles", "component_id", kept.alias("kept"), stays.alias("stays"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, but one row for each group of near-duplicates and repeated rows."""
    own = free_prefix(documents, "_row")
    groups = group_documents(documents, size, percent).where("stays").select(F.col("row").alias(own)).distinct()
    return documents.withColumn(own, row_key()).join(groups, own).dropDuplicates([own]).drop(own)
