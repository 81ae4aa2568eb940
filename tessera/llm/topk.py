"""Exact top-k inner-product search over vectors grouped by length.

Candidates of similar length share a block.  A query's k-th best score so far, divided by both lengths, is the cosine
that a candidate of the block must reach.  Above 1 the whole block is passed over.  A high threshold leaves a narrow
range for the query's largest coordinate (coordinate pruning); a low one only sets a least length (length pruning).
The products of what is left are computed in integers, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import top_k
from tessera.session import cut_lineage

_PACKED = "ids binary, vectors binary, floors binary"


def quantise(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, v, length): components as floor(scale * x).

    Left out: null ids, null or empty vectors, and those that hold a null, a NaN, an infinity or a number too large for
    exact products (2^24 after scaling).  Repeated rows count once.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fit = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < 2**24, F.lit(False)))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & fit).select("vec_id", scaled.alias("v")).distinct()
    return whole.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))


def _pack(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each block: ids, vectors and score floors as flat arrays.  Blocks hold a bounded number of rows."""

    def pack(key, table):
        ids = table["vec_id"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy().astype(np.int64)
        floors = table["floor"].to_numpy().astype(np.float64)
        return pa.table({**{k: [v.as_py()] for k, v in zip(keys, key)}, "ids": [ids.tobytes()], "vectors": [flat.tobytes()], "floors": [floors.tobytes()]})

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.groupBy(*keys).applyInArrow(pack, f"{types}, {_PACKED}")


def _candidates(query: np.ndarray, floor: float, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a block that may reach ``floor``; a little slack covers rounding."""
    size = np.sqrt(float(query @ query))
    if floor <= 0 or size == 0:
        return np.arange(len(lengths))
    least = floor / (size * lengths.max()) if lengths.max() else 2.0
    if least > 1 + 1e-9:
        return np.zeros(0, np.int64)
    if least < 0.3:
        return np.flatnonzero(lengths * size >= floor * (1 - 1e-9))
    axis = int(np.abs(query).argmax())
    angle, reach = np.arccos(np.clip(query[axis] / size, -1, 1)), np.arccos(min(1.0, least))
    low, high = np.cos(min(np.pi, angle + reach)), np.cos(max(0.0, angle - reach))
    return np.flatnonzero((units[:, axis] >= low - 1e-6) & (units[:, axis] <= high + 1e-6))


def _best(batches, k: int):
    for batch in batches:
        for row in batch.to_pylist():
            ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            block = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
            asked = np.frombuffer(row["query_vectors"], np.int64).reshape(len(queries), -1)
            lengths = np.sqrt((block.astype(np.float64) ** 2).sum(axis=1))
            units = block / np.maximum(lengths, 1e-9)[:, None]
            out = []
            for query_id, query, floor in zip(queries, asked, np.frombuffer(row["query_floors"], np.float64)):
                at = _candidates(query, floor, units, lengths)
                at = at[ids[at] != query_id]
                scores = block[at] @ query
                keep = (scores >= floor) if np.isfinite(floor) else np.ones(len(at), bool)
                at, scores = at[keep], scores[keep]
                first = np.lexsort((ids[at], -scores))[:k]
                out += [(query_id, ids[at[i]], scores[i]) for i in first]
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: Column, k: int = 5, block: int = 4096, query_block: int = 512) -> DataFrame:
    """The ``k`` best rows for each row that ``queries`` selects: query_id, rank, vec_id, score; ties go to the smaller id.

    ``vectors`` comes from ``quantise``.  Only vectors of equal dimension are compared.  An empty table gives no rows.
    """
    rows = cut_lineage(
        vectors.select("vec_id", "v", F.size("v").cast("long").alias("dims"), F.floor(F.log(F.greatest("length", F.lit(1.0))) / np.log(1.1)).alias("bucket"), queries.alias("asked"))
    )
    sizes = rows.groupBy("dims", "bucket").agg(F.count("*").alias("n"), F.sum(F.col("asked").cast("long")).alias("n_asked"))
    spread = rows.join(sizes, ["dims", "bucket"])
    part = lambda n, size: F.pmod(F.xxhash64("vec_id"), F.ceil(F.col(n) / size)).cast("long")
    blocks = cut_lineage(_pack(spread.select("dims", "bucket", part("n", block).alias("part"), "vec_id", "v", F.lit(0.0).alias("floor")), ["dims", "bucket", "part"]))
    asked = spread.where("asked").select("dims", F.col("bucket").alias("query_bucket"), part("n_asked", query_block).alias("query_part"), "vec_id", "v")

    def compare(targets: DataFrame, questions: DataFrame) -> DataFrame:
        """Send every block of queries to every block of candidates of the same dimension, spread by candidate block."""
        packed = _pack(questions, ["dims", "query_bucket", "query_part"])
        packed = packed.select("dims", "query_bucket", "query_part", *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "floors")])
        meetings = questions.select("dims", "query_bucket", "query_part").distinct().join(targets.select("dims", "bucket", "part"), "dims")
        pairs = meetings.join(packed, ["dims", "query_bucket", "query_part"]).join(targets, ["dims", "bucket", "part"])
        return pairs.select("ids", "vectors", "query_ids", "query_vectors", "query_floors").mapInArrow(lambda b: _best(b, k), "query_id long, vec_id long, score long")

    # The fullest block of each dimension gives every query a first floor.
    lead = blocks.withColumn("size", F.length("ids")).groupBy("dims").agg(F.max_by(F.struct("bucket", "part"), F.struct("size", "bucket", "part")).alias("lead"))
    first = compare(blocks.join(lead.select("dims", "lead.*"), ["dims", "bucket", "part"], "left_semi"), asked.withColumn("floor", F.lit(float("-inf"))))
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(f"n >= {k}")
    known = asked.join(floors.select(F.col("query_id").alias("vec_id"), "least"), "vec_id", "left").withColumn("floor", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))).drop("least")
    found = compare(blocks, known)
    return top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, ["vec_id"]).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
