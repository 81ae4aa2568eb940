"""Groups of similar items: candidate pairs from shared keys, checked pairs, and connected components.

Shared by documents and lines.  No step emits all pairs of a group of similar items, and no group is gathered in one
task: every key first links its items to one leader, and only items that this leaves apart are compared further.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
OUTLINE_BITS = 512
#: Joins compare these columns, as plain longs are much quicker to read there than an array.
OUTLINE = [f"outline_{k}" for k in range(OUTLINE_BITS // 64)]


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand at most 4 MB of rows at once to Python, unless the session names a limit: texts can be long."""
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, "4m")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back: cuts the lineage and survives lost executors."""
    bound_batches(df.sparkSession)
    path = work_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame, wish: str) -> str:
    """A prefix for helper columns that no column of ``df`` has."""
    while any(c.lower().startswith(wish) for c in df.columns):
        wish = "_" + wish
    return wish


def distinct_values(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each owner's distinct hashes, sorted: 20 bits for the owner (fewer than 2^20), then 44 bits of the hash."""
    own = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def outlines(values: np.ndarray, n: int) -> pa.Array:
    """For each of n owners of ``distinct_values``: OUTLINE_BITS bits, as longs.

    Every value belongs to one bit, and a bit is set when an odd number of the owner's values belong to it.
    """
    counts = np.bincount((values >> np.uint64(44)).astype(np.int64) * OUTLINE_BITS + (values % np.uint64(OUTLINE_BITS)).astype(np.int64), minlength=n * OUTLINE_BITS)
    bits = np.packbits((counts & 1).astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (OUTLINE_BITS // 64)), pa.array(bits))


def spread_outline(df: DataFrame) -> DataFrame:
    """``df`` with the OUTLINE columns in place of ``outline``."""
    return df.withColumns({c: F.get("outline", F.lit(k)) for k, c in enumerate(OUTLINE)}).drop("outline")


def may_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two sets, each with ``size`` and the OUTLINE columns, can share ``percent`` of their union.

    Outlines differ in no more bits than the sets differ in values, so no similar pair is lost.
    """
    differing = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in OUTLINE)
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (differing * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def overlapping(a: np.ndarray, pair_a: np.ndarray, b: np.ndarray, pair_b: np.ndarray, n: int, percent: int) -> np.ndarray:
    """For n pairs of sets, given as hashes with the number of their pair: whether they share ``percent`` of their union."""
    out = np.zeros(n, dtype=bool)
    for low in range(0, n, 1 << 10):
        here_a, here_b = ((pair >= low) & (pair < low + (1 << 10)) for pair in (pair_a, pair_b))
        both = np.sort(np.concatenate([distinct_values(a[here_a], pair_a[here_a] - low), distinct_values(b[here_b], pair_b[here_b] - low)]))
        size = min(1 << 10, n - low)
        shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(44)).astype(np.int64), minlength=size)
        union = np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=size) - shared
        out[low : low + size] = (100 * shared >= percent * union) & (union > 0)
    return out


def shared_keys(batches):
    """From rows sorted by (key, node), the distinct ones whose key has two or more nodes."""
    key, node, open_ = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        keys = np.concatenate([key, batch.column("key").to_numpy()])
        nodes = np.concatenate([node, batch.column("node").to_numpy()])
        same = keys[1:] == keys[:-1]
        new = np.append(True, ~same | (nodes[1:] != nodes[:-1])) if len(keys) else np.zeros(0, bool)
        keys, nodes = keys[new], nodes[new]
        same = keys[1:] == keys[:-1]
        found = np.append(same, False) | np.append(False, same) if len(keys) else np.zeros(0, bool)
        last = bool(found[-1:].any()) or (open_ and len(keys) == 1)
        if open_ and len(keys):  # the row carried over was already returned
            found[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(nodes[found])], ["key", "node"])
        key, node, open_ = keys[-1:], nodes[-1:], last


def _pair(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of (high, low) links; the component is the smallest node reachable.

    Distributed union-find by alternating stars: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes.  Each pass is two aggregations and joins over the links.
    """
    state, links = None, stored(links.where("high != low").select("high", "low").distinct())
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
        state = found
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        root = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(root, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(small.union(root.select("high", F.col("least").alias("low"))).distinct())


def link(keys: DataFrame, check: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component) for nodes that share a key and pass ``check``, directly or through others.

    ``keys`` holds distinct (key, node) with a ``weight``, the set's ``size`` and its OUTLINE columns; the heaviest node
    of a key leads it.  ``check`` keeps the (high, low) pairs whose sets share ``percent`` of their union.  After the
    leaders' links, two nodes under one key are compared whenever they are still in different components, so the result
    is the same as if every pair under every key had been compared.  The joins carry no arrays but the keys' list: Spark
    would read them for every pair.
    """
    near = may_overlap("a", "b", percent)
    leaders = keys.groupBy("key").agg(F.max_by(F.struct(*[c for c in keys.columns if c != "key"]), F.struct("weight", "node")).alias("b"))
    led = keys.alias("a").join(leaders.select("key", "b.*").alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node")) & near)
    first = stored(check(led.select(*_pair("a.node", "b.node")).distinct()))
    groups = components(first)
    listed = keys.groupBy("node").agg(F.collect_list("key").alias("own_keys"))
    named = stored(keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(listed, "node"))
    parts = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    apart = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_keys = named.join(apart.select("key", "main"), "key")
    differ = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & near
    # A pair is looked at under the first of the keys it shares, not under each of them.
    differ = differ & (F.array_min(F.array_intersect("a.own_keys", "b.own_keys")) == F.col("a.key"))
    pairs = open_keys.alias("a").join(open_keys.where("component != main").alias("b"), differ).select(*_pair("a.node", "b.node")).distinct()
    return components(first.union(check(pairs)))
