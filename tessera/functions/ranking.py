"""Ranks and top-k without gathering a whole group into one task.

``positional_rank`` gives the 1-based position of each row by a total order,
globally or within groups.  Rows are range-partitioned on (group, order), so
a hot group is spread over many tasks; each task numbers its rows locally
and adds the count of the group's rows in earlier partitions, taken from a
small per-partition count table.

``top_k`` keeps the first k rows per group in two stages: first within
(group, salt) sub-groups, then among the at most k x salts survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positional_rank(df: DataFrame, order: list, groups: list = (), name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position by ``order`` (ascending Columns or names; must be total) within ``groups``."""
    groups = list(groups)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once: both the local numbering and the count table must see the same ranges.
    ordered = cut_lineage(df.repartitionByRange(n, *_cols(groups), *_cols(order)).withColumn("_pid", F.spark_partition_id()))
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy(*_cols(order))))
    counts = ordered.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    join_keys = ["_pid", *groups]
    out = local.join(offsets, join_keys, "left") if groups else local.join(F.broadcast(offsets), join_keys, "left")
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop("_pid", "_local", "_off")


def top_k(df: DataFrame, groups: list, order: list, k: int, salt_cols: list, name: str = "rank", salts: int = 16) -> DataFrame:
    """Rows with position <= k by ``order`` (total) within ``groups``, with the position in ``name``.

    ``salt_cols`` (plain columns, e.g. the row id) spread a group over ``salts`` sub-groups.
    """
    salt = F.abs(F.xxhash64(*_cols(salt_cols))) % salts
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*_cols(order))
    first = df.withColumn("_salt", salt).withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*_cols(order))
    return first.withColumn(name, F.row_number().over(w2)).where(F.col(name) <= k).drop("_salt", "_r1")
