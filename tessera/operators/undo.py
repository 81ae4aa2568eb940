"""Undo signals: dropping log rows a chain reorganisation took back, and refolding what they touched.

An undo signal says: every row recorded before this signal from a block
above ``last_valid_block`` is no longer part of the chain.  Rows that land
after the signal (the new branch) stay.  Each log row and each signal
carries its ``arrival`` (landing sequence).

A row is dropped when some signal arrived after it and names a lower last
valid block, so only the lowest block among the later signals matters.  Rows
and signals are cut together into ranges of arrival.  Each range is sorted
once and carries that lowest block from its end to its start; a small table
with one row per range hands it on to the ranges before.  The work grows
with the rows and the signals, never with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import votes as V
from tessera.session import cut_lineage

MAX_BROADCAST_RANGES = 100_000


def surviving_rows(log: DataFrame, undos: DataFrame, max_broadcast: int = MAX_BROADCAST_RANGES) -> DataFrame:
    """Rows of ``log`` (with ``arrival``, ``block_number``) that no later undo signal takes back.

    The table of ranges is broadcast; ``max_broadcast`` bounds its rows.
    """
    signals = undos.where("arrival is not null and last_valid_block is not null").select(
        F.col("arrival").cast("long").alias("_at"), F.col("last_valid_block").alias("_valid"))
    rows = log.withColumns({"_at": F.col("arrival").cast("long"), "_row": F.lit(True)})
    n = min(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), max_broadcast)
    # Materialised once: both the sorted ranges and their table must see the same cuts.
    ranged = cut_lineage(rows.unionByName(signals, allowMissingColumns=True).repartitionByRange(n, "_at").withColumn("_range", F.spark_partition_id()))
    after = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    later = ranged.groupBy("_range").agg(F.min("_valid").alias("_valid")).select("_range", F.min("_valid").over(after).alias("_later"))
    # Of the signals in the same range, those with a greater arrival.
    own = Window.partitionBy("_range").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    lowest = F.least(F.min("_valid").over(own), F.col("_later"))
    placed = ranged.join(F.broadcast(later), "_range").withColumn("_lowest", lowest).where("_row")
    taken = F.col("_at").isNotNull() & (F.col("block_number") > F.col("_lowest"))
    return placed.where(~F.coalesce(taken, F.lit(False))).select(*log.columns)


def taken_back(log: DataFrame, kept: DataFrame, position: list) -> DataFrame:
    """Rows of ``log`` that are not in ``kept`` (by position)."""
    return log.join(kept.select(*position), position, "left_anti")


def refold_votes(user_votes: DataFrame, tallies: DataFrame, kept_votes: DataFrame, dropped_votes: DataFrame) -> tuple:
    """Latest votes and tallies after an undo, refolding only the keys the dropped votes touched.

    ``kept_votes`` is the surviving vote log.  Keys and objects the undo did
    not touch pass through unchanged.
    """
    keys = dropped_votes.select(*V.VOTE_KEY).distinct()
    objects = keys.select("object_id", "object_type", "space_id").distinct()
    refolded = V.latest_user_votes(kept_votes.join(keys, list(V.VOTE_KEY), "left_semi"))
    new_votes = user_votes.join(keys, list(V.VOTE_KEY), "left_anti").unionByName(refolded)
    recount = V.vote_counts(new_votes.join(objects, ["object_id", "object_type", "space_id"], "left_semi"))
    new_tallies = tallies.join(objects, ["object_id", "object_type", "space_id"], "left_anti").unionByName(recount)
    return new_votes, new_tallies
