"""Value history: versions with block spans, state as of a block, and result changes.

A version is an accepted SET; it is valid from its block until the block of
the key's next event (SET or DELETE).  Only the last event of a key in a
block counts, so a block never opens and closes a version at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.sequence import neighbour_in_order
from tessera.operators.edits import VALUE_KEY


def build_history(events: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Value versions ``valid_from_block`` .. ``valid_to_block`` (exclusive; null while current).

    ``events`` are accepted SETs and DELETEs with ``seq`` (see ``value_events``).
    """
    per_block = events.groupBy(*VALUE_KEY, F.col("seq.block_number").alias("block_number")).agg(
        F.max_by(F.struct("is_delete", "value", "data_type"), "seq").alias("e")
    )
    nxt = neighbour_in_order(per_block, list(VALUE_KEY), "block_number", "block_number", "next", bucket_width, name="valid_to_block")
    return nxt.where(~F.col("e.is_delete")).select(
        *VALUE_KEY, F.col("block_number").alias("valid_from_block"), "valid_to_block",
        F.col("e.value").alias("value"), F.col("e.data_type").alias("data_type"),
    )


def state_as_of(history: DataFrame, block: int) -> DataFrame:
    """Versions valid at ``block``: from <= block and (to is null or to > block)."""
    return history.where(
        (F.col("valid_from_block") <= block) & (F.col("valid_to_block").isNull() | (F.col("valid_to_block") > block))
    ).select(*VALUE_KEY, "value", "data_type")


def states_as_of(history: DataFrame, blocks: DataFrame) -> DataFrame:
    """State at each block of ``blocks`` (column ``as_of``) at once, as a range join.

    ``blocks`` is a list of report blocks, so it is broadcast when AQE finds
    it small; the range condition is evaluated against each version.
    """
    cond = (F.col("valid_from_block") <= F.col("as_of")) & (F.col("valid_to_block").isNull() | (F.col("valid_to_block") > F.col("as_of")))
    return history.join(blocks.select("as_of"), cond).select("as_of", *VALUE_KEY, "value", "data_type")


def result_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Keys that entered (only in ``after``) or left (only in ``before``) a result."""
    b = before.select(F.col(key).alias("k")).distinct().withColumn("in_before", F.lit(True))
    a = after.select(F.col(key).alias("k")).distinct().withColumn("in_after", F.lit(True))
    j = b.join(a, "k", "full_outer")
    change = F.when(F.col("in_after").isNull(), F.lit("left")).when(F.col("in_before").isNull(), F.lit("entered"))
    return j.where(change.isNotNull()).select(F.col("k").alias(key), change.alias("change"))


def drop_undone(log: DataFrame, undos: DataFrame) -> DataFrame:
    """Drop log rows undone by a signal: a signal seen at ``signal_block`` names ``last_valid_block``,
    and every row with last_valid_block < block_number <= signal_block is gone.

    ``undos`` is a small table of signals, broadcast for the range anti join.
    """
    u = undos.select("signal_block", "last_valid_block")
    cond = (F.col("block_number") > F.col("last_valid_block")) & (F.col("block_number") <= F.col("signal_block"))
    return log.join(F.broadcast(u), cond, "left_anti")
