"""Outgoing records and topic-scoped edit feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import routing as RT
from tessera.operators import topology as T
from tessera.sources.tables import once_per_position, read_table


def route_events(spark: SparkSession, base: str) -> DataFrame:
    """Keyed records for the space-creation, trust-extension and edit topics."""
    return RT.route_events(read_table(spark, base, "topology_events"), read_table(spark, base, "edits"))


def aggregate_by_topic(spark: SparkSession, base: str) -> DataFrame:
    """Edits of spaces within the subtopic closure of the canonical root's announced topic."""
    events = once_per_position(read_table(spark, base, "topology_events"))
    root = T.busiest_sources(events, 1)
    root_topic = events.where(F.col("kind") == "space_created").join(root, F.col("space_id") == F.col("root"), "left_semi").groupBy().agg(
        F.min_by("topic_id", F.struct("block_number", "log_index")).alias("root")
    ).where(F.col("root").isNotNull())
    closure = T.topic_closure(events, root_topic)
    return T.edits_by_topic(read_table(spark, base, "edits"), events, closure)
