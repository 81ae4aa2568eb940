"""Keyed outgoing records: space creations, trust extensions and edits for three topics.

Each record carries the topic, the chain position, a key (the space id), one
header and a JSON value with the event's fields plus block metadata.  The
frame fits Spark's Kafka sink (``topic``, ``key``, ``value``, ``headers``) or a
Parquet table partitioned by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import uuid_text
from tessera.sources.tables import once_per_position

CREATIONS = "space.creations"
TRUST = "space.trust.extensions"
EDITS = "knowledge.edits"


def route_events(topology_events: DataFrame, edits: DataFrame) -> DataFrame:
    """One keyed record per space creation, trust extension and edit, each position once."""
    ev = once_per_position(topology_events)
    created = ev.where(F.col("kind") == "space_created").select(
        F.lit(CREATIONS).alias("topic"), "block_number", "log_index", F.col("space_id").alias("key"),
        F.col("space_type").alias("header"),
        F.to_json(F.struct("space_id", "topic_id", "space_type", "owner", "initial_editors", "initial_members",
                           "block_number", "block_time")).alias("value"),
    )
    trust = ev.where(F.col("kind").isin("verified", "related", "subtopic")).select(
        F.lit(TRUST).alias("topic"), "block_number", "log_index", F.col("space_id").alias("key"),
        F.col("kind").alias("header"),
        F.to_json(F.struct(F.col("kind").alias("extension"), "space_id", "target_space_id", "topic_id",
                           "block_number", "block_time")).alias("value"),
    )
    e = once_per_position(edits)
    edit_rows = e.select(
        F.lit(EDITS).alias("topic"), "block_number", "log_index", F.col("space_id").alias("key"),
        F.col("name").alias("header"),
        F.to_json(F.struct(
            uuid_text(F.col("edit_id")).alias("edit_id"), "name", "space_id",
            F.transform("authors", lambda a: F.lower(F.hex(a))).alias("authors"),
            F.size("ops").alias("op_count"), "ops", "block_number", "block_time",
        )).alias("value"),
    )
    return created.unionByName(trust).unionByName(edit_rows)


def as_kafka_records(records: DataFrame) -> DataFrame:
    """The records in the shape of Spark's Kafka sink: topic, key, value and one header."""
    return records.select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.array(F.struct(
            F.when(F.col("topic") == CREATIONS, F.lit("space-type")).when(F.col("topic") == TRUST, F.lit("extension-type"))
            .otherwise(F.lit("edit-name")).alias("key"),
            F.col("header").cast("binary").alias("value"),
        )).alias("headers"),
    )
