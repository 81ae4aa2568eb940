"""Streaming governance: spaces, members, editors and subspaces kept current from landed governance events.

One query reads both event tables, so one checkpoint covers both.  Each
micro-batch appends its events to two logs, once per position, and then
looks again at the blocks it touched, per DAO: only there can a plugin
event turn a creation into a space, or founding editors into members.

What those blocks say is merged into the stored rows of the same keys.  A
pair keeps its latest change even when that is a removal, so an older add
or removal that lands late changes nothing.  A space keeps the position of
its creation, so an earlier one replaces it.  Merging the same events again
gives the same rows: batches can repeat, overlap and arrive in any order.
State never expires.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import governance as G
from tessera.streaming.tables import BucketedTable, append_once, read_log

LOG_BUCKET_BLOCKS = 100_000
POSITION = ["block_number", "log_index"]


class GovernanceTables:
    """The logs and the four tables of the governance stream under ``out``."""

    def __init__(self, out: str, buckets: int = 64):
        self.out = out
        self.space_log, self.membership_log = f"{out}/space_events", f"{out}/membership_events"
        self.spaces = BucketedTable(f"{out}/spaces", ["id"], buckets)
        self.members = BucketedTable(f"{out}/members", ["pair"], buckets)
        self.editors = BucketedTable(f"{out}/editors", ["pair"], buckets)
        self.subspaces = BucketedTable(f"{out}/subspaces", ["pair"], buckets)


class Governance(NamedTuple):
    """Current rows, in the columns of the batch tables."""

    spaces: DataFrame
    members: DataFrame
    editors: DataFrame
    subspaces: DataFrame


def _in_touched_blocks(log: DataFrame, touched: DataFrame) -> DataFrame:
    """Logged events of the touched (block, DAO) pairs; the join on ``block_bucket`` prunes the log's folders."""
    near = log.join(F.broadcast(touched.select("block_bucket").distinct()), "block_bucket", "left_semi")
    return near.join(touched, touched.columns, "left_semi").drop("block_bucket")


def _merge_spaces(spark: SparkSession, table: BucketedTable, found: DataFrame, staging: str) -> None:
    """The earliest creation of each id stays; of one creation, what its block says now."""
    rows = found.withColumn("stored", F.lit(False))
    before = table.rows_for(spark, found)
    if before is not None:
        rows = rows.unionByName(before.withColumn("stored", F.lit(True)))
    first = rows.groupBy("id").agg(F.min_by(F.struct(*found.columns), F.struct("created", "stored")).alias("first"))
    table.upsert(spark, first.select("first.*"), found, staging)


def _merge_pairs(spark: SparkSession, table: BucketedTable, found: DataFrame, staging: str) -> None:
    before = table.rows_for(spark, found)
    rows = found if before is None else found.unionByName(before)
    names = [c for c in found.columns if c != "latest"]
    table.upsert(spark, rows.groupBy(*names).agg(F.max("latest").alias("latest")), found, staging)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: GovernanceTables, columns: tuple[list, list]) -> None:
    """Take in one batch of events; ``is_space_event`` tells the two tables apart, ``columns`` names their columns."""
    if batch.isEmpty():
        return
    batch = batch.withColumn("block_bucket", F.floor(F.col("block_number") / LOG_BUCKET_BLOCKS))
    for path, own, names in ((tables.space_log, F.col("is_space_event"), columns[0]), (tables.membership_log, ~F.col("is_space_event"), columns[1])):
        append_once(spark, path, batch.where(own).select(*names, "block_bucket"), POSITION, "block_bucket")

    staging = f"{tables.out}/_staging/{batch_id}"
    touched = batch.select("block_bucket", "block_number", "dao_address").distinct()
    events = []
    for path, names in ((tables.space_log, columns[0]), (tables.membership_log, columns[1])):
        log = read_log(spark, path)
        rows = batch.select(*names, "block_bucket").limit(0) if log is None else log
        _in_touched_blocks(rows, touched).write.mode("overwrite").parquet(f"{staging}/events_{len(events)}")
        events.append(spark.read.schema(batch.select(*names).schema).parquet(f"{staging}/events_{len(events)}"))
    space_events, membership_events = events
    G.build_address_dimension(G.governance_addresses(space_events, membership_events, touched)).write.mode("overwrite").parquet(f"{staging}/addresses")
    dim = spark.read.parquet(f"{staging}/addresses")

    matched = G.match_spaces(space_events)
    changes = G.collect_membership_changes(membership_events, matched)
    _merge_spaces(spark, tables.spaces, G.first_creations(matched, dim), f"{staging}/spaces")
    _merge_pairs(spark, tables.members, G.latest_memberships(changes, "member", dim), f"{staging}/members")
    _merge_pairs(spark, tables.editors, G.latest_memberships(changes, "editor", dim), f"{staging}/editors")
    _merge_pairs(spark, tables.subspaces, G.latest_subspaces(space_events, dim), f"{staging}/subspaces")


def start_governance_stream(spark: SparkSession, space_source: str, space_schema: StructType, membership_source: str, membership_schema: StructType,
                            out: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True, buckets: int = 64):
    """Start the stream over the files that land in the two source folders; returns the StreamingQuery."""
    tables, columns = GovernanceTables(out, buckets), (space_schema.names, membership_schema.names)

    def landed(source: str, schema: StructType, is_space_event: bool) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
        return rows.withColumn("is_space_event", F.lit(is_space_event))

    stream = landed(space_source, space_schema, True).unionByName(landed(membership_source, membership_schema, False), allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, tables, columns)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_governance(spark: SparkSession, out: str) -> Governance:
    """The four tables of a governance stream; those that nothing reached yet are empty."""
    tables = GovernanceTables(out)

    def rows(table: BucketedTable, columns: tuple) -> DataFrame:
        found = table.read(spark)
        if found is None:
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
        return (G.current(found.drop("pair")) if "pair" in found.columns else found).select(*columns)

    people = ("address", "space_id")
    return Governance(
        rows(tables.spaces, G.SPACE_COLUMNS), rows(tables.members, people), rows(tables.editors, people),
        rows(tables.subspaces, ("parent_space_id", "child_space_id")),
    )
