"""Vote jobs: action logs to an audit log, latest votes and tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import votes as V
from tessera.plans.graph import job_dir
from tessera.session import work_dir
from tessera.sources import actions as A
from tessera.sources.tables import path_exists, read_table

BLOCK_RANGE = (42_000_000, 44_000_000)
FIRST_RUN_BEFORE = 43_000_000
# Partition width of the audit log, in blocks; appends prune to the partitions they touch.
LOG_BUCKET_BLOCKS = 100_000
RAW_ACTION_COLUMNS = ("block_number", "log_index", "block_time", "user_id", "object_id", "object_type", "space_id", "vote_type")


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "action_logs")


def actions(spark: SparkSession, base: str) -> DataFrame:
    logs = _logs(spark, base)
    return A.extract_actions(logs, A.busiest_contracts(logs))


def accepted_votes(spark: SparkSession, base: str) -> DataFrame:
    votes = V.dispatch_votes(V.validate_actions(actions(spark, base)).where(F.col("reject_reason").isNull()))
    return votes.where(F.col("reject_reason").isNull())


def read_block_range(spark: SparkSession, base: str) -> DataFrame:
    """The landed action log over blocks [42,000,000, 44,000,000), each log once."""
    return A.read_block_range(_logs(spark, base), *BLOCK_RANGE)


def extract_actions(spark: SparkSession, base: str) -> DataFrame:
    """Decoded actions of the two busiest contracts."""
    return actions(spark, base)


def validate_actions(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded action with its reject reason (null when valid)."""
    return V.validate_actions(actions(spark, base)).select(
        "block_number", "log_index", "action_type", "object_type", "sender", "reject_reason"
    )


def dispatch_votes(spark: SparkSession, base: str) -> DataFrame:
    """Valid actions turned into votes by the registered handlers, with reject reasons."""
    return V.dispatch_votes(V.validate_actions(actions(spark, base)).where(F.col("reject_reason").isNull()))


def latest_user_votes(spark: SparkSession, base: str) -> DataFrame:
    """Each user's latest vote per object, by log order."""
    return V.latest_user_votes(accepted_votes(spark, base))


def vote_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Per block and vote key, the change in up and down counts."""
    return V.vote_deltas(accepted_votes(spark, base))


def vote_counts(spark: SparkSession, base: str) -> DataFrame:
    """Up and down tallies per object."""
    return V.vote_counts(V.latest_user_votes(accepted_votes(spark, base)))


def append_to_log(spark: SparkSession, log_path: str, batch: DataFrame) -> None:
    """Append ``batch`` to the audit log at ``log_path``, skipping positions already in it.

    The log is partitioned by block bucket, so the anti join only reads the
    partitions the batch touches (dynamic partition pruning).
    """
    new = batch.select(*RAW_ACTION_COLUMNS).dropDuplicates(["block_number", "log_index"]).withColumn(
        "block_bucket", F.floor(F.col("block_number") / F.lit(LOG_BUCKET_BLOCKS))
    )
    if path_exists(spark, log_path):
        existing = spark.read.parquet(log_path).select("block_bucket", "block_number", "log_index")
        new = new.join(existing, ["block_bucket", "block_number", "log_index"], "left_anti")
    new.write.mode("append").partitionBy("block_bucket").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select(*RAW_ACTION_COLUMNS)


def append_raw_actions(spark: SparkSession, base: str) -> DataFrame:
    """Append accepted votes in two runs (blocks below 43,000,000, then all); no position twice."""
    votes = accepted_votes(spark, base)
    log_path = work_dir(spark, "raw_actions")
    append_to_log(spark, log_path, votes.where(F.col("block_number") < FIRST_RUN_BEFORE))
    append_to_log(spark, log_path, votes)
    return read_log(spark, log_path)


def index_votes(spark: SparkSession, base: str) -> DataFrame:
    """Whole batch job: audit log, latest votes and tallies written as tables; invalid actions quarantined."""
    out = job_dir(spark, "votes", base)
    decoded = V.validate_actions(actions(spark, base))
    dispatched = V.dispatch_votes(decoded.where(F.col("reject_reason").isNull()))
    quarantine = decoded.where(F.col("reject_reason").isNotNull()).select(
        "block_number", "log_index", "sender", "reject_reason"
    ).unionByName(
        dispatched.where(F.col("reject_reason").isNotNull()).select(
            "block_number", "log_index", F.col("user_id").alias("sender"), "reject_reason"
        )
    )
    quarantine.write.mode("overwrite").parquet(f"{out}/rejected_actions")
    accepted = dispatched.where(F.col("reject_reason").isNull())
    accepted.select(*RAW_ACTION_COLUMNS).withColumn(
        "block_bucket", F.floor(F.col("block_number") / F.lit(LOG_BUCKET_BLOCKS))
    ).write.mode("overwrite").partitionBy("block_bucket").parquet(f"{out}/raw_actions")
    raw = read_log(spark, f"{out}/raw_actions")
    user_votes = V.latest_user_votes(raw)
    user_votes.write.mode("overwrite").parquet(f"{out}/user_votes")
    V.vote_counts(spark.read.parquet(f"{out}/user_votes")).write.mode("overwrite").parquet(f"{out}/votes_count")
    return spark.read.parquet(f"{out}/votes_count")


def ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per block: logs landed, logs of tracked contracts, last log index and cursor, lag to the newest block.

    The positions are deduplicated after a shuffle by block, so the per-block
    aggregate reuses that partitioning and the job shuffles once.
    """
    logs = _logs(spark, base)
    tracked = A.busiest_contracts(logs).withColumn("tracked", F.lit(True))
    per = logs.select("block_number", "log_index", "block_time", "cursor", "address").repartition("block_number").dropDuplicates(
        ["block_number", "log_index"]
    )
    per = per.join(F.broadcast(tracked), "address", "left")
    blocks = per.groupBy("block_number").agg(
        F.max("block_time").alias("block_time"),
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.coalesce(F.col("tracked"), F.lit(False))).alias("tracked_logs"),
        F.max("log_index").alias("last_log_index"),
        F.max_by("cursor", "log_index").alias("last_cursor"),
    )
    newest = logs.select(F.max("block_time")).scalar()
    return blocks.withColumn("newest", newest).select(
        "block_number", "block_time", "logs", "tracked_logs", "last_log_index", "last_cursor",
        (F.unix_seconds("newest") - F.unix_seconds("block_time")).alias("lag_seconds"),
    )
