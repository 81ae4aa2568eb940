"""Content ingest jobs: payload parsing, content sync and publication resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources import payloads as P
from tessera.sources.tables import read_table

FIRST_PASS_BEFORE = 44_000_000


def ingest_edit_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Parse fetched payloads into edits, flagging unreadable ones."""
    return P.ingest_edit_payloads(read_table(spark, base, "payloads"))


def sync_contents(spark: SparkSession, base: str) -> DataFrame:
    """Two sync passes (publications before block 44,000,000, then all) into a fresh contents table."""
    pubs = read_table(spark, base, "publications")
    parsed = P.ingest_edit_payloads(read_table(spark, base, "payloads"))
    path = work_dir(spark, "contents")
    P.sync_contents(spark, path, pubs.where(F.col("block_number") < FIRST_PASS_BEFORE), parsed)
    P.sync_contents(spark, path, pubs, parsed)
    return spark.read.parquet(path)


def resolve_edits(spark: SparkSession, base: str) -> DataFrame:
    """Each publication with its content status: usable, errored or pending."""
    return P.resolve_edits(read_table(spark, base, "publications"), P.ingest_edit_payloads(read_table(spark, base, "payloads")))
