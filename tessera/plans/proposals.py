"""Proposal jobs: voting logs to proposals, last votes and an audit of the voting rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import governance as G
from tessera.operators import proposals as P
from tessera.plans.graph import job_dir
from tessera.sources import chain_logs
from tessera.sources.tables import read_table


def extract_proposal_events(spark: SparkSession, base: str) -> DataFrame:
    """Creations, votes and executions decoded from the voting plugins' raw logs; malformed logs keep a reason."""
    return chain_logs.extract_proposal_events(read_table(spark, base, "voting_logs"))


def write_proposals(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Write the decoded events, proposals, each voter's last vote and what was set aside; the tables as stored."""
    out = job_dir(spark, "proposals", base)

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    events = write("events", extract_proposal_events(spark, base))
    created, votes = P.created_proposals(events), write("last_votes", P.last_votes(events))
    return {
        "last_votes": votes,
        "proposals": write("proposals", P.tally_proposals(created, votes, events)),
        "set_aside": write("set_aside", P.without_proposal(events, created)),
    }


def index_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Whole batch job: every proposal with its votes and execution."""
    return write_proposals(spark, base)["proposals"]


def audit_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Every proposal against the voting rule: who could vote, who did, and whether it had a majority."""
    tables, events = write_proposals(spark, base), read_table(spark, base, "membership_events")
    no_spaces = spark.createDataFrame([], "block_number long, dao_address string")
    editors = P.role_spans(G.collect_membership_changes(events, no_spaces), "editor")
    return P.audit_proposals(tables["proposals"], tables["last_votes"], events, editors)
