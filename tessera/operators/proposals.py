"""Proposals folded from voting events: creation, each voter's last vote, execution, and who could vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import once_per_position, position_key

PROPOSAL = ("plugin_address", "proposal_id")
CREATIONS = ("proposal_created", "add_member_proposal_created")


def created_proposals(events: DataFrame) -> DataFrame:
    """One row per proposal, from its first creation event."""
    fields = ["kind", F.col("actor").alias("creator"), "start_time", "end_time", F.col("block_number").alias("created_block")]
    created = events.where(F.col("kind").isin(*CREATIONS) & F.col("reject_reason").isNull())
    return created.groupBy(*PROPOSAL).agg(F.min_by(F.struct(*fields), position_key()).alias("first")).select(*PROPOSAL, "first.*")


def last_votes(events: DataFrame) -> DataFrame:
    """Each voter's last vote on a proposal, whenever it was cast."""
    votes = events.where((F.col("kind") == "vote_cast") & F.col("reject_reason").isNull())
    last = votes.groupBy(*PROPOSAL, F.col("actor").alias("voter")).agg(F.max_by(F.struct("vote_option", "voting_power", "block_number"), position_key()).alias("last"))
    return last.select(*PROPOSAL, "voter", "last.*")


def without_proposal(events: DataFrame, proposals: DataFrame) -> DataFrame:
    """Votes and executions of proposals that were never seen created, and malformed logs."""
    follow_ups = events.where(~F.col("kind").isin(*CREATIONS) & F.col("reject_reason").isNull())
    orphans = follow_ups.join(proposals.select(*PROPOSAL), list(PROPOSAL), "left_anti").withColumn("reject_reason", F.lit("UnknownProposal"))
    return orphans.unionByName(events.where(F.col("reject_reason").isNotNull()))


def tally_proposals(proposals: DataFrame, votes: DataFrame, events: DataFrame) -> DataFrame:
    """Proposals with the voters of each option, ascending, and the block of their first execution."""
    options = votes.groupBy(*PROPOSAL, "vote_option").agg(F.count("*").alias("voters"))
    size = F.length("vote_option").alias("digits")
    listed = options.groupBy(*PROPOSAL).agg(F.sort_array(F.collect_list(F.struct(size, "vote_option", "voters"))).alias("all"), F.sum("voters").alias("voters"))
    counted = listed.select(*PROPOSAL, F.transform("all", lambda o: F.struct(o["vote_option"].alias("vote_option"), o["voters"].alias("voters"))).alias("votes"), "voters")
    executed = events.where((F.col("kind") == "proposal_executed") & F.col("reject_reason").isNull()).groupBy(*PROPOSAL).agg(F.min("block_number").alias("executed_block"))
    whole = proposals.join(counted, list(PROPOSAL), "left").join(executed, list(PROPOSAL), "left")
    none = F.array().cast("array<struct<vote_option:string,voters:bigint>>")
    return whole.withColumns({"votes": F.coalesce("votes", none), "voters": F.coalesce("voters", F.lit(0).cast("bigint"))}).select(*proposals.columns, "votes", "voters", "executed_block")


def role_spans(changes: DataFrame, role: str) -> DataFrame:
    """(dao_address, address, from_block, to_block): when an address held ``role``; ``to_block`` is null while it does.

    The state after a block counts, and within one block a removal beats an addition.
    """
    blocks = changes.where(F.col("role") == role).groupBy(F.lower("dao_address").alias("dao_address"), "address", F.col("block_number").alias("from_block"))
    states = blocks.agg(F.max((F.col("change") == "remove")).alias("removed"))
    order = Window.partitionBy("dao_address", "address").orderBy("from_block")
    return states.withColumn("to_block", F.lead("from_block").over(order)).where("not removed").drop("removed")


def audit_proposals(tallied: DataFrame, votes: DataFrame, membership_events: DataFrame, spans: DataFrame) -> DataFrame:
    """Each proposal against the rule that 51 percent of the editors at its creation must say yes.

    The number of editors at a block is a running sum over the DAO's joins and leaves, so no proposal meets the whole
    list of editors.  A vote counts if its voter is among them.
    """
    daos = once_per_position(membership_events).groupBy(F.lower("plugin_address").alias("plugin_address")).agg(F.min(F.lower("dao_address")).alias("dao_address"))
    known = tallied.select(*PROPOSAL, "created_block", F.col("executed_block").isNotNull().alias("is_executed")).join(daos, "plugin_address", "left")
    joins = spans.select("dao_address", F.col("from_block").alias("block"), F.lit(1).alias("change"))
    leaves = spans.where("to_block is not null").select("dao_address", F.col("to_block").alias("block"), F.lit(-1).alias("change"))
    asked = known.where("dao_address is not null").select("dao_address", F.col("created_block").alias("block"), F.lit(0).alias("change"))
    steps = joins.union(leaves).union(asked).groupBy("dao_address", "block").agg(F.sum("change").alias("change"))
    sizes = steps.select("dao_address", F.col("block").alias("created_block"), F.sum("change").over(Window.partitionBy("dao_address").orderBy("block")).alias("editors"))
    cast = votes.select(*PROPOSAL, "voter", "vote_option").join(known.select(*PROPOSAL, "dao_address", "created_block"), list(PROPOSAL))
    held = spans.withColumnRenamed("dao_address", "dao").withColumn("is_editor", F.lit(True))
    entitled = (F.col("dao_address") == F.col("dao")) & (F.col("voter") == F.col("address")) & (F.col("from_block") <= F.col("created_block"))
    judged = cast.join(held, entitled & (F.col("to_block").isNull() | (F.col("to_block") > F.col("created_block"))), "left")
    mine = F.col("is_editor").isNotNull()
    counts = judged.groupBy(*PROPOSAL).agg(
        *[F.count_if(mine & (F.col("vote_option") == option)).alias(name) for name, option in (("yes_votes", "2"), ("no_votes", "3"), ("abstentions", "1"))],
        F.count_if(~mine).alias("outsiders"),
    )
    whole = known.join(sizes, ["dao_address", "created_block"], "left").join(counts, list(PROPOSAL), "left").fillna(0, ["editors", "yes_votes", "no_votes", "abstentions", "outsiders"])
    majority = (F.col("editors") > 0) & (F.col("yes_votes") * 100 >= F.col("editors") * 51)
    return whole.select(*PROPOSAL, "dao_address", "editors", "yes_votes", "no_votes", "abstentions", "outsiders", majority.alias("has_majority"), "is_executed")
