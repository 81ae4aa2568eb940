"""Decoding raw governance chain logs into event rows.

A raw log has the chain position (``block_number``, ``log_index``,
``block_time``), the emitting contract ``address``, ``topics`` (32-byte
words; the first is the Keccak-256 of the event signature) and ABI-encoded
``data``.  Each decoder keeps the logs whose first topic names one of its
events and reads the event's fields out of ``data`` with column
expressions, so decoding stays in whole-stage code generation and runs
where the logs are.

ABI layout used here: the head holds one 32-byte word per argument.  An
``address`` is the low 20 bytes of its word (all zero: none); a ``uint`` a
big-endian word.
A dynamic argument (``string``, ``bytes``, ``address[]``) has an offset in
its head word, pointing at a length word followed by the content.  A log
too short for its head, or with an offset or length past its end, keeps
its position and gets ``reject_reason`` ``MalformedLog`` instead of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keccak import keccak256
from tessera.sources.tables import once_per_position

# Event signatures of the space, plugin-setup, membership and voting contracts, with the kind each one decodes to.
SPACE_EVENTS = {
    "GeoSpacePluginCreated(address,address)": "space_created",
    "GeoGovernancePluginsCreated(address,address,address)": "governance_plugin_created",
    "GeoPersonalAdminPluginCreated(address,address,address)": "personal_plugin_created",
    "SuccessorSpaceCreated(address,address)": "successor_space_created",
    "SubspaceAccepted(address,address)": "subspace_added",
    "SubspaceRemoved(address,address)": "subspace_removed",
}
MEMBERSHIP_EVENTS = {
    "EditorsAdded(address,address[])": "initial_editors_added",
    "MemberAdded(address,address)": "member_added",
    "MemberRemoved(address,address)": "member_removed",
    "EditorAdded(address,address)": "editor_added",
    "EditorRemoved(address,address)": "editor_removed",
}
PUBLICATION_EVENTS = {
    "EditsPublished(address,string,bytes)": "edits_published",
}
PROPOSAL_EVENTS = {
    "ProposalCreated(uint256,address,uint64,uint64,bytes,(address,uint256,bytes)[],uint256)": "proposal_created",
    "AddMemberProposalCreated(uint256,address,uint64,uint64,address,address)": "add_member_proposal_created",
    "VoteCast(uint256,address,uint8,uint256)": "vote_cast",
    "ProposalExecuted(uint256)": "proposal_executed",
}
POSITION_COLUMNS = ("block_number", "log_index", "block_time")
SPACE_COLUMNS = ("space_address", "plugin_address", "main_voting_address", "member_access_address",
                 "personal_admin_address", "initial_editor", "predecessor_space", "subspace_address")


def topic0(signature: str) -> str:
    """The first topic of an event, as lower-case hex without prefix."""
    return keccak256(signature.encode("ascii")).hex()


def _kinds(spark: SparkSession, events: dict) -> DataFrame:
    return spark.createDataFrame([(topic0(sig), kind) for sig, kind in events.items()], "topic0 string, kind string")


def _matched(logs: DataFrame, events: dict) -> DataFrame:
    """Logs whose first topic is one of ``events``, each position once, with their ``kind``.

    The event table is a handful of constants, broadcast for the join.
    """
    kinds = _kinds(logs.sparkSession, events)
    t0 = F.lower(F.hex(F.element_at(F.col("topics"), 1)))
    keyed = logs.where(F.size("topics") >= 1).withColumn("topic0", t0)
    return once_per_position(keyed.join(F.broadcast(kinds), "topic0")).drop("topic0")


def _word(i: int | Column) -> Column:
    """1-based start of head word ``i``."""
    return F.lit(32 * i + 1) if isinstance(i, int) else i * F.lit(32) + F.lit(1)


ZERO_ADDRESS = "0x" + "0" * 40


def _address_at(data: Column, start: Column) -> Column:
    """The address in the word at ``start``; the zero address (no address) reads as null."""
    a = F.concat(F.lit("0x"), F.lower(F.hex(F.substring(data, start + F.lit(12), F.lit(20)))))
    return F.when(a != F.lit(ZERO_ADDRESS), a)


def address_arg(data: Column, i: int) -> Column:
    """Head word ``i`` read as an address."""
    return _address_at(data, _word(i))


def uint_arg(data: Column, start: Column) -> Column:
    """A 32-byte word as a long when its top 24 bytes are zero, else null."""
    word = F.hex(F.substring(data, start, F.lit(32)))
    small = F.substring(word, 1, 48) == F.lit("0" * 48)
    return F.when(small & (F.length(word) == 64), F.conv(F.substring(word, 49, 16), 16, 10).try_cast("long"))


def uint_text(word: Column) -> Column:
    """A 32-byte word as exact decimal text.

    Numbers of up to 64 bits are converted at once.  Larger ones are built from 32-bit pieces as digits of base 10^9.
    """
    short = F.conv(F.hex(F.substring(word, 25, 8)), 16, 10)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.hex(F.substring(word, 4 * i + 1, F.lit(4))), 16, 10).cast("long"))

    def shifted(digits: Column, piece: Column) -> Column:
        start = F.struct(piece.alias("carry"), F.array().cast("array<bigint>").alias("digits"))

        def step(state: Column, digit: Column) -> Column:
            total = digit * F.lit(1 << 32) + state["carry"]
            return F.struct(F.call_function("div", total, F.lit(10**9)).alias("carry"), F.array_append(state["digits"], total % F.lit(10**9)).alias("digits"))

        return F.aggregate(digits, start, step, lambda state: state["digits"])

    digits = F.aggregate(pieces, F.array_repeat(F.lit(0).cast("bigint"), 9), shifted)
    long = F.array_join(F.transform(F.reverse(digits), lambda d: F.lpad(d.cast("string"), 9, "0")), "")
    whole = F.length(word) == 32
    return F.when(whole & (F.hex(F.substring(word, 1, 24)) == "0" * 48), short).when(whole, F.regexp_replace(long, "^0+", ""))


def _dynamic(data: Column, i: int) -> tuple[Column, Column]:
    """(1-based start of the content, length) of the dynamic argument in head word ``i``; null when out of range."""
    offset = uint_arg(data, _word(i))
    size = F.length(data).cast("long")
    length = F.when(offset + F.lit(32) <= size, uint_arg(data, offset + F.lit(1)))
    ok = length.isNotNull() & (offset + F.lit(32) + length * F.lit(1) <= size)
    return F.when(ok, offset + F.lit(33)), F.when(ok, length)


def bytes_arg(data: Column, i: int) -> Column:
    start, length = _dynamic(data, i)
    return F.when(start.isNotNull(), F.substring(data, start.cast("int"), length.cast("int")))


def string_arg(data: Column, i: int) -> Column:
    return bytes_arg(data, i).cast("string")


def address_array_arg(data: Column, i: int) -> Column:
    """Head word ``i`` as an ``address[]``: the length word counts 32-byte elements."""
    offset = uint_arg(data, _word(i))
    size = F.length(data).cast("long")
    n = F.when(offset + F.lit(32) <= size, uint_arg(data, offset + F.lit(1)))
    ok = n.isNotNull() & (offset + F.lit(32) + n * F.lit(32) <= size)
    first = offset + F.lit(33)
    return F.when(ok, F.transform(
        F.slice(F.sequence(F.lit(0).cast("long"), n), 1, n.cast("int")),  # a sequence up to n - 1 would count down for none
        lambda k: _address_at(data, (first + k * F.lit(32)).cast("int")),
    ))


def _head_fits(data: Column, words: int) -> Column:
    return F.length(data) >= F.lit(32 * words)


def extract_space_events(logs: DataFrame) -> DataFrame:
    """Space creations, plugin setups, successors and subspace changes, in the shape of the space event log.

    The emitting contract is kept as ``emitter``; for governance plugins it
    is also the ``plugin_address`` (the setup contract that installed them).
    """
    m = _matched(logs, SPACE_EVENTS)
    data, kind = F.col("data"), F.col("kind")
    heads = {"governance_plugin_created": 3, "personal_plugin_created": 3}
    need = F.lit(2)
    for k, w in heads.items():
        need = F.when(kind == k, F.lit(w)).otherwise(need)
    fits = F.length(data) >= need * F.lit(32)

    def on(kinds, value):
        return F.when(fits & kind.isin(*kinds), value)

    cols = {
        "space_address": on(["space_created"], address_arg(data, 1)),
        "plugin_address": on(["governance_plugin_created"], F.lower(F.col("address"))),
        "main_voting_address": on(["governance_plugin_created"], address_arg(data, 1)),
        "member_access_address": on(["governance_plugin_created"], address_arg(data, 2)),
        "personal_admin_address": on(["personal_plugin_created"], address_arg(data, 1)),
        "initial_editor": on(["personal_plugin_created"], address_arg(data, 2)),
        "predecessor_space": on(["successor_space_created"], address_arg(data, 1)),
        "subspace_address": on(["subspace_added", "subspace_removed"], address_arg(data, 1)),
    }
    return m.select(
        *POSITION_COLUMNS, "kind", F.when(fits, address_arg(data, 0)).alias("dao_address"),
        *[c.alias(n) for n, c in cols.items()],
        F.lower(F.col("address")).alias("emitter"),
        F.when(~fits, F.lit("MalformedLog")).alias("reject_reason"),
    )


def extract_membership_events(logs: DataFrame) -> DataFrame:
    """Initial editors, member and editor adds and removes, with the plugin that emitted them."""
    m = _matched(logs, MEMBERSHIP_EVENTS)
    data = F.col("data")
    single = F.array(address_arg(data, 1))
    addresses = F.when(F.col("kind") == "initial_editors_added", address_array_arg(data, 1)).otherwise(
        F.when(_head_fits(data, 2), single))
    ok = _head_fits(data, 2) & addresses.isNotNull()
    return m.select(
        *POSITION_COLUMNS, "kind", F.when(ok, address_arg(data, 0)).alias("dao_address"),
        F.lower(F.col("address")).alias("plugin_address"),
        F.when(ok, addresses).alias("addresses"),
        F.when(~ok, F.lit("MalformedLog")).alias("reject_reason"),
    )


def extract_edit_publications(logs: DataFrame) -> DataFrame:
    """Content uri, DAO and plugin of each published edit, with the raw edit metadata."""
    m = _matched(logs, PUBLICATION_EVENTS)
    data = F.col("data")
    uri, meta = string_arg(data, 1), bytes_arg(data, 2)
    ok = _head_fits(data, 3) & uri.isNotNull() & meta.isNotNull()
    return m.select(
        *POSITION_COLUMNS,
        F.when(ok, uri).alias("content_uri"),
        F.when(ok, address_arg(data, 0)).alias("dao_address"),
        F.lower(F.col("address")).alias("plugin_address"),
        F.when(ok, meta).alias("metadata"),
        F.when(~ok, F.lit("MalformedLog")).alias("reject_reason"),
    )


def extract_proposal_events(logs: DataFrame) -> DataFrame:
    """Proposal created, vote cast and proposal executed events of the voting plugins.

    The proposal id and the creator or voter are indexed topics, and so is the new member of a member proposal.  Times,
    the vote option and the voting power are in ``data``.  All numbers are exact decimal text, as they may take 256 bits.
    A log with other topics, or with data that end too early, gets a reject reason instead of values.
    """
    m = _matched(logs, PROPOSAL_EVENTS)
    data, kind, topics = F.col("data"), F.col("kind"), F.size("topics")

    def topic(i: int) -> Column:
        return F.get("topics", F.lit(i))

    def address(word: Column) -> Column:
        return F.concat(F.lit("0x"), F.lower(F.hex(F.substring(word, 13, 20))))

    def number(i: int) -> Column:
        return uint_text(F.substring(data, 32 * i + 1, 32))

    edits = (kind == "proposal_created") & (topics == 3) & _head_fits(data, 5) & _dynamic(data, 2)[0].isNotNull() & _dynamic(data, 3)[0].isNotNull()
    member = (kind == "add_member_proposal_created") & (topics == 4) & _head_fits(data, 3)
    vote = (kind == "vote_cast") & (topics == 3) & _head_fits(data, 2)
    ok = edits | member | vote | ((kind == "proposal_executed") & (topics == 2))
    return m.select(
        *POSITION_COLUMNS, "kind",
        F.lower(F.col("address")).alias("plugin_address"),
        F.when(ok, uint_text(topic(1))).alias("proposal_id"),
        F.when(edits | member | vote, address(topic(2))).alias("actor"),
        F.when(edits | member, number(0)).alias("start_time"),
        F.when(edits | member, number(1)).alias("end_time"),
        F.when(edits, bytes_arg(data, 2)).alias("metadata"),
        F.when(member, address(topic(3))).alias("member"),
        F.when(member, address(F.substring(data, 65, 32))).alias("dao_address"),
        F.when(vote, number(0)).alias("vote_option"),
        F.when(vote, number(1)).alias("voting_power"),
        F.when(~ok, F.lit("MalformedLog")).alias("reject_reason"),
    )
