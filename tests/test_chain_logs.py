"""Raw governance log decoding on hand-built logs, well-formed and broken."""

from __future__ import annotations

import datetime as dt

from tessera.sources import chain_logs as C

# Made-up addresses and proposal data, for the test only.
DAO = "0x" + "11" * 20
PLUGIN = "0x" + "22" * 20
ALICE = "0x" + "a1" * 20
BOB = "0x" + "b2" * 20
AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "block_number long, log_index int, block_time timestamp, address string, topics array<binary>, data binary"


def word(n: int) -> bytes:
    return n.to_bytes(32, "big")


def addr(a: str) -> bytes:
    return bytes(12) + bytes.fromhex(a[2:])


def dyn(b: bytes) -> bytes:
    return word(len(b)) + b + bytes(-len(b) % 32)


def topic(sig: str) -> bytes:
    return bytes.fromhex(C.topic0(sig))


def logs(spark, rows):
    return spark.createDataFrame([(b, i, AT, a, t, d) for b, i, a, t, d in rows], SCHEMA)


def test_membership_and_space_events(spark):
    editors = word(64) + word(2) + addr(ALICE) + addr(BOB)
    rows = [
        (1, 0, PLUGIN, [topic("EditorsAdded(address,address[])")], addr(DAO) + editors),
        (1, 1, PLUGIN, [topic("MemberAdded(address,address)")], addr(DAO) + addr(ALICE)),
        (1, 1, PLUGIN, [topic("MemberAdded(address,address)")], addr(DAO) + addr(ALICE)),  # landed twice
        (2, 0, PLUGIN, [topic("EditorRemoved(address,address)")], addr(DAO)),  # head too short
        (2, 1, PLUGIN, [topic("EditorsAdded(address,address[])")], addr(DAO) + word(64) + word(9)),  # length past the end
        (2, 2, PLUGIN, [topic("EditorsAdded(address,address[])")], addr(DAO) + word(64) + word(0)),  # no editors
        (3, 0, PLUGIN, [topic("Transfer(address,address,uint256)")], addr(DAO) + addr(BOB)),  # other event
    ]
    got = {(r.block_number, r.log_index): r for r in C.extract_membership_events(logs(spark, rows)).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0), (2, 1), (2, 2)}
    assert got[(1, 0)].addresses == [ALICE, BOB] and got[(1, 0)].kind == "initial_editors_added"
    assert got[(1, 1)].addresses == [ALICE] and got[(1, 1)].dao_address == DAO and got[(1, 1)].plugin_address == PLUGIN
    assert got[(2, 0)].reject_reason == "MalformedLog" and got[(2, 0)].addresses is None
    assert got[(2, 1)].reject_reason == "MalformedLog"
    assert got[(2, 2)].addresses == [] and got[(2, 2)].reject_reason is None

    space = [
        (5, 0, PLUGIN, [topic("GeoGovernancePluginsCreated(address,address,address)")], addr(DAO) + addr(ALICE) + addr(BOB)),
        (5, 1, PLUGIN, [topic("SubspaceAccepted(address,address)")], addr(DAO) + word(0)),
    ]
    got = {r.log_index: r for r in C.extract_space_events(logs(spark, space)).collect()}
    assert (got[0].main_voting_address, got[0].member_access_address, got[0].plugin_address) == (ALICE, BOB, PLUGIN)
    assert got[1].kind == "subspace_added" and got[1].subspace_address is None and got[1].reject_reason is None


def test_edit_publication(spark):
    uri = b"ipfs://bafy-made-up-" + b"x" * 40
    data = addr(DAO) + word(96) + word(96 + len(dyn(uri))) + dyn(uri) + dyn(b"\x01\x02")
    rows = [(7, 3, PLUGIN, [topic("EditsPublished(address,string,bytes)")], data),
            (7, 4, PLUGIN, [topic("EditsPublished(address,string,bytes)")], data[:100])]
    got = {r.log_index: r for r in C.extract_edit_publications(logs(spark, rows)).collect()}
    assert got[3].content_uri == uri.decode() and got[3].metadata == b"\x01\x02" and got[3].dao_address == DAO
    assert got[4].reject_reason == "MalformedLog" and got[4].content_uri is None


def test_proposal_events(spark):
    created_sig = "ProposalCreated(uint256,address,uint64,uint64,bytes,(address,uint256,bytes)[],uint256)"
    meta = b"made-up proposal metadata"
    head = word(100) + word(200) + word(32 * 5) + word(32 * 5 + len(dyn(meta))) + word(0)
    created = head + dyn(meta) + word(0)
    rows = [
        (9, 0, PLUGIN, [topic(created_sig), word(7), addr(ALICE)], created),
        (9, 1, PLUGIN, [topic("VoteCast(uint256,address,uint8,uint256)"), word(7), addr(BOB)], word(2) + word(12345)),
        (9, 2, PLUGIN, [topic("ProposalExecuted(uint256)"), word(7)], b""),
        (9, 3, PLUGIN, [topic("ProposalExecuted(uint256)")], b""),  # proposal id topic missing
    ]
    got = {r.log_index: r for r in C.extract_proposal_events(logs(spark, rows)).collect()}
    assert (got[0].kind, got[0].proposal_id, got[0].actor, got[0].start_time, got[0].end_time, got[0].metadata) == (
        "proposal_created", "7", ALICE, "100", "200", meta)
    assert (got[1].vote_option, got[1].voting_power, got[1].actor) == ("2", "12345", BOB)
    assert got[2].kind == "proposal_executed" and got[2].proposal_id == "7" and got[2].reject_reason is None
    assert got[3].reject_reason == "MalformedLog"
