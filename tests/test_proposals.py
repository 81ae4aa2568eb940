"""Proposals against a replay of the events in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import proposals
from tessera.sources.chain_logs import topic0, uint_text


def test_numbers_of_256_bits_are_exact(spark):
    draw = random.Random(4)
    numbers = [0, 1, 2**64 - 1, 2**64, 10**18, 10**27, 2**256 - 1] + [draw.getrandbits(b) for b in range(1, 257, 9)]
    rows = spark.createDataFrame([(n.to_bytes(32, "big"), str(n)) for n in numbers] + [(b"short", None)], "word binary, text string")
    assert rows.where(~uint_text(F.col("word")).eqNullSafe(F.col("text"))).count() == 0


def replay(spark, folder):
    """Proposals, last votes and executions, read word by word."""
    names = {topic0(s): k for k, s in {
        "edits": "ProposalCreated(uint256,address,uint64,uint64,bytes,(address,uint256,bytes)[],uint256)",
        "member": "AddMemberProposalCreated(uint256,address,uint64,uint64,address,address)",
        "vote": "VoteCast(uint256,address,uint8,uint256)", "done": "ProposalExecuted(uint256)"}.items()}
    logs = {(r.block_number, r.log_index): r for r in spark.read.parquet(f"{folder}/voting_logs.parquet").collect()}
    created, votes, done = {}, {}, {}
    for at in sorted(logs):
        r = logs[at]
        kind, data = names.get(bytes(r.topics[0]).hex()) if r.topics else None, bytes(r.data)
        word = lambda i: int.from_bytes(data[32 * i : 32 * i + 32], "big")
        topics, least = {"edits": (3, 160), "member": (4, 96), "vote": (3, 64), "done": (2, 0)}.get(kind, (99, 0))
        if len(r.topics) != topics or len(data) < least:
            continue
        if kind == "edits" and any(word(i) + 32 > len(data) or word(i) + 32 + int.from_bytes(data[word(i) : word(i) + 32], "big") > len(data) for i in (2, 3)):
            continue
        key = (r.address.lower(), str(int.from_bytes(r.topics[1], "big")))
        if kind in ("edits", "member"):
            created.setdefault(key, ("0x" + bytes(r.topics[2]).hex()[24:], str(word(0)), str(word(1)), r.block_number))
        elif kind == "vote":
            votes.setdefault(key, {})["0x" + bytes(r.topics[2]).hex()[24:]] = word(0)
        else:
            done.setdefault(key, r.block_number)
    return created, votes, done


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_proposals_match_a_replay(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    created, votes, done = replay(spark, folder)
    expected = {
        (*key, *first, tuple((str(o), n) for o, n in sorted(Counter(votes.get(key, {}).values()).items())), len(votes.get(key, {})), done.get(key))
        for key, first in created.items()
    }
    rows = proposals.index_proposals(spark, folder).collect()
    got = {(r.plugin_address, r.proposal_id, r.creator, r.start_time, r.end_time, r.created_block, tuple(tuple(v) for v in r.votes), r.voters, r.executed_block) for r in rows}
    assert len(rows) == len(got) and got == expected

    events = {(r.block_number, r.log_index): r for r in spark.read.parquet(f"{folder}/membership_events.parquet").collect()}
    daos, changes = {}, []
    for r in events.values():
        daos.setdefault(r.plugin_address.lower(), set()).add(r.dao_address.lower())
        if "editor" in r.kind:
            changes += [(r.block_number, r.kind.endswith("removed"), r.dao_address.lower(), a.lower()) for a in r.addresses]
    audit = {(r.plugin_address, r.proposal_id): r for r in proposals.audit_proposals(spark, folder).collect()}
    assert set(audit) == set(created)
    for key, (*_, block) in created.items():
        dao, state = min(daos.get(key[0], {None}), key=str), {}
        for b, removed, d, a in sorted(changes):
            if d == dao and b <= block:
                state[a] = not removed
        editors = {a for a, held in state.items() if held}
        cast = votes.get(key, {})
        yes, no, abstain = (sum(v == o and a in editors for a, v in cast.items()) for o in (2, 3, 1))
        r = audit[key]
        assert (r.dao_address, r.editors, r.yes_votes, r.no_votes, r.abstentions) == (dao, len(editors), yes, no, abstain)
        assert r.outsiders == len(set(cast) - editors) and r.is_executed == (key in done)
        assert r.has_majority == (len(editors) > 0 and 100 * yes >= 51 * len(editors))
