"""Edit-log folding: explode, properties, entities, typing, values and relations."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from builders import (create_rel, declare, delete_rel, edit, edits_df, set_values, text, uid, unset_rel,
                      unset_values, update_rel, op)
from tessera.functions.validate import typed_columns
from tessera.operators import relations as R
from tessera.plans.graph import KnowledgeGraph
from tessera.sources.tables import read_table

SPACE = "space-a"


def graph(spark, rows):
    return KnowledgeGraph.from_edits(edits_df(spark, rows))


def test_one_edit_end_to_end(spark):
    ops = [
        set_values("e1", ("p1", "hello"), ("p2", "1")),
        set_values("e2", ("p2", "2")),
        unset_values("e2", "p2"),
        create_rel("r1", "e1", "t", "e3", "e4"),
        update_rel("r1", verified=True),
        create_rel("r2", "e1", "t", "e3", "e4"),
        delete_rel("r2"),
        declare("p1", 0),
        declare("p2", 1),
    ]
    g = graph(spark, [edit(10, 0, SPACE, ops)])
    assert g.entities.count() == 9
    assert g.properties.count() == 2
    vals = {(r.entity_id, r.property_id): r for r in g.values.collect()}
    assert len(vals) == 2
    assert vals[(text("e1"), text("p2"))].number == 1.0
    rels = g.relations.collect()
    assert [r.id for r in rels] == [text("r1")]
    assert rels[0].verified is True


# Own examples of the rules in tessera/functions/validate.py.
ACCEPTED = {
    "String": ["", "two\nlines\tand a tab\r", "Łódź 🌊"],
    "Number": ["7", "-0.5", "+3.", ".25", "6.02e23", "1E-7"],
    "Boolean": ["0", "1"],
    "Time": ["2021-03-04T05:06:07Z", "2021-03-04t05:06:07.25+02:00", "2021-03-04 05:06:07", "2021-03-04", "-86400"],
    "Point": ["3,4", " -1.5 2e1 ", "(3, 4)", "( 3 4 )", '{"x": 3, "y": -4.5}', ' {"label": "pier", "y": 1, "x": 2e2} '],
    "Relation": ["", "whatever"],
}
REJECTED = {
    "String": ["bell\x07", "\x85"],
    "Number": ["", " 7", "7 ", "0x10", "NaN", "1e", "1.2.3", "9e999", "-"],
    "Boolean": ["", "true", "01", " 1"],
    "Time": ["", "04.03.2021", "2021-02-30", "2021-03-04T05:06", "noon", "99999999999999999"],
    "Point": ["", "3", "3;4", "(3,4", "3,4)", "3,4,5", "{x:3,y:4}", '{"X":3,"Y":4}', '{"x":"3","y":4}', '{"x":3}', '{"x":3,"y":4} 5', "[3,4]"],
}


@pytest.mark.parametrize("dtype, accepted, rejected", [(t, ACCEPTED[t], REJECTED.get(t, [])) for t in ACCEPTED])
def test_value_validation(spark, dtype, accepted, rejected):
    rows = [(v, True) for v in accepted] + [(v, False) for v in rejected]
    df = spark.createDataFrame(rows, "value string, ok boolean")
    t = typed_columns(F.lit(dtype), F.col("value"))
    got = df.select("value", "ok", t["reject_reason"].alias("r")).collect()
    for r in got:
        assert (r.r is None) == r.ok, (dtype, r.value, r.r)


def test_typed_values_and_epoch_reading(spark):
    df = spark.createDataFrame([("2023",), ("2023-12-25 10:30:00",), ("(1.5 2.5)",)], "value string")
    t = typed_columns(F.lit("Time"), F.col("value"))
    ts = [r.t for r in df.select(t["time_ts"].alias("t")).collect()]
    assert str(ts[0]) == "1970-01-01 00:33:43"
    assert str(ts[1]) == "2023-12-25 10:30:00"
    p = typed_columns(F.lit("Point"), F.col("value"))
    r = df.select(p["point_x"].alias("x"), p["point_y"].alias("y")).collect()[2]
    assert (r.x, r.y) == (1.5, 2.5)


def test_number_reasons_in_order(spark):
    df = spark.createDataFrame([("",), ("1a",), ("1.2.3",), ("1e",), ("+",)], "value string")
    t = typed_columns(F.lit("Number"), F.col("value"))
    got = [r.r for r in df.select(t["reject_reason"].alias("r")).collect()]
    assert got == ["EmptyInput", "InvalidCharacters", "MultipleDecimalPoints", "ParseFailure", "ParseFailure"]


def test_property_rules(spark):
    rows = [
        edit(1, 0, SPACE, [declare("p", 0), declare("p", 1), declare("p", 2), declare("q", 9)]),
        edit(2, 0, SPACE, [declare("p", 0)]),
        edit(3, 0, SPACE, [set_values("e", ("late", "x")), declare("z", 0)]),
        edit(4, 0, SPACE, [declare("late", 0)]),
    ]
    g = graph(spark, rows)
    props = {r.id: r.data_type for r in g.properties.collect()}
    assert props[text("p")] == "Boolean"
    assert text("q") not in props
    reasons = {r.property_id: r.reject_reason for r in g.typed_values.collect()}
    assert reasons[text("late")] == "UnknownProperty"
    ents = {r.id for r in g.entities.collect()}
    assert {text("e"), text("late")} <= ents


def test_value_rules(spark):
    bad_lang = b"\xff\xfe"
    rows = [
        edit(1, 0, "s1", [declare("p", 1), declare("t", 0), set_values("e", ("p", "1"), ("t", "hi", bad_lang))]),
        edit(2, 0, "s1", [set_values("e", ("p", "oops"))]),
        edit(2, 1, "s2", [set_values("e", ("p", "5"))]),
        edit(3, 0, "s1", [set_values("f", ("p", "1")), unset_values("f", "p")]),
        edit(4, 0, "s1", [unset_values("g", "p"), set_values("g", ("p", "7"))]),
    ]
    g = graph(spark, rows)
    vals = {(r.entity_id, r.property_id, r.space_id): r for r in g.values.collect()}
    assert vals[(text("e"), text("p"), "s1")].number == 1.0
    assert vals[(text("e"), text("p"), "s2")].number == 5.0
    assert vals[(text("e"), text("t"), "s1")].language is None
    assert (text("f"), text("p"), "s1") not in vals
    assert vals[(text("g"), text("p"), "s1")].number == 7.0


def test_landed_copies_do_not_change_tables(spark):
    rows = [
        edit(1, 0, SPACE, [declare("p", 0), set_values("e", ("p", "a")), create_rel("r", "e", "t", "a", "b", position="x")]),
        edit(2, 0, SPACE, [update_rel("r", position="y"), set_values("e", ("p", "b"))]),
    ]
    once = graph(spark, rows)
    twice = graph(spark, rows + rows[::-1])
    for name in ("entities", "properties", "values", "relations"):
        a = sorted(map(tuple, getattr(once, name).collect()))
        b = sorted(map(tuple, getattr(twice, name).collect()))
        assert a == b, name


# ----------------------------------------------------------------- relations

def _rel_ops(kind):
    if kind == "C":
        return create_rel("r", "own", "t", "a", "b", position="p1", verified=True, from_space=uid("fs"))
    if kind == "U":
        return update_rel("r", position="p2")
    if kind == "N":
        return unset_rel("r", "verified", "from_space")
    return delete_rel("r")


EXPECTED_PAIR = {
    # (first, second) -> (change, position, verified, from_space set?)
    ("C", "C"): ("CREATE", "p1", True, True),
    ("C", "U"): ("CREATE", "p2", True, True),
    ("C", "N"): ("CREATE", "p1", None, False),
    ("C", "D"): ("DELETE", None, None, False),
    ("U", "C"): ("CREATE", "p1", True, True),
    ("U", "U"): ("UPDATE", "p2", None, False),
    ("U", "N"): ("UPDATE", "p2", None, False),
    ("U", "D"): ("DELETE", None, None, False),
    ("N", "C"): ("CREATE", "p1", True, True),
    ("N", "U"): ("UPDATE", "p2", None, False),
    ("N", "N"): ("UNSET", None, None, False),
    ("N", "D"): ("DELETE", None, None, False),
    ("D", "C"): ("CREATE", "p1", True, True),
    ("D", "U"): ("UPDATE", "p2", None, False),
    ("D", "N"): ("DELETE", None, None, False),
    ("D", "D"): ("DELETE", None, None, False),
}


def test_all_sixteen_in_edit_transitions(spark):
    rows = []
    for i, (a, b) in enumerate(itertools.product("CUND", repeat=2)):
        rows.append(edit(100 + i, 0, SPACE, [_rel_ops(a), _rel_ops(b)]))
    g = graph(spark, rows)
    got = {r.block_number: r for r in g.relation_changes.collect()}
    for i, pair in enumerate(itertools.product("CUND", repeat=2)):
        change, pos, ver, fs = EXPECTED_PAIR[pair]
        r = got[100 + i]
        assert r.change == change, pair
        assert r.position == pos, pair
        assert r.verified == ver, pair
        assert (r.from_space_id is not None) == fs, pair


def _live(spark, rows):
    return {r.id: r for r in graph(spark, rows).relations.collect()}


def test_cross_edit_relation_rules(spark):
    base = edit(1, 0, "s1", [create_rel("r", "own", "t", "a", "b", position="a")])
    # Create again with another target and no position: old target, null position.
    live = _live(spark, [base, edit(2, 0, "s1", [create_rel("r", "own", "t", "a", "c")])])
    assert live[text("r")].to_entity_id == text("b") and live[text("r")].position is None
    # Delete from another space: still live.
    live = _live(spark, [base, edit(2, 0, "s2", [delete_rel("r")])])
    assert text("r") in live
    # Delete, then update position in one edit: live at b.
    live = _live(spark, [base, edit(2, 0, "s1", [delete_rel("r"), update_rel("r", position="b")])])
    assert live[text("r")].position == "b"
    # Update position, then unset position in one edit: still a.
    live = _live(spark, [base, edit(2, 0, "s1", [update_rel("r", position="b"), unset_rel("r", "position")])])
    assert live[text("r")].position == "a"
    # Delete then create in one edit keeps the old target; in two edits the new one.
    live = _live(spark, [base, edit(2, 0, "s1", [delete_rel("r"), create_rel("r", "own", "t", "a", "c")])])
    assert live[text("r")].to_entity_id == text("b")
    live = _live(spark, [base, edit(2, 0, "s1", [delete_rel("r")]), edit(3, 0, "s1", [create_rel("r", "own", "t", "a", "c")])])
    assert live[text("r")].to_entity_id == text("c")
    # Update and unset of a missing id do nothing.
    live = _live(spark, [edit(1, 0, "s1", [update_rel("z", position="q")]), edit(2, 0, "s1", [unset_rel("z", "position")])])
    assert live == {}


def sequential_relations(op_rows):
    """Replay accepted relation ops edit by edit, op by op: the plain sequential definition."""
    hints = R.HINTS
    edits = {}
    for r in op_rows:
        edits.setdefault((r["block_number"], r["log_index"]), {}).setdefault(r["id"], {})[r["op_index"]] = r
    table = {}
    for pos in sorted(edits):
        for rid, by_index in edits[pos].items():
            acc = None
            for i in sorted(by_index):
                x = by_index[i]
                k = x["kind"]
                if acc is None or k in ("CREATE_RELATION", "DELETE_RELATION"):
                    acc = dict(x)
                elif k == "UPDATE_RELATION":
                    if acc["kind"] in ("CREATE_RELATION", "UPDATE_RELATION"):
                        acc = dict(acc, **{h: x[h] if x[h] is not None else acc[h] for h in hints})
                    else:
                        acc = dict(x)
                else:
                    flags = set(x["unset_fields"] or [])
                    if acc["kind"] in ("CREATE_RELATION", "UPDATE_RELATION"):
                        acc = dict(acc, **{h: None if n in flags else acc[h] for h, n in zip(hints, R.UNSET_NAMES)})
                    elif acc["kind"] == "UNSET_RELATION_FIELDS":
                        acc = dict(x)
            row = table.get(rid)
            k = acc["kind"]
            if k == "CREATE_RELATION":
                if row is None:
                    table[rid] = dict({c: acc[c] for c in R.CORE}, **{h: acc[h] for h in hints}, space_id=acc["space_id"])
                else:
                    row.update({h: acc[h] for h in hints})
            elif k == "UPDATE_RELATION" and row is not None:
                row.update({h: acc[h] for h in hints if acc[h] is not None})
            elif k == "UNSET_RELATION_FIELDS" and row is not None:
                flags = set(acc["unset_fields"] or [])
                row.update({h: None for h, n in zip(hints, R.UNSET_NAMES) if n in flags})
            elif k == "DELETE_RELATION" and row is not None and row["space_id"] == acc["space_id"]:
                del table[rid]
    return table


@pytest.mark.parametrize("widths", [(4096,), (), (16, 1024)])
def test_relation_fold_equals_sequential_replay(spark, medium, widths):
    g = KnowledgeGraph.from_edits(read_table(spark, medium, "edits"))
    rel_ops = g.ops.where(F.col("reject_reason").isNull() & F.col("kind").isin(*R.RELATION_KINDS)).dropDuplicates(
        ["block_number", "log_index", "op_index"])
    expected = sequential_relations([r.asDict() for r in rel_ops.collect()])
    got = {r.id: r.asDict() for r in R.build_relations(g.relation_changes, bucket_blocks=widths).collect()}
    assert set(got) == set(expected)
    for rid, row in expected.items():
        for c, v in row.items():
            assert got[rid][c] == v, (rid, c)


def test_relation_fold_seeded_from_current_state(spark, medium):
    edits = read_table(spark, medium, "edits")
    cut = 44_000_000
    full = KnowledgeGraph.from_edits(edits).relations
    early = KnowledgeGraph.from_edits(edits.where(F.col("block_number") < cut)).relations
    late_changes = KnowledgeGraph.from_edits(edits.where(F.col("block_number") >= cut)).relation_changes
    merged = R.build_relations(late_changes, current=early)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.select(*merged.columns).collect()))


def test_bad_ids(spark):
    rows = [edit(1, 0, SPACE, [
        op("CREATE_RELATION", id=uid("r"), entity=uid("own"), type=b"\x01" * 15, from_entity=uid("a"), to_entity=uid("b")),
        op("UPDATE_ENTITY", id=b"\x02" * 17, values=[(uid("p"), "x", None, None)]),
        op("NOT_A_KIND", id=uid("k")),
        set_values("e", (b"\x03" * 15, "bad property"), ("p", "ok")),
        create_rel("r2", "own2", "t2", "a2", "b2", from_space=b"\x04" * 3),
    ])]
    g = graph(spark, rows)
    reasons = {r.op_index: r.reject_reason for r in g.ops.collect()}
    assert reasons == {0: "InvalidId", 1: "InvalidId", 2: "UnknownKind", 3: None, 4: None}
    touched = {r.id for r in g.entities.collect()}
    # The create stops at the malformed type: id and own entity only.
    assert {text("r"), text("own")} <= touched and text("a") not in touched
    assert text("p") in touched
    assert [r.property_id for r in g.value_ops.collect()] == [text("p")]
    rels = {r.id: r for r in g.relations.collect()}
    assert rels[text("r2")].from_space_id is None


def test_values_are_checked_once(spark):
    typed = graph(spark, [edit(1, 0, SPACE, [declare("p1", 1), set_values("e1", ("p1", "7"))])]).typed_values
    accepted = typed.where("reject_reason is null").select("number", "boolean", "time_ts", "point_x")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("UnknownProperty") == 1
    assert [r.number for r in accepted.collect()] == [7.0]
