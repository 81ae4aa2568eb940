"""Combined conditions and cursor pages against plain Python over the graph tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from types import SimpleNamespace

from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import pages
from tessera.operators import pattern as P
from tessera.plans import graph_queries, knowledge_graph


def ids(rows):
    return sorted(r.id for r in rows.collect())


def test_conditions_combine(spark):
    values = [("a", "p", "s1", "Number", 5.0), ("a", "q", "s2", "String", None), ("b", "p", "s1", "Number", -1.0), ("c", "q", "s2", "String", None)]
    relations = [("a", S.TYPES, "t1", "s1"), ("a", S.TYPES, "t2", "s1"), ("b", S.TYPES, "t1", "s3"), ("d", "likes", "a", "s1"), ("d", "likes", "d", "s1")]
    graph = SimpleNamespace(
        entities=spark.createDataFrame([(i,) for i in "abcde"], "id string"),
        values=spark.createDataFrame(values, "entity_id string, property_id string, space_id string, data_type string, number double"),
        relations=spark.createDataFrame(relations, "from_entity_id string, type_id string, to_entity_id string, space_id string"),
    )
    find = lambda condition: ids(P.matching(graph, condition))
    assert find(P.has_value("p", F.col("number") > 0)) == ["a"] and find(~P.has_value()) == ["d", "e"]
    assert find(P.has_value("p") & ~P.has_value("q")) == ["b"] and find(P.has_value("q") | P.has_relation("likes")) == ["a", "c", "d"]
    assert find(P.has_relation("likes", incoming=True)) == ["a", "d"]
    assert find(P.types("contains", ["t1", "t2"])) == ["a"] and find(P.types("overlaps", ["t1", "t9"])) == ["a", "b"]
    assert find(P.types("contained_by", ["t1"]) & P.has_relation(S.TYPES)) == ["b"]
    assert find(P.spaces("contains", ["s1", "s2"])) == ["a"] and find(P.spaces("contained_by", ["s1", "s3"])) == ["b", "d", "e"]
    steps = P.neighbours(graph, P.has_value("p"), relation=F.col("type_id") == "likes")
    assert [tuple(r) for r in steps.collect()] == [("d", "a")]
    counts = P.summarise(P.neighbours(graph), graph.entities.select("id", F.col("id").alias("text")))
    assert [(r.id, r["rank"]) for r in P.ordered(counts, "neighbours", descending=True).orderBy("rank").collect()] == [("a", 1), ("d", 2), ("b", 3)]


def test_pattern_query_matches_plain_python(spark, medium):
    values, relations = knowledge_graph.build_values(spark, medium).collect(), knowledge_graph.build_relations(spark, medium).collect()
    names = {}
    for r in sorted((r for r in values if r.property_id == S.NAME), key=lambda r: r.space_id):
        names.setdefault(r.entity_id, r.value)
    edits = {(r.block_number, r.log_index): r.space_id for r in spark.read.parquet(f"{medium}/edits.parquet").select("block_number", "log_index", "space_id").collect()}
    busiest = min(Counter(edits.values()).items(), key=lambda x: (-x[1], x[0]))[0]
    here = {r.entity_id for r in values if r.space_id == busiest} | {r.from_entity_id for r in relations if r.space_id == busiest}
    positive = {r.entity_id for r in values if r.data_type == "Number" and r.number > 0}
    found = defaultdict(set)
    for r in relations:
        if r.type_id != S.TYPES and r.from_entity_id in positive and r.to_entity_id in here and names.get(r.to_entity_id) is not None:
            found[r.to_entity_id].add(r.from_entity_id)
    named = [(i, len(near), min((names[n] for n in near if names.get(n) is not None), key=str.encode, default=None)) for i, near in found.items()]
    order = sorted(named, key=lambda r: (r[2] is None, (r[2] or "").encode(), r[0]))
    expected = [(*r, k) for k, r in enumerate(order, 1)]
    assert [tuple(r) for r in graph_queries.query_graph(spark, medium).orderBy("rank").collect()] == expected and expected


def test_pages_link_forward_and_back(spark, tmp_path):
    keys = [(block, f"e{n}", "p", space) for block in (9, 7, 3) for n in range(4) for space in ("s1", "s2")]
    values = spark.createDataFrame([(*k, "v") for k in keys[::-1]], "updated_block long, entity_id string, property_id string, space_id string, value string")
    made = pages.write_pages(values, str(tmp_path / "pages"), size=5)
    borders = made.borders.orderBy("page").collect()
    assert [r.row_count for r in borders] == [5, 5, 5, 5, 4]
    assert [(r.has_previous, r.has_next) for r in borders] == [(False, True)] + [(True, True)] * 3 + [(True, False)]
    read = lambda rows: [tuple(r[c] for c in pages.KEY) for r in rows.collect()]
    for k, border in enumerate(borders):
        assert (tuple(border.first_row), tuple(border.last_row)) == (keys[5 * k], keys[: 5 * k + 5][-1])
        assert read(made.after(tuple(border.last_row), 5)) == keys[5 * k + 5 : 5 * k + 10]
        assert read(made.before(tuple(border.first_row), 7)) == keys[max(0, 5 * k - 7) : 5 * k]
    assert read(made.after((8, "", "", ""), 3)) == keys[8:11] and read(made.before((0, "", "", ""), 2)) == keys[-2:]
    assert pages.write_pages(values.limit(0), str(tmp_path / "none")).borders.count() == 0
