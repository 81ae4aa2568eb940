"""Stored tables: whole versions, merges in place, and no answers from an older input."""

from __future__ import annotations

import shutil

from tessera.plans import knowledge_graph
from tessera.sources.store import TableStore


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    store, schema = TableStore(spark, str(tmp_path)), "k int, v string"
    store.write({"t": spark.createDataFrame([(k, "old") for k in range(50)], schema), "other": spark.createDataFrame([(1, "x")], schema)}, keys={"t": ["k"]})
    before = store._tables()["t"]["files"]
    store.merge("t", spark.createDataFrame([(3, "new"), (99, "new")], schema), spark.createDataFrame([(3,), (4,), (99,)], "k int"))
    after = store._tables()["t"]["files"]
    assert rows(store.read("t")) == sorted([(k, "old") for k in range(50) if k not in (3, 4)] + [(3, "new"), (99, "new")])
    assert 0 < sum(after.get(b) != path for b, path in before.items()) <= 3 and rows(store.read("other")) == [(1, "x")]


def test_tables_without_rows(spark, tmp_path):
    store, empty = TableStore(spark, str(tmp_path)), spark.createDataFrame([], "k int, v string")
    store.write({"t": empty, "u": empty}, keys={"t": ["k"]})
    assert rows(store.read("t")) == rows(store.read("u")) == []
    store.merge("t", spark.createDataFrame([(1, "a")], "k int, v string"), spark.createDataFrame([(1,)], "k int"))
    store.merge("t", empty, spark.createDataFrame([(1,)], "k int"))
    assert rows(store.read("t")) == []


def test_merged_values_equal_a_full_build(spark, small):
    merged, whole = (rows(job(spark, small).select("entity_id", "property_id", "space_id", "value", "updated_block")) for job in (knowledge_graph.incremental_values_merge, knowledge_graph.build_values))
    assert merged == whole and whole
