"""Trigram search: the scoring rules and the prefix-filtered bulk join against brute force."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import search as SE
from tessera.operators.query import entity_labels
from tessera.plans.graph import load_graph


def grams(text):
    out = set()
    for w in re.findall(r"[^\W_]+", (text or "").lower()):
        p = "  " + w + " "
        out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def sim(a, b):
    u = len(a | b)
    return float(np.float32(len(a & b) / u)) if u else 0.0


def test_trigram_rules(spark):
    labels = spark.createDataFrame(
        [("e1", "Cat", None), ("e2", None, "cat"), ("e3", "cats", None), ("e4", "dog", None), ("e5", "catalogue", None)],
        "id string, name string, description string",
    )
    got = {r.id: r.score for r in SE.search_entities(labels, "cat").collect()}
    assert got == {"e1": 2.0, "e2": 1.5, "e3": 1.0}
    assert [r.g for r in spark.range(1).select(F.explode(SE.trigrams(F.lit("cat"))).alias("g")).collect()] == ["  c", " ca", "cat", "at "]
    low = {r.id for r in SE.search_entities(labels, "cat", threshold=0.1).collect()}
    assert "e5" not in low


def test_float_threshold(spark):
    # 7 shared of 10 is 0.7 in single precision, which is below 0.7 as a double.
    labels = spark.createDataFrame([("a", "abcdefgh", None)], "id string, name string, description string")
    s = sim(grams("abcdefgh"), grams("abcdef"))
    got = SE.search_entities(labels, "abcdef", threshold=s).collect()
    assert len(got) == 1


def test_bulk_matches_brute_force(spark, medium):
    g = load_graph(spark, medium)
    labels = entity_labels(g.entities, g.values)
    rows = labels.collect()
    got = {(r.query, r.id): (r.score, r.rank) for r in SE.search_entities_bulk(labels, SE.name_words(labels)).collect()}
    words = sorted({w for r in rows if r.name for w in re.findall(r"[^\W\d_]+", r.name.lower())})
    texts = [(r.id, 2.0, grams(r.name)) for r in rows if r.name is not None] + [(r.id, 1.5, grams(r.description)) for r in rows if r.description is not None]
    expected = {}
    for q in words:
        qg = grams(q)
        best = {}
        for i, w, tg in texts:
            s = sim(qg, tg)
            if s >= float(np.float32(0.3)) and tg:
                best[i] = max(best.get(i, 0.0), s * w)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for pos, (i, sc) in enumerate(ranked, 1):
            expected[(q, i)] = (sc, pos)
    assert set(got) == set(expected)
    for key, (sc, pos) in expected.items():
        assert abs(got[key][0] - sc) < 1e-9 and got[key][1] == pos, key


def test_bulk_search_compares_equal_names_once(spark):
    # 3,000 entities share a name; one bears it as its description too, and one bears a closer name.
    labels = spark.range(3000).select(F.format_string("e%04d", "id").alias("id"), F.lit("river bank").alias("name"),
                                      F.when(F.col("id") == 2999, "river").alias("description"))
    labels = labels.unionByName(spark.createDataFrame([("x1", "rivers", None), ("x2", None, "bank river")], "id string, name string, description string"))
    queries = spark.createDataFrame([("river",), ("bank",), ("none",)], "query string")
    got = [(r.query, r.id, r["rank"]) for r in SE.search_entities_bulk(labels, queries).orderBy("query", "rank").collect()]
    names = [f"e{i:04d}" for i in range(5)]
    assert got == [("bank", i, n) for n, i in enumerate(names, 1)] + [("river", i, n) for n, i in enumerate(["e2999", "x1", *names[:3]], 1)]
    assert SE.distinct_texts(labels, 5).count() == 4
