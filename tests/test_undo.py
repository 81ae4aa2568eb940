"""Undo signals: which rows they take back, and what finding these rows costs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import undo as U


def test_rows_meet_the_lowest_later_signal(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in (None, *range(0, 40, 3)) for b in (None, 1, 5, 9))]
    signals = [(3, 4), (3, 8), (12, 0), (20, 7), (33, 5), (None, 0), (39, None)]
    log = spark.createDataFrame(rows, "id int, arrival long, block_number long")
    undos = spark.createDataFrame(signals, "arrival long, last_valid_block long")
    kept = {i for i, a, b in rows if None in (a, b) or not any(None not in (s, v) and s > a and v < b for s, v in signals)}
    for ranges in (1, 3, 100):
        assert {r.id for r in U.surviving_rows(log, undos, ranges).collect()} == kept


def test_rows_are_not_compared_with_every_signal(spark):
    log = spark.range(100).select(F.col("id").alias("arrival"), F.col("id").alias("block_number"))
    undos = log.select("arrival", F.col("block_number").alias("last_valid_block"))
    plan = U.surviving_rows(log, undos)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
