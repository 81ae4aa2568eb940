"""Pattern queries over the graph: conditions that callers combine, steps to neighbours, and an order.

A condition asks whether an entity has a value or a relation that passes a test.  Conditions combine with ``&``, ``|`` and
``~``.  However many a query has, its plan groups the values, the outgoing and the incoming relations once each, and every
test becomes one flag of that grouping.  No entity's rows are ever multiplied by another condition's.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.functions.ranking import positional_rank

VALUES, OUTGOING, INCOMING = "values", "outgoing", "incoming"


class Graph(Protocol):
    entities: DataFrame
    values: DataFrame
    relations: DataFrame


class Condition:
    """Tests of rows, each as (side, test), and how their flags combine."""

    def __init__(self, tests: list[tuple[str, Column]], combine: Callable[[list[Column]], Column]):
        self.tests, self.combine = tests, combine

    def _with(self, other: Condition, join: Callable[[Column, Column], Column]) -> Condition:
        n = len(self.tests)
        return Condition(self.tests + other.tests, lambda flags: join(self.combine(flags[:n]), other.combine(flags[n:])))

    def __and__(self, other: Condition) -> Condition:
        return self._with(other, lambda a, b: a & b)

    def __or__(self, other: Condition) -> Condition:
        return self._with(other, lambda a, b: a | b)

    def __invert__(self) -> Condition:
        return Condition(self.tests, lambda flags: ~self.combine(flags))


def _any(side: str, test: Column) -> Condition:
    return Condition([(side, test)], lambda flags: flags[0])


def has_value(property_id: str | None = None, test: Column | None = None) -> Condition:
    """A value, of one property or of any, that passes ``test`` on the columns of the value table.

    For example ``has_value(NAME, F.col("value").contains("river"))`` or ``has_value(test=F.col("number") > 100)``.
    """
    own = F.lit(True) if property_id is None else F.col("property_id") == property_id
    return _any(VALUES, own if test is None else own & test)


def has_relation(type_id: str | None = None, incoming: bool = False, test: Column | None = None) -> Condition:
    """A relation from the entity, or to it, of one type or of any, that passes ``test`` on its columns."""
    own = F.lit(True) if type_id is None else F.col("type_id") == type_id
    return _any(INCOMING if incoming else OUTGOING, own if test is None else own & test)


def _list(element: Callable[[Column | None], Condition], column: str, test: str, ids: list[str]) -> Condition:
    """``test`` of a list of ids against ``ids``: contains (all of them), overlaps (any) or contained_by (no others)."""
    if test == "contains":
        each = [element(F.col(column) == i) for i in ids]
        return Condition([t for c in each for t in c.tests], lambda flags: _all(each, flags))
    if test == "overlaps":
        return element(F.col(column).isin(ids))
    if test == "contained_by":
        return ~element(~F.col(column).isin(ids))
    raise ValueError(f"unknown list test: {test}")


def _all(conditions: list[Condition], flags: list[Column]) -> Column:
    met, at = F.lit(True), 0
    for c in conditions:
        met, at = met & c.combine(flags[at : at + len(c.tests)]), at + len(c.tests)
    return met


def types(test: str, ids: list[str]) -> Condition:
    """The entity's types, as its TYPES relations name them, against ``ids``."""
    return _list(lambda t: has_relation(S.TYPES, test=t), "to_entity_id", test, ids)


def spaces(test: str, ids: list[str]) -> Condition:
    """The spaces where the entity has a value or an outgoing relation, against ``ids``."""
    return _list(lambda t: has_value(test=t) | has_relation(test=t), "space_id", test, ids)


def matching(graph: Graph, condition: Condition) -> DataFrame:
    """(id) of the entities that meet ``condition``."""
    sides = {VALUES: (graph.values, "entity_id"), OUTGOING: (graph.relations, "from_entity_id"), INCOMING: (graph.relations, "to_entity_id")}
    found = graph.entities.select("id")
    for side, (table, key) in sides.items():
        tests = [(f"flag_{k}", test) for k, (s, test) in enumerate(condition.tests) if s == side]
        if tests:
            flags = table.groupBy(F.col(key).alias("id")).agg(*[F.bool_or(F.coalesce(test, F.lit(False))).alias(name) for name, test in tests])
            found = found.join(flags, "id", "left")
    flags = [F.coalesce(F.col(f"flag_{k}"), F.lit(False)) for k in range(len(condition.tests))]
    return found.where(condition.combine(flags)).select("id")


def neighbours(graph: Graph, condition: Condition | None = None, incoming: bool = False, relation: Column | None = None) -> DataFrame:
    """Distinct (id, neighbour) pairs over the relations that pass ``relation``; the neighbour must meet ``condition``.

    ``incoming`` steps against the relations: to the entities that point at ``id``.
    """
    own, other = ("to_entity_id", "from_entity_id") if incoming else ("from_entity_id", "to_entity_id")
    steps = graph.relations if relation is None else graph.relations.where(relation)
    pairs = steps.select(F.col(own).alias("id"), F.col(other).alias("neighbour")).where("id is not null and neighbour is not null").distinct()
    return pairs if condition is None else pairs.join(matching(graph, condition).toDF("neighbour"), "neighbour", "left_semi").select("id", "neighbour")


def summarise(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, neighbours, neighbour_text): the number of neighbours, and the smallest of their texts in ``texts`` (id, text)."""
    named = pairs.join(texts.select(F.col("id").alias("neighbour"), "text"), "neighbour", "left")
    return named.groupBy("id").agg(F.count("*").alias("neighbours"), F.min("text").alias("neighbour_text"))


def ordered(rows: DataFrame, by: str, descending: bool = False) -> DataFrame:
    """``rows`` with their ``rank`` by a column: an own value, a neighbour's, or the number of neighbours; then by id."""
    return positional_rank(rows, [F.desc_nulls_last(by) if descending else F.asc_nulls_last(by), F.asc("id")])
