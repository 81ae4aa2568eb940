"""The knowledge graph built from the edit log, as a bundle of lazy DataFrames."""

from __future__ import annotations

import hashlib
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import edits as E
from tessera.operators import relations as R
from tessera.session import checkpoint_root
from tessera.sources.store import TableStore, input_fingerprint
from tessera.sources.tables import read_table


class KnowledgeGraph:
    """Graph tables derived from one edit log.

    Each table is built on first access and then reused, so a job that needs
    only the value table never builds the relation fold's expressions.
    Nothing is computed by Spark until a result is used.
    """

    def __init__(self, edits: DataFrame):
        self.edits = edits

    @cached_property
    def ops(self) -> DataFrame:
        return E.explode_ops(self.edits)

    @cached_property
    def value_ops(self) -> DataFrame:
        return E.explode_value_ops(self.ops)

    @cached_property
    def properties(self) -> DataFrame:
        return E.build_properties(self.ops)

    @cached_property
    def entities(self) -> DataFrame:
        return E.build_entities(self.ops)

    @cached_property
    def typed_values(self) -> DataFrame:
        return E.type_values(self.value_ops, self.properties)

    @cached_property
    def values(self) -> DataFrame:
        return E.build_values(E.value_events(self.typed_values, self.value_ops))

    @cached_property
    def relation_changes(self) -> DataFrame:
        return R.squash_relation_ops(self.ops)

    @cached_property
    def relations(self) -> DataFrame:
        return R.build_relations(self.relation_changes)

    @classmethod
    def from_edits(cls, edits: DataFrame) -> "KnowledgeGraph":
        return cls(edits)


def load_graph(spark: SparkSession, base: str) -> KnowledgeGraph:
    """The graph of the edits table under ``base``."""
    return KnowledgeGraph.from_edits(read_table(spark, base, "edits"))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` over input ``source``, under the shared checkpoint root.

    The same job over the same input writes to the same folder, so a rerun
    overwrites its own output and stays idempotent.
    """
    digest = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tessera/{job}/{digest}"


class StoredGraph(NamedTuple):
    """The graph tables as stored, beside the edit log that they were folded from."""

    edits: DataFrame
    entities: DataFrame
    properties: DataFrame
    values: DataFrame
    relations: DataFrame


def stored_graph(spark: SparkSession, base: str, folder: str | None = None) -> StoredGraph:
    """The graph of the edits table under ``base``, folded once and stored in ``folder``.

    Later calls read the stored tables, until a file of the edits table changes.
    """
    def build() -> dict[str, DataFrame]:
        graph = load_graph(spark, base)
        return {name: getattr(graph, name) for name in StoredGraph._fields[1:]}

    store = TableStore(spark, folder or job_dir(spark, "graph_store", base))
    fingerprint = input_fingerprint(spark, [f"{base.rstrip('/')}/edits.parquet"])
    tables = store.current(list(StoredGraph._fields[1:]), fingerprint, build)
    return StoredGraph(read_table(spark, base, "edits"), **tables)
