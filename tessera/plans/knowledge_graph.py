"""Edit-log jobs: exploding, typing and folding edits into the graph tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import edits as E
from tessera.operators import governance as G
from tessera.plans.graph import KnowledgeGraph, job_dir, load_graph, stored_graph
from tessera.session import cut_lineage
from tessera.sources.store import TableStore, input_fingerprint
from tessera.sources.tables import read_table

VALUE_COLUMNS = ("entity_id", "property_id", "space_id", "data_type", "value", "number", "boolean", "time_ts",
                 "point_x", "point_y", "language", "unit", "updated_block")


def explode_ops(spark: SparkSession, base: str) -> DataFrame:
    """One ordered row per op of every edit, with its reject reason (InvalidId, UnknownKind)."""
    g = load_graph(spark, base)
    return g.ops.select("block_number", "log_index", "op_index", "space_id", "kind", "id", "reject_reason").dropDuplicates(
        ["block_number", "log_index", "op_index"]
    )


def explode_value_ops(spark: SparkSession, base: str) -> DataFrame:
    """One SET or DELETE row per property touched by an entity op."""
    g = load_graph(spark, base)
    return g.value_ops.select(
        "block_number", "log_index", "op_index", "value_index", "space_id", "entity_id", "property_id", "op", "value",
        "language", "unit",
    ).dropDuplicates(["block_number", "log_index", "op_index", "value_index"])


def build_properties(spark: SparkSession, base: str) -> DataFrame:
    """Each declared property with its immutable data type and declaring edit."""
    return load_graph(spark, base).properties


def build_entities(spark: SparkSession, base: str) -> DataFrame:
    """Every id an edit touches, with first and last touch."""
    return load_graph(spark, base).entities


def type_values(spark: SparkSession, base: str) -> DataFrame:
    """Each SET checked against its property's type as of its edit: typed columns or a reject reason."""
    g = load_graph(spark, base)
    return g.typed_values.select(
        "block_number", "log_index", "op_index", "value_index", "entity_id", "property_id", "data_type", "value",
        "number", "boolean", "time_ts", "point_x", "point_y", "reject_reason",
    ).dropDuplicates(["block_number", "log_index", "op_index", "value_index"])


def build_values(spark: SparkSession, base: str) -> DataFrame:
    """Current value per (entity, property, space) after all edits, as a stored table."""
    return stored_graph(spark, base).values.select(*VALUE_COLUMNS)


def squash_relation_ops(spark: SparkSession, base: str) -> DataFrame:
    """Per edit and relation id, the single change that edit's relation ops amount to."""
    return load_graph(spark, base).relation_changes


def build_relations(spark: SparkSession, base: str) -> DataFrame:
    """The relation table after all edits' relation changes, in chain order."""
    return load_graph(spark, base).relations


def write_graph(graph: KnowledgeGraph, out: str) -> dict:
    """Write entities, properties, values, relations and the two quarantines under ``out``.

    Overwrites, so a rerun over the same input leaves the same tables.
    Returns the written paths by table name.
    """
    rejected_values = graph.typed_values.where(F.col("reject_reason").isNotNull()).select(
        "block_number", "log_index", "op_index", "value_index", "space_id", "entity_id", "property_id", "value",
        "reject_reason",
    ).dropDuplicates(["block_number", "log_index", "op_index", "value_index"])
    tables = {
        "entities": graph.entities,
        "properties": graph.properties,
        "values": graph.values.select(*VALUE_COLUMNS),
        "relations": graph.relations,
        "rejected_ops": E.rejected_ops(graph.ops),
        "rejected_values": rejected_values,
    }
    paths = {}
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def table_counts(spark: SparkSession, paths: dict) -> DataFrame:
    """One row per written table: its name and row count (computed by Spark, not the driver)."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_knowledge_graph(spark: SparkSession, base: str) -> DataFrame:
    """Whole batch job: edits to the entity, property, value and relation tables plus quarantines."""
    out = job_dir(spark, "knowledge_graph", base)
    paths = write_graph(load_graph(spark, base), out)
    return table_counts(spark, paths)


def incremental_values_merge(spark: SparkSession, base: str) -> DataFrame:
    """Build values from edits below the median block, store them, then merge the later edits into the stored table.

    The last SET of a key replaces its whole row, a last DELETE removes it, and keys without later edits stay.  Only the
    buckets that hold changed keys are written again.  Property types for the later slice come from all edits up to each
    edit, so the merged table equals a full build.
    """
    edits = read_table(spark, base, "edits")
    cutoff = edits.select(F.percentile(F.col("block_number"), 0.5).alias("c"))
    early = edits.join(cutoff, edits["block_number"] < cutoff["c"], "left_semi")
    late = edits.join(cutoff, edits["block_number"] >= cutoff["c"], "left_semi")

    store = TableStore(spark, job_dir(spark, "incremental_values", base))
    store.write({"values": KnowledgeGraph.from_edits(early).values.select(*VALUE_COLUMNS)}, keys={"values": list(E.VALUE_KEY)})

    properties = E.build_properties(E.explode_ops(edits))
    late_value_ops = E.explode_value_ops(E.explode_ops(late))
    late_events = E.value_events(E.type_values(late_value_ops, properties), late_value_ops)
    store.merge("values", E.build_values(late_events).select(*VALUE_COLUMNS), late_events)
    return store.read("values")


def governance_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Spaces, members, editors and subspaces of the governance events under ``base``."""
    spaces, members = read_table(spark, base, "space_events"), read_table(spark, base, "membership_events")
    addresses = G.build_address_dimension(G.governance_addresses(spaces, members, spaces.select("dao_address")))
    addresses, matched = cut_lineage(addresses), cut_lineage(G.match_spaces(spaces))
    changes = G.collect_membership_changes(members, matched)
    only_events = G.collect_membership_changes(members, matched.limit(0))
    return {
        "spaces": G.build_spaces(matched, addresses),
        "members": G.build_memberships(changes, "member", addresses),
        "editors": G.build_memberships(only_events, "editor", addresses),
        "subspaces": G.build_subspaces(spaces, addresses),
    }


def graph_store(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Whole job: edits and governance events to eight tables under ``folder``, and each space's size, read from those alone.

    One row for each space id that any table names.  A changed input leads to new tables, never to an answer from old ones.
    """
    folder = folder or job_dir(spark, "graph_store", base)
    graph = stored_graph(spark, base, folder)
    inputs = [f"{base.rstrip('/')}/{name}.parquet" for name in ("space_events", "membership_events")]
    names = ["spaces", "members", "editors", "subspaces"]
    governance = TableStore(spark, folder).current(names, input_fingerprint(spark, inputs), lambda: governance_tables(spark, base))
    subspaces = governance["subspaces"]
    owned = graph.values.select("space_id", F.col("entity_id").alias("id")).union(graph.relations.select("space_id", "from_entity_id")).where("id is not null").distinct()
    counted = {
        "entities": owned, "values": graph.values, "relations": graph.relations, "members": governance["members"], "editors": governance["editors"],
        "children": subspaces.select(F.col("parent_space_id").alias("space_id")),
    }
    parts = [rows.groupBy("space_id").agg(F.count("*").alias("n")).select("space_id", F.lit(name).alias("what"), "n") for name, rows in counted.items()]
    parts += [rows.toDF("space_id").select("space_id", F.lit("named"), F.lit(0).cast("long")) for rows in (governance["spaces"].select("id"), subspaces.select("child_space_id"))]
    every = reduce(DataFrame.union, parts).where("space_id is not null")
    return every.groupBy("space_id").agg(*[F.sum(F.when(F.col("what") == name, F.col("n")).otherwise(0)).alias(name) for name in counted])
