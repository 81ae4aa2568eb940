"""Folding the edit log into entity, property and value tables.

An edit is one row with an ordered ``ops`` array.  The chain order of edits is
(block_number, log_index), and within an edit the op position, so the whole
sequential replay becomes per-key aggregation over a ``seq`` struct.

Landed copies of an edit are exact copies at the same position.  The
aggregations below pick winners by position, so copies never change them;
only row-level outputs drop copies, on their own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import uuid_text
from tessera.functions.validate import reject_reason, typed_values
from tessera.schemas import DATA_TYPES, OP_KINDS

_RELATION_REQUIRED = ("entity", "type", "from_entity", "to_entity")


def explode_ops(edits: DataFrame) -> DataFrame:
    """One row per op of every edit, with required-id checks.

    Columns: position, ``op_index``, ``space_id``, ``kind``, ``id`` (UUID text,
    null unless 16 bytes), ``reject_reason`` ('InvalidId', 'UnknownKind' or
    null) and the op's fields with ids as UUID text.  Bad optional ids
    (spaces, versions) become null without rejecting the op.
    """
    ops = edits.select(
        "block_number", "log_index", "block_time", "space_id",
        F.posexplode("ops").alias("op_index", "op"),
    )
    op = F.col("op")
    is_create = op["kind"] == "CREATE_RELATION"
    bad_required = F.length(op["id"]).isNull() | (F.length(op["id"]) != 16)
    for name in _RELATION_REQUIRED:
        bad_required = bad_required | (is_create & ~F.coalesce(F.length(op[name]) == 16, F.lit(False)))
    reason = (
        F.when(F.coalesce(bad_required, F.lit(True)), F.lit("InvalidId"))
        .when(~F.coalesce(op["kind"].isin(*OP_KINDS), F.lit(False)), F.lit("UnknownKind"))
    )
    return ops.select(
        "block_number", "log_index", "block_time", "op_index", "space_id",
        op["kind"].alias("kind"),
        uuid_text(op["id"]).alias("id"),
        reason.alias("reject_reason"),
        op["data_type"].alias("data_type"),
        op["values"].alias("values"),
        op["properties"].alias("properties"),
        uuid_text(op["entity"]).alias("entity_id"),
        uuid_text(op["type"]).alias("type_id"),
        uuid_text(op["from_entity"]).alias("from_entity_id"),
        uuid_text(op["to_entity"]).alias("to_entity_id"),
        uuid_text(op["from_space"]).alias("from_space_id"),
        uuid_text(op["from_version"]).alias("from_version_id"),
        uuid_text(op["to_space"]).alias("to_space_id"),
        uuid_text(op["to_version"]).alias("to_version_id"),
        op["position"].alias("position"),
        op["verified"].alias("verified"),
        op["unset_fields"].alias("unset_fields"),
        # Raw ids in touch order, kept for the entity table.
        F.array(op["id"], op["entity"], op["type"], op["from_entity"], op["to_entity"]).alias("touch_ids"),
    )


def rejected_ops(ops: DataFrame) -> DataFrame:
    """Quarantine rows of ``explode_ops``: one per rejected op, with its reason."""
    return (
        ops.where(F.col("reject_reason").isNotNull())
        .select("block_number", "log_index", "op_index", "space_id", "kind", "id", "reject_reason")
        .dropDuplicates(["block_number", "log_index", "op_index"])
    )


def explode_value_ops(ops: DataFrame) -> DataFrame:
    """One SET or DELETE row per property touched by an entity op.

    SET rows come from each value of UPDATE_ENTITY, DELETE rows from each
    property of UNSET_ENTITY_VALUES; the op id must be 16 bytes.  A property
    id that is not 16 bytes drops only that row.  Language is decoded when it
    is valid UTF-8; a unit is kept when it is 16 bytes.
    """
    base = ops.where(F.col("id").isNotNull())
    sets = base.where(F.col("kind") == "UPDATE_ENTITY").select(
        "block_number", "log_index", "block_time", "op_index", "space_id", F.col("id").alias("entity_id"),
        F.posexplode("values").alias("value_index", "v"),
    ).select(
        "block_number", "log_index", "block_time", "op_index", "value_index", "space_id", "entity_id",
        uuid_text(F.col("v.property")).alias("property_id"),
        F.lit("SET").alias("op"),
        F.col("v.value").alias("value"),
        F.when(F.expr("is_valid_utf8(v.language)"), F.col("v.language").cast("string")).alias("language"),
        uuid_text(F.col("v.unit")).alias("unit"),
    )
    deletes = base.where(F.col("kind") == "UNSET_ENTITY_VALUES").select(
        "block_number", "log_index", "block_time", "op_index", "space_id", F.col("id").alias("entity_id"),
        F.posexplode("properties").alias("value_index", "p"),
    ).select(
        "block_number", "log_index", "block_time", "op_index", "value_index", "space_id", "entity_id",
        uuid_text(F.col("p")).alias("property_id"),
        F.lit("DELETE").alias("op"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("string").alias("unit"),
    )
    return sets.unionByName(deletes).where(F.col("property_id").isNotNull())


def build_properties(ops: DataFrame) -> DataFrame:
    """Property table: the type of the last declaration in the first declaring edit.

    A declaration is a CREATE_PROPERTY op with a 16-byte id and a type code 0
    to 5; other codes are skipped.  Later edits never change the type.
    """
    names = F.element_at(F.array(*[F.lit(n) for n in DATA_TYPES]), F.col("data_type") + 1)
    decl = ops.where(
        (F.col("kind") == "CREATE_PROPERTY") & F.col("id").isNotNull() & F.col("data_type").between(0, 5)
    ).select(
        "id",
        F.struct(
            F.col("block_number"), F.col("log_index"), (-F.col("op_index")).alias("neg_op"),
        ).alias("order_key"),
        names.alias("data_type"),
    )
    return decl.groupBy("id").agg(F.min_by(F.struct("data_type", "order_key"), "order_key").alias("w")).select(
        "id",
        F.col("w.data_type").alias("data_type"),
        F.col("w.order_key.block_number").alias("declared_block"),
        F.col("w.order_key.log_index").alias("declared_log_index"),
    )


def build_entities(ops: DataFrame) -> DataFrame:
    """Entity table: every id an edit touches, with its first and last touch.

    UPDATE_ENTITY touches its id and each value's property, UNSET_ENTITY_VALUES
    its id and each listed property (nothing when the op's own id is
    malformed), CREATE_RELATION its id, own entity, type,
    ends in that order up to the first malformed one, DELETE_RELATION its id.
    Touches count even when the op or value is later rejected.
    """
    kind = F.col("kind")
    rel_touches = F.filter(
        F.slice(F.col("touch_ids"), 1, 5),
        lambda b, i: F.forall(F.slice(F.col("touch_ids"), 1, i + 1), lambda x: F.coalesce(F.length(x) == 16, F.lit(False))),
    )
    id_ok = F.col("id").isNotNull()
    touched = (
        F.when((kind == "UPDATE_ENTITY") & id_ok, F.concat(F.array(F.col("touch_ids")[0]), F.transform(F.coalesce(F.col("values"), F.array()), lambda v: v["property"])))
        .when((kind == "UNSET_ENTITY_VALUES") & id_ok, F.concat(F.array(F.col("touch_ids")[0]), F.coalesce(F.col("properties"), F.array().cast("array<binary>"))))
        .when(kind == "CREATE_RELATION", rel_touches)
        .when(kind == "DELETE_RELATION", F.array(F.col("touch_ids")[0]))
    )
    t = ops.select(
        F.struct("block_number", "log_index", "block_time").alias("at"),
        F.explode(touched).alias("raw"),
    ).where(F.length("raw") == 16)
    return t.groupBy(uuid_text(F.col("raw")).alias("id")).agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        "id",
        F.col("first.block_number").alias("created_block"),
        F.col("first.block_time").alias("created_at"),
        F.col("last.block_number").alias("updated_block"),
        F.col("last.block_time").alias("updated_at"),
    )


def type_values(value_ops: DataFrame, properties: DataFrame) -> DataFrame:
    """Check each SET against its property's type as of that edit.

    The property must be declared at or before the edit's position (the same
    edit counts, wherever the declaration sits in it), else the value is
    rejected as ``UnknownProperty``.  Accepted rows fill one typed column.
    The join to the property table is left to the planner: the table is the
    graph's schema, so AQE broadcasts it while it is small and falls back to
    a skew-aware sort-merge join when it is not.
    """
    props = properties.select(
        F.col("id").alias("p_id"), F.col("data_type").alias("p_type"),
        F.struct(F.col("declared_block").alias("b"), F.col("declared_log_index").alias("l")).alias("p_at"),
    )
    sets = value_ops.where(F.col("op") == "SET")
    j = sets.join(props, sets["property_id"] == props["p_id"], "left")
    declared = F.col("p_at") <= F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"))
    checked = j.select(
        "block_number", "log_index", "block_time", "op_index", "value_index", "space_id", "entity_id", "property_id",
        F.when(F.coalesce(declared, F.lit(False)), F.col("p_type")).alias("data_type"), "value", "language", "unit",
    )
    # A generated row is computed once; a plain column would repeat all checks in every typed column and filter that reads it.
    checked = checked.select("*", F.inline(F.array(F.struct(reject_reason(F.col("data_type"), F.col("value")).alias("reject_reason")))))
    typed = typed_values(F.col("data_type"), F.col("value"), F.col("reject_reason"))
    return checked.select(
        "block_number", "log_index", "block_time", "op_index", "value_index", "space_id", "entity_id", "property_id",
        "data_type", "value", *[typed[c].alias(c) for c in ("number", "boolean", "time_ts", "point_x", "point_y")],
        "language", "unit", "reject_reason",
    )


VALUE_KEY = ("entity_id", "property_id", "space_id")
VALUE_PAYLOAD = ("data_type", "value", "number", "boolean", "time_ts", "point_x", "point_y", "language", "unit")


def value_events(typed: DataFrame, value_ops: DataFrame) -> DataFrame:
    """Accepted SETs and all DELETEs, one event per row with its ``seq``."""
    seq = F.struct("block_number", "log_index", "op_index", "value_index").alias("seq")
    sets = typed.where(F.col("reject_reason").isNull()).select(
        *VALUE_KEY, seq, F.lit(False).alias("is_delete"), *VALUE_PAYLOAD,
    )
    deletes = value_ops.where(F.col("op") == "DELETE").select(
        *VALUE_KEY, seq, F.lit(True).alias("is_delete"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(VALUE_PAYLOAD, ("string", "string", "double", "boolean", "timestamp", "double", "double", "string", "string"))],
    )
    return sets.unionByName(deletes)


def build_values(events: DataFrame) -> DataFrame:
    """Value table: per (entity, property, space) the last event wins.

    A SET replaces every column, language included; a final DELETE leaves no
    row.  ``max_by`` is a declarative aggregate, so hot keys are combined
    map-side before the shuffle.
    """
    last = events.groupBy(*VALUE_KEY).agg(
        F.max_by(F.struct("is_delete", *VALUE_PAYLOAD, F.col("seq.block_number").alias("updated_block")), "seq").alias("w")
    )
    return last.where(~F.col("w.is_delete")).select(
        *VALUE_KEY, *[F.col(f"w.{c}").alias(c) for c in VALUE_PAYLOAD], F.col("w.updated_block").alias("updated_block"),
    )


def busiest_space(edits: DataFrame) -> DataFrame:
    """One-row DataFrame: the space with the most edits (ties: smallest id)."""
    per = edits.select("space_id", "block_number", "log_index").dropDuplicates(["block_number", "log_index"])
    counts = per.groupBy("space_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("space_id", F.struct((-F.col("n")).alias("neg"), F.col("space_id"))).alias("space_id"))
