"""Builders of small edit logs for tests, with the landed table's schema."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T

OP_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.BinaryType()),
    T.StructField("data_type", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("property", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("language", T.BinaryType()),
        T.StructField("unit", T.BinaryType()),
    ]))),
    T.StructField("properties", T.ArrayType(T.BinaryType())),
    T.StructField("entity", T.BinaryType()),
    T.StructField("type", T.BinaryType()),
    T.StructField("from_entity", T.BinaryType()),
    T.StructField("to_entity", T.BinaryType()),
    T.StructField("from_space", T.BinaryType()),
    T.StructField("from_version", T.BinaryType()),
    T.StructField("to_space", T.BinaryType()),
    T.StructField("to_version", T.BinaryType()),
    T.StructField("position", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("unset_fields", T.ArrayType(T.StringType())),
])

EDITS_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("space_id", T.StringType()),
    T.StructField("edit_id", T.BinaryType()),
    T.StructField("name", T.StringType()),
    T.StructField("authors", T.ArrayType(T.BinaryType())),
    T.StructField("language", T.BinaryType()),
    T.StructField("ops", T.ArrayType(OP_TYPE)),
])

_FIELDS = [f.name for f in OP_TYPE.fields]


def uid(name: str) -> bytes:
    """A stable 16-byte id for a short test name."""
    return uuid.uuid5(uuid.NAMESPACE_URL, name).bytes


def text(name: str) -> str:
    return str(uuid.UUID(bytes=uid(name)))


def op(kind: str, **fields) -> tuple:
    row = {f: None for f in _FIELDS}
    row["kind"] = kind
    row.update(fields)
    return tuple(row[f] for f in _FIELDS)


def set_values(entity: str, *pairs) -> tuple:
    """UPDATE_ENTITY with (property, value[, language, unit]) pairs."""
    vals = []
    for p in pairs:
        prop, value = p[0], p[1]
        lang = p[2] if len(p) > 2 else None
        unit = p[3] if len(p) > 3 else None
        vals.append((uid(prop) if isinstance(prop, str) else prop, value, lang, unit))
    return op("UPDATE_ENTITY", id=uid(entity), values=vals)


def unset_values(entity: str, *props) -> tuple:
    return op("UNSET_ENTITY_VALUES", id=uid(entity), properties=[uid(p) for p in props])


def declare(prop: str, data_type: int) -> tuple:
    return op("CREATE_PROPERTY", id=uid(prop), data_type=data_type)


def create_rel(rid: str, entity: str, typ: str, src: str, dst: str, **hints) -> tuple:
    return op("CREATE_RELATION", id=uid(rid), entity=uid(entity), type=uid(typ), from_entity=uid(src),
              to_entity=uid(dst), **hints)


def update_rel(rid: str, **hints) -> tuple:
    return op("UPDATE_RELATION", id=uid(rid), **hints)


def unset_rel(rid: str, *fields) -> tuple:
    return op("UNSET_RELATION_FIELDS", id=uid(rid), unset_fields=list(fields))


def delete_rel(rid: str) -> tuple:
    return op("DELETE_RELATION", id=uid(rid))


def edit(block: int, log: int, space: str, ops: list, name: str = "e") -> tuple:
    import datetime

    t = datetime.datetime(2025, 1, 1) + datetime.timedelta(seconds=block)
    return (block, log, t, space, uid(f"edit-{block}-{log}"), name, [], None, ops)


def edits_df(spark, rows):
    return spark.createDataFrame(rows, EDITS_SCHEMA)
