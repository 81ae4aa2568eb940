"""Published edit content: parsing fetched payloads, syncing contents, resolving publications.

A publication names a content uri (``ipfs://<cid>``); the payload fetched
for that cid is UTF-8 JSON of an edit (``id``, ``name``, ``authors``, ``ops``).
Content that is not valid UTF-8 JSON of an object with an ``ops`` array is
errored; a uri without a payload yet is pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.documents import json_object
from tessera.sources.tables import path_exists

OP_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("entity", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("values", T.ArrayType(T.StructType([
            T.StructField("property", T.StringType()), T.StructField("value", T.StringType()),
        ]))),
    ])),
    T.StructField("relation", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("entity", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("fromEntity", T.StringType()), T.StructField("toEntity", T.StringType()),
        T.StructField("position", T.StringType()),
    ])),
])
EDIT_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("ops", T.ArrayType(OP_JSON)),
])


def parse_edit_json(text: F.Column) -> F.Column:
    """The edit struct of a JSON text, or null when it is not an object with an ``ops`` array."""
    return F.when(edit_document(text).isNotNull(), F.from_json(text, EDIT_JSON))


def edit_document(text: F.Column) -> F.Column:
    """The JSON object of an edit as a variant, or null when it has no ``ops`` array."""
    document = json_object(text)
    return F.when(F.try_variant_get(document, "$.ops", "array<variant>").isNotNull(), document)


def ingest_edit_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct cid: errored flag, edit id and name, op counts by type.

    Ops that are not objects, or have another type, count as ops only.
    """
    text = F.when(F.expr("is_valid_utf8(content)"), F.col("content").cast("string"))
    parsed = payloads.dropDuplicates(["cid"]).select("cid", edit_document(text).alias("edit"))
    kinds = F.transform(F.try_variant_get("edit", "$.ops", "array<variant>"), lambda op: F.try_variant_get(op, "$.type", "string"))
    read = parsed.select("cid", "edit", kinds.alias("kinds"))
    ok = F.col("edit").isNotNull()

    def of_kind(kind: str) -> F.Column:
        return F.when(ok, F.size(F.filter("kinds", lambda k: k == kind)))

    return read.select(
        "cid", (~ok).alias("is_errored"),
        F.try_variant_get("edit", "$.id", "string").alias("edit_id"),
        F.try_variant_get("edit", "$.name", "string").alias("name"),
        F.when(ok, F.size("kinds")).alias("op_count"),
        of_kind("UPDATE_ENTITY").alias("update_ops"),
        of_kind("CREATE_RELATION").alias("relation_ops"),
    )


def content_id(uri: F.Column) -> F.Column:
    """The payload key of a content uri: the text after ``://`` (the whole text when absent)."""
    return F.when(F.instr(uri, "://") > 0, F.substring_index(uri, "://", -1)).otherwise(uri)


def content_status(uris: DataFrame, parsed: DataFrame) -> DataFrame:
    """Attach cid, status ('ok', 'errored', 'pending') and op_count to rows with ``content_uri``."""
    p = parsed.select(F.col("cid").alias("_cid"), "is_errored", "op_count")
    j = uris.withColumn("cid", content_id(F.col("content_uri"))).join(p, F.col("cid") == F.col("_cid"), "left")
    status = F.when(F.col("_cid").isNull(), F.lit("pending")).when(F.col("is_errored"), F.lit("errored")).otherwise(F.lit("ok"))
    return j.withColumn("status", status).withColumn("op_count", F.when(status == "ok", F.col("op_count"))).drop("_cid", "is_errored")


def first_publications(publications: DataFrame) -> DataFrame:
    """Per content uri, its first publication in chain order (block and DAO)."""
    return publications.groupBy("content_uri").agg(
        F.min_by(F.struct("block_number", "dao_address"), F.struct("block_number", "log_index")).alias("f")
    ).select("content_uri", F.col("f.block_number").alias("first_block"), F.col("f.dao_address").alias("dao_address"))


def sync_contents(spark: SparkSession, contents_path: str, publications: DataFrame, parsed: DataFrame) -> None:
    """Append every uri of ``publications`` not yet in the contents table, once, with its status.

    A uri already held is never added again, so a pending uri keeps its mark
    until a separate retry job replaces it.
    """
    new = first_publications(publications)
    if path_exists(spark, contents_path):
        held = spark.read.parquet(contents_path).select("content_uri")
        new = new.join(held, "content_uri", "left_anti")
    rows = content_status(new, parsed).select("content_uri", "cid", "status", "first_block", "dao_address")
    rows.write.mode("append").parquet(contents_path)


def resolve_edits(publications: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each publication (position once) with its content status and op count; republished uris keep their own DAO."""
    pubs = publications.dropDuplicates(["block_number", "log_index"]).select("block_number", "log_index", "content_uri", "dao_address")
    return content_status(pubs, parsed).select("block_number", "log_index", "content_uri", "dao_address", "status", "op_count")


def read_op_files(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load a folder of JSON op-list files, one edit per file, keeping op order.

    Each file is read whole (one row per file) and exploded with its op
    position.  Columns: file, op_index, type, entity_id, values (for entity
    updates) and the relation fields.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), F.col("value"))
    # Spark deals some 30 small files to a task; with many files, scheduling and a written result's many parts would take longer than reading.
    files = files.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    ops = files.select("file", F.posexplode(F.from_json("value", T.ArrayType(OP_JSON))).alias("op_index", "op"))
    return ops.select(
        "file", "op_index", F.col("op.type").alias("type"),
        F.coalesce(F.col("op.entity.id"), F.col("op.relation.id")).alias("id"),
        F.col("op.entity.values").alias("values"),
        F.col("op.relation.entity").alias("entity_id"), F.col("op.relation.type").alias("type_id"),
        F.col("op.relation.fromEntity").alias("from_entity_id"), F.col("op.relation.toEntity").alias("to_entity_id"),
        F.col("op.relation.position").alias("position"),
    )
