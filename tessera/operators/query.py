"""Graph queries over the folded tables: labels, types, navigation, filters and ordering.

Each function takes the graph tables it needs as DataFrames.  Lookups that a
per-row service would run once per entity are written as whole-table joins
and grouped aggregates, so one job answers them for every entity at once.
Foreign keys are not enforced in the graph, so every navigation join keeps
dangling ids (left joins; nulls where the target is missing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.functions.ranking import positional_rank, top_k


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def entity_labels(entities: DataFrame, values: DataFrame, name_id: str = S.NAME, description_id: str = S.DESCRIPTION) -> DataFrame:
    """Name and description of every entity: the value with the smallest space id, else null."""
    prop = F.col("property_id")
    labels = values.where(prop.isin(name_id, description_id)).groupBy("entity_id").agg(
        F.min_by("value", F.when(prop == name_id, F.col("space_id"))).alias("name"),
        F.min_by("value", F.when(prop == description_id, F.col("space_id"))).alias("description"),
    )
    return entities.select("id").join(labels, entities["id"] == labels["entity_id"], "left").select("id", "name", "description")


def entity_types(entities: DataFrame, relations: DataFrame, types_id: str = S.TYPES) -> DataFrame:
    """Sorted distinct type ids (null when none) and the count of TYPES relations, per entity.

    Only targets that exist as entities count.
    """
    ids = entities.select("id")
    typed = relations.where(F.col("type_id") == types_id).select("from_entity_id", "to_entity_id").join(
        ids.withColumnRenamed("id", "to_entity_id"), "to_entity_id", "left_semi"
    )
    agg = typed.groupBy("from_entity_id").agg(
        F.sort_array(F.collect_set("to_entity_id")).alias("type_ids"), F.count(F.lit(1)).alias("type_rows"),
    )
    return ids.join(agg, ids["id"] == agg["from_entity_id"], "left").select(
        "id", "type_ids", F.coalesce("type_rows", F.lit(0)).alias("type_rows"),
    )


def entity_space_ids(entities: DataFrame, values: DataFrame, relations: DataFrame, spaces: DataFrame) -> DataFrame:
    """Spaces where an entity has a value or an outgoing relation (empty array when none).

    ``known_space_ids`` keeps those present in ``spaces``.
    """
    pairs = values.select(F.col("entity_id").alias("eid"), "space_id").unionByName(
        relations.select(F.col("from_entity_id").alias("eid"), "space_id")
    ).distinct()
    known = spaces.select(F.col("id").alias("space_id"), F.lit(True).alias("known"))
    pairs = pairs.join(known, "space_id", "left")
    agg = pairs.groupBy("eid").agg(
        F.sort_array(F.collect_set("space_id")).alias("space_ids"),
        F.sort_array(F.collect_set(F.when(F.col("known"), F.col("space_id")))).alias("known_space_ids"),
    )
    ids = entities.select("id")
    return ids.join(agg, ids["id"] == agg["eid"], "left").select(
        "id", F.coalesce("space_ids", _empty_strings()).alias("space_ids"),
        F.coalesce("known_space_ids", _empty_strings()).alias("known_space_ids"),
    )


def space_pages(relations: DataFrame, types_id: str = S.TYPES, space_type_id: str = S.SPACE_TYPE) -> DataFrame:
    """Per space of any relation: the smallest entity typed SPACE_TYPE in that space, or null."""
    is_page = (F.col("type_id") == types_id) & (F.col("to_entity_id") == space_type_id)
    return relations.groupBy("space_id").agg(F.min(F.when(is_page, F.col("from_entity_id"))).alias("page_entity_id"))


def list_types(relations: DataFrame, types_id: str = S.TYPES, type_id: str = S.TYPE) -> DataFrame:
    """Entities typed TYPE per space, with their 1-based position by id within the space."""
    types = relations.where((F.col("type_id") == types_id) & (F.col("to_entity_id") == type_id)).select(
        "space_id", F.col("from_entity_id").alias("entity_id")
    ).distinct()
    return positional_rank(types, ["entity_id"], ["space_id"]).withColumn("rank", F.col("rank").cast("int"))


def property_details(properties: DataFrame, labels: DataFrame, values: DataFrame, relations: DataFrame) -> DataFrame:
    """Each property with type, name, description, format, unit, renderable type and value types.

    NAME and DESCRIPTION have no renderable type and no value types.
    """
    fmt = values.where(F.col("property_id") == S.FORMAT).groupBy("entity_id").agg(
        F.min_by("value", "space_id").alias("format")
    )
    t = F.col("type_id")
    rel = relations.where(t.isin(S.UNIT, S.RENDERABLE_TYPE, S.RELATION_VALUE_TYPE)).groupBy("from_entity_id").agg(
        F.min(F.when(t == S.UNIT, F.col("to_entity_id"))).alias("unit"),
        F.min(F.when(t == S.RENDERABLE_TYPE, F.col("to_entity_id"))).alias("renderable_type"),
        F.sort_array(F.collect_set(F.when(t == S.RELATION_VALUE_TYPE, F.col("to_entity_id")))).alias("vt"),
    )
    special = F.col("id").isin(S.NAME, S.DESCRIPTION)
    return (
        properties.select("id", "data_type")
        .join(labels.select(F.col("id").alias("lid"), "name", "description"), F.col("id") == F.col("lid"), "left")
        .join(fmt, F.col("id") == fmt["entity_id"], "left")
        .join(rel, F.col("id") == rel["from_entity_id"], "left")
        .select(
            "id", "data_type", "name", "description", "format", "unit",
            F.when(~special, F.col("renderable_type")).alias("renderable_type"),
            F.when(~special & (F.size("vt") > 0), F.col("vt")).alias("value_type_ids"),
        )
    )


def type_properties(relations: DataFrame, types_id: str = S.TYPES, properties_id: str = S.PROPERTIES) -> DataFrame:
    """The ordered property list of each typed entity.

    Every entity with a TYPES relation lists DESCRIPTION (priority 1), NAME
    (priority 2), then the targets of its PROPERTIES relations by id from
    priority 101; a repeated relation repeats its row.
    """
    typed = relations.where(F.col("type_id") == types_id).select(F.col("from_entity_id").alias("entity_id")).distinct()
    fixed = typed.select("entity_id", F.explode(F.array(
        F.struct(F.lit(S.DESCRIPTION).alias("property_id"), F.lit(1).alias("priority")),
        F.struct(F.lit(S.NAME).alias("property_id"), F.lit(2).alias("priority")),
    )).alias("p")).select("entity_id", "p.property_id", "p.priority")
    declared = relations.where(F.col("type_id") == properties_id).select(
        F.col("from_entity_id").alias("entity_id"), F.col("to_entity_id").alias("property_id"), F.col("id").alias("rid")
    ).join(typed, "entity_id", "left_semi")
    ranked = positional_rank(declared, ["property_id", "rid"], ["entity_id"])
    declared = ranked.select("entity_id", "property_id", (F.col("rank") + 100).cast("int").alias("priority"))
    return fixed.unionByName(declared)


def expand_references(relations: DataFrame, labels: DataFrame) -> DataFrame:
    """Each relation with the names of its ends, type and own entity (null when dangling or unnamed)."""
    names = labels.select(F.col("id").alias("nid"), F.col("name"))
    out = relations.select("id", "from_entity_id", "to_entity_id", "type_id", "entity_id")
    for col, alias in (("from_entity_id", "from_name"), ("to_entity_id", "to_name"), ("type_id", "type_name"), ("entity_id", "entity_name")):
        n = names.select(F.col("nid").alias(f"{alias}_id"), F.col("name").alias(alias))
        out = out.join(n, out[col] == n[f"{alias}_id"], "left").drop(f"{alias}_id")
    return out.select("id", "from_name", "to_name", "type_name", "entity_name")


def entity_documents(entities: DataFrame, labels: DataFrame, values: DataFrame, relations: DataFrame) -> DataFrame:
    """Each entity as one nested document with its values and outgoing relations, names resolved.

    Child rows are collected per entity before joining, so each side is
    aggregated once; the nested arrays are sorted for a stable layout.
    """
    names = labels.select(F.col("id").alias("nid"), "name")
    vals = values.join(names.withColumnRenamed("name", "property_name"), values["property_id"] == names["nid"], "left").groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct("property_id", "property_name", "space_id", "value"))).alias("values")
    )
    rels = relations.join(names.withColumnRenamed("name", "to_name"), relations["to_entity_id"] == names["nid"], "left").select(
        "from_entity_id", F.struct("type_id", F.col("position"), F.col("id"), "to_entity_id", "to_name").alias("r")
    ).groupBy("from_entity_id").agg(F.collect_list("r").alias("rs"))

    def rel_order(a: Column, b: Column) -> Column:
        def cmp(x: Column, y: Column) -> Column:
            return F.when(x < y, -1).when(x > y, 1).otherwise(0)
        by_pos = F.when(a["position"].isNull() & b["position"].isNull(), 0).when(a["position"].isNull(), 1).when(b["position"].isNull(), -1).otherwise(cmp(a["position"], b["position"]))
        c1 = cmp(a["type_id"], b["type_id"])
        return F.when(c1 != 0, c1).when(by_pos != 0, by_pos).otherwise(cmp(a["id"], b["id"]))

    rels = rels.select("from_entity_id", F.transform(F.array_sort("rs", rel_order), lambda r: F.struct(
        r["id"].alias("id"), r["type_id"].alias("type_id"), r["to_entity_id"].alias("to_entity_id"),
        r["to_name"].alias("to_name"), r["position"].alias("position"),
    )).alias("relations"))
    base = entities.select("id").join(labels.select(F.col("id").alias("lid"), "name"), F.col("id") == F.col("lid"), "left")
    out = base.join(vals, base["id"] == vals["entity_id"], "left").join(rels, base["id"] == rels["from_entity_id"], "left")
    vt = "array<struct<property_id:string,property_name:string,space_id:string,value:string>>"
    rt = "array<struct<id:string,type_id:string,to_entity_id:string,to_name:string,position:string>>"
    return out.select(
        "id", "name",
        F.coalesce(F.col("values"), F.array().cast(vt)).alias("values"),
        F.coalesce(F.col("relations"), F.array().cast(rt)).alias("relations"),
    )


def backlinks(relations: DataFrame) -> DataFrame:
    """Relations pointing at each entity (role 'to') or that the entity represents (role 'own')."""
    to = relations.select(F.col("to_entity_id").alias("entity_id"), F.col("id").alias("relation_id"), F.lit("to").alias("role"))
    own = relations.select(F.col("entity_id").alias("entity_id"), F.col("id").alias("relation_id"), F.lit("own").alias("role"))
    return to.unionByName(own).where(F.col("entity_id").isNotNull())


def filter_related(entities: DataFrame, relations: DataFrame, predicate: Column) -> DataFrame:
    """Quantifiers over each entity's outgoing relations: some, none, every (true when none) and any.

    A null predicate result fails.  One grouped aggregate computes all four.
    """
    hit = F.coalesce(predicate, F.lit(False))
    agg = relations.groupBy("from_entity_id").agg(
        F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("n"),
    )
    ids = entities.select("id")
    j = ids.join(agg, ids["id"] == agg["from_entity_id"], "left")
    hits, n = F.coalesce("hits", F.lit(0)), F.coalesce("n", F.lit(0))
    return j.select(
        "id", (hits > 0).alias("some_verified"), (hits == 0).alias("none_verified"),
        (hits == n).alias("every_verified"), (n > 0).alias("has_any"),
    )


def filter_rows(table: DataFrame, predicate: Column, columns: list) -> DataFrame:
    """Project and filter a table by a Column predicate; null never matches."""
    return table.where(F.coalesce(predicate, F.lit(False))).select(*columns)


def filter_entities(labels: DataFrame, types: DataFrame, text: str) -> DataFrame:
    """Entities whose name contains ``text`` ignoring case and that have at least one type."""
    named = labels.where(F.lower(F.col("name")).contains(text.lower()))
    return named.join(types.where(F.col("type_ids").isNotNull()), "id").select("id", "name", "type_ids")


def lookup_by_keys(table: DataFrame, keys: DataFrame, on: list) -> DataFrame:
    """Rows of ``table`` whose key columns ``on`` appear in ``keys`` (a semi join; no duplication)."""
    return table.join(keys.select(*on).distinct(), on, "left_semi")


def order_by_property(values: DataFrame, properties: DataFrame, property_id: str, space: DataFrame, descending: bool = False) -> DataFrame:
    """Entities of a space ordered by their value of one property.

    ``space`` is a one-row table holding ``space_id``.  Numbers sort
    numerically; other types sort by binary text.  Null, blank and Relation
    values are left out; an entity appears once per distinct value.
    """
    # The property's type is one value, read as a scalar subquery (null when the property is not declared).
    p_type = properties.where(F.col("id") == property_id).select(F.max("data_type")).scalar()
    rows = values.where(F.col("property_id") == property_id).join(space, "space_id", "left_semi").withColumn("p_type", p_type)
    rows = rows.where(
        (F.col("p_type") != "Relation") & F.col("value").isNotNull() & (F.length(F.trim(F.col("value"))) > 0)
    ).select("entity_id", "value", F.when(F.col("p_type") == "Number", F.col("number")).alias("num")).distinct()
    text_key = F.col("value")  # Spark compares strings by their UTF-8 bytes
    order = [F.desc_nulls_last("num") if descending else F.asc_nulls_last("num"),
             F.desc(text_key) if descending else F.asc(text_key), F.asc("entity_id")]
    return positional_rank(rows, order).select("entity_id", "value", "rank")


def paginate(rows: DataFrame, order: list, offset: int, size: int) -> DataFrame:
    """One page (``offset``, ``size``) of ``rows`` by a total ``order``, with position and total count."""
    ranked = positional_rank(rows, order, name="position")
    total = rows.select(F.count(F.lit(1))).scalar()
    page = ranked.where((F.col("position") > offset) & (F.col("position") <= offset + size))
    return page.withColumn("total_count", total)


def top_children(relations: DataFrame, n: int) -> DataFrame:
    """The first ``n`` outgoing relations of each entity by position (binary text, nulls last), then id."""
    order = [F.asc_nulls_last("position"), F.asc("id")]
    return top_k(relations.select("from_entity_id", "id", "position"), ["from_entity_id"], order, n, ["id"]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def find_entities(values: DataFrame, relations: DataFrame, space: DataFrame, min_number: float = 100.0,
                  name_id: str = S.NAME, types_id: str = S.TYPES) -> DataFrame:
    """Entities of a space that have a NAME value, a TYPES relation in the space and a Number value above ``min_number``.

    Each condition is a semi join, so an entity's many rows never multiply.
    """
    in_space = values.join(space, "space_id", "left_semi")
    named = in_space.where(F.col("property_id") == name_id).select(F.col("entity_id").alias("id")).distinct()
    typed = relations.join(space, "space_id", "left_semi").where(F.col("type_id") == types_id).select(F.col("from_entity_id").alias("id"))
    big = in_space.where((F.col("data_type") == "Number") & (F.col("number") > min_number)).select(F.col("entity_id").alias("id"))
    return named.join(typed, "id", "left_semi").join(big, "id", "left_semi")


def traverse(relations: DataFrame, labels: DataFrame, relation_type: str = S.TYPES) -> DataFrame:
    """Entities with at least one neighbour over ``relation_type`` that has a name, with the count of such neighbours."""
    named = labels.where(F.col("name").isNotNull()).select(F.col("id").alias("to_entity_id"))
    hops = relations.where(F.col("type_id") == relation_type).select("from_entity_id", "to_entity_id").join(named, "to_entity_id", "left_semi")
    return hops.distinct().groupBy(F.col("from_entity_id").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))


def rank_by_neighbours(relations: DataFrame) -> DataFrame:
    """Targets ranked by incoming relation count (descending), then id; rank is the row position."""
    incoming = relations.where(F.col("to_entity_id").isNotNull()).groupBy(F.col("to_entity_id").alias("id")).agg(
        F.count(F.lit(1)).alias("incoming")
    )
    return positional_rank(incoming, [F.desc("incoming"), F.asc("id")])
