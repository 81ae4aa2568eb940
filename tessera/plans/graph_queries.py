"""Graph query jobs over the folded tables, one per query, over the stored graph tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import edits as E
from tessera.operators import pages
from tessera.operators import pattern as P
from tessera.operators import query as Q
from tessera.operators import votes as V
from tessera.plans.governance import spaces as governance_spaces
from tessera.plans.graph import job_dir, stored_graph
from tessera.plans.votes import accepted_votes


def entity_labels(spark: SparkSession, base: str) -> DataFrame:
    """Name and description of every entity, from any space."""
    g = stored_graph(spark, base)
    return Q.entity_labels(g.entities, g.values)


def entity_types(spark: SparkSession, base: str) -> DataFrame:
    """Type ids of every entity from its TYPES relations."""
    g = stored_graph(spark, base)
    return Q.entity_types(g.entities, g.relations)


def entity_space_ids(spark: SparkSession, base: str) -> DataFrame:
    """Spaces where each entity has a value or an outgoing relation, and those that are known spaces."""
    g = stored_graph(spark, base)
    return Q.entity_space_ids(g.entities, g.values, g.relations, governance_spaces(spark, base))


def space_pages(spark: SparkSession, base: str) -> DataFrame:
    """The front-page entity of each space."""
    return Q.space_pages(stored_graph(spark, base).relations)


def list_types(spark: SparkSession, base: str) -> DataFrame:
    """Entities that are types, per space, ranked by id."""
    return Q.list_types(stored_graph(spark, base).relations)


def property_details(spark: SparkSession, base: str) -> DataFrame:
    """Each property with data type, name, description, format, unit, renderable type and value types."""
    g = stored_graph(spark, base)
    return Q.property_details(g.properties, Q.entity_labels(g.entities, g.values), g.values, g.relations)


def type_properties(spark: SparkSession, base: str) -> DataFrame:
    """Ordered property list of each typed entity."""
    return Q.type_properties(stored_graph(spark, base).relations)


def expand_references(spark: SparkSession, base: str) -> DataFrame:
    """Relations with ends, type and own entity resolved to names."""
    g = stored_graph(spark, base)
    return Q.expand_references(g.relations, Q.entity_labels(g.entities, g.values))


def entity_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each entity as a nested document of values and outgoing relations."""
    g = stored_graph(spark, base)
    return Q.entity_documents(g.entities, Q.entity_labels(g.entities, g.values), g.values, g.relations)


def backlinks(spark: SparkSession, base: str) -> DataFrame:
    """Relations pointing at each entity or represented by it."""
    return Q.backlinks(stored_graph(spark, base).relations)


def filter_related(spark: SparkSession, base: str) -> DataFrame:
    """Some, none and every over outgoing relations, for the predicate 'verified is true'."""
    g = stored_graph(spark, base)
    return Q.filter_related(g.entities, g.relations, F.col("verified") == F.lit(True))


def filter_rows(spark: SparkSession, base: str) -> DataFrame:
    """Values that are numbers in [0, 1000] or true booleans."""
    pred = ((F.col("data_type") == "Number") & F.col("number").between(0, 1000)) | (
        (F.col("data_type") == "Boolean") & (F.col("boolean") == F.lit(True))
    )
    return Q.filter_rows(stored_graph(spark, base).values, pred,
                         ["entity_id", "property_id", "space_id", "data_type", "number", "boolean"])


def filter_entities(spark: SparkSession, base: str) -> DataFrame:
    """Typed entities whose name contains 'river' ignoring case."""
    g = stored_graph(spark, base)
    return Q.filter_entities(Q.entity_labels(g.entities, g.values), Q.entity_types(g.entities, g.relations), "river")


def lookup_by_keys(spark: SparkSession, base: str) -> DataFrame:
    """Values of every entity that received a vote."""
    keys = V.latest_user_votes(accepted_votes(spark, base)).where(F.col("object_type") == 0).select(
        F.col("object_id").alias("entity_id")
    )
    return Q.lookup_by_keys(stored_graph(spark, base).values, keys, ["entity_id"]).select(
        "entity_id", "property_id", "space_id", "data_type", "value", "updated_block"
    )


def order_entities_by_property(spark: SparkSession, base: str) -> DataFrame:
    """Entities of the busiest space ordered by their NAME value."""
    g = stored_graph(spark, base)
    return Q.order_by_property(g.values, g.properties, S.NAME, E.busiest_space(g.edits))


def paginate(spark: SparkSession, base: str) -> DataFrame:
    """Page 3 (offset 100, 50 rows) of the busiest space's values by newest update, then key."""
    g = stored_graph(spark, base)
    rows = g.values.join(E.busiest_space(g.edits), "space_id", "left_semi").select("entity_id", "property_id", "updated_block")
    page = Q.paginate(rows, [F.desc("updated_block"), F.asc("entity_id"), F.asc("property_id")], 100, 50)
    return page.select("entity_id", "property_id", "updated_block", "position", "total_count")


def top_children(spark: SparkSession, base: str) -> DataFrame:
    """First three outgoing relations of each entity by position."""
    return Q.top_children(stored_graph(spark, base).relations, 3).select("from_entity_id", "id", "position", "rank")


def find_entities(spark: SparkSession, base: str) -> DataFrame:
    """Entities of the busiest space with a name, a type and a number above 100."""
    g = stored_graph(spark, base)
    return Q.find_entities(g.values, g.relations, E.busiest_space(g.edits))


def traverse(spark: SparkSession, base: str) -> DataFrame:
    """Entities with a named TYPES neighbour, with the number of such neighbours."""
    g = stored_graph(spark, base)
    return Q.traverse(g.relations, Q.entity_labels(g.entities, g.values))


def rank_by_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Entities ranked by incoming relation count."""
    return Q.rank_by_neighbours(stored_graph(spark, base).relations)


def query_graph(spark: SparkSession, base: str) -> DataFrame:
    """Named entities of the busiest space that entities with a positive number point at, ordered by the latter's names."""
    g = stored_graph(spark, base)
    busiest = E.busiest_space(g.edits).first()
    labels = Q.entity_labels(g.entities, g.values).where("name is not null").select("id", F.col("name").alias("text"))
    wanted = P.matching(g, P.spaces("contains", [busiest[0]] if busiest else [""])).join(labels, "id", "left_semi")
    positive = P.has_value(test=(F.col("data_type") == "Number") & (F.col("number") > 0))
    pointing = P.neighbours(g, positive, incoming=True, relation=F.coalesce(F.col("type_id") != S.TYPES, F.lit(True)))
    found = P.summarise(pointing.join(wanted, "id", "left_semi"), labels)
    return P.ordered(found, "neighbour_text").select("id", "neighbours", F.col("neighbour_text").alias("neighbour_name"), "rank")


def export_pages(spark: SparkSession, base: str) -> DataFrame:
    """The whole value table as linked pages of 50 rows, newest first: the borders of each page."""
    return pages.write_pages(stored_graph(spark, base).values, job_dir(spark, "value_pages", base)).borders
