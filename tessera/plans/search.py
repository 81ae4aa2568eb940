"""Search jobs over entity labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import query as Q
from tessera.operators import search as SE
from tessera.plans.graph import stored_graph

QUERY = "river"


def search_entities(spark: SparkSession, base: str) -> DataFrame:
    """Trigram search of names and descriptions for 'river'."""
    g = stored_graph(spark, base)
    return SE.search_entities(Q.entity_labels(g.entities, g.values), QUERY).select("id", "score", "rank")


def search_entities_bulk(spark: SparkSession, base: str) -> DataFrame:
    """Top five entities for every word that occurs in a name."""
    g = stored_graph(spark, base)
    labels = Q.entity_labels(g.entities, g.values)
    return SE.search_entities_bulk(labels, SE.name_words(labels)).select("query", "id", "score", "rank")
