"""History jobs over the value log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas as S
from tessera.operators import edits as E
from tessera.operators import history as H
from tessera.plans.graph import load_graph

AS_OF = 43_000_000
LATER = 46_000_000


def history(spark: SparkSession, base: str) -> DataFrame:
    g = load_graph(spark, base)
    return H.build_history(E.value_events(g.typed_values, g.value_ops))


def build_history(spark: SparkSession, base: str) -> DataFrame:
    """Value versions with the block span each was valid for."""
    return history(spark, base)


def state_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The value table as it stood at block 43,000,000."""
    return H.state_as_of(history(spark, base), AS_OF)


def _river(state: DataFrame) -> DataFrame:
    return state.where((F.col("property_id") == S.NAME) & F.lower("value").contains("river")).select(F.col("entity_id").alias("id"))


def result_changes(spark: SparkSession, base: str) -> DataFrame:
    """Entities whose NAME contains 'river' at block 46,000,000 but not 43,000,000, or the reverse."""
    h = history(spark, base)
    return H.result_changes(_river(H.state_as_of(h, AS_OF)), _river(H.state_as_of(h, LATER)))
