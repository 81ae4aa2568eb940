"""Tables cut into linked pages that a client walks by cursor.

Rows are written in their order, with the number of their page.  A cursor stands for the order key of one row.  A fetch
finds the cursor's page in the small table of page borders, and reads only the files and row groups of the pages it needs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import positional_rank

KEY = ("updated_block", "entity_id", "property_id", "space_id")


def order_key(source: str = "") -> Column:
    """The order as one ascending value: newest block first, then the ids."""
    at = [F.col(f"{source}{c}") for c in KEY]
    return F.struct((-at[0]).alias("age"), *[c.alias(name) for c, name in zip(at[1:], KEY[1:])])


class Pages(NamedTuple):
    rows: DataFrame
    borders: DataFrame
    size: int

    def _near(self, cursor: tuple, n: int, forward: bool) -> DataFrame:
        key = F.struct(F.lit(-cursor[0]).cast("long").alias("age"), *[F.lit(c).alias(name) for c, name in zip(cursor[1:], KEY[1:])])
        here = self.borders.where(order_key("last_row.") >= key).agg(F.min("page")).first()[0]
        last = self.borders.agg(F.max("page")).first()[0] or 0
        here, reach = here or last + 1, -(-n // self.size)
        pages = F.col("page").between(here, here + reach) if forward else F.col("page").between(here - reach, here)
        beyond = order_key() > key if forward else order_key() < key
        return self.rows.where(pages & beyond).orderBy(order_key() if forward else order_key().desc()).limit(n)

    def after(self, cursor: tuple, n: int) -> DataFrame:
        """The first ``n`` rows after the cursor, which need not be a row of the table."""
        return self._near(cursor, n, True)

    def before(self, cursor: tuple, n: int) -> DataFrame:
        """The last ``n`` rows before the cursor, in order."""
        return self._near(cursor, n, False).orderBy(order_key())


def write_pages(values: DataFrame, folder: str, size: int = 50) -> Pages:
    """Write ``values`` and their page borders under ``folder``."""
    spark = values.sparkSession
    order = [F.desc("updated_block"), *[F.asc(c) for c in KEY[1:]]]
    page = F.floor((F.col("position") - 1) / size) + 1
    positional_rank(values, order, name="position").withColumn("page", page).write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    key = F.struct(*KEY)
    borders = rows.groupBy("page").agg(F.count("*").alias("row_count"), F.min_by(key, "position").alias("first_row"), F.max_by(key, "position").alias("last_row"))
    last = rows.select(F.max("page")).scalar()
    linked = borders.withColumns({"has_previous": F.col("page") > 1, "has_next": F.col("page") < last})
    linked.write.mode("overwrite").parquet(f"{folder}/borders")
    return Pages(rows, spark.read.parquet(f"{folder}/borders"), size)
