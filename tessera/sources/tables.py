"""Reading the landed tables.

Every event table starts with the chain position ``block_number, log_index``
and ``block_time``.  Logs may land twice (exact copies) and late; order is a
column, never file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import POSITION


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table, ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()).exists(name)


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per chain position: landed copies of a log are identical, keep one."""
    return df.dropDuplicates(list(POSITION))


def position_key() -> F.Column:
    """Orderable chain position of an event row."""
    return F.struct(F.col("block_number"), F.col("log_index"))


def has_rows_at(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds data files or partitions, not only the marks of a finished write."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(where) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(where))
