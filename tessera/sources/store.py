"""A folder of named tables whose new versions become visible at once.

Data files are written first, to folders of their own.  One row in the store's ``commits`` table then names the files
that make up every table, so a reader sees a whole version or none of it.  A table also carries the fingerprint of the
input that it was built from: asked for another input, the store rebuilds it instead of answering from old files.

A table with a key is split into hash buckets.  A merge writes only the buckets that hold changed keys and keeps the files
of all others.  One job at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.tables import path_exists

BUCKET = "_bucket"
WHOLE = "all"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under ``paths`` is added, removed or rewritten; reads no data columns."""
    files = [spark.read.parquet(p).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for p in paths]
    marks = [f.agg(F.count("*"), F.sum(F.xxhash64(*f.columns).cast("decimal(38,0)"))).first() for f in files]
    return json.dumps([[path, n, str(mark)] for path, (n, mark) in zip(paths, marks)])


class TableStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _tables(self) -> dict:
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return {}
        last = self.spark.read.parquet(f"{self.folder}/commits").agg(F.max_by("tables", "version")).first()[0]
        return json.loads(last) if last else {}

    def _commit(self, tables: dict) -> None:
        commits = f"{self.folder}/commits"
        version = self.spark.read.parquet(commits).agg(F.max("version")).first()[0] if path_exists(self.spark, commits) else 0
        row = self.spark.createDataFrame([(version + 1, json.dumps(tables))], "version long, tables string")
        row.coalesce(1).write.mode("append").parquet(commits)

    def _write(self, name: str, rows: DataFrame, key: list[str], buckets: int) -> dict[str, str]:
        """Write ``rows`` to new files; the folder of each bucket."""
        path = f"{name}/{uuid.uuid4().hex}"
        if not key:
            rows.write.parquet(f"{self.folder}/{path}")
            return {WHOLE: path}
        bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        placed = rows.withColumn(BUCKET, bucket).repartition(BUCKET)
        placed.write.partitionBy(BUCKET).parquet(f"{self.folder}/{path}")
        filled = self.spark.read.schema(placed.schema).parquet(f"{self.folder}/{path}").select(BUCKET).distinct().collect()
        return {str(b): f"{path}/{BUCKET}={b}" for (b,) in filled}

    def write(self, tables: dict[str, DataFrame], fingerprint: str = "", keys: dict[str, list[str]] | None = None, buckets: int = 16) -> None:
        """Replace ``tables``; all of them change in one commit.  Tables named in ``keys`` can be merged into later."""
        known = self._tables()
        for name, rows in tables.items():
            key = (keys or {}).get(name, [])
            known[name] = {"fingerprint": fingerprint, "schema": rows.schema.json(), "key": key, "buckets": buckets, "files": self._write(name, rows, key, buckets)}
        self._commit(known)

    def _read(self, table: dict, buckets: list[str] | None = None) -> DataFrame:
        files = [f"{self.folder}/{path}" for bucket, path in table["files"].items() if buckets is None or bucket in buckets]
        schema = StructType.fromJson(json.loads(table["schema"]))
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        return self._read(self._tables()[name])

    def merge(self, name: str, rows: DataFrame, touched: DataFrame, fingerprint: str = "") -> None:
        """Make the rows of all ``touched`` keys equal ``rows``: keys without a row go, all other keys stay as they are."""
        known = self._tables()
        table = known[name]
        key = table["key"]
        touched = touched.select(*key).distinct()
        bucket = F.pmod(F.xxhash64(*key), F.lit(table["buckets"])).cast("string")
        changed = [b for (b,) in touched.select(bucket).distinct().collect()]
        kept = self._read(table, changed).join(touched, key, "left_anti")
        new = self._write(name, kept.unionByName(rows.select(*kept.columns)), key, table["buckets"])
        table["files"] = {b: path for b, path in table["files"].items() if b not in changed} | new
        table["fingerprint"] = fingerprint
        self._commit(known)

    def current(self, names: list[str], fingerprint: str, build: Callable[[], dict[str, DataFrame]], keys: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """The tables ``names`` as built from the input with this fingerprint; built and stored first if they are not."""
        known = self._tables()
        if any(known.get(name, {}).get("fingerprint") != fingerprint for name in names):
            self.write(build(), fingerprint, keys)
            known = self._tables()
        return {name: self._read(known[name]) for name in names}
