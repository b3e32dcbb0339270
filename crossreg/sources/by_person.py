"""Registry tables stored by person, so that reports join them without moving them again.

Each table is written once in buckets by the person's id, sorted within each.
Spark then joins and groups the stored tables by person bucket by bucket, where
plain files would be shuffled for every report. Rows without a person join
nothing and stay out.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from crossreg.catalog import KEY
from crossreg.functions.text import sql_name
from crossreg.sinks import run_concurrently

#: Suits about 50 GB a table; for more, choose so many that a bucket has some hundred MB.
BUCKETS = 200


class PersonStore:
    """The tables stored under ``root``; opened by name, like ``PersonStore(spark, root).wage_jobs``.

    Buckets are known to the catalog only, so a table is registered in the
    session's catalog when it is written or first opened.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _table(self, name: str) -> str:
        return f"by_person_{zlib.crc32(self.root.encode()):08x}_{name}"

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Store every table, replacing what this store holds under its name."""
        def store(name: str, rows: DataFrame) -> None:
            (rows.where(f"{KEY} is not null").repartition(self.buckets, KEY)
             .write.mode("overwrite").bucketBy(self.buckets, KEY).sortBy(KEY).option("path", self._path(name))
             .saveAsTable(self._table(name)))

        run_concurrently([lambda name=name, rows=rows: store(name, rows) for name, rows in tables.items()])

    def __getitem__(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._table(name)):
            schema = self.spark.read.parquet(self._path(name)).schema
            columns = ", ".join(f"{sql_name(f.name)} {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(f"CREATE TABLE {self._table(name)} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self._path(name)}'")
        return self.spark.table(self._table(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
