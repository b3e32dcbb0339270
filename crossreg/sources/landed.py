"""Reading landed registry tables.

A landed table is a Parquet dataset named after the table under a root folder
(``<root>/<name>.parquet``). Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan for each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landed tables under one root: ``Tables(spark, root).wage_jobs``.

    Each table is opened once (file listing and Parquet footers) and the same
    DataFrame is handed out on every access. Tables passed by name are used in
    place of those under the root.
    """

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = dict(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]


def read_key_list(spark: SparkSession, path: str, column: str = "cuit") -> DataFrame:
    """A tab-separated key list with a header (such as active tax ids), key cast to long.

    Other columns stay text; a key that is not a whole number becomes null.
    """
    df = spark.read.options(sep="\t", header="true", quote='"', escape='"').csv(path)
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    key = F.when(F.regexp_like(F.trim(F.col(column)), F.lit(r"\A-?[0-9]+\z")),
                 F.trim(F.col(column)).try_cast("long"))
    return df.withColumn(column, key)
