"""Sinks: tab-separated reports, report bundles and Parquet tables of many archives.

Every write is a distributed ``DataFrame.write``; nothing is collected to the
driver. A retried or rerun job replaces its output instead of appending it twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

#: Folders that the archives of a table are spread over, and the column named after them.
ARCHIVE_PARTS = 16
PART = "part"

#: Options for tab-separated text: header line, null as an empty field, fields
#: holding a tab or quote quoted with doubled quotes, spaces kept.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_tsv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as tab-separated text with a header line, in the DataFrame's row order.

    ``single_file`` writes one part file; use it for reports whose size is
    bounded by their groups (provinces, localities), not by people.
    """
    out = df
    if single_file:
        # one task may take the sorted partitions in any order, so it sorts by their numbering again
        out = (df.withColumn("_place", F.monotonically_increasing_id()).coalesce(1)
               .sortWithinPartitions("_place").drop("_place"))
    out.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated text written by :func:`write_tsv` back with a known schema."""
    # an unquoted empty field is null; a quoted empty field ("") is empty text. The reader
    # maps both to its null value, so quoted-empty fields are read as a marker first.
    marker = "\u0000"
    df = (spark.read.schema(schema).options(**TSV_OPTIONS).option("emptyValue", marker)
          .option("mode", "FAILFAST").option("multiLine", "true").csv(path))
    return df.select(*[
        F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def archives_in(archives: DataFrame, path: str) -> DataFrame | None:
    """Those of ``archives`` that a table written by :func:`write_by_archive` has rows of; None without any."""
    spark = archives.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    found = spark.read.parquet(path).select("archive").join(archives, "archive", "left_semi").distinct()
    return None if found.isEmpty() else found


def write_by_archive(df: DataFrame, path: str, again: DataFrame | None = None) -> None:
    """Add the rows of some archives to a table, in place of those that the archives of ``again`` have there.

    Archives share a fixed number of folders (``part``, by a hash of their
    names), so files grow with the rows, not with the number of archives. Other
    archives' rows stay. A new table starts with a file without rows, so it can
    always be read with its columns.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
    schema = StructType([*df.schema.fields, StructField(PART, IntegerType())])
    for version in finished_versions(spark, f"{path}/_next"):
        # a run stopped while it replaced folders: finish that, then leave nothing to repeat
        _replace_parts(spark.read.schema(schema).parquet(f"{path}/_next/v={version}"), path)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/_next/v={version}")

    rows = df.withColumn(PART, _part_of_archive())
    if again is not None:
        # numbers of folders only
        parts = [r[0] for r in again.select(_part_of_archive()).distinct().collect()]
        others = (spark.read.schema(schema).parquet(path).where(F.col(PART).isin(parts))
                  .join(again, "archive", "left_anti"))
        following = f"{path}/_next/v={uuid.uuid4().hex}"
        others.unionByName(rows.where(F.col(PART).isin(parts))).hint("rebalance", PART).write.parquet(following)
        content = spark.read.schema(schema).parquet(following)
        _replace_parts(content, path)
        for part in set(parts) - {r[0] for r in content.select(PART).distinct().collect()}:
            if path_exists(spark, f"{path}/{PART}={part}"):
                spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/{PART}={part}")
        remove_tree(spark, following)
        rows = rows.where(~F.col(PART).isin(parts))
    rows.hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(path)


def _part_of_archive() -> Column:
    return F.pmod(F.crc32("archive"), F.lit(ARCHIVE_PARTS)).cast("int").alias(PART)


def _replace_parts(content: DataFrame, path: str) -> None:
    """Replace the folders that ``content`` has rows for."""
    (content.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (for example its staging area)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written versions (``<path>/v=<name>``) of a small table, oldest first."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    return sorted(n[len("v="):] for n in names if n.startswith("v=") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def run_concurrently(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads at the same
    time, so many small writes share the cluster instead of queueing. The
    first failure is raised after every action has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
