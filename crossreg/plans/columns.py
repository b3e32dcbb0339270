"""Jobs about the columns that deliveries bring, those that the catalog lacks included."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import DATA_MEMBERS, DELIVERY_LINES_TABLE
from crossreg.operators.columns import code_links, column_types
from crossreg.plans.archives import ARCHIVES_TABLE, unpacked_lines
from crossreg.session import new_run_dir, staged
from crossreg.sinks import run_concurrently, write_parquet
from crossreg.sources import delivery as dl
from crossreg.sources.landed import read_table


def _first_value(name: str) -> Column:
    """A line's value in the column ``name``; the first that isn't null if the header repeats the name."""
    own = F.transform("fields", lambda value, i: F.when(F.get("header", i) == name, value))
    return F.get(F.array_compact(own), 0)


def land_column_types(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Find the type of every delivered column, and land the columns that the catalog lacks.

    The latter go to ``<out_root>/<dataset>``, one table per registry, with
    ``archive``, ``line_no`` and each column in the type that fits all archives.
    """
    headers = staged(dl.member_headers(lines), f"{out_root}/_headers")
    data = staged(dl.member_data(lines, headers, with_header=True), f"{out_root}/_data")
    known = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(c).alias("c")) for m, s in DATA_MEMBERS.items() for c in s.expected_header])
    types = staged(column_types(dl.cells(data), headers).withColumn(
        "in_catalog", F.array_contains(known, F.struct(F.col("table_name").alias("m"), F.col("column_name").alias("c")))), f"{out_root}/_types")

    extra = defaultdict(dict)
    # names of columns only
    for table, column, kind in types.where("not in_catalog").select("table_name", "column_name", "common_type").distinct().collect():
        extra[table][column] = kind or "string"

    def land(table: str, columns: dict[str, str]) -> None:
        rows = data.where((F.col("table_name") == table) & F.col("well_formed")
                          & F.arrays_overlap("header", F.array(*[F.lit(c) for c in columns])))
        write_parquet(rows.select("archive", "line_no", *[_first_value(c).cast(kind).alias(c) for c, kind in sorted(columns.items())]),
                      f"{out_root}/{DATA_MEMBERS[table].dataset}")

    run_concurrently([lambda t=t, c=c: land(t, c) for t, c in extra.items()])
    return types.select("archive", "table_name", "column_name", "in_catalog", "non_null", "data_type", "common_type")


def delivered_column_types(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "column_types")
    lines, _ = unpacked_lines(read_table(spark, root, ARCHIVES_TABLE), path)
    return land_column_types(spark, lines, f"{path}/columns")


def code_table_links(spark: SparkSession, root: str) -> DataFrame:
    """Which registry columns each code table can decode, over all deliveries."""
    lines = read_table(spark, root, DELIVERY_LINES_TABLE)
    return code_links(dl.cells(dl.member_data(lines, dl.member_headers(lines), with_header=True)), dl.code_tables(lines))
