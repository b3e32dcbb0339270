"""Landing return archives as typed registry tables.

``land_delivery`` turns the raw line table of any number of archives into:

* one typed Parquet table per data member (``persons``, ``vehicles`` ...),
  with ``archive`` and ``line_no`` columns;
* ``code_tables``: every line of every code table, tagged by archive and table;
* ``_headers``: the column names that each data table arrived with;
* ``_manifest``: for every archive and expected member, whether it arrived;
* ``_quarantine``: data lines that could not be landed cleanly, with a reason;
* ``_summary``: per archive and data table, lines landed, rejected and landed
  with a bad number.

Lines are decoded and split once into a staging dataset partitioned by table,
so each typed table reads only its own partition; the independent table writes
then run as concurrent Spark jobs. Archives share a fixed number of folders per
table. Rerunning an archive replaces its rows, also where it no longer has any,
and never appends it twice. Every row is kept; nothing is de-duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crossreg.catalog import DATA_MEMBERS, DELIVERY_LINES_TABLE, MemberSpec, schema_of, spark_type
from crossreg.session import new_run_dir, staged
from crossreg.sinks import archives_in, remove_tree, run_concurrently, write_by_archive
from crossreg.sources import delivery as dl
from crossreg.sources.landed import read_table

MANIFEST = "_manifest"
QUARANTINE = "_quarantine"
SUMMARY = "_summary"
CODES = "code_tables"
HEADERS = "_headers"

SUMMARY_SCHEMA = schema_of(
    "archive string, table_name string, found boolean, rows_landed bigint, rows_rejected bigint, "
    "rows_bad_number bigint")
MANIFEST_SCHEMA = schema_of(
    "archive string, table_name string, member string, found boolean, data_lines bigint")
QUARANTINE_SCHEMA = schema_of(
    "archive string, table_name string, line_no bigint, reason string")
CODES_SCHEMA = schema_of("archive string, tabla string, line_no bigint, codigo string, descripcion string")
HEADERS_SCHEMA = StructType([*schema_of("archive string, table_name string").fields,
                             StructField("header", ArrayType(StringType()))])


def table_schema(spec: MemberSpec) -> StructType:
    """Declared schema of a landed member table, in its column order."""
    def dtype(c: str):
        if c == "archive":
            return spark_type("string")
        if c == "line_no":
            return spark_type("bigint")
        return spark_type(spec.type_of(c))
    return StructType([StructField(c, dtype(c)) for c in spec.output_columns])


def read_landed(spark: SparkSession, out_root: str, member: str) -> DataFrame:
    """A landed member table, read with its declared schema (empty when nothing landed)."""
    spec = DATA_MEMBERS[member]
    return (spark.read.schema(table_schema(spec)).parquet(f"{out_root}/{spec.dataset}")
            .select(*spec.output_columns))


def _summary(data: DataFrame, manifest: DataFrame) -> DataFrame:
    stats = data.groupBy("archive", "table_name").agg(
        F.count_if("well_formed").cast("long").alias("rows_landed"),
        F.count_if(~F.col("well_formed")).cast("long").alias("rows_rejected"),
        F.count_if("bad_number").cast("long").alias("rows_bad_number"),
    )
    return (
        manifest.where(F.col("table_name").isin(list(DATA_MEMBERS)))
        .select("archive", "table_name", "found")
        .join(stats, ["archive", "table_name"], "left")
        .select("archive", "table_name", "found",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("rows_landed", "rows_rejected", "rows_bad_number")])
    )


def land_delivery(spark: SparkSession, lines: DataFrame, out_root: str, copy_lines: bool = True) -> DataFrame:
    """Land every archive of ``lines`` under ``out_root``; returns the landing summary.

    The summary has one row per archive and data table: ``found``,
    ``rows_landed`` (well-formed data lines), ``rows_rejected`` (wrong field
    count) and ``rows_bad_number`` (landed with a null number).

    The lines are read several times. ``copy_lines`` writes them once first, so
    that each archive is opened and unpacked once; lines that already are a
    Parquet table need no copy.
    """
    stage = f"{out_root}/_staging/{uuid.uuid4().hex}"
    if copy_lines:
        lines = staged(lines, f"{stage}/lines")
    headers = dl.member_headers(lines)
    headers.write.mode("overwrite").parquet(f"{stage}/headers")
    staged_headers = spark.read.parquet(f"{stage}/headers")
    data = dl.member_data(lines, staged_headers)
    run_concurrently([
        lambda: dl.code_tables(lines).write.mode("overwrite").parquet(f"{stage}/codes"),
        lambda: data.write.mode("overwrite").partitionBy("table_name").parquet(f"{stage}/data"),
        lambda: dl.manifest(lines).write.mode("overwrite").parquet(f"{stage}/manifest"),
    ])
    parsed = spark.read.schema(data.schema).parquet(f"{stage}/data")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{stage}/manifest")
    codes = spark.read.schema(CODES_SCHEMA).parquet(f"{stage}/codes")

    again = archives_in(manifest, f"{out_root}/{MANIFEST}")
    if again is not None:
        again = staged(again, f"{stage}/again")
    # the manifest goes first: it tells a restarted run which archives have rows to replace
    write_by_archive(manifest, f"{out_root}/{MANIFEST}", again)
    writes = [
        (lambda m=member, s=spec: write_by_archive(
            dl.typed_table(staged_headers, parsed, m), f"{out_root}/{s.dataset}", again))
        for member, spec in DATA_MEMBERS.items()
    ]
    names = staged_headers.where("header is not null").select(*HEADERS_SCHEMA.fieldNames())
    writes += [
        lambda: write_by_archive(codes, f"{out_root}/{CODES}", again),
        lambda: write_by_archive(names, f"{out_root}/{HEADERS}", again),
        lambda: write_by_archive(dl.malformed(parsed), f"{out_root}/{QUARANTINE}", again),
        lambda: write_by_archive(_summary(parsed, manifest), f"{out_root}/{SUMMARY}", again),
    ]
    run_concurrently(writes)
    remove_tree(spark, stage)
    return read_summary(spark, out_root)


def read_summary(spark: SparkSession, out_root: str) -> DataFrame:
    return (spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out_root}/{SUMMARY}")
            .select(*SUMMARY_SCHEMA.fieldNames()))


def delivery_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the archives of ``<root>/delivery_lines.parquet`` into a fresh run folder."""
    out_root = new_run_dir(spark, "delivery_landing")
    return land_delivery(spark, read_table(spark, root, DELIVERY_LINES_TABLE), out_root, copy_lines=False)


class LandedDelivery:
    """Landed member tables under the names the reports read.

    Maps ``person_data`` to the landed ``DATOS`` table, ``enrollees`` to the
    roster, ``social_benefits`` to the three benefit registries stacked, and so
    on, so the registry reports run unchanged on a landing (with ``archive`` in
    every row).
    """

    _MEMBERS = {
        "enrollees": "B00",
        "person_data": "DATOS",
        "wage_jobs": "EMPLEO_DEPENDIENTE",
        "pension_payments": "JUBILACIONES_PENSIONES",
        "vehicle_titles": "PADRON_AUTOMOTORES",
        "property_titles": "INMUEBLES",
        "death_records": "FALLECIDOS",
        "company_roles": "PERSONAS_JURIDICAS",
    }

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.out_root = out_root

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.out_root}/{name}").select(*schema.fieldNames())

    @property
    def manifest(self) -> DataFrame:
        """For every landed archive and expected table, whether it arrived."""
        return self._table(MANIFEST, MANIFEST_SCHEMA)

    @property
    def headers(self) -> DataFrame:
        """``(archive, table_name, header)``: the column names that each data table arrived with."""
        return self._table(HEADERS, HEADERS_SCHEMA)

    @property
    def codes(self) -> DataFrame:
        """Every landed code-table line."""
        return self._table(CODES, CODES_SCHEMA)

    @property
    def archives(self) -> DataFrame:
        """Every landed archive, with or without rows."""
        return self.manifest.select("archive").distinct()

    def __getitem__(self, name: str) -> DataFrame:
        if name == "social_benefits":
            parts = []
            for m in dl.BENEFIT_MEMBERS:
                df = read_landed(self.spark, self.out_root, m).withColumn("registry", F.lit(m))
                parts.append(df.select(
                    "archive", "line_no", "registry",
                    *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                      for c, t in ((c, dl.BENEFIT_TYPES.get(c, "string")) for c in dl.BENEFIT_COLUMNS)]))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        return read_landed(self.spark, self.out_root, self._MEMBERS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
