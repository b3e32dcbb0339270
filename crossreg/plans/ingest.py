"""Ingest queries over the raw line table of a delivery (``<root>/delivery_lines.parquet``).

Each function takes ``(spark, root)`` and returns a lazy DataFrame; the
DataFrame-level building blocks are in :mod:`crossreg.sources.delivery`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossreg.catalog import DELIVERY_LINES_TABLE, FIXED_WIDTH_TABLE
from crossreg.sources import delivery as dl
from crossreg.sources.fixed_width import parse_fixed_width
from crossreg.sources.landed import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELIVERY_LINES_TABLE)


def _typed(member: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        headers, data = dl.parse_delivery(_lines(spark, root), (member,))
        return dl.typed_table(headers, data, member)

    query.__name__ = f"typed_{member.lower()}"
    query.__doc__ = f"Typed rows of every archive's {member} member, bound by header name."
    return query


persons_from_delivery = _typed("DATOS")
vehicles_from_delivery = _typed("PADRON_AUTOMOTORES")
wages_from_delivery = _typed("EMPLEO_DEPENDIENTE")
pensions_from_delivery = _typed("JUBILACIONES_PENSIONES")
properties_from_delivery = _typed("INMUEBLES")
companies_from_delivery = _typed("PERSONAS_JURIDICAS")
deaths_from_delivery = _typed("FALLECIDOS")
boats_from_delivery = _typed("EMBARCACIONES")
aircraft_from_delivery = _typed("AERONAVES")
self_employment_from_delivery = _typed("EMPLEO_INDEPENDIENTE")
roster_from_delivery = _typed("B00")


def benefits_from_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The PNC, RUBPS and ASIGNACIONES members of every archive, stacked with their registry."""
    headers, data = dl.parse_delivery(_lines(spark, root), dl.BENEFIT_MEMBERS)
    return dl.benefits_table(headers, data)


def decoded_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.decode_lines(_lines(spark, root))


def archive_member_listing(spark: SparkSession, root: str) -> DataFrame:
    return dl.list_members(_lines(spark, root))


def delivery_manifest(spark: SparkSession, root: str) -> DataFrame:
    return dl.manifest(_lines(spark, root))


def delivery_cells(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return dl.cells(dl.member_data(lines, dl.member_headers(lines), with_header=True))


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    return dl.header_drift(dl.member_headers(_lines(spark, root)))


def malformed_rows(spark: SparkSession, root: str) -> DataFrame:
    headers, data = dl.parse_delivery(_lines(spark, root))
    return dl.malformed(data)


def code_tables_from_delivery(spark: SparkSession, root: str) -> DataFrame:
    return dl.code_tables(_lines(spark, root))


def headerless_member_parse(spark: SparkSession, root: str) -> DataFrame:
    return dl.headerless(_lines(spark, root))


def fixed_width_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_fixed_width(read_table(spark, root, FIXED_WIDTH_TABLE))
