"""Jobs that start from return archives held in a table (``archive, office, received_at, content``).

:func:`land_archives` unpacks every archive once and lands what it holds. A
damaged archive gives no rows anywhere; it is listed with the reason under
``_damaged`` while the others go on. ``_archives`` says which office sent each
landed archive, and when, so that later jobs can put deliveries in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import ACTIVE_IDS_TABLE, DATA_MEMBERS, KEY, schema_of
from crossreg.operators.coverage import active_coverage, registry_sources
from crossreg.plans import reports as rp
from crossreg.plans.landing import LandedDelivery, land_delivery
from crossreg.plans.runs import run_reports_per_archive
from crossreg.session import new_run_dir, staged
from crossreg.sinks import archives_in, write_by_archive, write_tsv
from crossreg.sources.archives import read_archive_table
from crossreg.sources.landed import read_key_list, read_table

ARCHIVES_TABLE = "delivery_archives"
RECEIVED = "_archives"
DAMAGED = "_damaged"
RECEIVED_SCHEMA = schema_of("office string, received_at timestamp, archive string")


def unpacked_lines(archives: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """The lines of all sound archives, unpacked once, and ``(received_at, damage, archive)`` of the damaged ones."""
    unpacked = staged(read_archive_table(archives), f"{out_root}/_unpacked/{uuid.uuid4().hex}")
    return (unpacked.where("damage is null").drop("damage"),
            unpacked.where("damage is not null").select("received_at", "damage", "archive"))


def land_archives(spark: SparkSession, archives: DataFrame, out_root: str) -> LandedDelivery:
    """Land every sound archive of ``archives`` under ``out_root`` and list the damaged ones."""
    lines, damaged = unpacked_lines(archives, out_root)
    write_by_archive(damaged, f"{out_root}/{DAMAGED}", archives_in(damaged, f"{out_root}/{DAMAGED}"))
    land_delivery(spark, lines, out_root, copy_lines=False)
    sound = archives.join(damaged.select("archive"), "archive", "left_anti").select(
        "office", F.col("received_at").cast("timestamp"), "archive")
    write_by_archive(sound, f"{out_root}/{RECEIVED}", archives_in(sound, f"{out_root}/{RECEIVED}"))
    return LandedDelivery(spark, out_root)


def received(landed: LandedDelivery) -> DataFrame:
    """``(archive, office, received_at)`` of every landed archive."""
    return (landed.spark.read.schema(RECEIVED_SCHEMA).parquet(f"{landed.out_root}/{RECEIVED}")
            .select("archive", "office", "received_at"))


def found_tables(landed: LandedDelivery) -> DataFrame:
    """``(archive, office, received_at, table_name)`` of every data table that a landed archive held, also without rows."""
    return (landed.manifest.where(F.col("found") & F.col("table_name").isin(list(DATA_MEMBERS))).select("archive", "table_name").join(received(landed), "archive")
            .select("archive", "office", "received_at", "table_name"))


def land_archive_table(spark: SparkSession, root: str, job: str) -> LandedDelivery:
    """Land ``<root>/delivery_archives.parquet`` into a fresh run folder of ``job``."""
    return land_archives(spark, read_table(spark, root, ARCHIVES_TABLE), f"{new_run_dir(spark, job)}/landed")


def report_archives(spark: SparkSession, archives: DataFrame, out_root: str) -> DataFrame:
    """From raw archives to the four live reports of each; returns the screening of all, by archive."""
    landed = land_archives(spark, archives, f"{out_root}/landed")
    run_reports_per_archive(spark, landed, f"{out_root}/reports")
    return spark.read.parquet(f"{out_root}/reports/screening")


def archive_report_run(spark: SparkSession, root: str) -> DataFrame:
    return report_archives(spark, read_table(spark, root, ARCHIVES_TABLE), new_run_dir(spark, "archive_report_run"))


def active_check_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """The active cross-check of each archive alone, with the tax ids written to and read from a text file."""
    path = new_run_dir(spark, "active_check")
    write_tsv(read_table(spark, root, ACTIVE_IDS_TABLE), f"{path}/active_ids", single_file=False)
    landed = land_archives(spark, read_table(spark, root, ARCHIVES_TABLE), f"{path}/landed")
    return active_coverage(landed.enrollees, read_key_list(spark, f"{path}/active_ids"), registry_sources(landed),
                           by=("archive",), groups=landed.archives)


def registry_membership_by_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and enrolled person, the registries of that archive in which the person appears."""
    landed = land_archive_table(spark, root, "membership_by_archive")
    found = rp.membership_report(landed, by=("archive",)).join(received(landed), "archive")
    return found.select("archive", "office", "received_at", KEY, *[c for c in found.columns if found.schema[c].dataType.typeName() == "boolean"])
