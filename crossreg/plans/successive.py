"""Jobs over successive deliveries of the same offices, from raw archives on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import DATA_MEMBERS, KEY
from crossreg.operators import successive
from crossreg.plans.archives import found_tables, land_archive_table, received
from crossreg.plans.landing import LandedDelivery, read_landed
from crossreg.plans.reports import screening_report
from crossreg.session import new_run_dir, staged
from crossreg.sinks import run_concurrently, write_parquet


def screening_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per office and delivery: who newly breaks an eligibility rule, and who no longer does."""
    landed = land_archive_table(spark, root, "screening_changes")
    return successive.screening_changes(screening_report(landed, by=("archive",)), found_tables(landed))


def write_register_changes(spark: SparkSession, landed: LandedDelivery, out_root: str) -> DataFrame:
    """Compare every registry with the office's delivery before; write the rows added and removed.

    Each registry's changed rows are written with all their columns under
    ``<out_root>/<dataset>``, with the comparison they belong to and ``change``.
    Returns how many rows of each person were added and removed.
    """
    tables = {member: read_landed(spark, landed.out_root, member) for member in DATA_MEMBERS}
    changed = staged(successive.unpaired_rows(tables, landed.headers, found_tables(landed)), f"{out_root}/_rows")

    def write(member: str) -> None:
        own = changed.where(F.col("table_name") == member).select(
            "office", F.col("archive").alias("later_archive"), "previous_archive",
            F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"), F.col("row_archive").alias("archive"), "line_no")
        write_parquet(tables[member].join(own.hint("merge"), ["archive", "line_no"]), f"{out_root}/{DATA_MEMBERS[member].dataset}")

    run_concurrently([lambda member=member: write(member) for member in tables])
    return changed.groupBy("office", "table_name", "archive", "previous_archive", KEY).agg(
        F.count_if(F.col("side") > 0).alias("added"), F.count_if(F.col("side") < 0).alias("removed"))


def register_changes(spark: SparkSession, root: str) -> DataFrame:
    landed = land_archive_table(spark, root, "register_changes")
    return write_register_changes(spark, landed, new_run_dir(spark, "changed_rows"))


def code_history(landed: LandedDelivery) -> DataFrame:
    """The descriptions of every code over time: when each was first delivered and what replaced it when."""
    lines = landed.codes.where("codigo is not null").groupBy("archive", "tabla", "codigo").agg(
        F.min_by(F.struct("descripcion"), "line_no").alias("first"))
    values = lines.join(received(landed), "archive").select(
        "archive", "received_at", "tabla", "codigo", F.col("first.descripcion").alias("descripcion"))
    return successive.validity_periods(values, ["tabla", "codigo"], "descripcion")


def code_table_history(spark: SparkSession, root: str) -> DataFrame:
    return code_history(land_archive_table(spark, root, "code_table_history"))
