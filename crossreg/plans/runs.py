"""End-to-end jobs: reports computed together and written as one bundle.

Each job writes every report as its own dataset under one output root and
returns a small DataFrame with one row per output and its row count, read back
from what was written (so the counts describe the files, not a recomputation).

* :func:`run_live_reports`: vehicle, property, screening and coverage reports;
  screening takes its asset flags from the vehicle and property reports written
  by the same run; coverage is also written as tab-separated text.
* :func:`run_notebook_reports`: profile, active cross-check, coverage with raw
  sex codes, vehicle, property and 45000 screening reports.
* :func:`run_legacy_reports`: row-count vehicle report, property report,
  first-record screening, and a full Parquet dump of every registry table.
* :func:`run_reports_per_archive`: the live reports computed separately for
  every archive of a landed delivery, each row tagged with its archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import DELIVERY_LINES_TABLE, KEY, LANDED_TABLES
from crossreg.operators.screening import screen_first_record
from crossreg.plans import reports as rp
from crossreg.plans.landing import LandedDelivery, land_delivery
from crossreg.session import new_run_dir
from crossreg.sinks import read_tsv, run_concurrently, write_parquet, write_tsv
from crossreg.sources.landed import Tables, read_table


def _count_rows(spark: SparkSession, outputs: list[tuple[str, str, object]], label: str) -> DataFrame:
    """``(label, rows)`` per written output; ``outputs`` holds (name, path, schema or None)."""
    parts = []
    for name, path, schema in outputs:
        df = read_tsv(spark, path, schema) if schema is not None else spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows"))
    return reduce(DataFrame.unionByName, parts)


def _write_sorted(rows: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    """Write report rows in the order of people and their lines."""
    write_parquet(rows.orderBy(*by, KEY, "line_no"), path)


def run_live_reports(spark: SparkSession, t, out_root: str) -> DataFrame:
    """Vehicle, property, screening (limit 70981, with death date) and coverage reports."""
    coverage = rp.coverage_report(t)
    run_concurrently([
        lambda: _write_sorted(rp.vehicle_report(t.person_data, t.vehicle_titles), f"{out_root}/multi_vehicle"),
        lambda: _write_sorted(rp.property_report(t.property_titles), f"{out_root}/multi_property"),
        lambda: write_tsv(coverage, f"{out_root}/coverage"),
    ])
    vehicles = spark.read.parquet(f"{out_root}/multi_vehicle")
    properties = spark.read.parquet(f"{out_root}/multi_property")
    write_parquet(rp.screening_report(t, vehicles, properties), f"{out_root}/screening")
    return _count_rows(spark, [
        ("multi_vehicle", f"{out_root}/multi_vehicle", None),
        ("multi_property", f"{out_root}/multi_property", None),
        ("screening", f"{out_root}/screening", None),
        ("coverage", f"{out_root}/coverage", coverage.schema),
    ], "report")


def run_notebook_reports(spark: SparkSession, t, out_root: str) -> DataFrame:
    """Profile, active cross-check, raw-sex coverage, vehicle, property and 45000 screening."""
    coverage = rp.coverage_report(t, sex="raw")
    run_concurrently([
        lambda: write_parquet(rp.profile_report(t), f"{out_root}/table_profile"),
        lambda: write_parquet(rp.active_coverage_report(t), f"{out_root}/active_coverage"),
        lambda: write_tsv(coverage, f"{out_root}/coverage_raw_sex"),
        lambda: _write_sorted(rp.vehicle_report(t.person_data, t.vehicle_titles), f"{out_root}/multi_vehicle"),
        lambda: _write_sorted(rp.property_report(t.property_titles), f"{out_root}/multi_property"),
    ])
    vehicles = spark.read.parquet(f"{out_root}/multi_vehicle")
    properties = spark.read.parquet(f"{out_root}/multi_property")
    write_parquet(rp.screening_report(t, vehicles, properties, limit=rp.NOTEBOOK_INCOME_LIMIT,
                                      with_death_date=False), f"{out_root}/screening_45000")
    return _count_rows(spark, [
        ("table_profile", f"{out_root}/table_profile", None),
        ("active_coverage", f"{out_root}/active_coverage", None),
        ("coverage_raw_sex", f"{out_root}/coverage_raw_sex", coverage.schema),
        ("multi_vehicle", f"{out_root}/multi_vehicle", None),
        ("multi_property", f"{out_root}/multi_property", None),
        ("screening_45000", f"{out_root}/screening_45000", None),
    ], "report")


def run_legacy_reports(spark: SparkSession, t, out_root: str) -> DataFrame:
    """Row-count vehicle report, property report, first-record screening, and a full table dump."""
    first = screen_first_record(t.person_data, t.wage_jobs, t.pension_payments, t.death_records,
                                t.company_roles, t.vehicle_titles, t.property_titles)
    writes = [
        lambda: _write_sorted(rp.vehicle_report(t.person_data, t.vehicle_titles, count_null_plates=True),
                              f"{out_root}/multi_vehicle_by_rows"),
        lambda: _write_sorted(rp.property_report(t.property_titles), f"{out_root}/multi_property"),
        lambda: write_parquet(first.orderBy(KEY, "line_no"), f"{out_root}/screening_first_record"),
    ]
    outputs = [(n, f"{out_root}/{n}", None)
               for n in ("multi_vehicle_by_rows", "multi_property", "screening_first_record")]
    for name in LANDED_TABLES:
        writes.append(lambda n=name: write_parquet(t[n], f"{out_root}/dump/{n}"))
        outputs.append((name, f"{out_root}/dump/{name}", None))
    run_concurrently(writes)
    return _count_rows(spark, outputs, "name")


def run_reports_per_archive(spark: SparkSession, t: LandedDelivery, out_root: str) -> DataFrame:
    """The live reports with every key extended by ``archive``: ``(archive, report, rows)``.

    Every landed archive has a row for every report, with 0 where it is empty;
    the coverage of an archive without a roster is its TOTAL row of zeros.
    """
    by = ("archive",)
    run_concurrently([
        lambda: _write_sorted(rp.vehicle_report(t.person_data, t.vehicle_titles, by=by),
                              f"{out_root}/multi_vehicle", by),
        lambda: _write_sorted(rp.property_report(t.property_titles, by=by), f"{out_root}/multi_property", by),
        lambda: write_parquet(rp.coverage_report(t, by=by, groups=t.archives), f"{out_root}/coverage"),
    ])
    vehicles = spark.read.parquet(f"{out_root}/multi_vehicle")
    properties = spark.read.parquet(f"{out_root}/multi_property")
    write_parquet(rp.screening_report(t, vehicles, properties, by=by), f"{out_root}/screening")
    names = ("multi_vehicle", "multi_property", "screening", "coverage")
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out_root}/{name}").groupBy("archive")
        .agg(F.count(F.lit(1)).alias("rows")).select("archive", F.lit(name).alias("report"), "rows")
        for name in names])
    every = t.archives.select("archive", F.explode(F.array(*[F.lit(n) for n in names])).alias("report"))
    return every.join(counts, ["archive", "report"], "left").select(
        "archive", "report", F.coalesce("rows", F.lit(0)).alias("rows"))


# --------------------------------------------------------------------------
# Jobs over a root folder of landed tables or raw delivery lines
# --------------------------------------------------------------------------

def report_run(spark: SparkSession, root: str) -> DataFrame:
    return run_live_reports(spark, Tables(spark, root), new_run_dir(spark, "report_run"))


def notebook_report_run(spark: SparkSession, root: str) -> DataFrame:
    return run_notebook_reports(spark, Tables(spark, root), new_run_dir(spark, "notebook_report_run"))


def legacy_report_run(spark: SparkSession, root: str) -> DataFrame:
    return run_legacy_reports(spark, Tables(spark, root), new_run_dir(spark, "legacy_report_run"))


def reports_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Land every archive of ``<root>/delivery_lines.parquet``, then report per archive."""
    run = new_run_dir(spark, "reports_per_delivery")
    land_delivery(spark, read_table(spark, root, DELIVERY_LINES_TABLE), f"{run}/landed",
                  copy_lines=False)
    return run_reports_per_archive(spark, LandedDelivery(spark, f"{run}/landed"), f"{run}/reports")


def export_coverage_tsv(spark: SparkSession, t, out_path: str) -> DataFrame:
    """Write the coverage report with its TOTAL row as one tab-separated file; return it read back."""
    coverage = rp.coverage_report(t)
    write_tsv(coverage, out_path)
    return read_tsv(spark, out_path, coverage.schema)


def coverage_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    return export_coverage_tsv(spark, Tables(spark, root), f"{new_run_dir(spark, 'coverage_tsv')}/coverage")


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """The coverage report, written as a tab-separated file (TOTAL last) and returned as read back."""
    return export_coverage_tsv(spark, Tables(spark, root), f"{new_run_dir(spark, 'coverage')}/coverage")
