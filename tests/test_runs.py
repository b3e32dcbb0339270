"""End-to-end jobs: their bundles hold exactly the reports computed alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crossreg.catalog import LANDED_TABLES
from crossreg.plans import reports, runs
from crossreg.plans.landing import LandedDelivery, land_delivery
from crossreg.sinks import read_tsv
from crossreg.sources.landed import Tables, read_table


def _counts(df, label):
    return {r[label]: r["rows"] for r in df.collect()}


def test_live_run(spark, tiny, scratch):
    got = _counts(runs.run_live_reports(spark, Tables(spark, tiny), scratch), "report")
    assert got == {
        "multi_vehicle": reports.multi_vehicle(spark, tiny).count(),
        "multi_property": reports.multi_property(spark, tiny).count(),
        "screening": reports.screening(spark, tiny).count(),
        "coverage": reports.coverage_report(Tables(spark, tiny)).count(),
    }
    written = spark.read.parquet(os.path.join(scratch, "multi_vehicle")).collect()
    ids = [r["id_persona"] for r in written]
    assert ids == sorted(ids)
    coverage = reports.coverage_report(Tables(spark, tiny))
    back = read_tsv(spark, os.path.join(scratch, "coverage"), coverage.schema).collect()
    assert back[-1]["provincia"] == "TOTAL"
    assert [tuple(r) for r in back] == [tuple(r) for r in coverage.collect()]


def test_notebook_run(spark, tiny, scratch):
    got = _counts(runs.run_notebook_reports(spark, Tables(spark, tiny), scratch), "report")
    assert got["screening_45000"] == reports.screening_45000(spark, tiny).count()
    assert got["active_coverage"] == reports.active_coverage(spark, tiny).count()
    assert got["coverage_raw_sex"] == reports.coverage_raw_sex(spark, tiny).count()
    assert got["table_profile"] == reports.table_profile(spark, tiny).count()


def test_legacy_run_dumps_every_row(spark, odd, scratch):
    got = _counts(runs.run_legacy_reports(spark, Tables(spark, odd), scratch), "name")
    for name in LANDED_TABLES:
        assert got[name] == read_table(spark, odd, name).count()
    assert got["screening_first_record"] == reports.screening_first_record(spark, odd).count()
    assert got["multi_vehicle_by_rows"] == reports.multi_vehicle_by_rows(spark, odd).count()


def _bag(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("report", ["vehicles", "screening", "coverage"])
def test_per_archive_equals_each_archive_alone(spark, small, scratch, report):
    landed = f"{scratch}/landed"
    land_delivery(spark, read_table(spark, small, "delivery_lines"), landed)
    t = LandedDelivery(spark, landed)
    by = ("archive",)
    if report == "vehicles":
        together = reports.vehicle_report(t.person_data, t.vehicle_titles, max_vehicles=0, by=by)
    elif report == "screening":
        together = reports.screening_report(t, by=by)
    else:
        together = reports.coverage_report(t, by=by)
    archives = [r["archive"] for r in t.person_data.select("archive").distinct().collect()]
    assert len(archives) > 1
    for archive in archives:
        alone = ArchiveTables(t, archive)
        if report == "vehicles":
            expected = reports.vehicle_report(alone.person_data, alone.vehicle_titles, max_vehicles=0)
        elif report == "screening":
            expected = reports.screening_report(alone)
        else:
            expected = reports.coverage_report(alone)
        mine = together.where(F.col("archive") == archive)
        if "archive" not in expected.columns:
            mine = mine.drop("archive")
        assert _bag(mine) == _bag(expected.select(*mine.columns)), archive


class ArchiveTables(dict):
    """The landed tables of one archive."""

    def __init__(self, t, archive):
        super().__init__()
        self.t, self.archive = t, archive

    def __getattr__(self, name):
        return self.t[name].where(F.col("archive") == self.archive)

    def __getitem__(self, name):
        return self.__getattr__(name)
