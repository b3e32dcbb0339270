"""Registry reports over landed tables.

Each public ``*_report`` function takes DataFrames (so a job can feed it data
from anywhere); each plain-named function takes ``(spark, root)`` and reads the
landed tables under ``root`` (``<root>/<table>.parquet``).

Reports
-------
multi_vehicle            vehicle rows of people over the vehicle limit
multi_vehicle_by_rows    older variant counting vehicle rows, null plates included
multi_vehicle_holders    one row per person over the vehicle limit, with the count
multi_property           property rows of ids over the property limit
multi_property_holders   one row per id over the property limit, with the count
screening                people breaking an eligibility rule (limit 70981, death date)
screening_45000          the same with limit 45000 and no death date
screening_first_record   old screening: first job and pension only, raw asset tests
first_wage_job_per_person  first employment row of each person in file order
registry_membership      which registries every enrolled person appears in
coverage*                enrolled people per province/locality/sex present per registry
active_coverage          coverage per province next to matches with the active tax-id list
payments_after_death     payments for months after their person's death
benefits_while_employed  benefits for months with a job, and the spell of employment
table_profile            rows, types and non-null counts of every registry table
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import ACTIVE_IDS_TABLE, COVERAGE_MEASURES, KEY, LANDED_TABLES
from crossreg.operators import coverage as cov
from crossreg.operators import events, holders
from crossreg.operators.keys import bit, first_per_key, has_bit
from crossreg.operators.profile import profile_tables
from crossreg.operators.screening import INCOME_LIMIT, screen, screen_first_record
from crossreg.sources.landed import Tables

MAX_VEHICLES = 2
MAX_PROPERTIES = 1
NOTEBOOK_INCOME_LIMIT = 45000.0


# --------------------------------------------------------------------------
# DataFrame-level reports
# --------------------------------------------------------------------------

def vehicle_report(persons: DataFrame, vehicles: DataFrame, max_vehicles: int = MAX_VEHICLES,
                   count_null_plates: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Every vehicle row of people over the vehicle limit."""
    ids = holders.vehicle_holders(persons, vehicles, max_vehicles, count_null_plates, by)
    return holders.detail_of(vehicles, ids, by=by)


def property_report(properties: DataFrame, max_properties: int = MAX_PROPERTIES,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Every property row of ids over the property limit."""
    ids = holders.property_holders(properties, max_properties, by)
    return holders.detail_of(properties, ids, by=by)


def screening_report(t, vehicle_rows: DataFrame | None = None, property_rows: DataFrame | None = None,
                     limit: float = INCOME_LIMIT, with_death_date: bool = True,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Screening over the tables of ``t``.

    The asset flags come from the vehicle and property reports: pass their
    rows (for example as written by this run), or leave them out to count
    plates and properties within the screening's own per-person aggregate.
    """
    keys = [*by, KEY]
    return screen(
        t.person_data, t.wage_jobs, t.pension_payments, t.death_records, t.company_roles,
        vehicle_holders=None if vehicle_rows is None else vehicle_rows.select(*keys),
        property_holders=None if property_rows is None else property_rows.select(*keys),
        limit=limit, with_death_date=with_death_date, by=by,
        vehicles=t.vehicle_titles, properties=t.property_titles,
        max_vehicles=MAX_VEHICLES, max_properties=MAX_PROPERTIES)


def coverage_report(t, sex: str = "label", drop_null_keys: bool = False, total: bool = True,
                    approximate: bool = False, by: tuple[str, ...] = (),
                    groups: DataFrame | None = None) -> DataFrame:
    """Coverage per (provincia, localidad, sexo) with optional TOTAL row (one for each of ``groups`` with ``by``)."""
    counts = cov.coverage_counts(t.enrollees, t.person_data, cov.registry_sources(t),
                                 drop_null_keys=drop_null_keys, approximate=approximate, by=by)
    labelled = cov.label_sex(counts, sex, by)
    keys = ["provincia", "localidad", "sexo_code"]
    if total:
        report = cov.with_total(labelled, ["provincia", "localidad", "sexo", "sexo_code"],
                                list(COVERAGE_MEASURES), order=keys, by=by, groups=groups)
    else:
        report = labelled.orderBy(*by, *keys)
    return report.drop("sexo_code")


def active_coverage_report(t, by: tuple[str, ...] = ()) -> DataFrame:
    return cov.active_coverage(t.enrollees, t[ACTIVE_IDS_TABLE], cov.registry_sources(t), by)


def membership_report(t, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per enrolled person with a presence flag per registry."""
    regs = cov.registry_sources(t)
    n = len(regs)
    extra = [
        (t.person_data, bit(n)),
        (t.vehicle_titles, bit(n + 1)),
        (t.property_titles, bit(n + 2)),
        (t.enrollees, bit(n + 3)),
    ]
    bits = cov.registry_bits(regs, extra, by).where(has_bit(F.col("bits"), n + 3))
    b = F.col("bits")
    return bits.select(
        *by, KEY,
        has_bit(b, n).alias("in_person_data"),
        *[has_bit(b, i).alias(m) for i, (m, _) in enumerate(regs)],
        has_bit(b, n + 1).alias("vehicles"),
        has_bit(b, n + 2).alias("properties"),
    )


def profile_report(t) -> DataFrame:
    return profile_tables({name: t[name] for name in LANDED_TABLES})


# --------------------------------------------------------------------------
# Queries over the landed tables under a root folder
# --------------------------------------------------------------------------

def multi_vehicle(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vehicle_report(t.person_data, t.vehicle_titles)


def multi_vehicle_by_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vehicle_report(t.person_data, t.vehicle_titles, count_null_plates=True)


def multi_vehicle_holders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return holders.vehicle_holders(t.person_data, t.vehicle_titles, MAX_VEHICLES)


def multi_property(spark: SparkSession, root: str) -> DataFrame:
    return property_report(Tables(spark, root).property_titles)


def multi_property_holders(spark: SparkSession, root: str) -> DataFrame:
    return holders.property_holders(Tables(spark, root).property_titles, MAX_PROPERTIES)


def screening(spark: SparkSession, root: str) -> DataFrame:
    return screening_report(Tables(spark, root))


def screening_45000(spark: SparkSession, root: str) -> DataFrame:
    return screening_report(Tables(spark, root), limit=NOTEBOOK_INCOME_LIMIT, with_death_date=False)


def screening_first_record(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return screen_first_record(t.person_data, t.wage_jobs, t.pension_payments, t.death_records,
                               t.company_roles, t.vehicle_titles, t.property_titles)


def first_wage_job_per_person(spark: SparkSession, root: str) -> DataFrame:
    return first_per_key(Tables(spark, root).wage_jobs)


def registry_membership(spark: SparkSession, root: str) -> DataFrame:
    return membership_report(Tables(spark, root))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(Tables(spark, root))


def coverage_raw_sex(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(Tables(spark, root), sex="raw")


def coverage_non_null(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(Tables(spark, root), sex="raw", drop_null_keys=True, total=False)


def coverage_mapped_sex(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(Tables(spark, root), sex="strict", drop_null_keys=True, total=False)


def coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    return coverage_report(Tables(spark, root), approximate=True)


def active_coverage(spark: SparkSession, root: str) -> DataFrame:
    return active_coverage_report(Tables(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_report(Tables(spark, root))


def payments_after_death(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return events.payments_after_death(t.death_records, {n: t[n] for n in ("wage_jobs", "pension_payments", "social_benefits")})


def benefits_while_employed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return events.benefits_while_employed(t.social_benefits, t.wage_jobs)
