"""Case files: for everyone who fails the screening, the registry rows behind each broken rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossreg.catalog import KEY
from crossreg.functions.labels import over_limit
from crossreg.operators.holders import property_holders, vehicle_holders
from crossreg.operators.screening import DOMESTIC_SERVICE_BASE, INCOME_LIMIT
from crossreg.plans.reports import MAX_PROPERTIES, MAX_VEHICLES
from crossreg.session import new_run_dir
from crossreg.sinks import run_concurrently, write_parquet
from crossreg.sources.by_person import PersonStore
from crossreg.sources.landed import Tables

#: The table whose rows break each rule.
SOURCES = {
    "inmuebles": "property_titles",
    "muebles": "vehicle_titles",
    "servicio_domestico": "wage_jobs",
    "dependiente": "wage_jobs",
    "juridicas": "company_roles",
    "jub_pen": "pension_payments",
    "fallecido": "death_records",
}


def case_rows(t, limit: float = INCOME_LIMIT) -> dict[str, DataFrame]:
    """Per rule, every registry row by which a person of ``person_data`` breaks it, with all its columns.

    All joins are by person alone, so tables stored by person stay where they are.
    """
    listed = t.person_data.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    breaks = {
        "inmuebles": t.property_titles.join(property_holders(t.property_titles, MAX_PROPERTIES), KEY, "left_semi"),
        "muebles": t.vehicle_titles.join(vehicle_holders(t.person_data, t.vehicle_titles, MAX_VEHICLES), KEY, "left_semi"),
        "servicio_domestico": t.wage_jobs.where(F.col("base") == DOMESTIC_SERVICE_BASE),
        "dependiente": t.wage_jobs.where(over_limit(F.col("monto"), limit)),
        "juridicas": t.company_roles,
        "jub_pen": t.pension_payments.where(over_limit(F.col("monto"), limit)),
        "fallecido": t.death_records,
    }
    return {rule: rows.join(listed, KEY, "left_semi") for rule, rows in breaks.items()}


def write_case_files(spark: SparkSession, t, out_root: str) -> DataFrame:
    """Write each rule's rows under ``<out_root>/<rule>``; returns one short row for each of them."""
    run_concurrently([lambda rule=rule, rows=rows: write_parquet(rows, f"{out_root}/{rule}") for rule, rows in case_rows(t).items()])

    def short(rule: str) -> DataFrame:
        rows = spark.read.parquet(f"{out_root}/{rule}")
        return rows.select(F.lit(rule).alias("rule"), F.lit(SOURCES[rule]).alias("source"), "line_no", KEY,
                           *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
                             for c, kind in (("periodo_base", "string"), ("monto", "double"))])

    return reduce(DataFrame.unionByName, map(short, SOURCES))


def case_files(spark: SparkSession, root: str) -> DataFrame:
    """Store the registries under ``root`` by person, then gather the case files from there."""
    path, t = new_run_dir(spark, "case_files"), Tables(spark, root)
    store = PersonStore(spark, f"{path}/by_person", int(spark.conf.get("spark.sql.shuffle.partitions")))
    store.write({name: t[name] for name in {"person_data", *SOURCES.values()}})
    return write_case_files(spark, store, f"{path}/cases")
