"""State kept between runs, so that old deliveries aren't read again.

* **Current registers**: per office and registry the rows of its latest
  delivery, into which further deliveries are merged in any order.
* **People reached**: one sketch per archive and measure, from which the
  different people of any set of archives are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crossreg.catalog import COVERAGE_MEASURES, DATA_MEMBERS, KEY, schema_of
from crossreg.operators.coverage import registry_bits, registry_sources
from crossreg.operators.keys import bit, has_bit
from crossreg.plans.archives import ARCHIVES_TABLE, found_tables, land_archives, received
from crossreg.plans.landing import LandedDelivery, read_landed
from crossreg.session import new_run_dir
from crossreg.sinks import finished_versions, path_exists, run_concurrently, write_by_archive, write_parquet
from crossreg.sources.landed import read_table

CURRENT = "_current"
CURRENT_SCHEMA = schema_of(
    "office string, table_name string, archive string, received_at timestamp, rows bigint, people bigint")
#: The stored index also says which merge wrote the rows.
STORED_SCHEMA = StructType([*CURRENT_SCHEMA.fields, StructField("merge", IntegerType())])
SKETCHES = "people"
#: Buckets of a sketch, as a power of two: about 0.8% relative error.
SKETCH_SIZE = 14


# --------------------------------------------------------------------------
# Current registers
# --------------------------------------------------------------------------

def _stored_index(spark: SparkSession, state: str) -> DataFrame:
    versions = finished_versions(spark, f"{state}/{CURRENT}")
    if not versions:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(f"{state}/{CURRENT}/v={versions[-1]}")


def current_index(spark: SparkSession, state: str) -> DataFrame:
    """Per office and table found at least once: the archive whose rows are current, and how many they are."""
    return _stored_index(spark, state).select(*CURRENT_SCHEMA.fieldNames())


def read_current(spark: SparkSession, state: str, member: str) -> DataFrame:
    """The current rows of one registry, tagged by office and archive."""
    index = _stored_index(spark, state).where((F.col("table_name") == member) & (F.col("rows") > 0))
    rows = spark.read.parquet(f"{state}/{DATA_MEMBERS[member].dataset}")
    return rows.join(index.select("office", "archive", "merge"), ["office", "archive", "merge"], "left_semi").drop("merge")


def merge_current(spark: SparkSession, landed: LandedDelivery, state: str) -> DataFrame:
    """Bring the current registers under ``state`` up to date with newly landed archives; returns their index.

    An archive replaces a table's rows if it was received later than the one
    supplying them (on a tie, the greater name), so the order of runs doesn't
    matter. Each merge writes its rows to one folder per table, whatever the
    number of offices, and the index last: until then, readers see the registers
    as they were, and a run that stopped can be repeated.
    """
    old = _stored_index(spark, state)
    merge = int((finished_versions(spark, f"{state}/{CURRENT}") or ["0"])[-1]) + 1
    version = f"{merge:09d}"
    tables = {m: read_landed(spark, landed.out_root, m) for m in DATA_MEMBERS}
    sizes = reduce(DataFrame.unionByName, [df.select("archive", F.lit(m).alias("table_name"), KEY) for m, df in tables.items()])
    sizes = (sizes.groupBy("archive", "table_name", KEY).count().groupBy("archive", "table_name")
             .agg(F.sum("count").alias("rows"), F.count(KEY).alias("people")))
    new = found_tables(landed).join(sizes, ["archive", "table_name"], "left").na.fill(0, ["rows", "people"])
    order = F.struct("received_at", "archive", "merge", "rows", "people")
    best = (old.unionByName(new.withColumn("merge", F.lit(merge)))
            .groupBy("office", "table_name").agg(F.max(order).alias("b")).select("office", "table_name", "b.*"))
    best.write.mode("overwrite").parquet(f"{state}/_next/v={version}")
    best = spark.read.schema(best.schema).parquet(f"{state}/_next/v={version}")

    def replace(member: str) -> None:
        own = best.where((F.col("merge") == merge) & (F.col("table_name") == member)).select("office", "archive")
        write_parquet(tables[member].join(own, "archive").hint("rebalance"), f"{state}/{DATA_MEMBERS[member].dataset}/merge={merge}")

    run_concurrently([lambda m=m: replace(m) for m in tables])
    best.select(*STORED_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{state}/{CURRENT}/v={version}")
    return current_index(spark, state)


def current_registers(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "current_registers")
    landed = land_archives(spark, read_table(spark, root, ARCHIVES_TABLE), f"{path}/landed")
    return merge_current(spark, landed, f"{path}/current")


# --------------------------------------------------------------------------
# People reached
# --------------------------------------------------------------------------

def people_sketches(landed: LandedDelivery) -> DataFrame:
    """Per archive: a sketch of its enrolled people, and of those it also holds in each registry."""
    registries = registry_sources(landed)
    enrolled = len(registries)
    bits = registry_bits(registries, [(landed.enrollees, bit(enrolled))], by=("archive",))
    bits = bits.where(has_bit(F.col("bits"), enrolled))
    inside = [F.lit(True), *[has_bit(F.col("bits"), i) for i in range(enrolled)]]
    sketches = bits.groupBy("archive").agg(*[
        F.hll_sketch_agg(F.when(there, F.col(KEY)), SKETCH_SIZE).alias(m) for m, there in zip(COVERAGE_MEASURES, inside, strict=True)])
    return received(landed).join(sketches, "archive", "left").select("office", "received_at", *COVERAGE_MEASURES, "archive")


def add_people(spark: SparkSession, archives: DataFrame, state: str, run_dir: str) -> None:
    """Keep the sketches of the archives not yet known under ``state``; only those are read."""
    path = f"{state}/{SKETCHES}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        archives = archives.join(spark.read.parquet(path).select("archive"), "archive", "left_anti")
    write_by_archive(people_sketches(land_archives(spark, archives, run_dir)), path)


def count_people(spark: SparkSession, state: str) -> DataFrame:
    """Different people reached per office and year, per office, per year and in all.

    Counts are estimates, within 5% (small ones within 2). A person in several
    archives counts once; damaged archives count nowhere.
    """
    sketches = spark.read.parquet(f"{state}/{SKETCHES}").withColumn("year", F.year("received_at"))
    sets = sketches.groupingSets([["office", "year"], ["office"], ["year"], []], "office", "year")
    people = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(m)), F.lit(0)).cast("long").alias(m) for m in COVERAGE_MEASURES]
    return sets.agg(F.count("*").alias("archives"), *people).where("archives > 0")


def people_reached(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "people_reached")
    add_people(spark, read_table(spark, root, ARCHIVES_TABLE), f"{path}/state", f"{path}/landed")
    return count_people(spark, f"{path}/state")
