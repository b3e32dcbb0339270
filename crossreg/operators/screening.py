"""Eligibility screening: people who break at least one of seven rules.

Rules (each a 'Si'/'No' flag):

==================  ==========================================================
inmuebles           the person holds more properties than allowed
muebles             the person holds more vehicles than allowed
servicio_domestico  a job in domestic service (employment base 105)
dependiente         a job paying more than the income limit
juridicas           the person has a role in a company
jub_pen             a pension paying more than the income limit
fallecido           the person is registered as dead
==================  ==========================================================

The per-record screening keeps the grain of "one row per distinct combination
of personal details, job flags, pension flag and death date". Rather than
joining every job with every pension of a person, each registry is reduced to
the set of flag combinations a person has, encoded as bits of one mask:

* bits 0-3: which (domestic, over-limit) combinations the person's jobs show,
  at bit ``2 * domestic + over``;
* bits 4-5: which over-limit values the person's pensions show;
* bit 6: any company role; bit 7: vehicle holder; bit 8: property holder;
  bit 9: any death record.

One union and one aggregate per person build the mask (and, for a
standalone screening, count plates and properties for the asset flags); the
combinations are then expanded with a bounded ``explode`` (at most 4 x 2 rows
per person and death date), which equals the distinct rows of the full
cross product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import KEY
from crossreg.functions.labels import over_limit, sex_label, yes_no
from crossreg.operators.keys import bit, has_bit, shift_left, shift_right

DOMESTIC_SERVICE_BASE = 105
INCOME_LIMIT = 70981.0

_JOB0, _PENSION0, _COMPANY, _VEHICLES, _PROPERTIES, _DEATH = 0, 4, 6, 7, 8, 9
#: Bits that set at least one flag: jobs (domestic or over), pension over, and bits 6-9.
_ANY_FLAG = sum(1 << b for b in (1, 2, 3, 5, 6, 7, 8, 9))

FLAGS = ("inmuebles", "muebles", "servicio_domestico", "dependiente", "juridicas", "jub_pen",
         "fallecido")


def _domestic(base: Column) -> Column:
    return F.coalesce(base == F.lit(DOMESTIC_SERVICE_BASE), F.lit(False))


def _job_combo(base: Column, monto: Column, limit: float) -> Column:
    return _domestic(base).cast("int") * 2 + over_limit(monto, limit).cast("int")


def _present(bits: Column, first: int, count: int) -> Column:
    """Indices ``0..count-1`` whose bit ``first + i`` is set; ``[0]`` when none is."""
    idx = F.filter(F.array(*[F.lit(i) for i in range(count)]),
                   lambda i: shift_right(bits, i + first).bitwiseAND(1) == 1)
    return F.when(F.size(idx) > 0, idx).otherwise(F.array(F.lit(0)))


def _flags_row() -> list[Column]:
    return [
        yes_no(has_bit(F.col("bits"), _PROPERTIES)).alias("inmuebles"),
        yes_no(has_bit(F.col("bits"), _VEHICLES)).alias("muebles"),
        yes_no(F.col("_job") >= 2).alias("servicio_domestico"),
        yes_no(F.col("_job") % 2 == 1).alias("dependiente"),
        yes_no(has_bit(F.col("bits"), _COMPANY)).alias("juridicas"),
        yes_no(F.col("_pension") == 1).alias("jub_pen"),
        yes_no(has_bit(F.col("bits"), _DEATH)).alias("fallecido"),
    ]


def any_yes(df: DataFrame) -> DataFrame:
    """Rows with at least one 'Si' flag."""
    cond = F.lit(False)
    for f in FLAGS:
        cond = cond | (F.col(f) == "Si")
    return df.where(cond)


def _person_facts(persons: DataFrame, wages: DataFrame, pensions: DataFrame, deaths: DataFrame,
                  companies: DataFrame, vehicle_holders: DataFrame | None,
                  property_holders: DataFrame | None, vehicles: DataFrame | None,
                  properties: DataFrame | None, limit: float, max_vehicles: int,
                  max_properties: int, by: tuple[str, ...]) -> DataFrame:
    """``(*by, id_persona, bits)`` for people with at least one flag, from one aggregate.

    Asset flags come from the holder ids when given; otherwise the plate and
    property counts are summed in the same aggregate (plates counted per
    (person row, vehicle row) pair, as the vehicle report does).
    """
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")

    def part(df: DataFrame, mask: Column, persons_n=zero, plates=zero, props=zero) -> DataFrame:
        return df.where(F.col(KEY).isNotNull()).select(
            *by, KEY, mask.cast("long").alias("bits"), persons_n.alias("_persons"),
            plates.alias("_plates"), props.alias("_props"))

    parts = [
        part(wages, shift_left(one, _job_combo(F.col("base"), F.col("monto"), limit))),
        part(pensions, shift_left(one, over_limit(F.col("monto"), limit).cast("int") + _PENSION0)),
        part(companies, bit(_COMPANY)),
        part(deaths, bit(_DEATH)),
    ]
    if vehicle_holders is not None:
        parts.append(part(vehicle_holders, bit(_VEHICLES)))
    else:
        parts.append(part(persons, zero, persons_n=one))
        parts.append(part(vehicles.where(F.col("dominio").isNotNull()), zero, plates=one))
    if property_holders is not None:
        parts.append(part(property_holders, bit(_PROPERTIES)))
    else:
        parts.append(part(properties, zero, props=one))
    facts = reduce(DataFrame.unionByName, parts).groupBy(*by, KEY).agg(
        F.bit_or("bits").alias("bits"), F.sum("_persons").alias("_persons"),
        F.sum("_plates").alias("_plates"), F.sum("_props").alias("_props"))
    assets = (F.when(F.col("_persons") * F.col("_plates") > max_vehicles, bit(_VEHICLES)).otherwise(zero)
              .bitwiseOR(F.when(F.col("_props") > max_properties, bit(_PROPERTIES)).otherwise(zero)))
    return (facts.select(*by, KEY, F.col("bits").bitwiseOR(assets).alias("bits"))
            .where(F.col("bits").bitwiseAND(F.lit(_ANY_FLAG)) != 0))


def screen(persons: DataFrame, wages: DataFrame, pensions: DataFrame, deaths: DataFrame,
           companies: DataFrame, vehicle_holders: DataFrame | None = None,
           property_holders: DataFrame | None = None, limit: float = INCOME_LIMIT,
           with_death_date: bool = True, by: tuple[str, ...] = (),
           vehicles: DataFrame | None = None, properties: DataFrame | None = None,
           max_vehicles: int = 2, max_properties: int = 1) -> DataFrame:
    """People breaking at least one rule, one row per distinct detail/record/flag combination.

    The asset flags come from ``vehicle_holders`` and ``property_holders``
    (ids of the asset reports) when given; otherwise they are counted from the
    raw ``vehicles`` and ``properties`` inside the same per-person aggregate,
    with the limits ``max_vehicles`` and ``max_properties``. Amounts are
    tested row by row and never summed; null and NaN are never over the limit.
    With ``with_death_date`` the death date is part of the row, so two death
    dates give two rows.
    """
    flagged = _person_facts(persons, wages, pensions, deaths, companies, vehicle_holders,
                            property_holders, vehicles, properties, limit, max_vehicles,
                            max_properties, by)

    details = [*by, KEY, "cuit", "ndoc", "deno", sex_label(F.col("sexo")).alias("sexo"), "fnac",
               "grado_confiab"]
    people = persons.where(F.col(KEY).isNotNull()).select(*details).distinct()

    rows = (
        people.join(flagged, [*by, KEY])
        .withColumn("_job", F.explode(_present(F.col("bits"), _JOB0, 4)))
        .withColumn("_pension", F.explode(_present(F.col("bits"), _PENSION0, 2)))
    )
    out = [*by, KEY, "cuit", "ndoc", "deno", "sexo", "fnac"]
    if with_death_date:
        dates = deaths.where(F.col(KEY).isNotNull()).select(*by, KEY, "ffall").distinct()
        rows = rows.join(dates, [*by, KEY], "left")
        out.append("ffall")
    out.append("grado_confiab")
    return any_yes(rows.select(*out, *_flags_row()))


def screen_first_record(persons: DataFrame, wages: DataFrame, pensions: DataFrame,
                        deaths: DataFrame, companies: DataFrame, vehicles: DataFrame,
                        properties: DataFrame, limit: float = INCOME_LIMIT,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """One candidate per ``persons`` row; only each person's first job and pension are tested.

    Asset, company and death flags mean "has at least one row" in the raw
    registers. The first job or pension is the one with the smallest
    ``line_no``. The raw sex code is kept.
    """
    null_long = F.lit(None).cast("long")
    null_int = F.lit(None).cast("int")

    def part(df: DataFrame, mask: Column, job_order=null_long, job=null_int,
             pension_order=null_long, pension=null_int) -> DataFrame:
        return df.where(F.col(KEY).isNotNull()).select(
            *by, KEY, mask.alias("bits"), job_order.alias("_jo"), job.alias("_job"),
            pension_order.alias("_po"), pension.alias("_pension"))

    zero = F.lit(0).cast("long")
    facts = (
        part(wages, zero, F.col("line_no"), _job_combo(F.col("base"), F.col("monto"), limit))
        .unionByName(part(pensions, zero, pension_order=F.col("line_no"),
                          pension=over_limit(F.col("monto"), limit).cast("int")))
        .unionByName(part(companies, bit(_COMPANY)))
        .unionByName(part(vehicles, bit(_VEHICLES)))
        .unionByName(part(properties, bit(_PROPERTIES)))
        .unionByName(part(deaths, bit(_DEATH)))
        .groupBy(*by, KEY)
        .agg(F.bit_or("bits").alias("bits"),
             F.min_by("_job", "_jo").alias("_job"),
             F.min_by("_pension", "_po").alias("_pension"))
        .where((F.col("bits") != 0) | (F.col("_job") > 0) | (F.col("_pension") == 1))
    )
    rows = persons.join(facts, [*by, KEY]).select(
        *by, "line_no", KEY, "cuit", "ndoc", "deno", "sexo", "fnac", "grado_confiab", *_flags_row())
    return any_yes(rows)
