"""Asset holders: people over a vehicle or property limit, and their detail rows.

Counts are taken as products of per-key counts ("counts as weights"): the
number of (person row, vehicle row) pairs of a key is
``persons(key) * vehicles(key)``, so the person-by-vehicle join is never
materialised and a fleet owner with thousands of plates costs one row per task
after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import KEY

#: Parts that the rows of one key are dealt to.
KEY_PARTS = 16


def rows_per_key(df: DataFrame, name: str, where=None, key: str = KEY,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """``(key, name)``: row count per non-null key, optionally of rows matching ``where``."""
    rows = df.where(F.col(key).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*by, key).agg(F.count(F.lit(1)).alias(name))


def matched_counts(persons: DataFrame, assets: DataFrame, name: str,
                   count_null_items: bool, item: str, key: str = KEY,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """``(key, name)``: pairs of (person row, asset row) per key present in both tables.

    With ``count_null_items`` false only asset rows whose ``item`` is set count.
    """
    p = rows_per_key(persons, "_persons", key=key, by=by)
    a = rows_per_key(assets, "_assets", None if count_null_items else F.col(item).isNotNull(), key, by)
    return p.join(a, [*by, key]).select(*by, key, (F.col("_persons") * F.col("_assets")).alias(name))


def over_limit(counts: DataFrame, name: str, limit: int) -> DataFrame:
    """Keys whose count is strictly over the limit."""
    return counts.where(F.col(name) > F.lit(limit))


def detail_of(detail: DataFrame, holders: DataFrame, key: str = KEY,
              by: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``detail`` whose key is among ``holders``' keys; copies kept, columns unchanged.

    Detail rows are dealt to ``KEY_PARTS`` parts by a hash of the row and each
    key is repeated once per part, so one holder's rows spread over many tasks.
    """
    part = F.pmod(F.xxhash64(*detail.columns), F.lit(KEY_PARTS)).cast("int")
    keys = (holders.select(*by, key)
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))))
    return detail.withColumn("_part", part).join(keys, [*by, key, "_part"], "left_semi").select(*detail.columns)


def vehicle_holders(persons: DataFrame, vehicles: DataFrame, max_vehicles: int = 2,
                    count_null_plates: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """``(id_persona, plates)`` of people in ``persons`` with more than ``max_vehicles`` matched plates.

    Plates are counted per (person row, vehicle row) pair, so a person listed
    twice counts every plate twice; ``count_null_plates`` counts rows instead.
    """
    counts = matched_counts(persons, vehicles, "plates", count_null_plates, "dominio", by=by)
    return over_limit(counts, "plates", max_vehicles)


def property_holders(properties: DataFrame, max_properties: int = 1,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """``(id_persona, properties)`` of ids with more than ``max_properties`` property rows."""
    return over_limit(rows_per_key(properties, "properties", by=by), "properties", max_properties)
