"""Report labels: sex codes and yes/no flags, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES, NO = "Si", "No"


def sex_label(code: Column) -> Column:
    """'M' for code 1; every other code, null included, is 'F'."""
    return F.when(code == 1, F.lit("M")).otherwise(F.lit("F"))


def sex_label_strict(code: Column) -> Column:
    """'M' for 1, 'F' for 2, null for any other code."""
    return F.when(code == 1, F.lit("M")).when(code == 2, F.lit("F"))


def yes_no(flag: Column) -> Column:
    """'Si' when the flag is true, 'No' when false or null."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit(YES)).otherwise(F.lit(NO))


def over_limit(amount: Column, limit: float) -> Column:
    """Strict amount test per row; null and NaN are never over the limit."""
    return F.coalesce((amount > F.lit(limit)) & ~F.isnan(amount), F.lit(False))
