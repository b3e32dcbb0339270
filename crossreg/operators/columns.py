"""What delivered columns hold: the narrowest type their values fit, and the code tables that decode them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
_FRACTION = r"\A-?(0|[1-9][0-9]*)\.[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: One bit for each type that a single value can have.
BIGINT, DOUBLE, DATE, STRING = 1, 2, 4, 8


def value_kind(value: Column) -> Column:
    """The narrowest type of one value, as a bit; null for a null.

    Numbers have no leading zeros and a whole part within 64 bits, and dates are
    real ones written yyyy-MM-dd; all else is text.
    """
    fits = F.split_part(value, F.lit("."), F.lit(1)).try_cast("bigint").isNotNull()
    return (F.when(value.isNull(), F.lit(None))
            .when(F.regexp_like(value, F.lit(_WHOLE)) & fits, BIGINT)
            .when(F.regexp_like(value, F.lit(_FRACTION)) & fits, DOUBLE)
            .when(F.regexp_like(value, F.lit(_DATE)) & F.try_to_date(value, "yyyy-MM-dd").isNotNull(), DATE)
            .otherwise(STRING))


def common_type(kinds: Column) -> Column:
    """The type that holds values of all ``kinds`` (their bits, combined); null without values."""
    return (F.when(kinds == BIGINT, "bigint").when(kinds.isin(DOUBLE, BIGINT | DOUBLE), "double")
            .when(kinds == DATE, "date").when(kinds > 0, "string"))


def column_types(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """``(archive, table_name, column_name, non_null, data_type, common_type)`` of every delivered column.

    Types are found by combining one bit per value, which Spark does before its
    shuffle, so a column costs one row per task however many values it has.
    """
    keys = ["archive", "table_name", "column_name"]
    kinds = cells.groupBy(*keys).agg(F.count("value").alias("non_null"), F.bit_or(value_kind(F.col("value"))).alias("kinds"))
    every = headers.select("archive", "table_name", F.explode(F.array_distinct("header")).alias("column_name"))
    per_archive = every.join(kinds, keys, "left")
    overall = kinds.groupBy("table_name", "column_name").agg(common_type(F.bit_or("kinds")).alias("common_type"))
    return per_archive.join(overall, ["table_name", "column_name"], "left").select(
        *keys, F.coalesce("non_null", F.lit(0)).alias("non_null"), common_type(F.col("kinds")).alias("data_type"), "common_type")


def code_links(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """How much of every column each code table can decode, where it decodes anything.

    ``cells(table_name, column_name, value)`` are reduced to distinct values with
    their counts before they meet the codes of ``codes(tabla, codigo)``.
    """
    column = ["table_name", "column_name"]
    values = cells.where("value is not null").groupBy(*column, "value").agg(F.count("*").alias("cells"))
    codes = codes.where("codigo is not null").select("tabla", F.col("codigo").alias("value")).distinct()
    coded = (values.join(codes, "value").groupBy(*column, "tabla")
             .agg(F.sum("cells").alias("cells_coded"), F.count("*").alias("distinct_coded")))
    totals = values.groupBy(*column).agg(F.sum("cells").alias("cells"), F.count("*").alias("distinct_values"))
    sizes = codes.groupBy("tabla").agg(F.count("*").alias("codes"))
    return coded.join(totals, column).join(sizes, "tabla").select(
        *column, "tabla", "cells", "cells_coded", "distinct_values", "distinct_coded", "codes")
