"""Table profile: row count, type and non-null count of every column of every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, data_type, rows, non_null)`` for one table.

    One aggregate pass computes every count (partial counts per task, one tiny
    shuffle) and ``stack`` unpivots the single result row. NaN counts as null.
    The expressions are written as SQL text so that building the plan for a
    wide table costs a handful of driver calls, not several per column.
    """
    fields = df.schema.fields
    counts = ["count(1) AS _rows"]
    for i, f in enumerate(fields):
        present = f"{_quote(f.name)} IS NOT NULL"
        if isinstance(f.dataType, (DoubleType, FloatType)):
            present += f" AND NOT isnan({_quote(f.name)})"
        counts.append(f"count_if({present}) AS _c{i}")
    entries = ", ".join(
        f"{_literal(f.name)}, {_literal(f.dataType.simpleString())}, _c{i}" for i, f in enumerate(fields))
    return df.selectExpr(*counts).selectExpr(
        f"{_literal(name)} AS table_name",
        f"stack({len(fields)}, {entries}) AS (column_name, data_type, non_null)",
        "CAST(_rows AS BIGINT) AS rows",
    ).selectExpr("table_name", "column_name", "data_type", "rows", "CAST(non_null AS BIGINT) AS non_null")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables stacked into one DataFrame."""
    return reduce(DataFrame.union, [profile(n, df) for n, df in tables.items()])
