"""Fixed-width roster files: each line split into fields of known widths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import FIXED_WIDTHS
from crossreg.functions.text import decode_cp1252


def field_names(widths=FIXED_WIDTHS) -> list[str]:
    return [f"f{i + 1:02d}" for i in range(len(widths))]


def parse_fixed_width(lines: DataFrame, widths=FIXED_WIDTHS, keys=("source_file", "line_no")) -> DataFrame:
    """Split Windows-1252 lines into fields of the given widths.

    Each field is trimmed of spaces at both ends; an empty field is null.
    Lines shorter than the record length are left out.
    """
    total = sum(widths)
    text = decode_cp1252("line")
    fields, start = [], 1
    for name, width in zip(field_names(widths), widths):
        v = F.trim(F.substring(F.col("_text"), start, width))
        fields.append(F.when(v != "", v).alias(name))
        start += width
    return (
        lines.select(*keys, text.alias("_text"))
        .where(F.length("_text") >= total)
        .select(*keys, *fields)
    )
