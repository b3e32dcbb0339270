"""Column expressions for reading legacy delivery text.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM under whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossreg.catalog import NULL_TOKENS


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters that Windows-1252 puts at bytes 0x80-0x9F.

    Latin-1 decodes those bytes to C1 control characters; Windows-1252 puts
    typographic characters there (0x80 is the euro sign). The pairs come from
    Python's own codec; the five bytes the code page leaves undefined keep
    their Latin-1 meaning.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_C1_LATIN1, _C1_CP1252 = _cp1252_upper_half()


def decode_cp1252(col: Column | str) -> Column:
    """Decode Windows-1252 bytes to text.

    Spark's ``decode`` does not accept windows-1252 without a legacy session
    flag, so the bytes are read as ISO-8859-1 (which agrees with Windows-1252
    everywhere except 0x80-0x9F) and those 27 characters are translated.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.decode(c, "ISO-8859-1"), _C1_LATIN1, _C1_CP1252)


def strip_one_cr(col: Column) -> Column:
    """Drop exactly one trailing carriage return (CRLF line ends)."""
    return F.regexp_replace(col, r"\r\z", "")


def decoded_line(col: Column | str) -> Column:
    """A raw line as text: Windows-1252 decoded, one trailing CR removed."""
    return strip_one_cr(decode_cp1252(col))


def unquote(field: Column) -> Column:
    """Remove wrapping double quotes and turn doubled quotes inside into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_token(field: Column) -> Column:
    """Null when the field is empty or a missing-value marker, else the field unchanged."""
    return F.when((field == "") | field.isin(*NULL_TOKENS), F.lit(None)).otherwise(field)


def split_fields(text: Column) -> Column:
    """Split a line on tabs into an array of unquoted fields (markers left as text)."""
    return F.transform(F.split(text, "\t", -1), unquote)


def clean_fields(fields: Column) -> Column:
    """Resolve missing-value markers to null in an array of fields."""
    return F.transform(fields, null_token)


def header_names(fields: Column) -> Column:
    """Normalize header fields: trimmed and lower-cased."""
    return F.transform(fields, lambda f: F.lower(F.trim(f)))


_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The typing rules below are written as SQL text: binding a wide member (the
# roster has 61 columns) then costs a few driver calls instead of several per
# column, and the plan is the same.


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def typed_sql(expr: str, sql_type: str) -> str:
    """SQL casting delivery text to a catalog type; text that is not a clean literal gives null.

    Integers accept an optional '-' and digits only; doubles also accept a
    '.' fraction (so '1,5' is not a number); dates accept yyyy-MM-dd only.
    """
    if sql_type == "string":
        return expr
    if sql_type == "date":
        return (f"CASE WHEN regexp_like({expr}, {sql_literal(_ISO_DATE)}) "
                f"THEN try_to_date({expr}, 'yyyy-MM-dd') END")
    pattern = _DECIMAL if sql_type == "double" else _INTEGER
    return f"CASE WHEN regexp_like({expr}, {sql_literal(pattern)}) THEN try_cast({expr} AS {sql_type}) END"


def bad_number_sql(expr: str, sql_type: str) -> str:
    """SQL: a non-null field bound to a numeric column that does not cast cleanly."""
    return f"({expr} IS NOT NULL AND ({typed_sql(expr, sql_type)}) IS NULL)"
