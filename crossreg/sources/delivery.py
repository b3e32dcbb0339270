"""Ingest of return archives, starting from their raw lines.

A *delivery* is a set of archives; each archive holds members (files) of
tab-separated registry tables in the Windows-1252 code page. The input here is
the line table every archive reader produces (see
:mod:`crossreg.sources.archives`): one row per line of each member with
``archive, received_at, member_no, member, is_dir, line_no, line``; line 1 of a
member is its header.

Pipeline (all lazy DataFrame plans, no Python per row):

1. **Routing.** Table ``T`` reads, per archive, the non-directory member with
   the smallest ``member_no`` whose path contains ``T`` (case-sensitive). The
   member listing is small (one row per member), so routing is a tiny
   aggregate; the big line table joins the result once.
2. **Parsing.** Lines are decoded, one trailing CR is dropped, fields split on
   tabs and unquoted, missing-value markers become null. A data line is
   well-formed when it has as many fields as its member's header.
3. **Binding.** Catalog columns bind by header name: each member header is
   resolved to field positions once (a small table), so each data line only
   picks fields by index. Values are typed strictly; text that is not a clean
   number or ISO date becomes null and the line is reported as ``bad_number``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import (
    BENEFIT_COLUMNS,
    BENEFIT_MEMBERS,
    CODE_TABLES,
    DATA_MEMBERS,
    EXPECTED_MEMBERS,
    MemberSpec,
)
from crossreg.functions.text import (
    bad_number_sql,
    clean_fields,
    decoded_line,
    header_names,
    split_fields,
    sql_literal,
    sql_name,
    typed_sql,
)

ARCHIVE_KEYS = ["archive", "member_no"]
#: Parts that the lines of one member are dealt to, so that a large member spreads over tasks.
MEMBER_PARTS = 8
PART_KEYS = [*ARCHIVE_KEYS, "part"]


# --------------------------------------------------------------------------
# Lines and members
# --------------------------------------------------------------------------

def decode_lines(lines: DataFrame) -> DataFrame:
    """``(archive, member, line_no, text)`` for every line: Windows-1252 decoded, one trailing CR removed."""
    return lines.where(F.col("line").isNotNull()).select(
        "archive", "member", "line_no", decoded_line("line").alias("text"))


def _of_members(lines: DataFrame, names) -> DataFrame:
    """Lines of members that a table of ``names`` may read: a filter that reaches the Parquet scan.

    Where all data tables are read, testing every line's path would cost more than it saves.
    """
    if set(DATA_MEMBERS) <= set(names):
        return lines
    return lines.where(reduce(Column.__or__, [F.col("member").contains(n) for n in names],
                              F.col("member").isNull()))


def _member_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*ARCHIVE_KEYS).agg(
        F.min("received_at").alias("received_at"),
        F.min("member").alias("member"),
        F.min("is_dir").alias("is_dir"),
        F.count("line_no").alias("lines"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )


def list_members(lines: DataFrame) -> DataFrame:
    """One row per archive member with its kind and number of lines (0 for a directory)."""
    return _member_stats(lines).select(
        "archive", "received_at", "member_no", "member", "is_dir", "lines")


def route_members(lines: DataFrame, names=EXPECTED_MEMBERS) -> DataFrame:
    """``(archive, table_name, member_no, member)``: the member each expected table reads.

    Each regular member is matched against the table names with one array
    expression (no join); the first match in archive order wins.
    """
    members = (_of_members(lines, names).where(~F.col("is_dir"))
               .select("archive", "member_no", "member").distinct())
    candidates = F.filter(F.array(*[F.lit(n) for n in names]), lambda n: F.col("member").contains(n))
    return (
        members.select("archive", "member_no", "member", F.explode(candidates).alias("table_name"))
        .groupBy("archive", "table_name")
        .agg(F.min_by(F.struct("member_no", "member"), F.col("member_no")).alias("m"))
        .select("archive", "table_name", "m.member_no", "m.member")
    )


def manifest(lines: DataFrame, names=EXPECTED_MEMBERS) -> DataFrame:
    """For every archive and expected table: the member it reads, whether found, and data lines."""
    listing = _member_stats(lines)
    routes = route_members(lines, names).join(listing.select(*ARCHIVE_KEYS, "data_lines"), ARCHIVE_KEYS)
    expected = listing.select("archive").distinct().select(
        "archive", F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    return expected.join(routes, ["archive", "table_name"], "left").select(
        "archive", "table_name", "member",
        F.col("member").isNotNull().alias("found"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
    )


# --------------------------------------------------------------------------
# Parsing routed members
# --------------------------------------------------------------------------

_NUMERIC_TYPES = ("bigint", "int", "double")


def _position_sql(column: str) -> str:
    """SQL: 0-based position of a column name in ``header``, -1 when absent."""
    return f"CAST(array_position(header, {sql_literal(column)}) - 1 AS INT)"


def _numeric_positions(specs, sql_type: str) -> str:
    """SQL: per header row, 0-based positions of the catalog columns of ``sql_type`` it carries."""
    branches = []
    for spec in specs:
        cols = [c for c in spec.columns if spec.type_of(c) == sql_type]
        found = (f"filter(array({', '.join(_position_sql(c) for c in cols)}), p -> p >= 0)" if cols
                 else "CAST(array() AS ARRAY<INT>)")
        branches.append(f"WHEN {sql_literal(spec.member)} THEN {found}")
    if not branches:
        return "CAST(array() AS ARRAY<INT>)"
    return f"CASE table_name {' '.join(branches)} END"


def member_headers(lines: DataFrame, names=tuple(DATA_MEMBERS)) -> DataFrame:
    """Normalized header of every routed member, with the positions of its numeric columns.

    Columns: ``archive, member_no, table_name, header, pos_bigint, pos_int, pos_double``.
    The header table has one row per archive and table, so resolving names to
    positions here keeps that work off the line-level plan.
    """
    routes = route_members(lines, names)
    first = (_of_members(lines, names).where((F.col("line_no") == 1) & F.col("line").isNotNull())
             .groupBy(*ARCHIVE_KEYS).agg(F.min("line").alias("line"))
             .select(*ARCHIVE_KEYS, header_names(split_fields(decoded_line("line"))).alias("header")))
    specs = [DATA_MEMBERS[n] for n in names if n in DATA_MEMBERS]
    positions = [f"{_numeric_positions(specs, t)} AS pos_{t}" for t in _NUMERIC_TYPES]
    return routes.join(first, ARCHIVE_KEYS, "left").selectExpr(
        *ARCHIVE_KEYS, "table_name", "header", *positions)


def _for_each_part(members: DataFrame) -> DataFrame:
    """One row per member and part of its lines.

    Member tables come from aggregates, and Spark doesn't split a join with one
    of those, however many lines a member has; joining by part does.
    """
    return members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(MEMBER_PARTS - 1))))


def member_data(lines: DataFrame, headers: DataFrame, with_header: bool = False,
                names=tuple(DATA_MEMBERS)) -> DataFrame:
    """Data lines (line_no > 1) of routed members, split into null-resolved fields.

    Every data row is kept: a row whose line is missing, or whose member has
    no header line, is not well-formed and lands in the quarantine.

    Columns: ``archive, table_name, member_no, part, line_no, fields, well_formed, bad_number``.
    ``well_formed`` says the field count equals the header's; ``bad_number``
    says a non-null field bound to a numeric catalog column is not a number.
    With ``with_header`` the member's header names come along as ``header``.
    """
    data = _of_members(lines, names).where(F.col("line_no") > 1).select(
        *ARCHIVE_KEYS, F.pmod("line_no", F.lit(MEMBER_PARTS)).cast("int").alias("part"), "line_no",
        clean_fields(split_fields(decoded_line("line"))).alias("fields"))
    meta = headers.select(*ARCHIVE_KEYS, "table_name", F.size("header").alias("_header_size"),
                          *[f"pos_{t}" for t in _NUMERIC_TYPES], *(["header"] if with_header else []))
    # A line without bytes, or a member without a header line, cannot be bound.
    well_formed = "coalesce(size(fields) = _header_size, false)"
    bad = " OR ".join(f"exists(pos_{t}, p -> {bad_number_sql('get(fields, p)', t)})"
                      for t in _NUMERIC_TYPES)
    return data.join(_for_each_part(meta), PART_KEYS).selectExpr(
        "archive", "table_name", "member_no", "part", "line_no", "fields",
        f"{well_formed} AS well_formed", f"({well_formed} AND ({bad})) AS bad_number",
        *(["header"] if with_header else []))


def parse_delivery(lines: DataFrame, names=tuple(DATA_MEMBERS)) -> tuple[DataFrame, DataFrame]:
    """``(headers, data)`` of the routed members of ``names``."""
    headers = member_headers(lines, names)
    return headers, member_data(lines, headers, names=names)


def cells(data: DataFrame) -> DataFrame:
    """One row per field of every well-formed data line: column name from the header, value.

    ``data`` comes from :func:`member_data` with ``with_header``.
    """
    return data.where("well_formed").select(
        "archive", "table_name", "line_no",
        F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value")))
        .alias("c"),
    ).select("archive", "table_name", "line_no", "c.column_name", "c.value")


def _catalog_by_table(specs) -> Column:
    """Per-row catalog column list chosen by ``table_name``."""
    expr = None
    for spec in specs:
        names = F.array(*[F.lit(c) for c in spec.expected_header])
        cond = F.col("table_name") == spec.member
        expr = F.when(cond, names) if expr is None else expr.when(cond, names)
    return expr


def header_drift(headers: DataFrame, specs=tuple(DATA_MEMBERS.values())) -> DataFrame:
    """Catalog columns missing from each member header, and header columns the catalog lacks."""
    with_catalog = headers.where(F.col("table_name").isin([s.member for s in specs])).select(
        "archive", "table_name", "header", _catalog_by_table(specs).alias("catalog"))
    missing = with_catalog.select(
        "archive", "table_name", F.explode(F.array_except("catalog", "header")).alias("column_name"),
        F.lit("missing").alias("status"))
    extra = with_catalog.select(
        "archive", "table_name", F.explode(F.array_except("header", "catalog")).alias("column_name"),
        F.lit("extra").alias("status"))
    return missing.unionByName(extra)


# --------------------------------------------------------------------------
# Binding to typed tables
# --------------------------------------------------------------------------

def _positions(headers: DataFrame, member: str, columns) -> DataFrame:
    """Field index (0-based, -1 when absent) of each catalog column in each member header."""
    return headers.where(F.col("table_name") == member).selectExpr(
        *ARCHIVE_KEYS, *[f"{_position_sql(c)} AS _pos_{i}" for i, c in enumerate(columns)])


def bind(headers: DataFrame, data: DataFrame, spec: MemberSpec, columns=None, types=None) -> DataFrame:
    """Typed rows of one member: catalog columns bound by header name.

    Columns missing from a header are null, extra header columns are ignored.
    Only well-formed lines are bound.
    """
    columns = tuple(columns or spec.columns)
    types = types or spec.types
    pos = _positions(headers, spec.member, columns)
    rows = data.where((F.col("table_name") == spec.member) & F.col("well_formed")).join(_for_each_part(pos), PART_KEYS)
    out = ["archive", "CAST(line_no AS BIGINT) AS line_no"]
    out += [f"{typed_sql(f'get(fields, _pos_{i})', types.get(c, 'string'))} AS {sql_name(c)}"
            for i, c in enumerate(columns)]
    return rows.selectExpr(*out)


def typed_table(headers: DataFrame, data: DataFrame, member: str) -> DataFrame:
    """One landed registry table from its member, in the table's column order."""
    spec = DATA_MEMBERS[member]
    return bind(headers, data, spec).select(*spec.output_columns)


BENEFIT_TYPES = {"id_persona": "bigint", "monto": "double"}
BENEFIT_LAYOUT = ("archive", "line_no", "registry") + BENEFIT_COLUMNS


def benefits_table(headers: DataFrame, data: DataFrame) -> DataFrame:
    """The three social-benefit registries stacked, with a ``registry`` column."""
    parts = [
        bind(headers, data, DATA_MEMBERS[m], BENEFIT_COLUMNS, BENEFIT_TYPES)
        .withColumn("registry", F.lit(m))
        for m in BENEFIT_MEMBERS
    ]
    return reduce(DataFrame.unionByName, parts).select(*BENEFIT_LAYOUT)


def malformed(data: DataFrame) -> DataFrame:
    """Quarantine: data lines with the wrong field count, or a numeric field that is not a number.

    Lines with the wrong field count are not landed; lines with a bad number
    are landed with null in that field.
    """
    reason = F.when(~F.col("well_formed"), F.lit("field_count")).when(
        F.col("bad_number"), F.lit("bad_number"))
    return data.select("archive", "table_name", F.col("line_no").cast("long").alias("line_no"),
                       reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------
# Code tables and headerless reads
# --------------------------------------------------------------------------

def code_tables(lines: DataFrame, names=CODE_TABLES) -> DataFrame:
    """All code tables of every archive in one table: ``(archive, tabla, line_no, codigo, descripcion)``.

    Line 1 is a header and is skipped; fields bind by position and stay text,
    with quotes and missing-value markers resolved as in the data tables.
    """
    routes = route_members(lines, names)
    body = _of_members(lines, names).where((F.col("line_no") > 1) & F.col("line").isNotNull()).select(
        *ARCHIVE_KEYS, "line_no", clean_fields(split_fields(decoded_line("line"))).alias("f"))
    return body.join(routes, ARCHIVE_KEYS).select(
        "archive", F.col("table_name").alias("tabla"), F.col("line_no").cast("long").alias("line_no"),
        F.get("f", 0).alias("codigo"), F.get("f", 1).alias("descripcion"))


PERSONS_HEADERLESS = ("id_persona", "cuit", "tdoc", "ndoc", "deno", "sexo", "fnac", "grado_confiab")


def headerless(lines: DataFrame, member: str = "DATOS", names=PERSONS_HEADERLESS) -> DataFrame:
    """A member read without a header: every line is data, fields bound by position as text.

    Lines whose field count differs from ``len(names)`` are left out.
    """
    routes = route_members(lines, (member,))
    body = _of_members(lines, (member,)).where(F.col("line").isNotNull()).select(
        *ARCHIVE_KEYS, "line_no", clean_fields(split_fields(decoded_line("line"))).alias("f"))
    return (
        body.join(routes, ARCHIVE_KEYS)
        .where(F.size("f") == len(names))
        .select("archive", F.col("line_no").cast("long").alias("line_no"),
                *[F.get("f", i).alias(n) for i, n in enumerate(names)])
    )
