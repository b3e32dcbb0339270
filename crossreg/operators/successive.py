"""Comparing an office's successive deliveries with each other.

Deliveries that can be compared form a chain: those of one office in which the
tables in question arrived, in order of receipt. What each holds is compared
with the one before it. Rather than joining every delivery with its predecessor,
each row is counted twice, for the comparison with the delivery before its own
and, with the opposite sign, for that with the one after; rows found on both
sides add up to nothing. One aggregate then does all comparisons of all offices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossreg.catalog import KEY
from crossreg.operators.screening import FLAGS

#: The table that each rule of the screening is read from, beside the personal details.
RULE_TABLES = {
    "inmuebles": "INMUEBLES",
    "muebles": "PADRON_AUTOMOTORES",
    "servicio_domestico": "EMPLEO_DEPENDIENTE",
    "dependiente": "EMPLEO_DEPENDIENTE",
    "juridicas": "PERSONAS_JURIDICAS",
    "jub_pen": "JUBILACIONES_PENSIONES",
    "fallecido": "FALLECIDOS",
}
PERSONS_TABLE = "DATOS"


def chained(found: DataFrame, *chain: str) -> DataFrame:
    """``found(archive, received_at, ...)`` with the archives before and after each in its chain."""
    order = Window.partitionBy(*chain).orderBy("received_at", "archive")
    return found.withColumns({"before": F.lag("archive").over(order), "after": F.lead("archive").over(order)})


def both_sides(rows: DataFrame, *carried: Column | str) -> DataFrame:
    """Every row of a chained archive for each comparison it takes part in.

    Columns: ``archive`` and ``previous_archive`` that are compared, ``side`` (1
    for a row of the later one, -1 for one of the earlier), and those ``carried``.
    """
    later = F.when(F.col("before").isNotNull(), F.struct(
        F.col("archive"), F.col("before").alias("previous_archive"), F.lit(1).alias("side")))
    earlier = F.when(F.col("after").isNotNull(), F.struct(
        F.col("after").alias("archive"), F.col("archive").alias("previous_archive"), F.lit(-1).alias("side")))
    return (rows.select(F.explode(F.array_compact(F.array(later, earlier))).alias("_c"), *carried)
            .select("_c.*", *[c for c in carried if isinstance(c, str)]))


def screening_chains(found: DataFrame) -> DataFrame:
    """Per rule, the archives in which it can be judged, chained by office.

    ``found(archive, office, received_at, table_name)`` names every table that arrived.
    """
    persons = found.where(F.col("table_name") == PERSONS_TABLE).select("archive")
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(t).alias("needs")) for r, t in RULE_TABLES.items()])
    usable = (found.join(persons, "archive", "left_semi").withColumn("_r", F.explode(rules))
              .where(F.col("_r.needs") == F.col("table_name")).select("archive", "office", "received_at", "_r.rule"))
    return chained(usable, "office", "rule")


def screening_changes(screening: DataFrame, found: DataFrame) -> DataFrame:
    """Who newly breaks a rule, or no longer does, from one delivery to the next of an office.

    ``screening`` has the screening rows of every archive, tagged with it.
    """
    broken = F.array_compact(F.array(*[F.when(F.col(f) == "Si", F.lit(f)) for f in FLAGS]))
    breaks = screening.select("archive", KEY, F.explode(broken).alias("rule")).distinct()
    sides = both_sides(breaks.join(screening_chains(found), ["archive", "rule"]), "office", KEY, "rule")
    return (sides.groupBy("office", "archive", "previous_archive", KEY, "rule").agg(F.sum("side").alias("side"))
            .where("side != 0")
            .select("office", "archive", "previous_archive", KEY, "rule",
                    F.when(F.col("side") > 0, "new").otherwise("cleared").alias("change")))


def unpaired_rows(tables: dict[str, DataFrame], headers: DataFrame, found: DataFrame) -> DataFrame:
    """Landed rows that the delivery before, or the one after, lacks.

    Two rows are equal if they agree in all columns that both headers hold;
    equal rows pair off one to one, so copies count. ``tables`` maps table names
    to landed tables, ``headers(archive, table_name, header)`` says which columns
    arrived. Columns: ``office, table_name, archive, previous_archive, side``
    (1 added, -1 removed), ``id_persona``, and the row's own ``row_archive`` and ``line_no``.
    """
    columns = {name: [c for c in rows.columns if c not in ("archive", "line_no")] for name, rows in tables.items()}
    known = reduce(lambda others, name: others.when(F.col("table_name") == name, F.array(*[F.lit(c) for c in columns[name]])),
                   columns, F)
    # a table may arrive as an empty file, without a header
    arrived = F.transform(known, lambda c: F.coalesce(F.array_contains("header", c), F.lit(False)))
    chains = chained(found.join(headers, ["archive", "table_name"], "left").withColumn("arrived", arrived).drop("header"),
                     "office", "table_name")
    order = Window.partitionBy("office", "table_name").orderBy("received_at", "archive")
    chains = chains.withColumns({"arrived_before": F.lag("arrived").over(order), "arrived_after": F.lead("arrived").over(order)})

    rows = reduce(DataFrame.unionByName, [
        df.select("archive", F.lit(name).alias("table_name"), "line_no", KEY,
                  F.array(*[F.col(c).cast("string") for c in columns[name]]).alias("content"))
        for name, df in tables.items()])

    def shared(other: str) -> Column:
        """A digest of the columns that both archives have."""
        both = F.zip_with("arrived", other, lambda a, b: a & b)
        return F.unhex(F.sha2(F.to_json(F.zip_with("content", both, lambda value, kept: F.when(kept, value))), 256))

    # packed on disk, registries look small enough to be copied to every executor; unpacked they aren't
    rows = rows.join(chains.hint("shuffle_hash"), ["archive", "table_name"]).withColumns({
        "with_before": F.when(F.col("before").isNotNull(), shared("arrived_before")),
        "with_after": F.when(F.col("after").isNotNull(), shared("arrived_after"))})
    sides = (both_sides(rows, "office", "table_name", "line_no", KEY, "with_before", "with_after")
             .withColumn("content", F.when(F.col("side") > 0, F.col("with_before")).otherwise(F.col("with_after"))))
    same = ["office", "table_name", "archive", "previous_archive", "content"]
    copies = sides.withColumn("copy", F.row_number().over(Window.partitionBy(*same, "side").orderBy("line_no")))
    return (copies.groupBy(*same, "copy").agg(F.sum("side").alias("side"), F.first(KEY).alias(KEY), F.first("line_no").alias("line_no"))
            .where("side != 0")
            .select("office", "table_name", "archive", "previous_archive", "side", KEY,
                    F.when(F.col("side") > 0, F.col("archive")).otherwise(F.col("previous_archive")).alias("row_archive"), "line_no"))


def validity_periods(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Runs of equal values over time, for ``values(archive, received_at, *keys, value)`` with one row per archive and key.

    Archives are in order of receipt; those lacking a key don't break its run.
    Columns: the keys, the value, ``first_archive``, ``valid_from``, ``valid_to``
    (null for a key's last run) and ``archives``, how many the run has.
    """
    order = Window.partitionBy(*keys).orderBy("received_at", "archive")
    starts = F.row_number().over(order) == 1
    differs = starts | ~F.col(value).eqNullSafe(F.lag(value).over(order))
    runs = (values.withColumn("_new", differs.cast("int"))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min(F.struct("received_at", "archive", value)).alias("_first"), F.count("*").alias("archives")))
    return runs.select(*keys, F.col(f"_first.{value}").alias(value), F.col("_first.archive").alias("first_archive"),
                       F.col("_first.received_at").alias("valid_from"),
                       F.lead("_first.received_at").over(Window.partitionBy(*keys).orderBy("_run")).alias("valid_to"), "archives")
