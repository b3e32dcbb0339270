"""Joins of monthly events of the same people: payments, deaths and jobs.

Months come as text of several forms and are compared as numbers, counted from
year 0, so that January follows December.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossreg.catalog import KEY
from crossreg.functions.text import sql_literal, typed_sql
from crossreg.operators.holders import KEY_PARTS

_PERIOD = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
_YEAR = r"\A[0-9]{4}\z"


def month_of_period(period: str) -> Column:
    """The month of a ``yyyyMM`` text as a number; null for any other text."""
    return F.expr(f"CASE WHEN regexp_like({period}, {sql_literal(_PERIOD)}) "
                  f"THEN int(substr({period}, 1, 4)) * 12 + int(substr({period}, 5)) - 1 END")


def month_of_date(text: str) -> Column:
    """The month of a ``yyyy-MM-dd`` text, or December of a year written alone; null for any other text."""
    day = typed_sql(text, "date")
    return F.expr(f"CASE WHEN regexp_like({text}, {sql_literal(_YEAR)}) THEN int({text}) * 12 + 11 "
                  f"ELSE year({day}) * 12 + month({day}) - 1 END")


def period_of(month: Column) -> Column:
    """A month's number as ``yyyyMM`` text."""
    return F.format_string("%04d%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))


def payments_after_death(deaths: DataFrame, payments: dict[str, DataFrame]) -> DataFrame:
    """Every payment for a month after its person's death.

    The latest of a person's dated death records counts. ``payments`` maps the
    names reported as ``source`` to tables with a ``periodo_base`` and ``monto``.
    The payments of one person are dealt to several tasks, as are death months.
    """
    died = (deaths.withColumn("died", month_of_date("ffall")).where(F.col(KEY).isNotNull() & F.col("died").isNotNull())
            .groupBy(KEY).agg(F.max("died").alias("died"))
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))))
    paid = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), "line_no", KEY, "periodo_base", F.col("monto").cast("double").alias("monto"))
        for name, df in payments.items()]).withColumn("paid", month_of_period("periodo_base"))
    paid = paid.where("paid is not null").withColumn("_part", F.pmod(F.xxhash64("line_no"), F.lit(KEY_PARTS)).cast("int"))
    return paid.join(died, [KEY, "_part"]).where("paid > died").select(
        "source", "line_no", KEY, "periodo_base", "monto", period_of(F.col("died")).alias("death_month"),
        (F.col("paid") - F.col("died")).cast("int").alias("months_after"))


def employment_spells(jobs: DataFrame) -> DataFrame:
    """Per person and month with a job: the first and last month, and the length, of the unbroken run it is in."""
    months = jobs.select(KEY, month_of_period("periodo_base").alias("month")).where(
        F.col(KEY).isNotNull() & F.col("month").isNotNull()).distinct()
    order = Window.partitionBy(KEY).orderBy("month")
    run = Window.partitionBy(KEY, "run")
    # in an unbroken run, months and places grow together
    return (months.withColumn("run", F.col("month") - F.row_number().over(order))
            .select(KEY, "month", F.min("month").over(run).alias("first"), F.max("month").over(run).alias("last")))


def benefits_while_employed(benefits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every benefit for a month in which its person had a job, with the run of employed months around it."""
    return (benefits.withColumn("month", month_of_period("periodo_base")).where("month is not null")
            .join(employment_spells(jobs), [KEY, "month"])
            .select("line_no", KEY, "registry", "periodo_base", "monto", period_of(F.col("first")).alias("employed_from"),
                    period_of(F.col("last")).alias("employed_to"), (F.col("last") - F.col("first") + 1).cast("int").alias("employed_months")))
