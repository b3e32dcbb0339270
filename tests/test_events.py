"""Payments after death and benefits while employed, on hand-worked rows made up for the test."""

from __future__ import annotations

from crossreg.operators.events import benefits_while_employed, payments_after_death

PAYMENTS = "line_no long, id_persona long, registry string, periodo_base string, monto double"


def test_payments_after_death(spark):
    deaths = spark.createDataFrame([
        (1, "2020-02-29"), (1, "2020-02-29"), (1, "2019"), (2, "2020"), (3, "2020-02-30"), (3, "02/2020"), (3, None),
        (4, "2021-05-01"), (4, "2021"), (None, "2019"), (5, "20 20")], "id_persona long, ffall string")
    months = ["202002", "202003", "202012", "202101", "202113", "2021-01", None, " 202201", "202201"]
    paid = spark.createDataFrame([(100 * i + k, i, "PNC", m, None if k % 2 else float("nan")) for i in (1, 2, 3, 4, 5)
                                  for k, m in enumerate(months)] + [(999, None, "PNC", "202201", 1.0)], PAYMENTS)
    got = payments_after_death(deaths, {"benefits": paid, "wages": paid.limit(0)}).collect()
    assert sorted((r.id_persona, r.periodo_base, r.death_month, r.months_after) for r in got) == [
        (1, "202003", "202002", 1), (1, "202012", "202002", 10), (1, "202101", "202002", 11), (1, "202201", "202002", 23),
        (2, "202101", "202012", 1), (2, "202201", "202012", 13), (4, "202201", "202112", 1)]
    assert {r.source for r in got} == {"benefits"} and any(r.monto is None for r in got)


def test_benefits_while_employed(spark):
    jobs = spark.createDataFrame([(1, m) for m in ("202011", "202012", "202101", "202101", "202103", "2021", None)] + [(None, "202101")],
                                 "id_persona long, periodo_base string")
    benefits = spark.createDataFrame([(i, p, "PNC", m, None) for i, (p, m) in enumerate(
        [(1, "202012"), (1, "202012"), (1, "202102"), (1, "202103"), (2, "202101"), (None, "202101"), (1, "2021")])], PAYMENTS)
    got = benefits_while_employed(benefits, jobs).collect()
    assert sorted((r.line_no, r.employed_from, r.employed_to, r.employed_months) for r in got) == [
        (0, "202011", "202101", 3), (1, "202011", "202101", 3), (3, "202103", "202103", 1)]
