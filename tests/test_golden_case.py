"""A hand-worked case: tiny registries whose report results were worked out by hand.

The rows are made up for the test; each one exercises one rule (a repeated
plate counts, a person listed twice doubles their plates, a null sex code is
'F', 70981 is not over the limit but 70981.01 is, two death dates give two
screening rows, a person enrolled in two provinces counts in both).
"""

from __future__ import annotations

import pytest

from crossreg.operators.screening import screen_first_record
from crossreg.plans import reports as rp


class Tables(dict):
    __getattr__ = dict.__getitem__


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    persons = df([(1, 201, 1), (2, 202, 2), (3, 203, None), (4, 204, 1), (5, 205, 2), (6, 206, 1),
                  (7, 207, 2), (7, 207, 2)], "id_persona bigint, cuit bigint, sexo int")
    persons = persons.selectExpr(
        "id_persona", "cuit", "cast(null as bigint) as ndoc", "cast(null as string) as deno", "sexo",
        "cast(null as date) as fnac", "cast(null as string) as grado_confiab",
        "monotonically_increasing_id() + 1 as line_no")
    return Tables(
        person_data=persons,
        enrollees=df([(1, 201, "A", "X"), (1, 201, "A", "X"), (1, 201, "B", "Z"), (2, 202, "A", "X"),
                      (3, 203, "A", "X"), (4, 204, "A", "Y"), (5, 205, "B", "Z"), (6, 206, "B", None),
                      (9, 209, "B", "Z")],
                     "id_persona bigint, cuit bigint, prov_actividad string, localidad string"),
        vehicle_titles=df([(1, "a", 1), (1, "b", 2), (1, "b", 3), (2, "c", 4), (2, "d", 5), (2, None, 6),
                           (7, "e", 7), (7, "f", 8), (9, "g", 9), (9, "h", 10), (9, "i", 11)],
                          "id_persona bigint, dominio string, line_no bigint"),
        property_titles=df([(2, 1), (2, 2), (6, 3), (9, 4), (9, 5), (None, 6), (None, 7)],
                           "id_persona bigint, line_no bigint"),
        wage_jobs=df([(3, 1, 105, 1000.0), (3, 2, 100, 80000.0), (4, 3, 100, 70981.0),
                      (6, 4, 100, 50000.0), (6, 5, 100, 50000.0)],
                     "id_persona bigint, line_no bigint, base int, monto double"),
        pension_payments=df([(4, 1, 70981.01)], "id_persona bigint, line_no bigint, monto double"),
        death_records=df([(5, "2020-01-01"), (5, "2020-01-02")], "id_persona bigint, ffall string"),
        company_roles=df([(5,), (5,)], "id_persona bigint"),
        social_benefits=df([(6, "PNC")], "id_persona bigint, registry string"),
        active_tax_ids=df([(201,), (203,), (203,), (205,)], "cuit bigint"),
    )


FLAGS = ("inmuebles", "muebles", "servicio_domestico", "dependiente", "juridicas", "jub_pen", "fallecido")


def _set_flags(row):
    return {f for f in FLAGS if row[f] == "Si"}


def test_vehicle_reports(t):
    assert rp.vehicle_report(t.person_data, t.vehicle_titles).count() == 5
    assert rp.vehicle_report(t.person_data, t.vehicle_titles, count_null_plates=True).count() == 8


def test_property_report(t):
    rows = rp.property_report(t.property_titles).collect()
    assert sorted(r["id_persona"] for r in rows) == [2, 2, 9, 9]


def test_screening(t):
    rows = rp.screening_report(t).collect()
    got = sorted((r["id_persona"], r["sexo"], r["ffall"], tuple(sorted(_set_flags(r)))) for r in rows)
    assert got == sorted([
        (1, "M", None, ("muebles",)),
        (2, "F", None, ("inmuebles",)),
        (3, "F", None, ("servicio_domestico",)),
        (3, "F", None, ("dependiente",)),
        (4, "M", None, ("jub_pen",)),
        (5, "F", "2020-01-01", ("fallecido", "juridicas")),
        (5, "F", "2020-01-02", ("fallecido", "juridicas")),
        (7, "F", None, ("muebles",)),
    ])


def test_screening_45000(t):
    rows = rp.screening_report(t, limit=45000.0, with_death_date=False).collect()
    assert "ffall" not in rows[0].asDict()
    got = sorted((r["id_persona"], tuple(sorted(_set_flags(r)))) for r in rows)
    assert got == sorted([
        (1, ("muebles",)), (2, ("inmuebles",)), (3, ("servicio_domestico",)), (3, ("dependiente",)),
        (4, ("dependiente", "jub_pen")), (5, ("fallecido", "juridicas")), (6, ("dependiente",)),
        (7, ("muebles",)),
    ])


def test_first_record_screening(t):
    rows = screen_first_record(t.person_data, t.wage_jobs, t.pension_payments, t.death_records,
                               t.company_roles, t.vehicle_titles, t.property_titles).collect()
    assert sorted(r["id_persona"] for r in rows) == [1, 2, 3, 4, 5, 6, 7, 7]
    six = [r for r in rows if r["id_persona"] == 6][0]
    assert _set_flags(six) == {"inmuebles"}


def test_coverage_raw_codes(t):
    rows = rp.coverage_report(t, sex="raw").collect()
    got = [(r["provincia"], r["localidad"], r["sexo"], r["efectores"], r["pnc"], r["jub_pen"],
            r["empleo_dep"], r["fallecidos"], r["juridicas"]) for r in rows]
    assert got == [
        ("A", "X", None, 1, 0, 0, 1, 0, 0),
        ("A", "X", 1, 1, 0, 0, 0, 0, 0),
        ("A", "X", 2, 1, 0, 0, 0, 0, 0),
        ("A", "Y", 1, 1, 0, 1, 1, 0, 0),
        ("B", None, 1, 1, 1, 0, 1, 0, 0),
        ("B", "Z", None, 1, 0, 0, 0, 0, 0),
        ("B", "Z", 1, 1, 0, 0, 0, 0, 0),
        ("B", "Z", 2, 1, 0, 0, 0, 1, 1),
        ("TOTAL", None, None, 8, 1, 1, 3, 1, 1),
    ]
    labelled = [r["sexo"] for r in rp.coverage_report(t).collect()]
    assert labelled == ["F", "M", "F", "M", "M", "F", "M", "F", None]


def test_active_coverage(t):
    rows = {r["provincia"]: r for r in rp.active_coverage_report(t).collect()}
    pairs = lambda r: [(r[m], r[f"{m}_activos"]) for m in
                       ("efectores", "pnc", "jub_pen", "empleo_dep", "fallecidos", "juridicas")]
    assert pairs(rows["A"]) == [(4, 4), (0, 0), (1, 0), (2, 2), (0, 0), (0, 0)]
    assert pairs(rows["B"]) == [(4, 2), (1, 0), (0, 0), (1, 0), (1, 1), (1, 1)]
    assert pairs(rows["TOTAL"]) == [(8, 6), (1, 0), (1, 0), (3, 2), (1, 1), (1, 1)]
