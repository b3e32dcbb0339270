"""Case files: the rows behind the screening's flags, from tables stored by person."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from crossreg.operators.screening import FLAGS
from crossreg.plans import reports
from crossreg.plans.case_files import SOURCES, case_rows, write_case_files
from crossreg.sources.by_person import PersonStore
from crossreg.sources.landed import Tables


@pytest.fixture(params=["odd", "small"])
def stored(spark, request, scratch):
    t = Tables(spark, request.getfixturevalue(request.param))
    store = PersonStore(spark, f"{scratch}/store", 4)
    store.write({name: t[name] for name in {"person_data", *SOURCES.values()}})
    return t, store


def plain(t):
    rows = {name: t[name].collect() for name in {"person_data", *SOURCES.values()}}
    listed = Counter(r.id_persona for r in rows["person_data"])
    plates = Counter(r.id_persona for r in rows["vehicle_titles"] if r.dominio is not None)
    titles = Counter(r.id_persona for r in rows["property_titles"])

    def over(r):
        return r.monto is not None and not math.isnan(r.monto) and r.monto > 70981

    rules = {"inmuebles": lambda r: titles[r.id_persona] > 1, "muebles": lambda r: plates[r.id_persona] * listed[r.id_persona] > 2,
             "servicio_domestico": lambda r: r.base == 105, "dependiente": over, "juridicas": lambda r: True, "jub_pen": over,
             "fallecido": lambda r: True}
    return [(rule, SOURCES[rule], r.line_no, r.id_persona) for rule, breaks in rules.items() for r in rows[SOURCES[rule]]
            if r.id_persona in listed and r.id_persona is not None and breaks(r)]


def test_rows_and_people(spark, stored, scratch):
    t, store = stored
    got = write_case_files(spark, store, f"{scratch}/cases").collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(plain(t))
    flagged = {(r.id_persona, f) for r in reports.screening_report(t).collect() for f in FLAGS if r[f] == "Si"}
    assert {(r.id_persona, r.rule) for r in got} == flagged
    assert set(t.wage_jobs.columns) == set(spark.read.parquet(f"{scratch}/cases/dependiente").columns)


def test_no_registry_is_shuffled_again(spark, stored):
    _, store = stored
    fresh = PersonStore(spark, store.root, 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rule, rows in case_rows(fresh).items():
            assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString(), rule
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_opened_in_another_session(spark, stored):
    _, store = stored
    rows = store.wage_jobs.count()
    spark.sql(f"DROP TABLE {store._table('wage_jobs')}")
    assert PersonStore(spark, store.root, 4).wage_jobs.count() == rows > 0
