"""Spark ingest equals a line-by-line Python reading of the same delivery lines."""

from __future__ import annotations

import pytest

from crossreg.plans import ingest
from tests import brute_force_delivery as bf
from tests.compare import normalized

SETS = ["tiny", "odd", "small"]


@pytest.fixture(scope="module", params=SETS)
def case(request):
    root = request.getfixturevalue(request.param)
    return root, bf.Delivery(root)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_decoded_lines(spark, case):
    root, d = case
    assert _rows(ingest.decoded_lines(spark, root)) == normalized(d.decoded())


def test_member_listing(spark, case):
    root, d = case
    assert _rows(ingest.archive_member_listing(spark, root)) == normalized(d.listing())


def test_manifest(spark, case):
    root, d = case
    assert _rows(ingest.delivery_manifest(spark, root)) == normalized(d.manifest())


def test_cells(spark, case):
    root, d = case
    assert _rows(ingest.delivery_cells(spark, root)) == normalized(d.cells())


def test_malformed(spark, case):
    root, d = case
    assert _rows(ingest.malformed_rows(spark, root)) == normalized(bf.malformed(d))


def test_header_drift(spark, case):
    root, d = case
    assert _rows(ingest.header_drift(spark, root)) == normalized(bf.header_drift(d))


def test_code_tables(spark, case):
    root, d = case
    assert _rows(ingest.code_tables_from_delivery(spark, root)) == normalized(bf.code_tables(d))


def test_headerless(spark, case):
    root, d = case
    assert _rows(ingest.headerless_member_parse(spark, root)) == normalized(bf.headerless(d))


def test_fixed_width(spark, case):
    root, _ = case
    assert _rows(ingest.fixed_width_parse(spark, root)) == normalized(bf.fixed_width(root))


TYPED = {
    "persons_from_delivery": "DATOS",
    "vehicles_from_delivery": "PADRON_AUTOMOTORES",
    "wages_from_delivery": "EMPLEO_DEPENDIENTE",
    "pensions_from_delivery": "JUBILACIONES_PENSIONES",
    "properties_from_delivery": "INMUEBLES",
    "companies_from_delivery": "PERSONAS_JURIDICAS",
    "deaths_from_delivery": "FALLECIDOS",
    "boats_from_delivery": "EMBARCACIONES",
    "aircraft_from_delivery": "AERONAVES",
    "self_employment_from_delivery": "EMPLEO_INDEPENDIENTE",
    "roster_from_delivery": "B00",
}


@pytest.mark.parametrize("query", sorted(TYPED))
def test_typed_tables(spark, case, query):
    root, d = case
    df = getattr(ingest, query)(spark, root)
    expected = [tuple(r[c] for c in df.columns) for r in bf.typed_rows(d, TYPED[query])]
    assert _rows(df) == normalized(expected)


def test_benefits_stacked(spark, case):
    root, d = case
    df = ingest.benefits_from_delivery(spark, root)
    expected = []
    for m in ("PNC", "RUBPS", "ASIGNACIONES"):
        for r in bf.typed_rows(d, m, columns=list(df.columns[3:]),
                               types={"id_persona": "bigint", "monto": "double"}):
            r["registry"] = m
            expected.append(tuple(r[c] for c in df.columns))
    assert _rows(df) == normalized(expected)
