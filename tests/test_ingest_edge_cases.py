"""Ingest rules on hand-built archive lines (made up for the test, in the Windows-1252 code page)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crossreg.catalog import NULL_TOKENS
from crossreg.sources import delivery as dl

WHEN = dt.datetime(2024, 1, 1)


def _member(archive, member_no, member, lines, is_dir=False):
    if is_dir:
        return [(archive, WHEN, member_no, member, True, None, None)]
    return [(archive, WHEN, member_no, member, False, i + 1, line) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def lines(spark):
    enc = lambda s: s.encode("cp1252")
    rows = []
    rows += _member("a1.tar.gz", 0, "DATOS_backup/", [], is_dir=True)
    rows += _member("a1.tar.gz", 1, "out/DATOS.txt", [
        enc(" ID_PERSONA \tCuit\ttdoc\tndoc\tdeno\tsexo\tfnac\tgrado_confiab\r"),
        enc("1\t20\tDNI\t10\tMuñoz €\t1\t1990-05-01\t007\r"),
        enc('2\t21\tDNI\t11\t"a ""q"" b"\t2\t01/05/1990\tNA\r'),
        enc("3\t22\tDNI\t12\tshort line\r"),
        enc("4\t2x\tDNI\t13\tbad number\t1\t1990-05-01\tA\r"),
    ])
    rows += _member("a1.tar.gz", 2, "DATOS.txt", [enc("id_persona\tcuit\r"), enc("99\t99\r")])
    rows += _member("a1.tar.gz", 3, "PADRON_AUTOMOTORES.txt", [
        enc("ID_PERSONA\tBASE\tDOMINIO\tMODELO\tLOCALIDAD\r"),
        enc("1\t701\tAB123CD\tGOL\tSAN JUAN\r"),
    ])
    rows += _member("a1.tar.gz", 4, "JUBILACIONES_PENSIONES.txt", [
        enc("ID_PERSONA\tMONTO\r"), enc("1\t9000\r"), enc("2\t100000\r"), enc("3\t1,5\r"),
    ])
    rows += _member("a1.tar.gz", 5, "FALLECIDOS.txt", [enc("ID_PERSONA\tFFALL\r")])
    rows += _member("a1.tar.gz", 6, "EMPLEO_DEPENDIENTE.txt",
                    [enc("ID_PERSONA\tMONTO\tDENO_EMPLEADOR")]
                    + [enc(f"{i}\t{tok}\tX") for i, tok in enumerate(NULL_TOKENS, start=1)])
    rows += _member("a1.tar.gz", 7, "TCA_1000.txt", [enc("CODIGO\tDESCRIPCION\r"), enc("007\tSIETE\r"), enc('"a ""b"""\tNULL\tmore\r'), enc(" 8 ")])
    return spark.createDataFrame(
        rows, "archive string, received_at timestamp, member_no int, member string, is_dir boolean, "
              "line_no bigint, line binary")


def test_routing_and_manifest(lines):
    m = {r["table_name"]: r for r in dl.manifest(lines).collect()}
    assert m["DATOS"]["member"] == "out/DATOS.txt"  # first regular member, not the directory
    assert m["FALLECIDOS"]["found"] and m["FALLECIDOS"]["data_lines"] == 0
    assert not m["INMUEBLES"]["found"] and m["INMUEBLES"]["member"] is None
    assert m["TCA_100"]["member"] == "TCA_1000.txt"  # substring match, as documented


def test_persons_typed(lines):
    headers, data = dl.parse_delivery(lines)
    rows = {r["id_persona"]: r for r in dl.typed_table(headers, data, "DATOS").collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1]["deno"] == "Muñoz €"
    assert rows[1]["grado_confiab"] == "007"
    assert rows[1]["fnac"] == dt.date(1990, 5, 1)
    assert rows[2]["deno"] == 'a "q" b'
    assert rows[2]["fnac"] is None and rows[2]["grado_confiab"] is None
    assert rows[4]["cuit"] is None


def test_quarantine_reasons(lines):
    headers, data = dl.parse_delivery(lines)
    got = sorted((r["table_name"], r["line_no"], r["reason"]) for r in dl.malformed(data).collect())
    assert got == [("DATOS", 4, "field_count"), ("DATOS", 5, "bad_number"),
                   ("JUBILACIONES_PENSIONES", 4, "bad_number")]


def test_amounts_compare_as_numbers(lines):
    headers, data = dl.parse_delivery(lines)
    pensions = dl.typed_table(headers, data, "JUBILACIONES_PENSIONES")
    rows = {r["id_persona"]: r["monto"] for r in pensions.collect()}
    assert rows == {1: 9000.0, 2: 100000.0, 3: None}
    assert pensions.where(F.col("monto") > 45000).count() == 1


def test_extra_column_keeps_alignment(lines):
    headers, data = dl.parse_delivery(lines)
    v = dl.typed_table(headers, data, "PADRON_AUTOMOTORES").first()
    assert (v["dominio"], v["modelo"], v["localidad"], v["base"]) == ("AB123CD", "GOL", "SAN JUAN", "701")
    assert v["provincia"] is None
    drift = {(r["column_name"], r["status"]) for r in dl.header_drift(headers).collect()
             if r["table_name"] == "PADRON_AUTOMOTORES"}
    assert ("modelo", "extra") in drift and ("provincia", "missing") in drift


def test_null_tokens_and_no_stray_cr(lines):
    headers, data = dl.parse_delivery(lines)
    wages = dl.typed_table(headers, data, "EMPLEO_DEPENDIENTE").collect()
    assert len(wages) == len(NULL_TOKENS)
    assert all(r["monto"] is None and r["deno_empleador"] == "X" for r in wages)
    text = [r["text"] for r in dl.decode_lines(lines).collect()]
    assert not any(t.endswith("\r") for t in text)


def test_code_table_resolves_quotes_and_markers(lines):
    codes = dl.code_tables(lines).orderBy("line_no").collect()
    assert [(r["tabla"], r["codigo"], r["descripcion"]) for r in codes] == [
        ("TCA_100", "007", "SIETE"), ("TCA_100", 'a "b"', None), ("TCA_100", " 8 ", None)]
