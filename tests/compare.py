"""Comparing Spark results with DuckDB check SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "crossreg" / "plans" / "sql"


def check_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(root: str, sql: str):
    """Run SQL in DuckDB with every Parquet table under ``root`` as a view; rows as tuples."""
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL result as a bag of rows, with the same column names."""
    cols, expected = duck(root, sql)
    assert [c.lower() for c in cols] == df.columns, (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalized(got) == normalized(expected)
    return len(got)
