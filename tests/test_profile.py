"""Table profile equals counts taken column by column with pandas."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from crossreg.catalog import LANDED_TABLES
from crossreg.plans import reports


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_profile_matches_pandas(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r["table_name"], r["column_name"]): (r["data_type"], r["rows"], r["non_null"])
           for r in reports.table_profile(spark, root).collect()}
    expected_keys = set()
    for name in LANDED_TABLES:
        frame = pq.read_table(f"{root}/{name}.parquet").to_pandas()
        for col in frame.columns:
            expected_keys.add((name, col))
            data_type, rows, non_null = got[(name, col)]
            assert rows == len(frame)
            assert non_null == int(frame[col].notna().sum()), (name, col)
    assert set(got) == expected_keys
    types = {k: v[0] for k, v in got.items()}
    assert types[("person_data", "sexo")] == "int"
    assert types[("wage_jobs", "monto")] == "double"
    assert types[("person_data", "fnac")] == "date"
