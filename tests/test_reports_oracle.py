"""Registry reports equal their DuckDB check SQL (plain fan-out joins) on every table set."""

from __future__ import annotations

import pytest

from crossreg.plans import reports
from tests.compare import assert_same_rows, check_sql

ORACLE_QUERIES = [
    "screening_first_record", "first_wage_job_per_person", "registry_membership", "payments_after_death",
    "benefits_while_employed",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_report_matches_check_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, root)
    assert_same_rows(df, root, check_sql(name))
