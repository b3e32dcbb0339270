"""Approximate coverage stays within its error bound of the exact report."""

from __future__ import annotations

import pytest

from crossreg.catalog import COVERAGE_MEASURES
from crossreg.plans import reports


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_approx_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = reports.coverage(spark, root).collect()
    approx = reports.coverage_approx(spark, root).collect()
    assert sorted(map(repr, (tuple(r[:3]) for r in exact))) == sorted(
        map(repr, (tuple(r[:3]) for r in approx)))
    exact_rows = [r for r in exact if r["provincia"] != "TOTAL"]
    approx_rows = [r for r in approx if r["provincia"] != "TOTAL"]
    assert len(exact_rows) == len(approx_rows)
    # labels repeat (codes 2, 9 and null are all 'F'), so compare the sorted measure lists per label key
    by_key = {}
    for r in exact_rows:
        by_key.setdefault(tuple(r[:3]), []).append(r)
    for r in approx_rows:
        candidates = by_key[tuple(r[:3])]
        ok = [c for c in candidates
              if all(abs(r[m] - c[m]) <= max(2, 0.05 * c[m]) for m in COVERAGE_MEASURES)]
        assert ok, (r, candidates)
    total = [r for r in approx if r["provincia"] == "TOTAL"][0]
    for m in COVERAGE_MEASURES:
        assert total[m] == sum(r[m] for r in approx_rows)
