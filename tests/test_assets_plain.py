"""Vehicle and property reports against counts made in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from crossreg.plans import reports
from crossreg.sources.landed import read_table


def _rows(spark, root, table):
    return read_table(spark, root, table).collect()


def _bag(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_vehicles(spark, request, which):
    root = request.getfixturevalue(which)
    listed = Counter(r["id_persona"] for r in _rows(spark, root, "person_data"))
    vehicles = _rows(spark, root, "vehicle_titles")
    for report, plates in ((reports.multi_vehicle, [v["id_persona"] for v in vehicles if v["dominio"] is not None]),
                           (reports.multi_vehicle_by_rows, [v["id_persona"] for v in vehicles])):
        counts = {i: n * listed[i] for i, n in Counter(plates).items() if i is not None and n * listed[i] > 2}
        assert counts
        assert _bag(report(spark, root).collect()) == _bag(v for v in vehicles if v["id_persona"] in counts)
        if report is reports.multi_vehicle:
            assert dict(map(tuple, reports.multi_vehicle_holders(spark, root).collect())) == counts


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_properties(spark, request, which):
    root = request.getfixturevalue(which)
    titles = _rows(spark, root, "property_titles")
    counts = {i: n for i, n in Counter(t["id_persona"] for t in titles).items() if i is not None and n > 1}
    assert dict(map(tuple, reports.multi_property_holders(spark, root).collect())) == counts
    assert _bag(reports.multi_property(spark, root).collect()) == _bag(t for t in titles if t["id_persona"] in counts)
