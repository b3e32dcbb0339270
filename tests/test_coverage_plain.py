"""Coverage reports against sets of people counted in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from crossreg.plans import reports
from crossreg.sources.landed import read_table


def people_by_group(spark, root):
    """(province, locality, sex code) -> enrolled people, and the people of each registry."""
    ids = {t: {r[0] for r in read_table(spark, root, t).select("id_persona").distinct().collect()}
           for t in ("pension_payments", "wage_jobs", "death_records", "company_roles")}
    for r in read_table(spark, root, "social_benefits").select("registry", "id_persona").distinct().collect():
        ids.setdefault(r[0], set()).add(r[1])
    codes = defaultdict(set)
    for r in read_table(spark, root, "person_data").select("id_persona", "sexo").collect():
        codes[r[0]].add(r[1])
    groups = defaultdict(set)
    for r in read_table(spark, root, "enrollees").select("prov_actividad", "localidad", "id_persona").collect():
        for code in codes.get(r[2], {None}):
            groups[r[0], r[1], code].add(r[2])
    order = ["PNC", "pension_payments", "wage_jobs", "ASIGNACIONES", "death_records", "company_roles", "RUBPS"]
    return groups, [ids.get(k, set()) for k in order]


SEX = {
    "coverage": lambda code: "M" if code == 1 else "F",
    "coverage_raw_sex": lambda code: code,
    "coverage_non_null": lambda code: code,
    "coverage_mapped_sex": {1: "M", 2: "F"}.get,
}


@pytest.mark.parametrize("name", sorted(SEX))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_coverage(spark, request, which, name):
    root = request.getfixturevalue(which)
    groups, registries = people_by_group(spark, root)
    full = name in ("coverage", "coverage_raw_sex")
    want = [(p, place, SEX[name](code), len(ids), *[len(ids & r) for r in registries])
            for (p, place, code), ids in groups.items() if full or None not in (p, place, code)]
    got = [tuple(r) for r in getattr(reports, name)(spark, root).collect()]
    total = [r for r in got if r[0] == "TOTAL"]
    assert sorted((r for r in got if r[0] != "TOTAL"), key=repr) == sorted(want, key=repr)
    assert [r[3:] for r in total] == ([tuple(map(sum, zip(*[w[3:] for w in want], strict=True)))] if full else [])
