"""Connected components against a plain search."""

from __future__ import annotations

import random

from crossreg.llm.components import connected_components
from crossreg.session import new_run_dir


def plain(edges):
    root = {x: x for edge in edges for x in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_hubs_chains_and_repeated_links(spark):
    r = random.Random(3)
    edges = [(0, x) for x in range(1000, 1400)] + [(5000, x) for x in range(2000, 2400)]  # smallest and largest as hub
    edges += [(x + 1, x) for x in range(3000, 3060)] * 2 + [(7, 7)]
    edges += [(r.randrange(6000, 6200), r.randrange(6000, 6200)) for _ in range(90)]
    r.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), new_run_dir(spark, "test"))
    rows = [tuple(row) for row in got.collect()]
    linked = plain([e for e in edges if e[0] != e[1]])
    assert sorted(rows) == sorted(linked.items())


def test_no_links(spark):
    none = spark.createDataFrame([], "a long, b long")
    assert connected_components(none, new_run_dir(spark, "test")).collect() == []
