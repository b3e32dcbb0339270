"""Vector searches against comparing every pair, with copies, ties and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crossreg.llm import vectors
from crossreg.llm.nearest import nearest
from crossreg.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>"


def made(n=900, d=12):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, d))
    v = (centres[r.integers(0, 12, n)] + 0.3 * r.normal(size=(n, d))).astype(np.float32)
    v[100:160] = v[7]  # copies
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)]
    odd = [None, [], [0.0] * d, [1.0] * (d - 1) + [None], [float("nan")] * d, [float("inf")] + [1.0] * (d - 1)]
    return rows + [(10_000 + i, x) for i, x in enumerate(odd)]


def every_pair(rows, queries, k, score):
    out = []
    for q, a in queries:
        found = sorted((-score(a, b), i) for i, b in rows if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found)]
    return out


@pytest.fixture(params=[20_000, 150])
def table(request, spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", request.param)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 5)
    rows = made()
    finite = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), finite


def test_nearest(table):
    points, finite = table
    finite = [(i, np.array(v)) for i, v in finite if any(v)]
    want = every_pair(finite, [r for r in finite if r[0] % 50 == 0], 5, lambda a, b: a @ b / math.sqrt((a @ a) * (b @ b)))
    queries = points.where("vec_id % 50 = 0")
    got = sorted(map(tuple, nearest(points, queries, 5, factor=1).collect()))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(g[3] == pytest.approx(w[3], abs=1e-12) for g, w in zip(got, want, strict=True))
    relaxed = {(g[0], g[2]) for g in nearest(points, queries, 5).collect()}
    assert len(relaxed & {(w[0], w[2]) for w in want}) >= 0.9 * len(want)


def test_top_products(table):
    points, finite = table
    finite = [(i, [math.floor(1024 * x) for x in v]) for i, v in finite]
    want = every_pair(finite, [r for r in finite if r[0] % 100 == 0], 10, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))
    assert sorted(map(tuple, top_products(points, points.where("vec_id % 100 = 0"), 10).collect())) == want


def test_repeated_rows_count_once(spark):
    rows = [(0, [0.9, 0.1]), *[(1, [1.0, 0.0])] * 20, (2, [1.0, 0.0]), (3, [0.0, 1.0])]
    points = spark.createDataFrame(rows * 2, SCHEMA).repartition(3)
    for search in (nearest, top_products):
        found = search(points, points.where("vec_id < 2"), 2)
        assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [(0, 1, 1), (0, 2, 2), (1, 1, 2), (1, 2, 0)]


def test_small_tables(spark):
    for rows in ([], [(0, [1.0, 0.0])], [(0, [1.0, 0.0]), (1, [1.0, 1.0])]):
        points = spark.createDataFrame(rows, SCHEMA)
        for found in (nearest(points, points, 5), top_products(points, points, 10)):
            assert found.count() == len(rows) * (len(rows) - 1)
