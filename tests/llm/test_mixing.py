"""Source mixing: targets against a resharing loop, copies against their targets."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from crossreg.llm.mixing import mix_sources, repeat_documents


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share the budget by weight; what is above a source's limit is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= most * sizes[s]}
        for s in full:
            target[s] = most * sizes[s]
        open_ -= full
    return target


def test_targets_and_copies(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.choice([1, 5, 40, 300, r.randrange(900)]), r.choice(["a", "a", "a", "b", "c", "é", None]))
            for i in range(900)] + [(2000, None, "empty"), (2001, " \n", "empty"), (2002, "x" * 50_000, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mix_sources(docs).collect()
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    target = reshared(sizes)
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for g in got:
        assert g.source_size == sizes[g.source] and g.target == pytest.approx(target[g.source])
        assert 0 <= g.copies <= 2
        taken[g.source] += g.copies * g.size
    for s in sizes:
        if s not in ("one", "empty"):
            assert abs(taken[s] - target[s]) <= max(2, 0.002 * target[s]), (s, taken[s], target[s])
    assert sorted(map(tuple, mix_sources(docs.repartition(2)).collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_rates_are_tilted_by_size(spark):
    r = random.Random(3)
    rows = [(i, "w " * r.choice([1, 20, 100, 400, r.randrange(1, 900)]), s) for i, s in enumerate("aaaaaabbc" * 100)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abc":
        own = sorted((g for g in got if g.source == source), key=lambda g: -g.size)
        low, high = -1.0, 1.0
        for _ in range(100):  # the tilt by plain halving
            tilt = (low + high) / 2
            met = sum(g.size * min(2, math.exp(tilt * g.size)) for g in own) >= own[0].target
            low, high = (low, tilt) if met else (tilt, high)
        assert abs(high) > 1e-5
        upto = copies = 0
        for g in own:  # copies follow the running sum of the rates
            upto, copies = upto + min(2, math.exp(high * g.size)), copies + g.copies
            assert abs(upto - copies) <= 8, (source, g, upto, copies)


def test_full_and_empty_sources(spark):
    rows = [(i, "w " * 9, "small") for i in range(3)] + [(i, "w " * 30, "large") for i in range(10, 60)] + [(99, "", "none")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {g.copies for g in got if g.source == "small"} == {2} and {g.copies for g in got if g.source == "none"} == {0}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b", None, 1), (1, "a b", "s", 2), (1, "a b", "s", 3)],
                                 "doc_id long, text string, source string, size int")
    taken = mix_sources(docs)
    assert taken.count() == 3
    again = repeat_documents(docs, taken)
    assert again.columns == docs.columns and {r.size for r in again.collect()} <= {1, 2, 3}
