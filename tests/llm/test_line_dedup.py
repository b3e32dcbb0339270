"""Shared-line removal against a plain line-by-line reading of the rule."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from crossreg.llm import line_dedup
from crossreg.llm.line_dedup import drop_shared_lines

LONG = "this line is long enough to count as shared text"


def expected(rows, min_points=40, min_documents=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(" \t\n\x0b\x0c\r")

    holders = defaultdict(set)
    for i, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_points:
                holders[key(line)].add(i)
    keeper = {k: max(rows[i][0] for i in v) for k, v in holders.items() if len(v) >= min_documents}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def made_rows():
    r = random.Random(5)
    common = [f"{LONG} {i} \u00e9" for i in range(30)]
    rows = [(i, "\n".join(r.choice([r.choice(common), f"  {r.choice(common).upper()}\t", "short", "", f"{LONG} own {r.random()}"])
                          for _ in range(r.randrange(1, 9)))) for i in range(120)]
    return [*rows, (500, None), (501, ""), (502, "\n\n"), (503, (common[0] + "\n") * 3000)]


@pytest.mark.parametrize("room", [128 << 20, 1])
def test_equals_plain_reading(spark, monkeypatch, room):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", room)  # 1: a pass for each shard
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 10)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = drop_shared_lines(docs, totals=("n_lines", "n_dropped"))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_shared_lines(empty).collect() == []
    rows = [(None, LONG, 1)] + [(7, LONG, i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    got = drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text, r.gone) for r in got.collect()) == \
        [(-1, "", 1), *[(7, LONG, i) for i in range(5)]]
