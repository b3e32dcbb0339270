"""Cutting repeated bytes against looking up every 100-byte string in order."""

from __future__ import annotations

import random

import pytest

from crossreg.llm import repeated_bytes
from crossreg.llm.repeated_bytes import cut_repeats


def in_order(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("bucket", [20_000, 5])
def test_equals_lookup(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeated_bytes, "BUCKET_ROWS", bucket)
    r = random.Random(11)
    passages = ["".join(r.choice("abcdefgh é\n") for _ in range(r.choice([60, 99, 100, 101, 180, 700]))) for _ in range(25)]
    rows = []
    for i in range(160):
        parts = []
        for _ in range(r.randrange(5)):
            p = r.choice(passages)
            a = r.randrange(len(p) // 2)
            parts += [p[a * r.randrange(2):], "".join(r.choice("abcd ") for _ in range(r.choice([0, 1, 30, 200])))]
        rows.append((i * 3, "".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "x" * 5000), (1003, "x" * 150), (1004, "ab" * 2000), (1005, passages[5] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(docs).collect())
    assert got == in_order(rows)


def test_one_phrase_in_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BUCKET_ROWS", 8)
    monkeypatch.setattr(repeated_bytes, "BROADCAST_ITEMS", 0)
    r = random.Random(2)
    phrase, ends = "a phrase that stands in every text and is short of 100 bytes", ["".join(r.choices("abcdef", k=70)) for _ in range(3)]
    rows = [(i, "".join(r.choices("ghijkl", k=80)) + phrase + r.choice(ends)[:r.choice([20, 70])] + str(i)) for i in range(60)]
    found = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    got = sorted((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in found)
    assert got == in_order(rows) and any(removed for _, _, removed, _, _ in got)


def test_odd_tables(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = "".join(random.Random(1).choices("abcdef", k=300))
    docs = spark.createDataFrame([(5, text, 1), (None, text, 2)], "doc_id long, text string, start int")
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut_repeats(docs).collect()) == [(0, 0), (5, 300)]
