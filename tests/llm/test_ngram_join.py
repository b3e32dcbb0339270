"""Similar documents against comparing all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest

from crossreg.llm import ngram_join
from crossreg.llm.ngram_join import one_of_each, similar_documents


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        smallest[r] = min(smallest.get(r, doc_id), doc_id)
    return sorted((d, len(s), smallest[r]) for (d, _), s, r in zip(rows, sets, root, strict=True))


def made_rows():
    r = random.Random(7)

    def word():
        return f"w{r.randrange(5000)}"

    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(25):
        text = [word() for _ in range(r.choice([3, 5, 8, 40, 200]))]
        for _ in range(r.choice([1, 2, 12])):  # edits give similarities on both sides of the threshold
            copy = [word() if r.random() < r.choice([0, 0.01, 0.02, 0.05]) else w for w in text]
            rows.append(" ".join(copy + passage * (r.random() < 0.2)))
    rows += [None, "", " \n ", "One two", "one TWO", "x " * 20_000, "x " * 5, *["same text again and again here"] * 9]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [2000, 4])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    assert got == all_pairs(rows)


def test_longer_copies_in_other_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    rows = []
    for group in range(4):  # each copy has 24 new words: it links with the first text only
        first = " ".join(f"g{group}w{i}" for i in range(104))
        rows += [first, *(" ".join([first, *(f"g{group}c{copy}w{i}" for i in range(24))]) for copy in range(12))]
    rows = list(enumerate(rows))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == all_pairs(rows)


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " more"), (None, text + " other"), (None, "a text of its own here")]
    assert one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_of_each_group_stays(spark):
    same, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(3, same, "a"), (5, same.upper(), "b"), (5, other, "c"), (7, other, "d"), (None, same, "e"),
            (8, "repeated row of its own here", "f"), (8, "repeated row of its own here", "f"),
            (9, None, "g"), (9, None, "g"), (10, "", "h"), (11, "alone", "i"), (None, "without an id", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert "".join(sorted(r["key"] for r in kept.collect())) == "acfgghij"
