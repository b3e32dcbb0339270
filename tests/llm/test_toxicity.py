"""Toxicity: accuracy on texts kept out of training, and terms that only count together.

The insults and groups here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crossreg.llm.toxicity import BUCKETS, FactorizationMachine, _terms, toxicity_scores, train, without_toxic

WORDS = [f"word{i}" for i in range(300)]


def made(n, seed):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        words = r.choices(WORDS, k=r.randrange(5, 120))
        kind = i % 4  # an insult alone, a group alone, both, neither
        if kind in (0, 2):
            words.insert(r.randrange(len(words)), "Blurgh")
        if kind in (1, 2):
            words.insert(r.randrange(len(words)), "martians,")
        rows.append((seed * 100_000 + i, " ".join(words), int(kind == 2)))
    return rows


def test_held_out_pairs(spark):
    rows, new = made(3000, 1), made(600, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    model = train(docs.drop("toxic"), docs.drop("text"))
    fresh = spark.createDataFrame(new, "doc_id long, text string, toxic int")
    got = toxicity_scores(fresh, model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.97 * len(new)
    clean = without_toxic(fresh.withColumnRenamed("toxic", "score"), model)
    assert clean.columns == ["doc_id", "text", "score"]
    assert clean.count() == sum(r.score < 0.5 for r in got)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert all(r.score < 0.5 for r in toxicity_scores(docs, model).collect())
    assert toxicity_scores(docs.limit(0), model).collect() == []


def test_scores_are_sums_over_pairs(spark):
    texts = ["Blurgh the martians, now", "martians", "", "some other words and more words"]
    found = {int(b) for _, _, _, bucket in _terms(pa.array(texts)) for b in bucket}
    terms, r = np.array(sorted(found)[::2]), np.random.default_rng(2)
    model = FactorizationMachine(terms, -0.5, r.normal(size=len(terms)), r.normal(size=(len(terms), 3)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in toxicity_scores(docs, model).collect():
        own = [i for _, _, _, bucket in _terms(pa.array([row.text])) for i in np.flatnonzero(np.isin(terms, bucket))]
        logit = model.base + sum(model.weights[i] for i in own) + sum(
            float(model.factors[i] @ model.factors[j]) for i, j in combinations(own, 2))
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_a_large_batch_is_worked_on_in_parts():
    r = random.Random(4)
    texts = pa.array([" ".join(f"word{r.randrange(10**6)}" for _ in range(2000)) for _ in range(800)])
    tracemalloc.start()
    seen = [(first, last, owner.max(), bucket.max()) for first, last, owner, bucket in _terms(texts)]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(seen) > 10 and seen[-1][1] == 800 and all(b < BUCKETS for *_, b in seen)
    assert most < 12 * texts.nbytes  # ever more if all parts' pairs were held
