"""Language model: counts and the base score exactly, probabilities that add up, and better held-out scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crossreg.llm import language_model
from crossreg.llm.language_model import text_scores, train_language_model


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made(n, seed):
    r = random.Random(seed)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 60}" for k in range(3)] for i in range(60)}
    rows = []
    for i in range(n):
        words = ["w1"]
        for _ in range(r.randrange(60)):
            words.append(r.choice(follow[words[-1]]) if r.random() < 0.8 else f"w{r.randrange(60)}")
        rows.append((seed * 1000 + i, " ".join(w if r.random() < 0.97 else f"New{r.randrange(10**6)}" for w in words)))
    return rows


@pytest.mark.parametrize("arcs", [8_000_000, 100])
def test_scores(spark, monkeypatch, arcs):
    monkeypatch.setattr(language_model, "SHARD_ARCS", arcs)
    train = made(600, 1)
    new = [*made(100, 2), (1, None), (2, ""), (2, ""), (3, "w1 " * 9000)]
    model = train_language_model(spark.createDataFrame(train, "doc_id long, text string").repartition(3))
    count = Counter(t for _, text in train for t in tokens(text))
    total = sum(count.values())
    assert (model.total, model.distinct) == (total, len(count)) and (model.shards > 1) == (arcs == 100)
    got = sorted(map(tuple, text_scores(spark.createDataFrame(new, "doc_id long, text string"), model).collect()))
    want = sorted((i, len(tokens(t)), sum(x in count for x in tokens(t)),
                   sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in tokens(t))) for i, t in new)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(g[3] == pytest.approx(w[3]) for g, w in zip(got, want, strict=True))
    assert sum(g[4] for g in got if g[0] >= 2000) > 0.8 * sum(g[3] for g in got if g[0] >= 2000)


class Plain:
    """The same model from plain counts, walked word by word with a state."""

    def __init__(self, texts, least):
        self.counts = [Counter(), Counter(), Counter()]
        for text in texts:
            words = [None, *tokens(text)]  # a text's start and end are one token
            self.counts[0].update(words[1:])
            self.counts[1].update(zip(words, words[1:], strict=False))
            self.counts[2].update(zip(words, words[1:], words[2:], strict=False))
        self.total, self.distinct = sum(self.counts[0].values()), len(self.counts[0])
        self.arcs = {}
        for order in (1, 2):
            for gram, n in self.counts[order].items():
                if n >= least:
                    times = self.counts[order - 1][gram[0] if order == 1 else gram[:-1]]
                    self.arcs.setdefault(gram[:-1], {})[gram[-1]] = (n - 0.75) / times
        self.backoff = {state: max(1 - sum(own.values()), 1e-6) / max(1 - sum(self.chance(state[1:], w) for w in own), 1e-6)
                        for state, own in sorted(self.arcs.items(), key=lambda x: len(x[0]))}

    def chance(self, state, word):
        if word in self.arcs.get(state, {}):
            return self.arcs[state][word]
        if state:
            return getattr(self, "backoff", {}).get(state, 1) * self.chance(state[1:], word)
        return (max(self.counts[0][word] - 0.75, 0) + 0.75 * self.distinct / (self.distinct + 1)) / self.total

    def score(self, text):
        state, total = (None,), 0
        for word in tokens(text):
            total += math.log10(self.chance(state, word))
            state = (*state, word)[-2:]
        return total


@pytest.mark.parametrize("arcs", [8_000_000, 300])
def test_equals_a_walk_from_left_to_right(spark, monkeypatch, arcs):
    monkeypatch.setattr(language_model, "SHARD_ARCS", arcs)
    train, new = made(500, 3), [*made(60, 4), (1, ""), (2, "w1"), (3, "never seen"), (4, "w1 w7 w1 w7 w1")]
    model = train_language_model(spark.createDataFrame(train, "doc_id long, text string").repartition(3))
    plain = Plain([t for _, t in train], language_model.LEAST_TIMES)
    assert {len(state) for state in plain.arcs} == {1, 2}
    for state in [(), ("w1",), (None,), *[s for s in plain.arcs if len(s) == 2][:20]]:
        assert sum(plain.chance(state, w) for w in [*plain.counts[0], "unknown"]) == pytest.approx(1)
    got = text_scores(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    texts = dict(new)
    for r in got:
        assert r.score == pytest.approx(plain.score(texts[r.doc_id]), abs=1e-4), texts[r.doc_id]


def test_nonsense_scores_below_text(spark):
    model = train_language_model(spark.createDataFrame(made(600, 5), "doc_id long, text string"))
    real = made(50, 6)
    noise = [(i + 10**6, " ".join(f"zz{i}x{k}" for k in range(len(t.split())))) for i, t in real]
    got = {r.doc_id: r.score for r in text_scores(spark.createDataFrame(real + noise, "doc_id long, text string"), model).collect()}
    assert all(got[i + 10**6] < got[i] for i, t in real if len(t.split()) > 1)


def test_no_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = train_language_model(empty)
    assert text_scores(empty, model).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(text_scores(docs, model).first()) == (1, 3, 0, 0.0, 0.0)
