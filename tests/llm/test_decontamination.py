"""Benchmark passages in documents against looking for every stretch in every text."""

from __future__ import annotations

import random
import re

from crossreg.llm.decontamination import benchmark_hits


def words_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            for i in range(max(len(own) - 9, 1) if own else 0):
                window = own[i:i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(words), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


def made(r, few):
    """Texts from few words, so that grams repeat within a text, with passages of each other in between."""
    texts = [None, "", " -- !", "a"]
    for _ in range(120):
        words = [f"{r.choice(['w', 'É', 'W'])}{r.randrange(few)}" for _ in range(r.choice([2, 7, 9, 10, 11, 40, 120]))]
        other = words_of(r.choice(texts))
        start, size = r.randrange(len(other) + 1), r.choice([4, 9, 10, 11, 30])
        at = r.randrange(len(words))
        texts.append(r.choice([" ", ", ", "\n"]).join(words[:at] + other[start:start + size] + words[at:]))
    return texts


def test_equals_plain_search(spark):
    for few in (2, 30, 10_000):
        r = random.Random(few)
        texts = made(r, few)
        items = [*enumerate(r.sample(texts, 25)), (3, "one more w1"), (None, "no id at all")]
        docs = [*enumerate(texts), (5, "twice, one more w1!"), (5, "twice, one more w1!"), (None, "there's no id at all"), (999, "ab " * 40_000 + texts[-1])]
        table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, span string").repartition(3)
        got = benchmark_hits(table, spark.createDataFrame(items, "item_id long, text string")).collect()
        found = sorted(((g.doc_id, g.n_words, [i for h in g.hits for i in range(h.start, h.end)], g.items) for g in got), key=repr)
        assert found == plain(docs, items), few


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_hits(docs, items).collect()] == [(1, 2, [], [])]
    assert benchmark_hits(docs.limit(0), items).collect() == []
