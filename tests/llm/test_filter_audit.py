"""Filter orders against running every order, text by text, over small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from crossreg.llm.filter_audit import beginnings, failure_counts, filter_interactions


def fails(text, doc_id, firsts):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    return {f for f, bad in zip("ABCDE", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text), firsts[text] < doc_id), strict=True) if bad}


def plain(docs, labels):
    firsts = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        firsts.setdefault(text or "", doc_id)
    rows = [(lang or "", fails(text or "", doc_id, firsts), *labels.get(doc_id, (0, 0))) for doc_id, text, lang in docs]
    total, out = Counter(), []
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left_now = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[part, f] += len(gone)
                out.append([part, "".join(order), step, len(left_now), len(gone), sum(f in r[1] for r in own) - len(gone),
                            sum(r[1] == {f} for r in own), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)])
                left = left_now
    return sorted((*o, total[o[0], o[1][o[2] - 1]]) for o in out)


def test_equals_every_order(spark):
    r = random.Random(7)
    docs = []
    for i in range(300):
        words = [f"w{r.randrange(400)}" for _ in range(r.choice([0, 3, 99, 100, 130, 200]))]
        text = " ".join(w.upper() if r.random() < 0.1 else w for w in words) + r.choice(["", "", " 5%", "\n"])
        docs.append((i, r.choice([None, "", text, text, text, docs[-1][1] if docs else "x"]), r.choice(["en", "de", None])))
    docs.append((900, "x y " * 50_000, "en"))
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 300, 2)}
    marked = spark.createDataFrame([*[(i, *v) for i, v in labels.items()], (None, 1, 1)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, mask string").repartition(3)
    got = filter_interactions(failure_counts(table, marked)).collect()
    assert sorted(map(tuple, got)) == plain(docs, labels)


def test_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (2, "a", "x"), (2, "a", "x"), (1, "b", "x")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.mask: r.docs for r in failure_counts(docs, none).collect() if r.docs} == {1: 2, 17: 2}
    assert filter_interactions(failure_counts(docs.limit(0), none)).collect() == []


def test_orders_with_the_same_beginning_are_neighbours():
    orders = [*permutations(range(4))]
    for before, last, start, end in beginnings(4):
        place = before.bit_count()
        inside = {o[:place + 1] for o in orders[start:end]}
        assert len(inside) == 1 and all(o[:place + 1] not in inside for o in orders[:start] + orders[end:])
        assert {sum(1 << f for f in o[:-1]) for o in inside} == {before} and {o[-1] for o in inside} == {last}
