"""Packing: exact round trip to the tokenizer's ids, no gaps, close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from crossreg.llm.packing import minimum_bin_slack, pack, token_pieces


def test_round_trip(spark):
    r = random.Random(1)
    vocabulary = ["the", "über", "naïve", "世界", "12345", "it's", "\n\n", "  ", "<|endoftext|>", "\U0001f600", "a-b_c!"]
    rows = [(i, " ".join(r.choice(vocabulary) for _ in range(r.choice([0, 1, 9, 80, 300])))) for i in range(150)]
    rows += [(900, None), (901, "word " * 9000), (902, "x" * 3000), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = pack(token_pieces(docs)).collect()
    slim = pack(token_pieces(docs, keep_ids=False))
    assert "ids" not in slim.columns and slim.count() == len(got)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for g in got:
        documents[g.doc_id].append(g)
        sequences[g.sequence_id].append(g)
    for doc_id, text in rows:
        if doc_id is None:
            continue
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(documents[doc_id], key=lambda p: p.piece)
        assert [i for p in pieces for i in p.ids] == ids
        assert [p.start for p in pieces] == list(np.cumsum([0, *[p.length for p in pieces]])[:-1])
        assert all(p.length == 2048 for p in pieces[1:])
        assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces)
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048
    assert len(sequences) <= -(-sum(g.length for g in got) // 2048) + 1


def test_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, f"a{' ' * 2_000_000}b")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(pack(token_pieces(docs)).collect(), key=lambda p: p.piece)
    assert [i for p in pieces for i in p.ids] == [*tokenizer.encode(docs.first().text, add_special_tokens=False).ids, 0]


def test_fullest_combinations():
    r = random.Random(4)
    counts = {s: r.randrange(1, 40) for s in r.sample(range(1, 2049), 700)}
    places = minimum_bin_slack(counts)
    fewest = -(-sum(s * n for s, n in counts.items()) // 2048)
    big = sum(n for s, n in counts.items() if s > 1024)
    used = places[:, 3].max() + 1
    assert used <= max(fewest, big) * 1.01 + 1


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"))).collect() == []


def test_token_ids_are_neither_sorted_nor_grouped(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    packed = pack(token_pieces(docs))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "ids#" in line]
    assert "ShuffledHashJoin" in packed._jdf.queryExecution().executedPlan().toString()
    assert sorted((p.doc_id, len(p.ids), p.sequence_id) for p in packed.collect()) == [(1, 3, 0), (1, 3, 0), (2, 2, 0)]
