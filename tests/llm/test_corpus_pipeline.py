"""The whole pipeline on a small corpus made up here, and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_effect(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tiny)
        assert out.columns == docs.columns
        rows = out.collect()
        docs = spark.createDataFrame(rows, out.schema)
        sizes.append(len(rows))
    assert sizes[1] < sizes[0] and sizes[2] == sizes[1] and sizes[3] < sizes[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    used = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in used) <= 2048
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_pass_every_stage(spark, tiny):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, size int, key string"
    rows = [(1, None, None, None, None, 0.5, 1, "k"), (2, "", "en", "s", 0, None, 2, "k"),
            (None, "a text without an id", "en", "s", 20, None, 3, None), (3, "x " * 5000, "en", "t", 1, 0.1, 4, "k")]
    for part in (rows, rows[:0]):
        docs = spark.createDataFrame(part, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, tiny)
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert corpus_pipeline.STAGES[-1][1](spark, docs, tiny).count() >= 0
