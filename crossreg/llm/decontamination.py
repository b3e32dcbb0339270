"""Find benchmark passages in documents by winnowing.

Both sides are read as words, and every ``GRAM`` neighbouring words as a gram.
Of the grams in each stretch of ``SPAN`` words only the one with the smallest
hash is a fingerprint, so two texts that share such a stretch also share its
fingerprint, while only about a third of all grams are looked up. Fingerprints
of documents and benchmark are joined, and each match is extended word by word
to both sides; it counts if the common run is a whole stretch. Items shorter
than a stretch count where all of their words occur, and are fingerprinted with
stretches of their own length.

A fixed-size filter of the benchmark's fingerprints leaves out nearly all others
while the documents are read, so what is joined grows with the matches.

Defined cases: null texts have no words; an item without words occurs nowhere;
rows of the benchmark with equal ids are one item, and one without id is written
as an empty string; repeated documents are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .kernels import U64, Words, mix, slices

SPAN = 10
GRAM = 5
#: 64-bit words of the filter of benchmark fingerprints (8 MB).
FILTER_WORDS = 1 << 20
#: Words are made of a-z, 0-9 and all characters beyond ASCII.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_MARKS = "array<struct<span: int, gram: long, at: long, near: array<long>>>"


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words."""
    out = np.full(max(len(words) - size + 1, 0), size, U64)
    for i in range(size):
        out = out * U64(0xD6E8FEB86659FD93) + words[i:i + len(out)]
        out ^= out >> U64(32)
    return mix(out)


def fingerprints(words: np.ndarray, owner: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are the first smallest of some ``span`` words of one text."""
    size = min(GRAM, span)
    grams, width = _grams(words, size), span - size + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), grams[:0]
    stretches = np.lib.stride_tricks.sliding_window_view(grams, width)
    whole = np.flatnonzero(owner[:len(stretches)] == owner[span - 1:])
    at = np.unique(whole + stretches[whole].argmin(axis=1))
    return at, grams[at]


def _around(words: np.ndarray, owner: np.ndarray, at: np.ndarray, size: int, outside: int) -> np.ndarray:
    """The words that an extension may reach before and after each gram; ``outside`` where the text has ended."""
    reach = SPAN - GRAM
    places = at[:, None] + np.concatenate([np.arange(-reach, 0), np.arange(size, size + reach)])
    inside = np.clip(places, 0, len(words) - 1)
    same = (places == inside) & (owner[inside] == owner[at][:, None])
    return np.where(same, words[inside], U64(outside)).view(np.int64)


def _marks(owner: np.ndarray, n: int, span: np.ndarray, gram: np.ndarray, at: np.ndarray, near: np.ndarray) -> pa.Array:
    """One list of fingerprints for each of n texts, from fingerprints in order of the texts."""
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel()))
    marks = pa.StructArray.from_arrays([pa.array(span.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(at), lists],
                                       names=["span", "gram", "at", "near"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), marks)


def _marked(rows: DataFrame, spans: list[int] | None, known=None) -> DataFrame:
    """``rows(id, text)`` as (id, n_words, marks): each text's fingerprints for all ``spans``, or for its own.

    ``known``, a broadcast filter, leaves out fingerprints that the other side can't have.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                words = Words(data, offsets, gaps=GAPS)
                sizes = np.diff(words.bounds)
                owner, found = np.repeat(np.arange(last - first), sizes), []
                for span in np.unique(np.minimum(sizes[sizes > 0], SPAN)) if spans is None else spans:
                    at, gram = fingerprints(words.hashes, owner, int(span))
                    keep = np.minimum(sizes[owner[at]], SPAN) == span if spans is None else _may_hold(known.value, gram)
                    at, gram = at[keep], gram[keep]
                    found.append((owner[at], np.full(len(at), span), gram, at - words.bounds[owner[at]],
                                  _around(words.hashes, owner, at, min(GRAM, int(span)), spans is None)))
                found.append((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, np.int64),
                              np.zeros((0, 2 * (SPAN - GRAM)), np.int64)))
                own, *parts = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(own, kind="stable")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sizes.astype(np.int64)),
                                                  _marks(own[order], last - first, *[p[order] for p in parts])],
                                                 names=["id", "n_words", "marks"])

    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, marks {_MARKS}")


def _filter_of(grams: DataFrame) -> np.ndarray:
    """A bit set of fixed size with a bit for every ``gram``."""
    bits = (grams.groupBy(F.expr(f"pmod(shiftright(gram, 6), {FILTER_WORDS})").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, int(pmod(gram, 64))))").alias("bits")).toArrow())
    table = np.zeros(FILTER_WORDS, np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _may_hold(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    g = grams.view(np.int64)
    return (table[(g >> 6) % FILTER_WORDS] >> (g & 63) & 1).astype(bool)


def _common_runs(matches: DataFrame) -> DataFrame:
    """``(row, start, end, item)``: joined fingerprints extended to both sides, where that gives a whole stretch."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = SPAN - GRAM
        for batch in batches:
            own, other = (c.flatten().to_numpy().reshape(-1, 2 * reach) for c in batch.columns[4:])
            same = own == other
            before = np.logical_and.accumulate(same[:, reach - 1::-1], axis=1).sum(axis=1)
            after = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
            span, at = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            size = np.minimum(span, GRAM)
            whole = pa.array(before + size + after >= span)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at - before), pa.array(at + size + after), batch.column(1)],
                                             names=["row", "start", "end", "item"]).filter(whole)

    return matches.mapInArrow(extend, "row long, start long, end long, item string")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Per document: doc_id, n_words, ``hits`` (runs of words, from ``start`` up to ``end``) and ``items`` found, as sorted texts."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "decontamination")
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).cast("string").alias("text"))
    items = staged(_marked(items, None).select(F.col("id").alias("item"), F.inline("marks")).drop("at").distinct(), f"{path}/items")
    spans = [r["span"] for r in items.select("span").distinct().collect()]  # SPAN numbers at most
    known = spark.sparkContext.broadcast(_filter_of(items))

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = staged(_marked(rows, spans, known).withColumn("row", F.monotonically_increasing_id()), f"{path}/documents")
    matches = (rows.select("row", F.inline("marks")).join(items.withColumnRenamed("near", "item_near"), ["span", "gram"])
               .select("row", "item", "span", "at", "near", "item_near"))
    runs = staged(_common_runs(matches), f"{path}/runs")

    # runs of one document, without those inside others, and cut where they overlap
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    hits = (runs.select("row", "start", "end").distinct()
            .withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))).where("start < end")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits")))
    found = runs.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (rows.select("row", F.col("id").alias("doc_id"), "n_words").join(hits.join(found, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.expr("CAST(array() AS ARRAY<STRUCT<start: LONG, end: LONG>>)")).alias("hits"),
                    F.coalesce("items", F.expr("CAST(array() AS ARRAY<STRING>)")).alias("items")))
