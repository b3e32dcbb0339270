"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of its words, hashed
to ``BUCKETS``. Training keeps the buckets whose document counts differ between
the two labels, then fits a weight and a vector of factors for each: beside
the sum of weights, every pair of terms present adds the product of their
vectors, so an insult next to the mention of a group can count for more than
both alone. Scoring is one pass over the texts with the small model broadcast.

Defined cases: a null or empty text has no terms and gets the model's base
rate; without labelled texts the model scores every text below 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossreg.session import new_run_dir, staged

from .kernels import U64, Words, slices

BUCKETS = 1 << 22
BEGINNINGS = (4, 5, 6)
#: Labelled texts that training uses at most, chosen by hash of their id.
MAX_LABELLED = 50_000
#: The least chi-square of a kept bucket's counts. What passes is bounded by the labelled texts.
LEAST_CHI_SQUARE = 12.0
FACTORS = 8
EPOCHS = 40


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of rows: first, last, and the distinct (text, bucket) pairs in order, texts counted from the first.

    A batch may hold many times the bytes of its run, so no more than one run's pairs are held at once.
    """
    for first, last, data, offsets in slices(column):
        words = Words(data, offsets)
        owner = np.repeat(np.arange(last - first), np.diff(words.bounds))
        length = words.end - words.start
        hashes = [words.hashes, *[words.beginnings(n) for n in BEGINNINGS]]
        owners = [owner, *[owner[length > n] for n in BEGINNINGS]]
        both = np.unique(np.concatenate(owners).astype(np.int64) * BUCKETS
                         + (np.concatenate(hashes) % U64(BUCKETS)).astype(np.int64))
        yield first, last, both // BUCKETS, both % BUCKETS


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list of values for each of n texts, from pairs in order of the texts."""
    cuts = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32)))


def _pairs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (text, value) pairs of a column of lists without nulls."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return owner, lists.flatten().to_numpy().astype(np.int64)


def _column_sums(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each of n groups."""
    return np.stack([np.bincount(group, column, n) for column in rows.T], axis=1)


@dataclass
class FactorizationMachine:
    """Base logit, and per kept bucket (sorted) a weight and a factor vector."""

    terms: np.ndarray
    base: float
    weights: np.ndarray
    factors: np.ndarray

    def kept(self, owner: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose bucket the model keeps, by the bucket's place."""
        if not len(self.terms):
            return owner[:0], owner[:0]
        at = np.minimum(np.searchsorted(self.terms, bucket), len(self.terms) - 1)
        known = self.terms[at] == bucket
        return owner[known], at[known]

    def sums(self, owner: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Logits of n texts, and the sum of factor vectors of each."""
        total = _column_sums(owner, self.factors[at], n)
        pairs = (total**2 - _column_sums(owner, self.factors[at] ** 2, n)).sum(axis=1) / 2
        return self.base + np.bincount(owner, self.weights[at], n) + pairs, total

    def fit(self, bounds: np.ndarray, at: np.ndarray, labels: np.ndarray) -> None:
        """Stochastic gradient descent on the log loss, with a step size for each parameter.

        Text i has the terms ``at[bounds[i]:bounds[i + 1]]``.
        """
        rng = np.random.default_rng(0)
        seen = [np.full_like(self.weights, 1e-2), np.full_like(self.factors, 1e-2)]
        base_seen = 1e-2
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, max(1, len(order) // 256)):
                size = bounds[batch + 1] - bounds[batch]
                own = np.repeat(np.arange(len(batch)), size)
                ids = at[np.repeat(bounds[batch] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
                present = self.factors.take(ids, axis=0)
                total = _column_sums(own, present, len(batch))
                pairs = (total**2 - _column_sums(own, present**2, len(batch))).sum(axis=1) / 2
                logit = self.base + np.bincount(own, self.weights[ids], len(batch)) + pairs
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]) / len(batch)
                steps = [np.bincount(ids, error[own], len(self.terms)),
                         _column_sums(ids, error[own, None] * (total.take(own, axis=0) - present), len(self.terms))]
                for parameter, step, past in zip((self.weights, self.factors), steps, seen, strict=True):
                    step += 1e-5 * parameter
                    past += step**2
                    parameter -= 0.1 * step / np.sqrt(past)
                base_seen += error.sum() ** 2
                self.base -= 0.05 * error.sum() / np.sqrt(base_seen)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          label: str = "toxic", max_labelled: int = MAX_LABELLED) -> FactorizationMachine:
    """Fit on the texts whose ids ``labels`` marks 0 or 1; at most ``max_labelled`` of them."""
    spark = docs.sparkSession
    marked = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *pairs in _terms(batch.column(1)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), _lists(*pairs, last - first)],
                                                 names=["id", "label", "terms"])

    # the sample's ids are few by construction, so the texts stay where they are
    sample = (sample.join(F.broadcast(marked), "id").select("id", "text", "label")
              .mapInArrow(terms_of, "id long, label int, terms array<int>"))
    sample = staged(sample, f"{new_run_dir(spark, 'toxicity')}/sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, bucket = _pairs(batch.column(1))
            ones = batch.column(0).to_numpy()[owner]
            terms, at = np.unique(bucket, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(at, ones).astype(np.int64)),
                                              pa.array(np.bincount(at, 1 - ones).astype(np.int64))],
                                             names=["term", "toxic", "clean"])

    counts = (sample.select("label", "terms").mapInArrow(count, "term long, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    a, b, n = F.col("a"), F.col("b"), float(toxic + clean)
    spread = (a + b) * (n - a - b) * float(toxic) * float(clean)
    chi = F.when(spread > 0, n * (a * float(clean) - b * float(toxic)) ** 2 / spread)
    kept = counts.where(chi >= LEAST_CHI_SQUARE).select("term").collect()
    terms = np.sort(np.array([r["term"] for r in kept], np.int64))
    start = np.random.default_rng(1).normal(0, 0.01, (len(terms), FACTORS))
    model = FactorizationMachine(terms, float(np.log((toxic + 0.5) / (clean + 1.5))), np.zeros(len(terms)), start)
    if not len(terms):
        return model

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = model.kept(*_pairs(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(*kept, batch.num_rows)],
                                             names=["id", "label", "terms"])

    # at most max_labelled short lists, kept as one array of small numbers
    rows = sample.mapInArrow(known, "id long, label int, terms array<int>").toArrow().combine_chunks()
    rows = rows.take(pc.sort_indices(rows["id"])).combine_chunks()
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    at = pc.list_flatten(rows["terms"]).combine_chunks().to_numpy()
    model.fit(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), at, rows["label"].to_numpy().astype(float))
    return model


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, text: str = "text",
                    score: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each whole text is toxic, as a last column."""
    return _scored(docs, model, text, None).toDF(*docs.columns, score)


def without_toxic(docs: DataFrame, model: FactorizationMachine, text: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, as they are."""
    return _scored(docs, model, text, threshold).toDF(*docs.columns)


def _scored(docs: DataFrame, model: FactorizationMachine, text: str, threshold: float | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at_text = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            logit = np.concatenate([np.zeros(0), *[model.sums(*model.kept(*pairs), last - first)[0]
                                                   for first, last, *pairs in _terms(batch.column(at_text))]])
            chance = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            if threshold is None:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=schema.names)
            else:
                yield batch.filter(pa.array(chance < threshold))

    # columns go by position inside, so any names may occur
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)]
    rows = docs.toDF(*[f.name for f in fields])
    schema = T.StructType(fields + [T.StructField("score", T.DoubleType())] * (threshold is None))
    return rows.mapInArrow(score, schema)
