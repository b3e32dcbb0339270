"""Score texts with a smoothed n-gram model laid out as a weighted backoff automaton.

States are the root, words and word pairs: what was read last, as far as the
training texts go on from there. Each state has arcs to the words that followed
it often enough, with their discounted probabilities. For any other word it has
a failure arc, at the cost of its backoff weight, from a pair to its second
word, and from a word to the root, which knows every word. What the root's
discounts leave is shared out evenly, one share being that of an unknown word,
so a text of unknown words scores below any text of known ones. The
probabilities after each state add up to one.

Scoring follows a text from left to right and adds the logarithms of the arcs
taken. States and arcs grow with the corpus, so they are sharded: executors hold
one shard at a time. To add up over shards, every step is first scored as if it
failed down to the root, and each arc found adds what it gains over its state's
failure arc; a state's backoff weight is added where the state is entered.

Defined cases: a null or empty text is just its end; rows with equal ids are
scored apart; without training texts every word is unknown and scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .kernels import U64, Words, mix, slices

#: Times a run of two or three words must be seen to be an arc.
LEAST_TIMES = 8
DISCOUNT = 0.75
#: Words that are counted at once.
COUNTED_WORDS = 2_000_000
#: 64-bit words of the filter that says what may be part of an arc.
FILTER_WORDS = 1 << 20
#: Arcs (about 16 bytes each) that executors hold at a time.
SHARD_ARCS = 8_000_000
END = U64(0x5BD1E995C6A4A793)


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of rows: first, last, word hashes with an end after each text, bounds, and the word before each."""
    for first, last, data, offsets in slices(column):
        words = Words(data, offsets)
        owner = np.repeat(np.arange(last - first), np.diff(words.bounds))
        tokens = np.full(len(owner) + last - first, END)
        tokens[np.arange(len(owner)) + owner] = words.hashes
        yield first, last, tokens, words.bounds + np.arange(last - first + 1), np.concatenate([[END], tokens[:-1]])


def _places(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    distinct, back = np.unique(values, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.where(keys[at] == distinct, at, -1)[back]


def _joined(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One hash for each word and what stands before it."""
    return mix(before * U64(0xD6E8FEB86659FD93) + tokens)


def _pairs(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair that ends at each token, the pair before it, and where both make a run of three: not at a text's first token."""
    pairs = _joined(before, tokens)
    return np.concatenate([[END], pairs[:-1]]), pairs, before != END


def _filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """A bit set of fixed size with a bit for every key; a few others pass it too."""
    bits = (keys.groupBy(F.expr(f"pmod(shiftright({key}, 6), {FILTER_WORDS})").alias("at"))
            .agg(F.expr(f"bit_or(shiftleft(1L, int(pmod({key}, 64))))").alias("bits")).toArrow())
    table = np.zeros(FILTER_WORDS, np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    k = keys.view(np.int64)
    return (table[(k >> 6) % FILTER_WORDS] >> (k & 63) & 1).astype(bool)


@dataclass
class Automaton:
    """The model's tables and what all tasks share.

    ``words(w, n, backoff, shard)`` has the log10 weight of each word's failure
    arc. ``arcs(gram, gain, shard)`` has, for every run of two or three words
    that is an arc, what it gains over the failure arc, together with the backoff
    weight of the state it leads to.
    """

    words: DataFrame
    arcs: DataFrame
    shards: int
    total: int
    distinct: int

    def root(self, n: np.ndarray) -> np.ndarray:
        """log10 probability at the root of words seen n times; 0 stands for an unknown word."""
        if not self.total:
            return np.zeros(len(n))
        return np.log10((np.maximum(n - DISCOUNT, 0) + DISCOUNT * self.distinct / (self.distinct + 1)) / self.total)


def _backoff(taken: str, below: str) -> Column:
    """The failure arc's log10 weight of a state whose arcs have these probabilities, and had those below it."""
    # a state all of whose steps are arcs still leaves a little for others
    return F.log10(F.greatest(1 - F.sum(taken), F.lit(1e-6)) / F.greatest(1 - F.sum(below), F.lit(1e-6)))


def train_language_model(docs: DataFrame, text: str = "text") -> Automaton:
    """Count words and runs of two and three words over all texts of ``docs`` and build the automaton."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "language_model")
    texts = docs.select(F.col(text).cast("string"))

    def counted(names: str, found) -> DataFrame:
        """Times that every row of the hashes ``found(tokens, before)`` was seen."""
        columns = names.split()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, size = [], 0
                for _, last, tokens, _, before in _tokens(batch.column(0)):
                    rows.append(found(tokens, before))
                    size += len(tokens)
                    if size >= COUNTED_WORDS or last == batch.num_rows:
                        parts = [np.concatenate(c) for c in zip(*rows, strict=True)]
                        _, first, n = np.unique(reduce(_joined, parts), return_index=True, return_counts=True)
                        yield pa.RecordBatch.from_arrays([*[pa.array(c[first].view(np.int64)) for c in parts], pa.array(n)], names=[*columns, "n"])
                        rows, size = [], 0

        return (texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*columns, "n"]))
                .groupBy(*columns).agg(F.sum("n").alias("n")))

    def named(rows: DataFrame) -> DataFrame:
        """``rows`` with the hash of their first two columns as ``gram``."""
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b = (batch.column(i).to_numpy().view(U64) for i in range(2))
                yield batch.append_column("gram", pa.array(_joined(a, b).view(np.int64)))

        return rows.mapInArrow(name, ", ".join(f"{c} {t}" for c, t in [*rows.dtypes, ("gram", "long")]))

    words = staged(counted("w", lambda tokens, before: (tokens,)), f"{path}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    share = DISCOUNT * distinct / (distinct + 1)

    # a run of words is seen no more often than its parts
    frequent = words.where(F.col("n") >= LEAST_TIMES)
    known = spark.sparkContext.broadcast(_filter_of(frequent, "w"))

    def pairs_of(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        may = _may_hold(known.value, before) & _may_hold(known.value, tokens)
        return before[may], tokens[may]

    pairs = staged(named(counted("a b", pairs_of).where(F.col("n") >= LEAST_TIMES)), f"{path}/pairs")
    pairs = (pairs.join(frequent.select(F.col("w").alias("a"), F.col("n").alias("a_times")), "a")
             .join(frequent.select(F.col("w").alias("b"), F.col("n").alias("b_times")), "b")
             .select("gram", "a", "n", ((F.col("n") - DISCOUNT) / F.col("a_times")).alias("p"),
                     ((F.col("b_times") - DISCOUNT + share) / max(total, 1)).alias("below")))
    pairs = staged(pairs, f"{path}/pair_arcs")
    states = staged(pairs.groupBy("a").agg(_backoff("p", "below").alias("backoff")), f"{path}/states")
    known_pairs = spark.sparkContext.broadcast(_filter_of(pairs, "gram"))

    def triples_of(tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        earlier, pair, both = _pairs(tokens, before)
        may = both & _may_hold(known_pairs.value, pair) & _may_hold(known_pairs.value, earlier)
        return earlier[may], pair[may]

    triples = named(counted("earlier pair", triples_of).where(F.col("n") >= LEAST_TIMES))
    triples = staged(triples.join(pairs.select(F.col("gram").alias("earlier"), F.col("n").alias("times")), "earlier")
                     .join(pairs.select(F.col("gram").alias("pair"), F.col("p").alias("below")), "pair")
                     .select("gram", "earlier", ((F.col("n") - DISCOUNT) / F.col("times")).alias("p"), "below"), f"{path}/triples")
    pair_states = staged(triples.groupBy("earlier").agg(_backoff("p", "below").alias("backoff")), f"{path}/pair_states")

    gain = F.log10("p") - F.log10("below") - F.col("backoff")
    entered = pair_states.select(F.col("earlier").alias("gram"), F.col("backoff").alias("entered"))
    arcs = staged(pairs.join(states, "a").join(entered, "gram", "left").select("gram", (gain + F.coalesce("entered", F.lit(0.0))).alias("gain"))
                  .unionByName(triples.join(pair_states, "earlier").select("gram", gain.alias("gain"))), f"{path}/arcs")
    weighted = staged(words.join(states.withColumnRenamed("a", "w"), "w", "left").select("w", "n", F.coalesce("backoff", F.lit(0.0)).alias("backoff")),
                      f"{path}/weighted")

    shards = max(1, -(-(distinct + arcs.count()) // SHARD_ARCS))
    return Automaton(weighted.withColumn("shard", F.pmod("w", F.lit(shards))), arcs.withColumn("shard", F.pmod("gram", F.lit(shards))),
                     shards, int(total), int(distinct))


def text_scores(docs: DataFrame, model: Automaton, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score (add-one unigrams) and score, all log10."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    if model.shards > 1:
        rows = rows.withColumn("text_key", F.xxhash64("text"))
    names = [c for c in rows.columns if c != "text"]
    small = Automaton(None, None, model.shards, model.total, model.distinct)
    sums = ["n_tokens", "n_known", "base_score", "score"]
    schema = ", ".join(f"{c} long" for c in [*names, *sums[:2]]) + ", base_score double, score double"
    path, parts = new_run_dir(docs.sparkSession, "text_scores"), []
    for shard in range(model.shards):
        words = model.words.where(F.col("shard") == shard).select("w", "n", F.col("backoff").cast("float")).orderBy("w").toArrow()
        arcs = model.arcs.where(F.col("shard") == shard).select("gram", F.col("gain").cast("float")).orderBy("gram").toArrow()
        # signed order was sorted by Spark; unsigned hashes are looked up as signed too
        shared = context.broadcast((words["w"].to_numpy(), words["n"].to_numpy().astype(np.uint32 if model.total < 2**32 else np.int64),
                                    words["backoff"].to_numpy(), arcs["gram"].to_numpy(), arcs["gain"].to_numpy()))
        del words, arcs

        def walk(batches: Iterator[pa.RecordBatch], shard=shard, shared=shared) -> Iterator[pa.RecordBatch]:
            word, times, backoff, gram, gain = shared.value
            for batch in batches:
                out = [np.zeros((4, 0))]
                for _, _, tokens, bounds, before in _tokens(batch.column(1)):
                    at = _places(tokens.view(np.int64), word)
                    n = np.where(at >= 0, times[at].astype(np.int64) if len(word) else 0, 0)
                    score = small.root(n)
                    score[at >= 0] += backoff[at[at >= 0]]
                    base = np.log10((n + 1) / (small.total + small.distinct + 1))
                    here = tokens.view(np.int64) % small.shards == shard
                    steps = np.stack([np.ones(len(n)), n > 0, base, score]) * here
                    earlier, pairs, both = _pairs(tokens, before)
                    for found, counts in ((pairs, True), (_joined(earlier, pairs), both)):
                        arc = np.where(counts, _places(found.view(np.int64), gram), -1)
                        steps[3, arc >= 0] += gain[arc[arc >= 0]]
                    out.append(np.add.reduceat(steps, bounds[:-1], axis=1))
                values = np.concatenate(out, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *batch.columns[2:], *[pa.array(v.astype(np.int64)) for v in values[:2]], *map(pa.array, values[2:])],
                    names=names + sums)

        parts.append(rows.mapInArrow(walk, schema))
        if model.shards > 1:
            # one shard at a time, on the driver as well
            parts[-1] = staged(parts[-1], f"{path}/{shard}")
            shared.destroy()
    if len(parts) == 1:
        return parts[0]
    # equal rows were summed together: share the sums out again
    copies = F.count("*") / len(parts)
    return (reduce(DataFrame.union, parts).groupBy(*names).agg(copies.cast("int").alias("copies"), *[(F.sum(c) / copies).alias(c) for c in sums])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", *[F.col(c).cast("long") for c in sums[:2]], *sums[2:]))
