"""How quality filters interact: what each removes in every order they could run in.

Every text is reduced to a mask of the filters it fails, and the table to counts
per mask. An order's effect follows from those counts alone: a text goes at the
first step whose filter it fails. Numbering the orders lexicographically, all
orders that begin with the same filters are neighbours, so a mask's removals at
one step cover intervals of that numbering. Counts are added where an interval
starts and taken off where it ends; one running sum over the orders then gives
every total, without going through the texts, or the orders, one by one.

Defined cases: a null text is empty; a null part is the empty string; texts
without a label count in neither lost column; of repeated rows all but one are
copies, and a row without id is a copy of any that has one; labels that repeat
an id count by their largest values.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

FILTERS = "ABCDE"
WORD_GAPS = r"[\x20\x09-\x0D]+"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """The failure conditions that a text settles alone.

    A: under 100 words; B: under 80% of the words distinct; C: over 10% of the
    characters A-Z; D: any of the characters ``#$%&*|``.
    """
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    distinct = F.size(F.array_distinct(words))
    return [F.size(words) < 100, 100 * distinct < 80 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), text.rlike(r"[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "lang",
                   good: str = "quality", toxic: str = "toxic") -> DataFrame:
    """``(part, mask, docs, good, toxic)``: texts by the filters they fail, bit 0 for A to bit 4 for E.

    E fails a text that a smaller id has too. All copies are counted as failing
    it, and one row per text, found while summing by text, is then moved.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(whole))]
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       sum(bits, F.lit(0)).alias("mask"), F.unhex(F.sha2(whole, 256)).alias("digest"))
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in ((good, "good"), (toxic, "toxic"))])
    rows = staged(rows.join(marks, "id", "left").na.fill(0, ["good", "toxic"]), f"{new_run_dir(docs.sparkSession, 'filter_audit')}/masks")

    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "mask", "good", "toxic")).alias("first"))
    copied = 1 << 4
    parts = [rows.select("part", (F.col("mask") + copied).alias("mask"), F.lit(1).alias("n"), "good", "toxic"),
             firsts.select("first.part", (F.col("first.mask") + copied).alias("mask"), F.lit(-1).alias("n"), -F.col("first.good"), -F.col("first.toxic")),
             firsts.select("first.part", "first.mask", F.lit(1).alias("n"), "first.good", "first.toxic")]
    return (parts[0].union(parts[1]).union(parts[2]).groupBy("part", "mask")
            .agg(F.sum("n").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))


def beginnings(n: int) -> list[tuple[int, int, int, int]]:
    """Per way for an order of ``n`` filters to begin: the filters before its last one, as a mask, that one, and the orders' interval."""
    found = []
    for size in range(1, n + 1):
        for begin in permutations(range(n), size):
            smaller = [sum(later < f for later in set(range(n)) - set(begin[:i])) for i, f in enumerate(begin)]
            start = sum(s * factorial(n - 1 - i) for i, s in enumerate(smaller))
            found.append((sum(1 << f for f in begin[:-1]), begin[-1], start, start + factorial(n - size)))
    return found


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what is kept, removed and lost there (see ``AUDIT_SCHEMA``).

    ``counts`` has few rows per part, one for each set of filters that texts fail.
    ``redundant`` texts fail the step's filter but went earlier; ``unique_fails``
    fail no other; ``shapley`` is what the filter removes, summed over all orders.
    """
    n = len(filters)
    orders, starts = np.array([*permutations(range(n))]), beginnings(n)
    names = ["".join(filters[f] for f in order) for order in orders]

    def audit(table: pa.Table) -> pa.Table:
        masks = table["mask"].to_numpy()
        numbers = np.stack([table[c].to_numpy() for c in ("docs", "good", "toxic")], axis=1)
        change = np.zeros((len(orders) + 1, n, 3), np.int64)  # by order and step
        for before, last, start, end in starts:
            here = numbers[(masks & before == 0) & (masks >> last & 1 == 1)].sum(axis=0)
            step = before.bit_count()
            change[start, step] += here
            change[end, step] -= here
        removed = change.cumsum(axis=0)[:-1]
        fails = np.array([numbers[masks >> f & 1 == 1, 0].sum() for f in range(n)])
        alone = np.array([numbers[masks == 1 << f, 0].sum() for f in range(n)])
        shapley = np.bincount(orders.ravel(), removed[:, :, 0].ravel(), n).astype(np.int64)
        columns = [numbers[:, 0].sum() - removed[:, :, 0].cumsum(axis=1), removed[:, :, 0], fails[orders] - removed[:, :, 0],
                   alone[orders], removed[:, :, 1], removed[:, :, 2], shapley[orders]]
        size = len(orders) * n
        return pa.table([pa.repeat(table["part"][0], size), pa.array(np.repeat(names, n)), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                         *[pa.array(c.ravel()) for c in columns]], names=[f.split()[0] for f in AUDIT_SCHEMA.split(", ")])

    return counts.groupBy("part").applyInArrow(audit, AUDIT_SCHEMA)
