"""Exact top-k search by integer inner product, in three phases with one threshold.

Vectors are cut into ``PARTS`` runs of dimensions, each scored apart from the
others. Phase one gathers every part's highest partial scores and resolves
those candidates; the k-th best total is a cutoff that no result lies below.
A total that reaches it has a part that reaches cutoff / PARTS, so phase two,
told each query's cutoff, collects just the entries that do. Phase three
resolves the totals of what was collected.

Defined cases: vectors that are null, or hold null or non-finite numbers take
no part; vectors are compared with those of the same length only; ties go to
the smaller id; repeated rows count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .vectors import best, fewest_copies, is_finite, matrix, meet

PARTS = 2
SCALE = 1024


def _partial_scores(table: pa.Table, k: int) -> pa.Table:
    """One part's entries: those from the query's cutoff on, or the k highest where there is none."""
    asks = table["is_query"].to_numpy()
    v, ids = matrix(table["v"]), table["id"].to_numpy()
    cutoff = table["cutoff"].to_numpy(zero_copy_only=False)[asks] if "cutoff" in table.column_names else None
    q, qid, p, pid = v[asks], ids[asks], v[~asks], ids[~asks]
    out = [(np.zeros(0, np.int64),) * 2]
    for at in range(0, len(q) if len(p) else 0, 64):
        scores = q[at:at + 64] @ p.T
        scores[qid[at:at + 64, None] == pid] = -np.inf
        if cutoff is None:
            top = best(scores, np.broadcast_to(pid, scores.shape), k)
            row, column = np.repeat(np.arange(len(top)), top.shape[1]), top.reshape(-1)
            seen = ~np.isneginf(scores[row, column])
            row, column = row[seen], column[seen]
        else:
            row, column = np.nonzero((scores * PARTS >= cutoff[at:at + 64, None]) & ~np.isneginf(scores))
        out.append((qid[at + row], pid[column]))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1]})


def top_products(points: DataFrame, queries: DataFrame, k: int, vector: str = "embedding",
                 vec_id: str = "vec_id") -> DataFrame:
    """Per query its k highest inner products of floor(SCALE * x): query_id, rank from 1, vec_id, score."""
    path = new_run_dir(points.sparkSession, "top_products")

    def valid(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return df.where(is_finite(F.col("v"))).withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE)))

    candidates = staged(fewest_copies(valid(points), k + 1), f"{path}/points")
    asked = staged(valid(queries).distinct(), f"{path}/queries")
    sizes = candidates.count(), asked.count()

    def entries(questions: DataFrame) -> DataFrame:
        """(query_id, vec_id) of the entries that the parts report."""
        both = meet(candidates, questions, *sizes).withColumn("length", F.size("v"))
        width = F.greatest(F.lit(1), F.ceil(F.col("length") / PARTS)).cast("int")
        parts = (both.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
                 .withColumn("v", F.slice("v", F.col("part") * width + 1, width)).where(F.size("v") > 0))
        return (parts.groupBy("length", "part", "shard", "block")
                .applyInArrow(lambda t: _partial_scores(t, k), "query_id long, vec_id long").distinct())

    def resolved(pairs: DataFrame) -> DataFrame:
        """The k best totals among the pairs, ranked."""
        total = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        scored = (pairs.join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
                  .join(candidates.withColumnRenamed("id", "vec_id"), "vec_id").select("query_id", "vec_id", total.alias("score")))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    first = resolved(entries(asked))
    # a query with fewer than k candidates has no cutoff: all its entries count
    cutoffs = staged(first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("cutoff")),
                     f"{path}/cutoffs")
    told = (asked.join(cutoffs.withColumnRenamed("query_id", "id"), "id", "left")
            .withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf")))))
    return resolved(entries(told))
