"""Approximate nearest neighbours by cosine, with vantage-point trees per shard.

Each shard of vectors becomes a tree: a node's vantage point splits its vectors
by distance into a near and a far half. A half is skipped for a query when the
triangle inequality says its vectors are farther than the best found so far,
with that bound multiplied by ``factor``: one is exact, more skips sooner.

Defined cases: vectors that are null, zero, or hold null or non-finite numbers
take no part; vectors are compared with those of the same length only;
repeated rows count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .vectors import best, fewest_copies, is_finite, matrix, meet

FACTOR = 1.1
LEAF = 256


@dataclass
class _Node:
    point: np.ndarray
    halves: list[tuple[float, float, _Node | np.ndarray]]  # least and most distance, and what lies there


def _grow(vectors: np.ndarray, rows: np.ndarray) -> _Node | np.ndarray:
    if len(rows) <= LEAF:
        return rows
    # the vector farthest from the first is a good vantage point
    point = vectors[rows[np.argmin(vectors[rows] @ vectors[rows[0]])]]
    distance = np.linalg.norm(vectors[rows] - point, axis=1)
    order = np.argsort(distance, kind="stable")
    halves = np.array_split(order, 2)
    return _Node(point, [(distance[h[0]], distance[h[-1]], _grow(vectors, rows[h])) for h in halves])


class VantagePointTree:
    """Search over unit vectors with ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = _grow(vectors, np.arange(len(ids)))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows (-1: none) and cosines of the k nearest of each query but its own id."""
        rows, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)

        def visit(node: _Node | np.ndarray, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                new = queries[active] @ self.vectors[node].T
                new[own[active, None] == self.ids[node]] = -np.inf
                all_scores = np.concatenate([scores[active], new], axis=1)
                all_rows = np.concatenate([rows[active], np.broadcast_to(node, new.shape)], axis=1)
                top = best(all_scores, self.ids[all_rows], k)
                scores[active] = np.take_along_axis(all_scores, top, 1)
                rows[active] = np.take_along_axis(all_rows, top, 1)
                return
            distance = np.linalg.norm(queries[active] - node.point, axis=1)
            gaps = np.stack([np.maximum(0, np.maximum(distance - high, low - distance)) for low, high, _ in node.halves])
            first = gaps[0] > gaps[1]  # 1 where the far half is closer
            for turn in (0, 1):
                for half in (0, 1):
                    own_turn = first == (half ^ turn)
                    reach = np.sqrt(np.maximum(0, 2 - 2 * scores[active, -1]))  # distance of the k-th best
                    visit(node.halves[half][2], active[own_turn & (gaps[half] * factor <= reach + 1e-9)])

        visit(self.root, np.arange(len(queries)))
        rows[np.isneginf(scores)] = -1
        return rows, scores


def nearest(points: DataFrame, queries: DataFrame, k: int, factor: float = FACTOR,
            vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Per query its k nearest found: query_id, rank from 1, vec_id, score (cosine)."""
    path = new_run_dir(points.sparkSession, "nearest")

    def valid(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return df.where(is_finite(F.col("v")) & F.exists("v", lambda x: x != 0))

    candidates = staged(fewest_copies(valid(points), k + 1), f"{path}/points")
    asked = staged(valid(queries).distinct(), f"{path}/queries")

    def search(table: pa.Table) -> pa.Table:
        asks = table["is_query"].to_numpy()
        v, ids = matrix(table["v"]), table["id"].to_numpy()
        v /= np.abs(v).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
        norm = np.sqrt((v * v).sum(axis=1))
        out = []
        if asks.any() and not asks.all():
            p, pid, pn, q, qid, qn = v[~asks], ids[~asks], norm[~asks], v[asks], ids[asks], norm[asks]
            tree = VantagePointTree(p / pn[:, None], pid)
            rows, _ = tree.search(q / qn[:, None], qid, k + 3, factor)
            for i, found in enumerate(rows):
                found = found[found >= 0]
                exact = (p[found] * q[i]).sum(axis=1) / (pn[found] * qn[i])
                top = np.lexsort((pid[found], -exact))[:k]
                out.append((np.full(len(top), qid[i]), pid[found][top], exact[top]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns), strict=True)))

    found = (meet(candidates, asked, candidates.count(), asked.count()).withColumn("length", F.size("v"))
             .groupBy("length", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
