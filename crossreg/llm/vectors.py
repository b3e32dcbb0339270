"""Shared steps of vector searches: valid vectors, copies, and queries meeting shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one shard and queries of one block; both are held by one task.
SHARD_ROWS = 20_000
BLOCK_ROWS = 5_000


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def fewest_copies(points: DataFrame, keep: int) -> DataFrame:
    """``points(id, v)``, repeated rows once, with only the ``keep`` smallest ids of each distinct vector.

    Ties go to smaller ids, so further copies can't be among any results. A
    first cut in 64 parts keeps a vector with many copies out of one task.
    """
    points = points.select(F.xxhash64("v").alias("hash"), F.pmod(F.xxhash64("id"), F.lit(64)).alias("part"), "id", "v")
    # dealt once, for repeated rows and for the first cut
    points = points.repartition("hash", "part").distinct()
    for key in (["hash", "part"], ["hash"]):
        rank = F.row_number().over(Window.partitionBy(*key, "v").orderBy("id"))
        points = points.withColumn("rank", rank).where(F.col("rank") <= keep).drop("rank")
    return points.select("id", "v")


def meet(points: DataFrame, queries: DataFrame, n_points: int, n_queries: int) -> DataFrame:
    """Every shard of ``points(id, v)`` beside every block of ``queries(id, v, ...)``, to group.

    Rows carry shard, block and is_query; groups are bounded at any table size.
    """
    shards, blocks = max(1, -(-n_points // SHARD_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    own = {"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")}
    every = {"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    sides = (points.withColumn("shard", own["shard"]).withColumn("block", every["block"]).withColumn("is_query", F.lit(False)),
             queries.withColumn("block", own["block"]).withColumn("shard", every["shard"]).withColumn("is_query", F.lit(True)))
    return sides[0].unionByName(sides[1], allowMissingColumns=True)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to smaller ids."""
    return np.lexsort((ids, -scores), axis=-1)[:, :k]
