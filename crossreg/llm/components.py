"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossreg.session import staged


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it reaches.

    Each turn links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, which halves long chains; turns are written under
    ``path``, so a lost executor costs no earlier turn. A node may have any
    number of neighbours: their rows are spread over tasks.
    """
    def smallest_first(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def with_low(pairs: DataFrame, low: DataFrame) -> DataFrame:
        # on "a" alone ``low`` would keep the partitions of its aggregate, and Spark splits no skewed join of those
        again = F.xxhash64("a").alias("again")
        return pairs.select("*", again).join(low.select("*", again), ["a", "again"]).drop("again")

    edges, known = staged(smallest_first(edges), f"{path}/turn0"), None
    for turn in range(1, 64):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = with_low(both, low).where("b > a").select("b", F.col("low").alias("a"))
        large = smallest_first(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = with_low(large, low)
        edges = staged(smallest_first(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))),
                       f"{path}/turn{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    else:
        raise RuntimeError(f"groups are still apart after {turn} turns")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
