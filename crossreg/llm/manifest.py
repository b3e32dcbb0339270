"""A Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are the leaves of a tree per source, in order of id. Level by level, every
run of ``RUN`` neighbours becomes one node, until a source has a single one, its
subroot; the subroots, in order of source, meet in the root the same way. A row
is verified from its own digest and those of its siblings, without the rest of
the table.

Places are global: rows are dealt to ranges of source and id, and the sizes of
earlier ranges are added to a row's place in its own, so a source holding most
rows is still spread over all tasks. The rows of a run form one window, in which
lag and lead at fixed offsets, masked by the row's slot and the run's length,
give its siblings; the row in the first slot hashes the parent. Each level has a
sixteenth of the rows of the one below. Proofs are then handed down from the
root, by joins between a run and its parent.

Defined cases: null sources come first and null ids come first in their source;
repeated rows are leaves of their own, side by side; a table without rows has no
root and gives no rows; further columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

RUN = 16


def fields_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``at``, their place in their tree by ``order``, and ``n``, the rows of that tree."""
    ranged = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), path)
    # the upper bits of these numbers say which range a row is in
    ranged = ranged.withColumn("range", F.shiftright("place", 33))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
              .select("tree", "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("rows").over(Window.partitionBy("tree")).alias("n")))
    return ranged.join(shifts, ["tree", "range"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "n")


def _siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``run``, their ``slot`` in it, and the digests ``before`` and ``after`` them there."""
    nodes = nodes.withColumns({"run": F.expr(f"at div {RUN}"), "slot": F.col("at") % RUN})
    length = F.least(F.lit(RUN), F.col("n") - F.col("run") * RUN)
    near = Window.partitionBy("tree", "run").orderBy("at")
    before = [F.when(F.col("slot") >= i, F.lag("digest", i).over(near)) for i in range(RUN - 1, 0, -1)]
    after = [F.when(F.col("slot") + i < length, F.lead("digest", i).over(near)) for i in range(1, RUN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The nodes of every level, from the leaves up; a tree ends at the level where it has one node."""
    levels = [leaves]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        first = _siblings(levels[-1].where("n > 1").select("tree", "at", "n", "digest")).where("slot = 0")
        parents = first.select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / RUN).alias("n"),
                               F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        levels.append(staged(parents, f"{path}{len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Per tree: the digest of its last node and the level it is on."""
    return reduce(DataFrame.unionByName, [nodes.where("n = 1").select("tree", "digest", F.lit(i).alias("level"))
                                          for i, nodes in enumerate(levels)])


def _handed_down(levels: list[DataFrame], tops: DataFrame, *names: str) -> DataFrame:
    """The leaves with ``proof`` and the columns ``names`` of their tree's row in ``tops``."""
    below = None
    for i in range(len(levels) - 1, -1, -1):
        above = tops.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("run"), F.col("proof").alias("rest"), *names)
        if below is not None:
            above = above.unionByName(below.select("tree", F.col("at").alias("run"), F.col("proof").alias("rest"), *names))
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        below = _siblings(levels[i]).join(above, ["tree", "run"]).withColumn("proof", F.concat(own, "rest"))
    return below


def merkle_manifest(rows: DataFrame, source: str = "source", row_id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows``, which hold each row's digest as ``leaf``, with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf up, the hexadecimal digests before and after
    the row's ancestor in its run; :func:`folded` leads from there to the root.
    """
    path = new_run_dir(rows.sparkSession, "manifest")
    names = [f"c{i}" for i in range(len(rows.columns))]
    place = {c: F.col(names[rows.columns.index(c)]) for c in (source, row_id, leaf)}
    # a null source comes before all others, also before one without characters
    leaves = rows.toDF(*names).withColumns({
        "tree": F.coalesce(F.concat(F.lit("+"), place[source]), F.lit("")), "id": place[row_id], "digest": place[leaf],
        "row": F.monotonically_increasing_id()})
    leaves = _numbered(staged(leaves, f"{path}/leaves"), ["id", "digest", "row"], f"{path}/ranges")
    levels = _levels(leaves, f"{path}/level")

    tops = staged(_tops(levels), f"{path}/tops")
    sources = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("level").alias("source_level"), "digest"),
                        ["source"], f"{path}/sources")
    upper = _levels(sources, f"{path}/upper")
    root = _tops(upper).select("tree", "level", F.col("digest").alias("root"),
                               F.expr("CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)").alias("proof"))
    joined = _handed_down(upper, root, "root").select(
        F.col("source").alias("tree"), F.col("source_level").alias("level"), F.col("digest").alias("subroot"), "root", "proof")
    return (_handed_down(levels, staged(joined, f"{path}/roots"), "subroot", "root")
            .select(*names, "subroot", "root", "proof").toDF(*rows.columns, "subroot", "root", "proof"))
