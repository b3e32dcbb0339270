"""Mix sources to target weights by entropy balancing, in DataFrame operations only.

Sources share a word budget by weight, none above ``max_copies`` times its own
size. Of all document rates that meet a source's target, those closest to one in
relative entropy are exponential tilts, exp(lambda * size), stopped at
``max_copies``: a source that must grow repeats its long documents first, and
one that must shrink lets them go first. The one lambda of each source solves a
convex dual, by Newton's iterations for all sources at once. Every iteration is
a sum over the table of document sizes, which Spark has counted before.

Rates become whole copies evenly along the documents' sizes: rates are summed up
from the longest document on, and a document is taken as often as the running
sum passes a whole number there. The remaining gap of each source is closed by
changing single documents' copies. Running sums are taken in many small groups
with summed offsets, so a source holding most rows is still spread over all
tasks. All sums are of whole numbers, so reruns give the same copies.

Defined cases: a null text has no words; null is a source of its own and comes
last; rows with equal ids are separate documents of their own; a source
without words has target 0 and none of its documents is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that the equally long documents of a source are dealt to for their running sums.
SPREAD = 32
#: Rates are whole multiples of one over this.
UNIT = 1 << 20
#: Newton's iterations end when every source is this close to its target, or after so many.
CLOSE_ENOUGH = 1e-4
MOST_STEPS = 60
REFINEMENTS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Per source of ``sizes(source, size)``: its words and target.

    Weights go round the sources in code-point order. A target stops at
    ``max_copies`` times the source's words, and what it can't take goes to the
    others by weight: sorted by the level at which they fill up, the full
    sources come first and the rest share one level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    leveled = (totals.withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * float(max_copies))
               .withColumn("fills_at", F.col("most") / F.col("weight"))
               .withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(fill), F.lit(0.0)))
                           / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))))
               .withColumn("level", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level")))
                           .over(everything)["level"]))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def _rate(max_copies: int) -> Column:
    """A document's tilted rate, in units."""
    return F.round(F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size"))) * UNIT).cast("long")


def source_tilts(sizes: DataFrame, targets: DataFrame, path: str, max_copies: int = 2) -> DataFrame:
    """``targets`` with the ``tilt`` of each source at which its documents' rates meet the target.

    A source's words at a tilt never fall as it grows, so the root stays between
    two bounds; a Newton step that leaves them is replaced by their middle.
    """
    table = staged(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), f"{path}/sizes")
    # one word is the least size, so at log(max_copies) every document has the highest rate, as a full source needs
    highest = F.log(F.lit(float(max_copies)))
    full = F.col("target") >= F.col("source_size") * float(max_copies)
    tilts = targets.withColumns({"tilt": F.when(full, highest).otherwise(0.0), "low": F.lit(-50.0), "high": highest})
    for step in range(MOST_STEPS):
        known = tilts.select(F.col("source").alias("t_source"), "tilt")
        words = F.col("n").cast("decimal(38,0)") * F.col("size") * _rate(max_copies)
        slope = F.when(_rate(max_copies) < max_copies * UNIT, words * F.col("size"))
        sums = (table.join(known, F.col("source").eqNullSafe(F.col("t_source"))).groupBy("t_source")
                .agg((F.sum(words).cast("double") / UNIT).alias("words"), (F.coalesce(F.sum(slope), F.lit(0)).cast("double") / UNIT).alias("slope")))
        found = tilts.join(sums, F.col("source").eqNullSafe(F.col("t_source")), "left").drop("t_source")
        gap = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap < 0, F.col("high")).otherwise(F.col("tilt"))
        found = staged(found.withColumns({"gap": gap, "newton": newton, "low": low, "high": high}), f"{path}/gaps{step}")
        if not (found.agg(F.max(F.try_divide(F.abs("gap"), F.col("target")))).first()[0] or 0) > CLOSE_ENOUGH:
            break
        inside = F.when((F.col("slope") > 0) & (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
        settled = F.abs("gap") <= F.col("target") * CLOSE_ENOUGH
        tilts = found.withColumn("tilt", F.when(settled, F.col("tilt")).otherwise(F.coalesce(inside, (F.col("low") + F.col("high")) / 2))) \
            .select(*tilts.columns)
    return tilts.select("source", "source_size", "target", "tilt")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target (its source's) and copies to take."""
    path = new_run_dir(docs.sparkSession, "mixing")
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = staged(sizes, f"{path}/sizes")
    targets = source_tilts(sizes, staged(source_targets(sizes, weights, share, max_copies), f"{path}/targets"), path + "/newton", max_copies)

    # from the longest document of a source on: sizes within 2% form a group, dealt by id
    known = targets.withColumnRenamed("source", "t_source")
    keyed = (sizes.join(known, F.col("source").eqNullSafe(F.col("t_source"))).drop("t_source")
             .withColumns({"rate": F.when(F.col("target") > 0, _rate(max_copies)).otherwise(0),
                           "step": F.floor(F.log(1.02, F.col("size") + 1.0)), "part": F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))}))
    group = ["source", "step", "part"]
    before = Window.partitionBy("source").orderBy(F.desc("step"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(*group).agg(F.sum("rate").alias("rates"))
               .select(*[F.col(c).alias(f"o_{c}") for c in group],
                       F.coalesce(F.sum("rates").over(before), F.lit(0)).alias("offset")))
    same = [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in group]
    running = Window.partitionBy(*group).orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("offset") + F.sum("rate").over(running) + UNIT // 2
    taken = (keyed.join(offsets, same[0] & same[1] & same[2]).withColumn("upto", upto)
             .select("doc_id", "source", "size", "source_size", "target",
                     F.expr(f"int(upto div {UNIT} - (upto - rate) div {UNIT})").alias("copies")))
    for turn in range(REFINEMENTS):
        taken = _closer(staged(taken, f"{path}/copies{turn}"), max_copies)
    return taken


def _closer(taken: DataFrame, max_copies: int) -> DataFrame:
    """Give or take one copy of the document of each source that brings it closest to its target."""
    gaps = (taken.groupBy(F.col("source").alias("g_source"))
            .agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")))
    step = F.signum("gap").cast("int")
    left = F.abs(F.abs("gap") - F.col("size"))
    free = (F.col("copies") + step).between(0, max_copies) & (left < F.abs("gap"))
    best = (taken.join(gaps, F.col("source").eqNullSafe(F.col("g_source"))).where(free)
            .groupBy("g_source").agg(F.min(F.struct(left.alias("left"), F.col("doc_id"), step.alias("step"))).alias("b"))
            .select("g_source", "b.doc_id", "b.step").withColumnRenamed("doc_id", "b_id"))
    changed = F.col("doc_id").eqNullSafe(F.col("b_id")) & F.col("source").eqNullSafe(F.col("g_source"))
    return (taken.join(best, changed, "left")
            .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(max_copies), F.col("copies") + F.coalesce("step", F.lit(0)))))
            .drop("g_source", "b_id", "step"))


def repeat_documents(docs: DataFrame, taken: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``taken`` says for its id; ids without copies go."""
    wanted = (taken.where(F.col("copies") > 0).groupBy(F.col("doc_id").alias("__id"))
              .agg(F.max("copies").alias("__copies")))
    rows = docs.join(wanted, F.col(doc_id).eqNullSafe(F.col("__id")))
    return rows.withColumn("__copies", F.explode(F.array_repeat(F.lit(0), F.col("__copies")))).select(*docs.columns)
