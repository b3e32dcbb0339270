"""Key-level building blocks: membership bits, null-safe outer joins, first row per key.

These replace chains of outer joins. A literal "hub LEFT JOIN a LEFT JOIN b ..."
multiplies, per person, the row counts of every registry. Instead each registry
is projected to ``(key, bit)``, the projections are unioned, and one
``groupBy(key).agg(bit_or)`` yields one row per key with a bit mask. The
aggregate combines map-side, so a key holding a third of all rows collapses to
one row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossreg.catalog import KEY


def bit(n: int) -> Column:
    """A long literal with bit ``n`` set."""
    return F.lit(1 << n).cast("long")


def shift_left(value: Column, n: Column | int) -> Column:
    """``value << n`` where the shift may itself be a column."""
    return F.call_function("shiftleft", value, n if isinstance(n, Column) else F.lit(n))


def shift_right(value: Column, n: Column | int) -> Column:
    """``value >> n`` where the shift may itself be a column."""
    return F.call_function("shiftright", value, n if isinstance(n, Column) else F.lit(n))


def has_bit(bits: Column, n: int) -> Column:
    """True when bit ``n`` is set in a mask column (null mask: false)."""
    return F.coalesce(F.shiftright(bits, n).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def key_bits(sources: list[tuple[DataFrame, Column]], key: str = KEY, name: str = "bits",
             by: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null key: the OR of the bit masks of every source row with that key.

    ``sources`` pairs a DataFrame holding ``key`` with a long mask expression
    evaluated on its rows. Rows with a null key are dropped before the shuffle.
    ``by`` names columns (such as ``archive``) that partition the keys into
    independent groups.
    """
    parts = [
        df.where(F.col(key).isNotNull()).select(*by, F.col(key), mask.cast("long").alias(name))
        for df, mask in sources
    ]
    return reduce(DataFrame.unionByName, parts).groupBy(*by, key).agg(F.bit_or(name).alias(name))


NULL_KEY_BUCKETS = 1024


def left_join_spreading_null_keys(left: DataFrame, right: DataFrame, on: str,
                                  by: tuple[str, ...] = ()) -> DataFrame:
    """``left LEFT JOIN right USING (*by, on)`` that spreads null keys over many tasks.

    A null key matches nothing, but a shuffle join would send every null-key
    row to the same task. Rows with a null key get a salt (a hash of the row,
    so a retried task computes the same value) and the right side salt 0; the
    join runs on ``(key, salt)``, which gives exactly the plain left join in
    one join, without splitting and re-uniting the input.

    Use it where null keys are common and nothing downstream relies on the
    join's partitioning by key; elsewhere a plain left join keeps that
    partitioning.
    """
    salt = F.when(F.col(on).isNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_BUCKETS)))
    salted = left.withColumn("_null_key_salt", F.coalesce(salt, F.lit(0).cast("long")))
    # the right side's salt must stay a join key: a literal 0 would be folded into a
    # filter and the join would again be partitioned by the key alone
    target = right.withColumn("_null_key_salt",
                              F.when(F.col(on).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    return salted.join(target, [*by, on, "_null_key_salt"], "left").drop("_null_key_salt")


def first_per_key(df: DataFrame, order: str = "line_no", key: str = KEY,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """The row with the smallest ``order`` for every non-null key, all columns unchanged.

    Written as a ``min_by`` aggregate rather than ``row_number`` over a window,
    so partial aggregation keeps one candidate per key and task before the
    shuffle, however many rows a single key holds.
    """
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_first")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(best)
        .select(*[F.col("_first")[c].alias(c) for c in cols])
    )
