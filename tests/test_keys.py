"""Key-level operators equal their plain formulations."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from crossreg.operators.keys import first_per_key, key_bits, left_join_spreading_null_keys


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_salted_left_join_equals_left_join(spark):
    # made-up rows: many null keys on the left, a null key on the right too
    left = spark.createDataFrame([(None, "a")] * 50 + [(1, "b"), (2, "c"), (None, "d"), (3, "e")],
                                 "k bigint, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")], "k bigint, w string")
    plain = left.join(right, "k", "left")
    assert _bag(left_join_spreading_null_keys(left, right, "k")) == _bag(plain)


def test_key_bits_is_or_of_presence(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id_persona bigint")
    b = spark.createDataFrame([(2,), (3,)], "id_persona bigint")
    got = {r["id_persona"]: r["bits"] for r in key_bits([(a, F.lit(1)), (b, F.lit(2))]).collect()}
    assert got == {1: 1, 2: 3, 3: 2}


def test_first_per_key(spark):
    rows = spark.createDataFrame([(1, 5, "late"), (1, 2, "first"), (2, 9, "only"), (None, 1, "no key")],
                                 "id_persona bigint, line_no bigint, v string")
    assert sorted(tuple(r) for r in first_per_key(rows).collect()) == [(1, 2, "first"), (2, 9, "only")]


def test_salt_stays_a_join_key(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x")], "k bigint, w string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_spreading_null_keys(left, right, "k")
        joined.write.format("noop").mode("overwrite").save()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert re.search(r"SortMergeJoin \[k#\d+L, _null_key_salt#\d+L\]", plan), plan
