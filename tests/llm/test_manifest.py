"""Merkle manifests against a plain recursion over small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from crossreg.llm.manifest import fields_digest, folded, merkle_manifest

SCHEMA = "doc_id long, source string, text string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*fields) -> str:
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and per node its (before, after) pairs."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    top, above = climb([sha("".join(r)) for r in runs])
    return top, [[("".join(r[:i]), "".join(r[i + 1:])), *up] for r, up in zip(runs, above, strict=True) for i in range(len(r))]


def plain(rows):
    trees = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(*r[:3]))):
        trees.setdefault(r[1], []).append(leaf_of(*r[:3]))
    tops = {s: climb(leaves) for s, leaves in trees.items()}
    root, above = climb([top for top, _ in tops.values()])
    return sorted((leaf, top, root, [*proof, *up]) for (s, leaves), up in zip(trees.items(), above, strict=True)
                  for top, proofs in [tops[s]] for leaf, proof in zip(leaves, proofs, strict=True))


@pytest.mark.parametrize("kind", ["one big source", "many sources", "one row"])
def test_equals_plain_recursion(spark, kind):
    r = random.Random(6)
    sources = {"one big source": ["a"] * 9 + [None, "", "é", "B"], "many sources": [f"s{i}" for i in range(40)], "one row": ["a"]}[kind]
    rows = [(i, r.choice(sources), r.choice(["", None, "Text é", "x" * 100]), "clash") for i in range(1 if kind == "one row" else 600)]
    if len(rows) > 1:
        rows += [(None, "a", "no id", None), rows[3], rows[3]]
    docs = spark.createDataFrame(r.sample(rows, len(rows)), SCHEMA).repartition(3)
    found = merkle_manifest(docs.withColumn("leaf", fields_digest(*[F.col(c) for c in ("doc_id", "source", "text")])))
    assert found.columns == ["doc_id", "source", "text", "root", "leaf", "subroot", "root", "proof"]
    found = found.toDF("doc_id", "source", "text", "other", "leaf", "subroot", "root", "proof")
    got = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", folded(F.lit(sha("x")), F.col("proof"))).collect()
    assert all(g.again == g.root != g.changed for g in got if g.leaf != sha("x"))
    assert sorted((g.leaf, g.subroot, g.root, [tuple(s) for s in g.proof]) for g in got) == plain(rows)


def test_no_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit(""))).collect() == []
