"""Tab-separated output reads back exactly: tabs, quotes, spaces, empty text and nulls."""

from __future__ import annotations

import os

from crossreg.sinks import read_tsv, write_tsv

# made-up locality names chosen to break naive TSV writers
ROWS = [
    ("A", "plain", 1),
    ("A", "with\ttab", 2),
    ("B", 'with "quote"', 3),
    ("B", "  padded  ", 4),
    ("C", "", 5),
    ("C", None, 6),
    ("TOTAL", "Muñoz €", 21),
]


def test_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, "provincia string, localidad string, efectores bigint")
    path = os.path.join(scratch, "report")
    write_tsv(df, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "provincia\tlocalidad\tefectores"
    assert text[-1] == "TOTAL\tMuñoz €\t21"
    assert '"with\ttab"' in text[2]
    back = read_tsv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == ROWS
