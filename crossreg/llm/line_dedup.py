"""Drop lines that many documents share, keeping each in one document.

A line's key is the line stripped of white space and lower-cased. One
aggregation counts the documents of every key; the keys found in enough of
them go into minimal perfect hashes, sharded by key hash, whose slots index
compact arrays of fingerprints, counts and keeping documents. Documents probe
those arrays in one pass over their texts; lines are never joined.

Defined cases: a null text is an empty one; every row counts as a document of
its own, also where ids repeat, and all rows with the largest id keep the line;
a null id is smaller than any other. Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossreg.session import new_run_dir, staged

from .kernels import U64, Lines, ranges, slices
from .perfect_hash import PerfectHash

MIN_POINTS = 40
MIN_DOCUMENTS = 5
#: Keys of one shard, and the bytes of shards that executors hold at a time.
SHARD_KEYS = 100_000
BROADCAST_BYTES = 128 << 20
NULL_ID = -(2**63)


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NULL_ID).to_numpy(zero_copy_only=False)


def line_counts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                min_points: int = MIN_POINTS) -> DataFrame:
    """Per line key (hash, fingerprint): documents holding it and the largest of their ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch.column(0))
            found = []
            for first, _, data, offsets in slices(batch.column(1)):
                lines = Lines(data, offsets)
                long = lines.points >= min_points
                found.append((lines.hashes[long], lines.prints[long], lines.owner[long] + first))
            if not found:
                continue
            h, fp, owner = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((owner, fp, h))
            h, fp, owner = h[order], fp[order], owner[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (fp[1:] != fp[:-1])
            fresh = new.copy()
            fresh[1:] |= owner[1:] != owner[:-1]
            at = np.flatnonzero(new)
            if len(at):
                yield pa.RecordBatch.from_arrays([
                    pa.array(h[at].view(np.int64)), pa.array(fp[at].astype(np.int64)),
                    pa.array(np.add.reduceat(fresh.astype(np.int64), at)),
                    pa.array(np.maximum.reduceat(ids[owner], at))], names=["h", "fp", "n", "keeper"])

    return (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
            .mapInArrow(count, "h long, fp long, n long, keeper long")
            .groupBy("h", "fp").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper")))


def line_index(counts: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Perfect-hash shards over the counted keys, one row each with its arrays as bytes."""
    counts = staged(counts, f"{path}/counts")
    shards = max(1, -(-counts.count() // SHARD_KEYS))

    def build(table: pa.Table) -> pa.Table:
        # should two lines ever share a 64-bit hash, one of them keeps the slot
        keys, at = np.unique(table["h"].to_numpy().view(U64), return_index=True)
        index = PerfectHash.build(keys)
        at = at[np.argsort(index.slots(keys))]
        arrays = [table[c].to_numpy()[at].astype(t).tobytes()
                  for c, t in (("fp", np.uint32), ("n", np.int64), ("keeper", np.int64))]
        return pa.table({"shard": table["shard"][:1],
                         "levels": pa.array([[b.tobytes() for b in index.levels]], pa.list_(pa.binary())),
                         **{k: pa.array([a], pa.binary())
                            for k, a in zip(("prints", "counts", "keepers"), arrays, strict=True)}})

    built = (counts.withColumn("shard", F.pmod("h", F.lit(shards))).groupBy("shard")
             .applyInArrow(build, "shard long, levels array<binary>, prints binary, counts binary, "
                                  "keepers binary"))
    return staged(built, f"{path}/index"), shards


def _load(rows: list) -> dict:
    return {r["shard"]: (PerfectHash([np.frombuffer(b, np.uint8) for b in r["levels"]]),
                         np.frombuffer(r["prints"], np.uint32), np.frombuffer(r["keepers"], np.int64))
            for r in rows}


def _shared_lines(index: dict, shards: int, lines: Lines, ids: np.ndarray) -> np.ndarray:
    """Which lines the loaded shards know and keep in another document."""
    out = np.zeros(len(lines.hashes), bool)
    shard = lines.hashes.view(np.int64) % shards
    for k, (slots, prints, keepers) in index.items():
        own = np.flatnonzero(shard == k) if shards > 1 else np.arange(len(shard))
        slot = slots.slots(lines.hashes[own])
        own, slot = own[slot >= 0], slot[slot >= 0]
        out[own] = (prints[slot] == lines.prints[own]) & (keepers[slot] != ids[lines.owner[own]])
    return out


def _without(data: np.ndarray, offsets: np.ndarray, lines: Lines, gone: np.ndarray):
    """The texts without the lines that are gone, the others joined by line feeds."""
    if not gone.any():
        return data, np.diff(offsets)
    kept = np.concatenate([[0], np.cumsum(~gone)])
    first = np.searchsorted(lines.owner, lines.owner)  # of each line's text
    leads = kept[np.arange(len(gone))] == kept[first]  # no line before it is kept
    a = np.where(leads, lines.start, lines.start - 1)[gone]
    b = np.minimum(np.where(leads, lines.end + 1, lines.end), offsets[lines.owner + 1])[gone]
    step = np.zeros(len(data) + 1, np.int32)
    np.add.at(step, a, 1)
    np.add.at(step, b, -1)
    stays = np.cumsum(step[:-1]) == 0
    upto = np.concatenate([[0], np.cumsum(stays)])
    return data[stays], np.diff(upto[offsets])


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      min_points: int = MIN_POINTS, min_documents: int = MIN_DOCUMENTS,
                      totals: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with every widely shared line dropped but in the document with the largest id.

    A line is shared if its key has at least ``min_points`` code points and is
    found in at least ``min_documents`` documents. ``totals`` names two more
    columns: lines before dropping and lines dropped. Index shards beyond
    ``BROADCAST_BYTES`` are probed in further passes, so their number has no limit.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "line_dedup")
    counts = line_counts(docs, text, doc_id, min_points).where(F.col("n") >= min_documents)
    index, shards = line_index(counts, path)
    sizes = index.select("shard", (F.length("prints") * 6).alias("bytes")).orderBy("shard").toLocalIterator()
    groups, room = [[]], BROADCAST_BYTES
    for r in sizes:
        if groups[-1] and r["bytes"] > room:
            groups, room = [*groups, []], BROADCAST_BYTES
        groups[-1].append(r["shard"])
        room -= r["bytes"]

    # columns go by position inside, so any names may occur
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)]
    at_text, at_id = docs.columns.index(text), docs.columns.index(doc_id)
    fields[at_text] = T.StructField(f"c{at_text}", T.StringType())
    marks = T.StructType([*fields, T.StructField("gone", T.BinaryType())])
    final = T.StructType([*fields, *[T.StructField(f"t{i}", T.LongType()) for i in range(2 if totals else 0)]])
    rows = docs.toDF(*[f.name for f in fields]).withColumn(f"c{at_text}", F.col(f"c{at_text}").cast("string"))
    rows = rows.withColumn("gone", F.lit(None).cast("binary"))

    for turn, group in enumerate(groups):
        last = turn == len(groups) - 1
        shared = spark.sparkContext.broadcast(
            [r.asDict() for r in index.where(F.col("shard").isin(group)).drop("counts").collect()] if group else [])

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            loaded = _load(shared.value)
            for batch in batches:
                ids, before = _ids(batch.column(at_id)), batch.column(len(fields))
                out, sizes, totals_, bits = [], [], [], []
                for first, end, data, offsets in slices(batch.column(at_text)):
                    lines = Lines(data, offsets)
                    gone = _shared_lines(loaded, shards, lines, ids[first:end])
                    bounds = np.searchsorted(lines.owner, np.arange(end - first + 1))
                    if turn:
                        gone |= np.concatenate([
                            np.unpackbits(np.frombuffer(before[first + i].as_py(), np.uint8), count=n).astype(bool)
                            for i, n in enumerate(np.diff(bounds))])
                    if last:
                        kept, length = _without(data, offsets, lines, gone)
                        out.append(kept)
                        sizes.append(length)
                        dropped = np.concatenate([[0], np.cumsum(gone)])
                        totals_.append((np.diff(bounds), np.diff(dropped[bounds])))
                    else:
                        bits += [np.packbits(gone[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                if not batch.num_rows:
                    continue
                columns = list(batch.columns[:-1])
                if last:
                    at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                    columns[at_text] = pa.StringArray.from_buffers(
                        batch.num_rows, pa.py_buffer(at), pa.py_buffer(np.concatenate(out)))
                    if totals:
                        columns += [pa.array(np.concatenate(x)) for x in zip(*totals_, strict=True)]
                else:
                    columns.append(pa.array(bits, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=(final if last else marks).names)

        rows = rows.mapInArrow(probe, final if last else marks)
        if not last:
            rows = staged(rows, f"{path}/pass{turn}")
    names = [*docs.columns, *(totals or ())]
    return rows.toDF(*names) if not totals else rows.select(
        *[F.col(c).alias(n) for i, (c, n) in enumerate(zip(rows.columns, names, strict=True))
          if i >= len(fields) or n not in totals])
