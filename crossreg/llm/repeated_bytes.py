"""Cut every stretch of text that already occurred earlier in the corpus.

A byte goes if it lies in a ``WINDOW``-byte string that also starts earlier: in
a document with a smaller id, or before it in the same one. Suffixes are sorted
in blocks, never all at once. The smallest of the seeds (short substrings, by
hash) inside a window anchors it, so equal windows share their anchor, and only
stretches whose anchor occurs twice can hold repeats. Whole equal stretches are
found by their hash; one of each different kind is then sorted by suffix, a
bucket of anchors at a time. There the anchors align the suffixes, so one
residue class is a difference cover: ranks of the sampled suffixes, computed
first, settle every comparison beyond the few bytes before the next sample.
Where one anchor has more kinds of stretches than a bucket may hold, their
windows are compared by hash instead, spread over all tasks.

Defined cases: a null text is empty; a null id comes before all others; rows
with equal ids are read as one document and cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

from .kernels import U64, RollingHash, ranges, slices

WINDOW = 100
SEED = 36
SAMPLE = 20
#: Documents and positions (8 bytes each) that may be broadcast to the texts; more are joined by shuffle.
BROADCAST_ITEMS = 4_000_000
#: Stretches that one task sorts at a time.
BUCKET_ROWS = 20_000
NULL_ID = -(2**63)


def _window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, U64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(since[:n], upto[width - 1:width - 1 + n])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, windows, anchor's place, anchor and stretch hashes."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, U64),) * 2
    rolling = RollingHash(data, 2)
    at = np.arange(len(data) - SEED + 1)
    seeds = rolling(at, at + SEED)
    bits = U64((1 << max(20, len(data).bit_length())) - 1)
    anchor = (_window_minimum((seeds & ~bits) | at.astype(U64), WINDOW - SEED + 1) & bits).astype(np.int64)
    count = np.maximum(0, np.diff(offsets) - WINDOW + 1)
    window = ranges(offsets[:-1], count)
    owner = np.repeat(np.arange(len(count)), count)
    anchor = anchor[window]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[:len(anchor)])
    n = np.diff(np.append(first, len(anchor)))
    start = window[first]
    return owner[first], start, n, anchor[first], seeds[anchor[first]], rolling(start, start + n + WINDOW - 1)


def _firsts(ids: np.ndarray, starts: np.ndarray, bodies: np.ndarray, sizes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Of all windows of some stretches, in order: whether an equal one starts earlier.

    Stretch i holds sizes[i] bytes of ``bodies``, its anchor anchors[i] bytes in.
    """
    # lay the stretches out so that every anchor stands at a multiple of SAMPLE
    room = -(-(sizes + SAMPLE) // SAMPLE) * SAMPLE + SAMPLE
    base = np.cumsum(room) - room + (-anchors) % SAMPLE
    text = np.zeros(int(room.sum()) + 2 * WINDOW, np.uint8)
    text[ranges(base, sizes)] = bodies
    # names of single blocks, then ranks of the samples' next four blocks
    blocks = text[:len(text) // SAMPLE * SAMPLE].reshape(-1, SAMPLE)
    _, name = np.unique(np.ascontiguousarray(blocks).view(f"V{SAMPLE}").reshape(-1), return_inverse=True)
    long = np.stack([np.roll(name, -i) for i in range(WINDOW // SAMPLE - 1)], axis=1)
    _, rank = np.unique(long, axis=0, return_inverse=True)
    rank = rank.reshape(-1)

    counts = sizes - WINDOW + 1
    place, owner = ranges(base, counts), np.repeat(np.arange(len(sizes)), counts)
    origin = starts[owner] + place - base[owner]
    earlier = np.zeros(len(place), bool)
    for head in range(SAMPLE):  # one bucket of suffixes: so many bytes before the next sample
        own = np.flatnonzero(-place % SAMPLE == head)
        if not len(own):
            continue
        at = place[own]
        edge = np.concatenate([np.arange(head), np.arange(head + WINDOW - SAMPLE, WINDOW)])
        key = np.zeros((len(own), 24), np.uint8)
        key[:, :SAMPLE] = text[at[:, None] + edge]
        words = key.view(U64)
        sample = rank[(at + head) // SAMPLE]
        order = np.lexsort((origin[own], ids[owner[own]], words[:, 2], words[:, 1], words[:, 0], sample))
        words, sample = words[order], sample[order]
        same = (sample[1:] == sample[:-1]) & (words[1:] == words[:-1]).all(axis=1)
        earlier[own[order[1:]]] = same
    return earlier


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans with those that touch or overlap made one."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])[:len(start)])
    return start[new], np.maximum.reduceat(end, new) if len(new) else end


def _later_windows(pieces: DataFrame, path: str) -> DataFrame:
    """Spans ``(id, start, end)`` of the windows in ``pieces(id, start, body)`` that start earlier in another place."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET_ROWS):
                ids, start, bodies = batch.slice(at, BUCKET_ROWS).columns
                bodies = bodies.to_pylist()
                sizes = np.array([len(b) for b in bodies], np.int64)
                first, count = np.cumsum(sizes) - sizes, sizes - WINDOW + 1
                place, owner = ranges(first, count), np.repeat(np.arange(len(sizes)), count)
                h = RollingHash(np.frombuffer(b"".join(bodies), np.uint8), 2)(place, place + WINDOW)
                yield pa.RecordBatch.from_arrays([
                    pa.array(h.view(np.int64)), pa.array(ids.to_numpy()[owner]),
                    pa.array(start.to_numpy()[owner] + place - first[owner])], names=["window", "id", "start"])

    every = pieces.select("id", "start", "body").mapInArrow(windows, "window long, id long, start long")
    firsts = staged(every.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("times"))
                    .where("times > 1").drop("times"), path)
    return (every.join(firsts, "window").where(F.struct("id", "start") > F.col("first"))
            .select("id", "start", (F.col("start") + WINDOW).alias("end")))


def repeated_spans(docs: DataFrame, path: str) -> DataFrame:
    """Per document of ``docs(id, text)`` with repeats: its maximal repeated byte spans."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in slices(batch.column(1)):
                owner, start, n, _, seed, body = _stretches(data, offsets)
                # an anchor found twice here is shared; only its first row has to meet those of other texts
                _, at, same, times = np.unique(seed, return_index=True, return_inverse=True, return_counts=True)
                deal = np.arange(1, len(seed) + 1, dtype=np.int32)
                deal[at] = 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed.view(np.int64)), pa.array(body.view(np.int64)), pa.array(ids[first + owner]),
                    pa.array(start - offsets[owner]), pa.array(n.astype(np.int32)), pa.array(deal), pa.array(times[same] > 1)],
                    names=["seed", "body", "id", "start", "n", "deal", "shared"])

    rows = docs.mapInArrow(describe, "seed long, body long, id long, start long, n int, deal int, shared boolean")
    times = F.count("*").over(Window.partitionBy("seed", "deal"))
    rows = staged(rows.withColumn("times", times).where("shared or times > 1").drop("times", "deal", "shared"), f"{path}/shared")
    kinds = rows.groupBy("seed", "body").agg(F.min(F.struct("id", "start")).alias("first"))
    kinds = staged(kinds, f"{path}/kinds")
    later = (rows.join(kinds, ["seed", "body"]).where(F.struct("id", "start") > F.col("first"))
             .select("id", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("end")))

    # anchors with several kinds of stretches: the texts of the first of each
    mixed = staged(kinds.groupBy("seed").count().where("count > 1"), f"{path}/mixed")
    wanted = staged(kinds.join(mixed, "seed").groupBy("first.id").agg(F.collect_set("first.start").alias("starts")), f"{path}/wanted")
    found = docs.join(_bounded(wanted, "starts"), "id").select("id", "text", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in slices(batch.column(1)):
                owner, start, n, anchor, seed, _ = _stretches(data, offsets)
                lists = batch.column(2).slice(first, last - first)
                asked = np.repeat(offsets[:-1], lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()
                own = np.flatnonzero(np.isin(start, asked))
                size = n[own] + WINDOW - 1
                bodies = data[ranges(start[own], size)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed[own].view(np.int64)), pa.array(ids[first + owner[own]]), pa.array(start[own] - offsets[owner[own]]),
                    pa.array((anchor - start)[own].astype(np.int32)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)),
                                                                       pa.py_buffer(bodies)])],
                    names=["seed", "id", "start", "anchor", "body"])

    def compare(table: pa.Table) -> pa.Table:
        ids, start, anchor = (table[c].to_numpy() for c in ("id", "start", "anchor"))
        body = table["body"].combine_chunks()
        sizes = np.array([len(b) for b in body.to_pylist()], np.int64)
        data = np.frombuffer(b"".join(body.to_pylist()), np.uint8)
        earlier = _firsts(ids, start, data, sizes, anchor.astype(np.int64))
        owner = np.repeat(np.arange(len(ids)), sizes - WINDOW + 1)
        at = start[owner] + ranges(np.zeros(len(ids), np.int64), sizes - WINDOW + 1)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], earlier * (owner + 1), [0]])))
        a = edge[earlier[np.minimum(edge, len(earlier) - 1)] & (edge < len(earlier))]
        b = edge[(edge > 0) & earlier[edge - 1]]
        return pa.table({"id": ids[owner[a]], "start": at[a], "end": at[b - 1] + WINDOW})

    buckets = max(1, -(-kinds.count() // BUCKET_ROWS))
    pieces = found.mapInArrow(cut, "seed long, id long, start long, anchor int, body binary")
    # of these anchors there is at most one for each bucket
    crowded = mixed.where(F.col("count") > BUCKET_ROWS).select("seed")
    if not crowded.isEmpty():
        pieces = staged(pieces, f"{path}/pieces")
        later = later.union(_later_windows(pieces.join(F.broadcast(crowded), "seed", "left_semi"), f"{path}/windows"))
        pieces = pieces.join(F.broadcast(crowded), "seed", "left_anti")
    partly = (pieces.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(buckets))).dropDuplicates(["seed", "id", "start"])
              .groupBy("bucket").applyInArrow(compare, "id long, start long, end long"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for a, b in zip(batch.column(1), batch.column(2), strict=True):
                a, b = _spans(a.values.to_numpy(), b.values.to_numpy())
                starts.append(a)
                ends.append(b)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.list_(pa.int64())),
                                              pa.array(ends, pa.list_(pa.int64()))], names=["id", "starts", "ends"])

    spans = later.union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    return staged(spans.select("id", "s.start", "s.end").mapInArrow(merge, "id long, starts array<long>, ends array<long>"),
                  f"{path}/spans")


def _bounded(df: DataFrame, positions: str) -> DataFrame:
    """``df`` to be broadcast if its rows and the positions they list are few enough."""
    items = df.agg(F.sum(F.size(positions) + 1)).first()[0] or 0
    return F.broadcast(df) if items <= BROADCAST_ITEMS else df


def cut_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal cut runs) and kept, the bytes left."""
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    spans = repeated_spans(texts, new_run_dir(docs.sparkSession, "repeated_bytes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, a, b in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                data = (t.as_py() or "").encode()
                a, b = (a.as_py() or [], b.as_py() or [])
                kept = b"".join(data[x:y] for x, y in zip([0, *b], [*a, len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(a), kept))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]],
                                              pa.array(columns[3], pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(_bounded(spans, "starts"), "id", "left").select("id", "text", "starts", "ends").mapInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("id", F.nullif("id", F.lit(NULL_ID))).withColumnRenamed("id", "doc_id")
