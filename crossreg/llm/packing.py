"""Pack tokenised documents into fixed-length training sequences with little slack.

Documents become pieces of at most ``length`` tokens; only longer documents are
cut, and only their first piece is shorter. Packing depends on nothing but how
many pieces there are of each length, at most ``length`` numbers. Minimum bin
slack works on those counts: each sequence starts with the longest piece left,
and subset sums over the lengths still available, held as one bitset, find the
fullest combination beside it. That combination is taken as often as the counts
allow. Spark then ranks the pieces of each length and places them by rank, so
neither the documents nor the pieces pass through one task.

Defined cases: a null text is empty and gives one piece holding the end token;
rows with equal ids are separate documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossreg.session import new_run_dir, staged

SEQUENCE_LENGTH = 2048
TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = 0
#: Pieces of one length are ranked in groups of about this many.
GROUP_ROWS = 1_000_000
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers JSON file, whose ids follow merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    chars = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _patient_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a whole text by the tokenizers JSON file at ``path``."""
    try:
        return load_tokenizer(path).encode(text, allowed_special="all")
    except ValueError:
        # the fast splitter gives up on a million white-space characters in a row; this one is slower
        return _patient_tokenizer(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = SEQUENCE_LENGTH,
                 tokenizer: str | None = None, keep_ids: bool = True) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and, if kept, ids.

    ``tokenizer`` is a tokenizers JSON file every executor has; by default the
    50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, ids_ = [], []
                for k, t in enumerate(part.column(1)):
                    ids = np.array([*token_ids(t.as_py() or "", vocabulary), END_TOKEN], "<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((k, i, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                        if keep_ids:
                            ids_.append(ids[a:b].astype(np.int32))
                k, piece, start, size, crc = np.array(rows, np.int64).T
                columns = [part.column(0).take(pa.array(k)), pa.array(piece.astype(np.int32)),
                           *[pa.array(np.ascontiguousarray(c)) for c in (start, size, crc)]]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids_, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        split, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, and how often each, whose sum comes closest to ``room`` from below."""
    reach, steps = 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, take = min(counts[size], room // size), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            more = (reach | reach << take * size) & ((1 << room + 1) - 1)
            if more != reach:
                steps.append((size, take, reach))
                reach = more
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for size, take, before in reversed(steps):
        if not before >> total & 1:
            total -= size * take
            used[size] = used.get(size, 0) + take
    return used


def minimum_bin_slack(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, each, sequence, offset).

    The pieces of that length from ``first rank`` on go to the sequences from
    ``sequence`` on, ``each`` to a sequence, side by side from ``offset``.
    """
    counts, ranks = dict(counts), dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        used = _fullest({s: n for s, n in rest.items() if n}, length - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(counts[s] // n for s, n in used.items()), 0
        for size, each in used.items():
            places.append((size, ranks[size], each, sequence, offset))
            ranks[size] += each * times
            counts[size] -= each * times
            offset += each * size
            if not counts[size]:
                del counts[size]
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset: gapless from 0 in sequences of at most ``length``."""
    # ids of documents may repeat; the number of a stored row doesn't
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), f"{new_run_dir(pieces.sparkSession, 'packing')}/pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    places = minimum_bin_slack(counts, length)
    parts = 16 + sum(counts.values()) // GROUP_ROWS

    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("length", "part").count()
               .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "row")
    # the ids stay out of the sort
    slim = [c for c in pieces.columns if c != "ids"]
    ranked = (keyed.select(*slim, "part").join(offsets, ["length", "part"])
              .select(*slim, (F.col("earlier") + F.row_number().over(order) - 1).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, size << 48 | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * size)], names=[*slim, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {t}" for c, t in ranked.select(*slim).dtypes)
    placed = ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
    if "ids" not in pieces.columns:
        return placed.drop("row")
    # the places are few bytes a piece and are looked up; the ids pass by them, neither sorted nor grouped
    columns = [c for c in placed.columns if c != "row"]
    return pieces.select("row", "ids").join(placed.hint("shuffle_hash"), "row").select(*columns, "ids")
