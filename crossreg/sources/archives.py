"""Reading return archives (``.tar.gz``) into the raw line table.

Spark has no tar format: reading a tar as text returns tar headers as data. The
archive list comes from Spark's ``binaryFile`` source (paths and modification
times only; the bytes are not loaded by Spark), and each archive is streamed on
an executor by ``mapInArrow``: the gzip stream is read in order, each member is
split into lines, and lines are yielded in bounded batches, so memory does not
depend on the archive size. An archive that is cut short or damaged fails with
its name, also where what is left of it could be read.

Gzip does not split, so one archive is one task; a delivery of many archives
spreads over the cluster. Files are opened through ``pyarrow.fs`` so the same
code reads local, HDFS or object-store paths (HDFS needs libhdfs on the
executors; object stores need the usual credentials in their environment).

Output columns are those of the line table:
``archive, received_at, member_no, member, is_dir, line_no, line`` where
``line`` holds the raw bytes of one line without its line feed (a CRLF line
keeps its carriage return; decoding happens later, in Spark). A directory, or
an empty file, is one row with null ``line_no`` and ``line``.
"""

from __future__ import annotations

import gzip
import io
import os
import re
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crossreg.catalog import schema_of

LINE_SCHEMA = schema_of(
    "archive string, received_at timestamp, member_no int, member string, is_dir boolean, "
    "line_no bigint, line binary")
#: Bytes of lines in a batch, and of an archive read at once.
BATCH_BYTES = 8 << 20
READ_BYTES = 1 << 18
#: Tar archives consist of blocks of this size and end with blocks of zeros.
BLOCK = 512


class UnreadableArchive(RuntimeError):
    """An archive that is corrupt or cannot be opened; the message names the file."""


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner, compression=None)


class _Unpacked:
    """The unpacked bytes of an archive, with their number and that of the zeros at their end."""

    def __init__(self, raw):
        self.file = gzip.GzipFile(fileobj=raw, mode="rb")
        self.size = self.zeros = 0

    def read(self, n: int) -> bytes:
        data = self.file.read(n)
        kept = len(data.rstrip(b"\0"))
        self.zeros = len(data) - kept if kept else self.zeros + len(data)
        self.size += len(data)
        return data


def _lines_of(file, archive: str, received_at: pa.Scalar, member_no: int, member: str,
              is_dir: bool = False) -> Iterator[pa.RecordBatch]:
    """Batches of the lines of one member; one row without a line if it has none."""
    def batch(numbers, lines):
        same = [pa.repeat(v, len(lines)) for v in (
            pa.scalar(archive), received_at, pa.scalar(member_no, pa.int32()), pa.scalar(member), pa.scalar(is_dir))]
        return pa.RecordBatch.from_arrays(
            [*same, pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())], names=LINE_SCHEMA.fieldNames())

    seen = 0
    while file is not None and (lines := file.readlines(BATCH_BYTES)):
        yield batch(range(seen + 1, seen + len(lines) + 1), [line.removesuffix(b"\n") for line in lines])
        seen += len(lines)
    if not seen:
        yield batch([None], [None])


def _members(raw) -> Iterator[tuple[int, tarfile.TarInfo, object]]:
    """Number, header and file of every member of an archive, which is then read to its end and checked."""
    unpacked = _Unpacked(raw)
    with tarfile.open(fileobj=unpacked, mode="r|", bufsize=READ_BYTES) as tar:
        for member_no, info in enumerate(tar):
            yield member_no, info, tar.extractfile(info) if info.isfile() else None
        while unpacked.read(READ_BYTES):  # to the checksum at the end
            pass
        # reading also stops at a header that is damaged: only zeros may follow the last member
        if not BLOCK <= unpacked.size - tar.offset <= unpacked.zeros:
            raise tarfile.ReadError(f"damaged after byte {tar.offset} of the unpacked archive")


DAMAGE = (tarfile.TarError, zlib.error, EOFError, OSError)


def archive_lines(path: str, received_at: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """Batches of the lines of every member of one archive, read to its end and checked."""
    archive = os.path.basename(path.rstrip("/"))
    try:
        with _open(path) as raw:
            for member_no, info, file in _members(raw):
                yield from _lines_of(file, archive, received_at, member_no, info.name, info.isdir())
    except DAMAGE as exc:
        raise UnreadableArchive(f"unreadable archive {path}: {exc}") from exc


def _explode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for path, modified in zip(*files.columns):
            yield from archive_lines(path.as_py(), modified)


def _damage_of(content: pa.Scalar) -> str | None:
    """What is wrong with an archive's bytes; None if they can be read to their end."""
    if not content.is_valid:
        return "no content"
    try:
        for _ in _members(pa.BufferReader(content.as_buffer())):
            pass
    except DAMAGE as exc:
        return str(exc) or type(exc).__name__
    return None


def _explode_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def with_damage(batch: pa.RecordBatch, damage: str | None) -> pa.RecordBatch:
        return batch.append_column("damage", pa.repeat(pa.scalar(damage, pa.string()), batch.num_rows))

    for rows in batches:
        for name, received_at, content in zip(*rows.columns):
            archive, damage, empty = name.as_py(), _damage_of(content), True
            if damage is None:
                for member_no, info, file in _members(pa.BufferReader(content.as_buffer())):
                    empty = False
                    for batch in _lines_of(file, archive, received_at, member_no, info.name, info.isdir()):
                        yield with_damage(batch, None)
            if empty:
                for batch in _lines_of(None, archive, received_at, 0, "", True):
                    yield with_damage(batch, damage)


def read_archive_table(archives: DataFrame) -> DataFrame:
    """The line table of archives held in a table (``archive, received_at, content``), and what is damaged.

    A damaged archive gives none of its lines, but one row with the reason as
    ``damage``, null for all others; so each is checked to its end before its
    lines are read. An archive without members is one directory without a name.
    """
    spark = archives.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = archives.select("archive", F.col("received_at").cast("timestamp"), "content").repartition(parts, "archive")
    return files.mapInArrow(_explode_contents, StructType([*LINE_SCHEMA.fields, StructField("damage", StringType())]))


def _explode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for path, modified, archive, member, member_no in zip(*files.columns):
            try:
                with _open(path.as_py()) as raw:
                    yield from _lines_of(io.BufferedReader(raw), archive.as_py(), modified,
                                         member_no.as_py(), member.as_py())
            except OSError as exc:
                raise UnreadableArchive(f"unreadable member file {path}: {exc}") from exc


def read_extracted(spark: SparkSession, location: str) -> DataFrame:
    """The line table of deliveries already extracted into folders: ``<location>/<archive>/<member>``.

    Each first-level folder is one archive; its files (at any depth) are its
    members, numbered in path order. Lines are read as raw bytes, like archive
    members, so decoding and parsing are the same.
    """
    base = location.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "modificationTime"))
    relative = F.regexp_extract(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1]) + r"/(.*)$", 1)
    files = files.select(
        "path", "modificationTime",
        F.split(relative, "/", 2).getItem(0).alias("archive"),
        F.split(relative, "/", 2).getItem(1).alias("member"),
    )
    numbered = files.withColumn(
        "member_no", F.row_number().over(Window.partitionBy("archive").orderBy("member")) - 1)
    return numbered.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path").mapInArrow(_explode_files, LINE_SCHEMA)


def read_archives(spark: SparkSession, location: str, pattern: str = "*.tar.gz",
                  spread: bool = True) -> DataFrame:
    """The line table of every archive matching ``pattern`` under ``location``.

    Decompression is one task per archive. With ``spread`` the lines are then
    hash-distributed by (archive, member, line), so parsing and writing run
    in parallel even when one archive holds a large share of all lines.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(location)
             .select("path", "modificationTime"))
    # spread archives over tasks (gzip does not split); without a number, Spark would join such small partitions
    files = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    lines = files.mapInArrow(_explode_archives, LINE_SCHEMA)
    return lines.repartition("archive", "member_no", "line_no") if spread else lines
