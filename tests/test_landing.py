"""Landing: counts add up, reruns replace instead of appending, streams equal batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossreg import sinks
from crossreg.catalog import DATA_MEMBERS
from crossreg.plans import ingest
from crossreg.plans.landing import HEADERS, MANIFEST, QUARANTINE, SUMMARY, land_delivery, read_landed, read_summary
from crossreg.sources.landed import read_table
from crossreg.streaming.landing import LINE_SCHEMA, ArchiveStreamLander, delivery_stream_landing, stream_lines


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_summary_adds_up_to_manifest(spark, odd, scratch):
    lines = read_table(spark, odd, "delivery_lines")
    summary = land_delivery(spark, lines, scratch)
    manifest = ingest.delivery_manifest(spark, odd).where(F.col("table_name").isin(list(DATA_MEMBERS)))
    joined = summary.join(manifest, ["archive", "table_name"])
    assert joined.count() == manifest.count() == summary.count()
    bad = joined.where(F.col("rows_landed") + F.col("rows_rejected") != F.col("data_lines"))
    assert bad.count() == 0
    quarantine = ingest.malformed_rows(spark, odd)
    per_reason = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    totals = summary.agg(F.sum("rows_rejected"), F.sum("rows_bad_number")).first()
    assert per_reason.get("field_count", 0) == totals[0]
    assert per_reason.get("bad_number", 0) == totals[1]


def test_landed_tables_equal_typed_queries(spark, small, scratch):
    land_delivery(spark, read_table(spark, small, "delivery_lines"), scratch)
    landed = read_landed(spark, scratch, "DATOS")
    assert _bag(landed) == _bag(ingest.persons_from_delivery(spark, small))
    vehicles = read_landed(spark, scratch, "PADRON_AUTOMOTORES")
    assert _bag(vehicles) == _bag(ingest.vehicles_from_delivery(spark, small))


def test_rerun_replaces_archives(spark, tiny, scratch):
    lines = read_table(spark, tiny, "delivery_lines")
    first = _bag(land_delivery(spark, lines, scratch))
    rows = read_landed(spark, scratch, "EMPLEO_DEPENDIENTE").count()
    second = _bag(land_delivery(spark, lines, scratch))
    assert first == second
    assert read_landed(spark, scratch, "EMPLEO_DEPENDIENTE").count() == rows


def test_absent_table_lands_empty_with_columns(spark, tiny, scratch):
    lines = read_table(spark, tiny, "delivery_lines").where(~F.col("member").contains("AERONAVES"))
    summary = land_delivery(spark, lines, scratch)
    aircraft = read_landed(spark, scratch, "AERONAVES")
    assert aircraft.count() == 0
    assert aircraft.columns == list(DATA_MEMBERS["AERONAVES"].output_columns)
    found = {r["found"] for r in summary.where(F.col("table_name") == "AERONAVES").collect()}
    assert found == {False}
    plain = spark.read.parquet(f"{scratch}/{DATA_MEMBERS['AERONAVES'].dataset}")
    assert plain.count() == 0 and set(plain.columns) == set(aircraft.columns)


def test_rerun_replaces_tables_that_lost_their_rows(spark, odd, scratch):
    lines = read_table(spark, odd, "delivery_lines")
    land_delivery(spark, lines, scratch)
    every = {s.dataset for s in DATA_MEMBERS.values()} | {QUARANTINE}
    name = read_landed(spark, scratch, "PADRON_AUTOMOTORES").first()["archive"]
    before = {t: _bag(spark.read.parquet(f"{scratch}/{t}").where(F.col("archive") != name)) for t in every}
    # the archive comes again with the header lines only, and without vehicles
    again = lines.where((F.col("archive") == name) & (F.col("line_no") == 1)
                        & ~F.col("member").contains("PADRON_AUTOMOTORES"))
    land_delivery(spark, again, scratch)
    for table in every:
        landed = spark.read.parquet(f"{scratch}/{table}")
        assert landed.where(F.col("archive") == name).count() == 0, table
        assert _bag(landed) == before[table], table


def test_few_files_per_archive_and_table(spark, tiny, scratch):
    lines = read_table(spark, tiny, "delivery_lines").repartition(16)
    land_delivery(spark, lines, scratch)
    landed = spark.read.parquet(f"{scratch}/persons")
    files = landed.select("archive", F.col("_metadata.file_path").alias("f")).distinct().groupBy("archive").count()
    assert files.agg(F.max("count")).first()[0] == 1


def test_files_do_not_grow_with_archives(spark, scratch):
    rows = [(f"a{i}.tar.gz", dt.datetime(2020, 1, 1), 0, "DATOS.txt", False, n, line)
            for i in range(60) for n, line in ((1, b"id_persona"), (2, str(i).encode()))]
    land_delivery(spark, spark.createDataFrame(rows, LINE_SCHEMA), scratch)
    landed = spark.read.parquet(f"{scratch}/persons")
    assert {(r.archive, r.id_persona) for r in landed.collect()} == {(f"a{i}.tar.gz", i) for i in range(60)}
    for table in ("persons", MANIFEST, SUMMARY, HEADERS):
        files = spark.read.parquet(f"{scratch}/{table}").select("_metadata.file_path").distinct().count()
        assert files <= sinks.ARCHIVE_PARTS, table


def test_stopped_replacement_is_finished_by_the_next(spark, scratch, monkeypatch):
    def table(value, *archives):
        return spark.createDataFrame([(a, value) for a in archives], "archive string, value int")

    names, path = [f"a{i}" for i in range(40)], f"{scratch}/table"
    sinks.write_by_archive(table(1, *names), path)

    def stop(content, path):
        # the folders are emptied, and nothing has taken their place yet
        for part in {r.part for r in content.select("part").distinct().collect()}:
            table(1).write.mode("overwrite").parquet(f"{path}/part={part}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_replace_parts", stop)
        with pytest.raises(RuntimeError):
            sinks.write_by_archive(table(2, "a0"), path, table(1, "a0").select("archive"))
    assert spark.read.parquet(path).count() < len(names)
    for value in (2, 3):
        sinks.write_by_archive(table(value, "a0"), path, table(1, "a0").select("archive"))
        assert {r.archive: r.value for r in spark.read.parquet(path).collect()} == {**dict.fromkeys(names, 1), "a0": value}
        assert spark.read.parquet(path).count() == len(names)


def _arrival_files(root, folder):
    """Arrange the lines as Parquet files in arrival order: two files per archive."""
    table = pq.read_table(f"{root}/delivery_lines.parquet")
    first_seen = table.group_by("archive").aggregate([("received_at", "min")])
    order = [r["archive"] for r in sorted(first_seen.to_pylist(), key=lambda r: r["received_at_min"])]
    os.makedirs(folder)
    files = []
    for i, archive in enumerate(order):
        part = table.filter(pc.equal(table["archive"], archive))
        half = part.num_rows // 2
        for j, piece in enumerate((part.slice(0, half), part.slice(half))):
            name = f"{folder}/{i:04d}-{j}.parquet"
            pq.write_table(piece, name)
            files.append(name)
    return files


class CrashingLander(ArchiveStreamLander):
    """Fails once, in the middle of one micro-batch, after its inbox write."""

    def __init__(self, spark, out_root, crash_at):
        super().__init__(spark, out_root)
        self.crash_at = crash_at

    def _advance(self, seen, version, final):
        if seen is not None and version == self._version(self.crash_at):
            raise RuntimeError("simulated executor loss")
        super()._advance(seen, version, final)


def test_stream_survives_crash_and_restart(spark, small, scratch):
    staged = f"{scratch}/arrivals"
    files = _arrival_files(small, staged)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    out, checkpoint = f"{scratch}/stream", f"{scratch}/stream_ck"

    # first wave: half of the files have arrived; the job dies in batch 2
    for f in files[: len(files) // 2]:
        os.link(f, f"{incoming}/{os.path.basename(f)}")
    q = CrashingLander(spark, out, crash_at=2).start(stream_lines(spark, incoming), checkpoint)
    try:
        q.awaitTermination()
    except Exception:
        pass

    # restart on the same checkpoint: the failed batch is replayed, then the rest arrives
    q = ArchiveStreamLander(spark, out).start(stream_lines(spark, incoming), checkpoint)
    q.awaitTermination()
    for f in files[len(files) // 2:]:
        os.link(f, f"{incoming}/{os.path.basename(f)}")
    lander = ArchiveStreamLander(spark, out)
    q = lander.start(stream_lines(spark, incoming, files_per_batch=2), checkpoint)
    q.awaitTermination()
    lander.flush()

    batch = land_delivery(spark, read_table(spark, small, "delivery_lines"), f"{scratch}/batch")
    assert _bag(read_summary(spark, out)) == _bag(batch)
    for member in ("EMPLEO_DEPENDIENTE", "B00", "DATOS"):
        assert _bag(read_landed(spark, out, member)) == _bag(read_landed(spark, f"{scratch}/batch", member))


def test_late_lines_land_their_archive_again(spark, tiny, scratch):
    """Half of each archive lands at a flush; the rest comes later, newest archive first."""
    files = _arrival_files(tiny, f"{scratch}/arrivals")
    incoming, out, checkpoint = f"{scratch}/incoming", f"{scratch}/stream", f"{scratch}/stream_ck"
    os.makedirs(incoming)
    for wave in (files[::2][:-1], [*files[1::2][::-1], files[::2][-1]]):
        for f in wave:
            os.link(f, f"{incoming}/{os.path.basename(f)}")
        lander = ArchiveStreamLander(spark, out)
        lander.start(stream_lines(spark, incoming, files_per_batch=3), checkpoint).awaitTermination()
        lander.flush()
    batch = land_delivery(spark, read_table(spark, tiny, "delivery_lines"), f"{scratch}/batch")
    assert _bag(read_summary(spark, out)) == _bag(batch)
    for table in [s.dataset for s in DATA_MEMBERS.values()] + [QUARANTINE]:
        assert _bag(spark.read.parquet(f"{out}/{table}")) == _bag(spark.read.parquet(f"{scratch}/batch/{table}")), table


def test_stream_reads_a_folder_of_part_files(spark, tiny, scratch):
    read_table(spark, tiny, "delivery_lines").repartition(3).write.parquet(f"{scratch}/delivery_lines.parquet")
    assert _bag(delivery_stream_landing(spark, scratch)) == _bag(delivery_stream_landing(spark, tiny))
