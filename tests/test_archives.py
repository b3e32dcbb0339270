"""Reading .tar.gz archives gives back exactly the lines they were built from."""

from __future__ import annotations

import gzip
import io
import os
import tarfile
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crossreg.__main__ import main
from crossreg.plans.landing import LandedDelivery, land_delivery
from crossreg.plans.runs import run_reports_per_archive
from crossreg.sources.archives import UnreadableArchive, archive_lines, read_archives, read_extracted
from crossreg.sources.landed import read_key_list, read_table


def _build_archives(root: str, folder: str) -> list[tuple]:
    """Write every archive of the line table as a real .tar.gz; return the rows written."""
    rows = pq.read_table(f"{root}/delivery_lines.parquet").to_pylist()
    members = defaultdict(dict)
    for r in rows:
        m = members[r["archive"]].setdefault(r["member_no"], {"name": r["member"], "dir": r["is_dir"], "lines": {}})
        if r["line_no"] is not None:
            m["lines"][r["line_no"]] = r["line"]
    written = []
    for archive, by_no in members.items():
        with tarfile.open(os.path.join(folder, archive), "w:gz") as tar:
            for no in sorted(by_no):
                m = by_no[no]
                if m["dir"]:
                    info = tarfile.TarInfo(m["name"].rstrip("/"))
                    info.type = tarfile.DIRTYPE
                    tar.addfile(info)
                    written.append((archive, no, m["name"].rstrip("/"), True, None, None))
                    continue
                body = b"\n".join(m["lines"][k] for k in sorted(m["lines"])) + b"\n"
                info = tarfile.TarInfo(m["name"])
                info.size = len(body)
                tar.addfile(info, io.BytesIO(body))
                written += [(archive, no, m["name"], False, k, m["lines"][k]) for k in sorted(m["lines"])]
    return written


def test_archive_round_trip(spark, tiny, scratch):
    expected = _build_archives(tiny, scratch)
    got = read_archives(spark, scratch).select(
        "archive", "member_no", "member", "is_dir", "line_no", "line").collect()
    norm = lambda rows: sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                                for r in rows), key=repr)
    assert norm(got) == norm(expected)


def test_archives_land_like_line_table(spark, tiny, scratch):
    _build_archives(tiny, scratch)
    from_files = land_delivery(spark, read_archives(spark, scratch), f"{scratch}/landed_files")
    from_table = land_delivery(spark, read_table(spark, tiny, "delivery_lines"), f"{scratch}/landed_table")
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_corrupt_archive_fails_with_its_name(spark, scratch):
    # made-up bytes for the test: not a gzip stream
    with open(os.path.join(scratch, "broken_batch.tar.gz"), "wb") as f:
        f.write(b"this is not a tar archive")
    with pytest.raises(Exception) as err:
        read_archives(spark, scratch).collect()
    assert "broken_batch.tar.gz" in str(err.value)
    assert UnreadableArchive.__name__ in str(err.value) or "unreadable archive" in str(err.value)


def _damaged(path: str, data: bytes) -> None:
    with open(path, "wb") as f:
        f.write(data)
    with pytest.raises(UnreadableArchive, match="damaged_batch.tar.gz"):
        for _ in archive_lines(path, pa.scalar(None, pa.timestamp("us", "UTC"))):
            pass


def test_every_cut_and_a_damaged_header_fail(scratch):
    # made-up members for the test; the second one's header is damaged on purpose
    plain, path = io.BytesIO(), os.path.join(scratch, "damaged_batch.tar.gz")
    with tarfile.open(fileobj=plain, mode="w") as tar:
        for name in ("A.txt", "B.txt", "C.txt"):
            info = tarfile.TarInfo(name)
            info.size = 600
            tar.addfile(info, io.BytesIO(b"x\ty\n" * 150))
    whole = gzip.compress(plain.getvalue())
    for cut in range(len(whole)):
        _damaged(path, whole[:cut])
    for place in (1536, 3072):
        broken = bytearray(plain.getvalue())
        broken[place + 150] ^= 1
        _damaged(path, gzip.compress(bytes(broken)))
    _damaged(path, gzip.compress(plain.getvalue()[:1536]))


def test_landing_reads_archives_once(spark, tiny, scratch):
    _build_archives(tiny, scratch)
    reads = os.path.join(scratch, "reads")
    os.makedirs(reads)

    def noted(batches):
        tempfile.mkstemp(dir=reads)
        yield from batches

    lines = read_archives(spark, scratch).coalesce(1)
    land_delivery(spark, lines.mapInArrow(noted, lines.schema), f"{scratch}/landed")
    assert len(os.listdir(reads)) == 1


def test_archives_to_reports_with_one_lacking_a_roster(spark, tiny, scratch):
    _build_archives(tiny, scratch)
    with tarfile.open(os.path.join(scratch, "no_roster.tar.gz"), "w:gz") as tar:  # a made-up archive
        info = tarfile.TarInfo("DATOS.txt")
        info.size = 20
        tar.addfile(info, io.BytesIO(b"id_persona\tcuit\n1\t2\n"[:20]))
    main(["per-archive", "--archives", scratch, "--out", f"{scratch}/out"])
    archives = {n for n in os.listdir(scratch) if n.endswith(".tar.gz")}
    coverage = spark.read.parquet(f"{scratch}/out/reports/coverage").where("provincia = 'TOTAL'").collect()
    assert {r["archive"] for r in coverage} == archives and len(coverage) == len(archives)
    rows = run_reports_per_archive(spark, LandedDelivery(spark, f"{scratch}/out/landed"), f"{scratch}/again").collect()
    assert len(rows) == 4 * len(archives) == len({(r["archive"], r["report"]) for r in rows})
    assert {r["report"]: r["rows"] for r in rows if r["archive"] == "no_roster.tar.gz"} == {
        "multi_vehicle": 0, "multi_property": 0, "screening": 0, "coverage": 1}


def test_extracted_folders_read_like_archives(spark, tiny, scratch):
    rows = pq.read_table(f"{tiny}/delivery_lines.parquet").to_pylist()
    members = defaultdict(dict)
    for r in rows:
        if not r["is_dir"] and r["line_no"] is not None:
            members[(r["archive"], r["member"])][r["line_no"]] = r["line"]
    expected = []
    for (archive, member), lines in members.items():
        path = os.path.join(scratch, archive, member)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"\n".join(lines[k] for k in sorted(lines)) + b"\n")
        expected += [(archive, member, k, lines[k]) for k in sorted(lines)]
    got = read_extracted(spark, scratch).select("archive", "member", "line_no", "line").collect()
    norm = lambda rs: sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                              for r in rs), key=repr)
    assert norm(got) == norm(expected)


def test_key_list(spark, tiny, scratch):
    ids = pq.read_table(f"{tiny}/active_tax_ids.parquet").to_pylist()
    path = os.path.join(scratch, "cuits.txt")
    with open(path, "w") as f:
        f.write(" CUIT \tALTA\n")
        for r in ids:
            f.write(f"{r['cuit']}\t{r['alta'] or ''}\n")
        f.write("not-a-number\t202401\n")  # made-up bad line
    got = read_key_list(spark, path).collect()
    assert sorted(r["cuit"] for r in got if r["cuit"] is not None) == sorted(r["cuit"] for r in ids)
    assert sum(1 for r in got if r["cuit"] is None) == 1
