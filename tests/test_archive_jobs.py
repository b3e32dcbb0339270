"""Jobs over raw archives against plain Python, on delivered archives and some made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
import tarfile
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crossreg.catalog import COVERAGE_MEASURES, DATA_MEMBERS
from crossreg.operators.screening import FLAGS
from crossreg.operators.successive import RULE_TABLES, screening_changes, unpaired_rows
from crossreg.plans import archives as jobs
from crossreg.plans import kept, reports
from crossreg.plans.columns import land_column_types
from crossreg.plans.landing import read_landed
from crossreg.plans.runs import run_reports_per_archive
from crossreg.plans.successive import code_history, write_register_changes
from tests.brute_force_delivery import Delivery, code_tables, typed_rows, typed_value

ARCHIVE_SCHEMA = pa.schema([("archive", pa.string()), ("office", pa.string()), ("received_at", pa.timestamp("us")), ("content", pa.binary())])


def packed(members: dict[str, list[str]]) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name, lines in members.items():
            body = "".join(f"{line}\r\n" for line in lines).encode("cp1252")
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    return gzip.compress(out.getvalue())


def made_up() -> list[dict]:
    """Three deliveries of one office, the middle one without vehicles, and four that can't be read or hold nothing."""
    people = ["id_persona\tcuit", "1\t10", "2\t20", "3\t30"]
    vehicles = ["ID_PERSONA\tDOMINIO\tCOLOR\tCOLOR", *["1\tAA{0}\t{0}\t".format(i) for i in range(3)], "2\tZZ\t\t7"]
    first = packed({"DATOS.txt": people, "PADRON_AUTOMOTORES.txt": vehicles, "TCA_100.txt": ["C\tD", "A\tone", "A\tlater line", "B\tx", "\tnone"],
                    "FALLECIDOS.txt": ["ID_PERSONA\tFFALL", "3\t2020"], "B00.txt": ["id_persona\tcuit", "1\t10", "1\t10", "2\t20", "\t5"]})
    second = packed({"DATOS.txt": people[:3], "EMPLEO_DEPENDIENTE.txt": ["id_persona\tmonto", "2\t80000.5", "2\t1"], "TCA_100.txt": ["C\tD", "A\ttwo"]})
    third = packed({"DATOS.txt": ["id_persona", "2", "2"], "PADRON_AUTOMOTORES.txt": [
        "dominio\tid_persona\tcolor", *[f"AA{i}\t2\tred" for i in range(3)], "AA1\t1\t1"], "TCA_100.txt": ["C\tD", "A\tone"],
        "FALLECIDOS.txt": [], "EMPLEO_DEPENDIENTE.txt": ["id_persona\tmonto", "2\t80000.5"], "B00.txt": ["id_persona", "3"]})
    flipped = bytearray(first)
    flipped[len(first) // 2] ^= 4
    content = {"m1": first, "m2": second, "m3": third, "cut": second[:-9], "flipped": bytes(flipped), "absent": None, "without_members": packed({})}
    return [{"archive": f"{n}.tar.gz", "office": "made up", "received_at": dt.datetime(2018 + i // 2, 3, 1), "content": c}
            for i, (n, c) in enumerate(content.items())]


def lines_of(archive: dict) -> list[dict]:
    """The archive's lines as rows of the line table; nothing if it can't be read."""
    try:
        tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(archive["content"])))
        bodies = [(info, tar.extractfile(info).read() if info.isfile() else None) for info in tar]
    except Exception:
        return []
    rows = []
    for no, (info, body) in enumerate(bodies):
        lines = body.split(b"\n") if body else []
        lines = lines[:-1] if lines and lines[-1] == b"" else lines
        for line_no, line in enumerate(lines, 1) if lines else [(None, None)]:
            rows.append({"archive": archive["archive"], "received_at": archive["received_at"], "member_no": no, "member": info.name,
                         "is_dir": info.isdir(), "line_no": line_no, "line": line})
    return rows


class Case:
    def __init__(self, spark, small, folder):
        self.table = pq.read_table(f"{small}/delivery_archives.parquet").to_pylist() + made_up()
        pq.write_table(pa.Table.from_pylist(self.table, ARCHIVE_SCHEMA), f"{folder}/delivery_archives.parquet")
        unpacked = {a["archive"]: lines_of(a) for a in self.table}
        pq.write_table(pa.Table.from_pylist([r for rows in unpacked.values() for r in rows]), f"{folder}/delivery_lines.parquet")
        self.plain = Delivery(folder)
        self.damaged = {a for a, rows in unpacked.items() if not rows} - {"without_members.tar.gz"}
        self.received = {a["archive"]: (a["office"], a["received_at"]) for a in self.table if a["archive"] not in self.damaged}
        self.archives = spark.read.parquet(f"{folder}/delivery_archives.parquet")
        self.folder = folder
        self.landed = jobs.land_archives(spark, self.archives, f"{folder}/landed")
        self.rows = {m: defaultdict(list) for m in DATA_MEMBERS}
        for member, by_archive in self.rows.items():
            for r in typed_rows(self.plain, member):
                by_archive[r["archive"]].append(r)

    def chain(self, office, *tables):
        """The office's archives that hold all the tables, in order."""
        return sorted((a for a, (o, _) in self.received.items() if o == office and all(self.plain.route(a, t) is not None for t in tables)),
                      key=lambda a: (self.received[a][1], a))

    @property
    def offices(self):
        return {o for o, _ in self.received.values()}


@pytest.fixture(scope="module")
def case(spark, small, tmp_path_factory):
    return Case(spark, small, str(tmp_path_factory.mktemp("archives")))


def bag(rows):
    return sorted(map(tuple, rows), key=repr)


def test_damaged_archives_are_listed_and_others_land(spark, case):
    assert {"cut.tar.gz", "flipped.tar.gz", "absent.tar.gz"} < case.damaged and len(case.received) > 8
    listed = spark.read.parquet(f"{case.folder}/landed/{jobs.DAMAGED}").collect()
    assert {r.archive for r in listed} == case.damaged and len(listed) == len(case.damaged) and all(r.damage for r in listed)
    for member, spec in DATA_MEMBERS.items():
        landed = spark.read.parquet(f"{case.folder}/landed/{spec.dataset}").select("archive", "line_no", *spec.columns)
        assert bag(landed.collect()) == bag(tuple(r.values()) for rows in case.rows[member].values() for r in rows), member
    assert {r.archive for r in case.landed.archives.collect()} == set(case.received)


def test_reports_of_every_archive(spark, case):
    counts = run_reports_per_archive(spark, case.landed, f"{case.folder}/reports").collect()
    assert len(counts) == 4 * len(case.received)
    totals = spark.read.parquet(f"{case.folder}/reports/coverage").where("provincia = 'TOTAL'").collect()
    assert {r.archive for r in totals} == set(case.received) and len(totals) == len(case.received)
    people = {(r.archive, r.id_persona) for r in reports.membership_report(case.landed, by=("archive",)).collect()}
    assert people == {(a, r["id_persona"]) for a, rows in case.rows["B00"].items() for r in rows} - {("m1.tar.gz", None)}


def test_screening_changes(spark, case):
    screening = reports.screening_report(case.landed, by=("archive",))
    broken = defaultdict(set)
    for r in screening.collect():
        for f in FLAGS:
            if r[f] == "Si":
                broken[r.archive, f].add(r.id_persona)
    want = []
    for office in case.offices:
        for rule, table in RULE_TABLES.items():
            for before, after in pairwise(case.chain(office, "DATOS", table)):
                a, b = broken[before, rule], broken[after, rule]
                want += [(office, after, before, i, rule, "new" if i in b else "cleared") for i in a ^ b]
    got = bag(screening_changes(screening, jobs.found_tables(case.landed)).collect())
    assert got == bag(want)
    # the delivery in between has no vehicles, so it is passed over
    assert {("made up", "m3.tar.gz", "m1.tar.gz", i, "muebles", c) for i, c in ((1, "cleared"), (2, "new"))} <= set(got)


def test_register_changes(spark, case):
    want = Counter()
    for office in case.offices:
        for member, by_archive in case.rows.items():
            for before, after in pairwise(case.chain(office, member)):
                both = [set(case.plain.header(a, case.plain.route(a, member)) or []) for a in (before, after)]
                columns = [c for c in DATA_MEMBERS[member].columns if c in both[0] & both[1]]
                old, new = (Counter(tuple(r[c] for c in columns) + (r["id_persona"],) for r in by_archive[a]) for a in (before, after))
                for change, rows in (("added", new - old), ("removed", old - new)):
                    for row, n in rows.items():
                        want[office, member, after, before, row[-1], change] += n
    got = write_register_changes(spark, case.landed, f"{case.folder}/changes").collect()
    assert {(*r[:5], c): r[c] for r in got for c in ("added", "removed") if r[c]} == want and all(r.added + r.removed for r in got)
    rows = spark.read.parquet(f"{case.folder}/changes/vehicles")
    assert set(DATA_MEMBERS["PADRON_AUTOMOTORES"].columns) < set(rows.columns)
    assert rows.count() == sum(n for key, n in want.items() if key[1] == "PADRON_AUTOMOTORES")


def test_code_history(case):
    seen = defaultdict(dict)
    for archive, tabla, line_no, code, text in sorted(code_tables(case.plain), key=lambda r: r[2]):
        if code is not None:
            seen[tabla, code].setdefault(archive, text)
    want = []
    for (tabla, code), texts in seen.items():
        order = sorted(texts, key=lambda a: (case.received[a][1], a))
        runs = [list(run) for _, run in groupby(order, key=texts.get)]
        starts = [case.received[r[0]][1] for r in runs] + [None]
        want += [(tabla, code, texts[r[0]], r[0], starts[i], starts[i + 1], len(r)) for i, r in enumerate(runs)]
    got = code_history(case.landed).collect()
    assert bag(got) == bag(want)
    assert [r.descripcion for r in sorted(got, key=lambda r: r.valid_from) if r.codigo == "A"][:3] == ["one", "two", "one"]


def test_current_registers_from_one_run_and_from_two(spark, case):
    want = []
    for office in case.offices:
        for member in DATA_MEMBERS:
            for archive in case.chain(office, member)[-1:]:
                rows = case.rows[member][archive]
                want.append((office, member, archive, case.received[archive][1], len(rows), len({r["id_persona"] for r in rows} - {None})))
    once = kept.merge_current(spark, case.landed, f"{case.folder}/once")
    assert bag(once.collect()) == bag(want)
    # the later half first, then the earlier one
    late = F.crc32("archive") % 2 == 0
    for i, part in enumerate((case.archives.where(late), case.archives.where(~late))):
        landed = jobs.land_archives(spark, part, f"{case.folder}/half{i}")
        twice = kept.merge_current(spark, landed, f"{case.folder}/twice")
        kept.add_people(spark, case.archives if i else part, f"{case.folder}/people", f"{case.folder}/people{i}")
    assert bag(twice.collect()) == bag(want)
    for member in ("DATOS", "PADRON_AUTOMOTORES", "FALLECIDOS"):
        rows = [kept.read_current(spark, f"{case.folder}/{state}", member) for state in ("once", "twice")]
        assert bag(rows[0].select(sorted(rows[0].columns)).collect()) == bag(rows[1].select(sorted(rows[0].columns)).collect())
        assert rows[0].count() == sum(w[4] for w in want if w[1] == member)
    # the second run read only the archives that the first had not
    assert spark.read.parquet(f"{case.folder}/people1/_archives").count() < len(case.received)
    people_reached(spark, case, f"{case.folder}/people")


def test_current_rows_of_all_offices_share_files(spark, case):
    kept.merge_current(spark, case.landed, f"{case.folder}/shared")
    rows = spark.read.parquet(f"{case.folder}/shared/persons")
    assert rows.select("office").distinct().count() > 1
    assert rows.select("_metadata.file_path").distinct().count() == 1


def people_reached(spark, case, state):
    tables = {"pnc": "PNC", "jub_pen": "JUBILACIONES_PENSIONES", "empleo_dep": "EMPLEO_DEPENDIENTE", "asig_fam": "ASIGNACIONES",
              "fallecidos": "FALLECIDOS", "juridicas": "PERSONAS_JURIDICAS", "rubps": "RUBPS"}
    sets = defaultdict(list)
    for archive, (office, when) in case.received.items():
        for key in {(office, when.year), (office, None), (None, when.year), (None, None)}:
            sets[key].append(archive)

    def ids(member, archive):
        return {r["id_persona"] for r in case.rows[member][archive]} - {None}

    got = {(r.office, r.year): r for r in kept.count_people(spark, state).collect()}
    assert got.keys() == sets.keys()
    for key, archives in sets.items():
        assert got[key].archives == len(archives)
        for measure in COVERAGE_MEASURES:
            exact = len(set().union(*[ids("B00", a) & ids(tables.get(measure, "B00"), a) for a in archives]))
            assert abs(got[key][measure] - exact) <= max(2, 0.05 * exact), (key, measure)


def kind_of(value):
    if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", value) and -2**63 <= int(value.split(".")[0]) < 2**63:
        return "double" if "." in value else "bigint"
    return "date" if typed_value(value, "date") else "string"


def narrowest(kinds):
    return kinds.pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string" if kinds else None


def test_column_types(spark, case):
    values, every = defaultdict(list), set()
    for archive in case.received:
        for member in DATA_MEMBERS:
            no = case.plain.route(archive, member)
            every |= {(archive, member, c) for c in (case.plain.header(archive, no) or [] if no is not None else [])}
    for archive, member, _, column, value in case.plain.cells():
        if value is not None:
            values[archive, member, column].append(value)
    overall = defaultdict(set)
    for (_, member, column), own in values.items():
        overall[member, column] |= set(map(kind_of, own))
    want = [(a, m, c, c in DATA_MEMBERS[m].expected_header, len(values[a, m, c]), narrowest(set(map(kind_of, values[a, m, c]))),
             narrowest(set(overall[m, c]))) for a, m, c in every]
    lines, _ = jobs.unpacked_lines(case.archives, f"{case.folder}/types")
    got = land_column_types(spark, lines, f"{case.folder}/columns").collect()
    assert bag(got) == bag(want)
    types = {r.archive: (r.data_type, r.common_type) for r in got if r.column_name == "color"}
    assert types == {"m1.tar.gz": ("bigint", "string"), "m3.tar.gz": ("string", "string")}
    colors = spark.read.parquet(f"{case.folder}/columns/vehicles").where("color is not null")
    assert bag(colors.select("archive", "line_no", "color").collect()) == bag([
        *[("m1.tar.gz", i + 2, str(i)) for i in range(3)], ("m1.tar.gz", 5, "7"), *[("m3.tar.gz", i + 2, "red") for i in range(3)], ("m3.tar.gz", 5, "1")])


def test_compared_registries_are_not_copied_to_every_executor(spark, case):
    tables = {m: read_landed(spark, case.landed.out_root, m) for m in DATA_MEMBERS}
    rows = unpaired_rows(tables, case.landed.headers, jobs.found_tables(case.landed))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # the join with the chains is the topmost one
    assert re.search(r"\w+Join", plan).group() == "ShuffledHashJoin"
