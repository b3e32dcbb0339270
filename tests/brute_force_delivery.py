"""A plain-Python reading of delivery lines, used as an independent check of the Spark ingest.

It walks every line in memory with the same rules the ingest states
(routing, Windows-1252 decoding, tab splitting, quotes, missing-value markers,
header binding, strict numbers), one line at a time.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

from crossreg.catalog import CODE_TABLES, DATA_MEMBERS, EXPECTED_MEMBERS, FIXED_WIDTHS, NULL_TOKENS


def cp1252(b: bytes) -> str:
    out = []
    for byte in b:
        try:
            out.append(bytes([byte]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(byte))
    return "".join(out)


def text_of(b: bytes) -> str:
    s = cp1252(b)
    return s[:-1] if s.endswith("\r") else s


def unquote(f: str) -> str:
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def null_token(f):
    return None if f == "" or f in NULL_TOKENS else f


def fields_of(b: bytes) -> list[str]:
    return [unquote(f) for f in text_of(b).split("\t")]


class Delivery:
    def __init__(self, root: str):
        self.rows = pq.read_table(f"{root}/delivery_lines.parquet").to_pylist()
        self.members = {}
        self.lines = defaultdict(list)
        for r in self.rows:
            self.members[(r["archive"], r["member_no"])] = (r["member"], r["is_dir"], r["received_at"])
            if r["line_no"] is not None:
                self.lines[(r["archive"], r["member_no"])].append((r["line_no"], r["line"]))
        self.archives = sorted({a for a, _ in self.members})

    def route(self, archive: str, table: str):
        cands = sorted(n for (a, n), (m, d, _) in self.members.items()
                       if a == archive and not d and table in m)
        return cands[0] if cands else None

    def present(self, archive, member_no):
        return sorted((n, b) for n, b in self.lines[(archive, member_no)] if b is not None)

    def decoded(self):
        return [(r["archive"], r["member"], r["line_no"], text_of(r["line"]))
                for r in self.rows if r["line"] is not None]

    def listing(self):
        out = []
        for (a, n), (m, d, rec) in self.members.items():
            count = sum(1 for r in self.rows if r["archive"] == a and r["member_no"] == n
                        and r["line_no"] is not None)
            out.append((a, rec, n, m, d, count))
        return out

    def header(self, archive, member_no):
        first = [b for n, b in self.present(archive, member_no) if n == 1]
        return None if not first else [f.strip().lower() for f in fields_of(first[0])]

    def data_lines(self, archive, table):
        """(line_no, header, fields) of every data line of the table's member."""
        n = self.route(archive, table)
        if n is None:
            return
        header = self.header(archive, n)
        for line_no, b in sorted(self.lines[(archive, n)], key=lambda x: x[0]):
            if line_no > 1:
                yield line_no, header, None if b is None else [null_token(f) for f in fields_of(b)]

    def manifest(self):
        out = []
        for a in self.archives:
            for t in EXPECTED_MEMBERS:
                n = self.route(a, t)
                member = None if n is None else self.members[(a, n)][0]
                lines = 0 if n is None else sum(1 for k, _ in self.lines[(a, n)] if k > 1)
                out.append((a, t, member, n is not None, lines))
        return out

    def cells(self):
        out = []
        for a in self.archives:
            for t in DATA_MEMBERS:
                for line_no, header, f in self.data_lines(a, t):
                    if well_formed(header, f):
                        out += [(a, t, line_no, h, v) for h, v in zip(header, f)]
        return out


def well_formed(header, fields) -> bool:
    return header is not None and fields is not None and len(fields) == len(header)


def typed_value(v, sql_type):
    if v is None or sql_type == "string":
        return v
    if sql_type == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    pattern = r"-?[0-9]+(\.[0-9]+)?" if sql_type == "double" else r"-?[0-9]+"
    if not re.fullmatch(pattern, v):
        return None
    if sql_type == "double":
        return float(v)
    n = int(v)
    limit = 2**31 if sql_type == "int" else 2**63
    return n if -limit <= n < limit else None


def typed_rows(d: Delivery, member: str, columns=None, types=None):
    spec = DATA_MEMBERS[member]
    columns = columns or spec.columns
    types = types or spec.types
    out = []
    for a in d.archives:
        for line_no, header, f in d.data_lines(a, member):
            if not well_formed(header, f):
                continue
            row = {"archive": a, "line_no": line_no}
            for c in columns:
                v = f[header.index(c)] if c in header else None
                row[c] = typed_value(v, types.get(c, "string"))
            out.append(row)
    return out


def malformed(d: Delivery):
    out = []
    for a in d.archives:
        for t, spec in DATA_MEMBERS.items():
            for line_no, header, f in d.data_lines(a, t):
                if not well_formed(header, f):
                    out.append((a, t, line_no, "field_count"))
                    continue
                for c in spec.numeric_columns:
                    if c in header:
                        v = f[header.index(c)]
                        if v is not None and typed_value(v, spec.type_of(c)) is None:
                            out.append((a, t, line_no, "bad_number"))
                            break
    return out


def header_drift(d: Delivery):
    out = []
    for a in d.archives:
        for t, spec in DATA_MEMBERS.items():
            n = d.route(a, t)
            if n is None or d.header(a, n) is None:
                continue
            header = d.header(a, n)
            catalog = spec.expected_header
            out += [(a, t, c, "missing") for c in dict.fromkeys(catalog) if c not in header]
            out += [(a, t, c, "extra") for c in dict.fromkeys(header) if c not in catalog]
    return out


def code_tables(d: Delivery):
    out = []
    for a in d.archives:
        for t in CODE_TABLES:
            n = d.route(a, t)
            if n is None:
                continue
            for line_no, b in d.present(a, n):
                if line_no > 1:
                    f = [null_token(x) for x in fields_of(b)]
                    out.append((a, t, line_no, f[0], f[1] if len(f) > 1 else None))
    return out


def headerless(d: Delivery, member="DATOS", width=8):
    out = []
    for a in d.archives:
        n = d.route(a, member)
        if n is None:
            continue
        for line_no, b in d.present(a, n):
            f = [null_token(x) for x in fields_of(b)]
            if len(f) == width:
                out.append((a, line_no, *f))
    return out


def fixed_width(root: str):
    out = []
    for r in pq.read_table(f"{root}/fixed_width_lines.parquet").to_pylist():
        s = cp1252(r["line"])
        if len(s) < sum(FIXED_WIDTHS):
            continue
        vals, pos = [], 0
        for w in FIXED_WIDTHS:
            v = s[pos:pos + w].strip(" ")
            vals.append(v or None)
            pos += w
        out.append((r["source_file"], r["line_no"], *vals))
    return out
