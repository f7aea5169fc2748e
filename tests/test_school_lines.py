"""The raw school-line parser against Python's csv module, line by line."""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq
import pytest

from geohousing import jobs
from geohousing.schemas import SCHOOL_COLUMNS

NUMBER = re.compile(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")


def _expected(path):
    lines = pq.read_table(path).to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(r)
    rows, rejected = [], set()
    for name, rs in files.items():
        rs.sort(key=lambda r: r["line_no"])
        clean = [(r["line_no"], r["line"].removeprefix("﻿").removesuffix("\r")) for r in rs]
        header = clean[0][1]
        titles = [t.strip() for t in header.split(";")]
        for no, text in clean:
            if text == header or text == "":
                continue
            fields = next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True, strict=True))
            quoted_ok = re.fullmatch(r'(?:"(?:[^"]|"")*"|[^;"]*)(?:;(?:"(?:[^"]|"")*"|[^;"]*))*', text)
            if len(fields) != 32 or not quoted_ok:
                rejected.add((name, no))
                continue
            values = {}
            bad = False
            for title, col, dtype in SCHOOL_COLUMNS:
                v = fields[titles.index(title)] if title in titles else ""
                v = None if v == "" else v
                if v is not None and dtype.simpleString() != "string":
                    pattern = INTEGER if dtype.simpleString() == "int" else NUMBER
                    if not pattern.match(v):
                        bad = True
                    v = int(v) if dtype.simpleString() == "int" and not bad else (float(v) if not bad else None)
                values[col] = v
            if bad:
                rejected.add((name, no))
            else:
                rows.append(tuple(values[c] for _, c, _ in SCHOOL_COLUMNS))
    return rows, rejected


# made-up names and codes that hold what separates fields, lines and quotes elsewhere
ODD_NAMES = ['Ecole "A"; nord', "Ecole du port\\", "Ecole\u2028haute\x85basse", "Ecole\rdu lac", "fin\u2028", ";", '"']


def _file_of(values, titles=None):
    """Text of a school file with one line for each of ``values`` (column to text)."""
    titles = titles or {name: title for title, name, _ in SCHOOL_COLUMNS}
    lines = ["﻿" + ";".join(titles.values())]
    for row in values:
        lines.append(";".join('"' + row[c].replace('"', '""') + '"' if c in row else "" for c in titles))
    return "\n".join(lines) + "\n"


def _lines_of(spark, text):
    return spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(text.split("\n"), 1)], "file_name string, line_no long, line string")


def _plain_type(values):
    if not values:
        return "string"
    if all(INTEGER.match(v) for v in values):
        widest = max(abs(int(v) + (int(v) < 0)) for v in values)
        return "int" if widest < 2 ** 31 else "bigint" if widest < 2 ** 63 else "double"
    return "double" if all(re.fullmatch(r"[+-]?\d+(\.\d*)?([eE][+-]?\d+)?", v) for v in values) else "string"


def test_inferred_types_match_a_plain_loop(spark, tables_medium):
    by_file = {}
    for r in sorted(spark.read.parquet(f"{tables_medium}/ecoles_csv.parquet").collect(), key=lambda r: r.line_no):
        by_file.setdefault(r.file_name, []).append(r.line.removeprefix("﻿").removesuffix("\r"))
    want = set()
    for name, (header, *lines) in by_file.items():
        rows = [f for f in (next(csv.reader([line], delimiter=";")) for line in lines if line not in ("", header)) if len(f) == 32]
        for i, title in enumerate(header.split(";")):
            filled = [f[i] for f in rows if f[i]]
            want.add((name, title, _plain_type(filled), len(filled), len(rows) - len(filled)))
    assert {tuple(r) for r in jobs.infer_school_column_types(spark, tables_medium).collect()} == want
