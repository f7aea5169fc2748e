"""CSV readers bind columns by header name, whatever their order."""

from __future__ import annotations

import os
import tempfile

import pytest
from geohousing.schemas import SCHOOL_COLUMNS
from geohousing.sources.tables import read_sales_csv, read_schools_csv


def test_school_csv_by_title_with_bom(spark):
    folder = tempfile.mkdtemp(prefix="schools-csv-")
    titles = [t for t, _, _ in SCHOOL_COLUMNS][::-1]  # reversed column order
    values = {"Code établissement": "0561234A", "Latitude": "47.5", "Longitude": "-3.0", "Code postal": "56000",
              "Code nature": "101", "Région": "Bretagne"}
    # made-up directory line
    with open(os.path.join(folder, "ecoles.csv"), "w", encoding="utf-8") as f:
        f.write("﻿" + ";".join(titles) + "\n")
        f.write(";".join(values.get(t, "") for t in titles) + "\n")
    row = read_schools_csv(spark, folder)[0].first()
    assert row.code_etablissement == "0561234A"
    assert row.latitude_ecole == 47.5 and row.code_postal_ecole == 56000 and row.code_nature_ecole == 101
    assert row.region == "Bretagne"


def test_sales_csv_bad_number_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="sales-csv-")
    # made-up register lines, columns in an unusual order
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as f:
        f.write("valeur_fonciere,id_mutation,latitude,longitude,date_mutation\n")
        f.write("200000.5,2019-1,47.5,-3.0,2019-03-05\n")
        f.write("abc,2019-2,,-3.0,2019-03-06\n")
    rows = {r.id_mutation: r for r in read_sales_csv(spark, folder).collect()}
    assert rows["2019-1"].valeur_fonciere == 200000.5 and rows["2019-1"].latitude_log == 47.5
    assert rows["2019-2"].valeur_fonciere is None and rows["2019-2"].latitude_log is None
    assert rows["2019-1"].date_mutation.day == 5
