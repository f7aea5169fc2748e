"""Scalar expressions: distances with known values, school levels, text normalisation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geohousing.functions.geo import distance_km_rounded
from geohousing.functions.levels import LEVEL_CODES, school_level


@pytest.mark.parametrize("a,b,km", [
    ((0.0, 179.9), (0.0, -179.9), 22),    # antimeridian
    ((89.9, 0.0), (89.9, 180.0), 22),     # across the pole
    ((60.0, 0.0), (60.0, 1.0), 56),       # swapped arguments would give 111
    ((0.0, 0.0), (0.0, 180.0), 20015),    # antipodes
    ((47.5, -3.0), (47.954, -3.0), 50),   # 50.48 km rounds to 50
    ((47.5, -3.0), (47.045, -3.0), 51),   # 50.59 km rounds to 51
])
def test_distance(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "a double, b double, c double, d double")
    assert df.select(distance_km_rounded("a", "b", "c", "d")).first()[0] == km


def test_distance_null(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(distance_km_rounded("a", "b", "c", "d")).first()[0] is None


def test_all_level_codes(spark):
    rows = [(c,) for codes in LEVEL_CODES.values() for c in codes] + [(800,), (None,)]
    df = spark.createDataFrame(rows, "code_nature_ecole int").select("code_nature_ecole", school_level())
    got = {r[0]: r[1] for r in df.collect()}
    for level, codes in LEVEL_CODES.items():
        assert all(got[c] == level for c in codes)
    assert got[800] == "null" and got[None] == "null"
    assert sum(len(v) for v in LEVEL_CODES.values()) == 31
