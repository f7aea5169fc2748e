"""Medians within a radius against the values of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from geohousing.operators import radius_medians
from geohousing.operators.radius_join import radius_join


def test_medians_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    met = []

    def noted(*args, **options):
        met.append(radius_join(*args, **options))
        return met[-1]

    monkeypatch.setattr(radius_medians, "radius_join", noted)
    values = [None, float("nan"), 0.0, -5.0, 7.0, 7.0]
    places = [(47.7 + rng.gauss(0, 0.05), -3.4 + rng.gauss(0, 0.05), rng.choice(values) if i % 9 == 0 else rng.lognormvariate(8, 1), rng.choice(["a", "b", None]))
              for i in range(2000)] + [(None, 1.0, 3.0, "a"), (10.0, 10.0, None, "a"), (20.0, 20.0, 1.0, "a"), (20.0, 20.0, 9000.0, "b")]
    targets = [(i // 2, 47.7 + rng.gauss(0, 0.05), -3.4 + rng.gauss(0, 0.05)) for i in range(40)] + [(90, 10.0, 10.0), (91, 20.0, 20.0), (92, None, 1.0)]
    p = spark.createDataFrame(places, "lat double, lon double, v double, kind string")
    t = spark.createDataFrame(targets, "id int, tlat double, tlon double")
    got = radius_medians.medians_within_radius(p, t, "v", 5, place_lat="lat", place_lon="lon", target_lat="tlat", target_lon="tlon",
                                               counts={"of_a": F.col("kind") == "a"}).collect()

    near, pairs = defaultdict(list), 0
    for r in radius_join(p, t, 5, left_lat="lat", left_lon="lon", right_lat="tlat", right_lon="tlon").collect():
        pairs += 1
        if r.v is not None and r.v == r.v:
            near[r.id, r.tlat, r.tlon].append((r.v, r.kind == "a"))
    assert {(r.id, r.tlat, r.tlon): (r.n, r.of_a, (r.low + r.high) / 2) for r in got} == {
        target: (len(found), sum(a for _, a in found), pytest.approx(median(v for v, _ in found))) for target, found in near.items()}
    assert len(got) == 41
    assert sum(rows.count() for rows in met) < pairs / 5  # most places never meet a target one by one
