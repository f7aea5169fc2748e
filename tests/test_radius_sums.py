"""Sums within a radius against the pairs of the radius join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geohousing.operators import radius_sums
from geohousing.operators.radius_join import radius_join


@pytest.mark.parametrize("radius, broadcast", [(50, 500_000), (50, 0), (2, 500_000)])
def test_sums_equal_those_of_all_pairs(spark, monkeypatch, radius, broadcast):
    monkeypatch.setattr(radius_sums, "MAX_BROADCAST_CELLS", broadcast)
    rng = random.Random(7)
    centres = [(47.7, -3.4), (48.85, 2.35), (89.9, 0.0), (10.0, 179.99)]  # dense places, a pole, the antimeridian

    def near(spread):
        lat, lon = rng.choice(centres)
        return min(90.0, lat + rng.gauss(0, spread)), (lon + rng.gauss(0, spread) + 180) % 360 - 180

    places = [(*near(0.3), rng.choice(["a", "b", None]), 1 + rng.randrange(3), rng.random()) for _ in range(3000)] + [(None, 1.0, "a", 1, 1.0)]
    targets = [(i // 2, *near(0.3)) for i in range(120)] + [(999, float("nan"), 1.0)]
    p = spark.createDataFrame(places, "lat double, lon double, kind string, n long, v double")
    t = spark.createDataFrame(targets, "id int, tlat double, tlon double")
    at = {"left_lat": "lat", "left_lon": "lon", "right_lat": "tlat", "right_lon": "tlon"}
    got = radius_sums.sums_within_radius(p, t, radius, ["n", "v"], ["kind"], place_lat="lat", place_lon="lon", target_lat="tlat", target_lon="tlon")

    def totals(rows):
        return {(r.id, r.kind): (r.n, pytest.approx(r.v)) for r in rows.groupBy("id", "kind").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()}

    pairs = radius_join(p, t, radius, **at)
    assert totals(got) == totals(pairs) and pairs.count() > 0
    if radius == 50 and broadcast:
        assert got.count() < pairs.count() / 3  # far fewer rows than pairs


def test_several_radii_are_searched_together(spark):
    rng = random.Random(11)
    p = spark.createDataFrame([(47 + rng.random(), -3 + rng.random(), 1) for _ in range(2000)], "lat double, lon double, n long")
    t = spark.createDataFrame([(i, 47 + rng.random(), -3 + rng.random()) for i in range(40)], "id int, tlat double, tlon double")
    at = {"place_lat": "lat", "place_lon": "lon", "target_lat": "tlat", "target_lon": "tlon"}
    got = radius_sums.sums_within_radius(p, t, [2, 10, 50], ["n"], radius_col="km", **at)
    found = {(r.id, r.km): r.n for r in got.groupBy("id", "km").agg(F.sum("n").alias("n")).collect()}
    pairs = radius_join(p, t, 50, left_lat="lat", left_lon="lon", right_lat="tlat", right_lon="tlon").groupBy("id", "distance").count().collect()
    for km in (2, 10, 50):
        for i in range(40):
            assert found.get((i, km), 0) == sum(r["count"] for r in pairs if r.id == i and r.distance <= km)


def test_cells_of_each_size_are_met_twice_at_most(spark):
    p = spark.createDataFrame([(47.0, -3.0, 1)], "lat double, lon double, n long")
    t = spark.createDataFrame([(1, 47.0, -3.0)], "id int, tlat double, tlon double")
    got = radius_sums.sums_within_radius(p, t, 50, ["n"], place_lat="lat", place_lon="lon", target_lat="tlat", target_lon="tlon")
    sizes = 4  # of cells, from 25 km to 0.4 km
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2 * sizes + 1
