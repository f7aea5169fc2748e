"""Nearest targets at any distance against all distances, on scattered points with dense spots."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geohousing.functions.geo import haversine_km
from geohousing.operators import nearest as N

PLACES = {"loc_lat": "a", "loc_lon": "b", "target_lat": "c", "target_lon": "d"}


def points(rng, n):
    """Over the whole sphere, its poles and the date line, and around two towns."""
    towns = [(48.0, -4.0), (16.2, -61.5)]
    rows = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0)]
    for _ in range(n):
        lat, lon = rng.choice(towns)
        rows.append((rng.uniform(-90, 90), rng.uniform(-180, 180)) if rng.random() < 0.4 else (lat + rng.gauss(0, 0.5), lon + rng.gauss(0, 0.5)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    locations = spark.createDataFrame([*points(rng, 120), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    targets = [(i, rng.choice("xxxy"), *p) for i, p in enumerate(points(rng, 150))]
    targets += [(1000 + i, *t[1:]) for i, t in enumerate(targets[:20])] + [(9999, "z", 10.0, 10.0), (9998, "x", None, 1.0)]
    return locations, spark.createDataFrame(targets, "id int, kind string, c double, d double")


def all_distances(tables):
    locations, targets = tables
    every = locations.where("a IS NOT NULL AND NOT isnan(a)").crossJoin(targets.where("c IS NOT NULL"))
    return every.withColumn("km", haversine_km("a", "b", "c", "d")).collect()


@pytest.mark.parametrize("radii", [(float("inf"),), N.RADII_KM])
@pytest.mark.parametrize("k", [1, 4, 500])
def test_k_nearest(tables, radii, k):
    by_place = defaultdict(list)
    for r in all_distances(tables):
        by_place[r.a, r.b].append((r.km, r.id))
    want = {(*place, id_) for place, found in by_place.items() for km, id_ in found if sum(other < km for other, _ in found) < k}
    got = N.k_nearest(*tables, k, radii=radii, **PLACES).collect()
    assert len(got) == len(want) and {(r.a, r.b, r.id) for r in got} == want


@pytest.mark.parametrize("radii", [(float("inf"),), N.RADII_KM])
def test_nearest_distance_by_group(tables, radii):
    want = {}
    for r in all_distances(tables):
        want[r.a, r.b, r.kind] = min(r.km, want.get((r.a, r.b, r.kind), 1e9))
    got = N.nearest_distance_by_group(*tables, "kind", ["x", "y", "z", "none"], radii=radii, **PLACES).collect()
    assert {(r.a, r.b, r.kind): r.distance_km for r in got} == pytest.approx(want) and len(got) == len(want)


def test_remote_places_meet_few_targets(spark):
    """A thousand homes an ocean away from a country full of schools."""
    homes = spark.range(1000).select((F.lit(16.2) + F.rand(1) / 10).alias("a"), (F.lit(-61.5) + F.rand(2) / 10).alias("b"))
    schools = spark.range(5000).select((F.lit(43.0) + F.rand(3) * 7).alias("c"), (F.rand(4) * 11 - 4).alias("d"))
    met = N.nearest_candidates(homes, schools, 1, left_lat="a", left_lon="b", right_lat="c", right_lon="d", distance_col="km")
    assert 1000 <= met.count() < 1000 * 250


def test_homes_of_a_dense_place_meet_few_targets(spark):
    """Two thousand homes in a town with a thousand schools compare only those that may be their nearest."""
    homes = spark.range(2000).select((F.lit(48.0) + F.rand(1) / 500).alias("a"), (F.lit(2.0) + F.rand(2) / 500).alias("b"))
    schools = spark.range(1000).select((F.lit(47.97) + F.rand(3) * 0.06).alias("c"), (F.lit(1.96) + F.rand(4) * 0.08).alias("d"))
    met, rest = N._met_together(homes, schools, 1, N.RADII_KM, left_lat="a", left_lon="b", right_lat="c", right_lon="d")
    assert rest is None and met.count() == 2000
    assert met.agg(F.avg(F.size("_met"))).first()[0] < 100


def test_nearest_targets_by_rounded_distance(tables):
    by_place = defaultdict(list)
    for r in all_distances(tables):
        by_place[r.a, r.b, r.kind].append((round(r.km), r.id))
    want = {(*place, km, id_) for place, found in by_place.items() for km, id_ in found if km == min(found)[0] and km <= 50 and place[2] in "xy"}
    got = N.nearest_targets_by_group(*tables, "kind", ["x", "y"], radii=(5.0, 25.0, 50.0), **PLACES).collect()
    assert len(got) == len(want) and {(r.a, r.b, r.kind, r.distance, r.id) for r in got} == want
