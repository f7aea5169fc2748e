"""The grid radius join against brute force over all pairs, on points gathered near
the poles, across the antimeridian and in a dense patch, with repeated rows."""

from __future__ import annotations

import math
import random

import pytest

from geohousing.operators import radius_join as radius
from geohousing.operators.radius_join import radius_join

R = 6371.0


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def _points(seed: int, n: int):
    rnd = random.Random(seed)
    centres = [(89.95, 0.0), (-89.9, 40.0), (0.0, 179.95), (10.0, -179.9), (47.7, -3.2), (16.2, -61.5)]
    pts = []
    for i in range(n):
        lat0, lon0 = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.6, 0.6)))
        lon = ((lon0 + rnd.uniform(-0.8, 0.8) + 180.0) % 360.0) - 180.0
        pts.append((round(lat, 5), round(lon, 5)))
    pts += pts[:5]  # repeated rows keep their multiplicity
    return pts


def _brute(left, right, radius, rounded):
    out = []
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            d = _haversine(a, b)
            if (round(d) if rounded else d) <= radius:
                out.append((i, j))
    return sorted(out)


@pytest.mark.parametrize("radius,rounded", [(0, True), (5, True), (50, True), (2000, True), (0.3, False), (25, False)])
@pytest.mark.parametrize("broadcast", [True, False])
def test_matches_brute_force(spark, radius, rounded, broadcast):
    left = _points(1, 300)
    right = _points(2, 120)
    ldf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(left)], "li int, la double, lo double")
    rdf = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(right)], "rj int, ra double, ro double")
    pairs = radius_join(ldf, rdf, radius, left_lat="la", left_lon="lo", right_lat="ra", right_lon="ro",
                        rounded=rounded, broadcast=broadcast)
    got = sorted((r.li, r.rj) for r in pairs.select("li", "rj").collect())
    assert got == _brute(left, right, radius, rounded)


def test_semi_and_anti_partition_the_left_side(spark):
    left = _points(3, 200) + [(None, 1.0), (float("nan"), 2.0)]  # made-up unlocated rows
    right = _points(4, 40)
    ldf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(left)], "li int, la double, lo double")
    rdf = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(right)], "rj int, ra double, ro double")
    kw = dict(left_lat="la", left_lon="lo", right_lat="ra", right_lon="ro")
    semi = {r.li for r in radius_join(ldf, rdf, 10, how="left_semi", **kw).collect()}
    anti = {r.li for r in radius_join(ldf, rdf, 10, how="left_anti", **kw).collect()}
    located = [p for p in left if p[0] is not None and not math.isnan(p[0])]
    want = {i for i, a in enumerate(left) if a in located and any(round(_haversine(a, b)) <= 10 for b in right)}
    assert semi == want
    assert anti == set(range(len(left))) - want


def test_empty_inputs(spark):
    ldf = spark.createDataFrame([], "li int, la double, lo double")
    rdf = spark.createDataFrame([(1, 47.0, -3.0)], "rj int, ra double, ro double")
    assert radius_join(ldf, rdf, 50, left_lat="la", left_lon="lo", right_lat="ra", right_lon="ro").count() == 0
    assert radius_join(rdf.toDF("li", "la", "lo"), ldf.toDF("rj", "ra", "ro"), 50, left_lat="la", left_lon="lo",
                       right_lat="ra", right_lon="ro").count() == 0


def test_plan_has_no_python_and_no_nested_loop(spark, tables_small):
    from geohousing import jobs
    from geohousing.plans.pairs import home_school_pairs

    plan = home_school_pairs(jobs.cleaned_homes(spark, tables_small),
                             jobs.cleaned_schools(spark, tables_small))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_hot_cubes_are_split_by_their_counted_pairs(spark):
    """No task's share of the candidate pairs is far above a fair one, and every pair still meets once."""
    left = spark.range(20_000).selectExpr("id", "CASE WHEN id < 15000 THEN 1 ELSE id % 500 END AS _cell")
    right = spark.range(2_000).selectExpr("id AS rid", "CASE WHEN id < 200 THEN 1 ELSE id % 500 END AS _rcell")
    left_s, right_s = radius._salt_hot_cells(left, right)
    pairs = left_s.join(right_s, (left_s._cell == right_s._rcell) & (left_s._salt == right_s._rsalt))
    total = left.join(right, left._cell == right._rcell).count()
    assert pairs.count() == pairs.select("id", "rid").distinct().count() == total
    assert pairs.groupBy("_cell", "_salt").count().agg({"count": "max"}).first()[0] < 1.5 * total / radius.work_parallelism(left)
