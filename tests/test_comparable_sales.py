"""Comparable sales against all pairs, where many sales share one area and others have none alike."""

from __future__ import annotations

import random

import pytest

from geohousing.operators import radius_join as join
from geohousing.plans import spatial_reports


@pytest.mark.parametrize("broadcast_rows", [join.DEFAULT_MAX_BROADCAST_ROWS, 1])
def test_ranks_equal_those_of_all_pairs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(join, "DEFAULT_MAX_BROADCAST_ROWS", broadcast_rows)
    listed = []
    monkeypatch.setattr(spatial_reports, "radius_join", lambda *args, **options: listed.append(join.radius_join(*args, **options)) or listed[-1])
    rng = random.Random(5)
    homes = [(f"m{i // 2}", f"p{i}", rng.choice(["Maison", "Appartement"]), rng.choice([40, 40, 40, 41, 44, 60, 90, 300, 5000]), float(i), 47.7, -3.4 + i % 4 * 0.006)
             for i in range(240)] + [("far", "p", "Maison", 40, 1.0, 10.0, 10.0)]
    df = spark.createDataFrame(homes + homes[:5], "id_mutation string, id_parcelle string, type_local string, surface_fonciere int, prix_metre_carre double, "
                                                  "latitude_log double, longitude_log double")
    want = []
    for s in homes:  # at this latitude 0.012 degrees of longitude are 0.9 km, 0.018 are 1.3 km
        near = [(abs(c[3] - s[3]), c) for c in homes if c[0] != s[0] and c[2] == s[2] and c[5] == s[5] and abs(c[6] - s[6]) < 0.015]
        for apart, c in near:
            rank = 1 + sum(other < apart for other, _ in near)
            if rank <= 5:
                want.append((s[0], s[1], c[0], c[1], apart, rank, c[4]))
    got = [tuple(row) for row in spatial_reports.comparable_sales(df).collect()]
    assert sorted(got) == sorted(want)
    assert listed[-1].count() < 1.1 * len(want)  # the pairs that are listed are those of the result, but for homes of one sale
