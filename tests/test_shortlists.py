"""New school sites and best-value communes against plain versions of both choices."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_over

from geohousing import jobs
from geohousing.plans import shortlists
from geohousing.sql_oracles import BEST_VALUE_COMMUNES, HOMES_AND_SCHOOLS_WITHIN_5_KM


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_new_school_sites(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duckdb_over(folder)
    total = jobs.cleaned_homes(spark, folder).select("latitude_log", "longitude_log").distinct().count()
    reach, served = {}, set()
    for lat, lon, code, level in con.sql(HOMES_AND_SCHOOLS_WITHIN_5_KM).fetchall():
        if level == "LYCEE":
            served.add((lat, lon))
        else:
            reach.setdefault(code, set()).add((lat, lon))
    want = []
    for rank in range(1, 21):
        code = min(reach, key=lambda c: (-len(reach[c] - served), c))
        gain = len(reach[code] - served)
        if not gain:
            break
        served |= reach[code]
        want.append((rank, code, gain, len(served) / total))
    assert want
    assert_same_rows(jobs.new_lycee_sites(spark, folder), want)


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_best_value_communes(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(jobs.best_value_communes(spark, folder), duckdb_over(folder).sql(BEST_VALUE_COMMUNES).fetchall())


def test_equal_communes_stay_and_missing_levels_do_not_count(spark):
    homes = spark.createDataFrame([("a", 10.0, 0.0, 0.0), ("b", 10.0, 0.0, 0.0), ("c", 11.0, 0.0, 0.0), ("d", 9.0, 0.0, 2.0)],
                                  "code_commune string, prix_metre_carre double, latitude_log double, longitude_log double")
    schools = spark.createDataFrame([("LYCEE", 0.0, 0.1, "x")], "degre_etude string, latitude_ecole double, longitude_ecole double, code_etablissement string")
    rows = shortlists.best_value_communes(homes, schools).collect()
    assert {r.code_commune for r in rows} == {"a", "b", "d"} and all(r.dist_college is None for r in rows)
    assert shortlists.new_school_sites(homes.limit(0), schools).count() == 0
    assert shortlists.best_value_communes(homes.limit(0), schools).count() == 0
