"""Price index and distance effects against dense least squares over single rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from geohousing import jobs
from geohousing.functions.levels import MAIN_LEVELS
from geohousing.plans import price_effects as P
from geohousing.plans.sales_reports import repeat_sales_pairs

SALES = "id_parcelle string, id_mutation string, date_mutation timestamp, valeur_fonciere double, code_departement string"


def dense_index(pairs):
    """(month -> index, month -> pairs) of (month before, month after, log ratio) by a solver that sees every pair."""
    months = sorted({m for a, b, _ in pairs for m in (a, b)})
    linked, grown = {months[0]}, True
    while grown:
        grown = {m for a, b, _ in pairs if {a, b} & linked for m in (a, b)} - linked
        linked |= grown
    used = [(a, b, y) for a, b, y in pairs if a in linked]
    columns = sorted(linked)[1:]
    rows = np.array([[(m == b) - (m == a) for m in columns] for a, b, _ in used], float).reshape(len(used), len(columns))
    level = np.linalg.lstsq(rows, np.array([y for *_, y in used]), rcond=None)[0] if columns else []
    index = {months[0]: 100.0, **{m: 100 * math.exp(b) for m, b in zip(columns, level)}}
    return {m: (value, sum(m in (a, b) for a, b, _ in pairs)) for m, value in index.items()}


@pytest.mark.parametrize("folder", ["tables_medium", "tables_odd"])
def test_index_of_register(spark, folder, request):
    folder = request.getfixturevalue(folder)
    sales = jobs.table(spark, folder, jobs.SALES)
    departments = {}
    for parcel, department in sales.select("id_parcelle", "code_departement").collect():
        departments[parcel] = min(department, departments.get(parcel, department))
    by_department = {}
    for r in repeat_sales_pairs(sales).collect():
        if all(0 < v < math.inf for v in (r.valeur_avant, r.valeur_apres)):
            by_department.setdefault(departments[r.id_parcelle], []).append(
                (r.date_avant.date().replace(day=1), r.date_apres.date().replace(day=1), math.log(r.valeur_apres / r.valeur_avant)))
    want = {(d, m): x for d, pairs in by_department.items() for m, x in dense_index(pairs).items()}
    got = {(r.code_departement, r.mois): (r.indice, r.nb_paires) for r in jobs.repeat_sales_price_index(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == (pytest.approx(want[k][0], rel=1e-9), want[k][1]) for k in want)


def test_months_without_a_link_have_no_index(spark):
    def sale(parcel, month, value):
        return (parcel, f"{parcel}-{month}", dt.datetime(2019, month, 9), value, "56")

    rows = [sale("a", 1, 100.0), sale("a", 3, 110.0), sale("b", 3, 50.0), sale("b", 4, 60.0), sale("c", 6, 1.0), sale("c", 7, 9.0),
            sale("d", 2, 0.0), sale("d", 5, 10.0), sale("e", 2, float("nan")), sale("e", 5, 10.0)]
    sales = spark.createDataFrame(rows + rows[:3], SALES)
    got = sorted((r.mois.month, round(r.indice, 6), r.nb_paires) for r in P.repeat_sales_price_index(sales).collect())
    assert got == [(1, 100, 1), (3, 110, 2), (4, 132, 1)]
    assert P.repeat_sales_price_index(sales.limit(0)).collect() == []


def made_up_town(spark, effects, same_place=()):
    """Homes of three communes whose prices fall with the distance to schools; levels in ``same_place`` share their schools."""
    rng, schools, homes = random.Random(2), [], []
    for level in MAIN_LEVELS:
        places = [(47 + rng.random() / 3, -3 + rng.random() / 3) for _ in range(4)]
        schools += [(level, *p) for p in (schools and level in same_place and [s[1:] for s in schools if s[0] == same_place[0]] or places)]
    def km(lat1, lon1, lat2, lon2):
        a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    for i in range(400):
        place = (47 + rng.random() / 3, -3 + rng.random() / 3)
        near = [min(km(*place, *s[1:]) for s in schools if s[0] == level) for level in MAIN_LEVELS]
        price = math.exp(7 + i % 3 + sum(b * x for b, x in zip(effects, near)) + rng.gauss(0, 0.01))
        homes.append((*place, f"5600{i % 3}", "Maison", price, *near))
    frame = spark.createDataFrame([h[:5] for h in homes],
                                  "latitude_log double, longitude_log double, code_commune string, type_local string, prix_metre_carre double")
    return homes, frame, spark.createDataFrame(schools, "degre_etude string, latitude_ecole double, longitude_ecole double")


def test_effects_match_dense_least_squares(spark):
    homes, frame, schools = made_up_town(spark, [-0.02, 0.01, 0.0, -0.005])
    rows = np.array([[*(h[2] == c for c in ("56000", "56001", "56002")), *h[5:]] for h in homes], float)
    want = np.linalg.lstsq(rows, np.log([h[4] for h in homes]), rcond=None)[0][3:]
    got = {r.degre_etude: r for r in P.school_proximity_premium(frame, schools).collect()}
    assert [got[level].effet_par_km for level in MAIN_LEVELS] == pytest.approx(np.expm1(want), rel=1e-7)
    assert {r.nb_logements for r in got.values()} == {400}


def test_effects_that_nothing_tells_apart_are_null(spark):
    _, frame, schools = made_up_town(spark, [-0.02, 0.01, 0.0, -0.005], same_place=("MATERNELLE", "PRIMAIRE"))
    got = {r.degre_etude: r.effet_par_km for r in P.school_proximity_premium(frame, schools).collect()}
    assert got["MATERNELLE"] is None and got["PRIMAIRE"] is None and got["LYCEE"] == pytest.approx(-0.005, abs=1e-3)
    none = P.school_proximity_premium(frame.limit(0), schools).collect()
    assert [(r.effet_par_km, r.nb_logements) for r in none] == [(None, 0)] * 4


def test_effects_over_the_register(spark, tables_small):
    got = jobs.school_proximity_premium(spark, tables_small).collect()
    assert sorted(r.degre_etude for r in got) == sorted(MAIN_LEVELS) and all(abs(r.effet_par_km) < 1 for r in got)
