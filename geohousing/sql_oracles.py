"""Plain SQL statements of what the jobs compute, for checking them independently.

Each statement runs in DuckDB over the input tables registered as views under
their names (``mutations``, ``etablissements``, ...). They use a plain cross join
where the jobs use the grid radius join, so the two share no spatial logic.
Distances are rounded half to even with ``round_even``.
"""

from __future__ import annotations

from geohousing.functions.levels import level_sql_case


def _located(lat: str, lon: str) -> str:
    return f"{lat} IS NOT NULL AND NOT isnan({lat}) AND {lon} IS NOT NULL AND NOT isnan({lon})"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(greatest(0.0, 1 - {a}))))"


def _rounded(expr: str) -> str:
    return f"CAST(round_even({expr}, 0) AS INTEGER)"


# Cleaned homes: houses and flats with a built area of at least 9 m², a value and a location.
CLEAN_HOMES_CTE = f"""
clean_homes AS (
  SELECT id_parcelle, longitude AS longitude_log, latitude AS latitude_log, type_local,
         adresse_numero, adresse_suffixe, adresse_nom_voie, code_postal, nom_commune, valeur_fonciere,
         CAST(greatest(surface_reelle_bati, coalesce(surface_terrain, 0)) AS INTEGER) AS surface_fonciere,
         valeur_fonciere / greatest(surface_reelle_bati, coalesce(surface_terrain, 0)) AS prix_metre_carre,
         code_commune, code_departement, id_mutation, date_mutation
  FROM mutations
  WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati >= 9
    AND valeur_fonciere IS NOT NULL AND NOT isnan(valeur_fonciere)
    AND {_located('latitude', 'longitude')}
)"""

# Cleaned schools: located schools with their level.
CLEAN_SCHOOLS_CTE = f"""
clean_schools AS (
  SELECT code_etablissement, appellation_officielle, code_postal_ecole, secteur_public_prive,
         {level_sql_case('code_nature_ecole')} AS degre_etude, longitude_ecole, latitude_ecole,
         region, code_departement
  FROM etablissements
  WHERE {_located('latitude_ecole', 'longitude_ecole')}
)"""

HOME_COLS = ("id_parcelle, type_local, adresse_numero, adresse_suffixe, adresse_nom_voie, code_postal, "
             "nom_commune, valeur_fonciere, surface_fonciere, prix_metre_carre")
SCHOOL_COLS = "code_etablissement, appellation_officielle, code_postal_ecole, secteur_public_prive, degre_etude"


def _pairs_cte(name: str, homes_where: str, schools_where: str, radius: int = 50) -> str:
    dist = _rounded(_haversine("h.latitude_log", "h.longitude_log", "s.latitude_ecole", "s.longitude_ecole"))
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT h.*, s.code_etablissement, s.appellation_officielle, s.code_postal_ecole, s.secteur_public_prive,
           s.degre_etude, s.latitude_ecole, s.longitude_ecole, {dist} AS distance
    FROM (SELECT * FROM clean_homes WHERE {homes_where}) h, (SELECT * FROM clean_schools WHERE {schools_where}) s
  ) WHERE distance <= {radius}
)"""


POSTAL_HOMES = "code_postal BETWEEN 56000 AND 56999"
POSTAL_SCHOOLS = "code_postal_ecole BETWEEN 56000 AND 56999"

PAIRS_CTE = _pairs_cte("pairs", POSTAL_HOMES, POSTAL_SCHOOLS)

CLEAN_SCHOOLS = f"""WITH {CLEAN_SCHOOLS_CTE.strip()}
SELECT code_etablissement, appellation_officielle, code_postal_ecole, secteur_public_prive, degre_etude,
       longitude_ecole, latitude_ecole FROM clean_schools"""

CLEAN_SCHOOLS_REGION = CLEAN_SCHOOLS + " WHERE region = 'Pays d''Armor'"

CLEAN_HOMES = f"""WITH {CLEAN_HOMES_CTE.strip()}
SELECT id_parcelle, longitude_log, latitude_log, type_local, adresse_numero, adresse_suffixe, adresse_nom_voie,
       code_postal, nom_commune, valeur_fonciere, surface_fonciere, prix_metre_carre FROM clean_homes"""

HOME_SCHOOL_PAIRS = f"""WITH {CLEAN_HOMES_CTE.strip()}, {CLEAN_SCHOOLS_CTE.strip()}, {PAIRS_CTE.strip()}
SELECT {HOME_COLS}, {SCHOOL_COLS}, distance FROM pairs"""


def school_area_prices_in(postal_range: tuple[int, int], radius: int) -> str:
    """Mean price within ``radius`` km of each school, homes and schools both of ``postal_range``."""
    homes, schools = (f"{c} BETWEEN {postal_range[0]} AND {postal_range[1]}" for c in ("code_postal", "code_postal_ecole"))
    return f"""WITH {CLEAN_HOMES_CTE.strip()}, {CLEAN_SCHOOLS_CTE.strip()}, {_pairs_cte("pairs", homes, schools, radius).strip()},
means AS (SELECT code_etablissement, avg(prix_metre_carre) AS moyenne_tarifs FROM pairs GROUP BY code_etablissement)
SELECT m.code_etablissement, m.moyenne_tarifs, s.appellation_officielle, s.code_postal_ecole,
       s.secteur_public_prive, s.degre_etude, s.longitude_ecole, s.latitude_ecole
FROM means m JOIN (SELECT * FROM clean_schools WHERE {schools}) s USING (code_etablissement)"""


SCHOOL_AREA_PRICES = school_area_prices_in((56000, 56999), 50)

SCHOOL_AREA_PRICES_REGION = SCHOOL_AREA_PRICES.replace(
    f"FROM clean_schools WHERE {POSTAL_SCHOOLS}",
    f"FROM clean_schools WHERE {POSTAL_SCHOOLS} AND region = 'Pays d''Armor'")


def _nearest_sql(levels: list[str]) -> str:
    level_list = ", ".join(f"'{level}'" for level in levels)
    return f"""WITH {CLEAN_HOMES_CTE.strip()}, {CLEAN_SCHOOLS_CTE.strip()}, {PAIRS_CTE.strip()},
lv AS (SELECT *, min(distance) OVER (PARTITION BY latitude_log, longitude_log, degre_etude) AS dmin
       FROM pairs WHERE degre_etude IN ({level_list}))
SELECT {HOME_COLS}, {SCHOOL_COLS}, distance FROM lv WHERE distance = dmin"""


NEAREST_COLLEGE = _nearest_sql(["COLLEGE"])
NEAREST_MAIN_LEVELS = _nearest_sql(["MATERNELLE", "PRIMAIRE", "COLLEGE", "LYCEE"])

NATIONWIDE_PAIRS_CTE = _pairs_cte("pairs", "TRUE", "TRUE")

HOME_SCHOOL_PAIRS_NATIONWIDE = f"""WITH {CLEAN_HOMES_CTE.strip()}, {CLEAN_SCHOOLS_CTE.strip()}, {NATIONWIDE_PAIRS_CTE.strip()}
SELECT {HOME_COLS}, {SCHOOL_COLS}, distance FROM pairs"""

SCHOOL_AREA_PRICES_NATIONWIDE = f"""WITH {CLEAN_HOMES_CTE.strip()}, {CLEAN_SCHOOLS_CTE.strip()}, {NATIONWIDE_PAIRS_CTE.strip()},
means AS (SELECT code_etablissement, avg(prix_metre_carre) AS moyenne_tarifs, count(*) AS nb_ventes
          FROM pairs GROUP BY code_etablissement)
SELECT m.code_etablissement, m.moyenne_tarifs, m.nb_ventes, s.appellation_officielle, s.code_postal_ecole,
       s.secteur_public_prive, s.degre_etude, s.longitude_ecole, s.latitude_ecole
FROM means m JOIN clean_schools s USING (code_etablissement)"""

# Query name -> SQL of its result.
ORACLE_SQL: dict[str, str] = {
    "clean_schools": CLEAN_SCHOOLS,
    "clean_schools_region": CLEAN_SCHOOLS_REGION,
    "clean_homes": CLEAN_HOMES,
    "home_school_pairs": HOME_SCHOOL_PAIRS,
    "school_area_prices": SCHOOL_AREA_PRICES,
    "run_full_job": SCHOOL_AREA_PRICES,
    "run_region_job": SCHOOL_AREA_PRICES_REGION,
    "nearest_school_by_level": NEAREST_COLLEGE,
    "nearest_schools_all_levels": NEAREST_MAIN_LEVELS,
    "home_school_pairs_nationwide": HOME_SCHOOL_PAIRS_NATIONWIDE,
    "school_area_prices_nationwide": SCHOOL_AREA_PRICES_NATIONWIDE,
}


# --- spatial reports ------------------------------------------------------------------

def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(c.strip() for c in ctes)


_BASE = (CLEAN_HOMES_CTE, CLEAN_SCHOOLS_CTE)
_ROUNDED_HS = _rounded(_haversine("h.latitude_log", "h.longitude_log", "s.latitude_ecole", "s.longitude_ecole"))
_RAW_HS = _haversine("h.latitude_log", "h.longitude_log", "s.latitude_ecole", "s.longitude_ecole")

SCHOOL_PRICES_BY_RADIUS = f"""{_with(*_BASE)},
p AS (SELECT s.code_etablissement, h.prix_metre_carre, {_ROUNDED_HS} AS d FROM clean_homes h, clean_schools s),
r AS (SELECT unnest([2, 5, 10, 20, 50]) AS rayon_km)
SELECT code_etablissement, rayon_km, avg(prix_metre_carre), count(*)
FROM p JOIN r ON p.d <= r.rayon_km GROUP BY code_etablissement, rayon_km"""

NEAREST_SCHOOL_DISTANCES_WIDE = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
m AS (SELECT h.latitude_log, h.longitude_log, s.degre_etude, min({_ROUNDED_HS}) AS d
      FROM l h, clean_schools s WHERE s.degre_etude <> 'null' GROUP BY ALL)
SELECT l.latitude_log, l.longitude_log,
  (SELECT d FROM m WHERE m.latitude_log = l.latitude_log AND m.longitude_log = l.longitude_log AND degre_etude = 'MATERNELLE'),
  (SELECT d FROM m WHERE m.latitude_log = l.latitude_log AND m.longitude_log = l.longitude_log AND degre_etude = 'PRIMAIRE'),
  (SELECT d FROM m WHERE m.latitude_log = l.latitude_log AND m.longitude_log = l.longitude_log AND degre_etude = 'COLLEGE'),
  (SELECT d FROM m WHERE m.latitude_log = l.latitude_log AND m.longitude_log = l.longitude_log AND degre_etude = 'LYCEE'),
  (SELECT d FROM m WHERE m.latitude_log = l.latitude_log AND m.longitude_log = l.longitude_log AND degre_etude = 'SPECIAL')
FROM l"""

HOMES_WITHOUT_SCHOOL_NEARBY = f"""{_with(*_BASE)}
SELECT id_parcelle, longitude_log, latitude_log, type_local, adresse_numero, adresse_suffixe, adresse_nom_voie,
       code_postal, nom_commune, valeur_fonciere, surface_fonciere, prix_metre_carre
FROM clean_homes h WHERE NOT EXISTS (SELECT 1 FROM clean_schools s WHERE {_ROUNDED_HS} <= 10)"""

SCHOOLS_WITHOUT_NEARBY_SALES = f"""{_with(*_BASE)}
SELECT code_etablissement, appellation_officielle, code_postal_ecole, secteur_public_prive, degre_etude,
       longitude_ecole, latitude_ecole
FROM clean_schools s WHERE NOT EXISTS (SELECT 1 FROM clean_homes h WHERE {_ROUNDED_HS} <= 50)"""

K_NEAREST_SCHOOLS = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
t AS (SELECT DISTINCT code_etablissement, latitude_ecole, longitude_ecole FROM clean_schools),
p AS (SELECT h.latitude_log, h.longitude_log, s.code_etablissement, s.latitude_ecole, s.longitude_ecole,
             {_RAW_HS} AS distance_km FROM l h, t s),
r AS (SELECT *, rank() OVER (PARTITION BY latitude_log, longitude_log ORDER BY distance_km) AS rang FROM p)
SELECT latitude_log, longitude_log, code_etablissement, latitude_ecole, longitude_ecole, distance_km,
       CAST(rang AS INTEGER) FROM r WHERE rang <= 3"""

SCHOOL_COUNTS_NEAR_HOME = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes)
SELECT h.latitude_log, h.longitude_log, s.degre_etude, count(*)
FROM l h, clean_schools s WHERE {_ROUNDED_HS} <= 5 GROUP BY ALL"""

SALES_COUNTS_NEAR_SCHOOL = f"""{_with(*_BASE)},
t AS (SELECT DISTINCT code_etablissement, latitude_ecole, longitude_ecole FROM clean_schools)
SELECT s.code_etablissement, s.latitude_ecole, s.longitude_ecole, count(*),
       count(*) FILTER (WHERE h.type_local = 'Maison'), count(*) FILTER (WHERE h.type_local = 'Appartement'),
       median(h.prix_metre_carre)
FROM clean_homes h, t s WHERE {_ROUNDED_HS} <= 5 GROUP BY ALL"""

WEIGHTED_SCHOOL_PRICES = f"""{_with(*_BASE, PAIRS_CTE)}
SELECT code_etablissement, sum(valeur_fonciere) / sum(surface_fonciere), avg(prix_metre_carre), count(*)
FROM pairs GROUP BY code_etablissement"""

MEDIAN_PRICE_BY_SCHOOL = f"""{_with(*_BASE, PAIRS_CTE)}
SELECT code_etablissement, quantile_cont(prix_metre_carre, 0.25), quantile_cont(prix_metre_carre, 0.5),
       quantile_cont(prix_metre_carre, 0.75), count(*)
FROM pairs GROUP BY code_etablissement"""

# Within 100 m the latitudes differ by less than 0.0009°, a plain band prefilter.
COLOCATED_SCHOOLS = f"""{_with(CLEAN_SCHOOLS_CTE)},
b AS (SELECT DISTINCT code_etablissement, latitude_ecole, longitude_ecole, degre_etude FROM clean_schools),
p AS (SELECT a.code_etablissement AS code_a, c.code_etablissement AS code_b, a.degre_etude AS degre_a,
             c.degre_etude AS degre_b,
             {_haversine('a.latitude_ecole', 'a.longitude_ecole', 'c.latitude_ecole', 'c.longitude_ecole')}
             * 1000 AS distance_m
      FROM b a JOIN b c ON c.latitude_ecole BETWEEN a.latitude_ecole - 0.001 AND a.latitude_ecole + 0.001
      WHERE a.code_etablissement < c.code_etablissement)
SELECT * FROM p WHERE distance_m <= 100"""

PRICE_BY_LEVEL_AND_SECTOR = f"""{_with(*_BASE, PAIRS_CTE)}
SELECT degre_etude, secteur_public_prive, avg(prix_metre_carre), count(*), count(DISTINCT code_etablissement)
FROM pairs GROUP BY ALL"""

DISTANCE_BAND_PRICES = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
m AS (SELECT h.latitude_log, h.longitude_log, s.degre_etude, min({_ROUNDED_HS}) AS d
      FROM l h, clean_schools s WHERE s.degre_etude IN ('MATERNELLE', 'PRIMAIRE', 'COLLEGE', 'LYCEE') GROUP BY ALL)
SELECT m.degre_etude, m.d, avg(h.prix_metre_carre), count(*)
FROM clean_homes h JOIN m USING (latitude_log, longitude_log) WHERE m.d <= 10 GROUP BY ALL"""

LEVEL_ACCESS_SHARE_BY_COMMUNE = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
a AS (SELECT h.latitude_log, h.longitude_log,
             max(CASE WHEN s.degre_etude = 'MATERNELLE' THEN 1 ELSE 0 END) AS am,
             max(CASE WHEN s.degre_etude = 'PRIMAIRE' THEN 1 ELSE 0 END) AS ap,
             max(CASE WHEN s.degre_etude = 'COLLEGE' THEN 1 ELSE 0 END) AS ac,
             max(CASE WHEN s.degre_etude = 'LYCEE' THEN 1 ELSE 0 END) AS al
      FROM l h, clean_schools s WHERE {_ROUNDED_HS} <= 2 GROUP BY ALL)
SELECT h.code_commune, count(*), avg(coalesce(am, 0)), avg(coalesce(ap, 0)), avg(coalesce(ac, 0)), avg(coalesce(al, 0))
FROM clean_homes h LEFT JOIN a USING (latitude_log, longitude_log) GROUP BY h.code_commune"""

_NATIONWIDE_MEANS = f"""{_with(*_BASE, NATIONWIDE_PAIRS_CTE)},
means AS (SELECT code_etablissement, avg(prix_metre_carre) AS moyenne_tarifs FROM pairs GROUP BY 1)"""

SECTOR_PRICE_GAP_BY_DEPARTMENT = f"""{_NATIONWIDE_MEANS},
rows_ AS (SELECT DISTINCT e.code_departement, s.secteur_public_prive, m.code_etablissement, m.moyenne_tarifs
          FROM means m JOIN (SELECT DISTINCT code_etablissement, secteur_public_prive FROM clean_schools) s
                 USING (code_etablissement)
          JOIN (SELECT DISTINCT code_etablissement, code_departement FROM etablissements) e USING (code_etablissement)),
g AS (SELECT code_departement,
             avg(moyenne_tarifs) FILTER (WHERE secteur_public_prive = 'Privé') AS mp,
             avg(moyenne_tarifs) FILTER (WHERE secteur_public_prive = 'Public') AS mq
      FROM rows_ GROUP BY 1)
SELECT code_departement, mp, mq, mp - mq FROM g WHERE mp IS NOT NULL OR mq IS NOT NULL"""

SCHOOL_PRICE_RANK_IN_DEPARTMENT = f"""{_NATIONWIDE_MEANS},
r AS (SELECT e.code_departement, m.code_etablissement, m.moyenne_tarifs
      FROM means m JOIN (SELECT DISTINCT code_etablissement, code_departement FROM etablissements) e
      USING (code_etablissement))
SELECT code_departement, code_etablissement, moyenne_tarifs,
       CAST(rank() OVER (PARTITION BY code_departement ORDER BY round(moyenne_tarifs, 6) DESC) AS INTEGER),
       count(*) OVER (PARTITION BY code_departement)
FROM r"""

# --- register reports -----------------------------------------------------------------

_SALES_COLS = ", ".join(
    ["id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere", "adresse_numero",
     "adresse_suffixe", "adresse_nom_voie", "adresse_code_voie", "code_postal", "code_commune", "nom_commune",
     "code_departement", "ancien_code_commune", "ancien_nom_commune", "id_parcelle", "ancien_id_parcelle",
     "numero_volume", "lot1_numero", "lot1_surface_carrez", "lot2_numero", "lot2_surface_carrez", "lot3_numero",
     "lot3_surface_carrez", "lot4_numero", "lot4_surface_carrez", "lot5_numero", "lot5_surface_carrez", "nombre_lots",
     "code_type_local", "type_local", "surface_reelle_bati", "nombre_pieces_principales", "code_nature_culture",
     "nature_culture", "code_nature_culture_speciale", "nature_culture_speciale", "surface_terrain", "longitude",
     "latitude"])

_RULES = [
    ("type_non_logement", "type_local IS NULL OR type_local NOT IN ('Maison', 'Appartement')"),
    ("surface_absente", "surface_reelle_bati IS NULL"),
    ("surface_petite", "surface_reelle_bati < 9"),
    ("valeur_absente", "valeur_fonciere IS NULL OR isnan(valeur_fonciere)"),
    ("coordonnees_absentes",
     "longitude IS NULL OR isnan(longitude) OR latitude IS NULL OR isnan(latitude)"),
]

SALES_QUALITY_REPORT = " UNION ALL ".join(
    [f"SELECT '{rule}', count(*) FILTER (WHERE {cond}), (count(*) FILTER (WHERE {cond}))::DOUBLE / count(*) "
     f"FROM mutations" for rule, cond in _RULES + [("code_postal_absent", "code_postal IS NULL")]]
    + ["SELECT 'ligne_repetee', (SELECT count(*) FROM mutations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mutations)), "
       "((SELECT count(*) FROM mutations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mutations)))::DOUBLE "
       "/ (SELECT count(*) FROM mutations)"])

QUARANTINE_SALES = ("SELECT id_mutation, id_parcelle, CASE WHEN m IS NULL THEN 'accepte' ELSE 'rejete' END, m FROM "
                    "(SELECT id_mutation, id_parcelle, CASE "
                    + " ".join(f"WHEN {cond} THEN '{rule}'" for rule, cond in _RULES)
                    + " END AS m FROM mutations)")

DEDUPE_SALE_LINES = f"SELECT {_SALES_COLS}, count(*) FROM mutations GROUP BY ALL"

_DISTINCT_LINES = "(SELECT DISTINCT * FROM mutations)"

SALE_LINES_TO_MUTATIONS = f"""SELECT id_mutation, min(date_mutation), min(nature_mutation), min(code_commune),
  max(valeur_fonciere), count(*), count(DISTINCT id_parcelle), count(*) FILTER (WHERE type_local = 'Maison'),
  count(*) FILTER (WHERE type_local = 'Appartement'), count(*) FILTER (WHERE type_local = 'Dépendance'),
  sum(surface_reelle_bati), sum(surface_terrain)
FROM {_DISTINCT_LINES} GROUP BY id_mutation"""

SALES_BY_ADDRESS = f"""SELECT code_commune, adresse_numero, coalesce(adresse_suffixe, '') AS suf,
  trim(regexp_replace(upper(strip_accents(adresse_nom_voie)), '\\s+', ' ', 'g')) AS voie,
  count(DISTINCT id_mutation), count(*), max(date_mutation)
FROM {_DISTINCT_LINES} WHERE adresse_nom_voie IS NOT NULL AND adresse_numero IS NOT NULL GROUP BY 1, 2, 3, 4"""

BULK_SALES = f"""SELECT id_mutation, count(*), sum(nombre_lots), max(valeur_fonciere),
  max(valeur_fonciere) / count(*), min(code_commune)
FROM {_DISTINCT_LINES} GROUP BY id_mutation HAVING count(*) >= 10"""

COMMUNE_PRICE_SUMMARY = f"""{_with(CLEAN_HOMES_CTE)}
SELECT code_commune, type_local, count(*), avg(prix_metre_carre), median(prix_metre_carre)
FROM clean_homes GROUP BY ALL"""

DEPARTMENT_MONTHLY_PRICES = f"""{_with(CLEAN_HOMES_CTE)}
SELECT code_departement, CAST(date_trunc('month', date_mutation) AS DATE), count(*), avg(prix_metre_carre),
       median(prix_metre_carre)
FROM clean_homes GROUP BY ALL"""

ROLLING_COMMUNE_PRICES = f"""{_with(CLEAN_HOMES_CTE)},
m AS (SELECT code_commune, CAST(date_trunc('month', date_mutation) AS DATE) AS mois, count(*) AS n,
             sum(prix_metre_carre) AS s FROM clean_homes GROUP BY ALL)
SELECT a.code_commune, a.mois, sum(b.n), sum(b.s) / sum(b.n)
FROM m a JOIN m b ON a.code_commune = b.code_commune AND b.mois BETWEEN a.mois - INTERVAL 2 MONTH AND a.mois
GROUP BY a.code_commune, a.mois"""

PRICE_OUTLIERS_BY_COMMUNE = f"""{_with(CLEAN_HOMES_CTE)},
q AS (SELECT code_commune, type_local, quantile_cont(prix_metre_carre, 0.25) AS q1,
             quantile_cont(prix_metre_carre, 0.75) AS q3
      FROM clean_homes GROUP BY ALL HAVING count(*) >= 5),
f AS (SELECT code_commune, type_local, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT h.id_mutation, h.id_parcelle, h.code_commune, h.type_local, h.prix_metre_carre, f.lo, f.hi,
       CASE WHEN h.prix_metre_carre < f.lo THEN 'bas' ELSE 'haut' END
FROM clean_homes h JOIN f USING (code_commune, type_local)
WHERE h.prix_metre_carre < f.lo OR h.prix_metre_carre > f.hi"""

REPEAT_SALES_PAIRS = """WITH s AS (SELECT id_parcelle, id_mutation, min(date_mutation) AS d, max(valeur_fonciere) AS v
  FROM mutations WHERE valeur_fonciere IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, lead(id_mutation) OVER w AS m2, lead(d) OVER w AS d2, lead(v) OVER w AS v2
      FROM s WINDOW w AS (PARTITION BY id_parcelle ORDER BY d, id_mutation))
SELECT id_parcelle, id_mutation, m2, d, d2, v, v2, CASE WHEN v = 0 THEN NULL ELSE v2 / v END
FROM o WHERE m2 IS NOT NULL"""

PARCEL_SALE_HISTORY = """WITH s AS (SELECT id_parcelle, id_mutation, min(date_mutation) AS d FROM mutations GROUP BY 1, 2)
SELECT id_parcelle, id_mutation, d,
  CAST(row_number() OVER (PARTITION BY id_parcelle ORDER BY d, id_mutation) AS INTEGER),
  count(*) OVER (PARTITION BY id_parcelle),
  CAST(date_diff('day', CAST(lag(d) OVER (PARTITION BY id_parcelle ORDER BY d, id_mutation) AS DATE),
                 CAST(d AS DATE)) AS INTEGER)
FROM s"""

TOP_COMMUNES_BY_PRICE = f"""{_with(CLEAN_HOMES_CTE)},
c AS (SELECT code_commune, min(nom_commune) AS nom, count(*) AS n, median(prix_metre_carre) AS med
      FROM clean_homes GROUP BY 1 HAVING count(*) >= 30),
r AS (SELECT *, rank() OVER (ORDER BY med DESC) AS rang FROM c)
SELECT code_commune, nom, n, med, CAST(rang AS INTEGER) FROM r WHERE rang <= 10"""

PRICE_QUANTILES_BY_DEPARTMENT = f"""{_with(CLEAN_HOMES_CTE)},
q AS (SELECT code_departement, count(*) AS n,
             quantile_cont(prix_metre_carre, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs
      FROM clean_homes GROUP BY 1)
SELECT code_departement, CAST(unnest(range(1, 10)) AS INTEGER), unnest(qs), n FROM q"""

PRICE_GRID_HEATMAP = f"""{_with(CLEAN_HOMES_CTE)}
SELECT CAST(floor(longitude_log / 0.05) AS INTEGER), CAST(floor(latitude_log / 0.05) AS INTEGER), count(*),
       avg(prix_metre_carre), median(prix_metre_carre)
FROM clean_homes GROUP BY 1, 2"""

DWELLING_MIX_BY_POSTAL_CODE = f"""{_with(CLEAN_HOMES_CTE)},
g AS (SELECT code_postal, count(*) FILTER (WHERE type_local = 'Maison') AS nm,
             count(*) FILTER (WHERE type_local = 'Appartement') AS na,
             avg(surface_fonciere) FILTER (WHERE type_local = 'Maison') AS sm,
             avg(surface_fonciere) FILTER (WHERE type_local = 'Appartement') AS sa
      FROM clean_homes GROUP BY 1)
SELECT code_postal, nm, na, nm::DOUBLE / (nm + na), sm, sa FROM g"""

NEW_BUILD_SHARE_BY_DEPARTMENT = """WITH s AS (SELECT id_mutation, min(code_departement) AS dep, min(date_mutation) AS d,
  min(nature_mutation) AS nat FROM mutations GROUP BY 1)
SELECT dep, CAST(date_trunc('month', d) AS DATE), count(*),
  count(*) FILTER (WHERE nat = 'Vente en l''état futur d''achèvement'),
  (count(*) FILTER (WHERE nat = 'Vente en l''état futur d''achèvement'))::DOUBLE / count(*)
FROM s GROUP BY 1, 2"""

IMPUTE_SALE_COORDINATES = """WITH p AS (SELECT id_parcelle, min((latitude, longitude)) AS pos FROM mutations
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) GROUP BY 1)
SELECT m.id_mutation, m.id_parcelle, p.pos[1], p.pos[2], CASE WHEN p.pos IS NOT NULL THEN 'parcelle' END
FROM mutations m LEFT JOIN p USING (id_parcelle)
WHERE m.latitude IS NULL OR isnan(m.latitude) OR m.longitude IS NULL OR isnan(m.longitude)"""

# --- school directory -------------------------------------------------------------------

_SCHOOL_COLS = ", ".join(
    ["code_etablissement", "appellation_officielle", "denomination_principale", "patronyme_uai",
     "secteur_public_prive", "adresse", "lieudit", "boite_postale", "code_postal_ecole", "localite_acheminement",
     "commune", "coordonne_x_ecole", "coordonne_y_ecole", "epsg", "latitude_ecole", "longitude_ecole",
     "qualite_appariement", "localisaion", "code_nature_ecole", "nature_ecole", "code_etat_etablissement",
     "etat_etablissement", "code_departement", "code_region", "code_academie", "code_commune", "departement",
     "region", "academie", "position", "secteur_prive_code_type_contrat", "secteur_prive_libelle_type_contrat"])

DUPLICATE_SCHOOL_CODES = f"""SELECT code_etablissement, count(*), count(DISTINCT ({_SCHOOL_COLS})),
  count(DISTINCT ({_SCHOOL_COLS})) = 1
FROM etablissements GROUP BY 1 HAVING count(*) >= 2"""

SCHOOL_NAME_DUPLICATES = """WITH n AS (SELECT trim(regexp_replace(lower(strip_accents(appellation_officielle)), '\\s+', ' ', 'g')) AS nom,
  code_postal_ecole, code_etablissement FROM etablissements
  WHERE appellation_officielle IS NOT NULL AND code_postal_ecole IS NOT NULL)
SELECT nom, code_postal_ecole, count(DISTINCT code_etablissement), list_sort(list(DISTINCT code_etablissement))
FROM n GROUP BY 1, 2 HAVING count(DISTINCT code_etablissement) >= 2"""

SCHOOL_LEVEL_COUNTS_BY_DEPARTMENT = f"""SELECT code_departement, {level_sql_case('code_nature_ecole')} AS lv, count(*),
  count(*) FILTER (WHERE latitude_ecole IS NOT NULL AND longitude_ecole IS NOT NULL)
FROM etablissements GROUP BY 1, 2"""

SCHOOL_DENSITY_GRID = f"""{_with(CLEAN_SCHOOLS_CTE)}
SELECT CAST(floor(longitude_ecole / 0.05) AS INTEGER), CAST(floor(latitude_ecole / 0.05) AS INTEGER), degre_etude,
       count(*) FROM clean_schools GROUP BY 1, 2, 3"""

SCHOOL_LEVELS_BY_COMMUNE = f"""WITH l AS (SELECT code_commune, {level_sql_case('code_nature_ecole')} AS lv FROM etablissements)
SELECT code_commune, count(*) FILTER (WHERE lv = 'MATERNELLE'), count(*) FILTER (WHERE lv = 'PRIMAIRE'),
  count(*) FILTER (WHERE lv = 'COLLEGE'), count(*) FILTER (WHERE lv = 'LYCEE'), count(*) FILTER (WHERE lv = 'SPECIAL'),
  count(*) FILTER (WHERE lv = 'null'), count(*)
FROM l GROUP BY 1"""

_LATEST_CHANGES = f"""latest AS (SELECT * FROM (SELECT {_SCHOOL_COLS}, date_maj_ligne,
  row_number() OVER (PARTITION BY code_etablissement ORDER BY date_maj_ligne DESC) AS rn
  FROM etablissements_maj) WHERE rn = 1)"""

SCHOOL_DIRECTORY_UPSERT = f"""WITH {_LATEST_CHANGES}
SELECT {_SCHOOL_COLS}, CAST(NULL AS TIMESTAMPTZ) FROM etablissements
WHERE code_etablissement NOT IN (SELECT code_etablissement FROM latest)
UNION ALL SELECT {_SCHOOL_COLS}, date_maj_ligne FROM latest"""

SCHOOL_DIRECTORY_HISTORY = f"""WITH b AS (SELECT DISTINCT {_SCHOOL_COLS} FROM etablissements),
u AS (SELECT DISTINCT {_SCHOOL_COLS}, date_maj_ligne AS debut FROM etablissements_maj),
v AS (SELECT b.*, CAST(NULL AS TIMESTAMPTZ) AS debut,
             (SELECT min(debut) FROM u WHERE u.code_etablissement = b.code_etablissement) AS fin FROM b
      UNION ALL
      SELECT u.*, (SELECT min(u2.debut) FROM u u2 WHERE u2.code_etablissement = u.code_etablissement
                   AND u2.debut > u.debut) AS fin FROM u)
SELECT code_etablissement, appellation_officielle, code_nature_ecole, code_etat_etablissement, secteur_public_prive,
       latitude_ecole, longitude_ecole, debut, fin, fin IS NULL FROM v"""

CLOSING_SCHOOLS_REPORT = f"""WITH {_LATEST_CHANGES}
SELECT l.code_etablissement, l.appellation_officielle, l.code_commune, l.date_maj_ligne,
  coalesce((SELECT bool_or(coalesce(e.code_etat_etablissement = 1, false)) FROM etablissements e
            WHERE e.code_etablissement = l.code_etablissement), false)
FROM latest l WHERE l.code_etat_etablissement = 2"""

REFRESH_SCHOOL_PRICES_AFTER_UPSERT = SCHOOL_AREA_PRICES.replace(
    "FROM etablissements\n", f"FROM ({SCHOOL_DIRECTORY_UPSERT}) AS merged_directory\n")

ORACLE_SQL.update({
    "school_prices_by_radius": SCHOOL_PRICES_BY_RADIUS,
    "nearest_school_distances_wide": NEAREST_SCHOOL_DISTANCES_WIDE,
    "homes_without_school_nearby": HOMES_WITHOUT_SCHOOL_NEARBY,
    "schools_without_nearby_sales": SCHOOLS_WITHOUT_NEARBY_SALES,
    "k_nearest_schools": K_NEAREST_SCHOOLS,
    "school_counts_near_home": SCHOOL_COUNTS_NEAR_HOME,
    "sales_counts_near_school": SALES_COUNTS_NEAR_SCHOOL,
    "weighted_school_prices": WEIGHTED_SCHOOL_PRICES,
    "median_price_by_school": MEDIAN_PRICE_BY_SCHOOL,
    "colocated_schools": COLOCATED_SCHOOLS,
    "price_by_level_and_sector": PRICE_BY_LEVEL_AND_SECTOR,
    "distance_band_prices": DISTANCE_BAND_PRICES,
    "level_access_share_by_commune": LEVEL_ACCESS_SHARE_BY_COMMUNE,
    "sector_price_gap_by_department": SECTOR_PRICE_GAP_BY_DEPARTMENT,
    "school_price_rank_in_department": SCHOOL_PRICE_RANK_IN_DEPARTMENT,
    "sales_quality_report": SALES_QUALITY_REPORT,
    "quarantine_sales": QUARANTINE_SALES,
    "dedupe_sale_lines": DEDUPE_SALE_LINES,
    "sale_lines_to_mutations": SALE_LINES_TO_MUTATIONS,
    "sales_by_address": SALES_BY_ADDRESS,
    "bulk_sales": BULK_SALES,
    "commune_price_summary": COMMUNE_PRICE_SUMMARY,
    "department_monthly_prices": DEPARTMENT_MONTHLY_PRICES,
    "rolling_commune_prices": ROLLING_COMMUNE_PRICES,
    "price_outliers_by_commune": PRICE_OUTLIERS_BY_COMMUNE,
    "repeat_sales_pairs": REPEAT_SALES_PAIRS,
    "parcel_sale_history": PARCEL_SALE_HISTORY,
    "top_communes_by_price": TOP_COMMUNES_BY_PRICE,
    "price_quantiles_by_department": PRICE_QUANTILES_BY_DEPARTMENT,
    "price_grid_heatmap": PRICE_GRID_HEATMAP,
    "dwelling_mix_by_postal_code": DWELLING_MIX_BY_POSTAL_CODE,
    "new_build_share_by_department": NEW_BUILD_SHARE_BY_DEPARTMENT,
    "impute_sale_coordinates": IMPUTE_SALE_COORDINATES,
    "duplicate_school_codes": DUPLICATE_SCHOOL_CODES,
    "school_name_duplicates": SCHOOL_NAME_DUPLICATES,
    "school_level_counts_by_department": SCHOOL_LEVEL_COUNTS_BY_DEPARTMENT,
    "school_density_grid": SCHOOL_DENSITY_GRID,
    "school_levels_by_commune": SCHOOL_LEVELS_BY_COMMUNE,
    "school_directory_upsert": SCHOOL_DIRECTORY_UPSERT,
    "school_directory_history": SCHOOL_DIRECTORY_HISTORY,
    "closing_schools_report": CLOSING_SCHOOLS_REPORT,
    "refresh_school_prices_after_upsert": REFRESH_SCHOOL_PRICES_AFTER_UPSERT,
})

# Within 1 km the latitudes differ by less than 0.0091°, a plain band prefilter.
COMPARABLE_SALES = f"""{_with(CLEAN_HOMES_CTE)},
s AS (SELECT DISTINCT id_parcelle, longitude_log, latitude_log, type_local, adresse_numero, adresse_suffixe,
             adresse_nom_voie, code_postal, nom_commune, valeur_fonciere, surface_fonciere, prix_metre_carre,
             id_mutation FROM clean_homes),
p AS (SELECT a.*, b.id_mutation AS m2, b.id_parcelle AS p2, b.prix_metre_carre AS px2,
             CAST(abs(a.surface_fonciere - b.surface_fonciere) AS INTEGER) AS ecart
      FROM s a JOIN s b ON b.latitude_log BETWEEN a.latitude_log - 0.01 AND a.latitude_log + 0.01
       AND a.type_local = b.type_local AND a.id_mutation <> b.id_mutation
      WHERE {_haversine('a.latitude_log', 'a.longitude_log', 'b.latitude_log', 'b.longitude_log')} <= 1),
r AS (SELECT *, rank() OVER (PARTITION BY id_parcelle, longitude_log, latitude_log, type_local, adresse_numero,
        adresse_suffixe, adresse_nom_voie, code_postal, nom_commune, valeur_fonciere, surface_fonciere,
        prix_metre_carre, id_mutation ORDER BY ecart) AS rang FROM p)
SELECT id_mutation, id_parcelle, m2, p2, ecart, CAST(rang AS INTEGER), px2 FROM r WHERE rang <= 5"""

ORACLE_SQL["comparable_sales"] = COMPARABLE_SALES

# --- schools over time and through directory changes ------------------------------------

SCHOOL_PRICE_TREND = f"""{_with(*_BASE, NATIONWIDE_PAIRS_CTE)}
SELECT code_etablissement, CAST(date_trunc('quarter', date_mutation) AS DATE), avg(prix_metre_carre), count(*)
FROM pairs GROUP BY 1, 2"""

SCHOOL_PRICES_BY_COMMUNE = f"""WITH h AS (
  SELECT code_commune, avg(valeur_fonciere / greatest(surface_reelle_bati, coalesce(surface_terrain, 0))) AS m, count(*) AS n
  FROM mutations WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati >= 9
    AND valeur_fonciere IS NOT NULL AND NOT isnan(valeur_fonciere) GROUP BY 1)
SELECT code_etablissement, appellation_officielle, {level_sql_case('code_nature_ecole')}, code_commune, m, n
FROM etablissements JOIN h USING (code_commune)"""

_LEVELS_WITH_A_NEAREST = "('MATERNELLE', 'PRIMAIRE', 'COLLEGE', 'LYCEE')"

SCHOOL_CATCHMENT_OVERLAP = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
p AS (SELECT h.latitude_log, h.longitude_log, s.degre_etude, s.code_etablissement, {_ROUNDED_HS} AS d
      FROM l h, clean_schools s WHERE s.degre_etude IN {_LEVELS_WITH_A_NEAREST}),
n AS (SELECT *, min(d) OVER (PARTITION BY latitude_log, longitude_log, degre_etude) AS nearest FROM p WHERE d <= 50)
SELECT latitude_log, longitude_log, degre_etude, d, count(DISTINCT code_etablissement), list_sort(list(DISTINCT code_etablissement))
FROM n WHERE d = nearest GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT code_etablissement) >= 2"""

# Cleaned schools of the directory with the later changes merged in.
_MERGED_SCHOOLS_CTE = CLEAN_SCHOOLS_CTE.replace("clean_schools AS", "merged_schools AS").replace(
    "region, code_departement", "region, code_departement, code_etat_etablissement").replace(
    "FROM etablissements\n", f"FROM ({SCHOOL_DIRECTORY_UPSERT}) AS merged_directory\n")

SCHOOL_CLOSURE_IMPACT = f"""{_with(CLEAN_HOMES_CTE, _MERGED_SCHOOLS_CTE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
p AS (SELECT h.latitude_log, h.longitude_log, s.degre_etude, s.code_etat_etablissement, {_ROUNDED_HS} AS d
      FROM l h, merged_schools s WHERE s.degre_etude IN {_LEVELS_WITH_A_NEAREST}),
n AS (SELECT latitude_log, longitude_log, degre_etude, min(d) AS avant,
             min(d) FILTER (WHERE code_etat_etablissement IS DISTINCT FROM 2) AS apres FROM p WHERE d <= 50 GROUP BY 1, 2, 3)
SELECT * FROM n WHERE apres IS NULL OR apres > avant"""


def _code_means(schools: str) -> str:
    return f"""SELECT s.code_etablissement, avg(h.prix_metre_carre) AS m FROM clean_homes h, {schools} s
  WHERE {_ROUNDED_HS} <= 50 GROUP BY 1"""


SCHOOL_PRICE_CHANGES_AFTER_UPDATE = f"""{_with(*_BASE, _MERGED_SCHOOLS_CTE)},
a AS ({_code_means('clean_schools')}), b AS ({_code_means('merged_schools')}),
c AS (SELECT code_etablissement, CASE WHEN a.m IS NULL THEN 'nouveau' WHEN b.m IS NULL THEN 'disparu'
             WHEN abs(a.m - b.m) > 0.01 THEN 'modifie' END AS statut, a.m AS avant, b.m AS apres
      FROM a FULL JOIN b USING (code_etablissement))
SELECT * FROM c WHERE statut IS NOT NULL"""

SHARE_SALE_VALUES = f"""WITH d AS {_DISTINCT_LINES},
v AS (SELECT id_mutation, max(valeur_fonciere) AS valeur FROM d WHERE NOT isnan(valeur_fonciere) GROUP BY 1),
h AS (SELECT *, CAST(greatest(surface_reelle_bati, coalesce(surface_terrain, 0)) AS INTEGER) AS surface FROM d
      WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati >= 9)
SELECT id_mutation, id_parcelle, type_local, longitude, latitude, surface,
       valeur * surface / sum(surface) OVER (PARTITION BY id_mutation), valeur / sum(surface) OVER (PARTITION BY id_mutation)
FROM h JOIN v USING (id_mutation)"""

ORACLE_SQL.update({
    "school_price_trend": SCHOOL_PRICE_TREND,
    "school_prices_by_commune": SCHOOL_PRICES_BY_COMMUNE,
    "school_catchment_overlap": SCHOOL_CATCHMENT_OVERLAP,
    "school_closure_impact": SCHOOL_CLOSURE_IMPACT,
    "school_price_changes_after_update": SCHOOL_PRICE_CHANGES_AFTER_UPDATE,
    "share_sale_values": SHARE_SALE_VALUES,
})

# --- shortlists -------------------------------------------------------------------------

# What the choice of new school sites starts from (within 5 km, latitudes differ by less than 0.046°); the choices depend on each other and have no SQL statement.
HOMES_AND_SCHOOLS_WITHIN_5_KM = f"""{_with(*_BASE)}
SELECT DISTINCT latitude_log, longitude_log, code_etablissement, degre_etude FROM clean_homes h
JOIN clean_schools s ON s.latitude_ecole BETWEEN h.latitude_log - 0.05 AND h.latitude_log + 0.05 WHERE {_RAW_HS} <= 5"""

BEST_VALUE_COMMUNES = f"""{_with(*_BASE)},
l AS (SELECT DISTINCT latitude_log, longitude_log FROM clean_homes),
m AS (SELECT latitude_log, longitude_log, min(d) FILTER (degre_etude = 'MATERNELLE') AS m, min(d) FILTER (degre_etude = 'PRIMAIRE') AS p,
        min(d) FILTER (degre_etude = 'COLLEGE') AS c, min(d) FILTER (degre_etude = 'LYCEE') AS l
      FROM (SELECT h.latitude_log, h.longitude_log, degre_etude, {_RAW_HS} AS d FROM l h, clean_schools s) GROUP BY ALL),
f AS (SELECT code_commune, median(prix_metre_carre) AS prix, median(m.m) AS m, median(m.p) AS p, median(m.c) AS c, median(m.l) AS l
      FROM clean_homes JOIN m USING (latitude_log, longitude_log) GROUP BY 1),
r AS (SELECT *, [round(prix, 6), coalesce(round(m, 6), 0), coalesce(round(p, 6), 0), coalesce(round(c, 6), 0), coalesce(round(l, 6), 0)] AS v FROM f)
SELECT code_commune, prix, m, p, c, l FROM r a WHERE NOT EXISTS (
  SELECT 1 FROM r b WHERE b.v[1] <= a.v[1] AND b.v[2] <= a.v[2] AND b.v[3] <= a.v[3] AND b.v[4] <= a.v[4] AND b.v[5] <= a.v[5] AND b.v <> a.v)"""

ORACLE_SQL.update({"best_value_communes": BEST_VALUE_COMMUNES})
