"""Reports that relate homes to schools through great-circle distance.

They all rest on the radius join. Two habits keep them linear in the data:

* Figures per school are added up from sums by cells of space, so most pairs are
  never looked at.
* Questions that depend only on a home's location are answered per distinct
  location; the sale lines are first reduced to (location, count, sum) rows, so
  repeated sales at one place never multiply the spatial work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geohousing.functions.geo import haversine_km, small_cube
from geohousing.functions.levels import LEVELS, MAIN_LEVELS
from geohousing.operators.cleaning import filter_postal_range
from geohousing.operators.nearest import HOME_LOCATION, k_nearest, nearest_level_distances_wide
from geohousing.operators.quantiles import approx_quantiles, exact_quantiles
from geohousing.operators.radius_join import radius_join
from geohousing.operators.radius_medians import medians_within_radius
from geohousing.plans.pairs import home_school_pairs, sums_by_school
from geohousing.schemas import HOMES_OUT, SCHOOLS_OUT
from geohousing.session import checkpoint_dir

SCHOOL_LOCATION = ["latitude_ecole", "longitude_ecole"]
PRICE_RADII_KM = [2, 5, 10, 20, 50]


def _join_locations(left: DataFrame, right: DataFrame, radius_km: float, **kw) -> DataFrame:
    return radius_join(left, right, radius_km, left_lat="latitude_log", left_lon="longitude_log",
                       right_lat="latitude_ecole", right_lon="longitude_ecole", **kw)


def _join_distinct_locations(left: DataFrame, right: DataFrame, radius_km: float, **kw) -> DataFrame:
    """The radius join for a left side of distinct locations: few bytes, many pairs each."""
    return _join_locations(left, right, radius_km, spread_left=True, **kw)


def school_prices_by_radius(homes: DataFrame, schools: DataFrame, radii: list[int] = PRICE_RADII_KM) -> DataFrame:
    """Mean price per m² and pair count around each school code at several radii."""
    sums = sums_by_school(homes, schools, radii, [(F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs"),
                                                  F.sum("nb_lignes").cast("long").alias("nb_ventes")], radius_col="rayon_km")
    return sums.select("code_etablissement", F.col("rayon_km").cast("int").alias("rayon_km"), "moyenne_tarifs", "nb_ventes")


def nearest_school_distances_wide(homes: DataFrame, schools: DataFrame) -> DataFrame:
    return nearest_level_distances_wide(homes, schools, LEVELS)


def homes_without_school_nearby(homes: DataFrame, schools: DataFrame, radius_km: float = 10) -> DataFrame:
    """Home rows with no school of any level within the radius (rounded distance)."""
    return _join_locations(homes.select(*HOMES_OUT), schools.select(*SCHOOL_LOCATION), radius_km, how="left_anti")


def schools_without_nearby_sales(homes: DataFrame, schools: DataFrame, radius_km: float = 50) -> DataFrame:
    """School rows with no home within the radius.

    One home suffices to settle a school, so homes first stand for all others of their small cube of
    space, near ones before far ones. Only schools that none of these settles meet all home
    locations: dense towns cost no more than others.
    """
    home_locs = homes.select(*HOME_LOCATION).distinct()
    one_each = home_locs.groupBy(small_cube(*HOME_LOCATION, radius_km / 10)).agg(F.min(F.struct(*HOME_LOCATION)).alias("at")).select("at.*")
    checkpoint_dir(homes.sparkSession)
    unsettled = schools.select(*SCHOOL_LOCATION).distinct().checkpoint()
    for some, radius in ((one_each, radius_km / 5), (one_each, radius_km), (home_locs, radius_km)):
        served = _join_distinct_locations(some, unsettled, radius).select(*SCHOOL_LOCATION).distinct()
        unsettled = unsettled.join(served, SCHOOL_LOCATION, "left_anti").checkpoint()
    return schools.select(*SCHOOLS_OUT).join(unsettled, SCHOOL_LOCATION, "left_semi").select(*SCHOOLS_OUT)


def k_nearest_schools(homes: DataFrame, schools: DataFrame, k: int = 3) -> DataFrame:
    """For each home location, the ``k`` nearest schools by unrounded distance (ties at the cut kept)."""
    targets = schools.select("code_etablissement", *SCHOOL_LOCATION).distinct()
    out = k_nearest(homes.select(*HOME_LOCATION), targets, k,
                    loc_lat="latitude_log", loc_lon="longitude_log",
                    target_lat="latitude_ecole", target_lon="longitude_ecole")
    return out.select(*HOME_LOCATION, "code_etablissement", *SCHOOL_LOCATION, "distance_km", "rang")


def school_counts_near_home(homes: DataFrame, schools: DataFrame, radius_km: float = 5) -> DataFrame:
    """Per home location and level, the number of school rows within the radius."""
    locs = homes.select(*HOME_LOCATION).distinct()
    pairs = _join_distinct_locations(locs, schools.select("degre_etude", *SCHOOL_LOCATION), radius_km)
    return pairs.groupBy(*HOME_LOCATION, "degre_etude").agg(F.count(F.lit(1)).alias("nb_ecoles"))


def sales_counts_near_school(homes: DataFrame, schools: DataFrame, radius_km: float = 5) -> DataFrame:
    """Per school code and location: home sale lines within the radius, by type, and
    their exact median price per m²."""
    targets = schools.select("code_etablissement", *SCHOOL_LOCATION).distinct()
    dwelling = F.col("type_local")
    out = medians_within_radius(homes, targets, "prix_metre_carre", radius_km, place_lat="latitude_log", place_lon="longitude_log",
                                target_lat="latitude_ecole", target_lon="longitude_ecole",
                                counts={"nb_maisons": dwelling == "Maison", "nb_appartements": dwelling == "Appartement"})
    return out.select("code_etablissement", *SCHOOL_LOCATION, F.col("n").alias("nb_ventes"), "nb_maisons", "nb_appartements",
                      (F.col("low") + (F.col("high") - F.col("low")) / 2).alias("prix_median"))


def _in_default_area(homes: DataFrame, schools: DataFrame) -> tuple[DataFrame, DataFrame]:
    return filter_postal_range(homes, "code_postal"), filter_postal_range(schools, "code_postal_ecole")


def weighted_school_prices(homes: DataFrame, schools: DataFrame) -> DataFrame:
    """Ratio of sums (total value over total area) next to the mean of ratios."""
    return sums_by_school(*_in_default_area(homes, schools), 50, [
        (F.sum("somme_valeur") / F.sum("somme_surface")).alias("prix_pondere"),
        (F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs"),
        F.sum("nb_lignes").cast("long").alias("nb_ventes")]).select("code_etablissement", "prix_pondere", "moyenne_tarifs", "nb_ventes")


def median_price_by_school(homes: DataFrame, schools: DataFrame) -> DataFrame:
    pairs = home_school_pairs(homes, schools).select("code_etablissement", "prix_metre_carre")
    q = exact_quantiles(pairs, ["code_etablissement"], "prix_metre_carre", [0.25, 0.5, 0.75], count_col="nb_ventes")
    return q.select("code_etablissement", F.col("q0").alias("q1"), F.col("q1").alias("mediane"),
                    F.col("q2").alias("q3"), "nb_ventes")


def approx_median_price_by_school(homes: DataFrame, schools: DataFrame) -> DataFrame:
    pairs = home_school_pairs(homes, schools, postal_range=None).select("code_etablissement", "prix_metre_carre")
    q = approx_quantiles(pairs, ["code_etablissement"], "prix_metre_carre", [0.5], count_col="nb_ventes")
    return q.select("code_etablissement", F.col("q0").alias("mediane_approx"), "nb_ventes")


def colocated_schools(schools: DataFrame, max_metres: float = 100.0) -> DataFrame:
    """Pairs of distinct codes whose locations are within ``max_metres``."""
    base = schools.select("code_etablissement", *SCHOOL_LOCATION, "degre_etude").distinct()
    left = base.select(F.col("code_etablissement").alias("code_a"), F.col("degre_etude").alias("degre_a"),
                       F.col("latitude_ecole").alias("lat_a"), F.col("longitude_ecole").alias("lon_a"))
    right = base.select(F.col("code_etablissement").alias("code_b"), F.col("degre_etude").alias("degre_b"),
                        F.col("latitude_ecole").alias("lat_b"), F.col("longitude_ecole").alias("lon_b"))
    pairs = radius_join(left, right, max_metres / 1000.0, left_lat="lat_a", left_lon="lon_a",
                        right_lat="lat_b", right_lon="lon_b", rounded=False, distance_col="_km", spread_left=True)
    return pairs.where(F.col("code_a") < F.col("code_b")).select(
        "code_a", "code_b", "degre_a", "degre_b",
        haversine_km("lat_a", "lon_a", "lat_b", "lon_b", radius_km=6371000.0).alias("distance_m"))


def price_by_level_and_sector(homes: DataFrame, schools: DataFrame) -> DataFrame:
    """Mean price per m² near schools by level and sector, from sums by school."""
    keys = ["degre_etude", "secteur_public_prive"]
    by_school = sums_by_school(*_in_default_area(homes, schools), 50, [F.sum("somme_prix").alias("s"), F.sum("nb_lignes").alias("n")],
                               school_keys_kept=keys)
    return by_school.groupBy(*keys).agg((F.sum("s") / F.sum("n")).alias("moyenne_tarifs"), F.sum("n").cast("long").alias("nb_paires"),
                                        F.count(F.lit(1)).alias("nb_ecoles"))


def _homes_by_location(homes: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Sale lines reduced to one row per location (and extra keys): count and price sum."""
    return homes.groupBy(*HOME_LOCATION, *(extra_keys or [])).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prix_metre_carre").alias("_s"))


def distance_band_prices(homes: DataFrame, schools: DataFrame, max_km: int = 10,
                         levels: list[str] = MAIN_LEVELS) -> DataFrame:
    """Mean price per m² of homes by the rounded distance to their nearest school of
    each level, in 1 km bands up to ``max_km``."""
    locs = homes.select(*HOME_LOCATION).distinct()
    s = schools.where(F.col("degre_etude").isin(*levels)).select("degre_etude", *SCHOOL_LOCATION)
    nearest = (_join_distinct_locations(locs, s, max_km)
               .groupBy(*HOME_LOCATION, "degre_etude").agg(F.min("distance").alias("distance_km")))
    per_loc = _homes_by_location(homes)
    joined = per_loc.join(nearest, HOME_LOCATION)
    return joined.groupBy("degre_etude", "distance_km").agg(
        (F.sum("_s") / F.sum("_n")).alias("moyenne_tarifs"), F.sum("_n").cast("long").alias("nb_logements"))


def level_access_share_by_commune(homes: DataFrame, schools: DataFrame, radius_km: float = 2,
                                  levels: list[str] = MAIN_LEVELS) -> DataFrame:
    """Per commune, the share of home sale lines with a school of each level within the radius."""
    locs = homes.select(*HOME_LOCATION).distinct()
    s = schools.where(F.col("degre_etude").isin(*levels)).select("degre_etude", *SCHOOL_LOCATION)
    access = (_join_distinct_locations(locs, s, radius_km)
              .groupBy(*HOME_LOCATION)
              .agg(*[F.max(F.when(F.col("degre_etude") == lv, 1).otherwise(0)).alias(f"_a_{lv}") for lv in levels]))
    per_loc = _homes_by_location(homes, ["code_commune"])
    joined = per_loc.join(access, HOME_LOCATION, "left")
    agg = joined.groupBy("code_commune").agg(
        F.sum("_n").cast("long").alias("nb_logements"),
        *[F.sum(F.col("_n") * F.coalesce(F.col(f"_a_{lv}"), F.lit(0))).alias(f"_c_{lv}") for lv in levels])
    return agg.select("code_commune", "nb_logements",
                      *[(F.col(f"_c_{lv}") / F.col("nb_logements")).alias(f"part_{lv.lower()}") for lv in levels])


def _nationwide_means(homes: DataFrame, schools: DataFrame) -> DataFrame:
    return sums_by_school(homes, schools, 50, [(F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs")])


def sector_price_gap_by_department(homes: DataFrame, schools: DataFrame, directory: DataFrame) -> DataFrame:
    """Per department, mean nearby price for private schools minus that for public ones."""
    means = _nationwide_means(homes, schools)
    sectors = schools.select("code_etablissement", "secteur_public_prive").distinct()
    departments = directory.select("code_etablissement", "code_departement").distinct()
    rows = means.join(sectors, "code_etablissement").join(departments, "code_etablissement").distinct()
    sector = F.col("secteur_public_prive")
    agg = rows.groupBy("code_departement").agg(
        F.avg(F.when(sector == "Privé", F.col("moyenne_tarifs"))).alias("moyenne_prive"),
        F.avg(F.when(sector == "Public", F.col("moyenne_tarifs"))).alias("moyenne_public"),
    ).where(F.col("moyenne_prive").isNotNull() | F.col("moyenne_public").isNotNull())
    return agg.withColumn("ecart", F.col("moyenne_prive") - F.col("moyenne_public"))


def school_price_rank_in_department(homes: DataFrame, schools: DataFrame, directory: DataFrame) -> DataFrame:
    """Schools ranked within their department by mean nearby price (ties share a rank)."""
    means = _nationwide_means(homes, schools)
    departments = directory.select("code_etablissement", "code_departement").distinct()
    rows = means.join(departments, "code_etablissement")
    # Means of the same set of homes can differ in their last bits with the order of
    # summation, so ranks compare means rounded to a millionth of a euro per m².
    return rows.select(
        "code_departement", "code_etablissement", "moyenne_tarifs",
        F.rank().over(Window.partitionBy("code_departement").orderBy(F.round("moyenne_tarifs", 6).desc()))
        .cast("int").alias("rang"),
        F.count(F.lit(1)).over(Window.partitionBy("code_departement")).alias("nb_ecoles"),
    )



COMPARABLE_COLUMNS = ["id_mutation", "id_parcelle", "type_local", "surface_fonciere", "prix_metre_carre",
                      "latitude_log", "longitude_log"]


#: differences in area, in m², within which comparable sales are looked for; the last search has no limit
AREA_STEPS = (0, 5, 50)
#: side of the cubes of space, in radii, for joins on type and area: these leave few candidates, so copies cost more
COMPARABLE_CUBES = 8


def _comparable_pairs(left: DataFrame, right: DataFrame, radius_km: float, equal_on: list[tuple[str, str]]) -> DataFrame:
    """Home sales (``s_``) and candidates (``c_``), given in either order, of different sales that are equal in ``equal_on``."""
    of_left, of_right = ("s", "c") if "s_id_mutation" in left.columns else ("c", "s")
    pairs = radius_join(left, right, radius_km, left_lat=f"{of_left}_latitude_log", left_lon=f"{of_left}_longitude_log",
                        right_lat=f"{of_right}_latitude_log", right_lon=f"{of_right}_longitude_log", rounded=False, distance_col=None,
                        equal_on=equal_on, spread_left=True, **({"cube_factor": COMPARABLE_CUBES} if len(equal_on) > 1 else {}))
    return pairs.where(F.col("s_id_mutation") != F.col("c_id_mutation"))


def comparable_sales(homes: DataFrame, radius_km: float = 1.0, top: int = 5, area_steps: tuple[int, ...] = AREA_STEPS) -> DataFrame:
    """For each home sale, the ``top`` sales of the same dwelling type within
    ``radius_km`` whose area is closest to its own (ties at the cut kept).

    ``homes`` are cleaned homes carrying ``id_mutation``; exact repeated rows count
    once. Candidates are only counted at first, by their difference in area: homes of the same
    area, then of nearly the same, and a wider range only for sales that still lack
    candidates. The counts tell which differences rank first, and one last join on type and area
    lists just these pairs, so no pair is ever sorted or stored.
    """
    checkpoint_dir(homes.sparkSession)
    sales = homes.distinct().select(*COMPARABLE_COLUMNS).withColumn("_sale", F.monotonically_increasing_id()).checkpoint()
    compared = ["id_mutation", "type_local", "surface_fonciere", "latitude_log", "longitude_log"]
    searching = sales.select("_sale", *[F.col(c).alias(f"s_{c}") for c in compared])
    others = sales.select(*[F.col(c).alias(f"c_{c}") for c in compared])
    by_sale = Window.partitionBy("_sale")
    upto = by_sale.orderBy("ecart").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = []
    for step in (*area_steps, None):
        left, right, equal_on = others, searching, [("c_type_local", "s_type_local")]
        if step is not None:
            # Areas at most a step apart lie in the same or neighbouring ranges of that width.
            own = F.floor(F.col("s_surface_fonciere") / (step or 1))
            right = right.withColumn("s_range", F.explode(F.array(own - 1, own, own + 1)) if step else own)
            left = left.withColumn("c_range", F.floor(F.col("c_surface_fonciere") / (step or 1)))
            equal_on.append(("c_range", "s_range"))
        counted = (_comparable_pairs(left, right, radius_km, equal_on)
                   .groupBy("_sale", F.abs(F.col("s_surface_fonciere") - F.col("c_surface_fonciere")).cast("int").alias("ecart")).agg(F.count(F.lit(1)).alias("_c")))
        if step is not None:
            counted = counted.where(F.col("ecart") <= step)
        best = counted.select("_sale", "ecart", (F.sum("_c").over(upto) - F.col("_c") + 1).cast("int").alias("rang"),
                              F.sum("_c").over(by_sale).alias("_found")).where(F.col("rang") <= top)
        if step is not None:  # sales with enough candidates have all that can rank first
            best = best.where(F.col("_found") >= top)
        ranked.append(best.select("_sale", "ecart", "rang").checkpoint())
        if step is not None:
            searching = searching.join(ranked[-1].select("_sale").distinct(), "_sale", "left_anti").checkpoint()

    area = F.col("surface_fonciere").cast("long")
    wanted = (reduce(DataFrame.unionByName, ranked).join(sales, "_sale")
              .withColumn("s_area", F.explode(F.array_distinct(F.array(area - F.col("ecart"), area + F.col("ecart")))))
              .select("ecart", "rang", "s_area", *[F.col(c).alias(f"s_{c}") for c in ("id_mutation", "id_parcelle", "type_local", "latitude_log", "longitude_log")]))
    listed = sales.select(area.alias("c_area"), *[F.col(c).alias(f"c_{c}") for c in COMPARABLE_COLUMNS if c != "surface_fonciere"])
    return _comparable_pairs(wanted, listed, radius_km, [("s_type_local", "c_type_local"), ("s_area", "c_area")]).select(
        F.col("s_id_mutation").alias("id_mutation"), F.col("s_id_parcelle").alias("id_parcelle"),
        F.col("c_id_mutation").alias("id_mutation_comparable"), F.col("c_id_parcelle").alias("id_parcelle_comparable"),
        "ecart", "rang", F.col("c_prix_metre_carre").alias("prix_comparable"))
