"""Reports on schools: prices around them by quarter or commune, and what changes in the directory mean for homes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.functions.geo import round_half_even_int
from geohousing.functions.levels import MAIN_LEVELS, school_level
from geohousing.operators import cleaning
from geohousing.operators.nearest import HOME_LOCATION, nearest_distance_by_group, nearest_targets_by_group
from geohousing.plans.directory import STATE_CLOSING
from geohousing.plans.pairs import DEFAULT_RADIUS_KM, sums_by_school
from geohousing.plans.sales_reports import period_start

SCHOOL_LOCATION = ["latitude_ecole", "longitude_ecole"]
#: prices that differ by no more than this, in euros per m², count as equal
SAME_PRICE = 0.01
#: search radii for rounded distances of at most 50 km
RADII_TO_50_KM = (1.5, 5.0, 25.0, 50.5)


def school_price_trend(homes: DataFrame, schools: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Mean price per m² and pair count around each school code, by quarter of the sale. ``homes`` carry ``date_mutation``."""
    dated = homes.withColumn("trimestre", period_start("quarter"))
    return sums_by_school(dated, schools, radius_km, [
        (F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs"), F.sum("nb_lignes").cast("long").alias("nb_ventes")],
        home_keys=["trimestre"]).select("code_etablissement", "trimestre", "moyenne_tarifs", "nb_ventes")


def school_prices_by_commune(sales: DataFrame, schools: DataFrame) -> DataFrame:
    """Every directory school with the mean price per m² of the homes sold in its commune. Neither needs a location."""
    dwellings = sales
    for rule, broken in cleaning.home_rule_checks():
        if rule != cleaning.RULE_NO_COORDS:
            dwellings = dwellings.where(~broken)
    means = cleaning.with_area_and_price(dwellings).groupBy("code_commune").agg(
        F.avg("prix_metre_carre").alias("moyenne_tarifs"), F.count(F.lit(1)).alias("nb_ventes"))
    return schools.withColumn("degre_etude", school_level()).join(means, "code_commune").select(
        "code_etablissement", "appellation_officielle", "degre_etude", "code_commune", "moyenne_tarifs", "nb_ventes")


def school_catchment_overlap(homes: DataFrame, schools: DataFrame, levels: list[str] = MAIN_LEVELS) -> DataFrame:
    """Home locations with two or more schools of one level at the same nearest distance (whole km, up to 50)."""
    targets = schools.where(F.col("degre_etude").isin(*levels)).select("code_etablissement", "degre_etude", *SCHOOL_LOCATION).distinct()
    nearest = nearest_targets_by_group(homes.select(*HOME_LOCATION), targets, "degre_etude", levels, radii=(2.5, 5.0, 25.0, 50.0),
                                       loc_lat="latitude_log", loc_lon="longitude_log", target_lat="latitude_ecole", target_lon="longitude_ecole")
    codes = nearest.groupBy(*HOME_LOCATION, "degre_etude", "distance").agg(F.sort_array(F.collect_set("code_etablissement")).alias("codes"))
    return codes.where(F.size("codes") >= 2).select(
        *HOME_LOCATION, "degre_etude", "distance", F.size("codes").cast("long").alias("nb_ecoles"), "codes")


def _whole_km_to_nearest(locations: DataFrame, schools: DataFrame, levels: list[str], name: str) -> DataFrame:
    near = nearest_distance_by_group(locations, schools, "degre_etude", levels, radii=RADII_TO_50_KM, loc_lat="latitude_log",
                                     loc_lon="longitude_log", target_lat="latitude_ecole", target_lon="longitude_ecole")
    return near.select(*HOME_LOCATION, "degre_etude", round_half_even_int(F.col("distance_km")).alias(name)).where(F.col(name) <= 50)


def school_closure_impact(homes: DataFrame, schools: DataFrame, levels: list[str] = MAIN_LEVELS) -> DataFrame:
    """Home locations whose way to the nearest school of a level grows once schools marked as closing are gone, in whole km.
    NULL if none is left within 50 km. ``schools`` carry ``code_etat_etablissement``."""
    locations, of_level = homes.select(*HOME_LOCATION), schools.where(F.col("degre_etude").isin(*levels))
    staying = of_level.where(~F.coalesce(F.col("code_etat_etablissement") == STATE_CLOSING, F.lit(False)))
    before = _whole_km_to_nearest(locations, of_level, levels, "distance_avant")
    after = _whole_km_to_nearest(locations, staying, levels, "distance_apres")
    return before.join(after, [*HOME_LOCATION, "degre_etude"], "left").where(
        F.col("distance_apres").isNull() | (F.col("distance_apres") > F.col("distance_avant"))).select(
        *HOME_LOCATION, "degre_etude", "distance_avant", "distance_apres")


def school_price_changes(homes: DataFrame, before: DataFrame, after: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """School codes whose mean nearby price appears ('nouveau'), disappears ('disparu') or changes ('modifie') from one cleaned
    directory to the next.

    A price depends on where a code's schools lie and on nothing else, so only codes whose locations changed are
    worked out, for both directories in one join.
    """
    places = {v: s.groupBy("code_etablissement", *SCHOOL_LOCATION).agg(F.count(F.lit(1)).alias("fois")) for v, s in (("avant", before), ("apres", after))}
    both = places["avant"].withColumn("edition", F.lit("avant")).unionByName(places["apres"].withColumn("edition", F.lit("apres")))
    moved = both.groupBy("code_etablissement", *SCHOOL_LOCATION, "fois").agg(F.count(F.lit(1)).alias("editions")).where("editions = 1")
    changed = both.join(moved.select("code_etablissement").distinct(), "code_etablissement", "left_semi")
    rows = changed.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("fois").cast("int")))).select("code_etablissement", "edition", *SCHOOL_LOCATION)
    prices = sums_by_school(homes, rows, radius_km, [(F.sum("somme_prix") / F.sum("nb_lignes")).alias("prix")], school_keys_kept=["edition"])
    wide = prices.groupBy("code_etablissement").pivot("edition", ["avant", "apres"]).agg(F.first("prix")).withColumnsRenamed(
        {"avant": "prix_avant", "apres": "prix_apres"})
    status = (F.when(F.col("prix_avant").isNull(), "nouveau").when(F.col("prix_apres").isNull(), "disparu")
              .when(F.abs(F.col("prix_avant") - F.col("prix_apres")) > SAME_PRICE, "modifie"))
    return wide.withColumn("statut", status).where("statut IS NOT NULL").select("code_etablissement", "statut", "prix_avant", "prix_apres")
