"""Shortlists for decisions: where new school classes reach most homes, and which communes offer most for their price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.functions.levels import MAIN_LEVELS
from geohousing.operators.nearest import HOME_LOCATION, nearest_distance_by_group
from geohousing.operators.quantiles import exact_median
from geohousing.operators.radius_join import radius_join
from geohousing.session import checkpoint_dir

SCHOOL_LOCATION = ["latitude_ecole", "longitude_ecole"]
_PLACES = {"left_lat": "latitude_log", "left_lon": "longitude_log", "right_lat": "latitude_ecole", "right_lon": "longitude_ecole"}
PRICE = "prix_median"
#: figures that agree to this many decimals are equal
DECIMALS = 6


def new_school_sites(homes: DataFrame, schools: DataFrame, level: str = "LYCEE", sites: int = 20, radius_km: float = 5) -> DataFrame:
    """Schools of other levels where added classes of ``level`` bring most homes (distinct locations) within ``radius_km`` of such
    a school, chosen one after another: each gains most of the homes that those before it leave without one.

    Homes that the same schools reach are interchangeable, so they are counted once by set of schools. There are as many sets as
    the directory's circles cut the map into, however many homes there are, and each choice is one small aggregate over them.
    """
    checkpoint_dir(homes.sparkSession)
    locations = homes.select(*HOME_LOCATION).distinct()
    of_level = F.col("degre_etude") == level
    unserved = radius_join(locations, schools.where(of_level).select(*SCHOOL_LOCATION).distinct(), radius_km, how="left_anti",
                           rounded=False, **_PLACES).checkpoint()
    reached = radius_join(unserved, schools.where(~of_level).select("code_etablissement", *SCHOOL_LOCATION).distinct(), radius_km,
                          rounded=False, distance_col=None, spread_left=True, **_PLACES)
    sets = (reached.groupBy(*HOME_LOCATION).agg(F.sort_array(F.collect_set("code_etablissement")).alias("codes"))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = locations.count()
    served, chosen = total - unserved.count(), []
    for rank in range(1, sites + 1):
        taken = F.array(*[F.lit(row[1]) for row in chosen]).cast("array<string>")
        best = (sets.where(~F.arrays_overlap("codes", taken)).select(F.explode("codes").alias("code"), "n").groupBy("code")
                .agg(F.sum("n").alias("gain")).orderBy(F.desc("gain"), "code").first())
        if best is None:
            break
        served += best.gain
        chosen.append((rank, best.code, best.gain, served / total))
    return homes.sparkSession.createDataFrame(chosen, "rang int, code_etablissement string, nb_logements long, part_desservie double")


def _unbeaten(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all ``parts`` that no other row beats in their array ``_figures``."""
    filled = [part for part in parts if len(part)]
    if not filled:
        return
    rows = pd.concat(filled)
    figures = np.stack(rows["_figures"].to_numpy())
    order = np.lexsort(figures.T[::-1])  # whatever beats a row stands before it
    best = np.empty((0, figures.shape[1]))
    kept = []
    for i in order:
        row = figures[i]
        if not ((best <= row).all(axis=1) & (best < row).any(axis=1)).any():
            best = np.vstack([best, row])
            kept.append(i)
    yield rows.iloc[kept]


def best_value_communes(homes: DataFrame, schools: DataFrame, levels: list[str] = MAIN_LEVELS) -> DataFrame:
    """Communes that no other beats on the median price per m² and the median distances to the nearest school of each level.

    ``homes`` carry ``code_commune``. One commune beats another if none of its figures is greater and one is smaller. A
    level without any school is NULL everywhere and doesn't count. Medians come from Spark; what is compared in Python is one row per
    commune of the country: first within each partition, then what these leave.
    """
    targets = schools.where(F.col("degre_etude").isin(*levels)).select("degre_etude", *SCHOOL_LOCATION).distinct()
    nearest = nearest_distance_by_group(homes.select(*HOME_LOCATION), targets, "degre_etude", levels, loc_lat="latitude_log",
                                        loc_lon="longitude_log", target_lat="latitude_ecole", target_lon="longitude_ecole")
    prices = homes.select("code_commune", F.lit(PRICE).alias("figure"), F.col("prix_metre_carre").alias("value"))
    ways = homes.select("code_commune", *HOME_LOCATION).join(nearest, HOME_LOCATION).select(
        "code_commune", F.concat(F.lit("dist_"), F.lower("degre_etude")).alias("figure"), F.col("distance_km").alias("value"))
    names = [PRICE, *[f"dist_{level.lower()}" for level in levels]]
    communes = (exact_median(prices.unionByName(ways), ["code_commune", "figure"], "value")
                .groupBy("code_commune").pivot("figure", names).agg(F.first("median")))
    compared = communes.withColumn("_figures", F.array(*[F.coalesce(F.round(name, DECIMALS), F.lit(0.0)) for name in names]))
    left = compared.mapInPandas(_unbeaten, compared.schema).repartition(1).mapInPandas(_unbeaten, compared.schema)
    return left.select("code_commune", *names)
