"""The batch job: cleaned schools and homes, home-school pairs within a radius, and
the mean price per square metre around each school.

The pair table is quadratic in dense areas under any join method, so reports that
only need figures per school take the sums of whole cells of space inside the radius
and compare single places only along its line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.operators.cleaning import filter_postal_range
from geohousing.operators.radius_join import radius_join
from geohousing.operators.radius_sums import sums_within_radius
from geohousing.schemas import HOME_PAIR_COLUMNS, PAIRS_OUT, PRICES_OUT, SCHOOL_PAIR_COLUMNS

DEFAULT_POSTAL_RANGE = (56000, 56999)
DEFAULT_RADIUS_KM = 50
LOCATION_SUMS = ["nb_lignes", "somme_prix", "somme_valeur", "somme_surface"]


def pair_homes_with_schools(
    homes: DataFrame,
    schools: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    home_extra: list[str] | None = None,
    school_extra: list[str] | None = None,
    **join_options,
) -> DataFrame:
    """Every (home row, school row) with rounded haversine distance at most ``radius_km``.

    Columns: the ten home columns of the pair table, then ``home_extra``, the five
    school columns, ``school_extra``, and ``distance`` (int km).
    """
    home_cols = HOME_PAIR_COLUMNS + (home_extra or [])
    school_cols = SCHOOL_PAIR_COLUMNS + (school_extra or [])
    left = homes.select(*home_cols, "latitude_log", "longitude_log")
    right = schools.select(*school_cols, "latitude_ecole", "longitude_ecole")
    pairs = radius_join(
        left, right, radius_km,
        left_lat="latitude_log", left_lon="longitude_log",
        right_lat="latitude_ecole", right_lon="longitude_ecole",
        **join_options,
    )
    return pairs.select(*home_cols, *school_cols, "distance")


def home_school_pairs(
    homes: DataFrame,
    schools: DataFrame,
    postal_range: tuple[int, int] | None = DEFAULT_POSTAL_RANGE,
    radius_km: float = DEFAULT_RADIUS_KM,
    **join_options,
) -> DataFrame:
    """The ``data_cross`` table: postal-filtered homes and schools within the radius.

    ``postal_range=None`` pairs the whole country.
    """
    h = filter_postal_range(homes, "code_postal", postal_range)
    s = filter_postal_range(schools, "code_postal_ecole", postal_range)
    return pair_homes_with_schools(h, s, radius_km, **join_options).select(*PAIRS_OUT)


def mean_price_by_school(pairs: DataFrame, with_count: bool = False) -> DataFrame:
    """Unweighted mean of ``prix_metre_carre`` per school code (a mean of ratios)."""
    aggs = [F.avg("prix_metre_carre").alias("moyenne_tarifs")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("nb_ventes"))
    return pairs.groupBy("code_etablissement").agg(*aggs)


def attach_school(means: DataFrame, schools: DataFrame) -> DataFrame:
    """Join per-code figures back to every school row of that code (inner)."""
    return means.join(schools, "code_etablissement", "inner")


def school_area_prices(pairs: DataFrame, schools: DataFrame,
                       postal_range: tuple[int, int] | None = DEFAULT_POSTAL_RANGE) -> DataFrame:
    """The ``data_tarifs`` table: mean price per code, attached to each postal-filtered school row.

    A code listed k times gives k rows with the pooled mean; a school with no pair
    has no row.
    """
    s = filter_postal_range(schools, "code_postal_ecole", postal_range)
    return attach_school(mean_price_by_school(pairs), s).select(*PRICES_OUT)


def location_price_sums(homes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sale lines reduced to one row per location (and ``keys``): line count, sum of prices per m², total value and area.

    Every sale at one place is at the same distance from every school, so sums per
    school can be built from these rows: the spatial join then runs once per place
    instead of once per sale line (flats of one building share their coordinates).
    """
    return homes.groupBy("latitude_log", "longitude_log", *(keys or [])).agg(
        F.count(F.lit(1)).alias("nb_lignes"), F.sum("prix_metre_carre").alias("somme_prix"),
        F.sum("valeur_fonciere").alias("somme_valeur"), F.sum("surface_fonciere").alias("somme_surface"))


def school_keys(schools: DataFrame) -> tuple[DataFrame, str]:
    """Schools with a compact key column for aggregating pairs, and its name.

    Hash aggregation over hundreds of millions of pairs is much cheaper on a 64-bit
    key than on a text code. The key is a hash of the code, used only after checking
    on the (small) school table that no two codes share it; otherwise the code
    itself is the key.
    """
    keyed = schools.withColumn("_sid", F.xxhash64("code_etablissement"))
    codes = keyed.select("code_etablissement", "_sid").distinct()
    if codes.groupBy("_sid").count().where(F.col("count") > 1).isEmpty():
        return keyed, "_sid"
    return schools.withColumn("_sid", F.col("code_etablissement")), "_sid"


def sums_by_school(homes: DataFrame, schools: DataFrame, radius_km: float | Sequence[float], aggs: list, home_keys: list[str] | None = None,
                   school_keys_kept: list[str] | None = None, radius_col: str | None = None) -> DataFrame:
    """Aggregates of sums by location over the schools within the radius, one row
    per school code: ``aggs`` add up ``nb_lignes``, ``somme_prix``, ``somme_valeur`` and ``somme_surface``, which come
    in parts of any size. Columns of homes (``home_keys``) or schools (``school_keys_kept``) divide the rows further, and so
    does ``radius_col``, which holds the radius where there are several."""
    keyed, key = school_keys(schools)
    kept = [key, *(school_keys_kept or [])]
    sums = sums_within_radius(location_price_sums(homes, home_keys), keyed.select(*kept, "latitude_ecole", "longitude_ecole"), radius_km,
                              LOCATION_SUMS, home_keys, place_lat="latitude_log", place_lon="longitude_log",
                              target_lat="latitude_ecole", target_lon="longitude_ecole", radius_col=radius_col)
    per_key = sums.groupBy(*kept, *(home_keys or []), *([radius_col] if radius_col else [])).agg(*aggs)
    codes = keyed.select("code_etablissement", key).distinct()
    return per_key.join(codes, key).drop(key)


def area_prices_of(homes: DataFrame, schools: DataFrame, postal_range: tuple[int, int] | None = DEFAULT_POSTAL_RANGE,
                   radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """The ``data_tarifs`` table straight from homes and schools, for when the pairs themselves aren't wanted: every place
    where homes were sold meets the schools once, however many sales it saw."""
    h = filter_postal_range(homes, "code_postal", postal_range)
    s = filter_postal_range(schools, "code_postal_ecole", postal_range)
    means = sums_by_school(h, s, radius_km, [(F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs")])
    return attach_school(means, s).select(*PRICES_OUT)


def school_area_prices_nationwide(homes: DataFrame, schools: DataFrame,
                                  radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Mean price and pair count per school code over the whole country."""
    means = sums_by_school(homes, schools, radius_km, [
        (F.sum("somme_prix") / F.sum("nb_lignes")).alias("moyenne_tarifs"),
        F.sum("nb_lignes").cast("long").alias("nb_ventes")])
    return attach_school(means, schools).select(
        "code_etablissement", "moyenne_tarifs", "nb_ventes", *PRICES_OUT[2:])
