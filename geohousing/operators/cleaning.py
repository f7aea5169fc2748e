"""Cleaning of the school directory and the sales register.

All steps are narrow transformations (no shuffle): they run inside the scan's
stage, and their predicates on raw columns are pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohousing.functions.geo import is_located
from geohousing.functions.levels import school_level
from geohousing.schemas import HOMES_OUT, SCHOOLS_OUT

DWELLING_TYPES = ("Maison", "Appartement")
MIN_BUILT_AREA_M2 = 9

# Cleaning rules of the home table, in the order they are checked. A line breaking
# several rules is reported under the first one.
RULE_NOT_DWELLING = "type_non_logement"
RULE_NO_AREA = "surface_absente"
RULE_SMALL_AREA = "surface_petite"
RULE_NO_VALUE = "valeur_absente"
RULE_NO_COORDS = "coordonnees_absentes"
RULE_NO_POSTAL_CODE = "code_postal_absent"
RULE_REPEATED = "ligne_repetee"


def filter_region(schools: DataFrame, region: str | None = None) -> DataFrame:
    """Keep one region by exact equality (case and spaces matter); ``None`` keeps all."""
    if region is None:
        return schools
    return schools.where(F.col("region") == F.lit(region))


def with_school_level(schools: DataFrame, code: str = "code_nature_ecole") -> DataFrame:
    return schools.withColumn("degre_etude", school_level(code))


def filter_postal_range(df: DataFrame, column: str, bounds: tuple[int, int] | None = (56000, 56999)) -> DataFrame:
    """Keep rows whose postal code lies in the inclusive range; NULL codes are dropped."""
    if bounds is None:
        return df
    low, high = bounds
    return df.where(F.col(column).between(low, high))


def clean_schools(raw: DataFrame, region: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Located schools with their level: the ``data_ecoles`` table.

    Repeated rows and repeated codes are kept. ``keep`` adds directory columns
    (for example ``code_departement``) after the seven published ones.
    """
    schools = filter_region(raw, region)
    schools = schools.where(is_located("latitude_ecole", "longitude_ecole"))
    schools = with_school_level(schools)
    return schools.select(*SCHOOLS_OUT, *(keep or []))


def home_rule_checks(lat: str = "latitude", lon: str = "longitude",
                     min_area: int = MIN_BUILT_AREA_M2) -> list[tuple[str, Column]]:
    """(rule, failing-condition) pairs of the home cleaning rules, in order.

    Each condition is true exactly when the row breaks the rule (never NULL).
    """
    area = F.col("surface_reelle_bati")
    value = F.col("valeur_fonciere")
    return [
        (RULE_NOT_DWELLING, ~F.coalesce(F.col("type_local").isin(*DWELLING_TYPES), F.lit(False))),
        (RULE_NO_AREA, area.isNull()),
        (RULE_SMALL_AREA, F.coalesce(area < min_area, F.lit(False))),
        (RULE_NO_VALUE, value.isNull() | F.isnan(value)),
        (RULE_NO_COORDS, ~is_located(lat, lon)),
    ]


def accepted_home(lat: str = "latitude", lon: str = "longitude", min_area: int = MIN_BUILT_AREA_M2) -> Column:
    ok = F.lit(True)
    for _, broken in home_rule_checks(lat, lon, min_area):
        ok = ok & ~broken
    return ok


def first_broken_rule(lat: str = "latitude", lon: str = "longitude", min_area: int = MIN_BUILT_AREA_M2) -> Column:
    """Name of the first cleaning rule a sale line breaks, NULL when it breaks none."""
    expr = None
    for rule, broken in home_rule_checks(lat, lon, min_area):
        expr = F.when(broken, F.lit(rule)) if expr is None else expr.when(broken, F.lit(rule))
    return expr


def with_area_and_price(df: DataFrame) -> DataFrame:
    """``surface_fonciere`` = the larger of built and land area (land NULL as 0);
    ``prix_metre_carre`` = value / that area, unrounded (NULL for a zero area)."""
    area = F.greatest(F.col("surface_reelle_bati"), F.coalesce(F.col("surface_terrain"), F.lit(0)))
    return (df.withColumn("surface_fonciere", area.cast("int"))
              .withColumn("prix_metre_carre", F.try_divide(F.col("valeur_fonciere"), F.col("surface_fonciere").cast("double"))))


def clean_homes(sales: DataFrame, keep: list[str] | None = None, min_area: int = MIN_BUILT_AREA_M2) -> DataFrame:
    """Located, valued houses and flats with area and price: the ``data_log`` table.

    ``sales`` has the register's raw ``longitude``/``latitude`` columns. Every line
    is kept, including repeated lines and several lines of one sale. ``keep`` adds
    register columns (such as ``code_commune`` or ``id_mutation``) after the twelve
    published ones, for reports that group by them.
    """
    # The first tests say nothing new, but in this plain form the Parquet scan applies them.
    dwellings = sales.where(F.col("type_local").isin(*DWELLING_TYPES) & (F.col("surface_reelle_bati") >= min_area))
    homes = dwellings.where(accepted_home("latitude", "longitude", min_area))
    homes = with_area_and_price(homes).withColumnsRenamed({"longitude": "longitude_log", "latitude": "latitude_log"})
    return homes.select(*HOMES_OUT, *(keep or []))
