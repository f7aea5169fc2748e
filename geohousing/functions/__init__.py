"""Native column expressions: distances, school levels, text normalisation."""

from geohousing.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km_rounded,
    haversine_km,
    is_located,
    round_half_even_int,
    unit_vector,
)
from geohousing.functions.levels import LEVEL_CODES, LEVELS, MAIN_LEVELS, UNCLASSIFIED, school_level

__all__ = [
    "EARTH_RADIUS_KM",
    "LEVEL_CODES",
    "LEVELS",
    "MAIN_LEVELS",
    "UNCLASSIFIED",
    "distance_km_rounded",
    "haversine_km",
    "is_located",
    "round_half_even_int",
    "school_level",
    "unit_vector",
]
