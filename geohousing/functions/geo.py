"""Great-circle distance and unit-sphere coordinates as native column expressions.

Everything here is a plain Catalyst expression, so it stays inside whole-stage
code generation and needs no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees, unrounded.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2); d = 2R · atan2(√a, √(1 − a)).
    A NULL coordinate gives NULL. ``1 - a`` is clamped at zero so float error near
    antipodes cannot take the square root of a negative number; ``greatest`` skips
    NULLs, so the clamp cannot turn a NULL into a number.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - a)))


def round_half_even_int(x: Column) -> Column:
    """Round to the nearest integer with halves to even, as an int (NULL stays NULL)."""
    return F.rint(x).cast("int")


def distance_km_rounded(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in whole kilometres, halves rounded to even."""
    return round_half_even_int(haversine_km(lat1, lon1, lat2, lon2))


def unit_vector(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere: (cos φ cos λ, cos φ sin λ, sin φ)."""
    phi = F.radians(_col(lat))
    lmb = F.radians(_col(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_distance(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance between two unit-sphere points ``distance_km`` apart on the surface."""
    angle = min(distance_km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def is_located(lat: str | Column, lon: str | Column) -> Column:
    """Both coordinates present and not NaN."""
    return (_col(lat).isNotNull() & ~F.isnan(_col(lat))
            & _col(lon).isNotNull() & ~F.isnan(_col(lon)))


def grid_cell(x: str | Column, size: float) -> Column:
    """Index of the cell of width ``size`` holding coordinate ``x`` (floor in double precision)."""
    return F.floor(_col(x) / F.lit(size)).cast("int")


def small_cube(lat: str, lon: str, across_km: float) -> Column:
    """The cube of space that holds a location; two locations of one cube are less than ``across_km`` apart."""
    side = chord_for_distance(across_km, EARTH_RADIUS_KM) / 3 ** 0.5 * (1 - 1e-6)
    return F.struct(*[F.floor(x / side).alias(axis) for axis, x in zip("xyz", unit_vector(lat, lon))])
