"""Sums over everything within a radius, without listing all pairs.

A radius join meets every place within the radius, most of which lie well inside it. Here
space is cut into cells, each cut into smaller ones, and every cell keeps the sums of its places
and the box that encloses them. A target takes the sums of a cell whose box lies inside its radius
as a whole, leaves a cell outside it alone, and looks into the smaller cells only where the radius
runs through the box. Single places are compared only in the smallest cells along that line, by the
radius join's own test, so the sums cover exactly the pairs that the join would list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohousing.functions.geo import EARTH_RADIUS_KM, chord_for_distance, haversine_km, is_located, unit_vector
from geohousing.operators.radius_join import _Grid, rounded_km_from_chord, search_chord, sure_chord, work_parallelism
from geohousing.session import checkpoint_dir

#: a cell is cut into this many parts on each axis, as a power of two
PARTS_POWER = 2
SMALLEST_CELL_KM = 0.2
#: tables of cells or places up to this many rows go along with every task
MAX_BROADCAST_CELLS = 500_000
_BOX_MARGIN = 1e-12
_AXES = ("x", "y", "z")


def _sides(coarse: float) -> list[float]:
    """Sides of the cells, from the coarse cubes to the smallest cells."""
    sides, least = [coarse], chord_for_distance(SMALLEST_CELL_KM, EARTH_RADIUS_KM)
    while sides[-1] / 2 ** PARTS_POWER >= least:
        sides.append(sides[-1] / 2 ** PARTS_POWER)  # an exact division, so cells never cross the border of a larger one
    return sides


def _cell(side: float) -> Column:
    grid = _Grid(side / 2)
    return grid.own_cell(F.col("_x"), F.col("_y"), F.col("_z"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_CELLS else table


def sums_within_radius(places: DataFrame, targets: DataFrame, radius_km: float | Sequence[float], sums: list[str], keys: list[str] | None = None, *,
                       place_lat: str, place_lon: str, target_lat: str, target_lon: str, radius_col: str | None = None) -> DataFrame:
    """Partial sums of ``places`` at most ``radius_km`` (rounded distance) from each row of ``targets``.

    Returns the columns of ``targets`` without its location, ``keys`` of the places and ``sums``; a target has
    several rows, which add up to its sums. With several radii each has rows of its own, and ``radius_col`` tells which.
    ``targets`` and ``places`` must have no other column names in common.
    """
    keys = keys or []
    radii = list(radius_km) if isinstance(radius_km, Sequence) else [radius_km]
    checkpoint_dir(places.sparkSession)
    x, y, z = unit_vector(place_lat, place_lon)
    points = (places.where(is_located(place_lat, place_lon)).select(place_lat, place_lon, *keys, *sums)
              .withColumns({"_x": x, "_y": y, "_z": z}).checkpoint())
    grid = _Grid(search_chord(max(radii), True))
    sides = _sides(grid.c)

    searches = F.array(*[F.struct(F.lit(r).alias("_radius"), F.lit(search_chord(r, True)).alias("_reach"), F.lit(sure_chord(r, True)).alias("_sure"))
                         for r in radii])
    tx, ty, tz = unit_vector(target_lat, target_lon)
    named = [c for c in targets.columns if c not in (target_lat, target_lon)]
    carried = [*named, target_lat, target_lon, "_tx", "_ty", "_tz", "_radius", "_reach", "_sure"]
    # A row is either a cell that is still to be looked into, or (without one) sums that the target has.
    rows = (targets.where(is_located(target_lat, target_lon)).repartition(work_parallelism(targets)).withColumns({"_tx": tx, "_ty": ty, "_tz": tz})
            .select("*", F.inline(searches))
            .withColumn("_ix", F.explode(grid.touched_range(F.col("_tx")))).withColumn("_iy", F.explode(grid.touched_range(F.col("_ty"))))
            .withColumn("_iz", F.explode(grid.touched_range(F.col("_tz"))))
            .select(*carried, grid.key(F.col("_ix"), F.col("_iy"), F.col("_iz")).alias("_open"),
                    *[F.lit(None).cast(points.schema[c].dataType).alias(f"_has_{c}") for c in keys],
                    *[F.lit(None).cast(f.dataType).alias(f"_has_{f.name}") for f in points.agg(*[F.sum(c).alias(c) for c in sums]).schema]))
    result = [*named, *([F.col("_radius").alias(radius_col)] if radius_col else []), *[F.col(f"_has_{c}").alias(c) for c in (*keys, *sums)]]
    has_sums = F.col("_open").isNull()
    found = []
    same_keys: list[str] = []  # coarse cubes aren't told apart by key yet

    def meeting() -> Column:
        on = F.col("_open") == F.col("_parent")
        for key in same_keys:
            on = on & F.col(f"_has_{key}").eqNullSafe(F.col(key))
        return on

    for cells in _cells_by_size(points, sides, sums, keys):
        if cells.count() <= MAX_BROADCAST_CELLS:
            met = rows.join(F.broadcast(cells), meeting(), "left")  # sums go along, so that nothing is searched twice
        else:
            found.append(rows.where(has_sums).select(*result))
            met = rows.where(~has_sums).join(cells, meeting())
        met = met.withColumn("_apart", F.sqrt(_squared_chord())).where(has_sums | (F.col("_apart") - F.col("_half") <= F.col("_reach")))
        whole = F.col("_apart") + F.col("_half") <= F.col("_sure")
        rows = met.select(*carried, F.when(~has_sums & ~whole, F.col("_cell")).alias("_open"),
                          *[F.when(has_sums, F.col(f"_has_{c}")).otherwise(F.col(c)).alias(f"_has_{c}") for c in (*keys, *sums)])
        same_keys = keys
    chord2 = _squared_chord()
    km = rounded_km_from_chord(chord2, haversine_km(place_lat, place_lon, target_lat, target_lon))
    within = ((chord2 <= F.col("_sure") * F.col("_sure")) | ((chord2 <= F.col("_reach") * F.col("_reach")) & (km <= F.col("_radius"))))
    single = rows.where(~has_sums).join(_small(points.withColumn("_parent", _cell(sides[-1]))), meeting()).where(within)
    return reduce(DataFrame.unionAll, [*found, rows.where(has_sums).select(*result), single.select(
        *named, *([F.col("_radius").alias(radius_col)] if radius_col else []), *keys, *sums)])


def _cells_by_size(points: DataFrame, sides: list[float], sums: list[str], keys: list[str]) -> list[DataFrame]:
    """The cells of each size but the largest, large ones first: their sums, and the centre and half the diagonal of their box.

    Only the smallest cells are made of single places, every other size of the cells one size smaller.
    """
    ends = {f"_{end}{a}": f for a in _AXES for end, f in (("min", F.min), ("max", F.max))}
    parts, levels = points.select("*", *[F.col(name[0] + name[-1]).alias(name) for name in ends]), []
    for larger, side in zip(sides[-2::-1], sides[:0:-1]):
        boxes = (parts.withColumns({"_parent": _cell(larger), "_cell": _cell(side)}).groupBy("_parent", "_cell", *keys)
                 .agg(*[F.sum(c).alias(c) for c in sums], *[f(name).alias(name) for name, f in ends.items()]).checkpoint())
        levels.append(boxes.select("_parent", "_cell", *keys, *sums, *[((F.col(f"_min{a}") + F.col(f"_max{a}")) / 2).alias(f"_{a}") for a in _AXES],
                                   (F.sqrt(sum(F.pow(F.col(f"_max{a}") - F.col(f"_min{a}"), 2) for a in _AXES)) / 2 + _BOX_MARGIN).alias("_half")))
        parts = boxes.drop("_parent", "_cell").withColumns({f"_{a}": F.col(f"_min{a}") for a in _AXES})  # this corner lies in the cell, too
    return levels[::-1]


def _squared_chord() -> Column:
    return sum((F.pow(F.col(f"_{a}") - F.col(f"_t{a}"), 2) for a in _AXES[1:]), F.pow(F.col("_x") - F.col("_tx"), 2))
