"""Nearest schools of homes, built on the radius join.

Nearest-school questions depend only on a home's location, never on the sale line,
so they are answered once per distinct location and then attached to the sale
lines. Repeated sales at one place then cost nothing extra in the spatial step.

Locations of one small cube of space have nearly the same nearest schools, so the schools are searched once
per cube, around one of its locations: those that can be among the nearest of any location in the cube lie hardly
farther than the nearest of that one. Each location then compares these few only, and no list of pairs is
shuffled or sorted, however many homes a place has.

Cubes start with small radii, which widen for those that are still without enough schools. In practice almost
every cube is settled there. For the remote rest of a search without limit, wider cubes are compared instead of points:
the numbers of schools in them bound how far the nearest can be, and only schools in
cubes within that bound are candidates. The answer is exact, and a remote home never
meets all schools.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geohousing.functions.geo import haversine_km, is_located, round_half_even_int, small_cube, unit_vector
from geohousing.operators.cleaning import filter_postal_range
from geohousing.operators.radius_join import radius_join, work_parallelism
from geohousing.schemas import HOME_PAIR_COLUMNS, PAIRS_OUT, SCHOOL_PAIR_COLUMNS
from geohousing.session import checkpoint_dir

HOME_LOCATION = ["latitude_log", "longitude_log"]

# Search radii in km; the last one has no limit.
RADII_KM = (1.5, 5.0, 25.0, math.inf)

#: greatest distance in km between locations that search together
TOGETHER_KM = 0.2

# Cubes that narrow down a search without limit: the smallest have sides of about 25 km, the others are these times as wide.
SMALLEST_CUBE = 1 / 256
CUBE_WIDTHS = (64, 8, 1)


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _wider_cube(cube: str, times: int) -> Column:
    return F.struct(*[F.floor(F.col(cube)[axis] / times).alias(axis) for axis in "xyz"])


def _facing_cubes(starts: DataFrame, ends: DataFrame, k: int) -> DataFrame:
    """Pairs of smallest cubes (``_from``, ``_to``) such that ``_to`` may hold one of the ``k`` nearest targets of a point in
    ``_from``. ``starts`` and ``ends`` are points with their cube and a ``_group``; only equal groups meet.

    Two points are as far apart as the corners of their cubes, give or take one diagonal each way. Cubes that hold ``k`` targets
    together so bound the distance to the k-th, and what begins beyond the bound is out. Wide cubes come first, and
    only what they leave is divided further. How many cubes there are depends on the earth's surface, not on the data.
    """
    occupied, counts = starts.select("_group", "_from").distinct(), ends.groupBy("_group", "_to").agg(F.count(F.lit(1)).alias("_n"))
    left = None
    for i, times in enumerate(CUBE_WIDTHS):
        parent = CUBE_WIDTHS[max(i - 1, 0)]
        a = occupied.select("_group", _wider_cube("_from", parent).alias("_in_a"), _wider_cube("_from", times).alias("_a")).distinct()
        b = (counts.groupBy("_group", _wider_cube("_to", parent).alias("_in_b"), _wider_cube("_to", times).alias("_b"))
             .agg(F.sum("_n").alias("_n")))
        pairs = a.join(b, "_group") if left is None else left.join(a, ["_group", "_in_a"]).join(b, ["_group", "_in_b"])
        apart = F.sqrt(reduce(Column.__add__, [F.pow(F.col("_a")[axis] - F.col("_b")[axis], 2) for axis in "xyz"]))
        of_cube = Window.partitionBy("_group", "_a")
        found = pairs.withColumn("_apart", apart).withColumn("_so_far", F.sum("_n").over(of_cube.orderBy("_apart")))
        bound = F.min(F.when(F.col("_so_far") >= k, F.col("_apart"))).over(of_cube)
        left = (found.withColumn("_bound", F.coalesce(bound, F.lit(math.inf)) + 2 * math.sqrt(3) + 1e-6)
                .where("_apart <= _bound").select("_group", F.col("_a").alias("_in_a"), F.col("_b").alias("_in_b")))
    return left.withColumnsRenamed({"_in_a": "_from", "_in_b": "_to"})


def nearest_candidates(left: DataFrame, right: DataFrame, k: int, *, left_lat: str, left_lon: str, right_lat: str, right_lon: str,
                       distance_col: str, equal_on: tuple[str, str] | None = None) -> DataFrame:
    """Every left row with its ``k`` nearest right rows (ties kept) and some farther ones, at whatever distance, and the
    unrounded ``distance_col``. With ``equal_on``, only rows with equal values in these two columns meet."""
    groups = [F.col(c) for c in equal_on] if equal_on else [F.lit(0), F.lit(0)]

    def placed(df: DataFrame, lat: str, lon: str, group: Column, name: str) -> DataFrame:
        cube = F.struct(*[F.floor(v / SMALLEST_CUBE).alias(axis) for axis, v in zip("xyz", unit_vector(lat, lon))])
        return df.where(is_located(lat, lon)).withColumns({"_group": group, name: cube})

    starts, ends = placed(left, left_lat, left_lon, groups[0], "_from"), placed(right, right_lat, right_lon, groups[1], "_to")
    facing = _cut_lineage(_facing_cubes(starts, ends, k))
    return starts.join(facing.join(ends, ["_group", "_to"]), ["_group", "_from"]).select(
        *left.columns, *right.columns, haversine_km(left_lat, left_lon, right_lat, right_lon).alias(distance_col))


def _met_together(locations: DataFrame, targets: DataFrame, k: int, radii: tuple[float, ...], *, left_lat: str, left_lon: str, right_lat: str,
                  right_lon: str, group: tuple[str, list[str]] | None = None, margin_km: float = 0.0) -> tuple[DataFrame | None, DataFrame | None]:
    """Distinct ``locations`` with ``_met``, an array of targets that holds their ``k`` nearest, all that are at most ``margin_km``
    farther, and some more; and the locations that need a search without limit, if ``radii`` end with one.

    With ``group``, a column of the targets and its values, every value is searched on its own and named in ``_want``.
    """
    of_cube = ["_cube", "_want"] if group else ["_cube"]
    placed = _cut_lineage(locations.select(left_lat, left_lon).where(is_located(left_lat, left_lon)).distinct()
                          .withColumn("_cube", small_cube(left_lat, left_lon, TOGETHER_KM)))
    cubes = placed.groupBy("_cube").agg(F.min(F.struct(left_lat, left_lon)).alias("_at")).select("_cube", "_at.*")
    if group:
        cubes = cubes.withColumn("_want", F.explode(F.array(*map(F.lit, group[1]))))
    settled = []
    for radius in radii:
        if radius == math.inf:
            break
        # All locations of the cube are less than TOGETHER_KM from the one that searches for them.
        reach, slack = radius + TOGETHER_KM, 2 * TOGETHER_KM + margin_km
        near = radius_join(cubes.repartition(work_parallelism(cubes), *of_cube), targets, reach, left_lat=left_lat, left_lon=left_lon, right_lat=right_lat,
                           right_lon=right_lon, rounded=False, distance_col="_apart", equal_on=[("_want", group[0])] if group else None, spread_left=False)
        found = near.groupBy(*of_cube).agg(F.sort_array(F.collect_list(F.struct("_apart", F.struct(*targets.columns).alias("_target")))).alias("_near"))
        found = found.withColumn("_bound", F.get("_near", F.lit(k - 1))["_apart"] + slack)
        if radius != radii[-1]:
            found = found.where(F.col("_bound") <= reach)
        candidates = F.filter("_near", lambda t: t["_apart"] <= F.coalesce("_bound", F.lit(math.inf)))
        settled.append(_cut_lineage(found.select(*of_cube, F.transform(candidates, lambda t: t["_target"]).alias("_met"))))
        if radius != radii[-1]:
            cubes = _cut_lineage(cubes.join(settled[-1].select(*of_cube), of_cube, "left_anti"))
    met = placed.join(reduce(DataFrame.unionByName, settled), "_cube").drop("_cube") if settled else None
    rest = placed.join(cubes.select(*of_cube), "_cube").drop("_cube") if radii[-1] == math.inf else None
    return met, None if rest is None or rest.isEmpty() else rest


def nearest_schools_by_level(
    homes: DataFrame,
    schools: DataFrame,
    levels: list[str],
    radius_km: float = 50,
    postal_range: tuple[int, int] | None = (56000, 56999),
) -> DataFrame:
    """For each home and each level, the pair rows with the closest schools of that
    level within ``radius_km`` (rounded distance), ties kept.

    Homes are identified by their location. A location with no school of a level in
    range has no row for it. Returns the sixteen pair columns.
    """
    h = filter_postal_range(homes, "code_postal", postal_range)
    s = filter_postal_range(schools, "code_postal_ecole", postal_range).select(*SCHOOL_PAIR_COLUMNS, "latitude_ecole", "longitude_ecole")
    nearest = nearest_targets_by_group(
        h.select(*HOME_LOCATION), s, "degre_etude", levels, radii=(*[r for r in RADII_KM if r < radius_km], radius_km),
        loc_lat="latitude_log", loc_lon="longitude_log", target_lat="latitude_ecole", target_lon="longitude_ecole",
    ).select(*HOME_LOCATION, *SCHOOL_PAIR_COLUMNS, "distance")
    homes_at = h.select(*HOME_PAIR_COLUMNS, *HOME_LOCATION)
    return homes_at.join(nearest, HOME_LOCATION, "inner").select(*PAIRS_OUT)


def k_nearest(
    locations: DataFrame,
    targets: DataFrame,
    k: int,
    *,
    loc_lat: str,
    loc_lon: str,
    target_lat: str,
    target_lon: str,
    distance_col: str = "distance_km",
    rank_col: str = "rang",
    radii: tuple[float, ...] = RADII_KM,
) -> DataFrame:
    """For each distinct location, the targets whose rank by unrounded distance is
    at most ``k``, where rank = 1 + number of strictly closer targets (ties at the
    cut all stay), up to the last of ``radii``.
    """
    keys = [loc_lat, loc_lon]
    places = {"left_lat": loc_lat, "left_lon": loc_lon, "right_lat": target_lat, "right_lon": target_lon}
    met, rest = _met_together(locations, targets, k, radii, **places)
    results = []
    if met is not None:
        by_distance = F.sort_array(F.transform("_met", lambda t: F.struct(
            haversine_km(loc_lat, loc_lon, t[target_lat], t[target_lon]).alias("km"), t.alias("target"))))
        ranked = (met.select(*keys, by_distance.alias("_sorted")).select(*keys, F.col("_sorted.km").alias("_all_km"), F.explode("_sorted").alias("_t"))
                  .withColumn(rank_col, F.array_position("_all_km", F.col("_t.km"))))  # the first of equal distances
        results.append(ranked.where((F.col(rank_col) <= k) & (F.col("_t.km") <= radii[-1]))
                       .select(*keys, "_t.target.*", F.col("_t.km").alias(distance_col), rank_col))
    if rest is not None:
        far = nearest_candidates(rest, targets, k, distance_col=distance_col, **places)
        results.append(far.withColumn(rank_col, F.rank().over(Window.partitionBy(*keys).orderBy(distance_col))).where(F.col(rank_col) <= k))
    return reduce(DataFrame.unionByName, results).withColumn(rank_col, F.col(rank_col).cast("int"))


def nearest_distance_by_group(
    locations: DataFrame,
    targets: DataFrame,
    group_col: str,
    groups: list[str],
    *,
    loc_lat: str,
    loc_lon: str,
    target_lat: str,
    target_lon: str,
    radii: tuple[float, ...] = RADII_KM,
) -> DataFrame:
    """Smallest unrounded distance from each distinct location to a target of each
    of ``groups``, up to the last of ``radii``: columns (location, group, ``distance_km``).
    A group without any target gives no row.
    """
    keys = [loc_lat, loc_lon]
    present = [g for g in groups
               if not targets.where(F.col(group_col) == F.lit(g)).isEmpty()]
    if not present:
        return locations.sparkSession.createDataFrame(
            [], f"`{loc_lat}` double, `{loc_lon}` double, `{group_col}` string, distance_km double")
    places = {"left_lat": loc_lat, "left_lon": loc_lon, "right_lat": target_lat, "right_lon": target_lon}
    wanted = targets.select(group_col, target_lat, target_lon)
    met, rest = _met_together(locations, wanted, 1, radii, group=(group_col, present), **places)
    results = []
    if met is not None:
        km = F.array_min(F.transform("_met", lambda t: haversine_km(loc_lat, loc_lon, t[target_lat], t[target_lon])))
        results.append(met.select(*keys, F.col("_want").alias(group_col), km.alias("distance_km")).where(F.col("distance_km") <= radii[-1]))
    if rest is not None:
        far = nearest_candidates(rest, wanted, 1, distance_col="distance_km", equal_on=("_want", group_col), **places)
        results.append(far.groupBy(*keys, group_col).agg(F.min("distance_km").alias("distance_km")))
    return _cut_lineage(reduce(DataFrame.unionByName, results))


def nearest_targets_by_group(
    locations: DataFrame,
    targets: DataFrame,
    group_col: str,
    groups: list[str],
    *,
    loc_lat: str,
    loc_lon: str,
    target_lat: str,
    target_lon: str,
    radii: tuple[float, ...],
) -> DataFrame:
    """The targets of each of ``groups`` at the smallest rounded distance from each distinct location, ties kept, up to
    the last of ``radii``, which has a limit: (location, target columns, ``distance``)."""
    # Distances that round to the same whole km differ by at most one.
    met, _ = _met_together(locations, targets, 1, (*radii[:-1], radii[-1] + 0.5), group=(group_col, groups), margin_km=1.0,
                           left_lat=loc_lat, left_lon=loc_lon, right_lat=target_lat, right_lon=target_lon)
    rounded = F.transform("_met", lambda t: F.struct(
        round_half_even_int(haversine_km(loc_lat, loc_lon, t[target_lat], t[target_lon])).alias("km"), t.alias("target")))
    near = met.select(loc_lat, loc_lon, rounded.alias("_all")).select(
        loc_lat, loc_lon, F.array_min("_all.km").alias("distance"), F.explode("_all").alias("_t"))
    return near.where((F.col("_t.km") == F.col("distance")) & (F.col("distance") <= radii[-1])).select(loc_lat, loc_lon, "_t.target.*", "distance")


def nearest_level_distances_wide(homes: DataFrame, schools: DataFrame, levels: list[str]) -> DataFrame:
    """One row per distinct home location with the rounded distance to its nearest
    school of each level, no radius limit; NULL when the level has no school."""
    s = schools.where(F.col("degre_etude").isin(*levels)).select("degre_etude", "latitude_ecole", "longitude_ecole")
    best = nearest_distance_by_group(
        homes.select(*HOME_LOCATION), s, "degre_etude", levels,
        loc_lat="latitude_log", loc_lon="longitude_log", target_lat="latitude_ecole", target_lon="longitude_ecole",
    )
    wide = best.groupBy(*HOME_LOCATION).pivot("degre_etude", levels).agg(F.first(round_half_even_int(F.col("distance_km"))))
    locations = homes.select(*HOME_LOCATION).where(F.col("latitude_log").isNotNull()).distinct()
    out = locations.join(wide, HOME_LOCATION, "left")
    return out.select(*HOME_LOCATION, *[F.col(level).cast("int").alias(f"dist_{level.lower()}") for level in levels])
