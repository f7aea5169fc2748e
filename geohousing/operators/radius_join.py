"""Great-circle radius join: every (left, right) pair within a distance, without
examining all pairs.

Spark has no spatial join, and a cross join followed by a distance filter is a
nested loop over every pair. This operator turns the theta join into an equi-join:

1. Each point is mapped to the unit sphere, (cos φ cos λ, cos φ sin λ, sin φ).
2. Two points at most ``d`` km apart on the surface are at most the chord
   ``w = 2 sin(d / 2R)`` apart in space, so they differ by at most ``w`` on each axis.
3. Space is cut into cubes of side ``c = 2w``. Each left point falls in exactly
   one cube. Each right point is copied to every cube its box ``[x ± w]³`` touches,
   which is always 2 per axis, so 8 cubes.
4. The sides are equi-joined on the cube key and the exact distance predicate is
   applied to the candidate pairs.

No pair is lost (the box covers every point within ``w``), and none is repeated
(each left point lives in one cube, and a right point's box never enters one cube
twice), so no ``distinct`` is needed and repeated input rows keep their
multiplicity. Poles and the antimeridian need no special case.

Physical strategy. The right side is meant to be the smaller one (schools). When
its exploded size is below a checked row bound it is broadcast, so the left side
(sales) is never shuffled: every left partition probes a hash table in place and
emits its pairs map-side, whatever the skew of the left side. Beyond the bound the
join shuffles both sides on the cube key; cubes with more candidate pairs than a task's
fair share are split over as many tasks as their counted pairs ask for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geohousing.functions.geo import (
    EARTH_RADIUS_KM,
    chord_for_distance,
    haversine_km,
    is_located,
    unit_vector,
)
from geohousing.session import checkpoint_dir

# Above this many exploded right rows the right side is not broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 8_000_000
CONF_MAX_BROADCAST_ROWS = "geohousing.radiusJoin.maxBroadcastRows"
# ... and above this estimated size (rows times the schema's default field widths).
DEFAULT_MAX_BROADCAST_BYTES = 512 * 1024 * 1024
CONF_MAX_BROADCAST_BYTES = "geohousing.radiusJoin.maxBroadcastBytes"

_CELL_FACTOR = 2.0
_REL_MARGIN = 1e-9
_ABS_MARGIN = 1e-12


# Float error of the haversine formula and of the unit vectors is far below a
# millimetre at these distances; pairs farther than this inside the search radius
# are decided by their chord alone.
_SURE_MARGIN_KM = 1e-6


def sure_chord(radius_km: float, rounded: bool) -> float:
    """Chord below which a pair certainly satisfies the distance predicate."""
    reach = radius_km + (0.5 if rounded else 0.0) - _SURE_MARGIN_KM
    return chord_for_distance(reach, EARTH_RADIUS_KM) * (1 - _REL_MARGIN) if reach > 0 else 0.0


def within_radius(chord2: Column, exact_km: Column, radius_km: float, rounded: bool) -> Column:
    """Distance predicate decided by the squared chord where it is clear, and by the
    exact (rounded or unrounded) haversine distance only in the thin shell around the
    radius, where the chord cannot tell. AND and OR stop at their first decisive
    operand, so the trigonometry runs only for pairs in that shell."""
    sure = sure_chord(radius_km, rounded)
    reach = search_chord(radius_km, rounded)
    return (chord2 <= F.lit(sure * sure)) | ((chord2 <= F.lit(reach * reach)) & (exact_km <= F.lit(radius_km)))


def rounded_km_from_chord(chord2: Column, haversine: Column) -> Column:
    """Great-circle distance rounded half to even to whole km, from the squared chord.

    2R·asin(chord / 2) equals the haversine distance up to float error far below a
    millimetre, and costs one ``asin`` instead of the haversine's six trigonometric
    calls. Only when it lies within a millimetre of a half kilometre, where that
    error could flip the rounding, is the haversine formula itself rounded, so the
    result always equals rounding the haversine distance.
    """
    approx = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(chord2) / 2))
    near_half = F.abs(approx - F.floor(approx) - F.lit(0.5)) < F.lit(_SURE_MARGIN_KM)
    return F.when(near_half, F.rint(haversine)).otherwise(F.rint(approx)).cast("int")


def search_chord(radius_km: float, rounded: bool) -> float:
    """Largest chord between two points that can satisfy the distance predicate.

    With rounded distances, ``rint(d) <= r`` holds up to ``d = r + 0.5``.
    """
    reach = radius_km + (0.5 if rounded else 0.0)
    return chord_for_distance(reach, EARTH_RADIUS_KM) * (1 + _REL_MARGIN) + _ABS_MARGIN


class _Grid:
    def __init__(self, chord: float, factor: float = _CELL_FACTOR):
        self.w = chord
        self.c = chord * factor
        self.n = int(math.ceil(1.0 / self.c)) + 2
        self.m = 2 * self.n + 1

    def key(self, ix: Column, iy: Column, iz: Column) -> Column:
        m = F.lit(self.m).cast("long")
        n = F.lit(self.n).cast("long")
        return ((ix.cast("long") + n) * m + (iy.cast("long") + n)) * m + (iz.cast("long") + n)

    def own_cell(self, x: Column, y: Column, z: Column) -> Column:
        c = F.lit(self.c)
        return self.key(F.floor(x / c), F.floor(y / c), F.floor(z / c))

    def touched_range(self, v: Column) -> Column:
        c, w = F.lit(self.c), F.lit(self.w)
        return F.sequence(F.floor((v - w) / c), F.floor((v + w) / c))


def work_parallelism(df: DataFrame) -> int:
    """Number of partitions that keeps every core busy: the larger of the default
    parallelism and the shuffle partition count."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _field_bytes(dtype: T.DataType) -> int:
    """Spark's default size estimate of a value of ``dtype`` (20 bytes for text)."""
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType)):
        return 8
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    return 20


def _max_broadcast_rows(df: DataFrame, override: int | None) -> int:
    if override is not None:
        return override
    value = df.sparkSession.conf.get(CONF_MAX_BROADCAST_ROWS, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    distance_col: str | None = "distance",
    rounded: bool = True,
    how: str = "inner",
    broadcast: bool | None = None,
    max_broadcast_rows: int | None = None,
    right_rows: int | None = None,
    equal_on: list[tuple[str, str]] | None = None,
    spread_left: bool | None = None,
    chord_col: str | None = None,
    cube_factor: float = _CELL_FACTOR,
) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows at most ``radius_km`` apart.

    With ``rounded`` the distance is the haversine distance rounded half to even to
    an integer, the pair is kept when that integer is at most the radius, and
    ``distance_col`` holds it as an int. Otherwise the unrounded distance (double) is
    compared and returned. Rows with a NULL or NaN coordinate never pair.

    ``how`` is ``inner`` (the pairs, left columns then right columns then the
    distance), ``left_semi`` (left rows with at least one partner) or ``left_anti``
    (left rows with none). Column names of the two sides must not collide.

    ``distance_col=None`` leaves the distance out (it is then never computed for pairs
    decided by their chord); ``chord_col`` adds the squared chord between the unit
    vectors, for later radius tests with ``within_radius``.

    ``equal_on`` lists (left column, right column) pairs that must also be equal;
    they join the cube key as hash keys, so candidates of other groups are never
    examined.

    ``cube_factor`` is the side of the cubes in search radii, at least 2. Right rows have 8 copies at 2 and
    about 2 at 8, but more candidates fail the distance test: larger cubes suit joins whose ``equal_on`` leaves few.

    ``spread_left`` spreads the left rows round-robin over the session's full
    parallelism first. Pass True when the left side is small in bytes but each row
    yields many pairs (distinct locations, per-location sums): adaptive execution
    would otherwise coalesce it into a single partition and run the whole join in
    one task. By default (None) the left side is spread only when its plan has
    fewer partitions than cores, which never happens for a large scanned input.

    ``broadcast`` forces (True) or forbids (False) broadcasting the exploded right
    side; by default it is broadcast when its row count, which is measured, times
    the explode factor stays within ``max_broadcast_rows`` and the estimated bytes
    within ``geohousing.radiusJoin.maxBroadcastBytes``.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    clash = (set(left.columns) & set(right.columns))
    if clash:
        raise ValueError(f"column names present on both sides: {sorted(clash)}")

    grid = _Grid(search_chord(radius_km, rounded), cube_factor)

    lx, ly, lz = unit_vector(left_lat, left_lon)
    left_located = left.where(is_located(left_lat, left_lon))
    if spread_left is None:
        spread_left = (not left.isStreaming) and left_located.rdd.getNumPartitions() < work_parallelism(left)
    if spread_left:
        left_located = left_located.repartition(work_parallelism(left))
    left_k = (left_located.withColumn("_lx", lx).withColumn("_ly", ly).withColumn("_lz", lz)
              .withColumn("_cell", grid.own_cell(F.col("_lx"), F.col("_ly"), F.col("_lz"))))

    rx, ry, rz = unit_vector(right_lat, right_lon)
    right_k = (
        right.where(is_located(right_lat, right_lon))
        .withColumn("_rx", rx).withColumn("_ry", ry).withColumn("_rz", rz)
        .withColumn("_ix", F.explode(grid.touched_range(F.col("_rx"))))
        .withColumn("_iy", F.explode(grid.touched_range(F.col("_ry"))))
        .withColumn("_iz", F.explode(grid.touched_range(F.col("_rz"))))
        .withColumn("_rcell", grid.key(F.col("_ix"), F.col("_iy"), F.col("_iz")))
        .drop("_ix", "_iy", "_iz")
    )

    if broadcast is None:
        limit = _max_broadcast_rows(left, max_broadcast_rows)
        byte_limit = int(left.sparkSession.conf.get(CONF_MAX_BROADCAST_BYTES, None) or DEFAULT_MAX_BROADCAST_BYTES)
        n_right = right_rows if right_rows is not None else right.where(is_located(right_lat, right_lon)).count()
        # Width of an exploded row: the right columns plus three coordinates and the key.
        row_bytes = sum(_field_bytes(f.dataType) for f in right.schema.fields) + 4 * 8
        broadcast = n_right * 8 <= limit and n_right * 8 * row_bytes <= byte_limit

    # The squared straight-line distance between the unit vectors rejects most grid
    # candidates and accepts most matches without trigonometry.
    chord2 = (F.pow(F.col("_lx") - F.col("_rx"), 2) + F.pow(F.col("_ly") - F.col("_ry"), 2)
              + F.pow(F.col("_lz") - F.col("_rz"), 2))
    dist = haversine_km(left_lat, left_lon, right_lat, right_lon)
    if rounded:
        dist_value = rounded_km_from_chord(chord2, dist)
    else:
        dist_value = dist
    within = within_radius(chord2, dist_value, radius_km, rounded)

    if broadcast:
        right_side = F.broadcast(right_k)
        left_side = left_k
        on = F.col("_cell") == F.col("_rcell")
    else:
        left_side, right_side = _salt_hot_cells(left_k, right_k, equal_on or ())
        on = (F.col("_cell") == F.col("_rcell")) & (F.col("_salt") == F.col("_rsalt"))

    for lcol, rcol in equal_on or []:
        on = on & (F.col(lcol) == F.col(rcol))

    if how == "inner":
        joined = left_side.join(right_side, on & within, "inner")
        extra = []
        if chord_col:
            joined = joined.withColumn(chord_col, chord2)
            extra.append(chord_col)
        if distance_col is None:
            return joined.select(*left.columns, *right.columns, *extra)
        return joined.withColumn(distance_col, dist_value).select(*left.columns, *right.columns, *extra, distance_col)
    # Semi and anti joins keep each left row once or drop it, with its multiplicity
    # intact: the hash join tests the distance while probing, so no pair is emitted.
    kept = left_side.join(right_side, on & within, how).select(*left.columns)
    if how == "left_anti":
        # A row without a location has no partner at any distance.
        kept = kept.unionByName(left.where(~is_located(left_lat, left_lon)))
    return kept


def _salt_hot_cells(left_k: DataFrame, right_k: DataFrame, equal_on: Sequence[tuple[str, str]] = ()) -> tuple[DataFrame, DataFrame]:
    """Split the left rows of join keys (a cube and the values of ``equal_on``) with many candidate pairs over several tasks.

    What a key costs is the number of its left rows times that of its right rows, which two
    partial aggregates tell. A key gets one task for each fair share (all pairs over the session's
    parallelism) that it holds, so at most as many keys as there are tasks are split, and the list
    of them is safe to broadcast. Left rows get a salt from a hash of their contents
    (deterministic, so a recomputed task gives the same split), and the right rows of the key are
    copied once per salt value.
    """
    checkpoint_dir(left_k.sparkSession)
    left_keys, right_keys = ["_cell", *[c for c, _ in equal_on]], ["_rcell", *[c for _, c in equal_on]]
    hot_keys = [f"_hot_{i}" for i in range(len(left_keys))]

    def rows_by_key(side: DataFrame, keys: list[str], name: str) -> DataFrame:
        return side.groupBy(*[F.col(key).alias(hot) for key, hot in zip(keys, hot_keys)]).agg(F.count(F.lit(1)).alias(name))

    pairs = (rows_by_key(left_k, left_keys, "_l").join(rows_by_key(right_k, right_keys, "_r"), hot_keys)
             .select(*hot_keys, (F.col("_l") * F.col("_r").cast("double")).alias("_pairs")).checkpoint())
    share = (pairs.agg(F.sum("_pairs")).first()[0] or 0) / work_parallelism(left_k)
    hot = F.broadcast(pairs.where(F.col("_pairs") > share).select(*hot_keys, F.ceil(F.col("_pairs") / F.lit(share or 1.0)).cast("int").alias("_salts")))

    def with_salts(side: DataFrame, keys: list[str]) -> DataFrame:
        return side.join(hot, [F.col(key) == F.col(hot_key) for key, hot_key in zip(keys, hot_keys)], "left")

    left_s = (
        with_salts(left_k, left_keys)
        .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left_k.columns]), F.coalesce("_salts", F.lit(1))).cast("int"))
        .drop(*hot_keys, "_salts")
    )
    right_s = (
        with_salts(right_k, right_keys)
        .withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
        .drop(*hot_keys, "_salts")
    )
    return left_s, right_s
