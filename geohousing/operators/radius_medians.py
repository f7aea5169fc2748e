"""Exact medians of everything within a radius, without keeping the pairs.

Values are first counted by wide interval, from counts by cells of space, which tells in which interval a
target's median lies. Only places with a value of that interval then meet the target, counted by narrow
intervals, and of these only the ones of one narrow interval, counted by value. Places are handed out by
location, so that those around a target meet it in few tasks, and only counts leave a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geohousing.functions.geo import is_located, small_cube
from geohousing.operators.quantiles import value_interval
from geohousing.operators.radius_join import radius_join, work_parallelism
from geohousing.operators.radius_sums import sums_within_radius
from geohousing.session import checkpoint_dir

#: intervals for each factor of e between two values, wide and narrow ones; each narrow one lies in one wide one
INTERVALS_PER_E_FOLD = (16, 4096)
#: places less than this far apart mostly go to the same task
NEIGHBOURHOOD_KM = 10
#: tasks for each core, as places in towns have more targets than others
TASKS_PER_CORE = 4


def medians_within_radius(places: DataFrame, targets: DataFrame, value: str, radius_km: float, *, place_lat: str, place_lon: str,
                          target_lat: str, target_lon: str, counts: dict[str, Column] | None = None) -> DataFrame:
    """The two middle values of ``value`` over the places at most ``radius_km`` (rounded distance) from each row of ``targets``.

    Returns the columns of ``targets``, ``n`` (places with a value, neither NULL nor NaN), ``low`` and ``high`` (equal for an
    odd ``n``), and for each entry of ``counts`` the number of these places that meet its condition. Targets without such a place
    have no row. ``targets`` and ``places`` must have no column names in common.
    """
    counts = counts or {}
    checkpoint_dir(places.sparkSession)
    number = F.col(value).cast("double")
    wide, narrow = (value_interval(F.col("_v"), per_fold) for per_fold in INTERVALS_PER_E_FOLD)
    valued = (places.where(is_located(place_lat, place_lon) & number.isNotNull() & ~F.isnan(number))
              .select(place_lat, place_lon, number.alias("_v"), *[F.coalesce(met, F.lit(False)).cast("int").alias(name) for name, met in counts.items()])
              .repartitionByRange(TASKS_PER_CORE * work_parallelism(places), small_cube(place_lat, place_lon, NEIGHBOURHOOD_KM), place_lat, place_lon)
              .checkpoint())
    numbered = targets.withColumn("_target", F.monotonically_increasing_id()).checkpoint()

    def holding_the_middle(counted: DataFrame) -> DataFrame:
        upto = F.sum("_c").over(Window.partitionBy("_target", "_below").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ends = counted.withColumn("_end", F.col("_below") + upto).withColumn("_below", F.col("_end") - F.col("_c"))
        return ends.where((F.col("_below") <= F.floor(F.col("n") / 2)) & (F.floor((F.col("n") - 1) / 2) < F.col("_end")))

    location = numbered.select("_target", target_lat, target_lon)
    by_place = valued.groupBy(place_lat, place_lon, wide.alias("_at")).agg(F.count(F.lit(1)).alias("_c"), *[F.sum(name).alias(name) for name in counts])
    by_interval = (sums_within_radius(by_place, location, radius_km, ["_c", *counts], ["_at"], place_lat=place_lat, place_lon=place_lon,
                                      target_lat=target_lat, target_lon=target_lon)
                   .groupBy("_target", "_at").agg(*[F.sum(name).alias(name) for name in ("_c", *counts)]))
    whole = Window.partitionBy("_target")
    found = holding_the_middle(by_interval.withColumns({
        "_below": F.lit(0).cast("long"), "n": F.sum("_c").over(whole), **{name: F.sum(name).over(whole) for name in counts}})).checkpoint()
    totals = found.select("_target", *counts).distinct()
    for interval, at in ((wide, narrow), (narrow, F.col("_v"))):
        by = location.join(found.select("_target", "n", "_below", F.col("_at").alias("_in")), "_target")
        met = radius_join(valued.select(place_lat, place_lon, interval.alias("_of"), at.alias("_at")), by, radius_km, left_lat=place_lat, left_lon=place_lon,
                          right_lat=target_lat, right_lon=target_lon, distance_col=None, equal_on=[("_of", "_in")], spread_left=False)
        found = holding_the_middle(met.groupBy("_target", "n", "_below", "_at").agg(F.count(F.lit(1)).alias("_c"))).checkpoint()
    middle = found.groupBy("_target", "n").agg(F.min("_at").alias("low"), F.max("_at").alias("high"))
    return numbered.join(middle, "_target").join(totals, "_target").select(*targets.columns, "n", "low", "high", *counts)
