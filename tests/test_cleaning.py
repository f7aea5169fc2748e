"""The home rules reach the Parquet scan."""

from __future__ import annotations

from geohousing.operators.cleaning import clean_homes


def test_type_and_area_are_pushed_to_the_scan(spark, tables_small):
    homes = clean_homes(spark.read.parquet(f"{tables_small}/mutations.parquet"))
    plan = homes._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("ReadSchema")[0]
    assert "In(type_local" in pushed and "GreaterThanOrEqual(surface_reelle_bati" in pushed
