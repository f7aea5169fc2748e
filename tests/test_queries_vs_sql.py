"""Each job against its plain SQL statement, run in DuckDB over the same tables.

Results small enough are compared row for row as multisets. The pair tables hold
millions of rows even on small inputs, so they are compared through a grouped
summary: the number of pairs per (school, distance) and the total of prices per
school, computed on both sides.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_over
from pyspark.sql import functions as F

from geohousing import jobs, sql_oracles

# Query name -> job; each has a plain SQL statement of its result.
ROW_JOBS = {
    "clean_schools": jobs.publish_clean_schools,
    "clean_schools_region": jobs.publish_clean_schools_region,
    "clean_homes": jobs.publish_clean_homes,
    "school_area_prices": jobs.publish_school_area_prices,
    "run_full_job": jobs.full_job,
    "run_region_job": jobs.region_job,
    "nearest_school_by_level": jobs.nearest_school_by_level,
    "nearest_schools_all_levels": jobs.nearest_schools_all_levels,
    "school_area_prices_nationwide": jobs.school_area_prices_nationwide,
    "school_prices_by_radius": jobs.school_prices_by_radius,
    "nearest_school_distances_wide": jobs.nearest_school_distances_wide,
    "homes_without_school_nearby": jobs.homes_without_school_nearby,
    "schools_without_nearby_sales": jobs.schools_without_nearby_sales,
    "k_nearest_schools": jobs.k_nearest_schools,
    "school_counts_near_home": jobs.school_counts_near_home,
    "sales_counts_near_school": jobs.sales_counts_near_school,
    "weighted_school_prices": jobs.weighted_school_prices,
    "median_price_by_school": jobs.median_price_by_school,
    "colocated_schools": jobs.colocated_schools,
    "price_by_level_and_sector": jobs.price_by_level_and_sector,
    "distance_band_prices": jobs.distance_band_prices,
    "level_access_share_by_commune": jobs.level_access_share_by_commune,
    "sector_price_gap_by_department": jobs.sector_price_gap_by_department,
    "school_price_rank_in_department": jobs.school_price_rank_in_department,
    "sales_quality_report": jobs.sales_quality_report,
    "quarantine_sales": jobs.quarantine_sales,
    "dedupe_sale_lines": jobs.dedupe_sale_lines,
    "sale_lines_to_mutations": jobs.sale_lines_to_mutations,
    "sales_by_address": jobs.sales_by_address,
    "bulk_sales": jobs.bulk_sales,
    "commune_price_summary": jobs.commune_price_summary,
    "department_monthly_prices": jobs.department_monthly_prices,
    "rolling_commune_prices": jobs.rolling_commune_prices,
    "price_outliers_by_commune": jobs.price_outliers_by_commune,
    "repeat_sales_pairs": jobs.repeat_sales_pairs,
    "parcel_sale_history": jobs.parcel_sale_history,
    "top_communes_by_price": jobs.top_communes_by_price,
    "price_quantiles_by_department": jobs.price_quantiles_by_department,
    "price_grid_heatmap": jobs.price_grid_heatmap,
    "dwelling_mix_by_postal_code": jobs.dwelling_mix_by_postal_code,
    "new_build_share_by_department": jobs.new_build_share_by_department,
    "impute_sale_coordinates": jobs.impute_sale_coordinates,
    "duplicate_school_codes": jobs.duplicate_school_codes,
    "school_name_duplicates": jobs.school_name_duplicates,
    "school_level_counts_by_department": jobs.school_level_counts_by_department,
    "school_density_grid": jobs.school_density_grid,
    "school_levels_by_commune": jobs.school_levels_by_commune,
    "school_directory_upsert": jobs.school_directory_upsert,
    "school_directory_history": jobs.school_directory_history,
    "closing_schools_report": jobs.closing_schools_report,
    "refresh_school_prices_after_upsert": jobs.refresh_school_prices_after_upsert,
    "comparable_sales": jobs.comparable_sales,
    "school_price_trend": jobs.school_price_trend,
    "school_prices_by_commune": jobs.school_prices_by_commune,
    "school_catchment_overlap": jobs.school_catchment_overlap,
    "school_closure_impact": jobs.school_closure_impact,
    "school_price_changes_after_update": jobs.school_price_changes_after_update,
    "share_sale_values": jobs.share_sale_values,
}

PAIR_JOBS = {
    "home_school_pairs": jobs.publish_home_school_pairs,
    "home_school_pairs_nationwide": jobs.home_school_pairs_nationwide,
}

# The odd tables hold nulls, repeated rows and repeated keys; queries without a
# nationwide cross join in their SQL statement are also checked there.
FAST_ON_ODD = [name for name in ROW_JOBS if name not in {
    "school_area_prices_nationwide", "school_prices_by_radius", "nearest_school_distances_wide",
    "homes_without_school_nearby", "schools_without_nearby_sales", "k_nearest_schools", "school_counts_near_home",
    "sales_counts_near_school", "distance_band_prices", "level_access_share_by_commune",
    "sector_price_gap_by_department", "school_price_rank_in_department", "school_price_trend", "school_catchment_overlap",
    "school_closure_impact", "school_price_changes_after_update"}]


@pytest.mark.parametrize("name", sorted(ROW_JOBS))
def test_matches_sql_small(spark, tables_small, name):
    df = ROW_JOBS[name](spark, tables_small)
    want = duckdb_over(tables_small).sql(sql_oracles.ORACLE_SQL[name]).fetchall()
    assert_same_rows(df, want)


@pytest.mark.parametrize("name", FAST_ON_ODD)
def test_matches_sql_odd(spark, tables_odd, name):
    df = ROW_JOBS[name](spark, tables_odd)
    want = duckdb_over(tables_odd).sql(sql_oracles.ORACLE_SQL[name]).fetchall()
    assert_same_rows(df, want)


@pytest.mark.parametrize("name", sorted(PAIR_JOBS))
def test_pairs_match_sql_summary(spark, tables_small, name):
    df = PAIR_JOBS[name](spark, tables_small)
    assert df.columns == [
        "id_parcelle", "type_local", "adresse_numero", "adresse_suffixe", "adresse_nom_voie", "code_postal",
        "nom_commune", "valeur_fonciere", "surface_fonciere", "prix_metre_carre", "code_etablissement",
        "appellation_officielle", "code_postal_ecole", "secteur_public_prive", "degre_etude", "distance"]
    got = (df.groupBy("code_etablissement", "distance")
           .agg(F.count(F.lit(1)), F.sum("prix_metre_carre"), F.sum("surface_fonciere")))
    want = duckdb_over(tables_small).sql(
        f"SELECT code_etablissement, distance, count(*), sum(prix_metre_carre), sum(surface_fonciere) "
        f"FROM ({sql_oracles.ORACLE_SQL[name]}) GROUP BY ALL").fetchall()
    assert_same_rows(got, want, digits=8)
