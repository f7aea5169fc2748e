"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet inputs
(``mutations``, ``etablissements``, ``etablissements_maj``, ``ecoles_csv``) and
returns the job's result as a DataFrame. Jobs that publish tables write them under
``out_dir``; when none is given they use a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geohousing.functions.levels import MAIN_LEVELS
from geohousing.operators import cleaning
from geohousing.plans import job as batch
from geohousing.plans import directory, price_effects, sales_reports, school_reports, shortlists
from geohousing.plans import pairs as pair_tables
from geohousing.plans import spatial_reports as spatial
from geohousing.schemas import TABLE_PRICES
from geohousing.session import scratch_path
from geohousing.sources.editions import read_edition
from geohousing.sources.sinks import write_table
from geohousing.sources.tables import read_table

SALES = "mutations"
SCHOOLS = "etablissements"
SCHOOL_CHANGES = "etablissements_maj"
SCHOOL_LINES = "ecoles_csv"

EXAMPLE_REGION = "Pays d'Armor"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def cleaned_schools(spark, tables_dir) -> DataFrame:
    return cleaning.clean_schools(table(spark, tables_dir, SCHOOLS))


def cleaned_homes(spark, tables_dir, keep: list[str] | None = None) -> DataFrame:
    return cleaning.clean_homes(table(spark, tables_dir, SALES), keep=keep)


def publish_clean_schools(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          region: str | None = None) -> DataFrame:
    """Publish the cleaned school table and return it as read back."""
    path = f"{_out(spark, out_dir, 'schools')}/data_ecoles"
    write_table(cleaning.clean_schools(table(spark, tables_dir, SCHOOLS), region=region), path)
    return read_table(spark, path)


def publish_clean_schools_region(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return publish_clean_schools(spark, tables_dir, out_dir, region=EXAMPLE_REGION)


def publish_clean_homes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, out_dir, 'homes')}/data_log"
    write_table(cleaned_homes(spark, tables_dir), path)
    return read_table(spark, path)


def publish_home_school_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, out_dir, 'pairs')}/data_cross"
    pairs = pair_tables.home_school_pairs(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))
    write_table(pairs, path)
    return read_table(spark, path)


def publish_school_area_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean price around each school, computed from sums by location."""
    path = f"{_out(spark, out_dir, 'prices')}/data_tarifs"
    write_table(pair_tables.area_prices_of(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir)), path)
    return read_table(spark, path)


def full_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
             region: str | None = None, resume: bool = False) -> DataFrame:
    """The whole batch job over the folder's register and directory; returns data_tarifs."""
    target = _out(spark, out_dir, "job")
    return batch.run_from_paths(
        spark,
        f"{tables_dir.rstrip('/')}/{SALES}.parquet",
        f"{tables_dir.rstrip('/')}/{SCHOOLS}.parquet",
        target,
        region=region,
        resume=resume,
    )


def region_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return full_job(spark, tables_dir, out_dir, region=EXAMPLE_REGION)


def nearest_school_by_level(spark: SparkSession, tables_dir: str, level: str = "COLLEGE") -> DataFrame:
    from geohousing.operators.nearest import nearest_schools_by_level

    return nearest_schools_by_level(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir), [level])


def nearest_schools_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.operators.nearest import nearest_schools_by_level

    return nearest_schools_by_level(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir), MAIN_LEVELS)


def home_school_pairs_nationwide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_tables.home_school_pairs(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir),
                                      postal_range=None)


def school_area_prices_nationwide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_tables.school_area_prices_nationwide(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))




# --- register reports ---------------------------------------------------------------

HOME_EXTRA = ["code_commune", "code_departement", "id_mutation", "date_mutation"]


def _homes_plus(spark, tables_dir) -> DataFrame:
    return cleaned_homes(spark, tables_dir, keep=HOME_EXTRA)


def sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.sales_quality_report(table(spark, tables_dir, SALES))


def quarantine_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish accepted home rows and quarantined lines; return every line's status."""
    target = _out(spark, out_dir, "quarantine")
    sales = table(spark, tables_dir, SALES)
    accepted, rejected = sales_reports.quarantine_split(sales)
    write_table(accepted, f"{target}/data_log")
    write_table(rejected, f"{target}/quarantaine")
    return sales_reports.tag_sales(sales).select("id_mutation", "id_parcelle", "statut", "motif")


def dedupe_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.dedupe_sale_lines(table(spark, tables_dir, SALES))


def sale_lines_to_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.sale_lines_to_mutations(table(spark, tables_dir, SALES))


def sales_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.sales_by_address(table(spark, tables_dir, SALES))


def bulk_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.bulk_sales(table(spark, tables_dir, SALES))


def commune_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.commune_price_summary(_homes_plus(spark, tables_dir))


def department_monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.department_monthly_prices(_homes_plus(spark, tables_dir))


def rolling_commune_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.rolling_commune_prices(_homes_plus(spark, tables_dir))


def price_outliers_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.price_outliers_by_commune(_homes_plus(spark, tables_dir))


def repeat_sales_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.repeat_sales_pairs(table(spark, tables_dir, SALES))


def parcel_sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.parcel_sale_history(table(spark, tables_dir, SALES))


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index by department from parcels sold more than once."""
    return price_effects.repeat_sales_price_index(table(spark, tables_dir, SALES))


def top_communes_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = cleaned_homes(spark, tables_dir, keep=["code_commune"])
    return sales_reports.top_communes_by_price(homes)


def price_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.price_quantiles_by_department(_homes_plus(spark, tables_dir))


def approx_price_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.approx_price_quantiles_by_department(_homes_plus(spark, tables_dir))


def approx_distinct_parcels_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.approx_distinct_parcels_by_commune(table(spark, tables_dir, SALES))


def stratified_sales_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sales_reports.stratified_sample(table(spark, tables_dir, SALES), 0.01, seed)


def price_grid_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.price_grid(cleaned_homes(spark, tables_dir))


def dwelling_mix_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.dwelling_mix_by_postal_code(cleaned_homes(spark, tables_dir))


def new_build_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.new_build_share_by_department(table(spark, tables_dir, SALES))


def impute_sale_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.impute_sale_coordinates(table(spark, tables_dir, SALES))


# --- directory reports --------------------------------------------------------------

def duplicate_school_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.duplicate_school_codes(table(spark, tables_dir, SCHOOLS))


def school_name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.school_name_duplicates(table(spark, tables_dir, SCHOOLS))


def school_level_counts_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.school_level_counts_by_department(table(spark, tables_dir, SCHOOLS))


def school_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.school_density_grid(cleaned_schools(spark, tables_dir))


def school_levels_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.school_levels_by_commune(table(spark, tables_dir, SCHOOLS))


def school_directory_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the directory, merge the later changes into it in place, return the result."""
    path = f"{_out(spark, out_dir, 'directory')}/etablissements"
    write_table(table(spark, tables_dir, SCHOOLS), path)
    return directory.merge_directory_in_place(path, table(spark, tables_dir, SCHOOL_CHANGES))


def school_directory_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, out_dir, 'history')}/historique_etablissements"
    write_table(directory.directory_history(table(spark, tables_dir, SCHOOLS),
                                            table(spark, tables_dir, SCHOOL_CHANGES)), path)
    return read_table(spark, path)


def closing_schools_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.closing_schools_report(table(spark, tables_dir, SCHOOLS), table(spark, tables_dir, SCHOOL_CHANGES))


def refresh_school_prices_after_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the job from the stored directory, merge the later changes into it, then replace the school tables together."""
    target = _out(spark, out_dir, "refresh")
    stored = table(spark, tables_dir, SCHOOLS)
    batch.publish_job_edition(spark, table(spark, tables_dir, SALES), stored, target, "annuaire")
    batch.refresh_schools(spark, directory.merge_directory(stored, table(spark, tables_dir, SCHOOL_CHANGES)), target, "annuaire-maj")
    return read_edition(spark, target, TABLE_PRICES)


# --- spatial reports ----------------------------------------------------------------

def school_prices_by_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.school_prices_by_radius(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def nearest_school_distances_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.nearest_school_distances_wide(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def homes_without_school_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.homes_without_school_nearby(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def schools_without_nearby_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.schools_without_nearby_sales(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def k_nearest_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.k_nearest_schools(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def school_counts_near_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.school_counts_near_home(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def sales_counts_near_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.sales_counts_near_school(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def weighted_school_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.weighted_school_prices(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def median_price_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.median_price_by_school(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def approx_median_price_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.approx_median_price_by_school(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def colocated_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.colocated_schools(cleaned_schools(spark, tables_dir))


def price_by_level_and_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.price_by_level_and_sector(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def distance_band_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.distance_band_prices(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def sector_price_gap_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.sector_price_gap_by_department(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir),
                                                  table(spark, tables_dir, SCHOOLS))


def level_access_share_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = cleaned_homes(spark, tables_dir, keep=["code_commune"])
    return spatial.level_access_share_by_commune(homes, cleaned_schools(spark, tables_dir))


def school_price_rank_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.school_price_rank_in_department(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir),
                                                   table(spark, tables_dir, SCHOOLS))


def school_proximity_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative price change for each km to the nearest school, by level."""
    return price_effects.school_proximity_premium(cleaned_homes(spark, tables_dir, keep=["code_commune"]), cleaned_schools(spark, tables_dir))


def school_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_reports.school_price_trend(cleaned_homes(spark, tables_dir, keep=["date_mutation"]), cleaned_schools(spark, tables_dir))


def school_prices_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_reports.school_prices_by_commune(table(spark, tables_dir, SALES), table(spark, tables_dir, SCHOOLS))


def school_catchment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return school_reports.school_catchment_overlap(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def _merged_schools(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    merged = directory.merge_directory(table(spark, tables_dir, SCHOOLS), table(spark, tables_dir, SCHOOL_CHANGES))
    return cleaning.clean_schools(merged, keep=keep)


def school_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes farther from a school of some level once the closing ones are gone, after the latest directory changes."""
    return school_reports.school_closure_impact(cleaned_homes(spark, tables_dir),
                                                _merged_schools(spark, tables_dir, keep=["code_etat_etablissement"]))


def school_price_changes_after_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools whose nearby home price the directory changes would alter, before they are published."""
    return school_reports.school_price_changes(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir),
                                               _merged_schools(spark, tables_dir))


def share_sale_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.share_sale_values(table(spark, tables_dir, SALES))


def new_lycee_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortlists.new_school_sites(cleaned_homes(spark, tables_dir), cleaned_schools(spark, tables_dir))


def best_value_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortlists.best_value_communes(cleaned_homes(spark, tables_dir, keep=["code_commune"]), cleaned_schools(spark, tables_dir))


# --- raw sources --------------------------------------------------------------------

def ingest_school_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw school directory lines; publish typed rows and the quarantine."""
    from geohousing.sources.school_lines import read_school_lines

    target = _out(spark, out_dir, "school-files")
    rows, quarantine = read_school_lines(table(spark, tables_dir, SCHOOL_LINES))
    write_table(rows, f"{target}/etablissements")
    write_table(quarantine, f"{target}/quarantaine")
    return read_table(spark, f"{target}/etablissements")


def check_school_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.sources.school_lines import header_report, require_headers

    lines = table(spark, tables_dir, SCHOOL_LINES)
    require_headers(lines)
    return header_report(lines)


def infer_school_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type of every column of the raw school files, to notice what changed in a new edition."""
    from geohousing.sources.school_lines import infer_column_types

    return infer_column_types(table(spark, tables_dir, SCHOOL_LINES))


def job_from_raw_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, postal_range: tuple[int, int] = (69000, 69999),
                       radius_km: float = 20) -> DataFrame:
    """The whole batch job from raw school lines, for one area and radius; returns data_tarifs."""
    result = batch.run_from_school_lines(spark, table(spark, tables_dir, SALES), table(spark, tables_dir, SCHOOL_LINES),
                                         _out(spark, out_dir, "raw-job"), postal_range=postal_range, radius_km=radius_km)
    return result.table(spark, TABLE_PRICES)


def parcel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.operators.graph import parcel_groups as groups

    return groups(table(spark, tables_dir, SALES))


# --- models ---------------------------------------------------------------------------

MODEL_HOME_COLUMNS = ["code_commune", "id_mutation", "date_mutation", "surface_reelle_bati"]


def price_per_m2_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the price model on training sales, save it, predict the held-out sales."""
    from geohousing.plans import models

    target = _out(spark, out_dir, "price-model")
    homes = cleaned_homes(spark, tables_dir, keep=MODEL_HOME_COLUMNS)
    return models.price_per_m2_model(homes, cleaned_schools(spark, tables_dir), model_path=f"{target}/modele")


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.plans import models

    homes = cleaned_homes(spark, tables_dir, keep=MODEL_HOME_COLUMNS)
    return models.price_anomalies(homes, cleaned_schools(spark, tables_dir))


def home_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.plans import models

    return models.home_location_clusters(cleaned_homes(spark, tables_dir))


def sale_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from geohousing.plans.hotspots import sale_hotspots as hotspots

    return hotspots(cleaned_homes(spark, tables_dir))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.comparable_sales(cleaned_homes(spark, tables_dir, keep=["id_mutation"]))
