"""Data quality jobs and reports. Jobs write to their own workspace, never to the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.quality import accounting, profile, recovery, rules, wards
from wardbook.plans.warehouse.analysis import compute_daily_averages
from wardbook.plans.warehouse.cleaning import LoadConfig, clean_listings
from wardbook.sources.inputs import read_input
from wardbook.sources.scratch import create_workspace
from wardbook.sources.tables import ParquetTable


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between the raw table and the ``house`` table."""
    return accounting.reconcile_row_counts(read_input(spark, data_dir, "raw_listings"))


def analysis_duplicate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where duplicate rows inflate the daily ad count and bias the average price."""
    return accounting.measure_duplicate_bias(
        read_input(spark, data_dir, "raw_listings")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs, blanks and distinct values in every raw column, per category."""
    return profile.profile_columns(
        read_input(spark, data_dir, "raw_listings"), by="category"
    )


def listing_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that would distort the averages; return violation counts per district, day and rule."""
    return rules.quarantine_invalid_rows(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "ward_info"),
        read_input(spark, data_dir, "districts"),
        ParquetTable(
            create_workspace(spark, "row-quarantine"), rules.INVALID_ROWS_SCHEMA
        ),
    )


def ward_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert wards and names found only in the ads into a working copy of the location table."""
    location_table = wards.get_or_create_location_table(
        create_workspace(spark, "locations"), read_input(spark, data_dir, "ward_info")
    )
    return wards.merge_observed_wards(
        read_input(spark, data_dir, "raw_listings"), location_table
    )


def missing_ward_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest ward for each sighting that the crawl load would drop because its ward is missing."""
    return recovery.find_nearest_wards(
        read_input(spark, data_dir, "ad_sightings"),
        read_input(spark, data_dir, "ward_info"),
    )


def coordinate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing coordinates for rows that the warehouse load would otherwise drop."""
    raw = read_input(spark, data_dir, "raw_listings")
    ward_info = read_input(spark, data_dir, "ward_info")
    return recovery.recover_coordinates(raw, ward_info)


def price_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse missing prices from the displayed price text, since a single NaN propagates to its group's average."""
    return recovery.recover_prices(read_input(spark, data_dir, "raw_listings"))


def repaired_daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NaN-free daily averages after recovering prices and coordinates and deduplicating rows."""
    raw = read_input(spark, data_dir, "raw_listings")
    ward_info = read_input(spark, data_dir, "ward_info")
    return compute_daily_averages(
        clean_listings(recovery.repair_listings(raw, ward_info)),
        LoadConfig(average_repeats=False),
    )
