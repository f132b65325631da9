"""Entry points that run the market reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.market import (
    estimates,
    levels,
    outliers,
    price_index,
    supply,
    trends,
)
from wardbook.sources.inputs import read_input
from wardbook.sources.scratch import create_workspace
from wardbook.sources.tables import ParquetTable


def market_rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly metrics by ward, district, region and the whole market."""
    return levels.compute_monthly_rollup(read_input(spark, data_dir, "raw_listings"))


def monthly_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unit price quartiles per district, category and month."""
    return levels.compute_monthly_quartiles(read_input(spark, data_dir, "raw_listings"))


def ward_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive wards per region, category and month."""
    return levels.find_most_expensive_wards(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "ward_info"),
    )


def project_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices per building project and number of rooms."""
    return levels.build_project_price_list(read_input(spark, data_dir, "raw_listings"))


def feature_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price premiums associated with legal documents, direction, furnishing and property type."""
    return levels.compute_feature_premiums(read_input(spark, data_dir, "raw_listings"))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of rolling 7-day and 28-day supply and unit prices per district and category."""
    return trends.compute_rolling_metrics(read_input(spark, data_dir, "raw_listings"))


def listing_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer with the most recent prior daily average for its ward and category."""
    return trends.compare_offers_to_market(read_input(spark, data_dir, "raw_listings"))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per region, adjusted for changes in the mix of wards and categories."""
    return price_index.compute_monthly_index(
        read_input(spark, data_dir, "raw_listings")
    )


def repeat_offer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-sales-style index per region from price changes within the same ad."""
    return price_index.compute_monthly_index(
        read_input(spark, data_dir, "raw_listings"), price_index.REPEAT_OFFER_KEYS
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose unit price is an outlier for their district and category."""
    return outliers.find_outlier_offers(read_input(spark, data_dir, "raw_listings"))


def clipped_segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean unit prices per district and category, sigma-clipped to exclude data entry errors."""
    return outliers.sigma_clip_prices(read_input(spark, data_dir, "raw_listings"))


def price_band_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads per district, category and price band, broken down by number of rooms."""
    return supply.count_supply_by_price_band(
        read_input(spark, data_dir, "raw_listings")
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller concentration by share of ads per district and month."""
    return supply.compute_seller_concentration(
        read_input(spark, data_dir, "raw_listings")
    )


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact summaries per district and day, then use them to estimate distinct ads and sellers at each level."""
    summary_table = ParquetTable(
        create_workspace(spark, "daily-summaries"), estimates.DAILY_SUMMARIES_SCHEMA
    )
    summary_table.overwrite(
        estimates.build_daily_summaries(read_input(spark, data_dir, "raw_listings"))
    )
    return estimates.estimate_distinct_supply(summary_table.read())


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of price, unit price and size per district and category."""
    return estimates.estimate_percentiles(read_input(spark, data_dir, "raw_listings"))


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume accounts in each region, with approximate posting counts."""
    return estimates.find_high_volume_sellers(
        read_input(spark, data_dir, "raw_listings")
    )
