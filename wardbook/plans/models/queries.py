"""Entry points that run models on a data directory. Each run saves its model and ``report.json`` in its own workspace."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.models import (
    brokers,
    categories,
    forecast,
    matching,
    rooms,
    submarkets,
    suspicion,
    valuation,
)
from wardbook.sources.inputs import read_input
from wardbook.sources.scratch import create_workspace


def asking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the last four weeks' offers using a model trained on earlier ones and a category median baseline."""
    return valuation.value_newest(
        read_input(spark, data_dir, "raw_listings"),
        create_workspace(spark, "valuation"),
    ).rows


def rooms_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing room counts, and predict room counts for the most recent ads for evaluation."""
    return rooms.impute_rooms(
        read_input(spark, data_dir, "raw_listings"), create_workspace(spark, "rooms")
    ).rows


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new ad's category from its text to detect miscategorised ads."""
    raw = read_input(spark, data_dir, "raw_listings")
    return categories.check_categories(raw, create_workspace(spark, "categories")).rows


def broker_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each seller for broker-like behaviour to detect undeclared brokers."""
    return brokers.score_sellers(
        read_input(spark, data_dir, "raw_listings"), create_workspace(spark, "brokers")
    ).rows


def submarket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all offers into eight submarkets by property size and unit price."""
    raw = read_input(spark, data_dir, "raw_listings")
    return submarkets.find_submarkets(raw, create_workspace(spark, "submarkets")).rows


def supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of each district's daily ad count on the last two complete weeks."""
    return forecast.backtest_supply(
        read_input(spark, data_dir, "raw_listings"), create_workspace(spark, "forecast")
    ).rows


def fuzzy_property_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ads by property using learned matching rules that don't require an address or exact coordinates."""
    return matching.match_properties(
        read_input(spark, data_dir, "raw_listings"), create_workspace(spark, "matching")
    ).rows


def suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ads by how likely they are to be bait or fake listings, and include the reasons."""
    raw = read_input(spark, data_dir, "raw_listings")
    sightings = read_input(spark, data_dir, "ad_sightings")
    return suspicion.compute_suspicion_scores(raw, sightings)
