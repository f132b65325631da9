"""Geospatial reports that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.places import maps, properties
from wardbook.sources.inputs import read_input


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad count and median unit price per grid cell at three zoom levels."""
    return maps.build_price_grid(read_input(spark, data_dir, "raw_listings"))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's five nearest ads in the same category within a kilometre, as a basis for valuation."""
    return maps.find_comparables(read_input(spark, data_dir, "raw_listings"))


def dense_listing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous zones of high ad density, regardless of ward boundaries."""
    return maps.find_dense_zones(read_input(spark, data_dir, "raw_listings"))


def same_property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads that list the same property."""
    return properties.group_ads_by_property(read_input(spark, data_dir, "raw_listings"))


def same_property_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spread and cheapest ad for each property listed by multiple sellers."""
    return properties.summarise_competing_offers(
        read_input(spark, data_dir, "raw_listings")
    )
