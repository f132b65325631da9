"""Lifecycle jobs and reports over a data directory. Jobs write to their own workspace, never to the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from wardbook.plans.lifecycle import current, renewals, survival
from wardbook.plans.lifecycle.prices import PriceHistory
from wardbook.sources.inputs import read_input
from wardbook.sources.scratch import create_workspace


def current_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per ad from the raw rows, upsert the latest sightings and return the result."""
    table = current.get_or_create_current_table(
        create_workspace(spark, "current-listings"),
        read_input(spark, data_dir, "raw_listings"),
    )
    current.upsert_sightings(read_input(spark, data_dir, "ad_sightings"), table)
    return table.read()


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored price history in two batches, lower sighting ids first, and return the history."""
    sightings = read_input(spark, data_dir, "ad_sightings")
    history = PriceHistory.in_folder(create_workspace(spark, "price-history"))
    in_first_batch = col("sighting_id") <= lit(
        sightings.agg(avg("sighting_id")).first()[0]
    )
    history.load(sightings.filter(in_first_batch))
    history.load(sightings.filter(~in_first_batch))
    return history.read()


def price_cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and size of price cuts when sellers renew an ad."""
    return renewals.summarise_price_cuts(read_input(spark, data_dir, "raw_listings"))


def active_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily inventory of active ads per district and category, with inflow and outflow."""
    return renewals.compute_daily_inventory(read_input(spark, data_dir, "raw_listings"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of ads still on the market by number of days listed, per category."""
    return survival.estimate_survival_curves(
        read_input(spark, data_dir, "ad_sightings")
    )
