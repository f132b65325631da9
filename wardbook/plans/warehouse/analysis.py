"""Daily aggregates per ward and category for the ``house_analysis`` table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, row_number

from wardbook.functions.numbers import rounded_mean
from wardbook.operators.joins import join_lookup
from wardbook.plans.warehouse.cleaning import MEASURE_SCALE, PRICE_SCALE, LoadConfig
from wardbook.schemas import PLACE_NAMES_SCHEMA, SEGMENT_DAY_SCHEMA

WARD_KEYS = ["area_v2", "ward"]
AVERAGE_SCALE = 2
# Maps each average to its cleaned source column and that column's decimal scale.
AVERAGES = {
    "average_price": ("price", PRICE_SCALE),
    "average_price_per_m2": ("price_million_per_m2", MEASURE_SCALE),
    "average_size": ("size", MEASURE_SCALE),
}


def compute_daily_averages(
    cleaned: DataFrame, config: LoadConfig = LoadConfig()
) -> DataFrame:
    """Average the price, unit price and size, and count non-null ad ids, per ward, day and category.

    Nulls are skipped, but a single NaN propagates to its average. Also supports streaming DataFrames.
    """
    listings = cleaned if config.average_repeats else cleaned.distinct()
    averages = [
        rounded_mean(*spec, AVERAGE_SCALE).alias(name)
        for name, spec in AVERAGES.items()
    ]
    return listings.groupBy(*SEGMENT_DAY_SCHEMA.names).agg(
        *averages, count("ad_id").alias("number_list")
    )


def get_latest_rows(analysis: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top rows, latest day first, numbered as ``row_no``. Each task keeps only ``limit`` rows."""
    sort_keys = [desc("list_time"), "region_v2", "area_v2", "ward", "category"]
    latest = analysis.orderBy(*sort_keys).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def with_place_names(analysis: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Left join the location table's names. Rows fan out on duplicate ward entries; unmatched rows get null names."""
    place_names = ward_info.select(*WARD_KEYS, *PLACE_NAMES_SCHEMA.names)
    return join_lookup(analysis, place_names, WARD_KEYS, "left").select(
        *analysis.columns, *PLACE_NAMES_SCHEMA.names
    )
