"""Clean crawled ads for the raw table. All functions also support streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from wardbook.functions.dates import epoch_ms_to_date
from wardbook.functions.numbers import null_to_nan
from wardbook.schemas import DOUBLE, RAW_LISTINGS_SCHEMA
from wardbook.sources.tables import empty_dataframe

# Required to determine an ad's date, location and category.
REQUIRED_FIELDS = (
    "list_time",
    "category",
    "area",
    "region",
    "region_v2",
    "area_v2",
    "ward",
)
FLAG_COLUMNS = ("special_display", "has_video")


def convert_list_time_to_date(ads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert ``list_time`` from epoch milliseconds to a date in ``zone``; null outside the years 1 to 9999."""
    return ads.withColumn("list_time", epoch_ms_to_date("list_time", zone))


def drop_incomplete(ads: DataFrame) -> DataFrame:
    """Drop ads where any required field is null or NaN."""
    return ads.dropna(subset=REQUIRED_FIELDS)


def fill_missing(ads: DataFrame) -> DataFrame:
    """Fill nulls with the raw table's defaults: NaN for doubles and false for flags."""
    filled_doubles = {
        field.name: null_to_nan(field.name)
        for field in ads.schema
        if field.dataType == DOUBLE
    }
    return ads.withColumns(
        filled_doubles | {flag: coalesce(flag, lit(False)) for flag in FLAG_COLUMNS}
    )


def clean_ads(ads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert ``list_time`` to a date, drop incomplete ads and fill missing values."""
    return fill_missing(drop_incomplete(convert_list_time_to_date(ads, zone)))


def union_feeds(spark: SparkSession, feeds: Iterable[DataFrame]) -> DataFrame:
    """Union cleaned feeds by column name into the raw table's schema, filling missing columns.

    Returns an empty DataFrame with all 64 columns if there are no feeds or all are empty.
    """
    combined = empty_dataframe(spark, RAW_LISTINGS_SCHEMA)
    for feed in feeds:
        combined = combined.unionByName(feed, allowMissingColumns=True)
    return fill_missing(combined.select(*RAW_LISTINGS_SCHEMA.names))
