"""Cleans raw rows for the ``house`` table. All functions also support streaming DataFrames.

The raw table encodes missing numbers as NaN. Null is distinct from NaN and passes through
unchanged unless a function documents otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, lit, when

from wardbook.functions.numbers import BILLION, round_decimal
from wardbook.schemas import HOUSE_SCHEMA

# Commercial premises and land.
ROOMLESS_CATEGORIES = (1030, 1040)
PRICE_SCALE = 3
MEASURE_SCALE = 2


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for the warehouse load."""

    source: str = "portal"
    """Label of the source site, stored in the ``sources`` column."""

    drop_null_coordinates: bool = False
    """Drop rows with null coordinates as well as those with NaN coordinates."""

    average_repeats: bool = True
    """Include duplicate rows in the daily averages."""


def lacks_coordinates(include_nulls: bool = False) -> Column:
    """Return whether latitude or longitude is NaN, or optionally null. The result is never null."""
    is_nan = isnan("latitude") | isnan("longitude")
    return (
        is_nan | isnull("latitude") | isnull("longitude") if include_nulls else is_nan
    )


def has_no_rooms() -> Column:
    """Return whether ``rooms`` is NaN and the property's category has no rooms."""
    return isnan("rooms") & col("category").isin(*ROOMLESS_CATEGORIES)


def drop_missing_coordinates(df: DataFrame, include_nulls: bool = False) -> DataFrame:
    return df.filter(~lacks_coordinates(include_nulls))


def fill_rooms(df: DataFrame) -> DataFrame:
    """Replace NaN ``rooms`` with 0 for commercial premises and land. Other NaNs are left unchanged."""
    return df.withColumn("rooms", when(has_no_rooms(), 0.0).otherwise(col("rooms")))


def convert_units(df: DataFrame) -> DataFrame:
    """Convert prices to billions and round the measures as decimals, with ties rounded away from zero."""
    return df.withColumns(
        {
            "price": round_decimal(col("price") / BILLION, PRICE_SCALE),
            **{
                measure: round_decimal(measure, MEASURE_SCALE)
                for measure in ("price_million_per_m2", "size")
            },
        }
    )


def label_source(df: DataFrame, config: LoadConfig) -> DataFrame:
    return df.withColumn("sources", lit(config.source))


def clean_listings(raw: DataFrame, config: LoadConfig = LoadConfig()) -> DataFrame:
    """Apply all cleaning steps and select the 13 columns of the ``house`` table. Does not deduplicate."""
    geolocated = drop_missing_coordinates(raw, config.drop_null_coordinates)
    return label_source(convert_units(fill_rooms(geolocated)), config).select(
        *HOUSE_SCHEMA.names
    )
