"""Imputes missing wards, coordinates and prices from a row's other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from wardbook.functions.geo import distance_m, is_valid_point
from wardbook.functions.numbers import positive_or_null
from wardbook.functions.text import normalize_key
from wardbook.operators.joins import join_lookup
from wardbook.plans.market.offers import unit_price
from wardbook.plans.warehouse.analysis import WARD_KEYS
from wardbook.plans.warehouse.cleaning import lacks_coordinates

# The units of a displayed price, as powers of ten.
PRICE_UNIT_EXPONENTS = {"tỷ": 9, "triệu": 6, "đ": 0}

_PRICE_PATTERN = (
    rf"\A([0-9]+(?:\.[0-9]{{3}})*+)(?:,([0-9]+))? *({'|'.join(PRICE_UNIT_EXPONENTS)})\z"
)
_DEGREES_PATTERN = r" *(-?[0-9]+(?:\.[0-9]+)?) *"
_LOCATION_PATTERN = rf"\A{_DEGREES_PATTERN},{_DEGREES_PATTERN}\z"
_CENTRE_COLUMNS = ["centre_latitude", "centre_longitude"]


def find_nearest_wards(sightings: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Match each sighting with a null ward to the ward in its district with the nearest centre, if any."""
    centres = (
        ward_info.filter(isnotnull("ward") & is_valid_point(*_CENTRE_COLUMNS))
        .select(*WARD_KEYS, *_CENTRE_COLUMNS)
        .distinct()
    )
    missing_ward = sightings.filter(isnull("ward")).drop("ward")
    candidate = struct(
        distance_m("latitude", "longitude", *_CENTRE_COLUMNS).alias("distance_m"),
        "ward",
    )
    return (
        join_lookup(missing_ward, centres, ["area_v2"], "left")
        .groupBy("sighting_id", "ad_id", "area_v2")
        .agg(
            F.min(when(is_valid_point() & isnotnull("ward"), candidate)).alias(
                "nearest"
            )
        )
        .select("sighting_id", "ad_id", "area_v2", "nearest.ward", "nearest.distance_m")
    )


def recover_coordinates(raw: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Return rows with a NaN coordinate, taking both coordinates from the location text or else the ward centre."""
    enriched = _with_fallback_coordinates(raw.filter(lacks_coordinates()), ward_info)
    point = coalesce("typed", "centre")
    source = (
        when(isnotnull("typed"), "location")
        .when(isnotnull("centre"), "ward_centre")
        .otherwise("none")
    )
    return enriched.select(
        "ad_id",
        "list_time",
        *WARD_KEYS,
        point["latitude"].alias("latitude"),
        point["longitude"].alias("longitude"),
        source.alias("recovered_from"),
    )


def recover_prices(raw: DataFrame) -> DataFrame:
    """The rows without a price, with the price that their displayed text states, like '1.250,5 triệu'."""
    recovered = _with_recovered_price(raw.filter(_is_price_missing()))
    return recovered.select("ad_id", "list_time", "price_string", "recovered_price")


def repair_listings(raw: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Return all raw rows with missing coordinates and prices recovered and the unit price recomputed.

    A price or size that is still invalid is set to null, because averages skip nulls but propagate NaN.
    """
    enriched = _with_recovered_price(_with_fallback_coordinates(raw, ward_info))
    point = when(lacks_coordinates(), coalesce("typed", "centre"))
    repaired_columns = {
        "price": positive_or_null(coalesce("recovered_price", "price")),
        "size": positive_or_null("size"),
        **{axis: coalesce(point[axis], axis) for axis in ("latitude", "longitude")},
    }
    return (
        enriched.withColumns(repaired_columns)
        .withColumn("price_million_per_m2", unit_price())
        .select(*raw.columns)
    )


def _with_fallback_coordinates(df: DataFrame, ward_info: DataFrame) -> DataFrame:
    """Add the valid point parsed from the location text (``typed``) and the ward's ``centre``. Either may be null."""
    centre = struct(
        col("centre_latitude").alias("latitude"),
        col("centre_longitude").alias("longitude"),
    )
    centres = (
        ward_info.filter(is_valid_point(*_CENTRE_COLUMNS))
        .groupBy(*WARD_KEYS)
        .agg(F.min(centre).alias("centre"))
    )
    parsed = df.withColumn("typed", when(lacks_coordinates(), _parse_point("location")))
    return join_lookup(parsed, centres, WARD_KEYS, "left")


def _is_price_missing() -> Column:
    return isnull("price") | isnan("price")


def _with_recovered_price(df: DataFrame) -> DataFrame:
    normalized = df.withColumn(
        "text", when(_is_price_missing(), normalize_key("price_string"))
    )
    return normalized.withColumn("recovered_price", _parse_price("text"))


def _parse_point(column: str) -> Column:
    latitude, longitude = (
        regexp_extract(column, _LOCATION_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return when(is_valid_point(latitude, longitude), point)


def _parse_price(column: str) -> Column:
    integer_part, fraction, unit = (
        regexp_extract(column, _PRICE_PATTERN, group) for group in (1, 2, 3)
    )
    exponent = coalesce(
        *[
            when(unit == name, f"e{power}")
            for name, power in PRICE_UNIT_EXPONENTS.items()
        ]
    )
    # Parsing "1.1e9" gives the exact price, whereas multiplying by 1e9 can introduce floating-point error.
    return concat(
        translate(integer_part, ".", ""), lit("."), fraction, exponent
    ).try_cast("double")
