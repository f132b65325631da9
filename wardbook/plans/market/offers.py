"""Defines an offer, the grain of the market metrics.

An offer is an ad on one day, in one location and category, with one valid price and size. Duplicate raw
rows count as one offer; a renewal on another day or a price change counts as a new one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, try_divide

from wardbook.functions.dates import truncate_to_month
from wardbook.functions.numbers import MILLION, is_positive

OFFER_COLUMNS = [
    "ad_id",
    "list_time",
    "region_v2",
    "area_v2",
    "ward",
    "category",
    "price",
    "size",
]
# Grouping keys for the local market within which offers are compared.
LOCAL_MARKET_KEYS = ["area_v2", "category"]


def is_offer() -> Column:
    return isnotnull("ad_id") & is_positive("price") & is_positive("size")


def unit_price() -> Column:
    """Compute the price per square metre, in millions. The site's own value may be stale, so it isn't used."""
    return try_divide("price", "size") / MILLION


def get_distinct_offers(raw: DataFrame) -> DataFrame:
    """Return the distinct offers in the raw rows, with their ``unit_price``."""
    return (
        raw.filter(is_offer())
        .select(*OFFER_COLUMNS)
        .distinct()
        .withColumn("unit_price", unit_price())
    )


def get_monthly_offers(raw: DataFrame) -> DataFrame:
    """Return the result of ``get_distinct_offers`` with a ``list_month`` column."""
    return get_distinct_offers(raw).withColumn(
        "list_month", truncate_to_month("list_time")
    )
