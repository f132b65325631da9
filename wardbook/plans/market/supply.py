"""Supply by price band and seller concentration metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    min_by,
    when,
    zeroifnull,
)

from wardbook.functions.dates import truncate_to_month
from wardbook.functions.numbers import BILLION, finite_or_null, is_positive
from wardbook.operators.ordering import top_n_per_group, max_per_key
from wardbook.plans.market.offers import LOCAL_MARKET_KEYS

# Lower bounds of the price bands, in billions.
PRICE_BANDS = (0, 1, 2, 3, 5, 10, 20)
TOP_SELLER_COUNT = 5


def count_supply_by_price_band(raw: DataFrame) -> DataFrame:
    """Count ads per district, category and price band, split by rooms, using each ad's latest row with a price."""
    priced_rows = raw.filter(isnotnull("ad_id") & is_positive("price")).withColumn(
        "rooms", finite_or_null("rooms")
    )
    latest_ads = max_per_key(
        priced_rows, ["ad_id"], ["list_time", "price", *LOCAL_MARKET_KEYS, "rooms"]
    )
    band = greatest(
        *[
            when(col("price") / BILLION >= lower_bound, lower_bound)
            for lower_bound in PRICE_BANDS
        ]
    )
    rooms = zeroifnull("rooms")
    band_counts = latest_ads.groupBy(*LOCAL_MARKET_KEYS, band.alias("band_from")).agg(
        F.count("*").alias("ads"),
        count_if(rooms < 1).alias("rooms_none"),
        *[
            count_if((rooms >= count) & (rooms < count + 1)).alias(f"rooms_{count}")
            for count in (1, 2, 3)
        ],
        count_if(rooms >= 4).alias("rooms_4_plus"),
    )
    market_window = Window.partitionBy(*LOCAL_MARKET_KEYS)
    cumulative_ads = F.sum("ads").over(market_window.orderBy("band_from"))
    return band_counts.withColumn(
        "cumulative_share", cumulative_ads / F.sum("ads").over(market_window)
    )


def compute_seller_concentration(raw: DataFrame) -> DataFrame:
    """Compute the top sellers' shares of ads and the Herfindahl-Hirschman index (HHI) per district and month."""
    market_keys = ["area_v2", "list_month"]
    seller_counts = (
        raw.dropna(subset=["ad_id", "account_id"])
        .groupBy(
            "area_v2", truncate_to_month("list_time").alias("list_month"), "account_id"
        )
        .agg(count_distinct("ad_id").alias("own_ads"))
    )
    totals = seller_counts.groupBy(*market_keys).agg(
        F.count("*").alias("sellers"),
        F.sum("own_ads").alias("ads"),
        F.sum(F.pow("own_ads", 2)).alias("squares"),
    )
    ranked = top_n_per_group(
        seller_counts,
        market_keys,
        [desc("own_ads"), "account_id"],
        TOP_SELLER_COUNT,
        "place",
    )
    top_sellers = ranked.groupBy(*market_keys).agg(
        min_by("account_id", "place").alias("top_account_id"),
        F.max("own_ads").alias("top_ads"),
        F.sum("own_ads").alias("leaders_ads"),
    )
    return totals.join(top_sellers, market_keys).select(
        *market_keys,
        "sellers",
        "ads",
        "top_account_id",
        (col("top_ads") / col("ads")).alias("top_share"),
        (col("leaders_ads") / col("ads")).alias("top_five_share"),
        (col("squares") / F.pow("ads", 2)).alias("concentration"),
    )
