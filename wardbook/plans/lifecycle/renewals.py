"""Metrics that track an ad across successive posting days.

Rows are first deduplicated by ad and day, so each ad's window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    when,
)

from wardbook.functions.dates import truncate_to_month
from wardbook.functions.numbers import is_positive
from wardbook.operators.calendar import fill_missing_days
from wardbook.operators.quantiles import exact_median
from wardbook.plans.market.offers import LOCAL_MARKET_KEYS
from wardbook.sources.scratch import checkpoint

SERIES_KEYS = ["ad_id", *LOCAL_MARKET_KEYS]
DAYS_LIVE = 30


def summarise_price_cuts(raw: DataFrame) -> DataFrame:
    """Count renewals, price cuts and price rises per district, category and month, and compute the median cut."""
    priced = raw.filter(isnotnull("ad_id") & is_positive("price"))
    daily_prices = priced.groupBy(*SERIES_KEYS, "list_time").agg(
        F.min("price").alias("price")
    )
    previous = lag("price").over(Window.partitionBy(*SERIES_KEYS).orderBy("list_time"))
    changes = daily_prices.select(
        *LOCAL_MARKET_KEYS,
        truncate_to_month("list_time").alias("list_month"),
        ((previous - col("price")) / previous).alias("cut"),
    )
    renewals = checkpoint(changes.dropna(subset="cut"))

    group_keys = [*LOCAL_MARKET_KEYS, "list_month"]
    cut = col("cut")
    counts = renewals.groupBy(*group_keys).agg(
        count("*").alias("renewals"),
        count_if(cut > 0).alias("cuts"),
        count_if(cut < 0).alias("rises"),
    )
    return counts.join(
        exact_median(renewals.filter(cut > 0), group_keys, cut, "median_cut"),
        group_keys,
        "left",
    )


def compute_daily_inventory(raw: DataFrame, days_live: int = DAYS_LIVE) -> DataFrame:
    """Count active, entering and expiring ads per district, category and day. A posting is active for ``days_live``.

    Only entry and expiry events are aggregated; the inventory is the running total of entries minus expiries.
    """
    postings = raw.dropna(subset="ad_id").select(*SERIES_KEYS, "list_time").distinct()
    ad_window = Window.partitionBy(*SERIES_KEYS).orderBy("list_time")

    def has_gap(later: Column | str, earlier: Column | str) -> Column:
        return coalesce(datediff(later, earlier) > days_live, lit(True))

    previous_date = lag("list_time").over(ad_window)
    next_date = lead("list_time").over(ad_window)
    events = postings.select(
        *LOCAL_MARKET_KEYS,
        when(has_gap("list_time", previous_date), col("list_time")).alias("enters"),
        when(has_gap(next_date, "list_time"), date_add("list_time", days_live)).alias(
            "expires"
        ),
    ).unpivot(LOCAL_MARKET_KEYS, ["enters", "expires"], "move", "stock_day")
    daily_counts = (
        events.groupBy(*LOCAL_MARKET_KEYS, "stock_day")
        .agg(
            count_if(col("move") == "enters").alias("entered_ads"),
            count_if(col("move") == "expires").alias("expired_ads"),
        )
        .withColumn("last_day", raw.agg(F.max("list_time")).scalar())
        .filter(col("stock_day") <= col("last_day"))
    )
    cumulative_window = Window.partitionBy(*LOCAL_MARKET_KEYS).orderBy("stock_day")
    live_ads = F.sum(col("entered_ads") - col("expired_ads")).over(cumulative_window)
    return fill_missing_days(
        daily_counts, LOCAL_MARKET_KEYS, "stock_day", through="last_day"
    ).select(
        *LOCAL_MARKET_KEYS,
        "stock_day",
        live_ads.alias("live_ads"),
        "entered_ads",
        "expired_ads",
    )
