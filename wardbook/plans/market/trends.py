"""Daily price trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, try_divide

from wardbook.operators.calendar import fill_missing_days
from wardbook.operators.joins import join_lookup
from wardbook.operators.quantiles import rolling_median
from wardbook.plans.market.offers import (
    LOCAL_MARKET_KEYS,
    OFFER_COLUMNS,
    get_distinct_offers,
)
from wardbook.sources.scratch import checkpoint


def compute_rolling_metrics(raw: DataFrame) -> DataFrame:
    """Compute rolling supply and unit prices per district and category, for each day from its first to last offer."""
    offers = checkpoint(
        get_distinct_offers(raw).select(
            *LOCAL_MARKET_KEYS, col("list_time").alias("trend_day"), "unit_price"
        )
    )
    daily_keys = [*LOCAL_MARKET_KEYS, "trend_day"]
    daily_totals = offers.groupBy(*daily_keys).agg(
        count("*").alias("offers_1d"), F.sum("unit_price").alias("price_sum")
    )

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*LOCAL_MARKET_KEYS)
            .orderBy("trend_day")
            .rowsBetween(1 - days, 0)
        )

    daily_series = fill_missing_days(
        daily_totals, LOCAL_MARKET_KEYS, "trend_day"
    ).select(
        *daily_keys,
        "offers_1d",
        rolling_sum("offers_1d", 7).alias("offers_7d"),
        rolling_sum("offers_1d", 28).alias("offers_28d"),
        try_divide(rolling_sum("price_sum", 7), rolling_sum("offers_1d", 7)).alias(
            "mean_unit_price_7d"
        ),
    )
    medians = rolling_median(
        offers,
        LOCAL_MARKET_KEYS,
        "trend_day",
        "unit_price",
        28,
        "median_unit_price_28d",
    )
    return daily_series.join(medians, daily_keys, "left")


def compare_offers_to_market(raw: DataFrame) -> DataFrame:
    """Compare each offer with the mean unit price on the most recent prior day with offers in its ward and category.

    The lag is applied to the daily aggregates, so the offers only need an equi-join on segment and listing date.
    """
    segment_keys = ["area_v2", "ward", "category"]
    offers = checkpoint(get_distinct_offers(raw))
    segment_window = Window.partitionBy(*segment_keys).orderBy("list_time")
    prior_day_stats = offers.groupBy(*segment_keys, "list_time").agg(
        lag("list_time").over(segment_window).alias("market_day"),
        lag(count("*")).over(segment_window).alias("market_offers"),
        lag(avg("unit_price")).over(segment_window).alias("market_unit_price"),
    )
    ratio = try_divide("unit_price", "market_unit_price")
    return join_lookup(offers, prior_day_stats, [*segment_keys, "list_time"]).select(
        *OFFER_COLUMNS,
        "market_day",
        "market_offers",
        "market_unit_price",
        ratio.alias("price_ratio"),
    )
