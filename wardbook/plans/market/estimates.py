"""Single-pass approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from wardbook.functions.dates import truncate_to_month
from wardbook.functions.numbers import is_positive
from wardbook.plans.market.offers import LOCAL_MARKET_KEYS
from wardbook.schemas import DATE, LONG, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.journal import journalled_run
from wardbook.sources.tables import Table

DAILY_SUMMARIES_SCHEMA = build_schema(
    area_v2=LONG, list_time=DATE, row_count=LONG, ads=BinaryType(), sellers=BinaryType()
)
# 2**14 one-byte registers: at most about 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14

MEASURES = ("price", "price_million_per_m2", "size")
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000

# The frequent-items sketch's error is at most 3.5 times the row count divided by this value: under 0.1%.
MAX_TRACKED_SELLERS = 4096


def build_daily_summaries(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of ads and sellers per district and day."""
    return raw.groupBy("area_v2", "list_time").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("ad_id", HLL_PRECISION_BITS).alias("ads"),
        hll_sketch_agg("account_id", HLL_PRECISION_BITS).alias("sellers"),
    )


def refresh_summaries(raw: Table, summaries: Table, journal: Folder) -> None:
    """Recompute the summaries from their last stored day onwards, without rereading earlier raw rows."""
    summaries.create()
    with journalled_run(journal, summaries.last_day) as run:
        summaries.replace_days(build_daily_summaries(raw.read_from(run.mark)))


def estimate_distinct_supply(summaries: DataFrame) -> DataFrame:
    """Estimate distinct ads and sellers per district and month from ``build_daily_summaries``. Null means "all"."""
    cube = summaries.withColumn("list_month", truncate_to_month("list_time")).cube(
        "area_v2", "list_month"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)
        for sketch in ("ads", "sellers")
    ]
    return cube.agg(F.sum("row_count").alias("row_count"), *estimates)


def estimate_percentiles(raw: DataFrame) -> DataFrame:
    """Estimate percentiles of valid prices, unit prices and sizes per district and category, without interpolation."""
    values = raw.unpivot(
        LOCAL_MARKET_KEYS, list(MEASURES), "measure_name", "value"
    ).filter(is_positive("value"))
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return values.groupBy(*LOCAL_MARKET_KEYS, "measure_name").agg(
        count("*").alias("value_count"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def find_high_volume_sellers(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all accounts with at least ``share`` of a region's rows, and none with less than half that share.

    The cutoff is midway between the two bounds, leaving a margin well above the sketch's maximum error.
    """
    cutoff = 0.75 * share
    if 3.5 / MAX_TRACKED_SELLERS > share - cutoff:
        raise ValueError(
            f"a share of {share} is too small for a sketch of {MAX_TRACKED_SELLERS} sellers"
        )
    top_sellers = call_function(
        "approx_top_k", col("account_id"), lit(int(2 / share)), lit(MAX_TRACKED_SELLERS)
    )
    by_region = raw.dropna(subset="account_id").groupBy("region_v2")
    return (
        by_region.agg(top_sellers.alias("heaviest"), count("*").alias("region_rows"))
        .select(
            "region_v2",
            inline("heaviest").alias("account_id", "estimated_rows"),
            "region_rows",
        )
        .filter(col("estimated_rows") >= cutoff * col("region_rows"))
    )
