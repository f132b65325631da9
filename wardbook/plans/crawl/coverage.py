"""Reports on gaps in crawl coverage by district, posting and hour of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    pmod,
    zeroifnull,
)

from wardbook.functions.dates import DAY_MS, HOUR_MS
from wardbook.functions.numbers import integer_divide
from wardbook.plans.crawl.cleaning import convert_list_time_to_date
from wardbook.plans.crawl.load import POSTING_KEYS

SELLERS_UTC_OFFSET_HOURS = 7
# 1970-01-01 was a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def compute_directory_coverage(
    raw_listings: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the row count, distinct ad count and staleness of each district in the directory or raw table."""
    counts = raw_listings.groupBy("area_v2").agg(
        count("*").alias("row_count"),
        count_distinct("ad_id").alias("ads"),
        F.max("list_time").alias("last_day"),
    )
    directory = districts.select("area_v2", "area_name", lit(True).alias("listed"))
    return directory.join(counts, "area_v2", "full").select(
        "area_v2",
        "area_name",
        col("listed").isNotNull().alias("in_directory"),
        zeroifnull("row_count").alias("row_count"),
        zeroifnull("ads").alias("ads"),
        "last_day",
        datediff(raw_listings.agg(F.max("list_time")).scalar(), "last_day").alias(
            "days_behind"
        ),
    )


def find_missed_postings(sightings: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Find observed but unloaded postings dated on or before the watermark, which a load of later dates will skip."""
    observed_postings = (
        convert_list_time_to_date(sightings)
        .filter(
            col("ad_id").isNotNull()
            & (col("list_time") <= raw_listings.agg(F.max("list_time")).scalar())
        )
        .groupBy(*POSTING_KEYS)
        .agg(
            count_distinct("sighting_id").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    loaded_keys = raw_listings.select(*POSTING_KEYS).distinct()
    known_ads = (
        raw_listings.select("ad_id").distinct().withColumn("ad_known", lit(True))
    )
    return (
        observed_postings.join(loaded_keys, POSTING_KEYS, "anti")
        .join(known_ads, "ad_id", "left")
        .fillna({"ad_known": False})
    )


def count_postings_by_hour(
    sightings: DataFrame, utc_offset_hours: int = SELLERS_UTC_OFFSET_HOURS
) -> DataFrame:
    """Count postings per region, local weekday and hour, and how many have different local and UTC dates."""
    postings = sightings.select("ad_id", "list_time", "region_v2").dropna().distinct()
    utc_hour_of_week = integer_divide(pmod("list_time", lit(7 * DAY_MS)), HOUR_MS)
    hour_of_week = pmod(
        utc_hour_of_week + utc_offset_hours + 24 * _EPOCH_DAYS_AFTER_MONDAY, lit(7 * 24)
    )
    crosses_midnight = ~(utc_hour_of_week % 24 + utc_offset_hours).between(0, 23)
    hourly_counts = postings.groupBy(
        "region_v2",
        (integer_divide(hour_of_week, 24) + 1).cast("int").alias("local_weekday"),
        (hour_of_week % 24).cast("int").alias("local_hour"),
    ).agg(
        count("*").alias("postings"),
        count_if(crosses_midnight).alias("other_day_postings"),
    )
    region_share = col("postings") / F.sum("postings").over(
        Window.partitionBy("region_v2")
    )
    return hourly_counts.select(
        "region_v2",
        "local_weekday",
        "local_hour",
        "postings",
        region_share.alias("region_share"),
        "other_day_postings",
    )
