"""Row count reconciliation and duplicate metrics for the warehouse load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from wardbook.functions.numbers import rounded_mean
from wardbook.plans.warehouse.analysis import AVERAGE_SCALE, AVERAGES
from wardbook.plans.warehouse.cleaning import (
    clean_listings,
    convert_units,
    fill_rooms,
    has_no_rooms,
    lacks_coordinates,
)
from wardbook.schemas import HOUSE_SCHEMA, SEGMENT_DAY_SCHEMA


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Count the raw rows per day that are dropped, have ``rooms`` filled, are deduplicated or load into ``house``."""
    flagged = raw.withColumns(
        {
            "dropped": lacks_coordinates(),
            "filled": has_no_rooms() & ~lacks_coordinates(),
        }
    )
    distinct_rows = (
        convert_units(fill_rooms(flagged))
        .groupBy(
            "dropped", *[name for name in HOUSE_SCHEMA.names if name in raw.columns]
        )
        .agg(count("*").alias("copies"), count_if("filled").alias("filled"))
    )
    is_dropped = col("dropped")
    copies = col("copies")
    return distinct_rows.groupBy("list_time").agg(
        F.sum(copies).alias("rows_read"),
        F.sum(when(is_dropped, copies).otherwise(0)).alias("dropped_rows"),
        F.sum("filled").alias("rooms_filled"),
        F.sum(when(~is_dropped & isnull("ad_id"), copies).otherwise(0)).alias(
            "rows_without_id"
        ),
        F.sum(when(~is_dropped, copies - 1).otherwise(0)).alias("repeated_rows"),
        count_if(~is_dropped).alias("house_rows"),
    )


def measure_duplicate_bias(raw: DataFrame) -> DataFrame:
    """Compare ad count and average price before and after deduplication for daily groups with duplicates."""
    distinct_rows = (
        clean_listings(raw).groupBy(*HOUSE_SCHEMA.names).agg(count("*").alias("copies"))
    )
    price_spec = AVERAGES["average_price"]
    daily_stats = distinct_rows.groupBy(*SEGMENT_DAY_SCHEMA.names).agg(
        F.sum(when(isnotnull("ad_id"), col("copies")).otherwise(0)).alias(
            "number_list"
        ),
        count("ad_id").alias("number_list_distinct"),
        rounded_mean(*price_spec, AVERAGE_SCALE, copies="copies").alias(
            "average_price"
        ),
        rounded_mean(*price_spec, AVERAGE_SCALE).alias("average_price_distinct"),
        F.max("copies").alias("most_copies"),
    )
    return daily_stats.filter(col("most_copies") > 1).drop("most_copies")
