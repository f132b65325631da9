"""Survival analysis of how long ads stay on the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, desc, max_by, product, struct

# An ad that hasn't been seen for more than this many days is considered ended.
INACTIVITY_THRESHOLD_DAYS = 14


def estimate_survival_curves(
    sightings: DataFrame, inactivity_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per category. Active ads are right-censored: at risk, but not ended."""
    day = col("fetched_at").cast("date")
    ads = (
        sightings.dropna(subset=["ad_id", "category"])
        .groupBy("ad_id")
        .agg(
            max_by("category", struct("fetched_at", "sighting_id")).alias("category"),
            datediff(F.max(day), F.min(day)).alias("days_listed"),
            F.max(day).alias("last_day"),
        )
        .withColumn(
            "ended",
            datediff(sightings.agg(F.max(day)).scalar(), "last_day") > inactivity_days,
        )
    )
    duration_counts = ads.groupBy("category", "days_listed").agg(
        count_if("ended").alias("ended_ads"), count_if(~col("ended")).alias("open_ads")
    )
    category_window = Window.partitionBy("category")
    at_risk = F.sum(col("ended_ads") + col("open_ads")).over(
        category_window.orderBy(desc("days_listed"))
    )
    survival = product(1 - col("ended_ads") / col("at_risk")).over(
        category_window.orderBy("days_listed")
    )
    risk_table = duration_counts.select(
        "category", "days_listed", at_risk.alias("at_risk"), "ended_ads", "open_ads"
    )
    return risk_table.withColumn("survival", survival)
