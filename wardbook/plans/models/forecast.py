"""Forecasts each district's daily number of posted ads.

District-level daily counts are noisy, so the forecast is top-down: the market total is forecast from its
weekly level, growth and day-of-week seasonality, then allocated to districts by their recent share.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    lit,
    posexplode,
)

from wardbook.functions.numbers import integer_divide
from wardbook.plans.models.training import ScoringResult, report_metrics
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

HORIZON_DAYS = 14
# Number of recent weeks used to estimate the current level. Growth and seasonality use all weeks.
LEVEL_WEEKS = 5
# Exponential decay factor for district shares: the weight of a week relative to the following week.
SHARE_DECAY = 0.85


def count_daily_ads(raw: DataFrame) -> DataFrame:
    """Count distinct ``ads`` per district and day. Days without rows are omitted."""
    return raw.groupBy("area_v2", "list_time").agg(count_distinct("ad_id").alias("ads"))


def forecast_supply(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Return ``predicted_ads`` per district and ``forecast_day``, beginning at ``start_date``.

    ``daily_counts`` is the output of ``count_daily_ads``. Only days before ``start_date`` are used.
    """
    age_days = datediff(lit(start_date), "list_time") - 1
    history = daily_counts.filter(age_days >= 0)
    market_forecast = _forecast_market(
        dict(history.groupBy(age_days).agg(F.sum("ads")).collect())
    )

    weighted_ads = F.sum(
        col("ads") * F.pow(lit(SHARE_DECAY), integer_divide(age_days, 7))
    )
    shares = history.groupBy("area_v2").agg(
        (weighted_ads / (history.agg(weighted_ads).first()[0] or 1)).alias("share")
    )
    return shares.select(
        "*", posexplode(lit(market_forecast)).alias("days_ahead", "market_ads")
    ).select(
        "area_v2",
        date_add(lit(start_date), "days_ahead").alias("forecast_day"),
        (col("share") * col("market_ads")).alias("predicted_ads"),
    )


def backtest_supply(raw: DataFrame, folder: Folder) -> ScoringResult:
    """Backtest the forecast on the two weeks before the raw table's last day, which is incomplete.

    The baseline is a seasonal naive forecast that repeats the week before the test period.
    """
    daily_counts = checkpoint(count_daily_ads(raw))
    last_date = daily_counts.agg(F.max("list_time")).first()[0] or date.max
    start_date = last_date - timedelta(days=HORIZON_DAYS)

    def alias_counts(date_col: str, count_col: str) -> DataFrame:
        return daily_counts.toDF("area_v2", date_col, count_col)

    baseline_day = date_add(
        lit(start_date), datediff("forecast_day", lit(start_date)) % 7 - 7
    )
    predictions = checkpoint(
        forecast_supply(daily_counts, start_date)
        .withColumn("baseline_day", baseline_day)
        .join(
            alias_counts("forecast_day", "actual_ads"),
            ["area_v2", "forecast_day"],
            "left",
        )
        .join(
            alias_counts("baseline_day", "baseline_ads"),
            ["area_v2", "baseline_day"],
            "left",
        )
        .fillna(0, ["actual_ads", "baseline_ads"])
        .select(
            "area_v2", "forecast_day", "actual_ads", "baseline_ads", "predicted_ads"
        )
    )
    squared_errors = [
        F.sum(F.pow(col(name) - col("actual_ads"), 2))
        for name in ("predicted_ads", "baseline_ads")
    ]
    model_error, baseline_error = predictions.agg(*squared_errors).first()
    return report_metrics(
        predictions, folder, model_error=model_error, baseline_error=baseline_error
    )


def _forecast_market(ads_by_age: dict[int, int]) -> list[float]:
    """Forecast daily market totals from counts keyed by age in days, where 0 is the day before the forecast starts.

    Medians make the trend robust to holidays.
    """
    num_weeks = max(1, (max(ads_by_age, default=0) + 1) // 7)
    weeks = [
        [ads_by_age.get(7 * lag + 6 - weekday, 0) for weekday in range(7)]
        for lag in range(num_weeks)
    ]
    totals = [sum(week) for week in weeks]
    if not any(totals):
        return [0.0] * HORIZON_DAYS

    nonzero_lags = [lag for lag, total in enumerate(totals) if total]
    lag_pairs = zip(nonzero_lags, nonzero_lags[max(1, len(nonzero_lags) // 2) :])
    growth_factors = [
        (totals[later] / totals[earlier]) ** (1 / (earlier - later))
        for later, earlier in lag_pairs
    ]
    growth = median([*growth_factors, 1.0, 1.0])
    level = median(
        total * growth**lag for lag, total in enumerate(totals[:LEVEL_WEEKS])
    )
    seasonality = [sum(weekday_counts) / sum(totals) for weekday_counts in zip(*weeks)]
    return [
        level * growth ** (step // 7 + 1) * seasonality[step % 7]
        for step in range(HORIZON_DAYS)
    ]
