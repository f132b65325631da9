"""Daily time series operators. The date range bounds a series' length, so a window can safely span a whole series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    lead,
    sequence,
    when,
)

from wardbook.functions.columns import ColumnOrName


def collect_distinct_days(
    df: DataFrame, date_col: ColumnOrName = "list_time"
) -> list[date]:
    """Return the distinct dates in ``df`` in ascending order."""
    return sorted(df.agg(collect_set(date_col)).first()[0])


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, through: str | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing day in a series, starting from its first date.

    ``df`` has one row per series and day, and its other columns are numeric measures. A series ends
    on its own last date, or on the date in column ``through``, which must not be earlier.
    """
    measure_cols = df.drop(*keys, date_col, through or date_col).columns
    day_before_next = date_sub(
        lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
    )
    date_ranges = df.withColumn(
        "_until", coalesce(day_before_next, col(through or date_col))
    )
    return date_ranges.withColumn("_day", explode(sequence(date_col, "_until"))).select(
        *keys,
        col("_day").alias(date_col),
        *[
            when(col("_day") == col(date_col), col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )
