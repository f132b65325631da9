"""Date and timestamp expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
    year,
)

from wardbook.functions.columns import ColumnOrName, as_column

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = date(1970, 1, 1)
_FIRST_MS = (date.min - _EPOCH).days * DAY_MS
_LAST_MS = ((date.max - _EPOCH).days + 1) * DAY_MS - 1


def epoch_ms_to_date(epoch_ms: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``time_zone``; null outside the years 1 to 9999."""
    epoch_ms = as_column(epoch_ms)
    if time_zone == "UTC":
        day = date_from_unix_date(floor(epoch_ms / DAY_MS).cast("int"))
    else:
        day = convert_timezone(
            lit("UTC"), lit(time_zone), to_utc_ntz(timestamp_millis(epoch_ms))
        ).cast("date")
    return when(epoch_ms.between(_FIRST_MS, _LAST_MS), day)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def truncate_to_month(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def to_year_month(day: ColumnOrName) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202403."""
    return year(day) * 100 + month(day)


def is_on_or_after(day: ColumnOrName, watermark: date | None) -> Column:
    """Check whether ``day`` is on or after the watermark. Always true if the watermark is None."""
    return lit(True) if watermark is None else as_column(day) >= lit(watermark)


def is_after(day: ColumnOrName, watermark: date | None) -> Column:
    """Check whether ``day`` is after the watermark. Always true if the watermark is None."""
    return lit(True) if watermark is None else as_column(day) > lit(watermark)
