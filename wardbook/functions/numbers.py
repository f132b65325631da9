"""Predicates and arithmetic for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    rint,
    shiftright,
    when,
    zeroifnull,
)

from wardbook.functions.columns import ColumnOrName, as_column

MILLION = 1e6
BILLION = 1e9

# Any decimal with this many significant digits round-trips through a double.
_EXACT_DIGITS = 15
# Such values are summed as high and low parts of this many bits, so that 2**38 of them can't overflow a long.
_PART_BITS = 25


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite; false for null, NaN and infinities."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and greater than zero; false for null."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    return when(is_positive(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return when(~isnan(value), as_column(value))


def null_to_nan(value: ColumnOrName) -> Column:
    return coalesce(value, lit(math.nan))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def round_decimal(value: ColumnOrName, places: int) -> Column:
    """Round like ``F.round``: decimal ties round away from zero; null, NaN and infinities are unchanged.

    Spark converts every double to a string to round it, which is only necessary for values near a tie.
    """
    value = as_column(value)
    scaled = value * 10**places
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - rint(scaled)) < 0.499)
    # Adding zero turns -0.0 into 0.0.
    return when(use_fast_path, rint(scaled) / 10**places + 0.0).otherwise(
        F.round(value, places)
    )


def rounded_mean(
    value: ColumnOrName, value_places: int, mean_places: int, copies: str | None = None
) -> Column:
    """Aggregate values with ``value_places`` decimal places into their exact mean, rounded half away from zero.

    A floating-point mean depends on summation order, and prices often average to a rounding tie,
    where the last bit changes the result. Values are therefore summed as fixed-point integers.
    Nulls are ignored. NaN, infinities and values too large to retain their decimal places are
    summed separately as doubles; if any occur, the mean falls back to floating point.
    ``copies`` optionally names a column of frequency weights.
    """
    value = as_column(value)
    scale = 10**value_places
    fits_fixed_point = F.abs(value) < 10.0 ** (_EXACT_DIGITS - value_places)

    def weighted_sum(amount: Column) -> Column:
        return F.sum(amount * col(copies) if copies else amount)

    scaled_value = when(fits_fixed_point, rint(value * scale).cast("long"))
    high_sum = weighted_sum(shiftright(scaled_value, _PART_BITS))
    low_sum = weighted_sum(scaled_value.bitwiseAND(2**_PART_BITS - 1))
    scaled_sum = high_sum.cast("decimal(19,0)") * 2**_PART_BITS + low_sum
    float_sum = weighted_sum(when(~fits_fixed_point, value))
    count = weighted_sum(when(value.isNotNull(), 1))

    divisor = count * 10 ** (value_places - mean_places)
    rounding_offset = when(scaled_sum < 0, -divisor).otherwise(divisor)
    exact_mean = (
        integer_divide(scaled_sum * 2 + rounding_offset, divisor * 2) / 10**mean_places
    )
    float_mean = F.round(
        (float_sum + zeroifnull(scaled_sum.cast("double")) / scale) / count, mean_places
    )
    return when(float_sum.isNull(), exact_mean).otherwise(float_mean)
