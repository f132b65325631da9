"""Exact quantiles per group, without buffering or sorting a large group in a single task.

Both operators sort runs: rows ``(_low, _high, _weight)`` that represent ``_weight`` consecutive
values from ``_low`` to ``_high``. In a large group, only values near a target rank get their own
run; the rest are aggregated into a few runs before the shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    raise_error,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from wardbook.functions.columns import ColumnOrName, as_column
from wardbook.operators.joins import join_lookup
from wardbook.operators.skew import estimate_tasks_per_key
from wardbook.sources.scratch import checkpoint

# The quantile sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 10_000
# Each series is split into at most 2**BAND_BITS value bands.
BAND_BITS = 7


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    count: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values: its keys, the value count as ``count``, and the named quantiles.

    Quantile q is the value at 0-based rank q * (n - 1), with linear interpolation. Groups that fit
    in one task are sorted directly; skewed groups are first reduced to runs around the target ranks.
    """
    values = checkpoint(
        rows.select(*keys, as_column(value).alias("_value")).filter(isnotnull("_value"))
    )
    task_count = estimate_tasks_per_key(values, keys)
    if task_count is None:
        runs = _build_singleton_runs(values)
    else:
        skewed_runs = _build_bracketed_runs(
            values.filter(task_count > 1), keys, probabilities.values()
        )
        runs = _build_singleton_runs(values.filter(task_count == 1)).unionByName(
            skewed_runs
        )
    return _interpolate_quantiles(_with_ranks(runs, keys), keys, probabilities, count)


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    name: str,
    count: str | None = None,
) -> DataFrame:
    """Return each group's median, averaging the two middle values for an even count. See ``exact_quantiles``."""
    return exact_quantiles(rows, keys, value, {name: 0.5}, count)


def rolling_median(
    rows: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value: str,
    days: int,
    name: str,
) -> DataFrame:
    """Return the exact median per series and date over a trailing window of ``days`` days, omitting empty windows.

    Replicating each row into all its windows would multiply the data by ``days``. Instead, each series
    is split into equal-frequency value bands and only their daily counts are replicated. The counts
    identify the band containing each window's median, and only that band's rows are joined to the window.
    ``rows`` is read three times.
    """
    banded = _with_bands(
        rows.select(*keys, date_column, col(value).alias("_value")).filter(
            isnotnull("_value")
        ),
        keys,
        date_column,
    )
    window_keys = [*keys, "_end"]
    window_bands = (
        banded.groupBy(*keys, "_band", date_column)
        .agg(*_run_aggregates("_value"))
        .repartition(*keys, "_band")
        .withColumn("_ahead", explode(lit(list(range(days)))))
        .groupBy(*keys, date_add(date_column, "_ahead").alias("_end"), "_band")
        .agg(F.min("_low").alias("_low"), F.sum("_weight").alias("_weight"))
    )
    lower_rank, upper_rank = _places(0.5)
    median_bands = (
        _with_ranks(window_bands, window_keys)
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .drop("_low", "_weight")
    )

    # Binned range join: dates are bucketed into periods of ``days`` days, so a window overlaps at most two.
    def period_index(day: ColumnOrName) -> Column:
        return floor(unix_date(day) / days)

    periods = explode(
        sequence(period_index(date_sub("_end", days - 1)), period_index("_end"))
    )
    band_lookup = median_bands.withColumn("_period", periods)
    joined = join_lookup(
        banded.withColumn("_period", period_index(date_column)),
        band_lookup,
        [*keys, "_band", "_period"],
    )
    runs = joined.filter(datediff("_end", date_column).between(0, days - 1)).groupBy(
        *window_keys, "_before", "_total", "_value"
    )
    band_window = Window.partitionBy(*window_keys, "_before").orderBy("_value")
    ranked = runs.agg(*_run_aggregates("_value")).withColumn(
        "_before", col("_before") + F.sum("_weight").over(band_window) - col("_weight")
    )
    return _interpolate_quantiles(
        ranked, window_keys, {name: 0.5}, None
    ).withColumnRenamed("_end", date_column)


def _build_singleton_runs(values: DataFrame) -> DataFrame:
    run_columns = {
        "_low": col("_value"),
        "_high": col("_value"),
        "_weight": lit(1).cast("long"),
    }
    return values.withColumns(run_columns).drop("_value")


def _build_bracketed_runs(
    skewed_values: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Use a sketch to bracket each target rank to about 0.06% of its group. Values outside the brackets are only counted.

    There are at most two skewed groups per shuffle partition, so their brackets are broadcast.
    """
    # Allow twice the sketch error: once for the error itself, and once to cover both interpolation ranks at this group size.
    margin = 2 / SKETCH_ACCURACY
    min_group_size = 3 * SKETCH_ACCURACY
    edges = [
        min(max(q + offset, 0.0), 1.0)
        for q in probabilities
        for offset in (-margin, margin)
    ]
    brackets = (
        skewed_values.groupBy(*keys)
        .agg(
            F.count("*").alias("_size"),
            percentile_approx("_value", edges, SKETCH_ACCURACY).alias("_edges"),
        )
        .filter(col("_size") > min_group_size)
        .select(struct(*keys).alias("_group"), "_edges")
    )
    bounds = [(col("_edges")[i], col("_edges")[i + 1]) for i in range(0, len(edges), 2)]
    needs_own_run = isnull("_edges") | reduce(
        or_, [col("_value").between(low, high) for low, high in bounds]
    )
    brackets_below = reduce(
        add, [(col("_value") > high).cast("int") for _, high in bounds]
    )
    return (
        skewed_values.join(broadcast(brackets), struct(*keys) == col("_group"), "left")
        .groupBy(
            *keys,
            brackets_below.alias("_gap"),
            when(needs_own_run, col("_value")).alias("_kept"),
        )
        .agg(*_run_aggregates("_value"))
        .drop("_gap", "_kept")
    )


def _with_bands(values: DataFrame, keys: Sequence[str], date_column: str) -> DataFrame:
    """Add ``_band``, a bucket index that increases with the value within each series."""
    max_bands = 2**BAND_BITS
    # More bands mean more counts to replicate but fewer rows. The square root balances the two costs.
    target_bands = 4 * sqrt(
        F.count("*") / (datediff(F.max(date_column), F.min(date_column)) + 1)
    )
    series_cuts = values.groupBy(*keys).agg(
        percentile_approx(
            "_value", [i / max_bands for i in range(1, max_bands)], 2 * max_bands
        ).alias("_cuts"),
        ceil(max_bands / target_bands).alias("_cuts_per_band"),
    )
    band = floor(_count_cuts_below(col("_value"), col("_cuts")) / col("_cuts_per_band"))
    return join_lookup(values, series_cuts, keys).select(
        *values.columns, band.alias("_band")
    )


def _count_cuts_below(value: Column, cut_points: Column) -> Column:
    """Count the ascending ``cut_points`` that are less than ``value``, using binary search."""
    steps = array(*[lit(2**bit) for bit in reversed(range(BAND_BITS))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            cut_points[acc + step - 1] < value, acc + step
        ).otherwise(acc),
    )


def _run_aggregates(value: str) -> list[Column]:
    return [
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.count("*").alias("_weight"),
    ]


def _with_ranks(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_before``, the number of values preceding each run in its group, and ``_total``, the group's value count."""
    window = Window.partitionBy(*keys).orderBy("_low")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.withColumns(
        {
            "_before": F.sum("_weight").over(cumulative_window) - col("_weight"),
            "_total": F.sum("_weight").over(full_window),
        }
    )


def _places(probability: float) -> tuple[Column, Column]:
    """Return the lower and upper integer ranks between which a quantile lies."""
    rank = (col("_total") - 1) * probability
    return floor(rank), ceil(rank)


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("_weight"))


def _interpolate_quantiles(
    ranked: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    count: str | None,
) -> DataFrame:
    single_value = when(col("_low") == col("_high"), col("_low")).otherwise(
        raise_error(lit("a quantile fell among merged values"))
    )

    def interpolate(probability: float) -> Column:
        lower, upper = (
            F.max(when(_contains_rank(rank), single_value))
            for rank in _places(probability)
        )
        upper_weight = (F.max("_total") - 1) * probability % 1
        return when(lower == upper, lower).otherwise(
            lower * (1 - upper_weight) + upper * upper_weight
        )

    count_aggs = [F.max("_total").alias(count)] if count else []
    return ranked.groupBy(*keys).agg(
        *count_aggs, *[interpolate(q).alias(name) for name, q in probabilities.items()]
    )
