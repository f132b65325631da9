"""Ranking and window operations over groups that may be too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from wardbook.functions.columns import ColumnOrName
from wardbook.operators.skew import estimate_tasks_per_key
from wardbook.sources.scratch import checkpoint

# Largest per-group limit that Spark pushes down ahead of the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000
_SLICE_COLUMN = "_slice"


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``columns`` for each key, compared left to right with nulls lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_column``."""
    if limit <= _MAX_PUSHDOWN_LIMIT:
        ranked = df.withColumn(
            rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = (
            OrderedGroups.of(df, keys, order)
            .with_running_total(rank_column, lit(1))
            .rows
        )
    return ranked.filter(col(rank_column) <= limit).withColumn(
        rank_column, col(rank_column).cast("int")
    )


@dataclass(frozen=True)
class WholeGroups:
    """Groups that are small enough for a standard window."""

    rows: DataFrame
    window: WindowSpec

    def with_running_total(self, name: str, amount: Column) -> "WholeGroups":
        return replace(
            self,
            rows=self.rows.withColumn(
                name, F.sum(amount).over(_cumulative_window(self.window))
            ),
        )

    def with_previous(self, name: str, value_column: str) -> "WholeGroups":
        return replace(
            self, rows=self.rows.withColumn(name, lag(value_column).over(self.window))
        )


@dataclass(frozen=True)
class SlicedGroups:
    """Large groups, range-partitioned by key and sort order into evenly sized slices that ignore group boundaries.

    A window over a whole group would run in a single task. Instead, each window covers a group's rows
    in one slice, and state from earlier slices is carried over separately. Only a slice's first group
    can start in an earlier slice, so the carry-over has at most one row per slice and is broadcast.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "SlicedGroups":
        """Range-partition ``df`` into slices. ``order`` must have no ties within a group."""
        # Range boundaries are sampled; the checkpoint keeps them stable across reads and retries.
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(checkpoint(sliced), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    @property
    def within_slice(self) -> WindowSpec:
        """An ordered window over ``sliced``, partitioned by slice and group keys."""
        return Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def with_running_total(self, name: str, amount: Column) -> "SlicedGroups":
        with_carry = self._with_carry(F.sum(amount), F.sum("_part"))
        total = F.sum(amount).over(_cumulative_window(self.within_slice)) + zeroifnull(
            "_carry"
        )
        return replace(self, sliced=with_carry.withColumn(name, total).drop("_carry"))

    def with_previous(self, name: str, value_column: str) -> "SlicedGroups":
        sortable_value = struct(
            struct(*self.order).alias("place"), col(value_column).alias("value")
        )
        with_carry = self._with_carry(F.max(sortable_value), F.max("_part"))
        is_first_in_slice = row_number().over(self.within_slice) == 1
        previous = when(is_first_in_slice, col("_carry.value")).otherwise(
            lag(value_column).over(self.within_slice)
        )
        return replace(
            self, sliced=with_carry.withColumn(name, previous).drop("_carry")
        )

    def _with_carry(self, partial_agg: Column, merge_agg: Column) -> DataFrame:
        """Add ``_carry``: ``merge_agg`` applied to the ``partial_agg`` (aliased ``_part``) of the group's earlier slices."""
        join_key = struct(_SLICE_COLUMN, *self.keys)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_overs = (
            self.sliced.groupBy(_SLICE_COLUMN, *self.keys)
            .agg(partial_agg.alias("_part"))
            .select(
                join_key.alias("_receiver"),
                merge_agg.over(preceding_slices).alias("_carry"),
            )
            .filter(col("_carry").isNotNull())
        )
        return self.sliced.join(
            broadcast(carry_overs), join_key == col("_receiver"), "left"
        ).drop("_receiver")


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of any size. Skewed groups are sliced; all others use the cheaper standard window."""

    parts: Sequence[WholeGroups | SlicedGroups]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Split out skewed groups. ``order`` must have no ties within a group. ``df`` is read more than once."""
        window = Window.partitionBy(*keys).orderBy(*order)
        task_count = estimate_tasks_per_key(df, keys)
        if task_count is None:
            return cls([WholeGroups(df, window)])
        return cls(
            [
                WholeGroups(df.filter(task_count == 1), window),
                SlicedGroups.of(df.filter(task_count > 1), keys, order),
            ]
        )

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [part.rows for part in self.parts])

    def with_running_total(self, name: str, amount: Column) -> "OrderedGroups":
        """Add the running total of ``amount`` per group, including the current row. ``amount`` must not be null."""
        return OrderedGroups(
            [part.with_running_total(name, amount) for part in self.parts]
        )

    def with_previous(self, name: str, value_column: str) -> "OrderedGroups":
        """Add the previous row's ``value_column``, or null for a group's first row. The order must be ascending."""
        return OrderedGroups(
            [part.with_previous(name, value_column) for part in self.parts]
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
