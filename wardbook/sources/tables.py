"""Storage-agnostic table interface and its implementations. Jobs depend only on ``Table``."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wardbook.functions.dates import is_on_or_after
from wardbook.operators.calendar import collect_distinct_days
from wardbook.operators.skew import estimate_tasks_per_key
from wardbook.schemas import FREE_TEXT_COLUMNS
from wardbook.session import temporary_setting
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import checkpoint

# Salt column that splits skewed days. Its presence means the rows are already repartitioned by day and salt.
_DAY_SLICE_COLUMN = "_day_slice"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


class Table(ABC):
    """A persisted table with a declared schema. Reads of a missing table and failed writes raise an error."""

    schema: StructType

    @abstractmethod
    def create(self) -> None:
        """Create an empty table if it doesn't exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""

    def replace_days(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite ``days`` (by default, the days present in ``rows``) with ``rows``, preserving all other days.

        A listed day with no new rows is cleared. Stores that can't overwrite individual days are fully
        rewritten, including the retained rows, from a checkpoint in the shared directory.
        """
        is_replaced = col("list_time").isin(
            *(collect_distinct_days(rows) if days is None else days)
        )
        retained_df = self.read().filter(~is_replaced.eqNullSafe(True))
        self.overwrite(checkpoint(retained_df.unionByName(self.as_stored(rows))))

    def last_day(self) -> date | None:
        """Return the table's high-water mark: the maximum ``list_time``, or None if there is none."""
        return self.read().agg(F.max("list_time")).first()[0]

    def read_from(self, start_date: date | None) -> DataFrame:
        """Read the rows on or after ``start_date``, or all rows if it is None."""
        return self.read().filter(is_on_or_after("list_time", start_date))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days."""
        return self.read().filter(col("list_time").isin(*days))

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, as they would be read back after a write."""
        return rows.select(*self.schema.names)

    def without_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by their stored representation before writing them to this table."""
        return self.as_stored(rows).distinct()


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet table, optionally partitioned by ``day_column``."""

    folder: Folder
    schema: StructType
    day_column: str | None = None

    def create(self) -> None:
        self.folder.create()

    def read(self) -> DataFrame:
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def read_from(self, start_date: date | None) -> DataFrame:
        if self.day_column is None or start_date is None:
            return super().read_from(start_date)
        return self.read_days([day for day in self._days() if day >= start_date])

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days. If the table is partitioned, files in other partitions aren't listed."""
        if self.day_column is None:
            return super().read_days(days)
        paths = [
            self._folder_of(day).path
            for day in sorted(set(days).intersection(self._days()))
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def last_day(self) -> date | None:
        if self.day_column is None:
            return super().last_day()
        return next(
            (day for day in reversed(self._days()) if self._files_of(day)), None
        )

    def read_stream(self, files_per_batch: int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # Spark returns the partition column last, even if no partition directory exists yet.
        stream_schema = StructType(
            sorted(self.schema, key=lambda column: column.name == self.day_column)
        )
        reader = self.folder.spark.readStream.schema(stream_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.folder.path).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        # A killed append leaves its completed tasks' files staged under its attempt ID. Use a random
        # ID so that the next append doesn't commit those files along with its own.
        self._write(
            rows,
            "append",
            **{"mapreduce.job.application.attempt.id": str(secrets.randbits(31))},
        )

    def overwrite(self, rows: DataFrame) -> None:
        self.folder.require_only(f"{self.day_column}=" if self.day_column else "part-")
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_days(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite only the affected days, using dynamic partition overwrite if the table is partitioned."""
        if self.day_column is None:
            return super().replace_days(rows, days)
        old_files_by_day = {day: self._files_of(day) for day in days or ()}
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        for day, old_files in old_files_by_day.items():
            # File names are unique per write, so a partition with unchanged files received no rows.
            if old_files and old_files == self._files_of(day):
                self._overwrite_with_nothing(day)

    def without_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` and repartition them for writing in a single shuffle."""
        if self.day_column is None:
            return super().without_repeats(rows)
        # Shuffled rows store each string's offset. With free-text columns last, the offsets repeat and compress well.
        text_cols = [name for name in FREE_TEXT_COLUMNS if name in self.schema.names]
        rows = self.as_stored(rows).select(
            *[name for name in self.schema.names if name not in text_cols], *text_cols
        )
        num_salts = estimate_tasks_per_key(rows, [self.day_column])
        salted_df = rows.withColumn(
            _DAY_SLICE_COLUMN,
            pmod(xxhash64(*rows.columns), lit(1) if num_salts is None else num_salts),
        )
        return salted_df.repartition(self.day_column, _DAY_SLICE_COLUMN).distinct()

    def _files_of(self, day: date) -> list[str]:
        return self._folder_of(day).matching("*.parquet")

    def _overwrite_with_nothing(self, day: date) -> None:
        """Clear a partition. An empty partitioned write leaves no data file, so the day no longer counts as loaded."""
        folder = self._folder_of(day)
        folder.require_only("part-")
        writer = empty_dataframe(folder.spark, self.schema).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder.path, "overwrite", partitionBy=self.day_column)

    def _days(self) -> list[date]:
        if not self.folder.exists():
            raise FileNotFoundError(self.folder.path)
        return [
            date.fromisoformat(name.split("=")[1])
            for name in self.folder.matching(f"{self.day_column}=[0-9]*")
        ]

    def _folder_of(self, day: date) -> Folder:
        return self.folder / f"{self.day_column}={day.isoformat()}"

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        is_repartitioned = _DAY_SLICE_COLUMN in rows.columns
        rows = self.as_stored(rows)
        if self.day_column is None:
            rows.write.options(**options).parquet(self.folder.path, mode)
            return
        # Rebalancing writes few files per day and splits skewed days across tasks. Every day needs its own file
        # regardless of size, so lower the minimum partition size to avoid coalescing all small days into one task.
        with temporary_setting(
            rows.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            writer = (
                rows if is_repartitioned else rows.hint("rebalance", self.day_column)
            ).write.options(**options)
            writer.parquet(self.folder.path, mode, partitionBy=self.day_column)


@dataclass(frozen=True)
class ConnectorTable(Table):
    """A table backed by any Spark data source, such as a wide-column store whose connector is on the classpath."""

    spark: SparkSession
    schema: StructType
    format: str
    options: Mapping[str, str] = field(repr=False)

    def create(self) -> None:
        self.append(empty_dataframe(self.spark, self.schema))

    def read(self) -> DataFrame:
        source_df = self.spark.read.format(self.format).options(**self.options).load()
        return source_df.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def overwrite(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> None:
        self.as_stored(rows).write.format(self.format).options(**self.options).mode(
            mode
        ).save()


@dataclass(frozen=True)
class WorkingCopy(Table):
    """An append-only overlay on a read-only base table. Only the appended rows are stored."""

    original: Table
    additions: Table

    @classmethod
    def of(
        cls, original: Table, folder: Folder, day_column: str | None = None
    ) -> "WorkingCopy":
        working_copy = cls(original, ParquetTable(folder, original.schema, day_column))
        working_copy.create()
        return working_copy

    @property
    def schema(self) -> StructType:
        return self.original.schema

    def create(self) -> None:
        self.additions.create()

    def read(self) -> DataFrame:
        return self.original.read().unionByName(self.additions.read())

    def read_from(self, start_date: date | None) -> DataFrame:
        return self.original.read_from(start_date).unionByName(
            self.additions.read_from(start_date)
        )

    def last_day(self) -> date | None:
        return max(
            filter(None, [self.original.last_day(), self.additions.last_day()]),
            default=None,
        )

    def append(self, rows: DataFrame) -> None:
        self.additions.append(rows)

    def overwrite(self, rows: DataFrame) -> None:
        raise ValueError("a working copy can only be appended to")
