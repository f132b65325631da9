"""Incremental updates, with late data handling, for tables that split each ad's sightings into consecutive intervals.

Sightings can arrive arbitrarily late, so there is no watermark, and an ad's history is unbounded,
so it isn't kept as streaming state. An ad whose new sightings follow all its earlier ones resumes
from the stored summary of its last interval. Only ads with late sightings are replayed from the
log, which is partitioned by day, and only from the interval that the late sighting falls into.
Loads are idempotent, whether rerun after completion or after an interruption.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from wardbook.functions.columns import ColumnOrName, as_column
from wardbook.operators.joins import Lookup
from wardbook.operators.ordering import OrderedGroups
from wardbook.schemas import AD_SIGHTINGS_SCHEMA, DATE, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.scratch import checkpoint
from wardbook.sources.tables import ParquetTable

SIGHTING_ORDER = ["fetched_at", "sighting_id"]


def sighting_log_table(folder: Folder, *columns: str) -> ParquetTable:
    """Return a log table of ad id, fetch time, sighting id and ``columns``. It may contain duplicate sightings."""
    column_types = {
        name: AD_SIGHTINGS_SCHEMA[name].dataType
        for name in ("ad_id", *SIGHTING_ORDER, *columns)
    }
    return ParquetTable(
        folder, build_schema(**column_types, fetch_day=DATE), "fetch_day"
    )


def append_sightings(sightings: DataFrame, log: ParquetTable) -> DataFrame:
    """Append the distinct ``sightings`` to ``log``, and return the appended rows."""
    entries = checkpoint(
        log.as_stored(
            sightings.withColumn("fetch_day", col("fetched_at").cast("date"))
        ).distinct()
    )
    log.append(entries)
    return entries


def build_timelines(sightings: DataFrame) -> OrderedGroups:
    """Group ``sightings`` by ad in chronological order. Expects deduplicated input."""
    return OrderedGroups.of(sightings, ["ad_id"], SIGHTING_ORDER)


def sighting_sort_key(
    time: ColumnOrName, sighting_id: ColumnOrName | None = None
) -> Column:
    """Build a sort key for an ad's sightings. Without an id, it sorts before all sightings at the same time."""
    id_column = (
        lit(None).cast("long") if sighting_id is None else as_column(sighting_id)
    )
    return struct(as_column(time).alias("time"), id_column.alias("sighting_id"))


@dataclass(frozen=True)
class IntervalSpec:
    """Expressions over a stored interval's columns that define how it relates to sightings."""

    start: Column
    """The ``sighting_sort_key`` at which the interval starts."""

    is_disturbed: Column
    """Whether a log replay is needed, given the ad's first new sort key (``arrival``) and new minimums (``least``)."""

    as_sighting: Mapping[str, str]
    """Maps each log column to its source interval column, to represent the interval as a single sighting."""


@dataclass(frozen=True)
class Revision:
    """The data that an incremental load must recompute.

    ``points`` holds each affected ad with its ``resume`` sort key, the stored interval ``reopened`` at
    that point, if any, and whether the ad is ``replayed``. ``sightings`` and ``stretches`` are its
    distinct sightings and stored intervals from that point on. A sighting that represents a whole
    interval carries it as its ``summary``. ``parts`` lists the table partitions that contain these ads.
    """

    points: Lookup
    sightings: DataFrame
    stretches: DataFrame
    parts: list[str]

    @classmethod
    def begin(
        cls,
        batch: DataFrame,
        log: ParquetTable,
        intervals: KeyedTable,
        spec: IntervalSpec,
    ) -> "Revision":
        """Append the sightings in ``batch`` to the log and find each affected ad's resume point."""
        entries = append_sightings(batch, log).drop("fetch_day")
        min_values = struct(
            *[
                F.min(name).alias(name)
                for name in entries.drop("ad_id", *SIGHTING_ORDER).columns
            ]
        )
        batch_stats = entries.groupBy("ad_id").agg(
            F.min(sighting_sort_key(*SIGHTING_ORDER)).alias("arrival"),
            min_values.alias("least"),
        )
        partitions = intervals.parts_of(entries) if intervals.exists() else []
        stored = intervals.read(parts=[]).join(batch_stats, "ad_id")
        if partitions:
            affected_ads = Lookup(batch_stats, ["ad_id"])
            batch_stats = affected_ads.table
            stored = intervals.read(
                lambda df: affected_ads.attach(df, "semi"), partitions
            )
            stored = checkpoint(affected_ads.attach(stored))

        # Resume from the last interval that starts before the ad's first new sighting, or from that sighting if none.
        candidate = struct(
            spec.start.alias("start"), struct(*intervals.schema.names).alias("stretch")
        )
        stored_state = stored.groupBy("ad_id").agg(
            F.max(when(spec.start < col("arrival"), candidate)).alias("last"),
            bool_or(spec.is_disturbed).alias("disturbed"),
        )
        resume_df = batch_stats.join(stored_state, "ad_id", "left").select(
            "ad_id",
            coalesce("last.start", "arrival").alias("resume"),
            col("last.stretch").alias("reopened"),
            col("disturbed").eqNullSafe(True).alias("replayed"),
        )
        resume_points = Lookup(resume_df, ["ad_id"])

        sighting_columns = [
            col("reopened")[source].alias(name)
            for name, source in spec.as_sighting.items()
        ]
        ads_to_extend = resume_points.table.filter(
            ~col("replayed") & isnotnull("reopened")
        )
        summaries = ads_to_extend.select(
            "ad_id", *sighting_columns, col("reopened").alias("summary")
        )
        sightings = (
            resume_points.attach(entries)
            .filter(~col("replayed"))
            .select(*entries.columns)
        )
        if partitions and (
            first_day := resume_points.table.filter("replayed")
            .agg(F.min("resume.time").cast("date"))
            .first()[0]
        ):
            needs_replay = col("replayed") & (
                sighting_sort_key(*SIGHTING_ORDER) >= col("resume")
            )
            replay_entries = resume_points.attach(log.read_from(first_day)).filter(
                needs_replay
            )
            sightings = checkpoint(
                sightings.union(replay_entries.select(*entries.columns).distinct())
            )
        stale_intervals = (
            resume_points.attach(stored)
            .filter(spec.start >= col("resume"))
            .select(*intervals.schema.names)
        )
        return cls(
            resume_points,
            sightings.unionByName(summaries, allowMissingColumns=True),
            stale_intervals,
            partitions,
        )
