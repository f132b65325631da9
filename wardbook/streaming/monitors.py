"""Streaming jobs that monitor the sightings feed."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from wardbook.functions.dates import to_year_month
from wardbook.operators.calendar import collect_distinct_days
from wardbook.plans.crawl.cleaning import REQUIRED_FIELDS
from wardbook.plans.lifecycle.timeline import (
    SIGHTING_ORDER,
    append_sightings,
    sighting_log_table,
)
from wardbook.schemas import DOUBLE, LONG, STRING, UTC_TIMESTAMP, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable, ad_range_partition
from wardbook.sources.tables import ParquetTable, Table
from wardbook.streaming.running import build_foreach_batch_writer

AD_STATE_SCHEMA = build_schema(
    state=STRING, area_v2=LONG, ward=LONG, category=LONG, price=DOUBLE, size=DOUBLE
)
LATEST_STATES_SCHEMA = build_schema(
    build_schema(
        ad_id=LONG, sighting_id=LONG, first_seen=UTC_TIMESTAMP, last_seen=UTC_TIMESTAMP
    ),
    AD_STATE_SCHEMA,
)

DISTRICT_WINDOW_KEYS = ["window_start", "area_v2"]
DISTRICT_WINDOWS_SCHEMA = build_schema(
    window_start=UTC_TIMESTAMP,
    area_v2=LONG,
    area_name=STRING,
    sightings=LONG,
    ads=LONG,
    incomplete_sightings=LONG,
)


def latest_state_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder, LATEST_STATES_SCHEMA, ["ad_id"], ad_range_partition())


def track_latest_states(sightings_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each ad's latest sighting. Late sightings can only change ``first_seen``. The state is one row per ad."""
    latest_df = (
        sightings_df.dropna(subset="ad_id")
        .groupBy("ad_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max(struct(*SIGHTING_ORDER, *AD_STATE_SCHEMA.names)).alias("latest"),
        )
        .select("ad_id", "first_seen", "latest.*")
    )
    return build_foreach_batch_writer(
        latest_df.withColumnRenamed("fetched_at", "last_seen"), table.upsert
    )


@dataclass(frozen=True)
class DistrictActivity:
    """Feed volume and data quality metrics per district, over 24-hour windows that slide every six hours.

    Exact distinct counts aren't additive, so sightings are appended to a log partitioned by day. Each
    load recomputes the windows for the affected days, reading only the log partitions they cover.
    """

    log: ParquetTable
    windows: KeyedTable
    districts: Table

    @classmethod
    def in_folder(cls, folder: Folder, districts: Table) -> "DistrictActivity":
        windows = KeyedTable(
            folder / "windows",
            DISTRICT_WINDOWS_SCHEMA,
            DISTRICT_WINDOW_KEYS,
            to_year_month("window_start"),
        )
        return cls(
            sighting_log_table(folder / "sightings", *REQUIRED_FIELDS),
            windows,
            districts,
        )

    def load(self, sightings_df: DataFrame) -> None:
        appended_df = append_sightings(sightings_df.dropna(subset="area_v2"), self.log)
        window_start_day = col("window_start").cast("date")
        affected_days = collect_distinct_days(
            appended_df.select(_window_start()), window_start_day
        )
        log_df = self.log.read_days(
            affected_days + [day + timedelta(days=1) for day in affected_days]
        ).distinct()

        windowed_df = log_df.select("*", _window_start()).filter(
            window_start_day.isin(affected_days)
        )
        counts_df = windowed_df.groupBy(*DISTRICT_WINDOW_KEYS).agg(
            count("*").alias("sightings"),
            count_distinct("ad_id").alias("ads"),
            count_if(reduce(or_, map(isnull, REQUIRED_FIELDS))).alias(
                "incomplete_sightings"
            ),
        )
        self.windows.upsert(
            counts_df.join(
                self.districts.read().select("area_v2", "area_name"), "area_v2", "left"
            )
        )


def _window_start() -> Column:
    return window("fetched_at", "24 hours", "6 hours")["start"].alias("window_start")
