"""Streaming queries over a data directory. Each replays an entire input table and returns the resulting table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook.plans.lifecycle.prices import PriceAlerts
from wardbook.plans.lifecycle.spells import SpellHistory
from wardbook.schemas import HOUSE_SCHEMA
from wardbook.sources.folders import Folder
from wardbook.sources.inputs import input_table
from wardbook.sources.scratch import create_workspace
from wardbook.sources.tables import ParquetTable
from wardbook.streaming import loads, monitors
from wardbook.streaming.running import (
    build_foreach_batch_writer,
    replay_table_as_stream,
    run_stream,
)


def stream_pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages into a new raw table and return each ad's page ID, position and main fields."""
    pages_df, workspace = _replay_input(spark, data_dir, "listing_pages")
    raw_table = loads.streamed_raw_table(workspace / "raw_listings")
    run_stream(loads.pages_to_raw(pages_df, raw_table), workspace / "progress")
    return raw_table.read().select(
        "page_id",
        "ad_position",
        *[name for name in HOUSE_SCHEMA.names if name != "sources"]
    )


def stream_house_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned, deduplicated sightings into the ``house`` table."""
    sightings_df, workspace = _replay_input(spark, data_dir, "ad_sightings")
    house_table = ParquetTable(workspace / "house", HOUSE_SCHEMA, "list_time")
    run_stream(
        loads.sightings_to_house(sightings_df, house_table), workspace / "progress"
    )
    return house_table.read()


def stream_daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ``house_analysis`` table as raw rows arrive, correcting earlier days for late data."""
    raw_df, workspace = _replay_input(
        spark, data_dir, "raw_listings", HOUSE_SCHEMA.names
    )
    analysis_table = loads.streamed_analysis_table(workspace / "house_analysis")
    run_stream(loads.raw_to_analysis(raw_df, analysis_table), workspace / "progress")
    return analysis_table.read()


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ad's latest state. A late sighting never overwrites a newer one."""
    sightings_df, workspace = _replay_input(spark, data_dir, "ad_sightings")
    state_table = monitors.latest_state_table(workspace / "latest_states")
    run_stream(
        monitors.track_latest_states(sightings_df, state_table), workspace / "progress"
    )
    return state_table.read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each price drop of at least 5% between consecutive sightings of an ad."""
    sightings_df, workspace = _replay_input(spark, data_dir, "ad_sightings")
    price_alerts = PriceAlerts.in_folder(workspace)
    run_stream(
        build_foreach_batch_writer(sightings_df, price_alerts.load),
        workspace / "progress",
    )
    return price_alerts.alerts.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ad's sightings into listing spells. A gap of more than a week starts a new spell."""
    sightings_df, workspace = _replay_input(spark, data_dir, "ad_sightings")
    history = SpellHistory.in_folder(workspace)
    run_stream(
        build_foreach_batch_writer(sightings_df, history.load), workspace / "progress"
    )
    return history.read()


def stream_district_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed volume and data quality per district over sliding 24-hour windows."""
    sightings_df, workspace = _replay_input(spark, data_dir, "ad_sightings")
    activity = monitors.DistrictActivity.in_folder(
        workspace, input_table(spark, data_dir, "districts")
    )
    run_stream(
        build_foreach_batch_writer(sightings_df, activity.load), workspace / "progress"
    )
    return activity.windows.read()


def _replay_input(
    spark: SparkSession, data_dir: str, name: str, columns: Collection[str] = ()
) -> tuple[DataFrame, Folder]:
    """Return an input table as a stream, optionally pruned to ``columns``, and a new workspace."""
    table, workspace = input_table(spark, data_dir, name), create_workspace(
        spark, "stream"
    )
    if columns:
        table = ParquetTable(
            table.folder,
            StructType([field for field in table.schema if field.name in columns]),
        )
    return replay_table_as_stream(table, workspace / "landing"), workspace
