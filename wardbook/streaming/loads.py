"""Streaming crawl and warehouse loads. Progress is tracked per file, so no high-water mark is used."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardbook.functions.dates import to_year_month
from wardbook.operators.calendar import collect_distinct_days
from wardbook.plans.crawl.cleaning import clean_ads
from wardbook.plans.crawl.pages import extract_ads
from wardbook.plans.warehouse.analysis import compute_daily_averages
from wardbook.plans.warehouse.cleaning import LoadConfig, clean_listings
from wardbook.schemas import (
    HOUSE_SCHEMA,
    HOUSE_ANALYSIS_SCHEMA,
    INT,
    LONG,
    RAW_LISTINGS_SCHEMA,
    SEGMENT_DAY_SCHEMA,
    build_schema,
)
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.scratch import checkpoint
from wardbook.sources.tables import ParquetTable, Table
from wardbook.streaming.running import build_foreach_batch_writer


def streamed_raw_table(folder: Folder) -> ParquetTable:
    """Return a raw table extended with each ad's page ID and position. Its stream must be the only writer."""
    return ParquetTable(
        folder,
        build_schema(RAW_LISTINGS_SCHEMA, page_id=LONG, ad_position=INT),
        "list_time",
    )


def streamed_analysis_table(folder: Folder) -> KeyedTable:
    return KeyedTable(
        folder,
        HOUSE_ANALYSIS_SCHEMA,
        SEGMENT_DAY_SCHEMA.names,
        to_year_month("list_time"),
    )


def pages_to_raw(
    pages_df: DataFrame, raw_table: ParquetTable, timezone: str = "UTC"
) -> DataStreamWriter:
    """Append the valid ads from incoming pages. There is no shuffle, and the file sink commits each batch once."""
    ads_df = raw_table.as_stored(clean_ads(extract_ads(pages_df), timezone))
    return (
        ads_df.writeStream.format("parquet")
        .partitionBy(raw_table.day_column)
        .option("path", raw_table.folder.path)
    )


def sightings_to_house(
    sightings_df: DataFrame,
    house_table: Table,
    config: LoadConfig = LoadConfig(),
    timezone: str = "UTC",
) -> DataStreamWriter:
    """Append the cleaned rows that aren't already in the ``house`` table.

    Each micro-batch is deduplicated against the target table, reading only the days in that batch.
    Streaming deduplication would have to keep a second copy of every row in state indefinitely.
    """

    def append_new_rows(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(house_table.as_stored(batch_df).distinct())
        existing_df = house_table.read_days(collect_distinct_days(incoming_df))
        house_table.append(
            incoming_df.join(
                existing_df,
                [
                    incoming_df[name].eqNullSafe(existing_df[name])
                    for name in HOUSE_SCHEMA.names
                ],
                "anti",
            )
        )

    house_table.create()
    return build_foreach_batch_writer(
        clean_listings(clean_ads(sightings_df, timezone), config), append_new_rows
    )


def raw_to_analysis(
    raw_df: DataFrame, analysis_table: KeyedTable, config: LoadConfig = LoadConfig()
) -> DataStreamWriter:
    """Upsert the daily averages changed by each micro-batch. The state holds a few exact sums per group."""
    return build_foreach_batch_writer(
        compute_daily_averages(clean_listings(raw_df, config), config),
        analysis_table.upsert,
    )
