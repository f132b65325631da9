"""Warehouse jobs and reports over a data directory. Jobs write to their own workspace, never to the data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, date_from_unix_date, unix_date
from pyspark.sql.types import StructType

from wardbook import schemas
from wardbook.plans.warehouse import analysis, cleaning, upkeep
from wardbook.plans.warehouse.star import StarSchema
from wardbook.schemas import (
    ANALYSIS_HISTORY_SCHEMA,
    HOUSE_SCHEMA,
    HOUSE_ANALYSIS_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    SEGMENT_DAY_SCHEMA,
)
from wardbook.sources.database import (
    DATABASE_CONF_PREFIX,
    TABLE_CONF_PREFIX,
    DatabaseTable,
    get_session_tables,
    get_conf_by_prefix,
    in_memory_database_options,
)
from wardbook.sources.inputs import INPUT_SCHEMAS, input_table, read_input
from wardbook.sources.scratch import create_workspace
from wardbook.sources.tables import ParquetTable, Table, WorkingCopy

# Session config prefix for the export's JDBC options: url, dbtable, user, ...
EXPORT_CONF_PREFIX = "spark.wardbook.export."


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse cleaning rules to all raw rows, without deduplicating."""
    return cleaning.clean_listings(read_input(spark, data_dir, "raw_listings"))


def analysis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw rows into average price, unit price and size, plus ad count, per ward, day and category."""
    return analysis.compute_daily_averages(clean_listings(spark, data_dir))


def analysis_newest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the daily averages, latest day first."""
    return analysis.get_latest_rows(analysis_daily(spark, data_dir))


def warehouse_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the district-days before the watermark that were never loaded, and return their averages."""
    workspace = create_workspace(spark, "backfill")
    raw_table, loads_table = _get_raw_and_load_tables(spark, data_dir)
    analysis_table = ParquetTable(
        workspace / "house_analysis", HOUSE_ANALYSIS_SCHEMA, "list_time"
    )
    upkeep.backfill_gaps(
        raw_table,
        WorkingCopy.of(loads_table, workspace / "warehouse_loads"),
        analysis_table,
    )
    return analysis_table.read()


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into daily partitions without exact duplicates, and return the counts per day."""
    compacted_table = ParquetTable(
        create_workspace(spark, "compaction") / "raw_listings",
        RAW_LISTINGS_SCHEMA,
        "list_time",
    )
    return upkeep.compact_raw(
        input_table(spark, data_dir, "raw_listings"), compacted_table
    )


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offers into a star schema in two runs, older days first, and return the facts joined to their dimensions."""
    raw_table = input_table(spark, data_dir, "raw_listings")
    star = StarSchema.in_folder(create_workspace(spark, "star"))
    split_date = (
        raw_table.read()
        .agg(date_from_unix_date(avg(unix_date("list_time")).cast("int")))
        .first()[0]
    )
    for until in (split_date, None):
        star.load(raw_table, read_input(spark, data_dir, "ward_info"), until)
    return star.read()


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose stored averages no longer match the raw table, with group counts by mismatch type."""
    return upkeep.audit_days(
        *[
            input_table(spark, data_dir, name)
            for name in ("raw_listings", "stored_analysis")
        ]
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stale days in a copy of the stored averages, and return the copy with those days flagged."""
    analysis_table = ParquetTable(
        create_workspace(spark, "repair") / "house_analysis",
        HOUSE_ANALYSIS_SCHEMA,
        "list_time",
    )
    analysis_table.append(read_input(spark, data_dir, "stored_analysis"))
    repaired_days = upkeep.repair_days(
        input_table(spark, data_dir, "raw_listings"), analysis_table
    )
    return analysis_table.read().withColumn(
        "day_rewritten", col("list_time").isin(*repaired_days)
    )


def _get_raw_and_load_tables(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetTable, ParquetTable]:
    return input_table(spark, data_dir, "raw_listings"), input_table(
        spark, data_dir, "warehouse_loads"
    )


def _prepare_empty_tables(
    spark: SparkSession, **layouts: StructType
) -> list[DatabaseTable]:
    """Return database tables for a fresh run. Raise if a configured table is not empty, to avoid mixing data."""
    tables = get_session_tables(spark, **layouts)
    for name, table in zip(layouts, tables):
        if (
            name in get_conf_by_prefix(spark, TABLE_CONF_PREFIX)
            and not table.read().isEmpty()
        ):
            raise ValueError(
                f"table {table.name} already holds rows; run the job instead, or name an empty table"
            )
    return tables
