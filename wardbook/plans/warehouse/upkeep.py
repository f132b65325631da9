"""Maintenance of data before the watermark: backfill gaps, repair stale aggregates and deduplicate the raw table."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
)

from wardbook.operators.calendar import collect_distinct_days
from wardbook.operators.joins import Lookup
from wardbook.plans.warehouse.analysis import AVERAGES, compute_daily_averages
from wardbook.plans.warehouse.cleaning import LoadConfig, clean_listings
from wardbook.plans.warehouse.load import Warehouse
from wardbook.plans.warehouse.marks import record_loads
from wardbook.schemas import SEGMENT_DAY_SCHEMA
from wardbook.sources.tables import Table

DISTRICT_DAY_KEYS = ["area_v2", "list_time"]


def find_gaps(raw_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the district-days before the warehouse watermark that have raw rows but no recorded load."""
    before_watermark_df = raw_df.filter(
        col("list_time") < loads_df.agg(F.max("list_time")).scalar()
    )
    district_days_df = before_watermark_df.groupBy(*DISTRICT_DAY_KEYS).agg(
        F.min("region_v2").alias("region_v2")
    )
    return district_days_df.join(
        loads_df.select(*DISTRICT_DAY_KEYS).distinct(), DISTRICT_DAY_KEYS, "anti"
    )


def backfill_gaps(
    raw_table: Table,
    loads_table: Table,
    analysis_table: Table,
    config: LoadConfig = LoadConfig(),
    days_per_batch: int = 90,
) -> int:
    """Append the averages for all gaps to ``analysis_table``, oldest first, and return the number of gaps.

    Each batch appends the groups that are still missing and then records its gaps in ``loads_table``.
    Existing rows are never rewritten, and a restart reprocesses at most the interrupted batch.
    """
    analysis_table.create()
    gaps = Lookup(find_gaps(raw_table.read(), loads_table.read()), DISTRICT_DAY_KEYS)
    for days in batched(collect_distinct_days(gaps.table), days_per_batch):
        cleaned_df = gaps.attach(
            clean_listings(raw_table.read_days(days), config), "semi"
        )
        analysis_table.append(
            compute_daily_averages(cleaned_df, config).join(
                analysis_table.read_days(days), SEGMENT_DAY_SCHEMA.names, "anti"
            )
        )
        record_loads(
            loads_table, gaps.table.filter(col("list_time").isin(*days)), config
        )
    return gaps.size


def audit_days(
    raw_table: Table, analysis_table: Table, config: LoadConfig = LoadConfig()
) -> DataFrame:
    """Reconcile ``analysis_table``, through its latest day, with the raw table and return the mismatched days.

    Incremental loads never revisit days before the watermark, so they miss late-arriving raw rows.
    Each day reports how many groups are missing, extra, changed or duplicated in ``analysis_table``.
    """
    raw_df = raw_table.read().filter(col("list_time") <= lit(analysis_table.last_day()))
    metrics = struct(*AVERAGES, "number_list")
    expected_df = compute_daily_averages(
        clean_listings(raw_df, config), config
    ).withColumn("run_no", lit(None).cast("int"))
    combined_df = (
        analysis_table.as_stored(expected_df)
        .select(*SEGMENT_DAY_SCHEMA.names, metrics.alias("fresh"))
        .unionByName(
            analysis_table.read().select(
                *SEGMENT_DAY_SCHEMA.names, metrics.alias("stored")
            ),
            allowMissingColumns=True,
        )
    )
    expected_metrics = F.max("fresh")
    stored_count = count("stored")
    mismatch_checks = {
        "missing_groups": stored_count == 0,
        "extra_groups": expected_metrics.isNull(),
        "changed_groups": (F.min("stored") != expected_metrics)
        | (F.max("stored") != expected_metrics),
        "repeated_groups": stored_count > 1,
    }
    group_flags_df = combined_df.groupBy(*SEGMENT_DAY_SCHEMA.names).agg(
        *[check.alias(name) for name, check in mismatch_checks.items()]
    )
    daily_counts_df = group_flags_df.groupBy("list_time").agg(
        *[count_if(name).alias(name) for name in mismatch_checks]
    )
    return daily_counts_df.filter(greatest(*mismatch_checks) > 0)


def repair_days(
    raw_table: Table,
    analysis_table: Table,
    house_table: Table | None = None,
    config: LoadConfig = LoadConfig(),
) -> list[date]:
    """Reload the days flagged by the audit, clearing any with no remaining rows, and return all flagged days.

    ``analysis_table`` is written last, so the audit still flags every unfinished day after an interrupted run.
    """
    stale_days = collect_distinct_days(audit_days(raw_table, analysis_table, config))
    if stale_days and house_table is not None:
        Warehouse(house_table, analysis_table, config).replace_days(
            raw_table.read_days(stale_days), stale_days
        )
    elif stale_days:
        analysis_table.replace_days(
            compute_daily_averages(
                clean_listings(raw_table.read_days(stale_days), config), config
            ),
            stale_days,
        )
    return stale_days


def compact_raw(
    raw_table: Table, compacted_table: Table, since: date | None = None
) -> DataFrame:
    """Write deduplicated raw rows from ``since`` onwards to ``compacted_table``, and return the counts per day.

    Each daily partition is replaced as a unit, so an interrupted run leaves no day duplicated or partially written.
    """
    raw_df = raw_table.read_from(since)
    compacted_table.create()
    compacted_table.replace_days(compacted_table.without_repeats(raw_df))
    counts_before_df = raw_df.groupBy("list_time").agg(count("*").alias("rows_before"))
    compacted_by_day = compacted_table.read_from(since).groupBy("list_time")
    counts_after_df = compacted_by_day.agg(
        count("*").alias("rows_after"), count_distinct("ad_id").alias("ads")
    )
    return counts_before_df.join(counts_after_df, "list_time")
