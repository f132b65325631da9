"""Scheduled jobs that run against a deployment's tables. Each is safe to rerun after an interruption.

Every job returns summary metrics for logging.
"""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from wardbook.deployment import Deployment
from wardbook.operators.calendar import collect_distinct_days
from wardbook.plans.crawl.load import load_late_ads, load_new_days
from wardbook.plans.crawl.validation import quarantine_pages
from wardbook.plans.lifecycle import current
from wardbook.plans.lifecycle.prices import PriceAlerts, PriceHistory
from wardbook.plans.lifecycle.spells import SpellHistory
from wardbook.plans.market.estimates import refresh_summaries
from wardbook.plans.models import (
    brokers,
    categories,
    forecast,
    matching,
    rooms,
    submarkets,
    valuation,
)
from wardbook.plans.quality import rules, wards
from wardbook.plans.warehouse import load, marks, upkeep
from wardbook.plans.warehouse.star import StarSchema
from wardbook.sources.journal import journalled_run
from wardbook.streaming import loads, monitors
from wardbook.streaming.running import build_foreach_batch_writer, run_stream

# All jobs that append to the raw table share one journal, so any of them can complete another's interrupted run.
_RAW_JOURNAL_PATH = "journals/raw_listings"

MODELS = {
    "valuation": valuation.value_newest,
    "rooms": rooms.impute_rooms,
    "categories": categories.check_categories,
    "brokers": brokers.score_sellers,
    "submarkets": submarkets.find_submarkets,
    "forecast": forecast.backtest_supply,
    "matching": matching.match_properties,
}


def gate(deployment: Deployment) -> dict:
    """Report whether the raw table has days not yet loaded into the warehouse."""
    return (
        marks.gate_report(
            deployment.table("raw_listings"), deployment.table("warehouse_loads")
        )
        .first()
        .asDict()
    )


def crawl_load(deployment: Deployment) -> dict:
    """Append landed ads dated after the raw table's latest day."""
    pages_df = deployment.table("listing_pages").read()
    return {
        "after": load_new_days(
            pages_df,
            deployment.table("raw_listings"),
            deployment.work / _RAW_JOURNAL_PATH,
            deployment.crawl,
        )
    }


def late_ads_load(deployment: Deployment) -> dict:
    """Append landed (ad, day) records missing from the raw table, from its latest day onward."""
    pages_df = deployment.table("listing_pages").read()
    return {
        "appended": load_late_ads(
            pages_df,
            deployment.table("raw_listings"),
            deployment.work / _RAW_JOURNAL_PATH,
            deployment.crawl,
        ).count()
    }


def warehouse_load(deployment: Deployment) -> dict:
    """If there are new days, overwrite house and house_analysis with data from the warehouse watermark onward."""
    return _marks(
        load.load_warehouse(
            deployment.table("raw_listings"),
            deployment.table("warehouse_loads"),
            deployment.warehouse,
        )
    )


def daily(deployment: Deployment) -> dict:
    """Run the crawl load, then the warehouse load."""
    raw_table = deployment.table("raw_listings")
    loads_table = deployment.table("warehouse_loads")
    pages_df = deployment.table("listing_pages").read()
    return _marks(
        load.run_daily(
            pages_df,
            raw_table,
            loads_table,
            deployment.warehouse,
            deployment.work / _RAW_JOURNAL_PATH,
            deployment.crawl,
        )
    )


def refresh(deployment: Deployment) -> dict:
    """Reload house and house_analysis from their own latest day onward, preserving earlier days."""
    loads_table = (
        deployment.table("warehouse_loads")
        if "warehouse_loads" in deployment.tables
        else None
    )
    load.refresh_days(
        deployment.table("raw_listings"),
        deployment.warehouse,
        deployment.work / "journals/refresh",
        loads=loads_table,
    )
    return {"last_day": deployment.warehouse.last_day()}


def extend(deployment: Deployment) -> dict:
    """If there are new days, replace the days in house and house_analysis from the warehouse watermark onward."""
    raw_table = deployment.table("raw_listings")
    loads_table = deployment.table("warehouse_loads")
    return _marks(
        load.extend_warehouse(
            raw_table,
            loads_table,
            deployment.warehouse,
            deployment.work / "journals/extend",
        )
    )


def append_history(deployment: Deployment) -> dict:
    """Append new daily averages with location names to analysis_history and advance its watermark in history_loads."""
    deployment.table("history_loads").create()
    tables = map(
        deployment.table,
        ("raw_listings", "history_loads", "ward_info", "analysis_history"),
    )
    return {
        "appended": load.append_history(
            *tables, deployment.work / "journals/history", deployment.rules
        ).count()
    }


def publish_star(deployment: Deployment) -> dict:
    """Update the fact table and its location and seller dimensions under star in the work folder."""
    star = StarSchema.in_folder(deployment.work / "star")
    star.load(deployment.table("raw_listings"), deployment.table("ward_info").read())
    return {"last_day": star.facts.last_day()}


def backfill(deployment: Deployment) -> dict:
    """Backfill house_analysis with missing (district, day) pairs before the watermark."""
    tables = map(
        deployment.table, ("raw_listings", "warehouse_loads", "house_analysis")
    )
    return {"gaps": upkeep.backfill_gaps(*tables, deployment.rules)}


def compact(deployment: Deployment) -> dict:
    """Copy the raw table to compacted_listings without exact duplicates, from the target's latest day onward."""
    compacted_table = deployment.table("compacted_listings")
    compacted_table.create()
    with journalled_run(
        deployment.work / "journals/compaction", compacted_table.last_day
    ) as run:
        daily_counts_df = upkeep.compact_raw(
            deployment.table("raw_listings"), compacted_table, run.mark
        )
    return (
        daily_counts_df.groupBy()
        .sum("rows_before", "rows_after")
        .toDF("rows_before", "rows_after")
        .first()
        .asDict()
    )


def export(deployment: Deployment) -> dict:
    """Overwrite house_export with all cleaned rows."""
    return {
        "last_day": load.export_house(
            deployment.table("raw_listings").read(),
            deployment.table("house_export"),
            deployment.rules,
        )
    }


def audit(deployment: Deployment) -> dict:
    """List the days in house_analysis whose aggregates no longer match the raw table."""
    findings_df = upkeep.audit_days(
        deployment.table("raw_listings"),
        deployment.table("house_analysis"),
        deployment.rules,
    )
    return {"stale_days": collect_distinct_days(findings_df)}


def repair(deployment: Deployment) -> dict:
    """Reload the stale days found by the audit into house and house_analysis."""
    return {
        "stale_days": upkeep.repair_days(
            *map(deployment.table, ("raw_listings", "house_analysis", "house")),
            deployment.rules,
        )
    }


def check_pages(deployment: Deployment) -> dict:
    """Split landed page contents into accepted and quarantined records under page_verdicts in the work folder."""
    _, quarantine_table = quarantine_pages(
        deployment.table("listing_pages").read(), deployment.work / "page_verdicts"
    )
    return {"quarantined": _aggregate_by_label(quarantine_table.read(), "reason")}


def check_rows(deployment: Deployment) -> dict:
    """Overwrite faulty_rows with the raw rows that violate a data quality rule."""
    input_dfs = [
        deployment.table(name).read()
        for name in ("raw_listings", "ward_info", "districts")
    ]
    violations_df = rules.quarantine_invalid_rows(
        *input_dfs, deployment.table("faulty_rows")
    )
    return {"broken_rules": _aggregate_by_label(violations_df, "rule_name", "bad_rows")}


def merge_wards(deployment: Deployment) -> dict:
    """Merge wards and names that appear only in the ads into locations in the work folder."""
    locations_table = wards.get_or_create_location_table(
        deployment.work / "locations", deployment.table("ward_info").read()
    )
    return {
        "wards": _aggregate_by_label(
            wards.merge_observed_wards(
                deployment.table("raw_listings").read(), locations_table
            ),
            "merge_action",
        )
    }


def merge_listings(deployment: Deployment) -> dict:
    """Upsert the latest sightings into current_listings (one row per ad) in the work folder."""
    listings_table = current.get_or_create_current_table(
        deployment.work / "current_listings", deployment.table("raw_listings").read()
    )
    current.upsert_sightings(
        deployment.table("ad_sightings").read(), listings_table, deployment.crawl.zone
    )
    return {"ads": _aggregate_by_label(listings_table.read(), "merge_action")}


def summarise(deployment: Deployment) -> dict:
    """Refresh daily_summaries, which stores sketches of each district's ads and sellers."""
    summaries_table = deployment.table("daily_summaries")
    refresh_summaries(
        deployment.table("raw_listings"),
        summaries_table,
        deployment.work / "journals/summaries",
    )
    return {"last_day": summaries_table.last_day()}


def train(deployment: Deployment) -> dict:
    """Retrain every model and save it with its report and scored rows under models in the work folder."""
    version_folder = deployment.work / "models" / f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    raw_df = deployment.table("raw_listings").read()
    reports = {}
    for name, fit_and_score in MODELS.items():
        result = fit_and_score(raw_df, version_folder / name)
        result.rows.write.parquet((version_folder / name / "rows").path)
        reports[name] = result.report
    return {"folder": version_folder.path, **reports}


def stream_pages(deployment: Deployment) -> dict:
    """Append ads from incoming pages to streamed_listings in the work folder."""
    raw_table = loads.streamed_raw_table(deployment.work / "streamed_listings")
    return _run_streaming_job(
        deployment,
        "pages",
        loads.pages_to_raw(
            deployment.stream("listing_pages"), raw_table, deployment.crawl.zone
        ),
    )


def stream_house(deployment: Deployment) -> dict:
    """Append cleaned sightings to house, skipping those already present."""
    job = loads.sightings_to_house(
        deployment.stream("ad_sightings"),
        deployment.table("house"),
        deployment.rules,
        deployment.crawl.zone,
    )
    return _run_streaming_job(deployment, "house", job)


def stream_analysis(deployment: Deployment) -> dict:
    """Maintain the raw table's daily averages in streamed_analysis in the work folder."""
    analysis_table = loads.streamed_analysis_table(
        deployment.work / "streamed_analysis"
    )
    return _run_streaming_job(
        deployment,
        "analysis",
        loads.raw_to_analysis(
            deployment.stream("raw_listings"), analysis_table, deployment.rules
        ),
    )


def stream_states(deployment: Deployment) -> dict:
    """Maintain each ad's latest sighting in latest_states in the work folder."""
    states_table = monitors.latest_state_table(deployment.work / "latest_states")
    return _run_streaming_job(
        deployment,
        "states",
        monitors.track_latest_states(deployment.stream("ad_sightings"), states_table),
    )


def stream_prices(deployment: Deployment) -> dict:
    """Maintain each ad's asking prices and their validity periods in price_history in the work folder."""
    history = PriceHistory.in_folder(deployment.work / "price_history")
    return _run_streaming_job(
        deployment,
        "prices",
        build_foreach_batch_writer(deployment.stream("ad_sightings"), history.load),
    )


def stream_alerts(deployment: Deployment) -> dict:
    """Maintain price drop alerts in price_alerts in the work folder."""
    alerts = PriceAlerts.in_folder(deployment.work / "price_alerts")
    return _run_streaming_job(
        deployment,
        "alerts",
        build_foreach_batch_writer(deployment.stream("ad_sightings"), alerts.load),
    )


def stream_spells(deployment: Deployment) -> dict:
    """Maintain each ad's on-market periods in spell_history in the work folder."""
    history = SpellHistory.in_folder(deployment.work / "spell_history")
    return _run_streaming_job(
        deployment,
        "spells",
        build_foreach_batch_writer(deployment.stream("ad_sightings"), history.load),
    )


def stream_activity(deployment: Deployment) -> dict:
    """Maintain feed metrics per district and 24-hour window in district_activity in the work folder."""
    activity = monitors.DistrictActivity.in_folder(
        deployment.work / "district_activity", deployment.table("districts")
    )
    return _run_streaming_job(
        deployment,
        "activity",
        build_foreach_batch_writer(deployment.stream("ad_sightings"), activity.load),
    )


def _marks(watermarks: marks.Marks) -> dict:
    return {f"{table}_mark": day for table, day in asdict(watermarks).items()} | {
        "loaded": watermarks.has_new
    }


def _aggregate_by_label(
    rows: DataFrame, label: str, sum_col: str | None = None
) -> dict:
    """Collect the row count, or the sum of ``sum_col``, for each value of the low-cardinality ``label`` column."""
    return dict(rows.groupBy(label).agg(F.sum(sum_col or lit(1))).collect())


def _run_streaming_job(
    deployment: Deployment, name: str, job: DataStreamWriter
) -> dict:
    return {
        "last_batch": run_stream(
            job, deployment.work / "progress" / name, deployment.every
        )
    }
