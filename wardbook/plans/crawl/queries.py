"""Crawl jobs and reports over a data directory. Jobs write to their own workspace, never to the data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans.crawl import coverage, load, paging, validation
from wardbook.plans.crawl.cleaning import clean_ads, union_feeds
from wardbook.plans.crawl.pages import extract_ads
from wardbook.sources.inputs import input_table, read_input
from wardbook.sources.scratch import create_workspace
from wardbook.sources.tables import WorkingCopy


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every ad from the landed pages with its 64 typed fields, without cleaning."""
    return extract_ads(read_input(spark, data_dir, "listing_pages"))


def combined_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both crawler feeds and union their valid ads using the raw table's schema."""
    feeds = [
        extract_ads(read_input(spark, data_dir, "listing_pages")),
        read_input(spark, data_dir, "ad_sightings"),
    ]
    return union_feeds(spark, map(clean_ads, feeds))


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed ads dated after the raw table's last day to a working copy and return the appended rows."""
    workspace = create_workspace(spark, "raw-load")
    raw = WorkingCopy.of(
        input_table(spark, data_dir, "raw_listings"),
        workspace / "raw_listings",
        "list_time",
    )
    load.load_new_days(
        read_input(spark, data_dir, "listing_pages"), raw, workspace / "journal"
    )
    return raw.additions.read()


def raw_load_late_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each missing (ad, day) to a working copy once, including the last loaded day, and return the new rows."""
    workspace = create_workspace(spark, "late-ads")
    raw = WorkingCopy.of(
        input_table(spark, data_dir, "raw_listings"),
        workspace / "raw_listings",
        "list_time",
    )
    appended = load.load_late_ads(
        read_input(spark, data_dir, "listing_pages"), raw, workspace / "journal"
    )
    return appended.select(
        "ad_id",
        "list_time",
        "region_v2",
        "area_v2",
        "ward",
        "category",
        "price",
        "size",
        "page_id",
    )


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the pages and ads that fail validation and return them with their rejection reasons."""
    pages = read_input(spark, data_dir, "listing_pages")
    _, quarantined = validation.quarantine_pages(
        pages, create_workspace(spark, "page-quarantine")
    )
    return quarantined.read().drop("json_text")


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON keys and value types from the listing service with the crawler's field list."""
    return validation.profile_json_fields(read_input(spark, data_dir, "listing_pages"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and fetched ad counts per crawl to find the districts that need refetching."""
    return paging.compute_crawl_totals(read_input(spark, data_dir, "listing_pages"))


def crawl_stop_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's ads in order, truncated at the crawler's cap."""
    return paging.get_ads_up_to_cap(read_input(spark, data_dir, "listing_pages"))


def crawl_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that still need fetching to complete each district's latest crawl."""
    pages = read_input(spark, data_dir, "listing_pages")
    districts = read_input(spark, data_dir, "districts")
    return paging.find_missing_requests(pages, districts)


def district_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each district's ads, newest first, with 20 ads per page."""
    return paging.paginate_districts(read_input(spark, data_dir, "raw_listings"))


def district_newest_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 latest ads per district, which are the ones a capped crawl reaches."""
    return paging.get_latest_ads_per_district(
        read_input(spark, data_dir, "raw_listings")
    )


def district_directory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the crawler's district directory with the raw table to find empty, stale or unlisted districts."""
    raw = read_input(spark, data_dir, "raw_listings")
    districts = read_input(spark, data_dir, "districts")
    return coverage.compute_directory_coverage(raw, districts)


def strict_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were seen but never loaded, and that a strict high-water mark will always skip."""
    sightings = read_input(spark, data_dir, "ad_sightings")
    raw = read_input(spark, data_dir, "raw_listings")
    return coverage.find_missed_postings(sightings, raw)


def posting_hours_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by weekday and hour in the sellers' local time, for scheduling crawls."""
    return coverage.count_postings_by_hour(read_input(spark, data_dir, "ad_sightings"))
