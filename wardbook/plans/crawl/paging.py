"""Crawl pagination: each district is fetched in pages of 20 ads, newest first, up to a cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    when,
    zeroifnull,
)

from wardbook.functions.numbers import integer_divide
from wardbook.operators.joins import join_lookup
from wardbook.operators.ordering import (
    OrderedGroups,
    SlicedGroups,
    top_n_per_group,
    max_per_key,
)
from wardbook.plans.crawl.pages import summarise_pages
from wardbook.sources.scratch import checkpoint

ADS_PER_PAGE = 20
MAX_ADS_PER_DISTRICT = 200
CRAWL_KEYS = ["crawl_id", "area_v2"]


def compute_crawl_totals(
    pages: DataFrame, cap: int = MAX_ADS_PER_DISTRICT
) -> DataFrame:
    """Compare each crawl's fetched ad count with the service's reported total, and flag complete crawls."""
    ads = summarise_pages(pages).select(
        *CRAWL_KEYS,
        "page_no",
        "total",
        col("ad_ids").isNotNull().alias("good"),
        posexplode_outer("ad_ids").alias("index", "ad_id"),
    )
    is_valid = col("good")
    is_first_in_page = coalesce("index", lit(0)) == 0
    valid_page_count = count_distinct(
        when(is_valid & (col("page_no") >= 1), col("page_no"))
    )
    totals = ads.groupBy(*CRAWL_KEYS).agg(
        count_if(is_first_in_page).alias("pages"),
        count_if(~is_valid).alias("broken_pages"),
        (greatest(F.max("page_no"), lit(0)) - valid_page_count).alias("missing_pages"),
        F.max(when(is_valid, col("total"))).alias("reported_total"),
        count("index").alias("ads_obtained"),
        count_distinct("ad_id").alias("distinct_ads"),
    )
    has_expected_ads = col("distinct_ads") >= least("reported_total", lit(cap))
    return totals.withColumn(
        "is_complete", col("reported_total").isNotNull() & has_expected_ads
    )


def get_ads_up_to_cap(pages: DataFrame, cap: int = MAX_ADS_PER_DISTRICT) -> DataFrame:
    """Return each crawl's ads, numbered in order, through the first page that reaches the cap or reported total.

    For retried pages, the latest valid response is used.
    """
    valid_pages = summarise_pages(pages).filter(col("ad_ids").isNotNull())
    latest_responses = max_per_key(
        valid_pages,
        [*CRAWL_KEYS, "page_no"],
        ["fetched_at", "page_id", "total", "ad_ids"],
    )
    limit_reached = (col("obtained") >= least("total", lit(cap))).cast("int")
    running_totals = (
        OrderedGroups.of(checkpoint(latest_responses), CRAWL_KEYS, ["page_no"])
        .with_running_total("obtained", size("ad_ids"))
        .with_running_total("stops", limit_reached)
    )
    included_pages = running_totals.rows.filter(
        col("stops") == limit_reached
    ).withColumn("before", col("obtained") - size("ad_ids"))
    return included_pages.select(
        "*", posexplode("ad_ids").alias("index", "ad_id")
    ).select(
        *CRAWL_KEYS,
        (col("before") + col("index") + 1).alias("row_no"),
        "page_id",
        "page_no",
        "ad_id",
    )


def find_missing_requests(
    pages: DataFrame,
    districts: DataFrame,
    page_size: int = ADS_PER_PAGE,
    cap: int = MAX_ADS_PER_DISTRICT,
) -> DataFrame:
    """Return the requests needed to complete the latest crawl of each directory district, with a ``reason`` for each.

    Complete crawls need none. Otherwise, every page up to the reported total or cap with fewer new ads
    than expected is requested as 'not_fetched', 'broken', 'empty', 'short' (too few ads with an id) or
    'overlapping' (repeats ads from earlier pages). The first page is also refetched for 'no_total'.
    An incomplete crawl therefore always gets a request, as does a 'never_crawled' district.
    """
    latest_crawls = max_per_key(pages, ["area_v2"], ["fetched_at", "crawl_id"]).select(
        *CRAWL_KEYS
    )
    responses = summarise_pages(
        join_lookup(pages, latest_crawls, CRAWL_KEYS, "semi")
    ).withColumn("good", isnotnull("ad_ids"))
    reported_total = when(col("good"), col("total")).alias("total")
    ads = checkpoint(
        responses.select(
            *CRAWL_KEYS,
            "page_no",
            "good",
            reported_total,
            explode_outer("ad_ids").alias("ad_id"),
        )
    )
    crawl_totals = ads.groupBy(*CRAWL_KEYS).agg(
        F.max("total").alias("total"), count_distinct("ad_id").alias("obtained")
    )
    page_keys = ["area_v2", "page_no"]
    page_stats = ads.groupBy(*page_keys).agg(
        bool_or("good").alias("good"), count_distinct("ad_id").alias("held")
    )
    grouped_ads = (
        ads.filter(col("page_no") >= 1)
        .dropna(subset="ad_id")
        .groupBy("area_v2", "ad_id")
    )
    new_ad_counts = (
        grouped_ads.agg(F.min("page_no").alias("page_no"))
        .groupBy(*page_keys)
        .agg(count("*").alias("new"))
    )

    expected_total = least("total", lit(cap))
    offset = (col("page_no") - 1) * page_size
    expected_on_page = least(expected_total - offset, lit(page_size))
    reason = (
        when(isnull("crawl_id"), "never_crawled")
        .when(isnull("good"), "not_fetched")
        .when(~col("good"), "broken")
        .when(col("held") == 0, "empty")
        .when(col("held") < expected_on_page, "short")
        .when(zeroifnull("new") < expected_on_page, "overlapping")
        .when(isnull("total") & (col("page_no") == 1), "no_total")
    )
    return (
        districts.join(crawl_totals, "area_v2", "left")
        .filter(isnull("total") | (col("obtained") < expected_total))
        .withColumn(
            "page_no",
            explode(sequence(lit(1), ceil(expected_total / page_size).cast("int"))),
        )
        .join(page_stats, page_keys, "left")
        .join(new_ad_counts, page_keys, "left")
        .filter(reason.isNotNull())
        .select(
            "region_v2",
            "area_v2",
            "crawl_id",
            "page_no",
            offset.alias("page_offset"),
            reason.alias("reason"),
        )
    )


def paginate_districts(
    raw_listings: DataFrame,
    page_size: int = ADS_PER_PAGE,
    cap: int = MAX_ADS_PER_DISTRICT,
) -> DataFrame:
    """Assign each ad a row number, page number and page offset within its district, ordered newest first."""
    ordered = SlicedGroups.of(
        _deduplicate_district_ads(raw_listings),
        ["area_v2"],
        [desc("list_time"), "ad_id"],
    )
    page_index = integer_divide(col("row_no") - 1, page_size)
    return ordered.with_running_total("row_no", lit(1)).rows.withColumns(
        {
            "page_no": page_index + 1,
            "page_offset": page_index * page_size,
            "within_cap": col("row_no") <= cap,
        }
    )


def get_latest_ads_per_district(
    raw_listings: DataFrame, cap: int = MAX_ADS_PER_DISTRICT
) -> DataFrame:
    """Return the latest ``cap`` ads per district, as a capped crawl would. Much cheaper than ranking every ad."""
    return top_n_per_group(
        _deduplicate_district_ads(raw_listings),
        ["area_v2"],
        [desc("list_time"), "ad_id"],
        cap,
        "row_no",
    )


def _deduplicate_district_ads(raw_listings: DataFrame) -> DataFrame:
    return (
        raw_listings.filter(col("ad_id").isNotNull())
        .groupBy("area_v2", "ad_id")
        .agg(F.max("list_time").alias("list_time"))
    )
