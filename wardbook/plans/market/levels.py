"""Price levels by location, month, building project and feature."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    grouping,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wardbook.functions.numbers import BILLION, nan_to_null
from wardbook.operators.joins import join_lookup
from wardbook.operators.ordering import top_n_per_group, max_per_key
from wardbook.operators.quantiles import exact_median, exact_quantiles
from wardbook.plans.market.offers import (
    LOCAL_MARKET_KEYS,
    OFFER_COLUMNS,
    is_offer,
    get_monthly_offers,
    get_distinct_offers,
    unit_price,
)
from wardbook.plans.warehouse.analysis import WARD_KEYS

FEATURES = (
    "property_legal_document",
    "direction",
    "furnishing_sell",
    "house_type",
    "apartment_type",
    "land_type",
    "commercial_type",
)
MAX_ROOMS = 4
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_monthly_rollup(raw: DataFrame) -> DataFrame:
    """Roll up offer counts, ad counts and means per month and category by ward, district, region and whole market.

    Means are computed from individual offers at every level, never from lower-level means.
    """
    base_keys = ["list_month", "category"]
    location_keys = ["region_v2", "area_v2", "ward"]
    level = (
        when(grouping("region_v2") == 1, "all")
        .when(grouping("area_v2") == 1, "region")
        .when(grouping("ward") == 1, "district")
        .otherwise("ward")
    )
    metrics = {
        "offers": count("*"),
        "ads": count_distinct("ad_id"),
        "average_price": avg(col("price") / BILLION),
        "average_unit_price": avg("unit_price"),
        "average_size": avg("size"),
    }
    return (
        get_monthly_offers(raw)
        .groupingSets(
            [
                base_keys + location_keys[:depth]
                for depth in range(len(location_keys) + 1)
            ],
            *base_keys,
            *location_keys
        )
        .agg(
            level.alias("place_level"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .select(*base_keys, "place_level", *location_keys, *metrics)
    )


def compute_monthly_quartiles(raw: DataFrame) -> DataFrame:
    """Compute exact unit price quartiles and the month-over-month median ratio per district, category and month."""
    quartiles = exact_quantiles(
        get_monthly_offers(raw),
        [*LOCAL_MARKET_KEYS, "list_month"],
        "unit_price",
        QUARTILES,
        "offers",
    )
    market_window = Window.partitionBy(*LOCAL_MARKET_KEYS).orderBy("list_month")
    is_consecutive_month = add_months(lag("list_month").over(market_window), 1) == col(
        "list_month"
    )
    ratio = try_divide("p50", lag("p50").over(market_window))
    return quartiles.withColumn("median_ratio", when(is_consecutive_month, ratio))


def find_most_expensive_wards(
    raw: DataFrame, ward_info: DataFrame, limit: int = 10, min_offers: int = 3
) -> DataFrame:
    """Return the wards with the highest median unit price per region, category and month, with their names."""
    group_keys = ["region_v2", "category", "list_month"]
    medians = exact_median(
        get_monthly_offers(raw),
        group_keys + WARD_KEYS,
        "unit_price",
        "median_unit_price",
        count="offers",
    )
    eligible = medians.filter(col("offers") >= min_offers)
    ranked = top_n_per_group(
        eligible,
        group_keys,
        [desc("median_unit_price"), *WARD_KEYS],
        limit,
        "price_rank",
    )
    ward_names = ward_info.groupBy(*WARD_KEYS).agg(
        F.min("ward_name").alias("ward_name")
    )
    enriched = ranked.join(ward_names, WARD_KEYS, "left")
    return enriched.select(
        *group_keys,
        "price_rank",
        *WARD_KEYS,
        "ward_name",
        "offers",
        "median_unit_price"
    )


def build_project_price_list(raw: DataFrame) -> DataFrame:
    """Compute minimum and median prices per building project and room count from each ad's latest offer."""
    room_count = floor(
        least(greatest(nan_to_null("rooms"), lit(0)), lit(MAX_ROOMS))
    ).cast("int")
    project_offers = raw.filter(is_offer() & isnotnull("projectid")).withColumn(
        "room_count", room_count
    )
    ads = max_per_key(
        project_offers,
        ["ad_id"],
        ["list_time", "price", "size", "projectid", "room_count"],
    )

    def build_sample(measure: str, rooms: Column, value: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            rooms.alias("room_count"),
            value.alias("value"),
        )

    # Compute all three medians in one pass; a null room count marks the project-level aggregate.
    samples = array(
        build_sample("price", col("room_count"), col("price") / BILLION),
        build_sample("unit_price", col("room_count"), unit_price()),
        build_sample("unit_price", lit(None), unit_price()),
    )
    keys = ["projectid", "room_count"]
    quantiles = exact_quantiles(
        ads.select("projectid", inline(samples)),
        [*keys, "measure"],
        "value",
        {"least": 0.0, "median": 0.5},
        "ads",
    )
    is_price = col("measure") == "price"
    price_stats = quantiles.groupBy(*keys).agg(
        F.max("ads").alias("ads"),
        F.max(when(is_price, col("least"))).alias("min_price"),
        F.max(when(is_price, col("median"))).alias("median_price"),
        F.max(when(~is_price, col("median"))).alias("median_unit_price"),
    )
    project_median = F.max(when(isnull("room_count"), col("median_unit_price"))).over(
        Window.partitionBy("projectid")
    )
    return price_stats.withColumn(
        "project_ratio", try_divide("median_unit_price", project_median)
    ).dropna(subset="room_count")


def compute_feature_premiums(raw: DataFrame) -> DataFrame:
    """Compute the median ratio of offer unit price to local market median, per category and feature value."""
    local_medians = exact_median(
        get_distinct_offers(raw), LOCAL_MARKET_KEYS, "unit_price", "local_median"
    )
    offer_features = raw.filter(is_offer()).unpivot(
        OFFER_COLUMNS, list(FEATURES), "feature_name", "feature_value"
    )
    with_medians = join_lookup(
        offer_features.dropna(subset="feature_value").distinct(),
        local_medians,
        LOCAL_MARKET_KEYS,
    )
    ratio = try_divide(unit_price(), "local_median")
    return exact_median(
        with_medians,
        ["category", "feature_name", "feature_value"],
        ratio,
        "median_ratio",
        count="offers",
    )
