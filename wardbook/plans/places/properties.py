"""Entity resolution: groups ads for the same property so that supply is not double-counted."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from wardbook.functions.numbers import is_finite, is_positive
from wardbook.functions.text import normalize_key
from wardbook.operators.components import label_components
from wardbook.operators.joins import join_lookup
from wardbook.operators.ordering import max_per_key
from wardbook.operators.quantiles import exact_median
from wardbook.sources.scratch import checkpoint

# Match keys: a flat in a building project is matched by unit, any other property by address or coordinates.
SIGNATURES = {
    "unit": ("projectid", "block", "unitnumber"),
    "address": ("area_v2", "ward", "street_name", "street_number", "category", "size"),
    "pin": ("latitude", "longitude", "category", "size"),
}
# If two prices for the same property differ by more than this factor, one is treated as a typo.
TYPO_FACTOR = 20

_SIGNATURE_COLUMNS = list(
    dict.fromkeys(name for key_columns in SIGNATURES.values() for name in key_columns)
)
_TEXT_COLUMNS = ("block", "unitnumber", "street_name", "street_number")
_MEASURES = ("size", "latitude", "longitude")


def build_signature_links(raw: DataFrame) -> DataFrame:
    """Build edges ``(ad_id, first_ad_id)`` from each ad to the lowest ad id of every signature it shares.

    A star graph per signature gives the same connected components as linking all pairs.
    """
    normalized_columns = {name: normalize_key(name) for name in _TEXT_COLUMNS}
    normalized_columns |= {
        name: when(is_finite(name) & (col(name) != 0), col(name)) for name in _MEASURES
    }
    ads = (
        raw.filter(isnotnull("ad_id"))
        .select("ad_id", *_SIGNATURE_COLUMNS)
        .withColumns(normalized_columns)
    )
    signatures = explode(
        array(*[_signature(key_columns) for key_columns in SIGNATURES.values()])
    )
    ad_signatures = checkpoint(
        ads.select("ad_id", signatures.alias("signature")).dropna().distinct()
    )
    signature_stats = ad_signatures.groupBy("signature").agg(
        F.min("ad_id").alias("first_ad_id"), count("*").alias("ads")
    )
    return join_lookup(
        ad_signatures, signature_stats.filter(col("ads") > 1), ["signature"]
    ).select("ad_id", "first_ad_id")


def group_ads(ads: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``ad_id`` with the lowest ad id (``property_id``) and size of its connected component."""
    labelled = checkpoint(
        label_components(ads.select("ad_id"), "ad_id", edges, "group")
    )
    components = labelled.groupBy("group").agg(
        F.min("ad_id").alias("property_id"), count("*").alias("group_ads")
    )
    return join_lookup(
        labelled, components.filter(col("group_ads") > 1), ["group"], "left"
    ).select(
        "ad_id",
        coalesce("property_id", "ad_id").alias("property_id"),
        coalesce("group_ads", lit(1)).alias("group_ads"),
    )


def group_ads_by_property(raw: DataFrame) -> DataFrame:
    """Group ads that are transitively linked by a shared unit, address or coordinate signature."""
    return group_ads(
        raw.select("ad_id").dropna().distinct(), build_signature_links(raw)
    )


def get_competing_prices(raw: DataFrame) -> DataFrame:
    """Return the latest price and an ``is_mistyped`` flag for each ad that shares its property with another.

    A property's reference price is the one closest to its category median. Its other prices are compared with that.
    """

    def symmetric_ratio(left: str, right: str) -> Column:
        return greatest(col(left) / col(right), col(right) / col(left))

    priced = raw.filter(is_positive("price")).dropna(subset=["ad_id", "account_id"])
    latest = checkpoint(
        max_per_key(priced, ["ad_id"], ["list_time", "price", "account_id", "category"])
    )
    competing_ads = (
        group_ads_by_property(raw).filter(col("group_ads") > 1).join(latest, "ad_id")
    )
    ads = checkpoint(
        join_lookup(
            competing_ads,
            exact_median(latest, ["category"], "price", "usual"),
            ["category"],
        )
    )
    closest_to_median = F.min(struct(symmetric_ratio("price", "usual"), "price"))
    reference_prices = ads.groupBy("property_id").agg(
        closest_to_median["price"].alias("credible")
    )
    is_mistyped = symmetric_ratio("price", "credible") > TYPO_FACTOR
    ads_with_reference = join_lookup(ads, reference_prices, ["property_id"])
    return ads_with_reference.select(
        "property_id", "ad_id", "account_id", "price", is_mistyped.alias("is_mistyped")
    )


def summarise_competing_offers(raw: DataFrame) -> DataFrame:
    """Return the range of latest prices and the cheapest ad for each property with multiple sellers.

    Mistyped prices are counted but otherwise excluded; only ``lowest_listed`` and ``highest_listed`` include them.
    """
    valid_price = when(~col("is_mistyped"), col("price"))
    property_stats = (
        get_competing_prices(raw)
        .groupBy("property_id")
        .agg(
            count("*").alias("ads"),
            count_distinct("account_id").alias("sellers"),
            min_by("ad_id", struct("is_mistyped", "price", "ad_id")).alias(
                "cheapest_ad_id"
            ),
            F.min(valid_price).alias("lowest_price"),
            F.max(valid_price).alias("highest_price"),
            (F.max(valid_price) / F.min(valid_price) - 1).alias("markup"),
            count_if("is_mistyped").alias("mistyped_ads"),
            F.min("price").alias("lowest_listed"),
            F.max("price").alias("highest_listed"),
        )
    )
    return property_stats.filter(col("sellers") > 1)


def _signature(key_columns: tuple[str, ...]) -> Column:
    """Build a struct of ``key_columns`` with the other signature fields null; null if inapplicable or incomplete."""
    is_applicable = isnotnull("projectid") == lit("projectid" in key_columns)
    is_complete = reduce(and_, map(isnotnull, key_columns))
    fields = [
        (col(name) if name in key_columns else lit(None)).alias(name)
        for name in _SIGNATURE_COLUMNS
    ]
    return when(is_applicable & is_complete, struct(*fields))
