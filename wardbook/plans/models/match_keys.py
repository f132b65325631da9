"""Blocking keys, such as street + size bucket + price bucket, that find candidate ads for the same property.

Ads with a house or unit number provide labels for estimating each blocking rule's precision: the
fraction of pairs sharing a key that also share that number. Precision is estimated separately by block
size, so large blocks such as a tower of identical flats yield no candidates. Pairs are only counted,
never materialised.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.functions.columns import ColumnOrName
from wardbook.operators.joins import Lookup, join_lookup

RULE_KEYS = ["rule", "crowding"]
# A blocking rule is selected if at least this fraction of its labelled pairs are true matches.
MIN_PRECISION = 0.3
# Bucket widths for coordinates (degrees), price (multiplicative factor) and posting date (days).
PIN_CELL = 0.003
PRICE_BAND = 1.15
POSTING_DAYS = 50


def hash_key(*cols: ColumnOrName) -> Column:
    """Hash the columns, returning null if any of them is null."""
    return when(reduce(and_, map(isnotnull, cols)), xxhash64(*cols))


def pair_count(count: Column) -> Column:
    return count.cast("double") * (count - 1) / 2


def build_blocking_keys(ads: DataFrame) -> DataFrame:
    """Return one blocking ``key`` per ad and applicable ``rule``. A rule combines a location key and an attribute key.

    Buckets are computed twice, offset by half a width, so that close values split by a boundary in one
    grid share a bucket in the other.
    """
    location_keys = [coalesce("project", "street")]
    attribute_keys = [
        col("text"),
        hash_key(F.round("size")),
        hash_key("width", "length"),
    ]
    for offset in (0.0, 0.5):
        price_bucket = floor(log(PRICE_BAND, "price") + offset)
        date_bucket = floor(unix_date("list_time") / POSTING_DAYS + offset)
        grid_cell = hash_key(
            *[
                floor(col(axis) / PIN_CELL + offset)
                for axis in ("latitude", "longitude")
            ]
        )
        location_keys.append(when(isnull("project"), grid_cell))
        attribute_keys += [
            hash_key(F.round(col("size") / 5), price_bucket, date_bucket),
            hash_key(zeroifnull("rooms"), price_bucket, date_bucket),
        ]

    bucketed_ads = ads.withColumns(
        {"places": array(*location_keys), "traits": array(*attribute_keys)}
    )
    rule_id = col("place_no") * len(attribute_keys) + col("trait_no")
    return (
        bucketed_ads.select("*", posexplode("places").alias("place_no", "place"))
        .select("*", posexplode("traits").alias("trait_no", "trait"))
        .filter(isnotnull("place") & isnotnull("trait"))
        .withColumns({"rule": rule_id, "by_text": col("trait_no") == 0})
        .select(
            "ad_id",
            "known_home",
            "rule",
            "by_text",
            xxhash64("rule", "kind", "place", "trait").alias("key"),
        )
    )


def find_shared_keys(blocking_keys: DataFrame) -> DataFrame:
    """Return the keys shared by multiple ads, with their counts of labelled pairs and true matches."""
    property_counts = blocking_keys.groupBy("rule", "by_text", "key", "known_home").agg(
        F.count("*").alias("ads")
    )
    labelled_count = when(isnotnull("known_home"), col("ads")).otherwise(0)
    key_stats = property_counts.groupBy("rule", "by_text", "key").agg(
        ceil(log(3.0, F.sum("ads"))).alias("crowding"),
        pair_count(F.sum(labelled_count)).alias("pairs"),
        F.sum(pair_count(labelled_count)).alias("true_pairs"),
    )
    return key_stats.filter(col("crowding") > 0)


def select_blocking_rules(shared_keys: DataFrame) -> DataFrame:
    """Select the rules and block size buckets that reach ``MIN_PRECISION``, smoothed with one extra false positive.

    If no two labelled ads share any key, fall back to the rules that match on text and location.
    """
    meets_precision = F.sum("true_pairs") / (F.sum("pairs") + 1) >= MIN_PRECISION
    is_fallback = bool_and("by_text") & lit(
        shared_keys.filter(col("pairs") > 0).isEmpty()
    )
    return (
        shared_keys.groupBy(*RULE_KEYS)
        .agg((meets_precision | is_fallback).alias("telling"))
        .filter("telling")
    )


def get_block_members(
    blocking_keys: DataFrame, shared_keys: DataFrame, rules: Lookup
) -> DataFrame:
    """Return the ``(key, ad_id)`` rows of the blocks selected by ``rules``."""
    return join_lookup(
        blocking_keys.select("key", "ad_id"),
        rules.attach(shared_keys, "semi").select("key"),
        ["key"],
        "semi",
    )
