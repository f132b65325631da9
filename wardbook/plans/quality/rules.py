"""Validation rules that catch raw rows that would distort the averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    split,
    when,
)

from wardbook.functions.geo import is_valid_point
from wardbook.functions.numbers import is_finite, is_positive
from wardbook.operators.joins import join_lookup
from wardbook.plans.market.offers import unit_price
from wardbook.plans.warehouse.analysis import WARD_KEYS
from wardbook.schemas import RAW_LISTINGS_SCHEMA, STRING_ARRAY, build_schema
from wardbook.sources.tables import Table

INVALID_ROWS_SCHEMA = build_schema(RAW_LISTINGS_SCHEMA, broken_rules=STRING_ARRAY)

# The site's unit price may differ from the computed one by the absolute plus the relative tolerance.
UNIT_PRICE_ABS_TOLERANCE = 0.001
UNIT_PRICE_REL_TOLERANCE = 0.01


def _violation_conditions() -> dict[str, Column]:
    difference = F.abs(col("price_million_per_m2") - unit_price())
    is_comparable = (
        is_positive("price") & is_positive("size") & is_finite("price_million_per_m2")
    )
    return {
        "no_ad_id": isnull("ad_id"),
        "bad_price": ~is_positive("price"),
        "bad_size": ~is_positive("size"),
        "unit_price_mismatch": is_comparable
        & (
            difference
            > UNIT_PRICE_ABS_TOLERANCE + UNIT_PRICE_REL_TOLERANCE * unit_price()
        ),
        "bad_coordinates": ~is_valid_point(),
        "unknown_ward": isnull("ward_listed"),
        "unknown_district": isnull("district_listed"),
    }


def find_invalid_rows(
    raw: DataFrame, ward_info: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the raw rows that fail validation, listing every violated rule in ``broken_rules``."""
    known_wards = (
        ward_info.select(*WARD_KEYS).distinct().withColumn("ward_listed", lit(True))
    )
    known_districts = districts.select("area_v2", lit(True).alias("district_listed"))
    violated_rules = concat_ws(
        ",",
        *[when(condition, name) for name, condition in _violation_conditions().items()]
    )
    enriched = join_lookup(
        join_lookup(raw, known_wards, WARD_KEYS, "left"),
        known_districts,
        ["area_v2"],
        "left",
    )
    return enriched.filter(violated_rules != "").select(
        *raw.columns, split(violated_rules, ",").alias("broken_rules")
    )


def quarantine_invalid_rows(
    raw: DataFrame, ward_info: DataFrame, districts: DataFrame, quarantine: Table
) -> DataFrame:
    """Overwrite ``quarantine`` with the invalid rows; return violation counts per district, day and rule."""
    quarantine.overwrite(find_invalid_rows(raw, ward_info, districts))
    group_keys = ["area_v2", "list_time"]
    violations = quarantine.read().select(
        *group_keys, explode("broken_rules").alias("rule_name")
    )
    violation_counts = violations.groupBy(*group_keys, "rule_name").agg(
        count("*").alias("bad_rows")
    )
    return violation_counts.join(
        raw.groupBy(*group_keys).agg(count("*").alias("checked_rows")), group_keys
    )
