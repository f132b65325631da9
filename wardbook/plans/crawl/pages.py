"""Parse the listing service's JSON responses, such as ``{"total": 57, "ads": [{...}, ...]}``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from wardbook.functions.columns import bind, evaluate_once
from wardbook.functions.json_values import (
    to_strict_integer,
    is_object,
    get_json_field,
    parse_variant,
    parse_object,
    to_double,
    to_boolean,
    to_long,
)
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.schemas import (
    BOOLEAN,
    DOUBLE,
    RAW_LISTINGS_SCHEMA,
    STRING,
    STRING_ARRAY,
    VARIANT,
    build_schema,
)


def extract_ads(
    pages: DataFrame, list_time_filter: Callable[[Column], Column] = lambda _: lit(True)
) -> DataFrame:
    """Return one row per ad on a page: ``page_id``, ``fetched_at``, 1-based ``ad_position`` and the 64 stored fields.

    ``list_time`` remains in epoch milliseconds. Fields that are missing or cannot be cast are null,
    and unknown keys are dropped. Malformed pages produce no rows. ``list_time_filter`` is applied
    to each ad's ``list_time`` before its other fields are cast.
    """

    def cast_ad(raw_ad: Column, index: Column) -> Column:
        fields = [
            _cast_field(raw_ad[field.name], field) for field in RAW_LISTINGS_SCHEMA
        ]
        passes_filter = raw_ad.isNotNull() & list_time_filter(
            to_long(raw_ad["list_time"])
        )
        return when(passes_filter, struct((index + 1).alias("ad_position"), *fields))

    responses = _with_parsed_response(
        pages, build_schema(**dict.fromkeys(RAW_LISTINGS_SCHEMA.names, STRING))
    )
    return responses.select(
        "page_id", "fetched_at", inline(array_compact(transform("answer.ads", cast_ad)))
    )


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Return each page with its reported ``total`` and ``ad_ids`` (one entry per ad; null for a malformed page)."""
    ad_ids = transform(
        array_compact("answer.ads"), lambda ad: to_strict_integer(ad["ad_id"])
    )
    return _with_parsed_response(pages, build_schema(ad_id=VARIANT)).select(
        *pages.drop("payload").columns,
        to_strict_integer("answer.total").alias("total"),
        ad_ids.alias("ad_ids")
    )


def parse_page_documents(pages: DataFrame) -> DataFrame:
    """Add ``document`` (the full payload) and ``ads`` (its ad array) as VARIANTs. Each is null if unavailable."""
    _allow_duplicate_json_keys(pages.sparkSession)
    parsed = ensure_min_parallelism(pages).withColumn(
        "document", evaluate_once(parse_variant("payload"))
    )
    return parsed.withColumn(
        "ads", evaluate_once(get_json_field("document", "ads", "array<variant>"))
    )


def _with_parsed_response(pages: DataFrame, ad_schema: StructType) -> DataFrame:
    """Add ``answer``, a struct of the page's ``total`` and ``ads``. Non-object array elements become null.

    A single such element makes the whole-page fast path fail. Only those pages fall back to per-ad parsing.
    """

    def parse_ads_individually(document: Column) -> Column:
        json_strings = from_json("payload", build_schema(ads=STRING_ARRAY))["ads"]
        ads = zip_with(
            get_json_field(document, "ads", "array<variant>"),
            json_strings,
            lambda element, ad_json: when(
                is_object(element), parse_object(ad_json, ad_schema)
            ),
        )
        return struct(
            get_json_field(document, "total", "variant").alias("total"),
            ads.alias("ads"),
        )

    _allow_duplicate_json_keys(pages.sparkSession)
    fast_path = parse_object(
        "payload", build_schema(total=VARIANT, ads=ArrayType(ad_schema))
    )
    response = coalesce(
        fast_path, bind(parse_variant("payload"), parse_ads_individually)
    )
    return ensure_min_parallelism(pages).withColumn("answer", evaluate_once(response))


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, which Spark otherwise rejects. The setting is read at query execution time."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == STRING:
        value = raw_value
    elif field.dataType == DOUBLE:
        value = to_double(raw_value)
    elif field.dataType == BOOLEAN:
        value = to_boolean(raw_value)
    else:
        value = to_long(raw_value)
    return value.alias(field.name)
