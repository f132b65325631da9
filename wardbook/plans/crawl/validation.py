"""Validation of listing service responses against the schema that the crawl load expects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode_outer,
    to_json,
    try_variant_get,
    when,
)

from wardbook.functions.json_values import (
    is_number,
    is_object,
    json_type,
    get_json_field,
)
from wardbook.plans.crawl.cleaning import REQUIRED_FIELDS
from wardbook.plans.crawl.pages import parse_page_documents
from wardbook.schemas import (
    INT,
    LONG,
    RAW_LISTINGS_SCHEMA,
    SKIPPED_AD_FIELDS,
    STRING,
    build_schema,
)
from wardbook.sources.folders import Folder
from wardbook.sources.tables import ParquetTable

VALIDATED_ROWS_SCHEMA = build_schema(
    page_id=LONG, ad_position=INT, area_v2=LONG, reason=STRING, json_text=STRING
)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per invalid page (position 0) and per ad on a valid page. ``reason`` is null for valid ads."""
    page_error = (
        when(col("payload").isNull() | (col("payload") == ""), "empty_payload")
        .when(col("document").isNull(), "bad_json")
        .when(col("ads").isNull(), "no_ads")
    )
    ad_error = when(~is_object("ad"), "not_object")
    for name in REQUIRED_FIELDS:
        ad_error = ad_error.when(
            ~is_number(get_json_field("ad", name)), f"missing_{name}"
        )

    invalid_payload = when(col("ads").isNull(), col("payload"))
    validated_pages = parse_page_documents(pages).select(
        "page_id",
        "area_v2",
        "ads",
        page_error.alias("fault"),
        invalid_payload.alias("text"),
    )
    return (
        validated_pages.select("*", posexplode_outer("ads").alias("index", "ad"))
        .filter(col("fault").isNotNull() | col("index").isNotNull())
        .select(
            "page_id",
            coalesce(col("index") + 1, lit(0)).alias("ad_position"),
            "area_v2",
            coalesce("fault", ad_error).alias("reason"),
            coalesce("text", to_json("ad")).alias("json_text"),
        )
    )


def quarantine_pages(
    pages: DataFrame, folder: Folder
) -> tuple[ParquetTable, ParquetTable]:
    """Split the validated rows into two tables under ``folder`` in one pass and return (accepted, quarantined)."""
    folder.require_only("verdict=")
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    writer = (
        validate_pages(pages)
        .withColumn("verdict", verdict)
        .write.option("partitionOverwriteMode", "static")
    )
    writer.parquet(folder.path, "overwrite", partitionBy="verdict")
    accepted = ParquetTable(folder / "verdict=accepted", VALIDATED_ROWS_SCHEMA)
    quarantined = ParquetTable(folder / "verdict=quarantined", VALIDATED_ROWS_SCHEMA)
    accepted.create()
    quarantined.create()
    return accepted, quarantined


def profile_json_fields(pages: DataFrame) -> DataFrame:
    """Profile each top-level ad field by JSON type: counts, first and last seen times, and whether it is known."""
    ad_fields = (
        parse_page_documents(pages)
        .withColumn("ad", explode("ads"))
        .select(
            "*",
            explode(try_variant_get("ad", "$", "map<string,variant>")).alias(
                "field_name", "value"
            ),
        )
    )
    status = (
        when(col("field_name").isin(RAW_LISTINGS_SCHEMA.names), "kept")
        .when(col("field_name").isin(*SKIPPED_AD_FIELDS), "skipped")
        .otherwise("unknown")
    )
    field_stats = ad_fields.groupBy(
        "field_name", json_type("value").alias("json_type")
    ).agg(
        count("*").alias("ads"),
        count_distinct("page_id").alias("pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return field_stats.select(
        "field_name",
        "json_type",
        status.alias("field_status"),
        *field_stats.columns[2:],
    )
