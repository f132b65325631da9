"""Fills gaps in the manually maintained location table with wards observed in the ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardbook.functions.geo import is_valid_point
from wardbook.functions.text import clean_text
from wardbook.plans.warehouse.analysis import WARD_KEYS
from wardbook.schemas import PLACE_NAMES_SCHEMA, WARD_INFO_SCHEMA
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.scratch import checkpoint


def get_or_create_location_table(folder: Folder, ward_info: DataFrame) -> KeyedTable:
    """Return the location table in ``folder``. If new, seed it with each ward's minimum names and centre in ``ward_info``."""
    table = KeyedTable(folder, WARD_INFO_SCHEMA, WARD_KEYS)
    if not table.exists():
        centre_columns = ["centre_latitude", "centre_longitude"]
        cleaned = ward_info.dropna(subset=WARD_KEYS).withColumns(
            {name: clean_text(name) for name in PLACE_NAMES_SCHEMA.names}
        )
        wards = cleaned.groupBy(*WARD_KEYS).agg(
            *[F.min(name).alias(name) for name in PLACE_NAMES_SCHEMA.names],
            F.min(when(is_valid_point(*centre_columns), struct(*centre_columns))).alias(
                "centre"
            ),
        )
        table.overwrite(wards.select("*", "centre.*"))
    return table


def get_observed_wards(raw: DataFrame) -> DataFrame:
    """Return each ward in the raw table with its row count and most frequent name."""
    spellings = (
        raw.dropna(subset=WARD_KEYS)
        .groupBy(*WARD_KEYS, "ward_name")
        .count()
        .withColumn("ward_name", clean_text("ward_name"))
    )
    name_counts = spellings.groupBy(*WARD_KEYS, "ward_name").agg(
        F.sum("count").alias("count")
    )
    most_frequent = F.min(
        when(isnotnull("ward_name"), struct(-col("count"), "ward_name"))
    )
    return name_counts.groupBy(*WARD_KEYS).agg(
        most_frequent["ward_name"].alias("observed_name"),
        F.sum("count").alias("raw_rows"),
    )


def merge_observed_wards(raw: DataFrame, location_table: KeyedTable) -> DataFrame:
    """Upsert missing wards and names without overwriting existing names. Return the merge action for each ward."""
    existing = location_table.read().withColumn("is_stored", lit(True))
    action = (
        when(isnull("is_stored"), "inserted")
        .when(isnull("ward_name") & isnotnull("observed_name"), "updated")
        .otherwise("kept")
    )
    merge_columns = {
        "merge_action": action,
        "ward_name": coalesce("ward_name", "observed_name"),
        "raw_rows": zeroifnull("raw_rows"),
    }
    merged = checkpoint(
        existing.join(get_observed_wards(raw), WARD_KEYS, "full").withColumns(
            merge_columns
        )
    )
    location_table.upsert(merged.filter(col("merge_action") != "kept"))
    return merged.select(*WARD_KEYS, "ward_name", "merge_action", "raw_rows")
