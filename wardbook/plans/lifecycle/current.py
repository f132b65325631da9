"""Current-state table with one row per ad, initialised from raw rows and updated from sightings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from wardbook.functions.numbers import nan_to_null
from wardbook.operators.ordering import max_per_key
from wardbook.plans.crawl.cleaning import convert_list_time_to_date
from wardbook.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable, ad_range_partition

# ``merge_action`` records the action of the last merge that wrote the row, or 'kept' if no merge has written it.
CURRENT_LISTINGS_SCHEMA = build_schema(
    ad_id=LONG,
    list_time=DATE,
    area_v2=LONG,
    ward=LONG,
    category=LONG,
    price=DOUBLE,
    merge_action=STRING,
)
# Order matters: this is the sort precedence used to deduplicate an ad's raw rows.
_TRACKED_COLUMNS = ["list_time", "price", "area_v2", "ward", "category"]


def get_or_create_current_table(folder: Folder, raw: DataFrame) -> KeyedTable:
    """Return the table in ``folder``, creating it from each ad's latest row in ``raw`` if it doesn't exist."""
    table = KeyedTable(folder, CURRENT_LISTINGS_SCHEMA, ["ad_id"], ad_range_partition())
    if not table.exists():
        listings = raw.dropna(subset="ad_id").withColumn("price", nan_to_null("price"))
        table.overwrite(
            max_per_key(listings, ["ad_id"], _TRACKED_COLUMNS).withColumn(
                "merge_action", lit("kept")
            )
        )
    return table


def upsert_sightings(
    sightings: DataFrame, target: KeyedTable, time_zone: str = "UTC"
) -> None:
    """Upsert each ad's latest valid sighting, unless the stored row is identical or has a later listing date."""
    valid = sightings.dropna(
        subset=["ad_id", "area_v2", "ward", "category", "list_time"]
    )
    latest = max_per_key(
        valid, ["ad_id"], ["fetched_at", "sighting_id", *_TRACKED_COLUMNS]
    )
    incoming = convert_list_time_to_date(latest, time_zone).withColumn(
        "price", nan_to_null("price")
    )
    stored = target.read(parts=target.parts_of(valid)).select(
        "ad_id", struct(*_TRACKED_COLUMNS).alias("stored")
    )
    needs_update = (col("list_time") >= col("stored.list_time")) & (
        struct(*_TRACKED_COLUMNS) != col("stored")
    )
    action = when(isnull("stored"), "inserted").when(needs_update, "updated")
    merged = incoming.join(stored, "ad_id", "left").withColumn("merge_action", action)
    target.upsert(merged.dropna(subset="merge_action"))
