"""Star schema of offers for dashboards: a fact table partitioned by day, with place and seller dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from wardbook.operators.joins import join_lookup
from wardbook.operators.ordering import SlicedGroups
from wardbook.plans.market.offers import is_offer
from wardbook.plans.warehouse.analysis import WARD_KEYS
from wardbook.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.journal import journalled_run
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.scratch import checkpoint
from wardbook.sources.tables import ParquetTable, Table

PLACE_KEYS = ["region_v2", "area_v2", "ward"]
SELLER_KEYS = ["account_id"]
FACT_COLUMNS = [
    "ad_id",
    "list_time",
    *PLACE_KEYS,
    "category",
    *SELLER_KEYS,
    "price",
    "size",
]
UNKNOWN_SELLER_KEY = 0

PLACE_DIM_SCHEMA = build_schema(
    place_key=LONG, region_v2=LONG, area_v2=LONG, ward=LONG, ward_name=STRING
)
SELLER_DIM_SCHEMA = build_schema(seller_key=LONG, account_id=LONG)
FACT_SCHEMA = build_schema(
    ad_id=LONG,
    list_time=DATE,
    category=LONG,
    price=DOUBLE,
    size=DOUBLE,
    place_key=LONG,
    seller_key=LONG,
)


@dataclass(frozen=True)
class StarSchema:
    """The fact and dimension tables for offers.

    Surrogate keys are consecutive from 1, ordered by first-seen date and then natural key, and never change.
    """

    places: KeyedTable
    sellers: KeyedTable
    facts: ParquetTable
    journal: Folder

    @classmethod
    def in_folder(cls, folder: Folder) -> "StarSchema":
        """Open or create the tables in ``folder``. New tables are empty except for the unknown seller row."""
        places = KeyedTable(folder / "places", PLACE_DIM_SCHEMA, PLACE_KEYS)
        sellers = KeyedTable(folder / "sellers", SELLER_DIM_SCHEMA, SELLER_KEYS)
        facts = ParquetTable(folder / "facts", FACT_SCHEMA, "list_time")
        facts.create()
        if not sellers.exists():
            unknown_seller_df = folder.spark.range(
                UNKNOWN_SELLER_KEY, UNKNOWN_SELLER_KEY + 1, numPartitions=1
            ).toDF("seller_key")
            sellers.overwrite(
                unknown_seller_df.withColumn("account_id", lit(None).cast(LONG))
            )
        return cls(places, sellers, facts, folder / "journal")

    def load(
        self, raw_table: Table, ward_info_df: DataFrame, until: date | None = None
    ) -> None:
        """Load incrementally from the fact table's latest day. Dimensions are written first to avoid orphaned facts."""
        with journalled_run(self.journal, self.facts.last_day) as run:
            raw_offers_df = raw_table.read_from(run.mark).filter(
                is_offer() & (col("list_time") <= (until or date.max))
            )
            offers_df = checkpoint(raw_offers_df.select(*FACT_COLUMNS).distinct())
            ward_names_df = ward_info_df.groupBy(*WARD_KEYS).agg(
                F.min("ward_name").alias("ward_name")
            )
            self.places.upsert(
                join_lookup(
                    _build_new_dimension_rows(
                        offers_df, self.places, PLACE_KEYS, "place_key"
                    ),
                    ward_names_df,
                    WARD_KEYS,
                    "left",
                )
            )
            self.sellers.upsert(
                _build_new_dimension_rows(
                    offers_df, self.sellers, SELLER_KEYS, "seller_key"
                )
            )

            with_place_key_df = join_lookup(
                offers_df, self.places.read().drop("ward_name"), PLACE_KEYS
            )
            facts_df = join_lookup(
                with_place_key_df, self.sellers.read(), SELLER_KEYS, "left"
            )
            self.facts.replace_days(facts_df.fillna({"seller_key": UNKNOWN_SELLER_KEY}))

    def read(self) -> DataFrame:
        """Return all stored facts joined to their dimensions."""
        with_places_df = join_lookup(
            self.facts.read(), self.places.read(), ["place_key"]
        )
        joined_df = join_lookup(with_places_df, self.sellers.read(), ["seller_key"])
        return joined_df.select(*FACT_COLUMNS, "place_key", "seller_key", "ward_name")


def _build_new_dimension_rows(
    offers_df: DataFrame,
    dimension: KeyedTable,
    natural_keys: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Return the members missing from the dimension, with surrogate keys continuing from its current maximum.

    Keys are assigned without moving all rows to a single partition.
    """
    existing_df = dimension.read()
    max_key = existing_df.agg(zeroifnull(F.max(surrogate_key))).first()[0]
    members_df = (
        offers_df.dropna(subset=natural_keys)
        .groupBy(*natural_keys)
        .agg(F.min("list_time").alias("first_day"))
    )
    new_members_df = checkpoint(
        members_df.join(
            existing_df.select(*natural_keys, surrogate_key), list(natural_keys), "left"
        )
        .filter(isnull(surrogate_key))
        .drop(surrogate_key)
    )
    numbered_df = (
        SlicedGroups.of(new_members_df, [], ["first_day", *natural_keys])
        .with_running_total(surrogate_key, lit(1))
        .rows
    )
    return numbered_df.withColumn(surrogate_key, col(surrogate_key) + max_key)
