"""Sessionisation of each ad's sightings into spells: periods on the market without a long gap between sightings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from wardbook.functions.numbers import is_positive
from wardbook.plans.lifecycle.timeline import (
    SIGHTING_ORDER,
    Revision,
    IntervalSpec,
    sighting_sort_key,
    sighting_log_table,
    build_timelines,
)
from wardbook.schemas import DOUBLE, LONG, UTC_TIMESTAMP, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable, ad_range_partition
from wardbook.sources.tables import ParquetTable

SPELLS_SCHEMA = build_schema(
    ad_id=LONG,
    first_seen=UTC_TIMESTAMP,
    last_seen=UTC_TIMESTAMP,
    sightings=LONG,
    postings=LONG,
    last_price=DOUBLE,
)
# Adds the state that incremental loads resume from.
STORED_SPELLS_SCHEMA = build_schema(
    SPELLS_SCHEMA, last_sighting_id=LONG, last_posting=LONG
)
# A longer gap between two sightings starts a new spell.
MAX_GAP_DAYS = 7


def market_spells(sightings: DataFrame) -> DataFrame:
    """Group distinct ``sightings`` into spells. A row with a ``summary`` represents that spell as its last sighting."""
    exceeds_max_gap = col("fetched_at") > col("seen_before") + make_dt_interval(
        lit(MAX_GAP_DAYS)
    )
    numbered = (
        build_timelines(sightings)
        .with_previous("seen_before", "fetched_at")
        .with_running_total("spell", when(exceeds_max_gap, 1).otherwise(0))
    )
    last_priced = F.max(when(is_positive("price"), struct(*SIGHTING_ORDER, "price")))
    spells = numbered.rows.groupBy("ad_id", "spell").agg(
        F.min(coalesce("summary.first_seen", "fetched_at")).alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.sum(coalesce("summary.sightings", lit(1))).alias("sightings"),
        (
            count_distinct("list_time")
            + greatest(F.max("summary.postings") - 1, lit(0))
        ).alias("postings"),
        last_priced["price"].alias("last_price"),
        F.max(sighting_sort_key(*SIGHTING_ORDER))["sighting_id"].alias(
            "last_sighting_id"
        ),
        F.max("list_time").alias("last_posting"),
    )
    return spells.drop("spell")


@dataclass(frozen=True)
class SpellHistory:
    """Incrementally maintained spells. The result doesn't depend on how the feed is batched."""

    log: ParquetTable
    spells: KeyedTable

    @classmethod
    def in_folder(cls, folder: Folder) -> "SpellHistory":
        return cls(
            sighting_log_table(folder / "sightings", "list_time", "price"),
            KeyedTable(
                folder / "spells",
                STORED_SPELLS_SCHEMA,
                ["ad_id", "first_seen"],
                ad_range_partition(),
            ),
        )

    def read(self) -> DataFrame:
        return self.spells.read().select(*SPELLS_SCHEMA.names)

    def load(self, sightings: DataFrame) -> None:
        """Merge a batch of sightings. A late-arriving sighting may move a spell's start or merge two spells."""
        has_late_sighting = sighting_sort_key("last_seen", "last_sighting_id") >= col(
            "arrival"
        )
        # A posting older than the spell's latest needs a replay: only the log shows whether it was already counted.
        has_older_posting = col("least.list_time") < col("last_posting")
        last_sighting = {"fetched_at": "last_seen", "sighting_id": "last_sighting_id"}
        spec = IntervalSpec(
            start=sighting_sort_key("first_seen"),
            is_disturbed=has_late_sighting | has_older_posting,
            as_sighting=last_sighting
            | {"list_time": "last_posting", "price": "last_price"},
        )
        revision = Revision.begin(
            sightings.dropna(subset="ad_id"), self.log, self.spells, spec
        )
        self.spells.replace(revision.stretches, market_spells(revision.sightings))
