"""Asking price history per ad with validity periods (SCD Type 2), and price drop alerts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from wardbook.functions.numbers import is_positive
from wardbook.operators.ordering import OrderedGroups
from wardbook.plans.lifecycle.timeline import (
    SIGHTING_ORDER,
    Revision,
    IntervalSpec,
    sighting_sort_key,
    sighting_log_table,
    build_timelines,
)
from wardbook.schemas import BOOLEAN, DOUBLE, INT, LONG, UTC_TIMESTAMP, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.keyed import KeyedTable, ad_range_partition
from wardbook.sources.tables import ParquetTable

PRICE_PERIODS_SCHEMA = build_schema(
    ad_id=LONG,
    version_no=INT,
    price=DOUBLE,
    valid_from=UTC_TIMESTAMP,
    valid_to=UTC_TIMESTAMP,
    is_current=BOOLEAN,
    sightings=LONG,
)
# Adds the state that incremental loads resume from. The last sighting is set only on an ad's current period.
STORED_PERIODS_SCHEMA = build_schema(
    PRICE_PERIODS_SCHEMA,
    first_sighting_id=LONG,
    last_seen=UTC_TIMESTAMP,
    last_sighting_id=LONG,
)
PRICE_DROPS_SCHEMA = build_schema(
    sighting_id=LONG,
    ad_id=LONG,
    fetched_at=UTC_TIMESTAMP,
    previous_price=DOUBLE,
    price=DOUBLE,
    drop_share=DOUBLE,
)
# Alert on a drop of at least 1/N of the previous price. An integer divisor avoids rounding errors at exactly 5%.
DROP_THRESHOLD_DIVISOR = 20


def build_price_sequences(sightings: DataFrame) -> OrderedGroups:
    """Order each ad's sightings and add ``previous_price``. Expects deduplicated sightings with valid prices."""
    return build_timelines(sightings).with_previous("previous_price", "price")


def price_periods(sequences: OrderedGroups) -> DataFrame:
    """Return one row per run of consecutive sightings at the same price, numbered from 1 within each ad."""
    is_run_start = ~col("price").eqNullSafe(col("previous_price"))
    numbered = sequences.with_running_total("run", is_run_start.cast("int")).rows

    # The first sighting of a run is also assigned to the previous run, to set that run's ``valid_to``.
    run = col("run")
    is_in_run = col("run") == col("version_no")
    affected_runs = when(is_run_start & (run > 1), array(run - 1, run)).otherwise(
        array(run)
    )

    def get_first_value(name: str) -> Column:
        return F.max(when(is_in_run & is_run_start, col(name)))

    valid_to = F.max(when(~is_in_run, col("fetched_at")))
    last_sighting = when(valid_to.isNull(), F.max(sighting_sort_key(*SIGHTING_ORDER)))
    return (
        numbered.withColumn("version_no", explode(affected_runs))
        .groupBy("ad_id", "version_no")
        .agg(
            get_first_value("price").alias("price"),
            get_first_value("fetched_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.sum(when(is_in_run, coalesce("summary.sightings", lit(1)))).alias(
                "sightings"
            ),
            get_first_value("sighting_id").alias("first_sighting_id"),
            last_sighting["time"].alias("last_seen"),
            last_sighting["sighting_id"].alias("last_sighting_id"),
        )
    )


def price_drops(sequences: OrderedGroups) -> DataFrame:
    """Return the sightings priced at least 5% below the ad's previous sighting."""
    price = col("price")
    previous = col("previous_price")
    drops = sequences.rows.filter(
        (price < previous)
        & (DROP_THRESHOLD_DIVISOR * price <= (DROP_THRESHOLD_DIVISOR - 1) * previous)
    )
    return drops.withColumn("drop_share", (previous - price) / previous).select(
        *PRICE_DROPS_SCHEMA.names
    )


@dataclass(frozen=True)
class PriceHistory:
    """Incrementally maintained price periods. The result doesn't depend on how the feed is batched."""

    log: ParquetTable
    periods: KeyedTable

    @classmethod
    def in_folder(cls, folder: Folder) -> "PriceHistory":
        periods = KeyedTable(
            folder / "periods",
            STORED_PERIODS_SCHEMA,
            ["ad_id", "version_no"],
            ad_range_partition(),
        )
        return cls(sighting_log_table(folder / "sightings", "price"), periods)

    def read(self) -> DataFrame:
        return self.periods.read().select(*PRICE_PERIODS_SCHEMA.names)

    def load(self, sightings: DataFrame) -> None:
        """Merge a batch of sightings. A late-arriving sighting may split a period and renumber later ones."""
        self.store(self.revise(sightings))

    def revise(self, sightings: DataFrame) -> Revision:
        spec = IntervalSpec(
            start=sighting_sort_key("valid_from", "first_sighting_id"),
            is_disturbed=sighting_sort_key("last_seen", "last_sighting_id")
            >= col("arrival"),
            as_sighting={
                "fetched_at": "valid_from",
                "sighting_id": "first_sighting_id",
                "price": "price",
            },
        )
        return Revision.begin(
            _filter_priced_sightings(sightings), self.log, self.periods, spec
        )

    def store(self, revision: Revision) -> None:
        rebuilt = revision.points.attach(
            price_periods(build_price_sequences(revision.sightings))
        )
        version_no = col("version_no") + coalesce("reopened.version_no", lit(1)) - 1
        self.periods.replace(
            revision.stretches, rebuilt.withColumn("version_no", version_no.cast("int"))
        )


@dataclass(frozen=True)
class PriceAlerts:
    """Incrementally maintained price drop alerts. The result doesn't depend on how the feed is batched."""

    history: PriceHistory
    alerts: KeyedTable

    @classmethod
    def in_folder(cls, folder: Folder) -> "PriceAlerts":
        alerts = KeyedTable(
            folder / "alerts",
            PRICE_DROPS_SCHEMA,
            ["ad_id", *SIGHTING_ORDER],
            ad_range_partition(),
        )
        return cls(PriceHistory.in_folder(folder), alerts)

    def load(self, sightings: DataFrame) -> None:
        """Compare new sightings with the price history. A late-arriving sighting may add, update or delete alerts.

        The history is written last, so retrying an interrupted load produces the same alerts.
        """
        revision = self.history.revise(sightings)
        is_after_resume = sighting_sort_key(*SIGHTING_ORDER) > col("resume")
        stored = self.alerts.read(
            lambda df: revision.points.attach(df).filter(is_after_resume),
            revision.parts,
        )
        self.alerts.replace(
            stored, price_drops(build_price_sequences(revision.sightings))
        )
        self.history.store(revision)


def _filter_priced_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.filter(isnotnull("ad_id") & is_positive("price"))
