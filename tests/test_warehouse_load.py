"""Tests for the warehouse jobs: output, preservation of existing data and failure recovery."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_rows_equal
from tests.samples import NAN, make_analysis_row, day, create_df, make_listing
from tests.stopping import list_data_files, stopped_at
from wardbook.plans.warehouse import queries, upkeep
from wardbook.plans.warehouse.analysis import compute_daily_averages
from wardbook.plans.warehouse.cleaning import LoadConfig, clean_listings
from wardbook.plans.warehouse.star import StarSchema
from wardbook.schemas import (
    ANALYSIS_HISTORY_SCHEMA,
    HOUSE_SCHEMA,
    HOUSE_ANALYSIS_SCHEMA,
    LISTING_PAGES_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    WARD_INFO_SCHEMA,
    WAREHOUSE_LOADS_SCHEMA,
)
from wardbook.sources.database import DatabaseTable, in_memory_database_options
from wardbook.sources.tables import ParquetTable


@pytest.fixture
def listings(spark):
    return lambda *rows: create_df(spark, RAW_LISTINGS_SCHEMA, list(rows))


@pytest.fixture
def loads_table(stored):
    return lambda *records: stored("loads", WAREHOUSE_LOADS_SCHEMA, records)


def make_listings_for_days(*day_numbers: int, **fields) -> list[dict]:
    return [
        make_listing(list_time=day(day_number), **fields) for day_number in day_numbers
    ]


def counts(analysis) -> list[tuple]:
    return sorted(
        (row.list_time.day, row.number_list) for row in analysis.read().collect()
    )


def test_cleaning_drops_nan_coordinates_and_optionally_null_coordinates(listings):
    raw_df = listings(
        make_listing(),
        make_listing(ad_id=2, latitude=NAN),
        make_listing(ad_id=3, longitude=None),
    )
    assert_rows_equal(
        clean_listings(raw_df).select("ad_id", "sources"),
        [(1, "portal"), (3, "portal")],
    )
    strict_config = LoadConfig(source="other", drop_null_coordinates=True)
    assert_rows_equal(
        clean_listings(raw_df, strict_config).select("ad_id", "sources"), [(1, "other")]
    )


def test_cleaning_zero_fills_only_nan_rooms_for_land_and_premises(listings):
    cases = [
        (1030, NAN, 0.0),
        (1040, NAN, 0.0),
        (1040, None, None),
        (1040, 3.0, 3.0),
        (1020, NAN, NAN),
    ]
    raw_df = listings(
        *[make_listing(category=category, rooms=rooms) for category, rooms, _ in cases]
    )
    assert_rows_equal(
        clean_listings(raw_df).select("category", "rooms"),
        [(category, rooms) for category, _, rooms in cases],
    )


def test_values_are_rounded_before_and_after_averaging(listings):
    cleaned_df = clean_listings(
        listings(
            make_listing(price=1_004_500_000.0, size=1.005),
            make_listing(price=1.005e9, size=1.0),
        )
    )
    assert_rows_equal(
        compute_daily_averages(cleaned_df).select("average_price", "average_size"),
        [(1.01, 1.01)],
    )


def test_averages_include_duplicates_unless_configured_otherwise(listings):
    cleaned_df = clean_listings(
        listings(
            make_listing(price=1e9),
            make_listing(price=1e9),
            make_listing(ad_id=None, price=4e9),
        )
    )
    for config, expected in [
        (LoadConfig(), (2.0, 2)),
        (LoadConfig(average_repeats=False), (2.5, 1)),
    ]:
        assert_rows_equal(
            compute_daily_averages(cleaned_df, config).select(
                "average_price", "number_list"
            ),
            [expected],
        )


def test_audit_classifies_discrepancies_and_repair_rewrites_only_affected_days(
    raw_table, stored
):
    raw = raw_table(
        *make_listings_for_days(1, 2, 3, 7), *make_listings_for_days(4, 6, price=NAN)
    )
    existing_rows = [
        make_analysis_row(list_time=day(day_number)) for day_number in (1, 3, 3, 5)
    ]
    existing_rows += [
        make_analysis_row(list_time=day(4), average_price=None),
        make_analysis_row(list_time=day(6), average_price=NAN),
    ]
    analysis = stored("analysis", HOUSE_ANALYSIS_SCHEMA, existing_rows, "list_time")
    discrepancies = [
        (day(2), 1, 0, 0, 0),
        (day(5), 0, 1, 0, 0),
        (day(4), 0, 0, 1, 0),
        (day(3), 0, 0, 0, 1),
    ]
    assert_rows_equal(upkeep.audit_days(raw, analysis), discrepancies)

    files_before = list_data_files(analysis)
    with stopped_at(
        ParquetTable, "replace_days", part=lambda df: df.filter(df.list_time == day(2))
    ):
        upkeep.repair_days(raw, analysis)
    assert [upkeep.repair_days(raw, analysis) for _ in range(2)] == [
        [day(3), day(4), day(5)],
        [],
    ]
    assert counts(analysis) == [(1, 1), (2, 1), (3, 1), (4, 1), (6, 1)]
    assert sorted(
        file.parent.name[-2:] for file in files_before & list_data_files(analysis)
    ) == ["01", "06"]


def test_surrogate_keys_follow_first_seen_order_and_are_stable_across_retries(
    spark, raw_table, folder
):
    raw = raw_table(
        *make_listings_for_days(1, ward=9, account_id=50),
        *make_listings_for_days(2, ward=8),
        *make_listings_for_days(2, 2, ward=7, account_id=4),
    )
    star = StarSchema.in_folder(folder / "star")
    ward_info_df = create_df(spark, WARD_INFO_SCHEMA, [])
    star.load(raw, ward_info_df, until=day(1))
    with stopped_at(ParquetTable, "replace_days"):
        star.load(raw, ward_info_df)
    for _ in range(2):
        star.load(raw, ward_info_df)
    expected = [(9, 1, 50, 1), (7, 2, 4, 2), (8, 3, None, 0)]
    assert_rows_equal(
        star.read().select("ward", "place_key", "account_id", "seller_key"), expected
    )


def test_compaction_is_resumable_and_idempotent(raw_table, folder):
    sizes = [NAN, NAN, None, None, 0.0, -0.0]
    raw = raw_table(
        *[make_listing(size=size) for size in sizes],
        *make_listings_for_days(2, body="a"),
        *make_listings_for_days(2, body="A"),
    )
    compacted, recompacted = (
        ParquetTable(folder / name, RAW_LISTINGS_SCHEMA, "list_time")
        for name in ("once", "twice")
    )
    with stopped_at(
        ParquetTable, "replace_days", part=lambda df: df.filter(df.list_time == day(1))
    ):
        upkeep.compact_raw(raw, compacted)
    assert_rows_equal(
        upkeep.compact_raw(raw, compacted), [(day(1), 6, 3, 1), (day(2), 2, 2, 1)]
    )
    assert_rows_equal(
        upkeep.compact_raw(compacted, recompacted),
        [(day(1), 3, 3, 1), (day(2), 2, 2, 1)],
    )


def test_compaction_preserves_near_duplicates_and_column_order(
    spark, raw_table, folder
):
    texts = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", None),
        (None, "a"),
        (None, "a "),
    ]
    distinct_rows = [
        make_listing(ad_id=ad_id, subject=subject, body=body)
        for ad_id in (1, None)
        for subject, body in texts
    ]
    compacted = ParquetTable(folder / "compacted", RAW_LISTINGS_SCHEMA, "list_time")
    assert_rows_equal(
        upkeep.compact_raw(raw_table(*distinct_rows, *distinct_rows), compacted),
        [(day(1), 24, 12, 1)],
    )
    assert_rows_equal(
        compacted.read(), create_df(spark, RAW_LISTINGS_SCHEMA, distinct_rows)
    )
    [file] = list_data_files(compacted)
    assert spark.read.parquet(str(file)).columns == [
        name for name in RAW_LISTINGS_SCHEMA.names if name != "list_time"
    ]


@pytest.mark.parametrize("store", ["files", "database"])
def test_write_task_retry_does_not_duplicate_rows(spark, folder, listings, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    house = {
        "files": lambda: ParquetTable(folder / "house", HOUSE_SCHEMA),
        "database": lambda: DatabaseTable(
            spark,
            HOUSE_SCHEMA,
            "house",
            in_memory_database_options(spark) | {"batchsize": "2"},
        ),
    }[store]()
    cleaned_df = clean_listings(listings(*make_listings_for_days(*range(20)))).coalesce(
        1
    )
    house.append(cleaned_df.mapInArrow(fail_first_attempt, cleaned_df.schema))
    assert_rows_equal(house.read(), cleaned_df)
