"""Test the jobs that upsert into keyed tables and quarantine invalid rows."""

import pytest

from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.samples import (
    NAN,
    make_timestamp,
    day,
    create_df,
    make_listing,
    make_epoch_ms,
    nfd,
    make_sighting,
)
from tests.stopping import stopped_at
from wardbook.plans.lifecycle import current
from wardbook.plans.lifecycle.prices import PriceHistory
from wardbook.plans.quality import rules, wards
from wardbook.schemas import (
    AD_SIGHTINGS_SCHEMA,
    DISTRICTS_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    WARD_INFO_SCHEMA,
)
from wardbook.sources.folders import Folder
from wardbook.sources.inputs import read_input
from wardbook.sources.tables import ParquetTable


def test_upsert_is_atomic_and_idempotent(spark, folder):
    raw_df = create_df(
        spark,
        RAW_LISTINGS_SCHEMA,
        [make_listing(ad_id=ad_id, list_time=day(5)) for ad_id in (1, 2)],
    )
    sightings = [
        make_sighting(
            1, make_timestamp(9), ad_id=1, list_time=make_epoch_ms(5), price=NAN
        ),
        make_sighting(
            2, make_timestamp(9), ad_id=2, list_time=make_epoch_ms(4), price=1e9
        ),
        make_sighting(
            3, make_timestamp(9), ad_id=3, list_time=make_epoch_ms(1), price=3e9
        ),
    ]

    def run_upsert() -> None:
        current.upsert_sightings(
            create_df(spark, AD_SIGHTINGS_SCHEMA, sightings),
            current.get_or_create_current_table(folder, raw_df),
        )

    def read_current_table():
        return (
            current.get_or_create_current_table(folder, raw_df)
            .read()
            .select("ad_id", "price", "merge_action")
        )

    initial_rows = read_current_table().collect()
    with stopped_at(Folder, "write_text"):
        run_upsert()
    assert_rows_equal(read_current_table(), initial_rows)
    for _ in range(2):
        run_upsert()
        assert_rows_equal(
            read_current_table(),
            [(1, None, "updated"), (2, 2e9, "kept"), (3, 3e9, "inserted")],
        )


@pytest.mark.parametrize(
    "cut", ["pmod(hash(sighting_id), 3)", "2 - least(day(fetched_at) div 8, 2)"]
)
def test_price_history_is_independent_of_batching(spark, awkward_data, folder, cut):
    history = PriceHistory.in_folder(folder)
    sightings_df = read_input(spark, awkward_data, "ad_sightings")
    for batch_id in (0, 1, 2, 1):
        history.load(sightings_df.filter(f"{cut} = {batch_id}"))
    assert_matches_reference_sql(history.read(), "price_periods", awkward_data)


def test_repeated_ward_merge_preserves_names_and_adds_no_rows(spark, folder):
    existing_wards = [
        {"area_v2": 102, "ward": 7, "ward_name": "Bảy"},
        {"area_v2": 102, "ward": 8, "ward_name": " "},
    ]
    observed_names = [(7, "Khác"), (8, "Tám"), (8, nfd(" Tám")), (8, "Ba"), (9, None)]
    raw_df = create_df(
        spark,
        RAW_LISTINGS_SCHEMA,
        [make_listing(ward=ward, ward_name=name) for ward, name in observed_names],
    )
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        location_table = wards.get_or_create_location_table(
            folder, create_df(spark, WARD_INFO_SCHEMA, existing_wards)
        )
        assert_rows_equal(
            wards.merge_observed_wards(raw_df, location_table).select(
                "ward", "merge_action"
            ),
            enumerate(expected_actions, 7),
        )
        assert_rows_equal(
            location_table.read().select("ward", "ward_name"),
            [(7, "Bảy"), (8, "Tám"), (9, None)],
        )


def test_quarantine_stores_full_row_with_all_violated_rules(spark, folder):
    invalid_row = make_listing(ad_id=None, size=0.0, ward=8, subject="Bán nhà")
    quarantine_table = ParquetTable(folder, rules.INVALID_ROWS_SCHEMA)
    rules.quarantine_invalid_rows(
        create_df(
            spark, RAW_LISTINGS_SCHEMA, [make_listing(), invalid_row, invalid_row]
        ),
        create_df(spark, WARD_INFO_SCHEMA, [{"area_v2": 102, "ward": 7}] * 2),
        create_df(spark, DISTRICTS_SCHEMA, [{"area_v2": 102}]),
        quarantine_table,
    )
    expected = ("Bán nhà", ["no_ad_id", "bad_size", "unknown_ward"])
    assert_rows_equal(
        quarantine_table.read().select("subject", "broken_rules"), [expected] * 2
    )
