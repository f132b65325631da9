"""Tests for streaming jobs with files arriving between runs, late data and mid-batch failures.

All rows and pages are synthetic, including the truncated page.
"""

import pytest

from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.samples import (
    NAN,
    make_ad,
    make_timestamp,
    day,
    create_df,
    make_listing,
    make_epoch_ms,
    make_page,
    make_sighting,
)
from tests.stopping import list_data_files, stopped_at
from wardbook.plans.lifecycle.prices import PriceAlerts, PriceHistory
from wardbook.plans.lifecycle.spells import SpellHistory
from wardbook.schemas import (
    AD_SIGHTINGS_SCHEMA,
    DISTRICTS_SCHEMA,
    HOUSE_SCHEMA,
    LISTING_PAGES_SCHEMA,
    RAW_LISTINGS_SCHEMA,
)
from wardbook.session import temporary_setting
from wardbook.sources.inputs import input_table
from wardbook.sources.keyed import IDS_PER_RANGE, KeyedTable
from wardbook.sources.tables import ParquetTable
from wardbook.streaming import loads, monitors
from wardbook.streaming.running import (
    build_foreach_batch_writer,
    replay_table_as_stream,
    run_stream,
)


@pytest.fixture
def feeding(spark, folder):
    """Given a schema and a streaming job, build a function that lands rows and runs the job until it has caught up."""

    def make_ingest(schema, job):
        landing = ParquetTable(folder / "landing", schema)

        def ingest(*rows) -> None:
            if rows:
                landing.append(create_df(spark, schema, list(rows)).coalesce(1))
            run_stream(job(landing.read_stream(files_per_batch=1)), folder / "progress")

        return ingest

    return make_ingest


def whole(rows):
    return rows


def test_replay_delivers_each_row_once_across_batches(spark, awkward_data, folder):
    table = input_table(spark, awkward_data, "ad_sightings")
    batches = []
    stream_df = replay_table_as_stream(table, folder / "landing")
    run_stream(
        build_foreach_batch_writer(
            stream_df, lambda batch_df: batches.append(batch_df.collect())
        ),
        folder / "progress",
    )
    assert len(batches) == 3
    assert_rows_equal(sum(batches, []), table.read())


def test_each_page_is_loaded_once_regardless_of_ad_age(feeding, folder):
    raw = loads.streamed_raw_table(folder / "raw")
    ingest = feeding(
        LISTING_PAGES_SCHEMA, lambda pages_df: loads.pages_to_raw(pages_df, raw)
    )
    ingest(
        make_page(1, [make_ad(list_time=make_epoch_ms(5), subject="Bán nhà")]),
        make_page(2, '{"ads": [{'),
    )
    ingest(
        make_page(3, [None, make_ad(list_time=make_epoch_ms(1)), make_ad(ward=None)])
    )
    files_before = list_data_files(raw)
    ingest()
    assert list_data_files(raw) == files_before
    expected = [(1, 1, day(5), "Bán nhà"), (3, 2, day(1), None)]
    assert_rows_equal(
        raw.read().select("page_id", "ad_position", "list_time", "subject"), expected
    )


def test_house_load_is_idempotent_on_batch_retry(feeding, folder):
    house = ParquetTable(folder / "house", HOUSE_SCHEMA, "list_time")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: loads.sightings_to_house(sightings_df, house),
    )
    with stopped_at(ParquetTable, "append", call=2, part=whole):
        ingest(make_sighting(1, make_timestamp(2), ad_id=None, price=None))
    ingest(
        make_sighting(2, make_timestamp(3), ad_id=None, price=NAN),
        make_sighting(3, make_timestamp(3)),
    )
    assert_rows_equal(house.read().select("ad_id", "price"), [(None, NAN), (1, 2.0)])


def test_late_rows_update_earlier_day_without_double_counting_on_retry(feeding, folder):
    analysis = loads.streamed_analysis_table(folder / "analysis")
    ingest = feeding(
        RAW_LISTINGS_SCHEMA, lambda raw_df: loads.raw_to_analysis(raw_df, analysis)
    )
    ingest(make_listing(price=1e9), make_listing(list_time=day(90)))
    with stopped_at(KeyedTable, "upsert", part=whole):
        ingest(make_listing(price=1.01e9))
    ingest()
    expected = [(day(1), 1.01, 2), (day(90), 2.0, 1)]
    assert_rows_equal(
        analysis.read().select("list_time", "average_price", "number_list"), expected
    )


def test_late_sighting_updates_only_first_seen(feeding, folder):
    states = monitors.latest_state_table(folder / "states")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: monitors.track_latest_states(sightings_df, states),
    )
    with stopped_at(KeyedTable, "upsert"):
        ingest(make_sighting(1, make_timestamp(30), state="sold", price=None))
    ingest(make_sighting(2, make_timestamp(1)))
    assert_rows_equal(
        states.read().select("first_seen", "last_seen", "state", "price"),
        [(make_timestamp(1), make_timestamp(30), "sold", None)],
    )


def test_state_batch_writes_one_file_per_partition(feeding, folder):
    states = monitors.latest_state_table(folder / "states")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: monitors.track_latest_states(sightings_df, states),
    )
    ad_ids = [
        partition * IDS_PER_RANGE + offset
        for partition in range(3)
        for offset in range(40)
    ]
    for batch in (1, 2):
        ingest(
            *[
                make_sighting(2 * ad_id + batch, make_timestamp(batch), ad_id=ad_id)
                for ad_id in ad_ids
            ]
        )
        assert len(list_data_files(states)) == 3 * batch
    assert_rows_equal(
        states.read().select("ad_id", "first_seen", "last_seen"),
        [(ad_id, make_timestamp(1), make_timestamp(2)) for ad_id in ad_ids],
    )


def test_large_state_partition_is_written_by_multiple_tasks(spark, feeding, folder):
    states = monitors.latest_state_table(folder / "states")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: monitors.track_latest_states(sightings_df, states),
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"
    ):
        ingest(*[make_sighting(i, make_timestamp(1), ad_id=i) for i in range(4000)])
    assert len(list_data_files(states)) > 1 and states.read().count() == 4000


def test_state_tracking_handles_nulls_duplicates_and_batch_without_ad_ids(
    feeding, folder
):
    states = monitors.latest_state_table(folder / "states")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: monitors.track_latest_states(sightings_df, states),
    )
    latest = make_sighting(3, make_timestamp(2), state=None, ward=None, price=NAN)
    ingest(make_sighting(1, make_timestamp(1), ad_id=None))
    assert states.read().isEmpty()
    ingest(latest, latest, make_sighting(4, make_timestamp(1), ad_id=-1, state=""))
    ingest(latest, make_sighting(2, make_timestamp(2)))
    expected = [(1, 3, None, None, NAN), (-1, 4, "", 7, 2e9)]
    assert_rows_equal(
        states.read().select("ad_id", "sighting_id", "state", "ward", "price"), expected
    )


def test_late_sightings_insert_update_and_delete_alerts(feeding, folder):
    history = PriceAlerts.in_folder(folder / "history")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: build_foreach_batch_writer(sightings_df, history.load),
    )

    def make_sightings(prices: dict[int, float]) -> list[dict]:
        return [
            make_sighting(day_number, make_timestamp(day_number), price=price)
            for day_number, price in prices.items()
        ]

    ingest(*make_sightings({2: 100.0, 4: 95.0, 6: 80.0, 8: 79.0}))
    assert_rows_equal(
        history.alerts.read().select("sighting_id", "previous_price"),
        [(4, 100.0), (6, 95.0)],
    )
    with stopped_at(KeyedTable, "replace"):
        ingest(*make_sightings({3: 96.0, 5: 200.0, 7: 90.0}))
    ingest()
    assert_rows_equal(
        history.alerts.read().select("sighting_id", "previous_price"),
        [(6, 200.0), (8, 90.0)],
    )


def test_late_sighting_merges_two_sessions(feeding, folder):
    history = SpellHistory.in_folder(folder / "history")
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: build_foreach_batch_writer(sightings_df, history.load),
    )
    ingest(
        make_sighting(1, make_timestamp(1)),
        make_sighting(2, make_timestamp(15)),
        make_sighting(3, make_timestamp(22, 0.001)),
    )
    assert history.spells.read().count() == 3
    with stopped_at(KeyedTable, "replace"):
        ingest(make_sighting(4, make_timestamp(8)), make_sighting(1, make_timestamp(1)))
    ingest()
    expected = [
        (make_timestamp(1), make_timestamp(15), 3),
        (make_timestamp(22, 0.001), make_timestamp(22, 0.001), 1),
    ]
    assert_rows_equal(
        history.spells.read().select("first_seen", "last_seen", "sightings"), expected
    )


@pytest.mark.parametrize("kind", [PriceHistory, PriceAlerts, SpellHistory])
def test_in_order_batch_skips_old_log_days_and_unaffected_partitions(
    spark, folder, tmp_path, kind
):
    history = kind.in_folder(folder)
    other_partition_row = make_sighting(3, make_timestamp(1), ad_id=IDS_PER_RANGE)
    history.load(
        create_df(
            spark,
            AD_SIGHTINGS_SCHEMA,
            [
                make_sighting(1, make_timestamp(1)),
                make_sighting(2, make_timestamp(2)),
                other_partition_row,
            ],
        )
    )
    corrupt_files = [
        *tmp_path.glob("sightings/*/*.parquet"),
        *tmp_path.glob("*/*/part=1/*.parquet"),
    ]
    for file in corrupt_files:
        file.write_text("corrupted on purpose for the test")
    history.load(
        create_df(
            spark,
            AD_SIGHTINGS_SCHEMA,
            [
                make_sighting(4, make_timestamp(3), price=1e9),
                make_sighting(5, make_timestamp(3), ad_id=2),
            ],
        )
    )
    assert (
        len(corrupt_files) == 3
        and len(list(tmp_path.glob("*/*/part=1/*.parquet"))) == 1
    )


def test_in_order_incremental_loads_match_reference_sql(spark, awkward_data, folder):
    sightings_df = input_table(spark, awkward_data, "ad_sightings").read()
    price_alerts = PriceAlerts.in_folder(folder / "drops")
    sessions = SpellHistory.in_folder(folder / "spells")
    for start, end in [(-30, -8), (-8, -5), (-5, 30)]:
        for history in (price_alerts, sessions):
            history.load(
                sightings_df.filter(
                    f"fetched_at >= '{make_timestamp(start)}' AND fetched_at < '{make_timestamp(end)}'"
                )
            )
    assert_matches_reference_sql(
        price_alerts.alerts.read(), "price_drops", awkward_data
    )
    assert_matches_reference_sql(
        price_alerts.history.read(), "price_periods", awkward_data
    )
    assert_matches_reference_sql(sessions.read(), "market_spells", awkward_data)


def test_windows_count_late_and_redelivered_sightings_once(feeding, folder, stored):
    districts = stored(
        "districts", DISTRICTS_SCHEMA, [{"area_v2": 102, "area_name": "Quận Hai"}]
    )
    activity = monitors.DistrictActivity.in_folder(folder / "activity", districts)
    ingest = feeding(
        AD_SIGHTINGS_SCHEMA,
        lambda sightings_df: build_foreach_batch_writer(sightings_df, activity.load),
    )
    ingest(make_sighting(1, make_timestamp(2, 6)))
    with stopped_at(KeyedTable, "upsert"):
        ingest(
            make_sighting(1, make_timestamp(2, 6)),
            make_sighting(2, make_timestamp(2, 5), ward=None),
        )
    ingest()
    shared_windows = [
        (make_timestamp(2, hours), "Quận Hai", 2, 1, 1) for hours in (-12, -6, 0)
    ]
    expected = [
        (make_timestamp(2, -18), "Quận Hai", 1, 1, 1),
        *shared_windows,
        (make_timestamp(2, 6), "Quận Hai", 1, 1, 0),
    ]
    assert_rows_equal(activity.windows.read().drop("area_v2"), expected)
