"""Test ingestion of landed pages into the raw table. All pages are synthetic, including the malformed ones."""

import json
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error, when

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import (
    NAN,
    make_ad,
    make_timestamp,
    day,
    create_df,
    make_listing,
    make_epoch_ms,
    make_page,
)
from tests.stopping import stopped_at
from wardbook.plans.crawl import load, queries, validation
from wardbook.plans.crawl.cleaning import REQUIRED_FIELDS, union_feeds
from wardbook.plans.crawl.pages import extract_ads
from wardbook.schemas import (
    BOOLEAN,
    DOUBLE,
    LISTING_PAGES_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    STRING,
)
from wardbook.sources.tables import ParquetTable


@pytest.fixture
def pages(spark):
    return lambda *rows: create_df(spark, LISTING_PAGES_SCHEMA, list(rows))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        relation = connection.table(table)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def extract_payload_ads(payload: str | None) -> list:
    try:
        ads = json.loads(payload, parse_float=Decimal)["ads"]
    except (ValueError, TypeError, KeyError):
        return []
    return ads if isinstance(ads, list) else []


def cast_value(value, data_type):
    if data_type == STRING:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type == BOOLEAN:
        return {"true": True, "1": True, "false": False, "0": False}.get(
            str(value).lower()
        )
    if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", str(value)):
        return None
    return float(value) if data_type == DOUBLE else int(Decimal(value))


def parse_ads_reference(data_dir: str) -> list[dict]:
    return [
        {
            "page_id": page["page_id"],
            "fetched_at": page["fetched_at"],
            "ad_position": position,
        }
        | {
            field.name: cast_value(ad.get(field.name), field.dataType)
            for field in RAW_LISTINGS_SCHEMA
        }
        for page in read_stored_rows(data_dir, "listing_pages")
        for position, ad in enumerate(extract_payload_ads(page["payload"]), 1)
        if isinstance(ad, dict)
    ]


def clean_ads_reference(ads: list[dict]) -> list[dict]:
    defaults = {
        field.name: {DOUBLE: NAN, BOOLEAN: False}.get(field.dataType)
        for field in RAW_LISTINGS_SCHEMA
    }
    rows = []
    for ad in ads:
        if all(ad[name] is not None for name in REQUIRED_FIELDS):
            row = {
                name: default if ad.get(name) is None else ad[name]
                for name, default in defaults.items()
            }
            try:
                rows.append(
                    row
                    | {
                        "list_time": date(1970, 1, 1)
                        + timedelta(days=ad["list_time"] // 86_400_000)
                    }
                )
            except OverflowError:
                continue
    return rows


def test_ingested_fields_match_reference_parser(spark, any_data):
    assert_rows_equal(
        queries.ingest_pages(spark, any_data),
        map(dict.values, parse_ads_reference(any_data)),
    )


def test_both_feeds_are_cleaned_and_unioned(spark, any_data):
    expected = clean_ads_reference(
        parse_ads_reference(any_data) + read_stored_rows(any_data, "ad_sightings")
    )
    assert_rows_equal(
        queries.combined_raw_feed(spark, any_data), map(dict.values, expected)
    )


def test_load_writes_all_fields_for_days_after_watermark(spark, any_data):
    watermark = max(
        (row["list_time"] for row in read_stored_rows(any_data, "raw_listings")),
        default=date.min,
    )
    expected = [
        row.values()
        for row in clean_ads_reference(parse_ads_reference(any_data))
        if row["list_time"] > watermark
    ]
    assert_rows_equal(queries.raw_load(spark, any_data), expected)


def test_union_of_no_feeds_is_empty_with_raw_columns(spark):
    combined_df = union_feeds(spark, [])
    assert combined_df.isEmpty() and combined_df.columns == RAW_LISTINGS_SCHEMA.names


@pytest.mark.parametrize("neighbour", ["{}", "7"])
def test_duplicate_json_key_uses_last_value_and_nested_keys_are_ignored(
    pages, neighbour
):
    payload = f'{{"ads": [{neighbour}, {{"ad_id": 5, "price": 1, "price": 2, "tour": {{"price": 3, "size": 4}}}}]}}'
    ads_df = extract_ads(pages(make_page(1, payload))).filter("ad_id = 5")
    assert_rows_equal(ads_df.select("ad_position", "price", "size"), [(2, 2.0, None)])


def test_ads_before_watermark_are_filtered_before_casting_other_fields(
    pages, monkeypatch
):
    pages_df = pages(
        make_page(
            1,
            [
                make_ad(list_time=make_epoch_ms(1), price="trap"),
                make_ad(ad_id=2, list_time=make_epoch_ms(2)),
            ],
        )
    )

    def raise_on_sentinel(column):
        return when(column == "trap", raise_error(lit("converted"))).otherwise(1.0)

    monkeypatch.setattr("wardbook.plans.crawl.pages.to_double", raise_on_sentinel)
    assert_rows_equal(
        load.CrawlConfig().ads_from(day(2), pages_df).select("ad_id", "price"),
        [(2, 1.0)],
    )


def test_loads_all_days_when_raw_table_is_empty(pages, raw_table, folder):
    raw = raw_table()
    assert (
        load.load_new_days(
            pages(
                make_page(
                    1,
                    [
                        make_ad(list_time=make_epoch_ms(-400)),
                        make_ad(list_time=make_epoch_ms(2)),
                    ],
                )
            ),
            raw,
            folder,
        )
        is None
    )
    assert_rows_equal(raw.read().select("list_time"), [(day(-400),), (day(2),)])


def test_time_zone_determines_whether_evening_ad_is_after_watermark(
    pages, raw_table, folder
):
    raw = raw_table(make_listing())
    pages_df = pages(make_page(1, [make_ad(ad_id=2, list_time=make_epoch_ms(1, 18))]))
    load.load_new_days(pages_df, raw, folder)
    assert raw.read().count() == 1
    load.load_new_days(pages_df, raw, folder, load.CrawlConfig(zone="Asia/Ho_Chi_Minh"))
    assert_rows_equal(
        raw.read().select("ad_id", "list_time"), [(1, day(1)), (2, day(2))]
    )


def test_old_pages_are_skipped_only_if_they_cannot_contain_watermark_date(
    pages, raw_table, folder
):
    pages_df = pages(
        make_page(
            1,
            [make_ad(ad_id=2, list_time=make_epoch_ms(4, 17))],
            fetched_at=make_timestamp(4, 18),
        ),
        make_page(
            2,
            [make_ad(ad_id=3, list_time=make_epoch_ms(5))],
            fetched_at=make_timestamp(3, 23),
        ),
    )
    config = load.CrawlConfig(zone="Asia/Ho_Chi_Minh", skip_old_pages=True)
    assert_rows_equal(
        load.load_late_ads(
            pages_df, raw_table(make_listing(list_time=day(5))), folder, config
        ).select("ad_id"),
        [(2,)],
    )


def test_load_recovers_after_partial_write_of_last_day(pages, raw_table, folder):
    raw = raw_table(make_listing())
    pages_df = pages(
        make_page(
            1,
            [
                make_ad(ad_id=2, list_time=make_epoch_ms(2)),
                make_ad(ad_id=3, list_time=make_epoch_ms(3), price=None),
            ]
            * 2,
        )
    )
    with stopped_at(
        ParquetTable, "append", part=lambda df: df.filter("ad_id = 3").limit(1)
    ):
        load.load_new_days(pages_df, raw, folder)
    for _ in range(2):
        load.load_new_days(pages_df, raw, folder)
        assert_rows_equal(raw.read().select("ad_id"), [(1,), (2,), (2,), (3,), (3,)])


def test_late_ads_are_appended_once_using_latest_fetch(pages, raw_table, folder):
    raw = raw_table(make_listing())
    pages_df = pages(
        make_page(
            1,
            [make_ad(ad_id=2, price=1), make_ad(ad_id=2, price=2)],
            fetched_at=make_timestamp(9, 1),
        ),
        make_page(
            2,
            [
                make_ad(),
                make_ad(ad_id=2, price=3),
                make_ad(ad_id=3, list_time=make_epoch_ms(2)),
                make_ad(ad_id=4, list_time=make_epoch_ms(0)),
            ],
        ),
        make_page(3, [make_ad(ad_id=None)]),
    )
    with stopped_at(ParquetTable, "append", part=lambda df: df.filter("ad_id = 3")):
        load.load_late_ads(pages_df, raw, folder)
    assert_rows_equal(
        load.load_late_ads(pages_df, raw, folder).select("ad_id", "page_id"), [(2, 1)]
    )
    assert load.load_late_ads(pages_df, raw, folder).isEmpty()
    assert_rows_equal(
        raw.read().select("ad_id", "price"), [(1, 2e9), (2, 2.0), (3, 2e9)]
    )


def test_every_element_is_accepted_or_quarantined_with_raw_json(pages, folder):
    valid_ad = make_ad(price="hỏi sau")
    invalid_ward_ad = make_ad(ward="bảy")
    pages_df = pages(
        make_page(1, [valid_ad, None, invalid_ward_ad]),
        make_page(2, "<html>"),
        make_page(3, []),
    )
    for _ in range(2):
        accepted, quarantined = validation.quarantine_pages(
            pages_df, folder / "verdicts"
        )
    assert [
        (row.ad_position, json.loads(row.json_text))
        for row in accepted.read().collect()
    ] == [(1, valid_ad)]
    json_by_reason = {row.reason: row.json_text for row in quarantined.read().collect()}
    assert quarantined.read().count() == 3
    assert (
        json_by_reason["bad_json"],
        json_by_reason["not_object"],
        json.loads(json_by_reason["missing_ward"]),
    ) == ("<html>", "null", invalid_ward_ad)
