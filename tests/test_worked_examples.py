"""Boundary tests for the reports, using small synthetic inputs and hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import (
    NAN,
    make_ad,
    make_timestamp,
    day,
    make_listing,
    make_epoch_ms,
    nfd,
    make_page,
    make_sighting,
    write_tables,
)
from wardbook.plans.crawl import queries as crawl
from wardbook.plans.lifecycle import queries as lifecycle
from wardbook.plans.market import queries as market
from wardbook.plans.places import queries as places
from wardbook.plans.quality import queries as quality
from wardbook.plans.warehouse import queries as warehouse

MARCH = date(2024, 3, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables and selects the named columns."""
    return lambda query, columns, **tables: query(
        spark, write_tables(tmp_path, **tables)
    ).select(*columns.split())


def ads(start_id: int, count: int) -> list[dict]:
    return [{"ad_id": ad_id} for ad_id in range(start_id, start_id + count)]


def make_priced_listings(*unit_prices: float, **fields) -> list[dict]:
    """Build one listing of 100 square metres for each unit price."""
    return [
        make_listing(ad_id=i, price=price * 1e8, size=100.0) | fields
        for i, price in enumerate(unit_prices)
    ]


def make_district(code: int) -> dict:
    return {
        "area_v2": code,
        "area_name": f"Quận {code}",
        "region_v2": 100,
        "region_name": "Tỉnh",
    }


def make_ward_centre(ward: int, latitude: float) -> dict:
    return {
        "area_v2": 102,
        "ward": ward,
        "centre_latitude": latitude,
        "centre_longitude": 106.5,
    }


def test_crawl_is_complete_when_total_or_cap_is_reached(report):
    pages = [
        make_page(1, ads(0, 200), 900),
        make_page(2, [], 0, crawl_id=2),
        make_page(3, ads(0, 5), crawl_id=3),
    ]
    pages += [
        make_page(4, ads(0, 2) * 2, 3, crawl_id=4),
        make_page(5, "<html>", crawl_id=4, page_no=3),
    ]
    result_df = report(
        crawl.crawl_completeness,
        "crawl_id missing_pages distinct_ads is_complete",
        listing_pages=pages,
    )
    assert_rows_equal(
        result_df,
        [(1, 0, 200, True), (2, 0, 0, True), (3, 0, 5, False), (4, 2, 2, False)],
    )


def test_refetch_plan_lists_requests_and_reasons_for_incomplete_crawls(report):
    contents = {
        1: ads(0, 20),
        2: ads(19, 20),
        3: ads(40, 19),
        4: [],
        5: "<html>",
        7: ads(120, 5),
    }
    pages = [
        make_page(page_no, content, 125, page_no=page_no)
        for page_no, content in contents.items()
    ]
    pages += [
        make_page(10, ads(0, 21), 21, area_v2=103),
        make_page(11, "", area_v2=103, page_no=2),
    ]
    pages += [
        make_page(20 + i, ads(20 * i, 20), area_v2=104, page_no=i + 1)
        for i in range(10)
    ]
    districts = [make_district(code) for code in (102, 103, 104, 105)]
    result_df = report(
        crawl.crawl_refetch_plan,
        "area_v2 page_offset reason",
        listing_pages=pages,
        districts=districts,
    )
    reasons = {
        20: "overlapping",
        40: "short",
        60: "empty",
        80: "broken",
        100: "not_fetched",
    }
    never_crawled = [(105, offset, "never_crawled") for offset in range(0, 200, 20)]
    assert_rows_equal(
        result_df,
        [
            *[(102, *request) for request in reasons.items()],
            (104, 0, "no_total"),
            *never_crawled,
        ],
    )


def test_crawl_stops_after_including_full_page_that_exceeds_cap(report):
    pages = [make_page(i, ads(150 * i, 150), 900, page_no=i + 1) for i in range(3)]
    assert_rows_equal(
        report(crawl.crawl_stop_rule, "row_no ad_id", listing_pages=pages),
        [(i + 1, i) for i in range(300)],
    )


def test_payload_cannot_escape_its_json_wrapper(report):
    valid_json = json.dumps({"ads": [make_ad()]})
    suffixes = [
        '],"x":[0',
        '],"closed":true} <html>',
        f'],"values":[{valid_json}',
        f",{valid_json}",
        "]}",
    ]
    pages = [
        make_page(i, valid_json + suffix) for i, suffix in enumerate(["", *suffixes])
    ]
    assert_rows_equal(
        report(crawl.page_quarantine, "reason", listing_pages=pages),
        [("bad_json",)] * len(suffixes),
    )
    assert_rows_equal(
        report(crawl.ingest_pages, "page_id", listing_pages=pages), [(0,)]
    )


def test_21st_ad_starts_page_two_and_201st_exceeds_cap(report):
    raw = [make_listing(ad_id=ad_id) for ad_id in range(1, 202)]
    result_df = report(
        crawl.district_pagination,
        "ad_id page_no page_offset within_cap",
        raw_listings=raw,
    )
    expected = [
        (20, 1, 0, True),
        (21, 2, 20, True),
        (200, 10, 180, True),
        (201, 11, 200, False),
    ]
    assert_rows_equal(result_df.filter("ad_id IN (20, 21, 200, 201)"), expected)


def test_directory_counts_include_empty_stale_and_unlisted_districts(report):
    raw = [
        make_listing(),
        make_listing(),
        make_listing(area_v2=104, ad_id=None, list_time=day(4)),
    ]
    columns = "area_v2 in_directory row_count ads days_behind"
    result_df = report(
        crawl.district_directory_counts,
        columns,
        raw_listings=raw,
        districts=[make_district(102), make_district(103)],
    )
    assert_rows_equal(
        result_df,
        [(102, True, 2, 1, 3), (103, True, 0, 0, None), (104, False, 1, 0, 0)],
    )


def test_strict_watermark_misses_postings_on_last_loaded_day_but_not_later(report):
    postings = [
        (1, make_epoch_ms(2)),
        (1, make_epoch_ms(1)),
        (2, make_epoch_ms(2, 23.99)),
        (3, make_epoch_ms(3)),
    ]
    sightings = [
        make_sighting(i, make_timestamp(5), ad_id=ad_id, list_time=posted_at)
        for i, (ad_id, posted_at) in enumerate(postings)
    ]
    raw = [make_listing(list_time=day(2))]
    result_df = report(
        crawl.strict_mark_losses,
        "ad_id list_time ad_known",
        ad_sightings=sightings,
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(1, day(1), True), (2, day(2), False)])


def test_local_date_rolls_over_at_1700_utc(report):
    sightings = [
        make_sighting(i, make_timestamp(5), list_time=make_epoch_ms(3, hours))
        for i, hours in enumerate([16.99, 17, 17])
    ]
    result_df = report(
        crawl.posting_hours_local,
        "local_weekday local_hour postings other_day_postings",
        ad_sightings=sightings,
    )
    assert_rows_equal(result_df, [(7, 23, 1, 0), (1, 0, 1, 1)])


def test_rows_equal_after_rounding_and_filling_count_as_duplicates(report):
    raw = [
        make_listing(category=1040, rooms=NAN, size=1.005),
        make_listing(category=1040, rooms=0.0, size=1.01),
    ]
    raw += [
        make_listing(latitude=NAN, ad_id=None),
        make_listing(latitude=None, ad_id=None),
    ]
    columns = (
        "rows_read dropped_rows rooms_filled rows_without_id repeated_rows house_rows"
    )
    assert_rows_equal(
        report(quality.load_row_accounting, columns, raw_listings=raw),
        [(4, 1, 1, 1, 1, 2)],
    )


def test_bias_is_reported_only_for_groups_with_duplicates(report):
    raw = [
        make_listing(price=1e9),
        make_listing(price=1e9),
        make_listing(ad_id=2, price=4e9),
        make_listing(ward=8),
    ]
    columns = "number_list number_list_distinct average_price average_price_distinct"
    assert_rows_equal(
        report(quality.analysis_duplicate_bias, columns, raw_listings=raw),
        [(3, 2, 2.0, 2.5)],
    )


def test_column_profile_counts_null_nan_and_blank_separately(report):
    raw = [
        make_listing(size=size, body=body)
        for size, body in [(None, " \t"), (NAN, "é"), (0.0, nfd("é")), (-0.0, None)]
    ]
    columns = "column_name null_count nan_count blank_count distinct_count"
    profile_rows = report(
        quality.raw_column_profile, columns, raw_listings=raw
    ).collect()
    assert_rows_equal(
        [row for row in profile_rows if row[0] in ("size", "body")],
        [("size", 1, 1, 0, 1), ("body", 1, 0, 1, 3)],
    )


def test_coordinate_recovery_falls_back_from_location_text_to_min_ward_centre(report):
    cases = [(7, " -1.5 , 2 "), (7, "0,0"), (8, "91,1")]
    raw = [make_listing(latitude=NAN, ward=ward, location=text) for ward, text in cases]
    wards = [make_ward_centre(7, 11.0), make_ward_centre(7, 10.0)]
    result_df = report(
        quality.coordinate_recovery,
        "latitude longitude recovered_from",
        raw_listings=raw,
        ward_info=wards,
    )
    assert_rows_equal(
        result_df,
        [(-1.5, 2.0, "location"), (10.0, 106.5, "ward_centre"), (None, None, "none")],
    )


def test_price_parsing_uses_dot_for_thousands_and_comma_for_decimals(report):
    prices = {
        "1.250,5 triệu": 1_250_500_000.0,
        nfd("3,25 TỶ"): 3.25e9,
        "900.000đ": 9e5,
        "1.25 tỷ": None,
    }
    raw = [make_listing(price=NAN, price_string=text) for text in prices]
    assert_rows_equal(
        report(
            quality.price_text_recovery,
            "price_string recovered_price",
            raw_listings=raw,
        ),
        prices.items(),
    )


def test_nearest_ward_tie_is_broken_by_lowest_code(report):
    sightings = [
        make_sighting(1, make_timestamp(1), ward=None),
        make_sighting(2, make_timestamp(1), ward=None, latitude=NAN),
        make_sighting(3, make_timestamp(1)),
    ]
    wards = [make_ward_centre(9, 10.51), make_ward_centre(8, 10.49)]
    result_df = report(
        quality.missing_ward_repair,
        "sighting_id ward distance_m",
        ad_sightings=sightings,
        ward_info=wards,
    )
    assert_rows_equal(result_df, [(1, 8, 1112), (2, None, None)])


def test_quartiles_interpolate_and_ratio_is_null_after_missing_month(report):
    raw = (
        make_priced_listings(10, 20, 40, 80)
        + make_priced_listings(45, list_time=date(2024, 4, 30))
        + make_priced_listings(50, list_time=date(2024, 6, 1))
    )
    result_df = report(
        market.monthly_price_quartiles, "p25 p50 p75 median_ratio", raw_listings=raw
    )
    assert_rows_equal(
        result_df,
        [(17.5, 30.0, 50.0, None), (45.0, 45.0, 45.0, 1.5), (50.0, 50.0, 50.0, None)],
    )


def test_rollup_average_is_weighted_by_offer_count(report):
    raw = make_priced_listings(10, 20) + make_priced_listings(60, ward=8)
    result_df = report(
        market.market_rollup_monthly,
        "place_level offers ads average_unit_price",
        raw_listings=raw,
    )
    rollup_rows = [(level, 3, 2, 30.0) for level in ("district", "region", "all")]
    assert_rows_equal(
        result_df, [("ward", 2, 2, 15.0), ("ward", 1, 1, 60.0), *rollup_rows]
    )


def test_offer_leaves_rolling_windows_after_7_and_28_days(report):
    raw = make_priced_listings(10) + make_priced_listings(30, list_time=day(29))
    result_df = report(
        market.rolling_price_trend,
        "trend_day offers_7d offers_28d median_unit_price_28d",
        raw_listings=raw,
    )
    assert_rows_equal(
        result_df,
        [
            *[(day(n), int(n <= 7), 1, 10.0) for n in range(1, 29)],
            (day(29), 1, 1, 30.0),
        ],
    )


def test_ward_ranking_requires_three_offers_and_breaks_ties_by_lowest_code(report):
    raw = (
        make_priced_listings(10, 20, 90, ward=9)
        + make_priced_listings(19, 20, 21, ward=8)
        + make_priced_listings(70, 80)
    )
    assert_rows_equal(
        report(market.ward_price_ranking, "price_rank ward", raw_listings=raw),
        [(1, 8), (2, 9)],
    )


def test_boundary_price_falls_in_higher_band(report):
    cases = [(1.999e9, 0.9), (2e9, 3.9), (2e9, 4.0), (20e9, NAN)]
    raw = [
        make_listing(ad_id=i, price=price, rooms=rooms)
        for i, (price, rooms) in enumerate(cases)
    ]
    result_df = report(
        market.price_band_supply,
        "band_from rooms_none rooms_3 cumulative_share",
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(1, 1, 0, 0.25), (2, 0, 1, 0.75), (20, 1, 0, 1.0)])


def test_offer_is_compared_only_with_earlier_market_day(report):
    raw = make_priced_listings(10, 30) + make_priced_listings(50, list_time=day(40))
    result_df = report(
        market.listing_vs_market,
        "market_day market_offers price_ratio",
        raw_listings=raw,
    )
    assert_rows_equal(
        result_df, [(None, None, None), (None, None, None), (day(1), 2, 2.5)]
    )


def test_outlier_detection_requires_ten_offers(report):
    prices = [10, 10, 10, 10, 20, 20, 40, 40, 40, 20 * 2**6]
    raw = make_priced_listings(*prices) + make_priced_listings(*prices[1:], area_v2=103)
    assert_rows_equal(
        report(market.price_outliers, "area_v2 score", raw_listings=raw), [(102, 6.0)]
    )


def test_clipping_counts_duplicate_prices_and_iterates_until_convergence(report):
    raw = make_priced_listings(*[10] * 20, 11, 10 * math.e**9) + make_priced_listings(
        10, 1000, area_v2=103
    )
    result_df = report(
        market.clipped_segment_prices,
        "offers kept_offers rounds mean_unit_price",
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(22, 20, 2, 10.0), (2, 2, 0, 505.0)])


def test_renewals_do_not_increase_seller_share(report):
    ad_accounts = [(1, 6), (1, 6), (2, 6), (3, 5), (4, 5), (5, 7)]
    raw = [
        make_listing(ad_id=ad_id, account_id=account_id, list_time=day(i + 1))
        for i, (ad_id, account_id) in enumerate(ad_accounts)
    ]
    result_df = report(
        market.seller_concentration,
        "ads top_account_id top_share concentration",
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(5, 5, 0.4, 0.36)])


def test_feature_premium_is_relative_to_entire_local_market(report):
    raw = [
        row | {"direction": code}
        for row, code in zip(make_priced_listings(10, 20, 40), ["1", None, "2"])
    ]
    result_df = report(
        market.feature_premiums, "feature_value median_ratio", raw_listings=raw
    )
    assert_rows_equal(result_df, [("1", 0.5), ("2", 2.0)])


def test_project_summary_groups_flats_with_four_or_more_rooms(report):
    raw = [
        row | {"rooms": rooms}
        for row, rooms in zip(
            make_priced_listings(10, 20, 40, projectid=1), [NAN, 4.0, 9.0]
        )
    ]
    result_df = report(
        market.project_price_summary,
        "room_count ads median_unit_price project_ratio",
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(0, 1, 10.0, 0.5), (4, 2, 30.0, 1.5)])


def test_grid_cells_floor_negative_coordinates(report):
    raw = make_priced_listings(10, 20, latitude=-0.001, longitude=0.125)
    result_df = report(
        places.price_map_grid,
        "cells_per_degree cell_y cell_x median_unit_price",
        raw_listings=raw,
    )
    assert_rows_equal(
        result_df, [(8, -1, 1, 15.0), (64, -1, 8, 15.0), (512, -1, 64, 15.0)]
    )


def test_diagonally_adjacent_cells_at_density_threshold_form_one_zone(report):
    ads_per_cell = {1: 3, 2: 3, 4: 3, 3: 1, 7: 1, 9: 1}
    raw = [
        make_listing(ad_id=i, latitude=cell / 512, longitude=cell / 512)
        for cell, count in ads_per_cell.items()
        for i in range(count)
    ]
    result_df = report(
        places.dense_listing_zones, "cell_y zone_y zone_ads", raw_listings=raw
    )
    assert_rows_equal(result_df, [(1, 1, 6), (2, 1, 6), (4, 4, 3)])


def test_ads_are_clustered_transitively_by_coordinates_and_address(report):
    raw = [
        make_listing(ad_id=1),
        make_listing(ad_id=2, street_name="Đường Một", street_number="5"),
        make_listing(ad_id=4, size=51.0),
    ]
    raw.append(
        make_listing(
            ad_id=3, latitude=11.0, street_name=nfd(" ĐƯỜNG MỘT"), street_number="5"
        )
    )
    result_df = report(
        places.same_property_clusters, "ad_id property_id group_ads", raw_listings=raw
    )
    assert_rows_equal(result_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)])


def test_price_off_by_factor_of_1000_is_flagged_and_excluded_from_cheapest(report):
    raw = [
        make_listing(ad_id=i, account_id=i, price=price)
        for i, price in enumerate([2e6, 2e9, 2.5e9, 2e12])
    ]
    columns = (
        "cheapest_ad_id lowest_price markup mistyped_ads lowest_listed highest_listed"
    )
    assert_rows_equal(
        report(places.same_property_price_spread, columns, raw_listings=raw),
        [(1, 2e9, 0.25, 2, 2e6, 2e12)],
    )


def test_renewals_are_compared_by_daily_minimum_price(report):
    prices = [(-40, 100.0), (1, 95.0), (1, 90.0), (2, 90.0), (3, 200.0), (4, 140.0)]
    raw = [
        make_listing(list_time=day(day_number), price=price)
        for day_number, price in prices
    ]
    result_df = report(
        lifecycle.price_cut_summary,
        "list_month renewals cuts rises median_cut",
        raw_listings=raw,
    )
    assert_rows_equal(result_df, [(MARCH, 4, 2, 1, 0.2)])


def test_30_day_intervals_merge_when_adjacent_but_not_across_one_day_gap(report):
    raw = [
        make_listing(ad_id=ad_id, list_time=day(day_number))
        for ad_id, day_number in [(1, 1), (1, 31), (2, 1), (2, 32)]
    ]
    result_df = report(
        lifecycle.active_inventory_daily,
        "stock_day live_ads entered_ads expired_ads",
        raw_listings=raw,
    )
    unchanged_days = [(day(day_number), 2, 0, 0) for day_number in range(2, 31)]
    assert_rows_equal(
        result_df,
        [(day(1), 2, 2, 0), *unchanged_days, (day(31), 1, 0, 1), (day(32), 2, 1, 0)],
    )


def test_ad_unseen_for_exactly_14_days_is_still_open(report):
    ad_days = [(1, 3), (1, 5), (2, 4), (2, 6), (3, 20), (4, 1)]
    sightings = [
        make_sighting(i, make_timestamp(day_number), ad_id=ad_id)
        for i, (ad_id, day_number) in enumerate(ad_days)
    ]
    result_df = report(
        lifecycle.time_on_market,
        "days_listed at_risk ended_ads open_ads survival",
        ad_sightings=sightings,
    )
    assert_rows_equal(result_df, [(0, 4, 1, 1, 0.75), (2, 2, 1, 1, 0.375)])
