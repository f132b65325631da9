"""Test sketch-based estimates and the price index against brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, length, lit, when

from tests.comparing import assert_rows_equal, run_duckdb_query
from tests.samples import day, create_df, make_listing
from wardbook.definitions import load_reference_sql
from wardbook.plans.market import estimates, queries
from wardbook.plans.market.price_index import compute_monthly_index
from wardbook.schemas import RAW_LISTINGS_SCHEMA


def test_distinct_counts_are_within_five_percent(spark, any_data):
    exact_counts = run_duckdb_query(
        any_data, load_reference_sql("exact_distinct_supply")
    )
    approx_counts = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_distinct_supply(spark, any_data).collect()
    }
    assert approx_counts.keys() == {row[:3] for row in exact_counts}
    for row in exact_counts:
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_counts[row[:3]], row[3:])
        ), row


def test_daily_summary_stays_small_and_accurate_for_one_million_ads(spark):
    columns = {
        "area_v2": lit(1),
        "list_time": lit(day(1)),
        "account_id": lit(None).cast("long"),
    }
    summaries_df = estimates.build_daily_summaries(
        spark.range(10**6).toDF("ad_id").withColumns(columns)
    )
    assert (
        summaries_df.select(length("ads")).first()[0]
        < 2**estimates.HLL_PRECISION_BITS + 100
    )
    totals = estimates.estimate_distinct_supply(summaries_df).first()
    assert abs(totals.ads - 10**6) < 30_000 and totals.sellers == 0


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_data):
    groups = run_duckdb_query(any_data, load_reference_sql("sorted_measures"))
    actual = {
        tuple(row[:4]): row[4:]
        for row in queries.approx_price_percentiles(spark, any_data).collect()
    }
    assert actual.keys() == {group[:4] for group in groups}
    for *group, count, values in groups:
        percentiles = actual[*group, count]
        assert list(percentiles) == sorted(percentiles)
        for fraction, estimate in zip(estimates.PERCENTILES.values(), percentiles):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - fraction * count) <= 0.005 * count + 1 for rank in ranks
            ), group


def assert_heavy_sellers(actual_rows: list, exact_counts: list[tuple]) -> None:
    actual = {(row.region_v2, row.account_id): row for row in actual_rows}
    for region, account_id, seller_rows, region_rows in exact_counts:
        if row := actual.pop((region, account_id), None):
            assert (
                row.region_rows == region_rows
                and abs(row.estimated_rows - seller_rows)
                <= 0.005 * region_rows
                <= seller_rows
            )
        else:
            assert seller_rows < 0.01 * region_rows
    assert not actual


def test_finds_all_high_volume_sellers(spark, any_data):
    exact_counts = run_duckdb_query(any_data, load_reference_sql("seller_rows"))
    assert_heavy_sellers(
        queries.approx_heavy_sellers(spark, any_data).collect(), exact_counts
    )


def test_finds_high_volume_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    account_id = (
        when(row_id < 3000, -1)
        .when(row_id >= 298_600, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    raw_df = spark.range(300_000).select(
        lit(1).alias("region_v2"), account_id.alias("account_id")
    )
    exact_counts = [
        (1, -1, 3000, 300_000),
        (1, -2, 1400, 300_000),
        (1, -3, 98_534, 300_000),
    ]
    assert_heavy_sellers(
        estimates.find_high_volume_sellers(raw_df).collect(), exact_counts
    )


def least_squares_index(data_dir: str, per_ad: bool) -> list[tuple]:
    offers_by_region = defaultdict(list)
    for ad_id, _, region, *segment, _, _, unit_price, month in run_duckdb_query(
        data_dir, load_reference_sql("offers")
    ):
        if 1 <= unit_price <= 1000:
            offers_by_region[region].append(
                ((*segment, ad_id if per_ad else None), month, math.log(unit_price))
            )

    expected = []
    for region, offers in offers_by_region.items():
        segments, months, log_prices = zip(*offers)
        terms = [*sorted(set(months)), *set(segments)]
        design_matrix = np.array(
            [
                [term in (segment, month) for term in terms]
                for segment, month, _ in offers
            ],
            float,
        )
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        for month in set(months):
            contrast = np.array(
                [(term == month) - (term == min(months)) for term in terms]
            )
            is_estimable = np.allclose(
                contrast @ pseudoinverse @ design_matrix, contrast
            )
            index = (
                100 * math.exp(contrast @ pseudoinverse @ log_prices)
                if is_estimable
                else None
            )
            expected.append((region, month, months.count(month), index))
    return expected


def test_price_index_matches_least_squares_fit(spark, any_data):
    expected = least_squares_index(any_data, per_ad=False)
    assert_rows_equal(queries.mix_adjusted_price_index(spark, any_data), expected)


def test_repeat_offer_index_matches_fit_with_ad_fixed_effects(spark, awkward_data):
    expected = least_squares_index(awkward_data, per_ad=True)
    assert_rows_equal(queries.repeat_offer_index(spark, awkward_data), expected)


def test_price_index_is_mix_adjusted_and_null_for_months_without_linking_segments(
    spark,
):
    offers = [
        (1, 7, 2e9),
        (32, 7, 2.2e9),
        (32, 8, 20e9),
        (62, 8, 10e9),
        (93, 9, 2e9),
        (123, 9, 3e9),
    ]
    raw_df = create_df(
        spark,
        RAW_LISTINGS_SCHEMA,
        [
            make_listing(list_time=day(n), ward=ward, price=price)
            for n, ward, price in offers
        ],
    )
    expected = [
        (day(1), 100.0),
        (day(32), 110.0),
        (day(62), 55.0),
        (day(93), None),
        (day(123), None),
    ]
    assert_rows_equal(
        compute_monthly_index(raw_df).select("list_month", "price_index"), expected
    )
