"""Test the models for row coverage, accuracy on held-out data and data leakage.

The sellers, properties and ad texts built by these tests are synthetic.
"""

import json
import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct

from tests.comparing import assert_rows_equal, run_duckdb_query
from tests.samples import (
    make_timestamp,
    day,
    create_df,
    make_listing,
    nfd,
    make_sighting,
)
from wardbook.definitions import load_reference_sql
from wardbook.functions.geo import is_valid_point
from wardbook.operators.joins import Lookup
from wardbook.plans.market.offers import is_offer, unit_price
from wardbook.plans.models import (
    brokers,
    categories,
    forecast,
    matching,
    queries,
    rooms,
    suspicion,
    valuation,
)
from wardbook.plans.models.submarkets import Submarkets, find_submarkets
from wardbook.plans.models.training import load_model
from wardbook.schemas import AD_SIGHTINGS_SCHEMA, RAW_LISTINGS_SCHEMA
from wardbook.sources.inputs import read_input

# Maps each query to the reference SQL for its leading, non-learned columns and a validity check for the rest.
MODEL_TEST_CASES = {
    queries.asking_price_model: (
        "baseline_prices",
        lambda row: 0 < row.predicted_price < math.inf,
    ),
    queries.fuzzy_property_matching: (
        "distinct_ads",
        lambda row: row.property_id <= row.ad_id and row.group_ads >= 1,
    ),
    queries.rooms_imputation: ("homes_to_impute", lambda row: row.predicted_rooms >= 1),
    queries.category_from_text: (
        "filed_categories",
        lambda row: row.predicted_category >= 1010
        and row.is_suspect == (row.predicted_category != row.category),
    ),
    queries.broker_detection: (
        "declared_sellers",
        lambda row: 0 <= row.broker_score <= 1,
    ),
    queries.submarket_clusters: (
        "offers_to_cluster",
        lambda row: 0 <= row.submarket <= 7,
    ),
    queries.supply_forecast: (
        "baseline_forecast",
        lambda row: 0 <= row.predicted_ads < math.inf,
    ),
    queries.suspicious_listing_scores: (
        "ad_ranks",
        lambda row: 0 <= row.suspicion_score <= 1,
    ),
}


@pytest.fixture(scope="module")
def scored(spark, supplied_data, awkward_data, empty_data):
    """Fit the models concurrently and return a function that looks up results by query and data directory."""

    def run_query(query, data_dir: str) -> list:
        return query(spark.newSession(), data_dir).collect()

    data_dirs = supplied_data, awkward_data, empty_data
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (query, data_dir): pool.submit(run_query, query, data_dir)
            for data_dir in data_dirs
            for query in MODEL_TEST_CASES
        }
    return lambda query, data_dir=supplied_data: futures[query, data_dir].result()


@pytest.fixture
def listings(spark):
    return lambda rows: create_df(spark, RAW_LISTINGS_SCHEMA, rows).coalesce(1)


@pytest.mark.parametrize("query", MODEL_TEST_CASES, ids=lambda query: query.__name__)
def test_returns_one_valid_prediction_per_expected_row(
    scored, query, supplied_data, awkward_data, empty_data
):
    reference_name, is_valid = MODEL_TEST_CASES[query]
    for data_dir in (supplied_data, awkward_data, empty_data):
        rows, expected = scored(query, data_dir), run_duckdb_query(
            data_dir, load_reference_sql(reference_name)
        )
        assert len(rows) == len(expected)
        assert_rows_equal([row[: len(expected[0])] for row in rows], expected)
        assert all(map(is_valid, rows))


def test_valuation_outperforms_category_median(scored):
    def median_abs_log_error(prediction_col: str) -> float:
        return median(
            abs(math.log(row[prediction_col] / row.price))
            for row in scored(queries.asking_price_model)
        )

    assert median_abs_log_error("predicted_price") <= 0.75 * median_abs_log_error(
        "baseline_price"
    )


def test_rooms_imputation_outperforms_best_constant_baseline(scored):
    holdout_rows = [row for row in scored(queries.rooms_imputation) if row.known_rooms]
    median_rooms = median(row.known_rooms for row in holdout_rows)
    mae = fmean(abs(row.predicted_rooms - row.known_rooms) for row in holdout_rows)
    assert mae <= 0.75 * fmean(
        abs(median_rooms - row.known_rooms) for row in holdout_rows
    )


def test_predicted_category_mostly_matches_declared_category(scored):
    assert fmean(row.is_suspect for row in scored(queries.category_from_text)) <= 0.1


def test_declared_brokers_score_higher_than_other_sellers(scored):
    rows = scored(queries.broker_detection)
    broker_scores, non_broker_scores = (
        [row.broker_score for row in rows if row.declared_broker is label]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(broker_scores, non_broker_scores)).mean() + 1
    ) / 2 >= 0.8


def test_submarket_clusters_are_compact_and_converged(scored):
    rows = scored(queries.submarket_clusters)
    points = np.log([(row.size, row.price / row.size) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.submarket for row in rows])
    squared_distances = np.array(
        [
            ((points - points[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(8)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, squared_distances).sum() <= 0.35 * (points**2).sum()


def test_forecast_outperforms_seasonal_naive_baseline(scored):
    def sum_squared_errors(prediction_col: str) -> float:
        return sum(
            (row[prediction_col] - row.actual_ads) ** 2
            for row in scored(queries.supply_forecast)
        )

    assert sum_squared_errors("predicted_ads") <= 0.9 * sum_squared_errors(
        "baseline_ads"
    )


def test_valuation_learns_ward_effects_without_leaking_holdout_prices(listings, folder):
    train_rows = [
        make_listing(ad_id=i, ward=7 + i % 2, price=(1 + i % 2) * 2e9)
        for i in range(200)
    ]
    holdout_rows = [
        make_listing(ad_id=i, ward=8, list_time=day(29), price=1e9)
        for i in range(200, 400)
    ]
    raw_df = listings(train_rows + holdout_rows)
    result = valuation.value_newest(raw_df, folder)
    assert [row.predicted_price for row in result.rows.collect()] == pytest.approx(
        [4e9] * 200, rel=0.02
    )
    assert json.loads(folder.read_text("report.json")) == result.report
    assert result.report == pytest.approx(
        {"model_error": math.log(4), "baseline_error": math.log(3)}, rel=0.02
    )
    predictions_df = valuation.predict_prices(
        load_model(folder),
        valuation.build_price_samples(listings([make_listing(price=1.0)])),
    )
    assert predictions_df.first().predicted_price == pytest.approx(2e9, rel=0.02)
    assert load_model(folder).stages[0].getNumFeatures() == valuation.NUM_HASH_FEATURES


def test_rooms_imputation_learns_from_size_without_target_leakage(listings, folder):
    train_rows = [
        make_listing(ad_id=i, size=30.0 * (1 + i % 3), rooms=1.0 + i % 3)
        for i in range(150)
    ]
    rows_to_score = [
        make_listing(ad_id=200, size=90.0, rooms=None),
        make_listing(ad_id=201, size=30.0, rooms=9.0, list_time=day(29)),
    ]
    enriched_rows = [
        row | {"living_size": row["size"], "price": row["size"] * 4e7}
        for row in train_rows + rows_to_score
    ]
    assert_rows_equal(
        rooms.impute_rooms(listings(enriched_rows), folder).rows,
        [(200, None, 3), (201, 9.0, 1)],
    )


def test_category_is_predicted_from_end_of_long_unnormalized_text(listings, folder):
    train_rows = [
        make_listing(ad_id=1, category=1010, subject="căn hộ"),
        make_listing(ad_id=2, category=1040, subject="đất nền"),
    ]
    holdout_row = make_listing(
        ad_id=3,
        category=1010,
        list_time=day(29),
        body="đẹp " * 5000 + nfd("ĐẤT \t NỀN"),
    )
    assert_rows_equal(
        categories.check_categories(listings([*train_rows, holdout_row]), folder).rows,
        [(3, 1010, 1040, True)],
    )


def test_broker_score_is_independent_of_sellers_own_label(listings, folder):
    def score_first_seller(first_label: str) -> float:
        labels = [first_label, *["true", "false"] * 15]
        rows = [
            make_listing(
                account_id=account_id, ad_id=100 * account_id + i, company_ad=label
            )
            for account_id, label in enumerate(labels)
            for i in range(1 + account_id + 20 * (account_id % 2))
        ]
        return min(
            brokers.score_sellers(listings(rows), folder / first_label).rows.collect()
        ).broker_score

    assert score_first_seller("true") == pytest.approx(score_first_seller("false"))
    assert all(
        load_model(folder / "true" / f"fold_{fold}")
        for fold in range(brokers.NUM_FOLDS)
    )


def test_forecast_learns_weekly_seasonality_without_leaking_test_period(
    listings, folder
):
    def daily_ad_count(day_number: int) -> int:
        return 50 if day_number >= 42 else 10 if day_number % 7 else 3

    rows = [
        make_listing(ad_id=ad_id, list_time=day(n))
        for n in range(57)
        for ad_id in range(daily_ad_count(n))
    ]
    predictions_df = forecast.backtest_supply(listings(rows), folder).rows.select(
        "forecast_day", "predicted_ads"
    )
    assert_rows_equal(
        predictions_df, [(day(n), float(daily_ad_count(n - 14))) for n in range(42, 56)]
    )


def test_forecast_lookback_includes_seventeenth_week(spark):
    def max_predicted_ads(oldest_week_ads: int) -> float:
        counts = [
            (102, day(-days_ago), oldest_week_ads if days_ago == 115 else 10)
            for days_ago in range(119)
        ]
        daily_df = spark.createDataFrame(
            counts, "area_v2 long, list_time date, ads long"
        )
        return max(
            row.predicted_ads
            for row in forecast.forecast_supply(daily_df, day(1)).collect()
        )

    assert max_predicted_ads(100) > max_predicted_ads(10)


def test_saved_submarket_model_assigns_new_offers(listings, folder):
    raw_df = listings(
        [make_listing(ad_id=i, size=50.0 * 10 ** (i % 2)) for i in range(10)]
    )
    submarket_by_size = dict(
        find_submarkets(raw_df, folder).rows.select("size", "submarket").collect()
    )
    assigned_df = Submarkets.load(folder).assign(listings([make_listing(size=450.0)]))
    assert (
        assigned_df.first().submarket
        == submarket_by_size[500.0]
        != submarket_by_size[50.0]
    )


def test_matches_ads_for_same_property_when_street_number_is_missing(listings, folder):
    rng, rows = random.Random(5), []
    for property_index in range(400):
        size = round(rng.uniform(40, 60), 1)
        price = rng.uniform(2e9, 4e9)
        latitude = 10.5 + rng.random() / 100
        longitude = 106.5 + rng.random() / 100
        shared_fields = {
            "ward": property_index % 20,
            "street_name": "Đường Một",
            "floors": float(rng.randint(1, 4)),
        }
        for ad_index in range(3):
            noisy_fields = {
                "street_number": str(property_index) if ad_index < 2 else None,
                "size": float(round(size)) if ad_index else size,
                "price": price * rng.uniform(0.99, 1.01),
                "latitude": latitude + rng.gauss(0, 1e-4),
                "longitude": longitude + rng.gauss(0, 1e-4),
            }
            rows.append(
                make_listing(
                    ad_id=10 * property_index + ad_index,
                    **shared_fields,
                    **noisy_fields,
                )
            )
    result = matching.match_properties(listings(rows), folder)
    ads_without_number = result.rows.filter("ad_id % 10 = 2").collect()
    assert (
        fmean(
            (row.property_id, row.group_ads) == (row.ad_id - 2, 3)
            for row in ads_without_number
        )
        >= 0.9
    )
    assert min(result.report.values()) >= 0.9


def test_links_matching_ads_despite_unrelated_lower_ids_in_same_block(spark):
    ads_df = spark.range(9).select(
        col("id").alias("ad_id"), least("id", lit(7)).cast("double").alias("width")
    )
    details_df = matching.extract_ad_details(
        create_df(spark, RAW_LISTINGS_SCHEMA, []).unionByName(
            ads_df, allowMissingColumns=True
        )
    )
    details_lookup = Lookup(
        details_df.select(col("ad_id").alias("end"), struct("*").alias("ad")), ["end"]
    )
    links_df = matching.find_matching_links(
        ads_df.select(lit(1).alias("key"), "ad_id"),
        details_lookup,
        col("same_width") == 1,
    )
    assert_rows_equal(links_df.filter("ad_id <> first_ad_id"), [(8, 7)])


def test_matching_falls_back_to_text_and_location_without_street_numbers(
    listings, folder
):
    rows = [
        make_listing(ad_id=i, body="Nhà hai tầng", rooms=room_count)
        for i, room_count in enumerate([2.0, 5.0, 2.0])
    ]
    result = matching.match_properties(listings(rows), folder)
    assert_rows_equal(result.rows, [(0, 0, 2), (1, 1, 1), (2, 0, 2)])
    assert not result.report["learned"]


def test_short_copied_text_and_underpricing_in_small_ward_count_as_evidence(
    spark, listings
):
    rows = [
        make_listing(ad_id=i, account_id=i, ward=9 if i < 12 else 7)
        for i in range(10, 90)
    ]
    rows.append(make_listing(ad_id=1, ward=9, price=0.7e9))
    rows += [
        make_listing(ad_id=2 + ward % 2, ward=ward, body="Gọi ngay!") for ward in (7, 8)
    ]
    rows += [
        make_listing(
            ad_id=4 + ward % 2, ward=ward, body="Nhà đẹp giá rẻ bất ngờ. " * 10
        )
        for ward in (7, 8)
    ]
    scores_df = suspicion.compute_suspicion_scores(
        listings(rows), create_df(spark, AD_SIGHTINGS_SCHEMA, [])
    )
    ads_by_id = {row.ad_id: row for row in scores_df.collect()}
    assert (
        ads_by_id[1].main_reason == "underpriced"
        and 0 < ads_by_id[2].text_evidence < ads_by_id[4].text_evidence
    )


def test_bait_listing_ranks_first_and_price_typo_is_flagged_separately(spark, listings):
    text = "Nhà đẹp giá rẻ bất ngờ. " * 10
    rows = [make_listing(ad_id=i, account_id=i) for i in range(10, 30)]
    rows += [
        make_listing(price=0.7e9, body=text),
        make_listing(ad_id=2, ward=8, body=text.upper()),
        make_listing(ad_id=3, price=2e6),
    ]
    sightings = [
        make_sighting(1, make_timestamp(1), ad_id=10, state="sold"),
        make_sighting(2, make_timestamp(2), ad_id=10),
    ]
    ranked = sorted(
        suspicion.compute_suspicion_scores(
            listings(rows), create_df(spark, AD_SIGHTINGS_SCHEMA, sightings)
        ).collect()
    )
    reasons = [(row.ad_id, row.main_reason) for row in ranked[:3]]
    assert reasons == [(1, "underpriced"), (10, "back_after_sale"), (2, "copied_text")]
    assert Counter(row.suspicion_score for row in ranked[3:]) == {0.0: 20}
    assert [row.ad_id for row in ranked if row.suspected_typing_error] == [3]


def test_injected_bait_listings_rank_in_top_one_percent(spark, listings, supplied_data):
    raw_df = read_input(spark, supplied_data, "raw_listings")
    houses_by_ward = raw_df.filter(
        is_offer() & is_valid_point() & (raw_df.category == 1020)
    ).groupBy("area_v2", "ward")
    medians_df = houses_by_ward.agg(
        F.median(unit_price()), F.median("latitude"), F.median("longitude")
    )
    top_wards = medians_df.orderBy(count("ad_id").desc(), "area_v2", "ward").take(10)
    injected_rows = [
        make_listing(
            ad_id=i,
            account_id=i // 2,
            area_v2=district,
            ward=ward,
            price=median_unit_price * 0.6 * 50e6,
        )
        | {
            "latitude": latitude + 0.01,
            "longitude": longitude,
            "body": f"Nhà đẹp giá rẻ, mẫu {i // 2}. " * 9,
        }
        for i, (district, ward, median_unit_price, latitude, longitude) in enumerate(
            top_wards
        )
    ]
    sightings_df = read_input(spark, supplied_data, "ad_sightings")
    ranked = sorted(
        suspicion.compute_suspicion_scores(
            raw_df.unionByName(listings(injected_rows)), sightings_df
        ).collect()
    )
    assert {row.ad_id for row in ranked[: len(ranked) // 100]} >= set(range(10))
