"""Test the operators against brute-force results on skewed data."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnull,
    least,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.comparing import assert_rows_equal, physical_plan
from tests.samples import NAN, day, make_listing
from wardbook.functions.geo import EARTH_RADIUS_M
from wardbook.operators import nearest, quantiles
from wardbook.operators.calendar import fill_missing_days
from wardbook.operators.components import label_components
from wardbook.operators.joins import Lookup, salted_join
from wardbook.operators.ordering import OrderedGroups, SlicedGroups, top_n_per_group
from wardbook.operators.skew import estimate_tasks_per_key
from wardbook.plans.places.maps import find_comparables
from wardbook.session import temporary_setting
from wardbook.sources.scratch import checkpoint

POINTS_SCHEMA = "id long, group int, latitude double, longitude double, value long"


@pytest.fixture(autouse=True)
def all_partitions(spark):
    """Disable AQE coalescing, which would merge these small partitions and hide partition boundary bugs."""
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where key 0 has a third of the rows, null about a tenth, and every other key a few."""
    key = when(col("id") % 3 == 0, 0).when(
        col("id") % 7 > 0, col("id") % (num_rows // 10)
    )
    return spark.range(num_rows).select(key.alias("key"), "id")


def test_only_skewed_keys_get_multiple_tasks(spark):
    df = create_skewed_df(spark, 300_000)
    skewed_keys_df = (
        df.select("key", estimate_tasks_per_key(df, ["key"]).alias("tasks"))
        .filter("tasks > 1")
        .distinct()
    )
    assert dict(skewed_keys_df.collect()) == {0: 6, None: 2}
    assert estimate_tasks_per_key(spark.range(300_000), ["id"]) is None
    assert estimate_tasks_per_key(create_skewed_df(spark, 3000), ["key"]) is None


def test_duplicate_rows_count_towards_key_skew(spark):
    df = create_skewed_df(spark, 300_000).select("key")
    assert (
        df.filter("key = 0").select(estimate_tasks_per_key(df, ["key"])).first()[0] > 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    left_df = create_skewed_df(spark, 600)
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (999, "e")],
        "key long, label string",
    )
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = salted_join(
            create_skewed_df(spark, 300_000),
            spark.range(30_000).toDF("key"),
            ["key"],
            "left",
        )
        assert (
            joined_df.filter("key = 0").select(spark_partition_id()).distinct().count()
            >= 3
        )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            create_skewed_df(spark, 60),
            spark.createDataFrame([(0,)], "key int"),
            ["key"],
        )


def test_lookup_table_is_broadcast_only_when_small(spark):
    def join_lookup(text_length: int):
        lookup_df = spark.range(1000).select(
            col("id").alias("key"), repeat(lit("x"), text_length).alias("text")
        )
        return Lookup(lookup_df, ["key"]).attach(create_skewed_df(spark, 600))

    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in physical_plan(join_lookup(10))
        assert "Broadcast" not in physical_plan(join_lookup(40_000))


@pytest.mark.parametrize("kind", [OrderedGroups, SlicedGroups])
def test_running_total_and_lag_are_correct_across_slice_boundaries(
    spark, at_scale, kind
):
    df = create_skewed_df(spark, 900).withColumn(
        "value", when(col("id") % 5 > 0, col("id"))
    )
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.id):
        groups[row.key].append(row)
    expected = [
        (*row, previous, total)
        for group in groups.values()
        for row, previous, total in zip(
            group,
            [None, *(row.value for row in group)],
            accumulate(row.id for row in group),
        )
    ]
    ordered = (
        kind.of(df, ["key"], ["id"])
        .with_previous("before", "value")
        .with_running_total("total", col("id"))
    )
    assert_rows_equal(ordered.rows, expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(spark, at_scale, limit):
    df = spark.range(6000).withColumn("key", least(col("id") % 50, lit(1)))
    expected = [
        (row_id, 0, rank) for rank, row_id in enumerate(range(5950, -1, -50), 1)
    ][:limit]
    skewed_key_ids = [row_id for row_id in range(5999, 0, -1) if row_id % 50]
    expected += [(row_id, 1, rank) for rank, row_id in enumerate(skewed_key_ids, 1)][
        :limit
    ]
    assert_rows_equal(
        top_n_per_group(df, ["key"], [desc("id")], limit, "place"), expected
    )


def test_quantiles_stay_exact_when_sketch_narrows_search_range(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 50)
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(4000)],
        "ties": [float(rng.randint(1, 3)) for _ in range(3001)],
        "two halves": [0.0] * 500 + [1.0] * 500,
        "single": [5.0],
        None: [rng.random() for _ in range(400)],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.99}
    df = spark.createDataFrame(rows, "key string, x double")
    actual_df = quantiles.exact_quantiles(df, ["key"], "x", probabilities, "n")
    assert_rows_equal(
        actual_df,
        [
            (key, len(xs), *np.quantile(xs, [*probabilities.values()]).tolist())
            for key, xs in groups.items()
        ],
    )


def test_rolling_median(spark):
    rng = random.Random(2)
    samples = [
        (
            rng.choice([1, 1, 2]),
            rng.choice([*range(1, 15), 30]),
            rng.choice([rng.random(), 0.5]),
        )
        for _ in range(3000)
    ]
    windows = defaultdict(list)
    for key, day_number, value in samples:
        for window_end in range(day_number, day_number + 5):
            windows[key, day(window_end)].append(value)
    rows = [(key, day(day_number), value) for key, day_number, value in samples]
    df = spark.createDataFrame(rows, "key int, on date, x double")
    actual_df = quantiles.rolling_median(df, ["key"], "on", "x", 5, "median")
    assert_rows_equal(
        actual_df, [(*window, median(xs)) for window, xs in windows.items()]
    )


def test_fill_missing_days(spark):
    daily_df = spark.createDataFrame(
        [(1, day(1), 5), (1, day(4), 6), (2, day(2), 7)], "key int, on date, amount int"
    )
    expected = [
        (1, day(1), 5),
        (1, day(2), 0),
        (1, day(3), 0),
        (1, day(4), 6),
        (2, day(2), 7),
    ]
    assert_rows_equal(fill_missing_days(daily_df, ["key"], "on"), expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(3000)] + [
        (5999, node) for node in range(4000, 5999)
    ]
    edges += [
        (rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(550)
    ] + [(3500, 3500)]
    component_by_node = {node: {node} for node in range(7000)}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)

    labelled_df = label_components(
        spark.range(7000),
        "id",
        spark.createDataFrame(edges, "one long, other long"),
        "label",
    )
    actual = labelled_df.groupBy("label").agg(collect_list("id")).collect()
    assert Counter(frozenset(nodes) for _, nodes in actual) == Counter(
        set(map(frozenset, component_by_node.values()))
    )


def haversine_m(point_a: tuple, point_b: tuple) -> int:
    half_dlat, half_dlon = (math.radians(b - a) / 2 for a, b in zip(point_a, point_b))
    cos_lat_product = math.cos(math.radians(point_a[0])) * math.cos(
        math.radians(point_b[0])
    )
    half_chord = math.sqrt(
        math.sin(half_dlat) ** 2 + cos_lat_product * math.sin(half_dlon) ** 2
    )
    return math.floor(2 * EARTH_RADIUS_M * math.asin(half_chord) + 0.5)


def test_nearest_neighbours_are_exact_at_any_point_density(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CUBE_ANSWERS", 12)
    monkeypatch.setattr(nearest, "TINY_CUBE_ANSWERS", 6)
    rng = random.Random(4)

    def sample_near(
        latitude: float, longitude: float, jitter_deg: float, count: int
    ) -> list[tuple]:
        return [
            tuple(
                coord + rng.uniform(-jitter_deg, jitter_deg)
                for coord in (latitude, longitude)
            )
            for _ in range(count)
        ]

    locations = (
        [(10.5, 106.5)] * 150
        + sample_near(10.5, 106.5, 2e-5, 120)
        + sample_near(10.5, 106.5, 0.01, 150)
        + [(40.0, 3.0)]
    )
    locations += sample_near(-33.0, 179.999, 0.001, 15) + sample_near(
        -33.0, -179.999, 0.001, 15
    )
    locations += [(89.999, rng.uniform(-180, 180)) for _ in range(15)]
    rng.shuffle(locations)
    points = [
        (point_id, rng.choice([1, 1, 1, 2]), *location, -point_id)
        for point_id, location in enumerate(locations)
    ]

    expected = []
    for point_id, group, *location, _ in points:
        candidates = sorted(
            (haversine_m(location, p[2:4]), p[0])
            for p in points
            if p[1] == group and p[0] != point_id
        )
        ranked = enumerate(candidates[:3], 1)
        expected += [
            (point_id, rank, other_id, distance, -other_id)
            for rank, (distance, other_id) in ranked
            if distance <= 300
        ]
    points_df = spark.createDataFrame(
        points, "id long, group int, latitude double, longitude double, value long"
    )
    assert_rows_equal(nearest.find_nearest_neighbours(points_df, 3, 300), expected)


def test_neighbour_search_shuffles_only_top_k_pairs_without_coordinates(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        nearest,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    points_df = spark.createDataFrame(
        [(i, 1, 10.5 + i / 1e4, 106.5, 0) for i in range(40)], POINTS_SCHEMA
    )
    assert nearest.find_nearest_neighbours(points_df, 3, 300).count() == 120
    [shuffle_input] = re.findall(
        r"Input .*?: (.*)\nArguments: \[id#\d+L\], .*, 3, Partial", "".join(plans)
    )
    assert not {"x", "y", "z"} & set(re.findall(r"(\w+)#", shuffle_input))


@pytest.mark.parametrize(("close_together", "grids"), [(4, 1), (100, 2)])
def test_candidates_are_not_replicated_to_rarely_used_grids(
    spark, monkeypatch, close_together, grids
):
    candidate_counts = []
    original_meet = nearest._meet

    def meet_spy(probes_df, candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_meet(probes_df, candidates_df, k)

    monkeypatch.setattr(nearest, "_meet", meet_spy)
    locations = [
        (latitude, 106.5)
        for latitude in accumulate([10.5] + [1e-4] * close_together + [3e-4] * 200)
    ]
    points_df = spark.createDataFrame(
        [(point_id, 1, *location, 0) for point_id, location in enumerate(locations)],
        POINTS_SCHEMA,
    )
    expected = [
        (
            point_id,
            *min(
                (haversine_m(location, other), other_id)
                for other_id, other in enumerate(locations)
                if other_id != point_id
            ),
        )
        for point_id, location in enumerate(locations)
    ]
    assert_rows_equal(
        nearest.find_nearest_neighbours(points_df, 1, 50).select(
            "id", "distance_m", "other_id"
        ),
        expected,
    )
    assert candidate_counts == [grids * len(locations)]


def test_neighbour_search_cleans_up_shuffles(spark):
    shuffle_statuses = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    )
    points_df = spark.createDataFrame(
        [(i, 1, 10.5 + i / 1e4, 106.5, 0) for i in range(40)], POINTS_SCHEMA
    )
    initial_shuffle_count = shuffle_statuses.size()
    neighbours_df = nearest.find_nearest_neighbours(points_df, 3, 300)
    assert shuffle_statuses.size() <= initial_shuffle_count
    assert neighbours_df.count() == neighbours_df.count() == 120


def test_find_comparables_handles_nulls_duplicates_and_colocated_ads(raw_table):
    colocated_rows = [make_listing(ad_id=ad_id) for ad_id in (1, 2, 3, 4, 5, 5)]
    invalid_rows = [
        make_listing(ad_id=None),
        make_listing(ad_id=6, latitude=None),
        make_listing(ad_id=7, price=NAN),
    ]
    null_category_rows = [
        make_listing(ad_id=ad_id, category=None) for ad_id in range(8, 13)
    ]
    raw_df = raw_table(*colocated_rows, *invalid_rows, *null_category_rows).read()
    neighbours = {1: (2, 3), 2: (1, 3), 3: (1, 2), 4: (1, 2), 5: (1, 2)}
    expected = [
        (ad_id, rank, other_id, 0, 40.0)
        for ad_id in neighbours
        for rank, other_id in enumerate(neighbours[ad_id], 1)
    ]
    assert_rows_equal(find_comparables(raw_df, count=2), expected)
    assert find_comparables(raw_df.filter(isnull("ad_id"))).isEmpty()
