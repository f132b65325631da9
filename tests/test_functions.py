"""Test column expressions on individual values. The malformed text samples are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from tests.comparing import assert_rows_equal
from tests.samples import INF, NAN, make_epoch_ms, nfd
from wardbook.functions import dates, geo, json_values, numbers, text
from wardbook.schemas import STRING, build_schema


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x``, preserving input order."""

    def evaluate_expression(expression, inputs, data_type):
        df = spark.createDataFrame(list(enumerate(inputs)), f"at int, x {data_type}")
        return [row[1] for row in sorted(df.select("at", expression).collect())]

    return evaluate_expression


def round_half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@pytest.mark.parametrize("places", [2, 3])
def test_rounding_matches_decimal_half_up(evaluate, places):
    rng = random.Random(places)
    unscaled_values = [
        rng.randint(-(10**exponent), 10**exponent)
        for exponent in range(15)
        for _ in range(60)
    ]
    ties = [(10 * unscaled + 5) / 10 ** (places + 1) for unscaled in unscaled_values]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (-INF, INF)
    ]
    values = [
        1.005,
        2.675,
        1e-320,
        1e20,
        *ties,
        *near_ties,
        *[rng.uniform(-1e4, 1e4) for _ in range(900)],
    ]
    expected = [round_half_up(Decimal(repr(value)), places) for value in values]
    assert evaluate(numbers.round_decimal("x", places), values, "double") == expected


def test_rounding_preserves_special_values_and_normalizes_negative_zero(evaluate):
    rounded = evaluate(
        numbers.round_decimal("x", 2),
        [None, NAN, INF, -INF, -0.001, -0.0, 1.7e308],
        "double",
    )
    assert list(map(repr, rounded)) == [
        "None",
        "nan",
        "inf",
        "-inf",
        "0.0",
        "0.0",
        "1.7e+308",
    ]


def test_mean_rounds_ties_exactly_regardless_of_row_order(spark):
    rng = random.Random(1)
    groups = {
        key: [
            Decimal(rng.randint(-bound, bound) * 5) / 1000
            for _ in range(rng.randint(1, 4))
        ]
        for key, bound in enumerate([30] * 300 + [10**14] * 100)
    }
    df = spark.createDataFrame(
        [(key, float(x)) for key, group in groups.items() for x in group],
        "key int, x double",
    )
    means_df = df.repartition(5).groupBy("key").agg(numbers.rounded_mean("x", 3, 2))
    assert dict(means_df.collect()) == {
        key: round_half_up(sum(group) / len(group), 2) for key, group in groups.items()
    }


def test_mean_ignores_nulls_and_propagates_nan_and_infinity(spark):
    groups = [[None], [1.0, None], [1.0, NAN], [1.0, INF], [INF, -INF], [1e15, 3e15]]
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key int, x double",
    )
    means_df = df.groupBy("key").agg(numbers.rounded_mean("x", 2, 2))
    assert_rows_equal(means_df, enumerate([None, 1.0, NAN, INF, NAN, 2e15]))


def test_epoch_ms_to_date_uses_given_time_zone(evaluate):
    epoch_ms = [
        make_epoch_ms(1, 17) - 1,
        make_epoch_ms(1, 17),
        make_epoch_ms(2) - 1,
        -1,
        253402300799999,
        253402300800000,
        2**63 - 1,
        None,
    ]
    utc_dates = [date(2024, 3, 1)] * 3 + [
        date(1969, 12, 31),
        date.max,
        None,
        None,
        None,
    ]
    assert evaluate(dates.epoch_ms_to_date("x"), epoch_ms, "long") == utc_dates
    vietnam_dates = [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 2), None]
    assert (
        evaluate(
            dates.epoch_ms_to_date("x", "Asia/Ho_Chi_Minh"),
            [*epoch_ms[:3], 2**63 - 1],
            "long",
        )
        == vietnam_dates
    )


def test_to_utc_ntz_ignores_session_time_zone(evaluate):
    assert evaluate(
        dates.to_utc_ntz(timestamp_millis("x")), [make_epoch_ms(10, 10.5)], "long"
    ) == [datetime(2024, 3, 10, 10, 30)]


def test_json_parsing_requires_exactly_one_well_formed_value(evaluate):
    valid = ['{"a": 1}', ' {"a": "1", "b": [{}]}\n']
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '{"a": 1},null',
        '{"a": 1}]}',
        '{"a": 1',
        "",
        None,
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1, "b": "\t"}',
        "{a: 1}",
    ]
    expected = ["1"] * len(valid) + [None] * len(malformed + nonstandard)
    struct_field = json_values.parse_object("x", build_schema(a=STRING))["a"]
    variant_field = json_values.get_json_field(json_values.parse_variant("x"), "a")
    assert evaluate(struct_field, valid + malformed + nonstandard, "string") == expected
    assert (
        evaluate(variant_field, valid + malformed + nonstandard, "string") == expected
    )


def test_to_long_accepts_only_json_numbers_and_truncates_fractions(evaluate):
    valid_cases = {
        "7": 7,
        "-7.9": -7,
        "1020.0": 1020,
        "1.5e3": 1500,
        "1E-3": 0,
        "9007199254740993": 9007199254740993,
    }
    invalid_inputs = [
        "007",
        " 7",
        "7\n",
        "+7",
        "7.",
        "NaN",
        "bảy",
        "",
        "1e30",
        "9223372036854775808",
        None,
    ]
    actual = evaluate(
        json_values.to_long(col("x")), [*valid_cases, *invalid_inputs], "string"
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_normalize_key_ignores_unicode_form_case_and_padding(evaluate):
    inputs = [
        "Phường Một",
        nfd("PHƯỜNG MỘT"),
        "\N{NO-BREAK SPACE}\tphường một ",
        " \t",
        None,
    ]
    assert evaluate(text.normalize_key("x"), inputs, "string") == ["phường một"] * 3 + [
        None,
        None,
    ]


def test_words_tokenizes_entire_text(evaluate):
    actual = evaluate(
        text.words("x"),
        [nfd("BÁN  nhà\n3PN 🏠"), "a " * 20_000 + "cuối", None],
        "string",
    )
    assert [tokens[-4:] for tokens in actual] == [
        ["bán", "nhà", "3", "pn"],
        ["a", "a", "a", "cuối"],
        [],
    ]


def test_distance_handles_antimeridian_and_antipodal_points(evaluate):
    distance = geo.distance_m(lit(0.0), lit(179.9995), lit(0.0), "x")
    assert evaluate(distance, [179.9995, -179.9995, -0.0005], "double") == [
        0,
        111,
        round(math.pi * geo.EARTH_RADIUS_M),
    ]


def test_is_valid_point(evaluate):
    latitudes = [90.0, -90.0, 0.0, -0.0, 90.1, NAN, INF, None]
    assert (
        evaluate(geo.is_valid_point("x", lit(0.0)), latitudes, "double")
        == [True, True] + [False] * 6
    )
