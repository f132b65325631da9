"""Test data factories. All data is synthetic, including the malformed pages and garbled text."""

import json
import math
import random
import unicodedata
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.sources.inputs import INPUT_SCHEMAS

NAN, INF = math.nan, math.inf


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2024."""
    return date(2024, 2, 29) + timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 0) -> datetime:
    return datetime(2024, 2, 29) + timedelta(days=day_number, hours=hours)


def make_epoch_ms(day_number: int, hours: float = 0) -> int:
    return round(
        make_timestamp(day_number, hours).replace(tzinfo=UTC).timestamp() * 1000
    )


def nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def make_listing(**overrides) -> dict:
    """Build a raw listing row from default values and ``overrides``."""
    location = {
        "region": 1,
        "area": 2,
        "region_v2": 100,
        "area_v2": 102,
        "ward": 7,
        "latitude": 10.5,
        "longitude": 106.5,
    }
    attributes = {
        "category": 1020,
        "price": 2e9,
        "size": 50.0,
        "price_million_per_m2": 40.0,
        "rooms": 2.0,
    }
    return (
        {"ad_id": 1, "list_time": day(1), "has_video": False, "special_display": False}
        | location
        | attributes
        | overrides
    )


def make_ad(**overrides) -> dict:
    """Build the default listing in the listing service's response format, applying ``overrides``."""
    return make_listing(list_time=make_epoch_ms(1, 12)) | overrides


def make_sighting(sighting_id: int, fetched_at: datetime, **overrides) -> dict:
    return (
        make_ad(sighting_id=sighting_id, fetched_at=fetched_at, state="accepted")
        | overrides
    )


def make_page(
    page_id: int, content: list | str | None, total: int | None = None, **overrides
) -> dict:
    """Build a landed page. ``content`` is either a list of ads to serialize or the raw payload."""
    payload = (
        json.dumps({"total": total, "ads": content})
        if isinstance(content, list)
        else content
    )
    request = {
        "page_id": page_id,
        "crawl_id": 1,
        "fetched_at": make_timestamp(9),
        "region_v2": 100,
        "area_v2": 102,
        "page_no": 1,
    }
    return request | {"payload": payload} | overrides


def make_analysis_row(**overrides) -> dict:
    """Build the house_analysis row for the default listing, applying ``overrides``."""
    metrics = {
        "average_price": 2.0,
        "average_price_per_m2": 40.0,
        "average_size": 50.0,
        "number_list": 1,
    }
    return make_listing() | metrics | overrides


def make_load_record(list_time: date | None, area_v2: int | None = 102) -> dict:
    return {
        "list_time": list_time,
        "region_v2": 100,
        "area_v2": area_v2,
        "sources": "portal",
        "loaded_at": make_timestamp(0),
    }


def create_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with frequent ties, duplicates, nulls, NaNs, infinities and boundary values."""
    rng = random.Random(seed)
    tables = {
        "raw_listings": [_random_listing(rng) for _ in range(900)],
        "ad_sightings": [
            _random_sighting(rng, sighting_id) for sighting_id in range(700)
        ],
        "ward_info": [_random_ward(rng) for _ in range(12)],
        "warehouse_loads": [
            make_load_record(
                _maybe_edge_case(rng, day(rng.randint(-70, 8)), None),
                rng.choice([101, 102, None]),
            )
            for _ in range(150)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    region = {"region_v2": 100, "region_name": "Tỉnh"}
    districts = [
        region | {"area_v2": code, "area_name": f"Quận {code}"}
        for code in (102, 103, 109)
    ]
    pages = [_random_page(rng, page_id) for page_id in range(90)]
    analysis_rows = [
        _random_analysis_row(rng, row)
        for row in tables["raw_listings"]
        if row["list_time"] < day(-10)
    ]
    return tables | {
        "districts": districts,
        "listing_pages": pages,
        "stored_analysis": analysis_rows,
    }


_NAMES = [
    None,
    "",
    " \t",
    "Phường Một",
    nfd("Phường Một"),
    " Phường Một ",
    "PHƯỜNG MỘT",
]
_NAMES += ["Phường Hai", "Ấp Ba", "🏠", "￠"]


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _random_point(rng: random.Random) -> tuple:
    boundary_points = [
        (-0.001, -0.001),
        (-33.0, 179.999),
        (-33.0, -179.999),
        (89.999, 0.0),
    ]
    latitude, longitude = rng.choice([(10.5, 106.5)] * 5 + boundary_points)
    point = latitude + rng.randint(-6, 6) / 1000, longitude + rng.randint(-6, 6) / 1000
    missing_points = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (NAN, 106.5),
        (10.5, NAN),
        (None, 106.5),
        (None, NAN),
    ]
    return _maybe_edge_case(rng, point, *missing_points, (106.5, 10.5), (INF, 1.0))


def _random_price(rng: random.Random) -> float | None:
    price = rng.choice([1.9e9, 2e9, 2e9, 1.0045e9, 1.005e9, rng.randint(1, 9999) * 5e5])
    return _maybe_edge_case(rng, price, None, NAN, INF, -INF, 0.0, -1.0005e9, 2e12, 3e6)


def _random_size(rng: random.Random) -> float | None:
    size = rng.choice([50.0, 50.0, 1.005, 72.125, rng.randint(200, 2000) / 10])
    return _maybe_edge_case(rng, size, None, NAN, INF, 0.0, -0.0, -2.675, 5e3)


def _random_property(rng: random.Random) -> dict:
    latitude, longitude = _random_point(rng)
    return {
        "ad_id": _maybe_edge_case(rng, rng.randint(1, 260), None, 1, -5),
        "region_v2": _maybe_edge_case(rng, 100, 200),
        "area_v2": rng.choice([101, 102, 102, 102, 103]),
        "ward": rng.choice([7, 7, 7, 8, 9]),
        "category": rng.choice([1010, 1020, 1020, 1020, 1030, 1040]),
        "account_id": _maybe_edge_case(rng, rng.randint(1, 25), None, 1),
        "price": _random_price(rng),
        "size": _random_size(rng),
        "price_million_per_m2": _maybe_edge_case(
            rng, rng.choice([40.0, 38.0, 40.401, 20.095]), None, NAN, INF, 3e14
        ),
        "rooms": _maybe_edge_case(
            rng,
            rng.choice([1.0, 2.0, 3.0, 4.0, NAN]),
            None,
            0.0,
            0.5,
            2.9,
            11.0,
            -1.0,
            INF,
            -INF,
        ),
        "latitude": latitude,
        "longitude": longitude,
    }


def _random_listing(rng: random.Random) -> dict:
    prices = ["3,25 tỷ", nfd("850 TRIỆU"), " 1.250,5 triệu\t", "900.000đ", "1.25 tỷ"]
    prices += ["1234.567  tỷ", "2 tỷ\n", "2 tỷ", ",5 tỷ", "Thỏa thuận", "", None]
    locations = ["10.5,106.5", " -10 , -106.25 ", "0,0", "0,5", "91,10"]
    locations += ["10.,106", "1e1,106", "+10,106", "10.5,106.5\n", "١٠,١٠", "", None]
    return make_listing(
        list_time=day(
            rng.choice(
                [rng.randint(-20, 14), rng.randint(-20, 14), rng.randint(-110, -62)]
            )
        ),
        price_string=rng.choice(prices),
        location=rng.choice(locations),
        ward_name=rng.choice(_NAMES),
        subject=rng.choice([None, "", "\r\n", "Bán nhà 3PN", nfd("BÁN CĂN HỘ"), "nan"]),
        body=rng.choice(
            [
                None,
                " ",
                "Sân trước rộng rãi.",
                "Hồ bơi chung.  Gian bếp 🏠",
                "Nền đất khô ráo. " * 900,
            ]
        ),
        company_ad=rng.choice(
            [None, None, None, "TRUE", "false", _maybe_edge_case(rng, None, "true")]
        ),
        projectid=rng.choice([None, None, None, 1, 2]),
        block=rng.choice([None, "", "A", " a", "B"]),
        unitnumber=rng.choice([None, " ", *map(str, range(40))]),
        street_name=rng.choice(_NAMES),
        street_number=rng.choice([None, "", "1", "1\t", "2/A", "2/a"]),
        direction=rng.choice([None, "1", "2", "", " 1"]),
        house_type=rng.choice([None, "1", "2"]),
        **_random_property(rng),
    )


def _random_analysis_row(rng: random.Random, row: dict) -> dict:
    corruptions = [
        {"average_price": NAN},
        {"average_size": None},
        {"ward": 99},
        {"list_time": date(1970, 1, 20)},
    ]
    return make_analysis_row(**row) | _maybe_edge_case(rng, {}, *corruptions)


def _random_sighting(rng: random.Random, sighting_id: int) -> dict:
    fetched_at = make_timestamp(
        rng.randint(-25, 20), rng.choice([0, 0, 2.5, 6, 23.999])
    )
    posted_ms = make_epoch_ms(rng.randint(-5, 18), rng.choice([0, 16.999, 17, 23.9999]))
    list_time = _maybe_edge_case(
        rng, posted_ms, None, -1, 1709251200, 10**15, -(10**14)
    )
    state = rng.choice([None, "sold", "accepted"])
    row = make_sighting(
        sighting_id,
        fetched_at,
        list_time=list_time,
        state=state,
        **_random_property(rng),
    )
    row["ad_id"] = row["ad_id"] and row["ad_id"] // 4 * 5
    code_columns = (
        "category",
        "area",
        "region",
        "region_v2",
        "area_v2",
        "ward",
        "ward",
    )
    return row | _maybe_edge_case(rng, {}, *[{name: None} for name in code_columns])


def _random_ward(rng: random.Random) -> dict:
    latitude, longitude = _random_point(rng)
    return {
        "area_v2": _maybe_edge_case(rng, rng.choice([101, 102, 104]), None),
        "ward": _maybe_edge_case(rng, rng.randint(6, 8), None),
        "ward_name": rng.choice(_NAMES),
        "area_name": " Quận ",
        "centre_latitude": latitude,
        "centre_longitude": longitude,
    }


def _random_ad(rng: random.Random):
    ad = make_ad(
        list_time=make_epoch_ms(rng.randint(12, 16), rng.choice([0, 23.9999])),
        **_random_property(rng),
    )
    ad = {
        key: value
        for key, value in ad.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    edge_cases = [
        1020.9,
        "-7.9",
        "1e3",
        None,
        "",
        " 5",
        "007",
        "NaN",
        "hỏi sau",
        True,
        [],
        {"ward": 1},
    ]
    for key in rng.sample(sorted(ad), rng.choice([0, 0, 1, 2])):
        ad[key] = rng.choice([str(ad[key]), *edge_cases])
    extra_fields = _maybe_edge_case(
        rng,
        {},
        {"Price": 1, "": None},
        {"tour": {"price": 5}},
        {"params": [1], "a.b": "c"},
    )
    return _maybe_edge_case(
        rng, ad | extra_fields, None, {}, [], 7, json.dumps(make_ad())
    )


def _random_page(rng: random.Random, page_id: int) -> dict:
    ads = [_random_ad(rng) for _ in range(rng.choice([0, 3, 20, 20, 60]))]
    valid_payload = json.dumps({"ads": ads, "total": 5}, ensure_ascii=False, indent=1)
    edge_cases = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "[]",
        '{"total": 900}',
        '{"ads": {}}',
        '{"ads": "[]"}',
        '{"Ads": []}',
    ]
    edge_cases += [
        valid_payload[:-9],
        valid_payload + "]",
        valid_payload + valid_payload,
        valid_payload,
    ]
    return make_page(
        page_id,
        rng.choice(edge_cases) if rng.random() < 0.25 else ads,
        total=rng.choice(
            [
                500,
                500,
                500,
                500,
                500,
                500,
                150,
                40,
                None,
                "40",
                40.0,
                _maybe_edge_case(rng, 300, 0),
            ]
        ),
        crawl_id=rng.randint(1, 3),
        area_v2=rng.choice([101, 102]),
        page_no=rng.randint(0, 14),
        fetched_at=make_timestamp(16, rng.randint(0, 3)),
    )
