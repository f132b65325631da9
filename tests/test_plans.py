"""Test the scans and shuffles in the main jobs' physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import physical_plan
from tests.samples import day, create_df, make_listing
from wardbook.catalog import all_queries
from wardbook.plans.market import outliers
from wardbook.plans.quality import recovery, rules
from wardbook.plans.warehouse.analysis import compute_daily_averages, with_place_names
from wardbook.plans.warehouse.cleaning import clean_listings
from wardbook.schemas import (
    DISTRICTS_SCHEMA,
    HOUSE_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    WARD_INFO_SCHEMA,
)
from wardbook.session import temporary_setting
from wardbook.sources.database import get_session_tables
from wardbook.sources.inputs import input_table
from wardbook.sources.scratch import written
from wardbook.sources.tables import ParquetTable


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_pushes_down_watermark_filter_and_prunes_columns(spark, awkward_data):
    plan = physical_plan(
        clean_listings(
            input_table(spark, awkward_data, "raw_listings").read_from(day(1))
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(list_time,2024-03-01\)", plan
    )
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert set(columns) == set(HOUSE_SCHEMA.names) - {"sources"}
    assert "Exchange" not in get_plan_operators(plan)


def test_incremental_read_lists_only_files_in_requested_partitions(raw_table):
    table = raw_table(*[make_listing(list_time=day(n)) for n in (1, 2, 3)])
    assert [path.split("/")[-2] for path in table.read_from(day(3)).inputFiles()] == [
        "list_time=2024-03-03"
    ]


def test_daily_averages_shuffle_once_after_partial_aggregation(raw_table):
    operators = get_plan_operators(
        physical_plan(
            compute_daily_averages(clean_listings(raw_table(make_listing()).read()))
        )
    )
    assert [op for op in operators if re.search("Aggregate|Exchange|Sort", op)] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("analysis_newest_preview", "TakeOrderedAndProject"),
        ("district_newest_ads", "WindowGroupLimit"),
    ],
)
def test_top_n_queries_apply_limit_before_shuffle(spark, awkward_data, name, step):
    assert step in get_plan_operators(
        physical_plan(all_queries()[name](spark, awkward_data))
    )


def test_pages_are_parsed_once_without_python_udfs(spark, awkward_data):
    plan = physical_plan(all_queries()["combined_raw_feed"](spark, awkward_data))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert not [
        op for op in get_plan_operators(plan) if re.search("Python|Pandas|Arrow", op)
    ]


def test_deduplication_and_partitioned_write_share_one_shuffle(
    raw_table, folder, monkeypatch
):
    raw_df = raw_table(make_listing()).read()
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *_, **__: plans.append(physical_plan(writer._df)),
    )
    for schema, df in [
        (RAW_LISTINGS_SCHEMA, raw_df),
        (HOUSE_SCHEMA, clean_listings(raw_df)),
    ]:
        table = ParquetTable(folder / "merged", schema, "list_time")
        table.replace_days(table.without_repeats(df))
    assert [get_plan_operators(plan).count("Exchange") for plan in plans] == [1, 1]


def test_deduplication_shuffle_splits_skewed_day_across_partitions(
    spark, raw_table, at_scale
):
    table = raw_table(
        *[
            make_listing(ad_id=i // 2, list_time=day(max(i // 40, 5)))
            for i in range(600)
        ]
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        rows = (
            table.without_repeats(table.read())
            .select("list_time", spark_partition_id())
            .collect()
        )
    assert (
        len(rows) == 300
        and len(
            {partition_id for list_date, partition_id in rows if list_date == day(5)}
        )
        >= 3
    )


def test_deduplication_shuffle_orders_free_text_columns_after_code_columns(raw_table):
    table = raw_table(make_listing())
    shuffle_input = re.search(
        r"\) Exchange\nInput .*", physical_plan(table.without_repeats(table.read()))
    )[0]
    columns = [
        name
        for name in re.findall(r"(\w+)#", shuffle_input)
        if name in RAW_LISTINGS_SCHEMA.names
    ]
    assert len(columns) == 64 and columns[-2:] == ["subject", "body"]
    assert columns.index("commercial_type") < columns.index("account_name")


def test_dimension_tables_without_statistics_are_broadcast(spark, raw_table):
    raw_df = raw_table(make_listing()).read()
    tables = get_session_tables(
        spark, wards=WARD_INFO_SCHEMA, districts=DISTRICTS_SCHEMA
    )
    for table in tables:
        table.append(
            create_df(
                spark,
                table.schema,
                [make_listing(centre_latitude=10.0, centre_longitude=106.0)],
            )
        )
    wards_df, districts_df = (table.read() for table in tables)
    for joined_df in [
        rules.find_invalid_rows(raw_df, wards_df, districts_df),
        recovery.find_nearest_wards(raw_df.withColumn("sighting_id", lit(1)), wards_df),
        recovery.recover_coordinates(raw_df, wards_df),
        with_place_names(raw_df.select("area_v2", "ward"), wards_df),
    ]:
        assert {
            op for op in get_plan_operators(physical_plan(joined_df)) if "Join" in op
        } == {"BroadcastHashJoin"}


def test_sigma_clipping_materializes_only_distinct_prices_of_unconverged_markets(
    raw_table, monkeypatch
):
    unconverged_rows = [
        make_listing(ad_id=i, price=2e9 if i else 2e12) for i in range(30)
    ]
    converged_rows = [
        make_listing(ad_id=i, area_v2=103, price=1e9 + i) for i in range(30)
    ]
    written_counts = []

    def written_spy(df):
        written_counts.append(df.count())
        return written(df)

    monkeypatch.setattr(outliers, "written", written_spy)
    assert outliers.sigma_clip_prices(
        raw_table(*unconverged_rows, *converged_rows).read()
    ).count() == 2 and written_counts == [1, 0]
