"""Tests for sources and sinks, including their state after an interrupted write. The landed pages are synthetic."""

import os
import shutil
from collections import Counter
from pathlib import Path
from statistics import median

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.comparing import assert_rows_equal
from tests.samples import INF, NAN, make_timestamp, day, create_df, make_epoch_ms
from tests.stopping import list_data_files
from wardbook.schemas import DATE, DOUBLE, LONG, build_schema
from wardbook.session import temporary_setting
from wardbook.sources import scratch
from wardbook.sources.database import DatabaseTable, in_memory_database_options
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.landing import LandedPages
from wardbook.sources.tables import ConnectorTable, ParquetTable, WorkingCopy

PRICES_SCHEMA = build_schema(ad_id=LONG, list_time=DATE, price=DOUBLE)


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(
        spark, PRICES_SCHEMA, [dict(zip(PRICES_SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture(params=["parquet", "parquet by day", "database", "connector"])
def table(request, spark, folder):
    return {
        "parquet": lambda: ParquetTable(folder / "t", PRICES_SCHEMA),
        "parquet by day": lambda: ParquetTable(
            folder / "t", PRICES_SCHEMA, "list_time"
        ),
        "database": lambda: DatabaseTable(
            spark, PRICES_SCHEMA, "prices", in_memory_database_options(spark)
        ),
        "connector": lambda: ConnectorTable(
            spark, PRICES_SCHEMA, "orc", {"path": (folder / "t").path}
        ),
    }[request.param]()


def test_all_table_types_read_and_write_consistently(table, prices):
    first = (1, day(1), 0.1)
    second = (None, day(3), None)
    third = (2**62, day(2), 1e-7)
    table.create()
    assert table.last_day() is None
    table.append(prices(first, second))
    table.append(prices(third))
    table.create()
    assert table.read().schema == PRICES_SCHEMA
    assert table.last_day() == day(3)
    assert_rows_equal(table.read_from(None), [first, second, third])
    assert_rows_equal(table.read_from(day(2)), [second, third])
    assert_rows_equal(table.read_days([day(1), day(9)]), [first])
    table.overwrite(prices(first))
    assert_rows_equal(table.read(), [first])


def test_missing_table_raises_instead_of_reading_as_empty(folder):
    with pytest.raises(AnalysisException):
        ParquetTable(folder / "nowhere", PRICES_SCHEMA).last_day()
    with pytest.raises(FileNotFoundError):
        ParquetTable(folder / "nowhere", PRICES_SCHEMA, "list_time").last_day()


def test_database_stores_nan_and_infinity_as_null(spark, prices):
    table = DatabaseTable(
        spark, PRICES_SCHEMA, "prices", in_memory_database_options(spark)
    )
    table.overwrite(prices((1, day(1), NAN), (2, day(1), -INF), (3, None, 2.5)))
    assert_rows_equal(
        table.read(), [(1, day(1), None), (2, day(1), None), (3, None, 2.5)]
    )


def test_overwrite_retries_after_duplicate_task_commit(spark, prices, monkeypatch):
    original_write = DatabaseTable._write
    duplicates = [prices((1, day(1), 1.0))]

    def write_duplicates_once(table, df, mode):
        original_write(table, df.union(duplicates.pop()) if duplicates else df, mode)

    monkeypatch.setattr(DatabaseTable, "_write", write_duplicates_once)
    table = DatabaseTable(
        spark, PRICES_SCHEMA, "prices", in_memory_database_options(spark)
    )
    table.overwrite(prices((1, day(1), 1.0)))
    assert_rows_equal(table.read(), [(1, day(1), 1.0)])


def test_overwrite_rejects_folder_with_unrelated_files(folder, prices):
    folder.write_text("notes.txt", "kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        ParquetTable(folder, PRICES_SCHEMA).overwrite(prices())
    assert folder.read_text("notes.txt") == "kept"


def test_append_splits_skewed_partition_and_coalesces_small_partitions(spark, folder):
    id_col = col("id")
    list_time = date_add(
        lit(day(1)), when(id_col % 3 == 0, 0).otherwise(1 + id_col % 40).cast("int")
    )
    skewed_df = (
        spark.range(0, 120_000, numPartitions=8)
        .select(id_col, list_time, id_col / 7)
        .toDF(*PRICES_SCHEMA.names)
    )
    table = ParquetTable(folder, PRICES_SCHEMA, "list_time")
    with temporary_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k"
    ):
        table.append(skewed_df)
    files_per_day = Counter(file.parent.name for file in list_data_files(table))
    assert (
        files_per_day["list_time=2024-03-01"] > 1
        and median(files_per_day.values()) == 1
    )
    assert table.read().count() == 120_000


def test_replace_days_preserves_other_days_and_clears_target_days_without_rows(
    table, prices
):
    table.append(
        prices((1, day(1), 1.0), (2, day(2), 2.0), (3, day(2), 3.0), (5, day(3), 5.0))
    )
    table.replace_days(prices((4, day(2), 4.0)))
    assert_rows_equal(
        table.read(), [(1, day(1), 1.0), (4, day(2), 4.0), (5, day(3), 5.0)]
    )
    table.replace_days(prices((6, day(2), 6.0)), [day(2), day(3), day(4)])
    assert_rows_equal(table.read(), [(1, day(1), 1.0), (6, day(2), 6.0)])
    assert table.last_day() == day(2)


def test_failed_replace_days_preserves_existing_rows(table, prices):
    table.append(prices((1, day(1), 1.0)))
    with pytest.raises(Exception, match="stopped"):
        table.replace_days(
            prices((2, day(1), 2.0)).withColumn(
                "price", raise_error(lit("stopped")).cast("double")
            )
        )
    assert_rows_equal(table.read(), [(1, day(1), 1.0)])


def test_database_replace_days_rolls_back_on_constraint_violation(spark, prices):
    table = DatabaseTable(
        spark, PRICES_SCHEMA, "prices", in_memory_database_options(spark)
    )
    table.append(prices((1, day(1), 1.0)))
    table._execute('ALTER TABLE prices ADD CHECK ("price" < 2)')
    with pytest.raises(Exception, match="check constraint"):
        table.replace_days(prices((2, day(1), 2.0)))
    assert_rows_equal(table.read(), [(1, day(1), 1.0)])


def test_incremental_database_read_is_balanced_across_configured_partitions(
    spark, prices
):
    table = DatabaseTable(
        spark,
        PRICES_SCHEMA,
        "prices",
        in_memory_database_options(spark) | {"numPartitions": "3"},
    )
    table.append(prices(*[(i, day(i), 1.0) for i in range(100)]))
    assert sorted(
        Counter(
            table.read_from(day(90)).select(spark_partition_id()).collect()
        ).values()
    ) == [3, 3, 4]


def test_append_does_not_commit_files_staged_by_killed_job(folder, prices, tmp_path):
    ParquetTable(folder / "killed", PRICES_SCHEMA).append(prices((1, day(1), 1.0)))
    shutil.copytree(
        tmp_path / "killed",
        tmp_path / "t/_temporary/0/task_202403010000000000_0001_m_000000",
    )
    table = ParquetTable(folder / "t", PRICES_SCHEMA)
    table.append(prices((2, day(1), 2.0)))
    assert_rows_equal(table.read(), [(2, day(1), 2.0)])


def test_working_copy_does_not_modify_original(folder, prices):
    original = ParquetTable(folder / "original", PRICES_SCHEMA)
    original.append(prices((1, day(1), 1.0)))
    copy = WorkingCopy.of(original, folder / "copy", "list_time")
    copy.append(prices((2, day(2), 2.0)))
    assert (copy.last_day(), copy.read().count(), original.read().count()) == (
        day(2),
        2,
        1,
    )


def test_keyed_table_keeps_latest_record_per_key(folder, prices):
    table = KeyedTable(folder, PRICES_SCHEMA, ["ad_id"], change_sets_per_snapshot=2)
    assert table.read().isEmpty()
    table.overwrite(prices((1, day(1), 1.0), (2, day(1), 2.0), (None, day(1), NAN)))
    table.upsert(prices((1, day(2), None), (3, day(2), 3.0)))
    assert_rows_equal(
        table.read(lambda df: df.filter("ad_id < 3")),
        [(1, day(2), None), (2, day(1), 2.0)],
    )
    assert table.superseded() == []
    table.replace(
        table.read().filter("ad_id > 1"), prices((3, day(2), 3.0), (4, day(3), 4.0))
    )
    assert_rows_equal(
        table.read(),
        [(None, day(1), NAN), (1, day(2), None), (3, day(2), 3.0), (4, day(3), 4.0)],
    )
    assert len(table.superseded()) == 3


def test_keyed_table_reads_and_compacts_only_affected_partitions(folder, prices):
    table = KeyedTable(
        folder, PRICES_SCHEMA, ["ad_id"], col("ad_id") % 2, change_sets_per_snapshot=2
    )
    table.overwrite(prices((1, day(1), 1.0), (2, day(1), 2.0)))
    for day_number in range(4):
        table.upsert(prices((1, day(day_number), 1.0)))
    assert sum(file.parent.name == "part=0" for file in list_data_files(table)) == 1
    pruned_df = table.read(parts=table.parts_of(prices((7, None, None))))
    assert [path.split("/")[-2] for path in pruned_df.inputFiles()] == ["part=1"]
    assert_rows_equal(table.read(), [(1, day(3), 1.0), (2, day(1), 2.0)])


def test_keyed_table_ignores_uncommitted_version(folder, prices, tmp_path):
    table = KeyedTable(folder / "t", PRICES_SCHEMA, ["ad_id"])
    table.upsert(prices((1, day(1), 1.0)))
    other_table = KeyedTable(folder / "other", PRICES_SCHEMA, ["ad_id"])
    other_table.upsert(prices((1, day(9), 9.0), (9, day(9), 9.0)))
    ignore_commit_marker = shutil.ignore_patterns("*_COMMITTED*")
    shutil.copytree(
        next((tmp_path / "other").glob("0*")),
        tmp_path / "t/0000000002",
        ignore=ignore_commit_marker,
    )
    assert_rows_equal(table.read(), [(1, day(1), 1.0)])
    table.upsert(prices((2, day(2), 2.0)))
    assert_rows_equal(table.read(), [(1, day(1), 1.0), (2, day(2), 2.0)])


def test_landed_files_are_read_as_pages(folder, tmp_path):
    payload = '{"total": 1,\n "ads": [{"subject": "Bán nhà"}]}\n'
    page_dir = tmp_path / "crawl_id=3/region_v2=100/area_v2=102/page_no=2"
    page_dir.mkdir(parents=True)
    (page_dir / "17.json").write_text(payload, encoding="utf-8")
    (page_dir / "18.part").write_text('{"total": 1, "a')
    os.utime(page_dir / "17.json", (0, make_epoch_ms(9, 6) / 1000))
    assert_rows_equal(
        LandedPages(folder).read(),
        [(17, 3, make_timestamp(9, 6), 100, 102, 2, payload)],
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(scratch.shared_folder(spark).path.removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(5))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 5
    )
    assert (
        Path(scratch.create_workspace(spark, "trial").path.removeprefix("file:")).parent
        == shared_dir
    )
