import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, lit, shiftrightunsigned, xxhash64

from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_jvm_only, read_stored_rows
from wardbook.llm.queries import shard_manifest
from wardbook.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_assigns_all_rows_to_balanced_shards(spark, any_corpus):
    manifest_df = shard_manifest(spark, any_corpus)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in read_stored_rows(any_corpus)
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_rows
    ]
    assert_rows_equal(manifest_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(manifest_df.collect(), 40)
    assert_jvm_only(manifest_df)


def test_hash_ring_lookup_skips_only_full_shards(spark):
    ring_nodes = (
        spark.range(5 * 4)
        .selectExpr("shiftrightunsigned(xxhash64(id % 5, id div 5), 2)", "id % 5")
        .collect()
    )
    positions, node_shards = zip(*sorted(ring_nodes))
    keys_df = spark.range(1000).withColumn(
        "position", shiftrightunsigned(xxhash64("id"), 2)
    )
    rows = assign_shards(keys_df, "id", 5, virtual_nodes=4, slack=0.05).collect()
    shard_sizes = Counter(row.shard for row in rows)
    skipped_shards = set()
    for row in rows:
        probe_order = (node_shards * 2)[bisect_left(positions, row.position) :]
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert (
        skipped_shards
        and {shard_sizes[shard] for shard in skipped_shards} == {210}
        and max(shard_sizes.values()) == 210
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = [
        dict(
            assign_shards(spark.range(20_000), "id", num_shards).drop("slot").collect()
        )
        for num_shards in (40, 41)
    ]
    assert sum(before[key] != after[key] for key in before) < 3 * 20_000 / 41


def test_hot_and_null_keys_are_balanced_independently_of_partitioning(spark, at_scale):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS `the.key`", "id AS arc"
    )
    df = df.withColumns({"shard": lit("old"), "rank": create_map(lit(1), lit(2))})
    sharded_df = assign_shards(df, "the.key", 7)
    assert sharded_df.columns == ["the.key", "arc", "shard", "rank", "slot"]
    assert_balanced_and_contiguous(sharded_df.collect(), 7)
    assert_rows_equal(
        sharded_df.drop("rank"),
        assign_shards(df.repartition(5), "the.key", 7).drop("rank"),
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(90), "id", 3), str(tmp_path / "table"))
    for shard in range(3):
        files = sorted((tmp_path / "table" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for (slot,) in read_stored_rows(file.parent, file.stem, ["slot"])
        ] == list(range(30))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1), "id", 0)
