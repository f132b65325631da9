"""Assigns rows to shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row maps to the first node at or after its
key's hash, and moves clockwise while that node's shard is full. All rows in one arc of the ring
follow the same probe sequence, so overflow is computed from one count per arc. The rows
themselves stay in the JVM and are shuffled once, to be ranked within their arcs.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardbook.functions.columns import quote_identifier, row_hash
from wardbook.llm.texts import constant_array
from wardbook.operators.ordering import OrderedGroups

_RING_BITS = 62
# Arcs are looked up by an equi-join on the leading bits of a position.
_CELL_SHIFT = _RING_BITS - 14


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a 0-based ``shard`` and a ``slot``, the row's contiguous 0-based index within its shard.

    A shard holds at most ``1 + slack`` times the average load, rounded up. With no slack, shard row
    counts differ by at most one. With more slack, fewer rows move when shards or rows are added.

    Null keys are treated like any other key. Rows with the same key each get their own slot and
    overflow normally, so hot keys don't cause skew. Input columns named ``shard`` or
    ``slot`` are replaced. ``df`` is read more than once and must not change between reads.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        (col("id") % num_shards).alias("shard"),
        floor(col("id") / num_shards).alias("replica"),
    )
    positions, node_shards = zip(
        *sorted(nodes.select(_hash_to_ring("shard", "replica"), "shard").collect())
    )

    hashed = df.select(
        struct("*"), _hash_to_ring(quote_identifier(key)), row_hash(df)
    ).toDF("row", "position", "tie")
    with_arcs = _assign_arcs(hashed, positions)
    arc_sizes = dict(with_arcs.groupBy("arc").count().collect())
    allocations = _allocate_arcs_to_shards(
        arc_sizes,
        node_shards,
        _compute_capacities(sum(arc_sizes.values()), num_shards, slack),
    )
    plan = _create_lookup_df(
        spark,
        list(allocations),
        "from_arc long, after long, upto long, shard int, first_slot long",
    )

    ranked = (
        OrderedGroups.of(with_arcs, ["arc"], ["distance", "tie"])
        .with_running_total("rank", lit(1))
        .rows
    )
    join_cond = (
        (col("arc") == col("from_arc"))
        & (col("rank") > col("after"))
        & (col("rank") <= col("upto"))
    )
    slot = col("first_slot") + col("rank") - col("after") - 1
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return ranked.join(plan, join_cond).select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _hash_to_ring(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _RING_BITS)


def _assign_arcs(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add ``arc``, the index of the next node clockwise, and the ``distance`` to that node."""
    ring_size = 2**_RING_BITS
    starts = [0, *[position + 1 for position in positions]]
    ends = [*positions, positions[0] + ring_size]
    arc_ranges = [
        (arc % len(positions), start, end)
        for arc, (start, end) in enumerate(zip(starts, ends))
    ]
    cells = sequence(shiftright("start", _CELL_SHIFT), shiftright("end", _CELL_SHIFT))
    arcs = _create_lookup_df(
        df.sparkSession, arc_ranges, "arc long, start long, end long"
    )
    arcs_by_cell = broadcast(arcs.withColumn("cell", explode(cells)))
    position = col("position")
    join_cond = (shiftright(position, _CELL_SHIFT) == col("cell")) & position.between(
        col("start"), col("end")
    )
    return df.join(arcs_by_cell, join_cond).select(
        "row", "arc", (col("end") - position).alias("distance"), "tie"
    )


def _compute_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _allocate_arcs_to_shards(
    arc_sizes: dict[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Yield each arc's row allocations as (arc, exclusive start rank, inclusive end rank, shard, first slot).

    All arcs advance together, one node at a time, so overflow rows never displace rows closer to their
    own node. Each allocation exhausts an arc or fills a shard, which bounds the number of allocations.
    """
    loads, assigned_by_arc = [0] * len(capacities), dict.fromkeys(sorted(arc_sizes), 0)
    for hops in count():
        for arc, assigned in assigned_by_arc.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_rows := min(
                arc_sizes[arc] - assigned, capacities[shard] - loads[shard]
            ):
                yield arc, assigned, assigned + num_rows, shard, loads[shard]
                assigned_by_arc[arc] += num_rows
                loads[shard] += num_rows
        assigned_by_arc = {
            arc: assigned
            for arc, assigned in assigned_by_arc.items()
            if assigned < arc_sizes[arc]
        }
        if not assigned_by_arc:
            return


def _create_lookup_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a broadcast DataFrame of integer ring metadata. Its size scales with the node count, not the data."""
    df = spark.range(1, numPartitions=1).select(
        explode(constant_array(rows, "array<long>")).alias("values")
    )
    fields = enumerate(column.split() for column in schema.split(","))
    return broadcast(
        df.select(
            *[col("values")[i].cast(dtype).alias(name) for i, (name, dtype) in fields]
        )
    )
