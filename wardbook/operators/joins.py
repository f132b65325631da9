"""Many-to-few joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardbook.functions.columns import row_hash
from wardbook.operators.skew import estimate_tasks_per_key
from wardbook.sources.scratch import checkpoint

# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 32 * 2**20


class Lookup:
    """A table with few rows per key, checkpointed and measured in one pass for reuse across joins."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        observation = Observation()
        row_bytes = _estimate_size_bytes(struct(*table.columns), table.schema)
        metrics = count(lit(1)).alias("rows"), zeroifnull(F.sum(row_bytes)).alias(
            "bytes"
        )
        self.table = checkpoint(table.observe(observation, *metrics))
        self.keys = list(join_keys)
        self.size = observation.get["rows"]
        self.bytes = observation.get["bytes"]

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if the table is small and a salted shuffle join otherwise."""
        if self.bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table, join_keys).attach(rows, how)


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting each hot key in ``rows`` across several tasks.

    The rows of ``table`` for a hot key are replicated to each of those tasks. The salt is a row hash,
    so partitioning is deterministic across task retries. Exact duplicates get the same salt and
    should be collapsed first. ``rows`` is read twice.
    """
    join_keys = list(join_keys)
    if rows.select(*join_keys).dtypes != table.select(*join_keys).dtypes:
        raise ValueError(f"the keys {join_keys} must have the same types on both sides")
    tasks_per_key = estimate_tasks_per_key(rows, join_keys)
    if tasks_per_key is None:
        return rows.join(table, join_keys, how)
    salted = rows.withColumn("_salt", pmod(row_hash(rows), tasks_per_key).cast("int"))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), tasks_per_key - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return 8 + zeroifnull(element_bytes)
    if isinstance(kind, StructType):
        variable_fields = [
            f
            for f in kind
            if isinstance(f.dataType, StringType | BinaryType | ArrayType | StructType)
        ]
        fixed_bytes = lit(8 * (1 + len(kind) - len(variable_fields)))
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_bytes,
        )
    return lit(8)
