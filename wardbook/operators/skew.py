"""Utilities for detecting data skew and balancing work across tasks."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Sample one in this many rows.
SAMPLING_STEP = 100
# Keys with fewer rows aren't worth splitting, regardless of their share of the data.
LEAST_HEAVY_ROWS = 10_000


def estimate_tasks_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression over ``keys`` for the number of tasks each key needs, or None if no key is skewed.

    A key is skewed if it has more than half the average rows per task, so there are at most two skewed
    keys per shuffle partition. Counts are estimated from a sample and keys are identified by hash;
    a misclassified key affects load balancing but never the result.
    """
    max_skewed_keys = 2 * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64(struct(*keys))
    sample = rows.sample(1 / SAMPLING_STEP, seed=1).select(key_hash.alias("key"))
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(1 + max_skewed_keys)
    )
    skew_threshold = max(
        counts.pop(None, 0) / max_skewed_keys, LEAST_HEAVY_ROWS / SAMPLING_STEP
    )

    keys_by_task_count = defaultdict(list)
    for key, count in counts.items():
        if count > skew_threshold:
            keys_by_task_count[math.ceil(count / skew_threshold)].append(key)
    if not keys_by_task_count:
        return None
    return coalesce(
        *[
            when(key_hash.isin(skewed_keys), task_count)
            for task_count, skewed_keys in keys_by_task_count.items()
        ],
        lit(1),
    )


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` in the JVM, since ``inputFiles`` would copy every path into Python."""
    return len(rows._jdf.inputFiles())


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that has too few partitions to keep the cores busy. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Counting partitions would trigger the input plan's shuffles, so detect large inputs by file count.
    if rows.isStreaming or count_input_files(rows) > 2 * num_cores:
        return rows
    num_partitions = rows.rdd.getNumPartitions()
    if num_cores // 2 < num_partitions <= 2 * num_cores:
        # Some partitions may be empty, since each Parquet row group is read by a single split.
        num_partitions = rows.select(spark_partition_id()).distinct().count()
    return rows.repartition(num_cores) if num_partitions <= num_cores // 2 else rows
