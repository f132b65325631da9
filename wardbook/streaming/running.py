"""Helpers for running streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from wardbook.operators.skew import count_input_files
from wardbook.session import temporary_setting
from wardbook.sources.folders import Folder
from wardbook.sources.tables import ParquetTable

# A replayed micro-batch gets up to one file per core, provided the files stay roughly this size or larger.
MIN_FILE_BYTES = 2**19
# Caps the micro-batch size, so larger tables are replayed in more batches.
MAX_FILES_PER_BATCH = 1000

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def build_foreach_batch_writer(
    stream_df: DataFrame, load_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows to ``load_fn``, which must be idempotent."""
    aqe_enabled = stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Spark disables AQE for stateful streams and then ignores rebalance hints, so every task would write a file to
        # every directory. Restoring it is safe: stateful operators are already planned and keep their partitioning.
        with temporary_setting(batch_df.sparkSession, _AQE_ENABLED_KEY, aqe_enabled):
            load_fn(batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(load_batch)


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: Folder, interval: str | None = None
) -> int | None:
    """Process all available data since the last checkpoint, or run indefinitely with e.g. ``interval="5 minutes"``.

    Returns the ID of this run's last non-empty micro-batch, or None if there was none.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option("checkpointLocation", checkpoint_dir.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return max(
        (
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ),
        default=None,
    )


def replay_table_as_stream(
    table: ParquetTable, landing_dir: Folder, min_batches: int = 3
) -> DataFrame:
    """Replay an entire table as a stream of at least ``min_batches`` batches, to backfill a streaming job's tables.

    The table's files are streamed directly. If there are too few, it is first split into more files in ``landing_dir``.
    """
    df = table.read()
    if count_input_files(df) < min_batches:
        row_count, max_file_bytes = df.agg(
            count("*"), zeroifnull(F.max("_metadata.file_size"))
        ).first()
        tasks_per_batch = min(
            1 + max_file_bytes // (min_batches * MIN_FILE_BYTES),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / (min_batches * tasks_per_batch))
        ).parquet(landing_dir.path)
        table = ParquetTable(landing_dir, table.schema)
    return table.read_stream(
        min(
            math.ceil(count_input_files(table.read()) / min_batches),
            MAX_FILES_PER_BATCH,
        )
    )
