"""Storage for intermediate results in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.session import is_local_mode, temporary_setting
from wardbook.sources.folders import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the scratch directory shared by all executors. It must be configured unless Spark is in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="wardbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_workspace(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique directory for the tables and models of one run."""
    return shared_folder(spark) / f"{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet. Use instead of ``checkpoint`` for data passed between loop iterations.

    A checkpoint retains its plan's size estimate, and every join multiplies two estimates. After a few iterations
    the estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the actual size.
    """
    return _materialise_to_parquet(rows, create_workspace(rows.sparkSession, "step"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` like ``written`` for actions inside the block, and delete the files on exit."""
    with shared_folder(rows.sparkSession).temporary() as folder:
        yield _materialise_to_parquet(rows, folder / "rows")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialise_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
