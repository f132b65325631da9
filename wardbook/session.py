"""Spark session set-up."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because two streaming queries keep per-ad or per-group state that is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "wardbook", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Master, memory and partition counts are left to ``spark-submit``.

    The defaults do not affect results, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(conf_overrides or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share this machine's JVM, disks and memory."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for actions inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
