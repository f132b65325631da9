"""A Parquet table with one row per key, for jobs that upsert."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardbook.schemas import BOOLEAN, INT, build_schema
from wardbook.sources.folders import Folder
from wardbook.sources.tables import empty_dataframe

# Ad IDs are assigned in posting order, so a batch spans few ID ranges. Ranges map round-robin to a
# fixed number of partitions, which bounds the directory count regardless of the ID distribution.
IDS_PER_RANGE = 2**15
NUM_AD_PARTITIONS = 256

_COMMIT_MARKER = "_COMMITTED"
# Maps each partition to its active versions, oldest first.
Manifest = dict[str, list[str]]


def ad_range_partition() -> Column:
    return pmod(floor(col("ad_id") / IDS_PER_RANGE), lit(NUM_AD_PARTITIONS))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of versioned change sets that resolves each key to its latest record.

    An upsert writes only the changed rows to a new directory and commits it with a marker file, so an
    interrupted write leaves either the old table or the new one. ``part`` is a low-cardinality numeric
    expression derived from the key that splits the table into independently readable partitions.
    A partition is compacted into a new snapshot after ``change_sets_per_snapshot`` upserts to it.
    Concurrent writers are not supported, and files are never deleted: see ``superseded``.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    part: Column | None = None
    change_sets_per_snapshot: int = 16

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all partitions, or only ``parts``. ``key_filter`` may filter rows by key before versions are merged.

        Snapshots are not shuffled as long as the change sets are small enough for Spark to broadcast their keys.
        """
        partition_paths = [
            self._paths(*entry)
            for entry in self._manifest().items()
            if parts is None or entry[0] in parts
        ]
        if not partition_paths:
            return empty_dataframe(self.folder.spark, self.schema)
        value_columns = [*self._values, "_removed"]
        records_df = key_filter(
            self._entries([paths[0] for paths in partition_paths])
        ).select(*self.keys, *value_columns)
        if change_paths := [path for paths in partition_paths for path in paths[1:]]:
            changes_df = key_filter(self._entries(change_paths))
            changed_keys_df = changes_df.select(struct(*self.keys).alias("_changed"))
            if max(map(len, partition_paths)) > 2:
                changes_df = changes_df.groupBy(*self.keys).agg(
                    *[max_by(name, "_version").alias(name) for name in value_columns]
                )
            unchanged_df = records_df.join(
                changed_keys_df, struct(*self.keys) == col("_changed"), "anti"
            )
            records_df = unchanged_df.unionByName(
                changes_df.select(*records_df.columns)
            )
        return records_df.filter(~col("_removed")).select(*self.schema.names)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the keys in ``df`` belong to."""
        return df.agg(collect_set(self._part_name)).first()[0]

    def exists(self) -> bool:
        return self._last_commit() is not None

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must have unique keys."""
        self._commit(df.withColumn("_removed", lit(False)), {})

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys."""
        self._change(df.withColumn("_removed", lit(False)))

    def replace(self, existing_df: DataFrame, replacement_df: DataFrame) -> None:
        """Replace ``existing_df``, a subset of the table, with ``replacement_df``. Unchanged rows are not written."""

        def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
            return df.select(
                struct(*self.keys).alias("key"),
                struct(*self._values).alias(value_alias),
            )

        joined_df = to_key_value(existing_df, "old").join(
            to_key_value(replacement_df, "new"), "key", "full"
        )
        changes_df = joined_df.filter(~col("old").eqNullSafe(col("new")))
        self._change(
            changes_df.select("key.*", "new.*", col("new").isNull().alias("_removed"))
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by snapshots. A retention job may delete them once their readers finish."""
        active_paths = {
            path for entry in self._manifest().items() for path in self._paths(*entry)
        }
        latest_version = self._last_commit() or ""
        older_paths = [
            (self.folder / name).path
            for name in self.folder.matching("[0-9]*/part=*")
            if name < latest_version
        ]
        return [path for path in older_paths if path not in active_paths]

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def _part_name(self) -> Column:
        return zeroifnull(lit(0) if self.part is None else self.part).cast("string")

    def _paths(self, partition: str, versions: Sequence[str]) -> list[str]:
        return [
            (self.folder / version / f"part={partition}").path for version in versions
        ]

    def _entries(self, paths: Sequence[str]) -> DataFrame:
        return self.folder.spark.read.schema(
            build_schema(self.schema, _removed=BOOLEAN, _version=INT)
        ).parquet(*paths)

    def _change(self, changes_df: DataFrame) -> None:
        manifest = self._commit(changes_df, self._manifest())
        if partitions_to_compact := [
            partition
            for partition, versions in manifest.items()
            if len(versions) > self.change_sets_per_snapshot
        ]:
            remaining_manifest = {
                partition: versions
                for partition, versions in manifest.items()
                if partition not in partitions_to_compact
            }
            self._commit(
                self.read(parts=partitions_to_compact).withColumn(
                    "_removed", lit(False)
                ),
                remaining_manifest,
            )

    def _commit(self, records_df: DataFrame, manifest: Manifest) -> Manifest:
        """Write ``records_df`` as a new version, add it to ``manifest`` and save the manifest in the commit marker."""
        version_number = 1 + max(map(int, self._versions()), default=0)
        version = f"{version_number:010d}"
        output_df = records_df.select(
            *self.schema.names, "_removed", lit(version_number).alias("_version")
        )
        output_df = output_df.withColumn("part", self._part_name)
        version_folder = self.folder / version
        (
            output_df if self.part is None else output_df.hint("rebalance", "part")
        ).write.parquet(version_folder.path, partitionBy="part")
        for name in version_folder.matching("part=*"):
            manifest.setdefault(name.removeprefix("part="), []).append(version)
        version_folder.write_text(_COMMIT_MARKER, json.dumps(manifest))
        return manifest

    def _versions(self) -> list[str]:
        return self.folder.matching("[0-9]*")

    def _last_commit(self) -> str | None:
        return next(
            (
                version
                for version in reversed(self._versions())
                if (self.folder / version / _COMMIT_MARKER).exists()
            ),
            None,
        )

    def _manifest(self) -> Manifest:
        latest_version = self._last_commit()
        return (
            json.loads((self.folder / latest_version).read_text(_COMMIT_MARKER))
            if latest_version
            else {}
        )
