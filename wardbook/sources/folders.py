"""Directory and small text file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory that may not exist yet. ``folder / "name"`` returns a subdirectory."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Create and yield a temporary subdirectory. Only that subdirectory is deleted on exit."""
        temp_folder = self / f"temporary-{uuid4().hex}"
        temp_folder.create()
        try:
            yield temp_folder
        finally:
            fs, hadoop_path = temp_folder._locate()
            fs.delete(hadoop_path, True)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        fs, hadoop_path = (self / pattern)._locate()
        depth = pattern.count("/") + 1
        statuses = fs.globStatus(hadoop_path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def require_only(self, prefix: str) -> None:
        """Raise if any non-hidden entry does not start with ``prefix``, to guard against overwriting the wrong path."""
        if unexpected_names := [
            name
            for name in self.matching("*")
            if not name.startswith((prefix, "_", "."))
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected_names[0]}, which is no part of the table to be overwritten"
            )

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        fs, temp_path = (self / f".draft-{uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._locate()[1]):
            raise OSError(f"could not write {name} in {self.path}")

    def read_text(self, name: str) -> str:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
