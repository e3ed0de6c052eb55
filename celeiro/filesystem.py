"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark skips names with these prefixes (markers, checksums, staging) when reading data.
HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class StoragePath:
    """A local, HDFS or object store path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def folders(self) -> list[StoragePath]:
        """List the immediate subfolders, sorted by name."""
        return [self / name for name, is_folder in sorted(self._entries()) if is_folder]

    def data_files(self, suffix: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of the files under this folder that Spark would read."""
        for name, is_folder in self._entries():
            if name.startswith(HIDDEN_PREFIXES):
                continue
            if is_folder:
                yield from (
                    f"{name}/{child}" for child in (self / name).data_files(suffix)
                )
            elif name.endswith(suffix):
                yield name

    def holds_data(self, suffix: str = "") -> bool:
        return next(self.data_files(suffix), None) is not None

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._hadoop()
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        fs, path = self._hadoop()
        _, destination = target._hadoop()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, prefix: str = "") -> StoragePath:
        """Create a uniquely named subfolder."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def temporary_folder(self, prefix: str) -> StoragePath:
        """Create a unique subfolder that is deleted when the Spark application exits."""
        folder = self.new_folder(prefix)
        fs, path = folder._hadoop()
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def working_folder(self) -> Iterator[StoragePath]:
        """Yield a unique subfolder that is deleted on success and kept for recovery on failure."""
        folder = self.new_folder()
        yield folder
        fs, path = folder._hadoop()
        fs.delete(path, True)

    def _entries(self) -> Iterator[tuple[str, bool]]:
        fs, path = self._hadoop()
        if fs.exists(path):
            for status in fs.listStatus(path):
                yield status.getPath().getName(), status.isDirectory()

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
