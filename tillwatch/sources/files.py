"""File utilities for any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_HIGH_CARDINALITY_TYPES = ("double", "float", "timestamp", "timestamp_ntz")


class SharedPath:
    """A path on HDFS, an object store or the local disk, with a minimal ``pathlib``-style API."""

    def __init__(self, spark: SparkSession, path: object):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path).rstrip("/")
        self._path = self._hadoop_path(self._text)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return self._on_same_system(f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which does not depend on the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_empty_folder(self) -> bool:
        return (
            self._files.isDirectory(self._path)
            and len(self._files.listStatus(self._path)) == 0
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this path and everything under it."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_path = (
            self._on_same_system(self._path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, destination: SharedPath) -> None:
        """Move this path to ``destination``, which must not already exist."""
        if destination.exists():
            raise FileExistsError(str(destination))
        self._files.mkdirs(destination._path.getParent())
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not rename {self} to {destination}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a temporary subdirectory that is deleted recursively on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)

    def _on_same_system(self, path: str) -> SharedPath:
        other = copy(self)
        other._text, other._path = path, self._hadoop_path(path)
        return other


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for floating-point and timestamp columns.

    Dictionary encoding is slow for these high-cardinality columns and saves little space.
    """
    plain_columns = (
        column for column, dtype in df.dtypes if dtype in _HIGH_CARDINALITY_TYPES
    )
    return df.write.options(
        **{f"parquet.enable.dictionary#{column}": False for column in plain_columns}
    )
