"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


class StoragePath:
    """A Hadoop path wrapper for file operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def contains(self, other: StoragePath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self._uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def sizes(self) -> dict[str, int]:
        """Map each entry's name to its size in bytes. Empty if the directory does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def matches(self) -> list[StoragePath]:
        """Expand this path as a glob and return the matching paths."""
        entries = self._system.globStatus(self._path) or []
        return [
            StoragePath(self._spark, entry.getPath().toString()) for entry in entries
        ]

    def rename(self, target: StoragePath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_path = StoragePath(
            self._spark, f"{self._uri.rpartition('/')[0]}/.{uuid4().hex}.draft"
        )
        with closing(self._system.create(temp_path._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.exists():
            raise FileExistsError(self._uri)
        temp_path.rename(self)

    def create_scratch_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this path recursively. Only use it on data the caller wrote in this run."""
        self._system.delete(self._path, True)


def validate_no_path_overlap(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if overwriting `output` would delete input, or it would be read as input."""
    target = StoragePath(spark, output)
    for path in StoragePath(spark, source).matches():
        if target.contains(path):
            raise ValueError(f"the output {output} holds the input {source}")
        if path.contains(target):
            raise ValueError(
                f"a run on {source} would take its output {output} for a delivery"
            )


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a temporary sibling path that is renamed to `output` only if the block succeeds.

    Any existing output is kept as a backup at `OUTPUT.replaced-...`.
    """
    target = StoragePath(spark, output)
    suffix = uuid4().hex
    temp_path = StoragePath(spark, f"{target}.draft-{suffix}")
    backup_path = StoragePath(spark, f"{target}.replaced-{suffix}")
    try:
        yield str(temp_path)
        if target.exists():
            _log.warning(
                "Replacing the existing output %s; it is kept as %s",
                output,
                backup_path,
            )
            target.rename(backup_path)
        temp_path.rename(target)
    except BaseException:
        if backup_path.exists() and not target.exists():
            backup_path.rename(target)
        temp_path.discard()
        raise


def warn_if_overwriting(spark: SparkSession, output: str) -> None:
    """Log a warning if an existing output is about to be overwritten."""
    if StoragePath(spark, output).exists():
        _log.warning("Replacing the existing output %s", output)
