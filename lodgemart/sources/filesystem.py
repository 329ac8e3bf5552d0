"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique folder name that sorts by timestamp."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty folder, ignoring hidden and marker files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in statuses
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that later runs resolve it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in a folder that matches a glob pattern, or ``None``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 text file. See ``write_bytes_atomic``."""
    write_bytes_atomic(spark, folder, name, text.encode())


def write_bytes_atomic(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Atomically create a small file by renaming a temporary file. Never overwrites an existing file."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/_draft_{unique_name()}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another run")


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under ``parent``. Only that folder is deleted when the application exits."""
    path, fs, hadoop_path = _make_new_folder(spark, parent, f"{prefix}_")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under ``parent``. Only that folder is deleted when the context exits."""
    path, fs, hadoop_path = _make_new_folder(spark, parent, f"{prefix}_")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class FolderManager:
    """Creates and tracks folders, so that cleanup only deletes folders created by this instance."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: dict[str, tuple[JavaObject, JavaObject]] = {}

    def make(self, parent: str, prefix: str) -> str:
        """Create a new folder under ``parent`` and return its path."""
        path, fs, hadoop_path = _make_new_folder(self._spark, parent, prefix)
        self._made[path] = fs, hadoop_path
        return path

    def remove_all_but(self, retained_paths: Collection[str]) -> None:
        """Delete the folders created by this instance, except those in ``retained_paths``."""
        for path in self._made.keys() - retained_paths:
            fs, hadoop_path = self._made.pop(path)
            fs.delete(hadoop_path, True)


def _make_new_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, JavaObject, JavaObject]:
    path = f"{parent.rstrip('/')}/{prefix}{unique_name()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create the new folder {path}")
    return path, fs, hadoop_path
