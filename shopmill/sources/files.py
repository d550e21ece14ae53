"""File and metadata utilities for any Hadoop-compatible file system. These handle no table data."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than its newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_BATCH_BYTES_PER_CORE = 2**30

_temporary_folders: set[str] = set()


def stream_options(spark: SparkSession, batch_bytes: int | None) -> dict[str, str]:
    """Return file stream options that split a large backlog into batches the cluster can handle."""
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return {**ANY_FILE_AGE, "maxBytesPerTrigger": str(batch_bytes)}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves the same everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make {folder}.")


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Raises if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder that this application created with ``make_temporary_folder``."""
    if folder not in _temporary_folders:
        raise ValueError(f"{folder} is not a temporary folder of this application.")
    _temporary_folders.remove(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered, immutable JSON files. The latest is the current state."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, including its ``number``, or an empty dict if there is none.

        Versions are contiguous, so a binary search finds the latest without a costly listing.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path(version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        latest_version = (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        )
        return self.note(latest_version) if latest_version else {}

    def note(self, version: int) -> dict[str, Any]:
        return read_json(self.spark, self._path(version))

    def add(self, entry: dict[str, Any], *, after: dict[str, Any]) -> None:
        """Commit the entry that follows ``after``. Fails if a concurrent writer committed first."""
        version = after.get("number", 0) + 1
        write_json(self.spark, self._path(version), {**entry, "number": version})

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
