"""A versioned table with atomic overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmill.sources import catalog, files


@dataclass(frozen=True)
class SnapshotTable:
    """A table with one directory per version and a commit log that points to the current one.

    The commit is written after the data, so a failed run leaves the previous version readable,
    and a query can safely read the version it overwrites. Concurrent writers are not supported.
    ``file_format`` applies only to new tables; an existing table keeps its stored format.
    """

    spark: SparkSession
    path: str
    file_format: str = catalog.DEFAULT_FORMAT
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._notes.latest())

    def version(self) -> int:
        """Return the current version (the number of commits), or 0 if the table does not exist."""
        return self._notes.latest().get("number", 0)

    def last_batch(self) -> str | None:
        """Return the label of the micro-batch that wrote the current version."""
        return self._notes.latest().get("batch")

    def stored_format(self) -> str:
        return self._format(self._notes.latest())

    def location(self) -> str:
        """Return the directory of the current version."""
        return self._location(self._note_in_force())

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Read the current version. With an ``if_missing`` schema, a missing table reads as empty."""
        if if_missing is not None and not self.exists():
            return catalog.empty_table(self.spark, if_missing)
        return self._read(self._note_in_force())

    def adopt(self, location: str, schema: StructType | None = None) -> None:
        """Commit existing files as the first version, without copying or modifying them."""
        schema = schema or self.spark.read.load(location, self.file_format).schema
        commit = {
            "adopted": files.qualify_path(self.spark, location),
            "schema": schema.jsonValue(),
        }
        self._notes.add({**commit, "format": self.file_format}, after={})

    def replace(self, df: DataFrame, batch_label: str | None = None) -> None:
        self._publish(df, batch_label, self._notes.latest())

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
        batch_label: str | None = None,
    ) -> None:
        """Overwrite the table with ``transform(table)``, treating a missing table as empty.

        This is a no-op if ``batch_label`` already wrote the current version, so a stream can
        retry its last micro-batch even when the transform is not idempotent.
        """
        commit = self._notes.latest()
        if batch_label is None or commit.get("batch") != batch_label:
            current_df = (
                self._read(commit)
                if commit
                else catalog.empty_table(self.spark, schema)
            )
            self._publish(transform(current_df), batch_label, commit)

    def convert(
        self, file_format: str, verify: Callable[[DataFrame, DataFrame], int]
    ) -> int:
        """Rewrite the table in another file format, which subsequent versions also use.

        ``verify`` receives the original and the copy, whose schema is inferred from the new
        files, and returns the row count. If it raises, the copy is not committed.
        """
        prev_commit = self._note_in_force()
        df = self._read(prev_commit)
        commit = self._write(df, prev_commit.get("batch"), prev_commit, file_format)
        row_count = verify(
            df, self.spark.read.load(self._location(commit), file_format)
        )
        self._notes.add(commit, after=prev_commit)
        return row_count

    def register(self, name: str) -> None:
        """Register the current version in the catalog as ``name``."""
        commit = self._note_in_force()
        schema = StructType.fromJson(commit["schema"])
        location = self._location(commit)
        file_format = self._format(commit)
        catalog.register_external_table(
            self.spark, name, location, schema, file_format, self.partition_by
        )

    def superseded(self) -> list[str]:
        """List the directories of earlier versions, eligible for retention cleanup."""
        current_prefix = _version_prefix(self.version())
        names = files.children(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if _version_prefix(0) < name < current_prefix
        ]

    @property
    def _notes(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/_versions")

    def _note_in_force(self) -> dict[str, Any]:
        commit = self._notes.latest()
        if not commit:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return commit

    def _location(self, commit: dict[str, Any]) -> str:
        return commit.get("adopted") or f"{self.path}/{commit['folder']}"

    def _format(self, commit: dict[str, Any]) -> str:
        return commit.get("format", self.file_format)

    def _read(self, commit: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        return self.spark.read.load(
            self._location(commit), self._format(commit), schema
        )

    def _publish(
        self, df: DataFrame, batch_label: str | None, prev_commit: dict[str, Any]
    ) -> None:
        self._notes.add(
            self._write(df, batch_label, prev_commit, self._format(prev_commit)),
            after=prev_commit,
        )

    def _write(
        self,
        df: DataFrame,
        batch_label: str | None,
        prev_commit: dict[str, Any],
        file_format: str,
    ) -> dict[str, Any]:
        """Write the next version's data files and return its log entry without committing it."""
        version_dir = f"{_version_prefix(prev_commit.get('number', 0) + 1)}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*self.partition_by).save(
            f"{self.path}/{version_dir}", file_format
        )
        schema = df.schema.jsonValue()
        return {
            "folder": version_dir,
            "format": file_format,
            "schema": schema,
            "batch": batch_label,
        }


def _version_prefix(version: int) -> str:
    return f"v{version:010d}"
