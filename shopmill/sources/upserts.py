"""A merge-on-read table that supports streaming upserts without a full rewrite per batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from shopmill.operators.joins import lookup
from shopmill.operators.picking import get_top_row_per_key
from shopmill.session import with_size_stats
from shopmill.sources import catalog, files
from shopmill.sources.batches import BatchTable
from shopmill.sources.snapshots import SnapshotTable
from shopmill.tables import extend_schema


@dataclass(frozen=True)
class UpsertTable:
    """A base snapshot plus the change batches written after it.

    For each updated key, reads return the row with the highest ``version`` column values,
    regardless of write order. An upsert's cost depends only on its own rows. Every
    ``compact_after`` batches, the changes are compacted into a new snapshot to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    compact_after: int = 100
    file_format: str = catalog.DEFAULT_FORMAT

    def adopt(self, location: str) -> None:
        """Use existing files as the base snapshot. Any update supersedes an unversioned row."""
        self._snapshot.adopt(location, self.schema)

    def upsert(
        self, df: DataFrame, batch_label: str, is_new: Column | None = None
    ) -> None:
        """Upsert one batch of rows. Keys must be non-null.

        ``is_new`` marks rows whose key is known not to exist in the table yet, so they can skip
        deduplication on read.
        """
        if self._snapshot.last_batch() == batch_label:
            # Already compacted. A stateful stream must still consume the batch to commit its state.
            df.count()
            return
        is_update = F.lit(True) if is_new is None else ~is_new
        changelog = self._changes()
        changelog.declare(extend_schema(self.schema, _replaces=BooleanType()))
        changelog.write(
            df.select(*self.schema.names, is_update.alias("_replaces")), batch_label
        )
        if len(files.children(self.spark, changelog.path)) > self.compact_after:
            self._snapshot.replace(self.read(), batch_label)

    def read(self) -> DataFrame:
        snapshot = self._snapshot
        changelog = self._changes()
        base_df = catalog.empty_table(self.spark, self.schema)
        if snapshot.exists():
            base_df = snapshot.read()
        if not changelog.exists():
            return base_df
        changes_df = changelog.read()
        df = base_df.unionByName(changes_df.drop("_replaces"))
        updated_keys_df = with_size_stats(
            changes_df.where("_replaces").select(*self.keys).distinct()
        )
        candidates_df = lookup(
            df.where(F.isnotnull(self.version[0])),
            updated_keys_df,
            self.keys,
            "left_semi",
        )
        unchanged_df = lookup(df, updated_keys_df, self.keys, "left_anti")
        latest_df = get_top_row_per_key(candidates_df, self.keys, self.version)
        return unchanged_df.unionByName(latest_df).select(*self.schema.names)

    @property
    def _snapshot(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, self.file_format)

    def _changes(self) -> BatchTable:
        changelog_path = f"{self.path}/v{self._snapshot.version():010d}-changes"
        return BatchTable(self.spark, changelog_path, file_format=self.file_format)
