"""Gold tables, written by full overwrite or by overwriting monthly partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import PERIOD_COLUMNS, period_columns
from shopmill.sources import catalog, files
from shopmill.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class MartTable:
    """A catalog table backed by its own directory. Writes return the number of rows written."""

    spark: SparkSession
    name: str
    path: str
    file_format: str = catalog.DEFAULT_FORMAT

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the table with ``df``, leaving it unchanged if the write fails.

        The data is written to a new directory before the catalog entry is pointed at it.
        Empty-string partition values are rejected because paths cannot distinguish them from null.
        """
        for name in partition_by:
            error = F.raise_error(
                f"{self.name} cannot be partitioned by an empty {name}."
            )
            is_empty = F.col(name).cast("string") == ""
            df = df.withColumn(name, F.when(is_empty, error).otherwise(F.col(name)))
        if self.exists():
            catalog.require_location(self.spark, self.name, self.path, or_below=True)
            df = self._in_stored_order(df)
        snapshot_table = SnapshotTable(
            self.spark, self.path, self.file_format, partition_by
        )
        observation = Observation()
        snapshot_table.replace(_prepare_write(df, partition_by, observation))
        snapshot_table.register(self.name)
        return observation.get["rows"]

    def replace_periods(self, df: DataFrame, date_column: str | None = None) -> int:
        """Overwrite the monthly partitions present in ``df``, leaving all others untouched.

        ``df`` must have ``year`` and ``month`` columns unless they are derived from
        ``date_column``. It must contain the complete data for each month it covers.
        """
        if date_column:
            df = df.select("*", *period_columns(date_column))
        files.make_folder(self.spark, self.path)
        catalog.register_table(
            self.spark,
            self.name,
            self.path,
            df.schema,
            self.file_format,
            partition_by=PERIOD_COLUMNS,
            options={"partitionOverwriteMode": "dynamic"},
        )
        observation = Observation()
        observed_df = _prepare_write(
            self._in_stored_order(df), PERIOD_COLUMNS, observation
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        return observation.get["rows"]

    def superseded(self) -> list[str]:
        """List the directories superseded by :meth:`replace`, eligible for retention cleanup."""
        return SnapshotTable(self.spark, self.path).superseded()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        columns = self.read().columns
        if set(columns) != set(df.columns):
            raise ValueError(
                f"{self.name} has the columns {columns}, not {df.columns}."
            )
        return df.select(*columns)


def _prepare_write(
    df: DataFrame, partition_by: Sequence[str], observation: Observation
) -> DataFrame:
    if partition_by:
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        df = df.hint("rebalance", *partition_by)
    return df.observe(observation, F.count("*").alias("rows"))
