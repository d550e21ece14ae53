"""An append-only table with idempotent batch writes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopmill.sources import catalog, files

# A period is identified by the ``unix_date`` of its first day, or None for rows with a null date.
Periods = Iterable[int | None]

_BATCH = "_batch"
_PERIOD = "_period"
_NULL_PERIOD = "none"
_DEFAULT_BATCH_LABEL = "adopted"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch, or by period and then batch.

    After a crash, a stream replays its in-flight batch. The replay has the same label, so it
    overwrites the first attempt instead of duplicating it. This class can also read plain files
    and folders written by other tools.

    ``period`` is a SQL expression for the first day of a row's period. It enables partition
    pruning: files outside the requested periods are neither listed nor opened.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    period: str | None = None
    file_format: str = catalog.DEFAULT_FORMAT

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def declare(self, schema: StructType) -> None:
        """Create the table or add missing columns. Existing files are never rewritten."""
        entry = self._schemas.latest()
        stored_schema = StructType.fromJson(entry["schema"]) if entry else StructType()
        merged_schema = _merge_schemas(stored_schema, schema)
        if merged_schema != stored_schema:
            self._schemas.add({"schema": merged_schema.jsonValue()}, after=entry)
        if self.name:
            catalog.register_table(
                self.spark,
                self.name,
                self.path,
                merged_schema,
                self.file_format,
                options=_RECURSIVE_READ_OPTIONS,
            )
            catalog.add_missing_columns(self.spark, self.name, merged_schema)

    def schema(self) -> StructType:
        """Return the declared schema, or infer it from the files if none was declared."""
        entry = self._schemas.latest()
        if entry:
            return StructType.fromJson(entry["schema"])
        return self.read_files().schema

    def read_files(self) -> DataFrame:
        """Read all rows with the schema inferred from the files instead of the declared one."""
        return self.spark.read.load(
            self.path, self.file_format, **_RECURSIVE_READ_OPTIONS
        )

    def write(self, df: DataFrame, batch_label: str) -> int:
        """Write ``df`` as the batch ``batch_label`` and return the number of rows written."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if self.period:
            writer = self._writer(observed_df, F.lit(batch_label)).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.save(self.path, self.file_format, "overwrite")
        else:
            observed_df.write.save(
                f"{self.path}/{_BATCH}={batch_label}", self.file_format, "overwrite"
            )
        if self.name:
            self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def copy_from(self, source_df: DataFrame) -> None:
        """Create this table from a plain scan of another table's files, without a shuffle.

        Batch labels are preserved, so replaying a batch after the migration is still
        idempotent. The catalog entry is not updated; see :meth:`take_name`.
        """
        # Write a zero-row file to preserve the schema even if the table is empty.
        source_df.limit(0).write.save(f"{self.path}/{_BATCH}=empty", self.file_format)
        source_label = F.regexp_extract(
            "_metadata.file_path", f"/{_BATCH}=([^/]+)/[^/]+$", 1
        )
        batch_label = F.when(source_label != "", source_label).otherwise(
            _DEFAULT_BATCH_LABEL
        )
        self._writer(source_df, batch_label).save(self.path, self.file_format, "append")
        self._schemas.add(
            {"schema": _merge_schemas(StructType(), source_df.schema).jsonValue()},
            after={},
        )

    def take_name(self) -> None:
        """Point the table's catalog entry at these files, replacing any previous location."""
        catalog.register_external_table(
            self.spark,
            self.name,
            self.path,
            self.schema(),
            self.file_format,
            options=_RECURSIVE_READ_OPTIONS,
        )

    def periods_of(self, df: DataFrame) -> list[int | None]:
        return [
            day
            for (day,) in df.selectExpr(f"unix_date({self.period})")
            .distinct()
            .collect()
        ]

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read all rows, or only those in ``periods`` plus any not partitioned by period."""
        paths = [self.path] if periods is None else self._folders(periods)
        return self.spark.read.load(
            paths, self.file_format, self.schema(), **_RECURSIVE_READ_OPTIONS
        )

    def read_batch(self, batch_label: str, periods: Periods | None = None) -> DataFrame:
        return self.read(periods).where(_batch_path_filter(batch_label))

    def read_without(
        self, batch_label: str, periods: Periods | None = None
    ) -> DataFrame:
        """Read the rows of every batch except ``batch_label``."""
        return self.read(periods).where(~_batch_path_filter(batch_label))

    def stream(self) -> DataFrame:
        """Read the table as a stream that processes each file once.

        A rewritten batch is redelivered as new files, which replace any of its unread files.
        """
        path = self.path
        if files.is_file(self.spark, path):
            # The file source requires a folder or a glob, so match the single file with a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        options = {
            **_RECURSIVE_READ_OPTIONS,
            **files.ANY_FILE_AGE,
            "ignoreMissingFiles": "true",
        }
        return self.spark.readStream.load(
            path, self.file_format, self.schema(), **options
        )

    @property
    def _schemas(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/_schemas")

    def _writer(self, df: DataFrame, batch_label: Column) -> DataFrameWriter:
        partition_columns = {_BATCH: batch_label}
        if self.period:
            period = F.expr(
                f"coalesce(string(unix_date({self.period})), '{_NULL_PERIOD}')"
            )
            partition_columns = {_PERIOD: period, **partition_columns}
        return df.withColumns(partition_columns).write.partitionBy(*partition_columns)

    def _folders(self, periods: Periods) -> list[str]:
        partition_names = {
            f"{_PERIOD}={_NULL_PERIOD if day is None else day}" for day in periods
        }
        return [
            f"{self.path}/{name}"
            for name in files.children(self.spark, self.path)
            if name in partition_names
            or name.startswith(_BATCH)
            or not name.startswith(("_", "."))
        ]


def _batch_path_filter(batch_label: str) -> Column:
    """Match a batch by file path, which lets Spark skip other files without opening them."""
    return F.col("_metadata.file_path").contains(f"/{_BATCH}={batch_label}/")


def _merge_schemas(stored_schema: StructType, new_schema: StructType) -> StructType:
    column_types = {field.name: field.dataType for field in stored_schema}
    for field in new_schema:
        if column_types.setdefault(field.name, field.dataType) != field.dataType:
            raise ValueError(
                f"Column {field.name} is stored as {column_types[field.name].simpleString()} "
                f"and cannot become {field.dataType.simpleString()}."
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
