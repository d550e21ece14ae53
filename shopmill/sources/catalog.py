"""Register external tables and namespaces in a Spark catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopmill.functions.columns import quoted
from shopmill.sources import files

DEFAULT_FORMAT = "parquet"


@dataclass(frozen=True)
class Namespace:
    """A catalog-qualified namespace, whose tables resolve regardless of the current catalog."""

    catalog: str
    name: str

    def __str__(self) -> str:
        return f"{quoted(self.catalog)}.{quoted(self.name)}"

    def table(self, name: str) -> str:
        return f"{self}.{quoted(name)}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from downstream plans."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_location(spark, folder)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    file_format: str = DEFAULT_FORMAT,
    *,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table at ``path`` if it does not exist. No files are modified.

    Without ``schema``, Spark infers it and any partition columns from the files. Raises if the
    table exists at another location, to prevent reading or writing the wrong files.
    """
    if spark.catalog.tableExists(name):
        require_location(spark, name, path)
        return
    clauses = [f"CREATE TABLE IF NOT EXISTS {name}"]
    if schema is not None:
        clauses.append(f"({_column_list(schema.fields)})")
    clauses.append(f"USING {quoted(file_format)}")
    if options:
        options_sql = ", ".join(
            f"{_text(key)} {_text(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    clauses.append(f"LOCATION {_location(spark, path)}")
    spark.sql(" ".join(clauses))
    if (partition_by or schema is None) and files.glob_exists(spark, f"{path}/*=*"):
        spark.catalog.recoverPartitions(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or repoint table ``name`` at ``path``, keeping its previous location on failure."""

    def register() -> None:
        register_table(
            spark,
            name,
            path,
            schema,
            file_format,
            partition_by=partition_by,
            options=options,
        )

    if not spark.catalog.tableExists(name):
        register()
        return
    metadata = _describe(spark, name)
    was_partitioned = bool(metadata.get("partition_columns"))
    same_format = metadata["provider"].lower() == file_format.lower()
    if same_format and not (partition_by or was_partitioned or options):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_location(spark, path)}")
        add_missing_columns(spark, name, schema)
        return
    # Format and options cannot be altered, and partitions have their own locations, so drop and
    # recreate the table. No files are modified.
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{name} owns its files, and cannot be pointed at others.")
    [(previous_ddl,)] = spark.sql(f"SHOW CREATE TABLE {name}").collect()
    spark.sql(f"DROP TABLE {name}")
    try:
        register()
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(previous_ddl)
        if was_partitioned:
            spark.catalog.recoverPartitions(name)
        raise


def get_table_format(spark: SparkSession, name: str) -> str:
    """Return the file format of a catalog table."""
    return _describe(spark, name)["provider"].lower()


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add any missing ``schema`` columns to a table. They read as null from existing files."""
    existing_columns = spark.table(name).columns
    missing_fields = [field for field in schema if field.name not in existing_columns]
    if missing_fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_column_list(missing_fields)})")


def require_location(
    spark: SparkSession, name: str, path: str, *, or_below: bool = False
) -> None:
    """Raise unless the table's location is ``path`` or, with ``or_below``, a direct subfolder."""
    location = _describe(spark, name)["location"]
    candidate_paths = {
        files.qualify_path(spark, uri) for uri in {location, unquote(location)}
    }
    if or_below:
        candidate_paths |= {uri.rpartition("/")[0] for uri in candidate_paths}
    if files.qualify_path(spark, path) not in candidate_paths:
        raise ValueError(f"{name} already stands for {location}, not for {path}.")


def _describe(spark: SparkSession, name: str) -> dict[str, Any]:
    [(metadata_json,)] = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
    return json.loads(metadata_json)


def _column_list(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _location(spark: SparkSession, path: str) -> str:
    return _text(files.qualify_path(spark, path))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
