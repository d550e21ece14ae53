"""Schema inference and validation against declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.functions.csv_text import field_text, is_blank, split_fields
from shopmill.functions.text_values import compatible_type_mask, narrowest_type
from shopmill.sources.landing import (
    IS_FIRST,
    LINE,
    PATH,
    mark_first_lines,
    with_source_file,
)
from shopmill.tables import SOURCE_FILE

MISSING = "missing"
TYPE_MISMATCH = "type_mismatch"
OK = "ok"


@dataclass(frozen=True)
class SchemaIssue:
    column_name: str
    issue: str
    expected_type: str
    actual_type: str | None


class SchemaMismatch(ValueError):
    """Raised when data does not match its declared schema. See ``issues`` for details."""

    def __init__(self, issues: Sequence[SchemaIssue]) -> None:
        super().__init__("Schema validation failed")
        self.issues = list(issues)
        for issue in issues:
            self.add_note(str(issue))


def find_schema_issues(actual: StructType, expected: StructType) -> list[SchemaIssue]:
    """Return an issue for each expected column that is missing or has the wrong type.

    Names and types must match exactly. Extra columns, column order and nullability are ignored.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    comparisons = [
        (field.name, field.dataType.simpleString(), actual_types.get(field.name))
        for field in expected
    ]
    return [
        SchemaIssue(
            name, TYPE_MISMATCH if actual_type else MISSING, expected_type, actual_type
        )
        for name, expected_type, actual_type in comparisons
        if actual_type != expected_type
    ]


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` on any issue. Runs before every load and reads no rows."""
    issues = find_schema_issues(actual, expected)
    if issues:
        raise SchemaMismatch(issues)


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse each file's header line into a ``_names`` array of column names."""
    return headers.select(
        PATH, F.transform(split_fields(F.col(LINE)), field_text).alias("_names")
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Return ``value_count`` and the ``types`` compatible with all values, per CSV file and column.

    A single scan aggregates fields by position and type, so only a few rows per file are
    shuffled. For duplicate header names, the first position is used. Unnamed positions produce a
    single row with a null ``column_name``.
    """
    is_header, text = F.col(IS_FIRST), F.col("text")
    position_stats = (
        mark_first_lines(lines)
        .where(is_header | ~is_blank(F.col(LINE)))
        .select(
            PATH,
            IS_FIRST,
            F.posexplode(split_fields(F.col(LINE))).alias("pos", "field"),
        )
        .withColumn("text", field_text(F.col("field")))
        .withColumns(
            {"name": F.when(is_header, text), "text": F.when(~is_header, text)}
        )
        .groupBy(PATH, "pos", "name")
        .agg(
            F.bit_and(F.when(text.isNotNull(), compatible_type_mask(text))).alias(
                "types"
            ),
            F.count(text).alias("value_count"),
        )
    )
    column_stats = (
        position_stats.repartition(PATH)
        .withColumn("column_name", F.max("name").over(Window.partitionBy(PATH, "pos")))
        .withColumn("first", F.min("pos").over(Window.partitionBy(PATH, "column_name")))
        .where("pos = first")
    )
    return (
        with_source_file(column_stats)
        .groupBy(SOURCE_FILE, "column_name")
        .agg(
            F.bit_and("types").alias("types"),
            F.coalesce(F.sum("value_count"), F.lit(0)).alias("value_count"),
            F.min("pos").alias("position"),
        )
    )


def infer_columns(profile: DataFrame) -> DataFrame:
    """Infer each column's mean position and the narrowest type that fits all values across files."""
    return (
        profile.where(F.isnotnull("column_name"))
        .groupBy("column_name")
        .agg(
            narrowest_type(F.bit_and("types")).alias("inferred_type"),
            F.count("*").alias("file_count"),
            F.sum("value_count").alias("value_count"),
            F.avg("position").alias("position"),
        )
    )


def validate_file_schemas(profile: DataFrame, expected: StructType) -> DataFrame:
    """Validate each file against ``expected``, using the rules of :func:`find_schema_issues`."""
    actual_type = narrowest_type(F.col("types"))
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("expected_type"),
            F.max(F.when(F.col("column_name") == field.name, actual_type)).alias(
                "actual_type"
            ),
        )
        for field in expected
    ]
    issue = (
        F.when(F.isnull("actual_type"), MISSING)
        .when(F.col("actual_type") != F.col("expected_type"), TYPE_MISMATCH)
        .otherwise(OK)
    )
    file_passes = F.every(F.col("issue") == OK).over(Window.partitionBy("file_name"))
    return (
        profile.groupBy(F.col(SOURCE_FILE).alias("file_name"))
        .agg(F.array(*column_structs).alias("columns"))
        .select("file_name", F.inline("columns"))
        .withColumn("issue", issue)
        .withColumn("file_passes", file_passes)
    )
