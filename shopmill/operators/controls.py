"""Checksums and control totals for reconciling a table after a copy or move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from shopmill.functions.columns import quoted
from shopmill.session import run_concurrently

_HASH_SEEDS = (1, 2)


class CopyMismatchError(ValueError):
    """Raised when a copy's schema or rows differ from its source."""


def verify_copy(source: DataFrame, copy: DataFrame) -> int:
    """Verify that the schema and rows match, including duplicates, and return the row count.

    The tables are compared by row count and by the sums of two 64-bit hashes of every row. This
    scans each table once, shuffles no rows, and is independent of row order and file layout.
    """
    if copy.dtypes != source.dtypes:
        raise CopyMismatchError(
            f"The copy has the columns {copy.dtypes} instead of {source.dtypes}."
        )
    checksum_jobs = [_compute_checksum(df).first for df in (source, copy)]
    expected, actual = run_concurrently(source.sparkSession, checksum_jobs)
    if actual.rows != expected.rows:
        raise CopyMismatchError(
            f"The copy has {actual.rows} rows instead of {expected.rows}."
        )
    if actual != expected:
        raise CopyMismatchError("The copy has other values than its source.")
    return actual.rows


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``control_total`` per ``column_name`` in one scan.

    The total sums byte lengths for strings, values for numbers, epoch days for dates, whole epoch
    seconds for timestamps, and 1 for each true boolean. It is 0 for an empty or all-null column.
    """
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(field.name))).alias("null_count"),
            F.coalesce(F.sum(_control_value(field).cast("double")), F.lit(0.0)).alias(
                "control_total"
            ),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("figures")).select(F.inline("figures"))


def _compute_checksum(df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    inputs = [
        col for name in map(quoted, df.columns) for col in (F.isnull(name), F.col(name))
    ]
    hashes = [
        F.xxhash64(F.lit(seed), *inputs).cast("decimal(28,0)") for seed in _HASH_SEEDS
    ]
    return df.agg(F.count("*").alias("rows"), *map(F.sum, hashes))


def _control_value(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    match field.dataType:
        case StringType() | BinaryType():
            return F.octet_length(value)
        case DateType():
            return F.unix_date(value)
        case TimestampType():
            return F.unix_seconds(value)
        case TimestampNTZType():
            hours = F.unix_date(value.cast("date")).cast("long") * 24 + F.hour(value)
            return (hours * 60 + F.minute(value)) * 60 + F.second(value)
    return value
