"""SCD Type 2: a change expires the current version of a row and inserts a new one.

A *flag-based* history has ``is_current`` and ``updated_at`` (insert time for current rows, expiry
time otherwise). An *effective-dated* history has ``valid_from``, ``valid_to`` and ``is_current``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from shopmill.functions.columns import any_null
from shopmill.functions.dates import time_literal
from shopmill.operators.joins import lookup
from shopmill.operators.picking import get_top_row_per_key
from shopmill.operators.rows import replicate_rows, union_all, with_nearest_time
from shopmill.session import with_size_stats
from shopmill.tables import INGEST_TIME, SOURCE_FILE, TableSpec, extend_schema


def merge(
    history: DataFrame, source: DataFrame, table: TableSpec, run_time: datetime
) -> DataFrame:
    """Merge ``source``, which has one row per key, into a flag-based history.

    Current rows that differ from their source row are expired, and the source row is inserted
    unless an identical current row exists. Expired rows pass through without a shuffle.
    """
    history = history.unionByName(source.limit(0), allowMissingColumns=True)
    current = history.where("is_current")
    row_struct = F.struct(*table.columns)

    incoming = source.select(*table.keys, row_struct.alias("_row"))
    updated = _expire(
        lookup(current, incoming, table.keys), F.col("_row") != row_struct, run_time
    )
    inserts = (
        incoming.join(
            current.select(row_struct.alias("_row")).distinct(), "_row", "left_anti"
        )
        .select("_row.*")
        .withColumns({"is_current": F.lit(True), "updated_at": time_literal(run_time)})
    )
    existing = history.where("NOT is_current").unionByName(updated.drop("_row"))
    return existing.unionByName(inserts, allowMissingColumns=True)


def repair(history: DataFrame, table: TableSpec, run_time: datetime) -> DataFrame:
    """Ensure each non-null key in a flag-based history has exactly one current row.

    If a key has several current rows, all but the latest are expired. If it has none, a copy of
    its latest row is inserted as current. No rows are deleted.
    """
    version = F.struct("is_current", "updated_at", *table.values)
    keys_to_repair = with_size_stats(
        history.where(~any_null(table.keys))
        .groupBy(*table.keys)
        .agg(F.max(version).alias("_best"), F.count_if("is_current").alias("_current"))
        .where(F.col("_current") != 1)
        .drop("_current")
    )
    updated_at = F.when(F.col("is_current"), F.col("updated_at")).otherwise(
        time_literal(run_time)
    )
    repaired_current = keys_to_repair.select(*table.keys, "_best.*").withColumns(
        {"updated_at": updated_at, "is_current": F.lit(True)}
    )

    current = lookup(history.where("is_current"), keys_to_repair, table.keys)
    is_latest = F.col("_best").eqNullSafe(version)
    other_versions = _expire(
        current.where(~is_latest), F.isnotnull("_best"), run_time
    ).drop("_best")
    # Exact duplicates of the latest row are indistinguishable: count them and expire all but one.
    duplicate_counts = (
        current.where(is_latest)
        .groupBy(*history.columns)
        .agg((F.count("*") - 1).alias("_spare"))
    )
    duplicates = _expire(
        replicate_rows(duplicate_counts, "_spare", "_copy").drop("_copy"),
        F.lit(True),
        run_time,
    )
    return union_all(
        [history.where("NOT is_current"), other_versions, duplicates, repaired_current]
    )


def build_validity_intervals(history: DataFrame, table: TableSpec) -> DataFrame:
    """Convert a flag-based history to an effective-dated one, dropping rows with null keys.

    An expired version ends at its ``updated_at`` and starts when the previous version ended; the
    start of the oldest is unknown. A current version starts at its ``updated_at``.
    """
    valid_df = history.where(~any_null(table.keys))
    current = valid_df.where("is_current").withColumnRenamed("updated_at", "valid_from")
    expired = valid_df.where("NOT is_current").withColumnRenamed(
        "updated_at", "valid_to"
    )
    join_keys = [*table.keys, "valid_to"]
    start_times = with_nearest_time(
        expired.select(*join_keys).distinct(), table.keys, "valid_to", "valid_from"
    )
    expired_intervals = lookup(
        expired, start_times.where(F.isnotnull("valid_from")), join_keys
    )
    return expired_intervals.unionByName(current, allowMissingColumns=True).select(
        *table.columns, "is_current", "valid_from", "valid_to"
    )


def validity_schema(table: TableSpec) -> StructType:
    ts_type = TimestampNTZType()
    return extend_schema(
        table.schema, valid_from=ts_type, valid_to=ts_type, is_current=BooleanType()
    )


def extend(history: DataFrame, bronze: DataFrame, table: TableSpec) -> DataFrame:
    """Apply any number of bronze loads to an effective-dated history in a single pass.

    Each ``_ingest_time`` identifies a load, which creates a new version for each changed key.
    Loads no later than a key's current version are ignored, so replays are idempotent. Rows are
    first deduplicated per key and load to bound the size of the window partitions.
    """
    incoming = bronze.where(~any_null(table.keys)).select(
        *table.columns, F.col(INGEST_TIME).alias("valid_from"), SOURCE_FILE
    )
    deduplicated = get_top_row_per_key(
        incoming, [*table.keys, "valid_from"], [SOURCE_FILE]
    )
    current = history.where("is_current").drop("valid_to")
    candidates = current.unionByName(
        deduplicated.drop(SOURCE_FILE).withColumn("is_current", F.lit(False))
    )

    key_window = Window.partitionBy(*table.keys)
    version_window = key_window.orderBy("valid_from")
    current_valid_from = F.max(F.when(F.col("is_current"), F.col("valid_from"))).over(
        key_window
    )
    row_struct = F.struct(*table.columns)
    versions = (
        candidates.withColumn("_since", current_valid_from)
        .where("is_current OR _since IS NULL OR valid_from > _since")
        .withColumn(
            "_same", F.lag(row_struct).over(version_window).eqNullSafe(row_struct)
        )
        .where("NOT _same")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .withColumn("is_current", F.isnull("valid_to"))
    )
    return history.where("NOT is_current").unionByName(versions.drop("_since", "_same"))


def _expire(df: DataFrame, condition: Column, run_time: datetime) -> DataFrame:
    return df.withColumns(
        {
            "is_current": F.when(condition, False).otherwise(F.col("is_current")),
            "updated_at": F.when(condition, time_literal(run_time)).otherwise(
                F.col("updated_at")
            ),
        }
    )
