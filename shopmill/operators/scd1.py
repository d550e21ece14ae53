"""SCD Type 1: changes overwrite existing rows, and no history is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.columns import any_null, concat_matching_names
from shopmill.operators.joins import lookup
from shopmill.operators.picking import get_top_row_per_key
from shopmill.tables import INGEST_TIME, SOURCE_FILE, TableSpec


def get_latest_records(bronze: DataFrame, table: TableSpec) -> DataFrame:
    """Return the declared columns of the latest row per non-null key, by ingest time and file."""
    valid_df = bronze.where(~any_null(table.keys)).select(
        *table.columns, INGEST_TIME, SOURCE_FILE
    )
    return get_top_row_per_key(valid_df, table.keys, [INGEST_TIME, SOURCE_FILE]).select(
        *table.columns
    )


def merge(target: DataFrame, source: DataFrame, table: TableSpec) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all rows with a matching key."""
    unmatched_df = lookup(target, source.select(*table.keys), table.keys, "left_anti")
    return unmatched_df.select(*target.columns).unionByName(
        source, allowMissingColumns=True
    )


def build_change_feed(
    target: DataFrame, source: DataFrame, table: TableSpec
) -> DataFrame:
    """Label each source row with its :func:`merge` outcome: 'insert', 'update' or 'unchanged'.

    A column has changed if it differs in any target row with the same key. This is equivalent to
    differing from the key's min or max value, so the target is pre-aggregated to those.
    Values are wrapped in structs to make ordering and comparison null-safe.
    """
    min_max_exprs = [
        F.array(F.min(F.struct(name)), F.max(F.struct(name))).alias(f"_stored_{name}")
        for name in table.values
    ]
    target_bounds = target.groupBy(*table.keys).agg(
        F.lit(True).alias("_known"), *min_max_exprs
    )
    change_conditions = {
        name: F.col(f"_stored_{name}") != F.array(F.struct(name), F.struct(name))
        for name in table.values
    }
    change_type = (
        F.when(F.isnull("_known"), "insert")
        .when(F.isnull("changed_columns"), "unchanged")
        .otherwise("update")
    )
    return (
        source.join(target_bounds, list(table.keys), "left")
        .withColumn("changed_columns", concat_matching_names(change_conditions))
        .select(*table.columns, change_type.alias("change_type"), "changed_columns")
    )
