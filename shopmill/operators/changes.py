"""Compute and apply change sets between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from shopmill.functions.columns import any_of, quoted

CHANGE_TYPE_COLUMN = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Floating-point sums depend on summation order, so the last digits of a measure are noise.
TOLERANCE = 1e-9


def change_set(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Diff ``old`` and ``new``, labelling rows 'insert', 'update' or 'delete' in ``_change``.

    Deleted rows keep their old values. Keys are compared null-safely and duplicate keys raise an
    error; without keys each table may hold one row. Null equals only null and NaN only NaN; finite
    doubles are equal within ``tolerance * max(1, abs(old_value))``.

    The snapshots are compared in a single aggregation by key, with at most two rows per group.
    """
    is_new = F.col("_is_new")
    fields = [field for field in new.schema if field.name not in keys]

    def build_aggs(side: str, is_side: Column) -> list[Column]:
        aggs = {
            field.name: F.max(F.when(is_side, F.col(quoted(field.name))))
            for field in fields
        }
        aliased = [value.alias(f"_{side}_{name}") for name, value in aggs.items()]
        return [F.count_if(is_side).alias(f"_{side}"), *aliased]

    def old_col(name: str) -> Column:
        return F.col(quoted(f"_old_{name}"))

    def new_col(name: str) -> Column:
        return F.col(quoted(f"_new_{name}"))

    n_old, n_new = F.col("_old"), F.col("_new")
    has_changed = any_of(
        ~_same(old_col(f.name), new_col(f.name), f.dataType, tolerance) for f in fields
    )
    change_type = (
        F.when(
            F.greatest(n_old, n_new) > 1,
            F.raise_error(f"Rows repeat the key {list(keys)}."),
        )
        .when(n_old < n_new, INSERT)
        .when(n_old > n_new, DELETE)
        .when(has_changed, UPDATE)
    )
    columns = [
        (
            F.col(quoted(name))
            if name in keys
            else F.when(n_new > 0, new_col(name)).otherwise(old_col(name)).alias(name)
        )
        for name in new.columns
    ]
    return (
        old.withColumn("_is_new", F.lit(False))
        .unionByName(new.withColumn("_is_new", F.lit(True)))
        .groupBy(*map(quoted, keys))
        .agg(*build_aggs("old", ~is_new), *build_aggs("new", is_new))
        .select(*columns, change_type.alias(CHANGE_TYPE_COLUMN))
        .where(F.isnotnull(CHANGE_TYPE_COLUMN))
    )


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a :func:`change_set` to ``old``. This operation is idempotent.

    Given a stored change set within the broadcast threshold, Spark does not shuffle ``old``.
    """
    upserts = changes.where(F.col(CHANGE_TYPE_COLUMN) != DELETE).drop(
        CHANGE_TYPE_COLUMN
    )
    if not keys:
        return old if changes.isEmpty() else upserts
    join_cond = [
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in map(quoted, keys)
    ]
    return (
        old.alias("old")
        .join(changes.alias("new"), join_cond, "left_anti")
        .unionByName(upserts)
    )


def _same(old: Column, new: Column, data_type: DataType, tolerance: float) -> Column:
    if not isinstance(data_type, DoubleType):
        return old.eqNullSafe(new)
    # Spark orders NaN above infinity, so this also rules out NaN.
    is_finite = F.abs(old) < float("inf")
    is_close = F.abs(new - old) <= tolerance * F.greatest(F.lit(1.0), F.abs(old))
    return old.eqNullSafe(new) | F.coalesce(is_finite & is_close, F.lit(False))
