"""Deduplicate to one row per key.

This uses aggregation rather than window ranking: with map-side partial aggregation, a key with
millions of rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest.

    The remaining columns break ties from left to right, so the result is deterministic.
    """
    columns = df.columns
    sort_cols = [
        *order_by,
        *(column for column in columns if column not in (*keys, *order_by)),
    ]
    top_rows = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_picked"))
    return top_rows.select(
        *[name if name in keys else f"_picked.{name}" for name in columns]
    )
