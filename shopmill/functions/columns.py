"""Helpers for building multi-column conditions and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote ``name`` so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning a false literal if there are none.

    Building a balanced tree keeps the expression shallow even with many conditions.
    """
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    midpoint = len(conditions) // 2
    return any_of(conditions[:midpoint]) | any_of(conditions[midpoint:])


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(quoted(column)) for column in columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
