"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmill.functions.columns import any_of

PERIOD_COLUMNS = ("year", "month")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: date | datetime) -> Column:
    """Return ``value`` as a ``date`` or ``timestamp_ntz`` literal."""
    data_type = "timestamp_ntz" if isinstance(value, datetime) else "date"
    return F.lit(value.isoformat()).cast(data_type)


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def period_columns(date_column: str) -> list[Column]:
    """Derive the ``year`` and ``month`` columns from a date column."""
    return [F.year(date_column).alias("year"), F.month(date_column).alias("month")]


def hour_start(time_column: str) -> Column:
    midnight = F.col(time_column).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time_column))


def week_start(time_column: str) -> Column:
    """Truncate ``time_column`` to the Monday of its week."""
    return F.trunc(F.col(time_column).cast("date"), "week")


def in_date_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Return true where a date or timestamp falls in any of the half-open ``unix_date`` ranges.

    Overlapping and adjacent ranges are merged. The filter uses only simple comparisons, so Parquet
    predicate pushdown can skip files outside the ranges.
    """
    merged_ranges: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    date_bounds = [
        [F.date_from_unix_date(F.lit(day)) for day in bounds]
        for bounds in merged_ranges
    ]
    return any_of(
        (F.col(column) >= start) & (F.col(column) < end) for start, end in date_bounds
    )
