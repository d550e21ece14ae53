"""Incrementally refresh monthly marts by overwriting only the months affected by new facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import in_date_ranges
from shopmill.jobs.gold import MARTS, Mart, write_mart
from shopmill.lake import Lake
from shopmill.plans.star import SharedStar
from shopmill.session import run_concurrently
from shopmill.sources.audit_log import Outcome
from shopmill.streaming.runner import StreamJob
from shopmill.tables import ORDERS, TRANSACTIONS, TableSpec

# Marts in which each month depends only on that month's rows from a single fact table.
REFRESHABLE_MARTS = {
    ORDERS.name: (
        "monthly_orders",
        "monthly_active_customers",
        "daily_orders_and_customers",
    ),
    TRANSACTIONS.name: (
        "revenue_by_day",
        "daily_transaction_volume",
        "monthly_revenue_trend",
    ),
}


def refresh(lake: Lake, table: TableSpec) -> Outcome:
    """Refresh a fact table's monthly marts with the rows appended since the last run.

    The result reports the number of mart rows written.
    """
    marts = [MARTS[name] for name in REFRESHABLE_MARTS[table.name]]
    row_counts = []
    fact_table = lake.facts(table.name, table.date_column)

    def process_batch(new_facts_df: DataFrame, batch_id: str) -> None:
        affected_df = fact_table.read(fact_table.periods_of(new_facts_df))
        row_counts.append(refresh_months(lake, marts, table, affected_df, new_facts_df))

    def run_refresh() -> tuple[str, int]:
        new_dates_df = fact_table.stream().select(table.date_column)
        # The checkpoint tracks file paths, so use a new one when the table moves to another folder.
        folder = fact_table.path.rpartition("/")[2]
        StreamJob(
            new_dates_df, process_batch, lake.checkpoint(f"refreshed_{folder}")
        ).drain()
        return "Refreshed monthly marts", sum(row_counts)

    return lake.audit.run(f"{table.name}_marts", run_refresh)


def refresh_months(
    lake: Lake,
    marts: Sequence[Mart],
    table: TableSpec,
    facts_df: DataFrame,
    new_facts_df: DataFrame,
) -> int:
    """Recompute the months present in ``new_facts_df`` from ``facts_df`` (old and new rows).

    Affected months are overwritten in full, so the refresh is idempotent and matches a full
    rebuild even for distinct counts. The month filter is pushed down to the Parquet scan.
    """
    star = SharedStar.of(
        **{
            table.name: facts_df.where(
                _affected_months_filter(new_facts_df, table.date_column)
            )
        }
    )
    return sum(
        run_concurrently(
            lake.spark, [partial(write_mart, lake, mart, star) for mart in marts]
        )
    )


def _affected_months_filter(df: DataFrame, date_column: str) -> Column:
    """Build a predicate for the months present in ``df``, treating null as a separate month."""
    month_start = F.trunc(date_column, "month")
    bounds = [F.unix_date(month_start), F.unix_date(F.add_months(month_start, 1))]
    months = df.select(*bounds).distinct().collect()
    date_ranges = [(start, end) for start, end in months if start is not None]
    predicate = in_date_ranges(date_column, date_ranges)
    return (
        predicate
        if len(date_ranges) == len(months)
        else predicate | F.isnull(date_column)
    )
