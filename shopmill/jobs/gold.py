"""Silver to gold: publish KPIs as named tables according to a save plan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shopmill.functions.dates import PERIOD_COLUMNS
from shopmill.lake import Lake
from shopmill.operators.rows import union_all
from shopmill.plans import kpis, sales
from shopmill.plans.star import SharedStar, Star
from shopmill.session import run_concurrently
from shopmill.sources.audit_log import Outcome, run_job


class SaveMode(Enum):
    """How existing rows are handled when a mart is republished."""

    OVERWRITE = "overwrite"
    APPEND = "append"


@dataclass(frozen=True)
class Mart:
    """Definition of one data mart in a save plan.

    Overwrite mode replaces the entire table. Append mode partitions by year and month: new
    partitions are added, republished ones are overwritten, and the rest are unchanged. Daily marts
    derive their partitions from ``date_column``. Set ``shrinks`` on a monthly mart whose source
    rows can move between months; all partitions are then overwritten together, which removes any
    that have become empty. ``keys`` uniquely identify a row; single-row marts have no keys.
    """

    name: str
    kpi: Callable[[Star], DataFrame] | None
    save_mode: SaveMode = SaveMode.OVERWRITE
    date_column: str | None = None
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    shrinks: bool = False

    @classmethod
    def whole(cls, kpi: Callable[[Star], DataFrame], *keys: str) -> Mart:
        return cls(kpi.__name__, kpi, keys=keys)

    @classmethod
    def by_month(
        cls,
        kpi: Callable[[Star], DataFrame],
        date_column: str | None = None,
        shrinks: bool = False,
    ) -> Mart:
        keys = (date_column,) if date_column else tuple(PERIOD_COLUMNS)
        return cls(
            kpi.__name__, kpi, SaveMode.APPEND, date_column, keys=keys, shrinks=shrinks
        )

    def as_computed(self, stored_df: DataFrame) -> DataFrame:
        """Restore the KPI's column layout, dropping columns added only for partitioning."""
        if self.date_column:
            return stored_df.drop(*PERIOD_COLUMNS)
        partition_columns = (
            PERIOD_COLUMNS if self.save_mode is SaveMode.APPEND else self.partition_by
        )
        return stored_df.select(
            *partition_columns,
            *(name for name in stored_df.columns if name not in partition_columns),
        )


# Avoid partitioning by id, which would create a directory per customer, order or product.
SAVE_PLAN = (
    Mart.by_month(kpis.revenue_by_day, "transaction_date"),
    Mart.by_month(kpis.daily_revenue_growth, "transaction_date"),
    Mart.by_month(kpis.daily_transaction_volume, "transaction_date"),
    Mart.by_month(kpis.monthly_revenue_trend),
    Mart.by_month(kpis.monthly_active_customers),
    Mart.by_month(kpis.new_customers_per_month, shrinks=True),
    Mart.by_month(kpis.monthly_orders),
    Mart.whole(kpis.total_revenue),
    Mart.whole(kpis.revenue_by_product, "product_id"),
    Mart.whole(kpis.revenue_by_category, "category"),
    Mart.whole(kpis.revenue_by_customer, "customer_id"),
    Mart.whole(kpis.revenue_per_order, "order_id"),
    Mart.whole(kpis.average_order_value),
    Mart.whole(kpis.total_customers),
    Mart.whole(kpis.repeat_customers),
    Mart.whole(kpis.first_order_per_customer, "customer_id"),
    Mart.whole(kpis.total_orders),
    Mart.whole(kpis.orders_by_status, "status"),
    Mart.whole(kpis.orders_per_customer, "customer_id"),
    Mart.whole(kpis.average_items_per_order),
    Mart.whole(kpis.total_quantity_sold),
    Mart.whole(kpis.best_selling_products, "product_id"),
    Mart.whole(kpis.total_transactions),
    Mart.whole(kpis.avg_transaction_price),
    Mart.whole(kpis.total_products),
    Mart.whole(kpis.avg_product_price),
    Mart.whole(kpis.top_categories_by_sales, "category"),
    Mart.whole(kpis.product_price_distribution, "summary"),
)

DAILY_ORDERS = Mart.by_month(kpis.daily_orders_and_customers, "order_date")
WIDE_SALES = Mart.by_month(sales.wide_sales, "transaction_date")

MARTS = {mart.name: mart for mart in (*SAVE_PLAN, DAILY_ORDERS, WIDE_SALES)}


def publish(lake: Lake, plan: Sequence[Mart] = SAVE_PLAN) -> list[Outcome]:
    """Publish every mart in the plan from silver and record the results in the audit log.

    Marts are written concurrently and share transaction aggregates. A mart that fails or has no
    KPI is reported without stopping the others.
    """
    star = SharedStar(lake.silver)

    def publish_mart(mart: Mart) -> Outcome:
        return run_job(mart.name, lambda: ("Published", write_mart(lake, mart, star)))

    results = run_concurrently(
        lake.spark, [partial(publish_mart, mart) for mart in plan]
    )
    lake.audit.record(results)
    return results


def write_mart(lake: Lake, mart: Mart, star: Star) -> int:
    """Compute and write one mart, returning the number of rows written."""
    if mart.kpi is None:
        raise LookupError(f"The save plan has no KPI for {mart.name}.")
    table = lake.mart(mart.name)
    kpi_df = mart.kpi(star)
    if mart.save_mode is SaveMode.OVERWRITE:
        return table.replace(kpi_df, mart.partition_by)
    if mart.shrinks:
        return table.replace(kpi_df, PERIOD_COLUMNS)
    return table.replace_periods(kpi_df, mart.date_column)


def read_mart(lake: Lake, mart: Mart) -> DataFrame:
    """Read a published mart, dropping columns added only for partitioning."""
    return mart.as_computed(lake.mart(mart.name).read())


def build_manifest(lake: Lake, plan: Iterable[Mart] = SAVE_PLAN) -> DataFrame:
    """Return each stored mart's row count and measure total as control totals for a run."""
    mart_dfs = {
        (mart.name, mart.save_mode.value): read_mart(lake, mart) for mart in plan
    }
    return compute_table_totals(mart_dfs, ("mart_name", "save_mode"))


def compute_table_totals(
    tables: Mapping[tuple[str, ...], DataFrame], label_names: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and ``measure_total`` (sum of the last column, if numeric) per table.

    All tables share one aggregation. Zero-count placeholder rows keep empty tables in the result.
    """
    table_keys = list(tables)
    measure_dfs = []
    for table_index, df in enumerate(tables.values()):
        last_field = df.schema[-1]
        measure = (
            last_field.name if isinstance(last_field.dataType, NumericType) else "NULL"
        )
        measure_dfs.append(
            df.selectExpr(
                f"{table_index} AS id", "1 AS n", f"double({measure}) AS value"
            )
        )
    spark = measure_dfs[0].sparkSession
    placeholder_df = spark.range(0, len(table_keys), 1, 1).selectExpr(
        "id", "0 AS n", "double(NULL) AS value"
    )
    label_columns = [
        F.lit([key[position] for key in table_keys])[F.col("id")].alias(label_name)
        for position, label_name in enumerate(label_names)
    ]
    return (
        union_all([placeholder_df, *measure_dfs])
        .groupBy("id")
        .agg(F.sum("n").alias("row_count"), F.sum("value").alias("measure_total"))
        .select(*label_columns, "row_count", "measure_total")
    )
