"""Sales reports that go beyond the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import PERIOD_COLUMNS, period_columns
from shopmill.functions.money import line_total
from shopmill.operators.joins import lookup
from shopmill.operators.picking import get_top_row_per_key
from shopmill.operators.rows import union_with_label
from shopmill.plans.star import Star
from shopmill.session import with_size_stats
from shopmill.tables import ORDER_STATUSES, TRANSACTIONS

# Sentinel epoch day that sorts after any real date.
_MAX_DAY = 2**31 - 1


def line_totals(star: Star) -> DataFrame:
    """Return the transactions with ``total_price``, ``year`` and ``month`` columns added."""
    total_price = line_total().alias("total_price")
    return star.transactions.select(
        "*", total_price, *period_columns("transaction_date")
    )


def wide_sales(star: Star) -> DataFrame:
    """Enrich each transaction row with its order, customer and product attributes.

    Each lookup table is deduplicated on its join key first to prevent fan-out. Customers are
    joined to orders because there are fewer orders than transactions.
    """
    customers = star.customers.groupBy("customer_id").agg(
        F.min("join_date").alias("join_date")
    )
    orders = star.orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
    )
    orders = lookup(orders, customers, ["customer_id"], skew_of=star.orders)

    fact_cols = ["transaction_id", "order_id", "product_id", "transaction_date"]
    lines = star.transactions.select(*fact_cols, line_total().alias("total_price"))
    with_product = lookup(lines, with_size_stats(star.catalogue), ["product_id"])
    return lookup(with_product, orders, ["order_id"], skew_of=lines).select(
        *fact_cols,
        "total_price",
        "customer_id",
        "order_date",
        "join_date",
        "category",
        "list_price",
    )


def revenue_by_category_as_of(star: Star) -> DataFrame:
    """Return monthly revenue by product category as of the transaction date.

    Each sale matches the first version that expired after the start of that day, falling back to
    the latest current version. Sales and versions are each reduced to one row per product and day,
    then as-of joined with a union and a window to avoid a range join on the full product history.
    """
    daily_sales = (
        star.transactions.dropna(subset=["product_id", "transaction_date"])
        .groupBy("product_id", "transaction_date")
        .agg(
            F.count("*").alias("lines"),
            F.sum(line_total()).alias("revenue"),
            F.sum("quantity").alias("quantity"),
        )
        .withColumn("day", F.unix_date("transaction_date"))
    )
    as_of_window = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("day"), F.isnull("version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_sales.unionByName(_versions_by_last_day(star), allowMissingColumns=True)
        .withColumn("in_force", F.last("version", ignorenulls=True).over(as_of_window))
        .where("lines IS NOT NULL AND in_force IS NOT NULL")
        .groupBy(
            *period_columns("transaction_date"),
            F.col("in_force.category").alias("category"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("in_force.price") * F.col("quantity")).alias("list_revenue"),
        )
    )


def revenue_reconciliation(star: Star) -> DataFrame:
    """Report how much revenue the joins to orders and products drop, preserve or duplicate."""
    return union_with_label(
        "joined_to",
        {
            "orders": _revenue_by_join_cardinality(
                star.transactions, star.orders, "order_id"
            ),
            "products": _revenue_by_join_cardinality(
                star.transactions, star.current_products, "product_id"
            ),
        },
    )


def top_products_per_category(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold for each category and month.

    Spark applies the rank limit in every task before the shuffle, so a large category is never
    shuffled in full to a single partition.
    """
    monthly_units = (
        star.transactions.dropna(subset=["product_id", "transaction_date", "quantity"])
        .groupBy("product_id", *period_columns("transaction_date"))
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    categories = star.current_products.select("product_id", "category").distinct()
    rank_window = Window.partitionBy(*PERIOD_COLUMNS, "category").orderBy(
        F.desc("total_quantity"), "product_id"
    )
    return (
        monthly_units.join(categories, "product_id")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top_n)
        .select(
            *PERIOD_COLUMNS, "category", "sales_rank", "product_id", "total_quantity"
        )
    )


def order_outcomes(star: Star) -> DataFrame:
    """Return one row per order id with its earliest date and most advanced ``status``.

    Status matching ignores case and padding. Orders with no recognized status get null.
    """
    statuses = F.lit(list(ORDER_STATUSES))
    max_position = F.max(F.array_position(statuses, F.upper(F.trim("status"))))
    return (
        star.orders.where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.get(statuses, max_position - 1).alias("status"),
        )
    )


def monthly_order_outcomes(star: Star) -> DataFrame:
    """Return monthly order counts and shares by outcome. Unlike the KPIs, count each order once."""
    monthly_total = F.sum("order_count").over(Window.partitionBy(*PERIOD_COLUMNS))
    return (
        order_outcomes(star)
        .groupBy(*period_columns("order_date"), "status")
        .agg(F.count("*").alias("order_count"))
        .withColumn("share", F.col("order_count") / monthly_total)
    )


def monthly_net_revenue(star: Star) -> DataFrame:
    """Reconcile monthly gross revenue, as reported by the KPIs, to net revenue.

    Transactions are first deduplicated by id; exact duplicates and superseded versions are both
    deducted as resent revenue. Silver does not record arrival order, so the row with the latest
    date is kept, with ties broken by the greatest quantity, price, order id and product id. Rows
    with a null id are all kept. Line items of cancelled orders are then deducted. Returns need no
    separate step because refunds are line items with a negative quantity.
    """
    version = F.struct(
        "transaction_date", "quantity", "price", "order_id", "product_id"
    )
    corrections = with_size_stats(
        star.transactions.where(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.min(version).alias("least"), F.max(version).alias("in_force"))
        .where("least != in_force")
        .drop("least")
    )
    duplicate_count = (
        F.when(F.isnull("transaction_id"), 0)
        .when(version != F.col("in_force"), F.col("count"))
        .otherwise(F.col("count") - 1)
    )
    revenue_by_order = (
        star.transactions.groupBy(*TRANSACTIONS.columns)
        .count()
        .transform(lookup, corrections, ["transaction_id"], skew_of=star.transactions)
        .groupBy("order_id", *period_columns("transaction_date"))
        .agg(
            F.sum(line_total() * F.col("count")).alias("gross"),
            F.sum(F.when(duplicate_count > 0, line_total() * duplicate_count)).alias(
                "resent"
            ),
            F.sum(line_total() * (F.col("count") - duplicate_count)).alias("once"),
        )
    )
    cancelled_orders = order_outcomes(star).where(F.col("status") == "CANCELLED")
    measures = {
        "gross_revenue": F.col("gross"),
        "resent_revenue": F.col("resent"),
        "cancelled_revenue": F.when(F.isnotnull("status"), F.col("once")),
        "net_revenue": F.when(F.isnull("status"), F.col("once")),
    }
    return (
        revenue_by_order.join(cancelled_orders, "order_id", "left")
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            *[
                F.coalesce(F.sum(expr), F.lit(0.0)).alias(name)
                for name, expr in measures.items()
            ]
        )
    )


def _versions_by_last_day(star: Star) -> DataFrame:
    """Key each product ``version`` by the last ``day`` on which it was valid at start of day."""
    is_current = F.col("is_current")
    since_epoch = F.expr("updated_at - TIMESTAMP_NTZ '1970-01-01'")
    last_valid_day = F.expr("unix_date(date(updated_at - INTERVAL 1 MICROSECOND))")
    versions = star.product_history.where(F.isnotnull("product_id")).select(
        "product_id",
        F.when(is_current, _MAX_DAY).otherwise(last_valid_day).alias("day"),
        F.when(is_current, since_epoch).otherwise(-since_epoch).alias("priority"),
        F.struct("category", "price").alias("version"),
    )
    return get_top_row_per_key(versions, ["product_id", "day"], ["priority"]).drop(
        "priority"
    )


def _revenue_by_join_cardinality(
    transactions: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    sales = transactions.groupBy(join_key).agg(
        F.count("*").alias("lines"), F.sum(line_total()).alias("revenue")
    )
    match_counts = parent_df.groupBy(join_key).agg(F.count("*").alias("matches"))
    match_kind = F.when(F.isnull("matches"), "none").when(F.col("matches") == 1, "one")
    joined_revenue = F.sum(F.col("revenue") * F.coalesce("matches", F.lit(0)))
    return (
        sales.join(match_counts, join_key, "left")
        .groupBy(match_kind.otherwise("several").alias("match_kind"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(joined_revenue, F.lit(0.0)).alias("joined_revenue"),
        )
    )
