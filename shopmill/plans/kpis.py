"""Shop KPIs. Each takes a :class:`Star` and returns its measure as the last column.

Silver data is used as is: IDs are matched exactly, null keys form their own group, rows are not
deduplicated, and all order statuses are included. Only current product versions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import period_columns
from shopmill.functions.money import line_total
from shopmill.operators.joins import lookup
from shopmill.plans.star import Star


def total_revenue(star: Star) -> DataFrame:
    return star.sales.agg(F.sum("revenue").alias("total_revenue"))


def revenue_by_product(star: Star) -> DataFrame:
    return star.sales_by("product_id").select("product_id", "revenue")


def revenue_by_category(star: Star) -> DataFrame:
    """Sum revenue per category, pre-aggregating by product so best sellers do not skew the join.

    Unknown products are excluded. A product with several current versions counts once per version.
    """
    categories = star.current_products.select("product_id", "category")
    product_revenue = lookup(
        categories, revenue_by_product(star), ["product_id"], "inner"
    )
    return product_revenue.groupBy("category").agg(F.sum("revenue").alias("revenue"))


def top_categories_by_sales(star: Star) -> DataFrame:
    sales = revenue_by_category(star).withColumnRenamed("revenue", "category_sales")
    return sales.orderBy(
        F.desc_nulls_last("category_sales"), F.asc_nulls_last("category")
    )


def revenue_by_day(star: Star) -> DataFrame:
    daily_sales = star.sales_by("transaction_date")
    return daily_sales.select(
        "transaction_date", F.col("revenue").alias("daily_revenue")
    )


def daily_revenue_growth(star: Star) -> DataFrame:
    """Compute fractional growth over the previous day with transactions (null if its revenue is 0).

    The unpartitioned window holds only one row per day, regardless of transaction volume.
    """
    previous_revenue = F.lag("daily_revenue").over(Window.orderBy("transaction_date"))
    revenue_change = F.col("daily_revenue") - F.col("previous_revenue")
    return (
        revenue_by_day(star)
        .where(F.isnotnull("transaction_date"))
        .withColumn("previous_revenue", previous_revenue)
        .withColumn("growth_rate", F.try_divide(revenue_change, "previous_revenue"))
    )


def monthly_revenue_trend(star: Star) -> DataFrame:
    by_month = star.sales.groupBy(*period_columns("transaction_date"))
    return by_month.agg(F.sum("revenue").alias("monthly_revenue"))


def revenue_per_order(star: Star) -> DataFrame:
    return star.sales_by("order_id").select(
        "order_id", F.col("revenue").alias("order_revenue")
    )


def average_order_value(star: Star) -> DataFrame:
    """Compute average revenue per order, excluding orders without transactions."""
    return revenue_per_order(star).agg(
        F.avg("order_revenue").alias("average_order_value")
    )


def revenue_by_customer(star: Star) -> DataFrame:
    """Sum revenue per customer, counting an order once for each of its rows in the orders table."""
    return _sum_revenue_by_customer(star, revenue_per_order(star))


def revenue_by_customer_rounded(star: Star) -> DataFrame:
    """Like :func:`revenue_by_customer`, but round each line total to cents before summing."""
    order_revenue = F.sum(line_total(decimals=2)).alias("order_revenue")
    return _sum_revenue_by_customer(
        star, star.transactions.groupBy("order_id").agg(order_revenue)
    )


def total_customers(star: Star) -> DataFrame:
    return star.customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def new_customers_per_month(star: Star) -> DataFrame:
    by_month = star.customers.groupBy(*period_columns("join_date"))
    return by_month.agg(F.count("customer_id").alias("new_customers"))


def orders_per_customer(star: Star) -> DataFrame:
    return star.orders_by_customer.selectExpr(
        "customer_id", "order_rows AS orders_per_customer"
    )


def repeat_customers(star: Star) -> DataFrame:
    """Count customers with more than one order row."""
    is_repeat = F.isnotnull("customer_id") & (F.col("orders_per_customer") > 1)
    return orders_per_customer(star).agg(
        F.count_if(is_repeat).alias("repeat_customers")
    )


def first_order_per_customer(star: Star) -> DataFrame:
    return star.orders_by_customer.select("customer_id", "first_order_date")


def monthly_active_customers(star: Star) -> DataFrame:
    by_month = star.orders.groupBy(*period_columns("order_date"))
    return by_month.agg(F.count_distinct("customer_id").alias("active_customers"))


def total_orders(star: Star) -> DataFrame:
    return star.orders.agg(F.count_distinct("order_id").alias("total_orders"))


def orders_by_status(star: Star) -> DataFrame:
    return _count_order_rows(star, "orders_count", "status")


def monthly_orders(star: Star) -> DataFrame:
    return _count_order_rows(star, "monthly_orders", *period_columns("order_date"))


def daily_orders_and_customers(star: Star) -> DataFrame:
    return star.orders.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def average_items_per_order(star: Star) -> DataFrame:
    """Compute average quantity per order, excluding orders without transactions."""
    return star.sales_by("order_id").agg(
        F.avg("quantity").alias("average_items_per_order")
    )


def total_quantity_sold(star: Star) -> DataFrame:
    return star.sales.agg(F.sum("quantity").alias("total_quantity_sold"))


def best_selling_products(star: Star) -> DataFrame:
    units_sold = star.sales_by("product_id").selectExpr(
        "product_id", "quantity AS total_quantity"
    )
    return units_sold.orderBy(
        F.desc_nulls_last("total_quantity"), F.asc_nulls_last("product_id")
    )


def total_transactions(star: Star) -> DataFrame:
    return star.sales.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("total_transactions")
    )


def daily_transaction_volume(star: Star) -> DataFrame:
    daily_sales = star.sales_by("transaction_date")
    return daily_sales.select(
        "transaction_date", F.col("transactions").alias("transactions_per_day")
    )


def avg_transaction_price(star: Star) -> DataFrame:
    """Compute the mean unit price, not weighted by quantity."""
    avg_price = F.try_divide(F.sum("price"), F.sum("prices"))
    return star.sales.agg(avg_price.alias("avg_transaction_price"))


def total_products(star: Star) -> DataFrame:
    return star.current_products.agg(
        F.count_distinct("product_id").alias("total_products")
    )


def avg_product_price(star: Star) -> DataFrame:
    return star.current_products.agg(F.avg("price").alias("avg_product_price"))


def product_price_distribution(star: Star) -> DataFrame:
    """Compute numeric summary statistics for list prices in a single pass."""
    statistics = ("count", "min", "max", "mean", "stddev")
    summary = star.current_products.selectExpr(
        *[f"double({name}(price)) AS {name}" for name in statistics]
    )
    return summary.unpivot([], list(statistics), "summary", "price")


def _sum_revenue_by_customer(star: Star, order_revenue: DataFrame) -> DataFrame:
    orders = star.orders.select("order_id", "customer_id")
    joined_df = lookup(orders, order_revenue, ["order_id"], "inner")
    return joined_df.groupBy("customer_id").agg(
        F.sum("order_revenue").alias("customer_revenue")
    )


def _count_order_rows(
    star: Star, output_col: str, *group_cols: Column | str
) -> DataFrame:
    return star.orders.groupBy(*group_cols).agg(F.count("order_id").alias(output_col))
