"""Exact sales and customer reports over an archive."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.operators.itemsets import find_frequent_itemsets
from shopmill.plans import customers, sales
from shopmill.queries.staging import load_star_schema
from shopmill.sources.archive import Archive
from shopmill.tables import CUSTOMERS


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its line total and calendar year and month."""
    return sales.line_totals(load_star_schema(spark, data_dir))


def revenue_by_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actual and list-price revenue by category, using products as of the sale date."""
    return sales.revenue_by_category_as_of(load_star_schema(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue by customer and by category against total revenue."""
    return sales.revenue_reconciliation(load_star_schema(spark, data_dir))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue before and after deducting duplicate transactions and cancelled orders."""
    return sales.monthly_net_revenue(load_star_schema(spark, data_dir))


def monthly_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's distinct orders by outcome (delivered, cancelled, etc.)."""
    return sales.monthly_order_outcomes(load_star_schema(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold for each category and month."""
    return sales.top_products_per_category(load_star_schema(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product itemsets that appear in at least five orders with support of at least 1/2,000."""
    order_items_df = load_star_schema(spark, data_dir).transactions.select(
        "order_id", "product_id"
    )
    return find_frequent_itemsets(
        order_items_df, min_baskets=5, min_share=Fraction(1, 2000)
    ).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        "support",
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's sign-up date, orders, revenue and distinct products."""
    return customers.customer_summary(load_star_schema(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first order month."""
    return customers.cohort_retention(load_star_schema(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared current or historical email addresses."""
    archive = Archive(spark, data_dir)
    bronze_df = archive.bronze(CUSTOMERS).select(*CUSTOMERS.columns)
    return customers.resolve_identities(
        archive.silver(CUSTOMERS).unionByName(bronze_df)
    )
