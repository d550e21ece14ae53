"""Queries that compute each KPI in :mod:`shopmill.plans.kpis` from an archive's silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans import kpis
from shopmill.queries.staging import load_star_schema


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of price times quantity over all transactions."""
    return kpis.total_revenue(load_star_schema(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product id sold, including ids missing from the product dimension."""
    return kpis.revenue_by_product(load_star_schema(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, using current product versions."""
    return kpis.revenue_by_category(load_star_schema(spark, data_dir))


def top_categories_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for all categories, in descending order."""
    return kpis.top_categories_by_sales(load_star_schema(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each day that has transactions."""
    return kpis.revenue_by_day(load_star_schema(spark, data_dir))


def daily_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue growth relative to the previous day with transactions."""
    return kpis.daily_revenue_growth(load_star_schema(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return kpis.monthly_revenue_trend(load_star_schema(spark, data_dir))


def revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each order that has transactions."""
    return kpis.revenue_per_order(load_star_schema(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue of orders that have transactions."""
    return kpis.average_order_value(load_star_schema(spark, data_dir))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer by joining transactions to orders."""
    return kpis.revenue_by_customer(load_star_schema(spark, data_dir))


def revenue_by_customer_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer, rounding each line item to cents as on an invoice."""
    return kpis.revenue_by_customer_rounded(load_star_schema(spark, data_dir))


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customer ids."""
    return kpis.total_customers(load_star_schema(spark, data_dir))


def new_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per calendar month."""
    return kpis.new_customers_per_month(load_star_schema(spark, data_dir))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per customer."""
    return kpis.orders_per_customer(load_star_schema(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with more than one order row."""
    return kpis.repeat_customers(load_star_schema(spark, data_dir))


def first_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order date."""
    return kpis.first_order_per_customer(load_star_schema(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers who placed an order in each calendar month."""
    return kpis.monthly_active_customers(load_star_schema(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct order ids."""
    return kpis.total_orders(load_star_schema(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per status."""
    return kpis.orders_by_status(load_star_schema(spark, data_dir))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per calendar month."""
    return kpis.monthly_orders(load_star_schema(spark, data_dir))


def average_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of units in orders that have transactions."""
    return kpis.average_items_per_order(load_star_schema(spark, data_dir))


def total_quantity_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold, net of refunds."""
    return kpis.total_quantity_sold(load_star_schema(spark, data_dir))


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product, in descending order."""
    return kpis.best_selling_products(load_star_schema(spark, data_dir))


def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction rows with a non-null id."""
    return kpis.total_transactions(load_star_schema(spark, data_dir))


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction rows per day."""
    return kpis.daily_transaction_volume(load_star_schema(spark, data_dir))


def avg_transaction_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average unit price paid."""
    return kpis.avg_transaction_price(load_star_schema(spark, data_dir))


def total_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products that have a current version."""
    return kpis.total_products(load_star_schema(spark, data_dir))


def avg_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price of current product versions."""
    return kpis.avg_product_price(load_star_schema(spark, data_dir))


def product_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max, mean and standard deviation of current list prices."""
    return kpis.product_price_distribution(load_star_schema(spark, data_dir))
