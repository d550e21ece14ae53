"""Customer reports: lifetime metrics, cohort retention and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.operators.components import connected_components
from shopmill.operators.joins import lookup
from shopmill.plans.purchases import sum_revenue_by_product, find_purchases
from shopmill.plans.star import Star

PLACEHOLDER_DOMAIN = ".invalid"


def customer_summary(star: Star) -> DataFrame:
    """Return one row of lifetime metrics per known customer, counting each order once."""
    valid_customers = star.customers.where(F.isnotnull("customer_id"))
    valid_orders = star.orders.dropna(subset=["customer_id", "order_id"])
    order_stats = valid_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        valid_customers.groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
        .join(order_stats, "customer_id", "left")
        .join(_aggregate_customer_spend(star), "customer_id", "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
        .fillna(0, ["order_count", "product_count"])
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute the share of each month's first-time buyers who order in each later month.

    Both window partitions hold one row per month, so high-volume customers do not cause skew.
    """
    active_months = (
        star.orders.dropna(subset=["customer_id", "order_date"])
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    months_since = F.expr("(year(month) - year(cohort_month)) * 12") + (
        F.month("month") - F.month("cohort_month")
    )
    # Every cohort member is active in the first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group ``customer_id`` values that are transitively linked by a shared ``email``.

    Each account gets an edge only to the minimum customer ID for each of its emails. This yields
    the same connected components as linking every pair, with one edge per account and email.
    """
    accounts = accounts.where(F.isnotnull("customer_id"))
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    is_valid = (F.col("address") != "") & ~F.col("address").endswith(PLACEHOLDER_DOMAIN)
    emails = accounts.select("customer_id", normalized_email.alias("address")).where(
        is_valid
    )
    shared_emails = (
        emails.groupBy("address")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .where("first != last")
    )
    edges = lookup(emails, shared_emails, ["address"], "inner").select(
        "customer_id", "first"
    )

    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return (
        lookup(account_groups, group_sizes, ["group_id"], skew_of=components)
        .fillna(1, "group_size")
        .select("customer_id", "group_id", "group_size")
    )


def _aggregate_customer_spend(star: Star) -> DataFrame:
    """Compute revenue and distinct product count per customer over direct and shared purchases."""
    purchases = find_purchases(star)
    group_totals = purchases.shared.groupBy("crowd").agg(
        F.sum("revenue").alias("revenue"), F.count("product_id").alias("products")
    )
    shared_spend = lookup(purchases.crowds, group_totals, ["crowd"], "inner")
    shared_products = purchases.shared.select(
        "crowd", "product_id", F.lit(True).alias("counted")
    )
    direct_spend = (
        sum_revenue_by_product(purchases.own, "customer_id")
        .transform(lookup, purchases.crowds, ["customer_id"], skew_of=star.orders)
        .join(shared_products, ["crowd", "product_id"], "left")
        .withColumn(
            "products", (F.isnotnull("product_id") & F.isnull("counted")).cast("long")
        )
    )
    return (
        shared_spend.unionByName(direct_spend.select(*shared_spend.columns))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"), F.sum("products").alias("product_count")
        )
    )
