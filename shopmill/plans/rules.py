"""Data quality rules for silver column values, beyond schema type checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shopmill.operators.quality import count_rule_violations
from shopmill.operators.rows import union_with_label
from shopmill.plans.star import Star
from shopmill.tables import CUSTOMERS, ORDER_STATUSES, ORDERS, PRODUCTS, TRANSACTIONS


def count_silver_violations(star: Star, min_date: date, max_date: date) -> DataFrame:
    """Count violations per rule. Dates must be between ``min_date`` and ``max_date``, inclusive.

    KPIs compare strings exactly, so a lowercase id or a padded status silently splits a group.
    """

    def id_format_rule(column: str) -> str:
        return rf"{column} RLIKE '\\A{column[0].upper()}[0-9]+\\z'"

    def date_range_rule(column: str) -> str:
        return f"{column} BETWEEN DATE '{min_date}' AND DATE '{max_date}'"

    customer_rules = {
        "customer_id_format": id_format_rule("customer_id"),
        "email_format": "email LIKE '_%@_%._%' AND email NOT LIKE '% %'",
        "join_date_range": date_range_rule("join_date"),
    }
    product_rules = {
        "product_id_format": id_format_rule("product_id"),
        "category_trimmed": "category = trim(category) AND category != ''",
        "price_positive": "price > 0",
    }
    order_rules = {
        "order_id_format": id_format_rule("order_id"),
        "customer_id_format": id_format_rule("customer_id"),
        "product_id_format": id_format_rule("product_id"),
        "status_known": f"status IN {ORDER_STATUSES}",
        "order_date_range": date_range_rule("order_date"),
    }
    transaction_rules = {
        "transaction_id_format": id_format_rule("transaction_id"),
        "order_id_format": id_format_rule("order_id"),
        "product_id_format": id_format_rule("product_id"),
        "quantity_not_zero": "quantity != 0",
        "price_positive": "price > 0",
        "transaction_date_range": date_range_rule("transaction_date"),
    }
    return union_with_label(
        "table_name",
        {
            CUSTOMERS.name: count_rule_violations(star.customers, customer_rules),
            PRODUCTS.name: count_rule_violations(star.current_products, product_rules),
            ORDERS.name: count_rule_violations(star.orders, order_rules),
            TRANSACTIONS.name: count_rule_violations(
                star.transactions, transaction_rules
            ),
        },
    )
