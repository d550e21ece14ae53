"""Test reports on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date

from shopmill.plans import audit, rules, sales
from shopmill.plans.star import Star
from shopmill.sources.audit_log import AUDIT_SCHEMA
from shopmill.tables import TABLES
from tests.support import assert_rows, create_df, timestamp_at_hour

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)


def create_star_schema(spark, **rows) -> Star:
    return Star(
        lambda table: create_df(spark, rows.get(table.name, []), table.silver_schema)
    )


def test_volume_anomalies_include_empty_partial_and_doubled_loads_but_not_failures(
    spark,
):
    counts = [0, 1_000, 3, *[1_000] * 18, 0, 0, 1, 1_000, 2_000]
    audit_rows = [
        (timestamp_at_hour(24 * day), "orders", "success", "", count)
        for day, count in enumerate(counts)
    ]
    audit_rows += [
        (timestamp_at_hour(24 * 30), "orders", "failed", "", 0),
        (timestamp_at_hour(0), "products", "success", "", 0),
    ]
    assert_rows(
        audit.detect_volume_anomalies(create_df(spark, audit_rows, AUDIT_SCHEMA)),
        [
            ("orders", date(2025, 4, 28), 0, 1_000.0, 1_000.0),
            ("orders", date(2025, 4, 29), 0, 1_000.0, 1_000.0),
            ("orders", date(2025, 4, 30), 1, 1_000.0, 1_000.0),
            ("orders", date(2025, 5, 2), 2_000, 1_000.0, 1_000.0),
        ],
    )


def test_net_revenue_counts_duplicate_or_corrected_transaction_once(spark):
    transactions = [
        *[("copied", "O1", "P1", 1, 10.0, JANUARY)] * 3,
        ("corrected", "O1", "P1", 2, 100.0, JANUARY),
        *[("corrected", "O1", "P1", 3, 100.0, JANUARY)] * 2,
        *[(None, "O1", "P1", 1, 1.0, JANUARY)] * 2,
        ("moved", "O2", "P1", 1, 1_000.0, JANUARY),
        ("moved", "O2", "P1", 1, 1_000.0, FEBRUARY),
        ("refund", None, "P1", -1, 5.0, FEBRUARY),
    ]
    orders = [
        ("O2", "C1", None, JANUARY, "PLACED"),
        ("O2", "C1", None, JANUARY, "cancelled "),
    ]
    assert_rows(
        sales.monthly_net_revenue(
            create_star_schema(spark, transactions=transactions, orders=orders)
        ),
        [(2025, 1, 1_832.0, 1_520.0, 0.0, 312.0), (2025, 2, 995.0, 0.0, 1_000.0, -5.0)],
    )


def test_order_is_counted_once_in_first_month_with_most_advanced_status(spark):
    orders = [
        ("O1", "C1", None, JANUARY, "PLACED"),
        ("O1", "C1", None, FEBRUARY, "returned"),
        ("O1", "C1", None, FEBRUARY, "SHIPPED"),
        *[
            (order_id, "C1", None, JANUARY, "SHIPPED")
            for order_id in ("O2", "O2", "O3", "O4", None)
        ],
        ("O5", "C1", None, FEBRUARY, "LOST"),
    ]
    assert_rows(
        sales.monthly_order_outcomes(create_star_schema(spark, orders=orders)),
        [
            (2025, 1, "RETURNED", 1, 0.25),
            (2025, 1, "SHIPPED", 3, 0.75),
            (2025, 2, None, 1, 1.0),
        ],
    )


def test_rules_pass_valid_rows_fail_invalid_rows_and_skip_nulls(spark):
    rows_by_table = {
        "customers": [
            ("C1", "", "a@b.example", JANUARY),
            ("c1", "", "a@b", date(1970, 1, 1)),
        ],
        "products": [
            ("P1", "", "Home", 1.0, True, None),
            ("P1 ", "", " Home", 0.0, True, None),
        ],
        "orders": [
            ("O1", "C1", "P1", JANUARY, "PLACED"),
            ("1", "P1", "", FEBRUARY, "placed"),
        ],
        "transactions": [
            ("T1", "O1", "P1", -1, 1.0, JANUARY),
            ("T", "o1", "P", 0, -1.0, FEBRUARY),
        ],
    }
    for table_name, rows in rows_by_table.items():
        rows.append((None,) * len(TABLES[table_name].silver_schema))
    rule_names = {
        "customers": "customer_id_format email_format join_date_range",
        "products": "product_id_format category_trimmed price_positive",
        "orders": "order_id_format customer_id_format product_id_format status_known"
        " order_date_range",
        "transactions": "transaction_id_format order_id_format product_id_format quantity_not_zero"
        " price_positive transaction_date_range",
    }
    actual_df = rules.count_silver_violations(
        create_star_schema(spark, **rows_by_table), date(2025, 1, 1), JANUARY
    )
    assert_rows(
        actual_df,
        [
            (table, rule, 2, 1)
            for table in rule_names
            for rule in rule_names[table].split()
        ],
    )
