"""DuckDB SQL equivalents of the queries in :mod:`shopmill.queries.marts`."""

from shopmill.queries import kpis_sql
from shopmill.queries.dimensions_sql import SCD1_INITIAL_LOAD, SCD2_INITIAL_LOAD
from shopmill.queries.formats_sql import CUSTOMER_LINES, PRODUCT_LINES
from shopmill.queries.messages_sql import LOAD_ORDERS, LOAD_TRANSACTIONS

# Measure column for each mart, grouped by save mode.
MEASURES = {
    "append": {
        "revenue_by_day": "daily_revenue",
        "daily_revenue_growth": "growth_rate",
        "daily_transaction_volume": "transactions_per_day",
        "monthly_revenue_trend": "monthly_revenue",
        "monthly_active_customers": "active_customers",
        "new_customers_per_month": "new_customers",
        "monthly_orders": "monthly_orders",
    },
    "overwrite": {
        "total_revenue": "total_revenue",
        "revenue_by_product": "revenue",
        "revenue_by_category": "revenue",
        "revenue_by_customer": "customer_revenue",
        "revenue_per_order": "order_revenue",
        "average_order_value": "average_order_value",
        "total_customers": "total_customers",
        "repeat_customers": "repeat_customers",
        "first_order_per_customer": "NULL",
        "total_orders": "total_orders",
        "orders_by_status": "orders_count",
        "orders_per_customer": "orders_per_customer",
        "average_items_per_order": "average_items_per_order",
        "total_quantity_sold": "total_quantity_sold",
        "best_selling_products": "total_quantity",
        "total_transactions": "total_transactions",
        "avg_transaction_price": "avg_transaction_price",
        "total_products": "total_products",
        "avg_product_price": "avg_product_price",
        "top_categories_by_sales": "category_sales",
        "product_price_distribution": "price",
    },
}

PUBLISH_MARTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS mart_name, '{save_mode}' AS save_mode, count(*) AS row_count,
           sum({measure}::DOUBLE) AS measure_total
    FROM ({getattr(kpis_sql, name.upper())})
    """
    for save_mode, measures in MEASURES.items()
    for name, measure in measures.items()
)

DAILY_ORDERS_AND_CUSTOMERS = """
SELECT order_date, count(order_id) AS order_count, count(DISTINCT customer_id) AS distinct_customers
FROM silver_orders GROUP BY ALL
"""

STAR_WIDE_FACT = """
SELECT transaction_id, order_id, product_id, transaction_date, price * quantity AS total_price,
       customer_id, order_date, join_date, category, list_price
FROM silver_transactions
LEFT JOIN (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date
    FROM silver_orders GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT customer_id, min(join_date) AS join_date FROM silver_customers GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, category, price AS list_price
    FROM silver_products WHERE is_current
    ORDER BY updated_at DESC, category DESC NULLS LAST, price DESC NULLS LAST
) USING (product_id)
"""

MEDALLION_END_TO_END = f"""
WITH customer_lines AS ({CUSTOMER_LINES}),
product_lines AS ({PRODUCT_LINES}),
bronze_customers AS (SELECT *, 0 AS _ingest_time FROM customer_lines WHERE fault IS NULL),
bronze_products AS (SELECT *, 0 AS _ingest_time FROM product_lines WHERE fault IS NULL),
silver_customers AS ({SCD1_INITIAL_LOAD}),
silver_products AS ({SCD2_INITIAL_LOAD}),
silver_orders AS ({LOAD_ORDERS}),
silver_transactions AS ({LOAD_TRANSACTIONS})
SELECT 'gold' AS layer, mart_name AS table_name, row_count, measure_total FROM ({PUBLISH_MARTS})
UNION ALL SELECT 'bronze', 'customers', count(*), NULL FROM customer_lines
UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM product_lines
UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
UNION ALL SELECT 'silver', 'products', count(*), NULL FROM silver_products
UNION ALL SELECT 'silver', 'orders', count(*), NULL FROM silver_orders
UNION ALL SELECT 'silver', 'transactions', count(*), NULL FROM silver_transactions
"""

MART_REFRESH_DAILY_REVENUE = f"""
SELECT transaction_date, sum(price * quantity) AS daily_revenue, count(is_new) AS new_rows
FROM (FROM silver_transactions UNION ALL BY NAME SELECT *, 1 AS is_new FROM ({LOAD_TRANSACTIONS}))
GROUP BY ALL
"""

MART_REFRESH_ACTIVE_CUSTOMERS = f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(DISTINCT customer_id) AS active_customers, count(is_new) AS new_rows
FROM (FROM silver_orders UNION ALL BY NAME SELECT *, 1 AS is_new FROM ({LOAD_ORDERS}))
GROUP BY ALL
"""
