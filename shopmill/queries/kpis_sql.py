"""DuckDB reference SQL for the KPIs, without pre-aggregation: join first, then aggregate."""

TOTAL_REVENUE = "SELECT sum(price * quantity) AS total_revenue FROM silver_transactions"

REVENUE_BY_PRODUCT = """
SELECT product_id, sum(price * quantity) AS revenue FROM silver_transactions GROUP BY ALL
"""

REVENUE_BY_CATEGORY = """
SELECT p.category, sum(t.price * t.quantity) AS revenue
FROM silver_transactions t JOIN silver_products p USING (product_id)
WHERE p.is_current
GROUP BY ALL
"""

TOP_CATEGORIES_BY_SALES = f"""
SELECT category, revenue AS category_sales FROM ({REVENUE_BY_CATEGORY})
ORDER BY category_sales DESC NULLS LAST, category NULLS LAST
"""

REVENUE_BY_DAY = """
SELECT transaction_date, sum(price * quantity) AS daily_revenue
FROM silver_transactions GROUP BY ALL
"""

DAILY_REVENUE_GROWTH = f"""
SELECT *, (daily_revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth_rate
FROM (
    SELECT *, lag(daily_revenue) OVER (ORDER BY transaction_date) AS previous_revenue
    FROM ({REVENUE_BY_DAY}) WHERE transaction_date IS NOT NULL
)
"""

MONTHLY_REVENUE_TREND = """
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       sum(price * quantity) AS monthly_revenue
FROM silver_transactions GROUP BY ALL
"""

REVENUE_PER_ORDER = """
SELECT order_id, sum(price * quantity) AS order_revenue FROM silver_transactions GROUP BY ALL
"""

AVERAGE_ORDER_VALUE = (
    f"SELECT avg(order_revenue) AS average_order_value FROM ({REVENUE_PER_ORDER})"
)

REVENUE_BY_CUSTOMER = """
SELECT customer_id, sum(price * quantity) AS customer_revenue
FROM silver_transactions JOIN silver_orders USING (order_id) GROUP BY ALL
"""

REVENUE_BY_CUSTOMER_ROUNDED = """
SELECT customer_id,
       sum(round((price * quantity)::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS customer_revenue
FROM silver_transactions JOIN silver_orders USING (order_id) GROUP BY ALL
"""

TOTAL_CUSTOMERS = (
    "SELECT count(DISTINCT customer_id) AS total_customers FROM silver_customers"
)

NEW_CUSTOMERS_PER_MONTH = """
SELECT year(join_date)::INT AS year, month(join_date)::INT AS month,
       count(customer_id) AS new_customers
FROM silver_customers GROUP BY ALL
"""

ORDERS_PER_CUSTOMER = """
SELECT customer_id, count(order_id) AS orders_per_customer FROM silver_orders GROUP BY ALL
"""

REPEAT_CUSTOMERS = f"""
SELECT count(customer_id) AS repeat_customers FROM ({ORDERS_PER_CUSTOMER})
WHERE orders_per_customer > 1
"""

FIRST_ORDER_PER_CUSTOMER = """
SELECT customer_id, min(order_date) AS first_order_date FROM silver_orders GROUP BY ALL
"""

MONTHLY_ACTIVE_CUSTOMERS = """
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(DISTINCT customer_id) AS active_customers
FROM silver_orders GROUP BY ALL
"""

TOTAL_ORDERS = "SELECT count(DISTINCT order_id) AS total_orders FROM silver_orders"

ORDERS_BY_STATUS = (
    "SELECT status, count(order_id) AS orders_count FROM silver_orders GROUP BY ALL"
)

MONTHLY_ORDERS = """
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(order_id) AS monthly_orders
FROM silver_orders GROUP BY ALL
"""

AVERAGE_ITEMS_PER_ORDER = """
SELECT avg(items) AS average_items_per_order
FROM (SELECT sum(quantity) AS items FROM silver_transactions GROUP BY order_id)
"""

TOTAL_QUANTITY_SOLD = (
    "SELECT sum(quantity)::BIGINT AS total_quantity_sold FROM silver_transactions"
)

BEST_SELLING_PRODUCTS = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM silver_transactions GROUP BY ALL
ORDER BY total_quantity DESC NULLS LAST, product_id NULLS LAST
"""

TOTAL_TRANSACTIONS = (
    "SELECT count(transaction_id) AS total_transactions FROM silver_transactions"
)

DAILY_TRANSACTION_VOLUME = """
SELECT transaction_date, count(transaction_id) AS transactions_per_day
FROM silver_transactions GROUP BY ALL
"""

AVG_TRANSACTION_PRICE = (
    "SELECT avg(price) AS avg_transaction_price FROM silver_transactions"
)

TOTAL_PRODUCTS = """
SELECT count(DISTINCT product_id) AS total_products FROM silver_products WHERE is_current
"""

AVG_PRODUCT_PRICE = (
    "SELECT avg(price) AS avg_product_price FROM silver_products WHERE is_current"
)

PRODUCT_PRICE_DISTRIBUTION = """
SELECT unnest(['count', 'min', 'max', 'mean', 'stddev']) AS summary,
       unnest([count(price), min(price), max(price), avg(price), stddev_samp(price)]) AS price
FROM silver_products WHERE is_current
"""
