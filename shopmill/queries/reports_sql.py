"""Brute-force DuckDB SQL equivalents of the queries in :mod:`shopmill.queries.reports`."""

LINE_TOTALS = """
SELECT *, price * quantity AS total_price,
       year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
FROM silver_transactions
"""

REVENUE_BY_CATEGORY_AS_OF = """
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, category,
       count(*) AS line_count, sum(price * quantity) AS revenue,
       sum(list_price * quantity) AS list_revenue
FROM (
    SELECT DISTINCT ON (line) t.*, p.category, p.price AS list_price
    FROM (SELECT row_number() OVER () AS line, * FROM silver_transactions) t
    JOIN silver_products p USING (product_id)
    WHERE transaction_date IS NOT NULL AND (is_current OR updated_at > transaction_date)
    ORDER BY is_current, CASE WHEN NOT is_current THEN updated_at END, updated_at DESC,
             p.category DESC NULLS LAST, p.price DESC NULLS LAST
)
GROUP BY ALL
"""

REVENUE_RECONCILIATION = """
WITH matched AS (
    SELECT 'orders' AS joined_to, price * quantity AS total,
           (SELECT count(*) FROM silver_orders o WHERE o.order_id = t.order_id) AS matches
    FROM silver_transactions t
    UNION ALL
    SELECT 'products', price * quantity,
           (SELECT count(*) FROM silver_products p WHERE is_current AND p.product_id = t.product_id)
    FROM silver_transactions t
)
SELECT joined_to,
       CASE matches WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END AS match_kind,
       count(*) AS line_count, coalesce(sum(total), 0) AS revenue,
       coalesce(sum(total * matches), 0) AS joined_revenue
FROM matched GROUP BY ALL
"""

_ORDER_OUTCOMES = """
SELECT order_id, order_date, [
    step FOR step IN ['RETURNED', 'CANCELLED', 'DELIVERED', 'SHIPPED', 'PLACED']
    IF list_contains(seen, step)
][1] AS status
FROM (
    SELECT order_id, min(order_date) AS order_date, list(upper(trim(status, ' '))) AS seen
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
"""

MONTHLY_ORDER_OUTCOMES = f"""
SELECT *, order_count / sum(order_count) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, status,
           count(*) AS order_count
    FROM ({_ORDER_OUTCOMES}) GROUP BY ALL
)
"""

MONTHLY_NET_REVENUE = f"""
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       coalesce(sum(total), 0) AS gross_revenue,
       coalesce(sum(total) FILTER (is_copy), 0) AS resent_revenue,
       coalesce(sum(total) FILTER (NOT is_copy AND status = 'CANCELLED'), 0) AS cancelled_revenue,
       coalesce(sum(total) FILTER (NOT is_copy AND status IS DISTINCT FROM 'CANCELLED'), 0)
           AS net_revenue
FROM (
    SELECT *, price * quantity AS total,
           transaction_id IS NOT NULL AND row_number() OVER (
               PARTITION BY transaction_id
               ORDER BY transaction_date DESC, quantity DESC, price DESC, order_id DESC
           ) > 1 AS is_copy
    FROM silver_transactions
)
LEFT JOIN ({_ORDER_OUTCOMES}) USING (order_id)
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = """
SELECT year, month, category,
       (row_number() OVER (
           PARTITION BY year, month, category ORDER BY total_quantity DESC, product_id
       ))::INT AS sales_rank,
       product_id, total_quantity
FROM (
    SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, category,
           product_id, sum(quantity)::BIGINT AS total_quantity
    FROM silver_transactions
    JOIN (SELECT DISTINCT product_id, category FROM silver_products WHERE is_current)
         USING (product_id)
    WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM silver_transactions
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM contents),
occurrences AS (
    SELECT order_id, [product_id] AS items FROM contents
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id)
            >= (SELECT greatest(5, baskets / 2000) FROM total)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       count(*) AS order_count, count(*) / (SELECT baskets FROM total) AS support
FROM occurrences WHERE len(items) > 1 GROUP BY items
"""

CUSTOMER_SUMMARY = """
WITH placed AS (FROM silver_orders WHERE order_id IS NOT NULL)
SELECT customer_id, join_date, coalesce(order_count, 0) AS order_count, first_order_date,
       last_order_date, coalesce(revenue, 0) AS revenue, coalesce(product_count, 0) AS product_count
FROM (
    SELECT customer_id, min(join_date) AS join_date FROM silver_customers
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM placed GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(price * quantity) AS revenue,
           count(DISTINCT product_id) AS product_count
    FROM (SELECT DISTINCT customer_id, order_id FROM placed)
    JOIN silver_transactions USING (order_id)
    GROUP BY ALL
) USING (customer_id)
"""

COHORT_RETENTION = """
WITH placed AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM silver_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT *, active_customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM placed GROUP BY ALL
)
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
     USING (cohort_month)
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    FROM (FROM silver_customers UNION ALL BY NAME FROM bronze_customers)
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS near, b.customer_id AS far
    FROM accounts a JOIN accounts b USING (address)
    WHERE address != '' AND NOT ends_with(address, '.invalid')
),
reached AS (
    SELECT customer_id, customer_id AS near FROM accounts
    UNION
    SELECT customer_id, far FROM reached JOIN links USING (near)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(near) AS group_id FROM reached GROUP BY ALL)
"""
