"""DuckDB reference SQL for :mod:`shopmill.queries.dimensions`. DuckDB sorts nulls last."""

_RUN_TIME = "TIMESTAMP '2025-07-01'"

SCD1_INITIAL_LOAD = """
SELECT DISTINCT ON (customer_id) customer_id, name, email, join_date
FROM bronze_customers WHERE customer_id IS NOT NULL
ORDER BY _ingest_time DESC, _source_file DESC, name DESC, email DESC, join_date DESC
"""

SCD2_INITIAL_LOAD = f"""
SELECT DISTINCT ON (product_id) product_id, product_name, category, price,
       true AS is_current, {_RUN_TIME} AS updated_at
FROM bronze_products WHERE product_id IS NOT NULL
ORDER BY _ingest_time DESC, _source_file DESC, product_name DESC, category DESC, price DESC
"""

LOAD_CUSTOMERS = f"""
WITH winners AS ({SCD1_INITIAL_LOAD})
FROM winners UNION ALL FROM silver_customers ANTI JOIN winners USING (customer_id)
"""

_SAME_VALUES = """(
    h.product_name IS NOT DISTINCT FROM w.product_name
    AND h.category IS NOT DISTINCT FROM w.category AND h.price IS NOT DISTINCT FROM w.price
)"""

_EXPIRE_MARKED_ROWS = f"""
SELECT product_id, product_name, category, price, is_current AND NOT expires AS is_current,
       CASE WHEN expires THEN {_RUN_TIME} ELSE updated_at END AS updated_at
FROM marked
"""

LOAD_PRODUCTS = f"""
WITH winners AS ({SCD2_INITIAL_LOAD}),
marked AS (
    SELECT h.*, h.is_current AND w.product_id IS NOT NULL AND NOT {_SAME_VALUES} AS expires
    FROM silver_products h LEFT JOIN winners w ON h.product_id = w.product_id
)
{_EXPIRE_MARKED_ROWS}
UNION ALL
FROM winners w WHERE NOT EXISTS (
    FROM silver_products h WHERE h.is_current AND h.product_id = w.product_id AND {_SAME_VALUES}
)
"""

SCD1_CHANGE_FEED = f"""
SELECT customer_id, name, email, join_date,
       CASE WHEN matches = 0 THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update'
       END AS change_type,
       CASE WHEN change_type = 'update' THEN changed END AS changed_columns
FROM (
    SELECT w.*, count(s.customer_id) AS matches, concat_ws(',',
        max(CASE WHEN w.name IS DISTINCT FROM s.name THEN 'name' END),
        max(CASE WHEN w.email IS DISTINCT FROM s.email THEN 'email' END),
        max(CASE WHEN w.join_date IS DISTINCT FROM s.join_date THEN 'join_date' END)) AS changed
    FROM ({SCD1_INITIAL_LOAD}) w LEFT JOIN silver_customers s ON w.customer_id = s.customer_id
    GROUP BY ALL
)
"""

SCD2_SUCCESSIVE_LOADS = """
WITH loads AS (
    SELECT DISTINCT ON (product_id, _ingest_time)
           product_id, product_name, category, price, _ingest_time AS valid_from
    FROM bronze_products WHERE product_id IS NOT NULL
    ORDER BY _source_file DESC, product_name DESC, category DESC, price DESC
),
versions AS (
    FROM loads
    QUALIFY lag((product_id, product_name, category, price))
            OVER (PARTITION BY product_id ORDER BY valid_from)
            IS DISTINCT FROM (product_id, product_name, category, price)
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
"""

SCD2_VALIDITY_INTERVALS = """
SELECT product_id, product_name, category, price, is_current,
       CASE WHEN is_current THEN updated_at ELSE (
           SELECT max(e.updated_at) FROM silver_products e
           WHERE e.product_id = h.product_id AND NOT e.is_current AND e.updated_at < h.updated_at
       ) END AS valid_from,
       CASE WHEN NOT is_current THEN updated_at END AS valid_to
FROM silver_products h WHERE product_id IS NOT NULL
"""

SCD2_REPAIR_CURRENT = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY is_current DESC, updated_at DESC, product_name DESC, category DESC, price DESC
    ) AS place
    FROM silver_products
),
marked AS (SELECT *, product_id IS NOT NULL AND is_current AND place > 1 AS expires FROM ranked)
{_EXPIRE_MARKED_ROWS}
UNION ALL
SELECT product_id, product_name, category, price, true, {_RUN_TIME}
FROM ranked WHERE product_id IS NOT NULL AND place = 1 AND NOT is_current
"""
