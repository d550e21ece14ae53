"""DuckDB SQL batch equivalents of the final results of :mod:`shopmill.queries.streams`."""

from shopmill.queries.formats_sql import (
    ACCEPTED_ORDERS,
    ACCEPTED_TRANSACTIONS,
    DECODED_ORDERS,
)

STREAM_DAILY_REVENUE = f"""
SELECT transaction_date, count(*) AS transactions_per_day, sum(quantity)::BIGINT AS total_quantity,
       sum(price * quantity) AS daily_revenue
{ACCEPTED_TRANSACTIONS} GROUP BY ALL
"""

STREAM_LATE_ARRIVALS = f"""
SELECT arrival_date, count(*) AS message_count, count(*) FILTER (days_late > 0) AS late_messages,
       count(DISTINCT transaction_date) FILTER (days_late > 0) AS dates_touched,
       coalesce(max(days_late) FILTER (days_late > 0), 0)::INT AS max_days_late
FROM (
    SELECT msg_time::DATE AS arrival_date, transaction_date,
           arrival_date - transaction_date AS days_late
    {ACCEPTED_TRANSACTIONS}
)
GROUP BY ALL
"""

STREAM_HOURLY_CATEGORY_REVENUE = f"""
SELECT date_trunc('hour', msg_time) AS window_start, category, count(*) AS message_count,
       sum(price * quantity) AS revenue
FROM ({ACCEPTED_TRANSACTIONS}) LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, category FROM silver_products WHERE is_current
    ORDER BY updated_at DESC, category DESC NULLS LAST
) USING (product_id)
GROUP BY ALL
"""

STREAM_DEDUP_TRANSACTIONS = f"""
SELECT DISTINCT ON (transaction_id)
       transaction_id, order_id, product_id, quantity, price, transaction_date, msg_time
{ACCEPTED_TRANSACTIONS} ORDER BY msg_time, msg_partition, msg_offset
"""

ORDERS_CDC_UPSERT = f"""
WITH winners AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, product_id, order_date, status
    {ACCEPTED_ORDERS} ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
FROM winners UNION ALL FROM silver_orders ANTI JOIN winners USING (order_id)
"""

STREAM_ORDER_TRANSACTION_JOIN = f"""
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       t.msg_partition AS transaction_partition, t.msg_offset AS transaction_offset,
       order_id, o.customer_id, o.status, t.transaction_id, t.price * t.quantity AS total_price
FROM ({ACCEPTED_ORDERS}) o JOIN ({ACCEPTED_TRANSACTIONS}) t USING (order_id)
WHERE t.msg_time BETWEEN o.msg_time - INTERVAL 24 HOUR AND o.msg_time + INTERVAL 168 HOUR
"""

STREAM_UNPAID_ORDERS = f"""
WITH charges AS ({ACCEPTED_TRANSACTIONS}),
placed AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, msg_time AS first_seen,
           msg_time + INTERVAL 168 HOUR AS deadline
    {ACCEPTED_ORDERS} ORDER BY msg_time, msg_partition, msg_offset
)
FROM placed p
WHERE deadline < (SELECT max(msg_time) FROM charges)
  AND NOT EXISTS (FROM charges c WHERE c.order_id = p.order_id AND c.msg_time <= p.deadline)
"""

DQ_STREAMING = f"""
WITH received AS (
    SELECT date_trunc('week', msg_time)::DATE AS batch_week,
           order_id, customer_id, product_id, order_date::VARCHAR AS order_date, status
    FROM ({DECODED_ORDERS})
),
per_key AS (SELECT batch_week, count(*) AS copies FROM received GROUP BY batch_week, order_id)
SELECT batch_week, 'null_counts' AS metric, column_name, count(*) - count(field) AS metric_value
FROM received UNPIVOT INCLUDE NULLS (
    field FOR column_name IN (order_id, customer_id, product_id, order_date, status)
)
GROUP BY ALL
UNION ALL
SELECT batch_week, 'row_count', NULL, count(*) FROM received GROUP BY batch_week
UNION ALL
SELECT batch_week, 'duplicate_primary_keys', NULL, count(*) FILTER (copies > 1)
FROM per_key GROUP BY batch_week
"""
