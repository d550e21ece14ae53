"""DuckDB SQL equivalents of the queries in :mod:`shopmill.queries.messages`."""

from shopmill.queries.formats_sql import (
    ACCEPTED_ORDERS,
    ACCEPTED_TRANSACTIONS,
    DECODED_ORDERS,
    DECODED_TRANSACTIONS,
    ORDER_LINES,
    read_text,
)

_ORDER_COLUMNS = "order_id, customer_id, product_id, order_date, status"
_TRANSACTION_COLUMNS = (
    "transaction_id, order_id, product_id, quantity, price, transaction_date"
)

LOAD_ORDERS = f"SELECT {_ORDER_COLUMNS} {ACCEPTED_ORDERS}"

LOAD_TRANSACTIONS = f"SELECT {_TRANSACTION_COLUMNS} {ACCEPTED_TRANSACTIONS}"

MESSAGE_QUARANTINE = f"""
SELECT topic, msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_payload'
            WHEN doc IS NULL THEN 'malformed'
            WHEN bad_fields IS NOT NULL THEN 'bad_field'
            ELSE 'null_key' END AS reason,
       bad_fields, octet_length(value)::INT AS payload_bytes
FROM (
    SELECT 'orders' AS topic, order_id AS id, * FROM ({DECODED_ORDERS})
    UNION ALL BY NAME
    SELECT 'transactions' AS topic, transaction_id AS id, * FROM ({DECODED_TRANSACTIONS})
)
WHERE id IS NULL OR bad_fields IS NOT NULL
"""

RECOVER_QUARANTINED_TRANSACTIONS = rf"""
SELECT msg_partition, msg_offset, transaction_id, order_id, product_id,
       {read_text("units", "int")} AS quantity, {read_text("amount", "double")} AS price,
       {read_text("day", "date")} AS transaction_date, bad_fields
FROM (
    SELECT * EXCLUDE (quantity, price, transaction_date),
           regexp_replace(doc ->> 'quantity', ' pcs$', '') AS units,
           regexp_replace(
               regexp_replace(doc ->> 'price', '^(-?\d+),(\d\d?)$', '\1.\2'), '^[$]', ''
           ) AS amount,
           regexp_replace(doc ->> 'transaction_date', '^(..)/(..)/(....)$', '\3-\2-\1') AS day
    FROM ({DECODED_TRANSACTIONS}) WHERE bad_fields IS NOT NULL AND transaction_id IS NOT NULL
)
WHERE (units IS NULL) = (quantity IS NULL) AND (amount IS NULL) = (price IS NULL)
  AND (day IS NULL) = (transaction_date IS NULL)
"""

BACKFILL_ORDERS_FROM_EXPORTS = f"""
SELECT DISTINCT {_ORDER_COLUMNS} FROM ({ORDER_LINES}) ANTI JOIN ({LOAD_ORDERS}) USING (order_id)
WHERE _rescued_data IS NULL AND order_id IS NOT NULL
"""

DECODE_JSON_EVENTS = f"""
SELECT msg_partition, msg_offset, {_TRANSACTION_COLUMNS} FROM ({DECODED_TRANSACTIONS})
"""

APPEND_MERGE_SCHEMA = f"""
SELECT {_ORDER_COLUMNS}, CASE WHEN msg_time >= '2025-06-01' THEN (doc ->> 'channel') END AS channel
{ACCEPTED_ORDERS}
"""

STREAM_ALWAYS_ON_FROM_LATEST = f"""
SELECT msg_partition, msg_offset, {_ORDER_COLUMNS} FROM ({DECODED_ORDERS}) WHERE msg_time >= '2025-05-01'
"""

STREAM_RESUME_AFTER_CRASH = f"""
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (accepted) AS accepted_rows,
       count(*) FILTER (NOT accepted) AS quarantined_rows,
       coalesce(sum(quantity) FILTER (accepted), 0)::BIGINT AS total_quantity
FROM (
    SELECT *, transaction_id IS NOT NULL AND bad_fields IS NULL AS accepted
    FROM ({DECODED_TRANSACTIONS})
)
GROUP BY ALL
"""

FOLDER_TOPIC_RECEIPTS = """
WITH published AS (
    SELECT 'orders' AS topic, * FROM order_messages
    UNION ALL SELECT 'transactions', * FROM transaction_messages
),
received AS (
    SELECT 'earliest' AS started_from, * FROM published
    UNION ALL
    SELECT 'latest', * FROM published WHERE 2 * epoch_us(msg_time) >= (
        SELECT epoch_us(min(msg_time)) + epoch_us(max(msg_time)) FROM order_messages
    )
)
SELECT topic, started_from, msg_partition, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM received GROUP BY ALL
"""
