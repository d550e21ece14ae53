"""DuckDB reference SQL for :mod:`shopmill.queries.ingestion`."""

from shopmill.queries.formats_sql import (
    CSV_FIELDS,
    CUSTOMER_LINES,
    ORDER_LINES,
    PRODUCT_LINES,
    read_text,
)

INGEST_CUSTOMERS_CSV = f"""
SELECT customer_id, name, email, join_date, _rescued_data, _source_file FROM ({CUSTOMER_LINES})
"""

INGEST_PRODUCTS_CSV = f"""
SELECT product_id, product_name, category, price, _rescued_data, _source_file FROM ({PRODUCT_LINES})
"""

INGEST_JSON_INCREMENTAL = f"""
SELECT order_id, customer_id, product_id, order_date, status, _rescued_data, _source_file
FROM ({ORDER_LINES})
"""

_BRONZE_COUNTS = (
    "'success', count(DISTINCT _source_file), count(*), count(_rescued_data)"
)

INGEST_ALL_TABLES = f"""
SELECT 'transactions' AS table_name, 'json' AS file_format, 'failed' AS status,
       0 AS file_count, 0 AS row_count, 0 AS rescued_rows
UNION ALL SELECT 'customers', 'csv', {_BRONZE_COUNTS} FROM ({CUSTOMER_LINES})
UNION ALL SELECT 'products', 'csv', {_BRONZE_COUNTS} FROM ({PRODUCT_LINES})
UNION ALL SELECT 'orders', 'json', {_BRONZE_COUNTS} FROM ({ORDER_LINES})
"""

INGEST_QUARANTINE = f"""
SELECT table_name, file_name, line_text, coalesce(fault, 'null_key') AS reason
FROM (({CUSTOMER_LINES}) UNION ALL BY NAME ({PRODUCT_LINES}))
WHERE fault IS NOT NULL OR fields[1] IS NULL
"""

_COLUMN_VALUES = f"""
WITH lines AS ({CSV_FIELDS}),
names AS (
    SELECT table_name, file_name, fields, unnest(list_distinct(fields)) AS column_name
    FROM lines WHERE line_no = 1
)
SELECT n.table_name, n.file_name, n.column_name,
       l.fields[list_position(n.fields, n.column_name)] AS field
FROM names n LEFT JOIN lines l
  ON l.table_name = n.table_name AND l.file_name = n.file_name AND l.line_no != 1 AND NOT l.is_blank
"""

_NARROWEST_TYPE = f"""
CASE count(field) WHEN 0 THEN 'string'
                  WHEN count({read_text("field", "int")}) THEN 'int'
                  WHEN count({read_text("field", "bigint")}) THEN 'bigint'
                  WHEN count({read_text("field", "double")}) THEN 'double'
                  WHEN count({read_text("field", "date")}) THEN 'date'
                  ELSE 'string' END
"""

INGEST_INFERRED_SCHEMA = f"""
SELECT table_name, column_name, {_NARROWEST_TYPE} AS inferred_type,
       count(DISTINCT file_name) AS file_count, count(field) AS value_count
FROM ({_COLUMN_VALUES}) GROUP BY table_name, column_name
"""

SCHEMA_GATE = f"""
WITH declared (table_name, column_name, expected_type) AS (
    VALUES ('customers', 'customer_id', 'string'), ('customers', 'name', 'string'),
           ('customers', 'email', 'string'), ('customers', 'join_date', 'date'),
           ('products', 'product_id', 'string'), ('products', 'product_name', 'string'),
           ('products', 'category', 'string'), ('products', 'price', 'double')
),
actual AS (
    SELECT table_name, file_name, column_name, {_NARROWEST_TYPE} AS actual_type
    FROM ({_COLUMN_VALUES}) GROUP BY table_name, file_name, column_name
)
SELECT *, bool_and(issue = 'ok') OVER (PARTITION BY table_name, file_name) AS file_passes
FROM (
    SELECT table_name, file_name, column_name, expected_type, actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing'
                WHEN actual_type != expected_type THEN 'type_mismatch' ELSE 'ok' END AS issue
    FROM (SELECT DISTINCT table_name, file_name FROM ({CSV_FIELDS}))
    JOIN declared USING (table_name)
    LEFT JOIN actual USING (table_name, file_name, column_name)
)
"""

REGISTER_EXTERNAL_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{entity}s' AS table_name,
           (SELECT count(*)::INT FROM (DESCRIBE {layer}_{entity}s)) AS column_count,
           count(*) AS row_count, count(DISTINCT {entity}_id) AS key_count
    FROM {layer}_{entity}s
    """
    for layer, entities in (
        ("bronze", ("customer", "product")),
        ("silver", ("customer", "product", "order", "transaction")),
    )
    for entity in entities
)
