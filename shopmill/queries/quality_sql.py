"""DuckDB SQL equivalents of the queries in :mod:`shopmill.queries.quality`."""

from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TRANSACTIONS

DQ_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, 'null_counts' AS metric,
           unnest({table.columns}) AS column_name,
           unnest([{", ".join(f"count(*) - count({name})" for name in table.columns)}])
               AS metric_value
    FROM {layer}_{table.name}
    UNION ALL
    SELECT '{table.name}', 'row_count', NULL, count(*) FROM {layer}_{table.name}
    UNION ALL
    SELECT '{table.name}', 'duplicate_primary_keys', NULL, count(*)
    FROM (SELECT 1 FROM {layer}_{table.name} GROUP BY {table.keys[0]} HAVING count(*) > 1)
    """
    for layer, table in (
        ("bronze", CUSTOMERS),
        ("bronze", PRODUCTS),
        ("silver", ORDERS),
        ("silver", TRANSACTIONS),
    )
)

DQ_DUPLICATE_KEYS = """
SELECT order_id, product_id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
       count(DISTINCT transaction_id) AS transaction_ids
FROM silver_transactions t GROUP BY order_id, product_id HAVING count(*) > 1
"""

_NAME_IF_NULL = [
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in TRANSACTIONS.columns
]

DQ_NULL_ROWS = f"""
SELECT *, concat_ws(',', {", ".join(_NAME_IF_NULL)}) AS null_columns
FROM silver_transactions WHERE null_columns != ''
"""

DQ_ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS column_name, count(*) AS child_rows,
           count(*) - count(c.{key}) AS null_rows,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM silver_{child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON c.{key} = p.{key}
    """
    for child, key, parent in (
        ("orders", "customer_id", "silver_customers"),
        ("orders", "product_id", "silver_products WHERE is_current"),
        ("transactions", "order_id", "silver_orders"),
        ("transactions", "product_id", "silver_products WHERE is_current"),
    )
)

_VALID_DATE_RANGE = "BETWEEN DATE '2020-01-01' AND DATE '2025-07-01'"

DQ_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}_{rule}' AS rule, count({column}) AS checked_rows,
           count(*) FILTER (NOT ({column} {condition})) AS violations
    FROM silver_{table} WHERE {"is_current" if table == "products" else "true"}
    """
    for table, column, rule, condition in (
        ("customers", "customer_id", "format", "SIMILAR TO 'C[0-9]+'"),
        ("customers", "email", "format", "SIMILAR TO '[^ ]+@[^ ]+[.][^ ]+'"),
        ("customers", "join_date", "range", _VALID_DATE_RANGE),
        ("products", "product_id", "format", "SIMILAR TO 'P[0-9]+'"),
        ("products", "category", "trimmed", "SIMILAR TO '[^ ](.*[^ ])?'"),
        ("products", "price", "positive", "> 0"),
        ("orders", "order_id", "format", "SIMILAR TO 'O[0-9]+'"),
        ("orders", "customer_id", "format", "SIMILAR TO 'C[0-9]+'"),
        ("orders", "product_id", "format", "SIMILAR TO 'P[0-9]+'"),
        (
            "orders",
            "status",
            "known",
            "SIMILAR TO 'PLACED|SHIPPED|DELIVERED|CANCELLED|RETURNED'",
        ),
        ("orders", "order_date", "range", _VALID_DATE_RANGE),
        ("transactions", "transaction_id", "format", "SIMILAR TO 'T[0-9]+'"),
        ("transactions", "order_id", "format", "SIMILAR TO 'O[0-9]+'"),
        ("transactions", "product_id", "format", "SIMILAR TO 'P[0-9]+'"),
        ("transactions", "quantity", "not_zero", "!= 0"),
        ("transactions", "price", "positive", "> 0"),
        ("transactions", "transaction_date", "range", _VALID_DATE_RANGE),
    )
)

RESCUED_DATA_REPORT = """
WITH delivered AS (
    SELECT 'customers' AS table_name, _source_file AS source_file, _rescued_data,
           ['customer_id', 'name', 'email', 'join_date'] AS declared
    FROM bronze_customers
    UNION ALL
    SELECT 'products', _source_file, _rescued_data,
           ['product_id', 'product_name', 'category', 'price']
    FROM bronze_products
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, source_file) AS file_rows,
           list_distinct(json_keys(try_cast(_rescued_data AS JSON))) AS found
    FROM delivered
),
named AS (
    SELECT *, unnest(CASE WHEN len(found) > 0 THEN found ELSE [NULL] END) AS field_name
    FROM sized WHERE _rescued_data IS NOT NULL
)
SELECT table_name, source_file, field_name,
       coalesce(list_contains(declared, field_name), false) AS is_declared,
       count(*) AS rescued_rows, file_rows
FROM named GROUP BY ALL
"""

AUDIT_HISTORY = """
SELECT table_name, audit_time::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (status = 'failed') AS failed_runs,
       coalesce(sum(record_count) FILTER (status = 'success'), 0)::BIGINT AS records_loaded,
       max(audit_time) AS last_time, first(status ORDER BY audit_time DESC, status) AS last_status
FROM audit_log GROUP BY ALL
"""

AUDIT_OUTAGES = """
SELECT f.table_name, min(f.audit_time) AS started_at, max(f.audit_time) AS last_failed_at,
       s.audit_time AS recovered_at, count(*) AS failed_runs
FROM (FROM audit_log WHERE status = 'failed') f
ASOF LEFT JOIN (FROM audit_log WHERE status = 'success') s
  ON f.table_name = s.table_name AND f.audit_time < s.audit_time
GROUP BY ALL
"""

AUDIT_UNUSUAL_VOLUMES = f"""
WITH days AS (FROM ({AUDIT_HISTORY}) WHERE runs > failed_runs),
compared AS (
    SELECT day.table_name, day.run_date, day.records_loaded, earlier.records_loaded AS usual
    FROM days day
    JOIN days earlier ON earlier.table_name = day.table_name AND earlier.run_date < day.run_date
    WHERE earlier.records_loaded > 0
    QUALIFY row_number() OVER (
        PARTITION BY day.table_name, day.run_date ORDER BY earlier.run_date DESC
    ) <= 28
)
SELECT table_name, run_date, records_loaded, low / pow(high / low, 1.5) AS least_expected,
       high * pow(high / low, 1.5) AS most_expected
FROM (
    SELECT table_name, run_date, records_loaded,
           quantile_cont(usual, 0.25) AS low, quantile_cont(usual, 0.75) AS high
    FROM compared GROUP BY ALL HAVING count(*) >= 7
)
WHERE records_loaded NOT BETWEEN least_expected AND most_expected
"""
