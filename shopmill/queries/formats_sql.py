"""DuckDB SQL that parses the archive's CSV lines and JSON records for the reference queries."""

from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TRANSACTIONS, TableSpec

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_JSON_NUMERIC_TYPES = {
    "int": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def read_text(text_expr: str, type_name: str) -> str:
    if type_name == "string":
        return text_expr
    matches_type = f"regexp_full_match({text_expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"CASE WHEN {matches_type} THEN try_cast({text_expr} AS {type_name}) END"


def _read_json(field_name: str, type_name: str) -> str:
    text_expr = f"(doc ->> '{field_name}')"
    if type_name not in _JSON_NUMERIC_TYPES:
        return read_text(text_expr, type_name)
    matches_type = (
        f"json_type(doc, '{field_name}') IN ({_JSON_NUMERIC_TYPES[type_name]})"
    )
    return f"CASE WHEN {matches_type} THEN try_cast({text_expr} AS {type_name}) END"


def _decode_json_sql(source: str, text_expr: str, table: TableSpec) -> str:
    """Build SQL that adds ``doc`` (null unless a JSON object), schema columns and ``bad_fields``."""
    column_exprs = [
        f"{_read_json(f.name, f.dataType.simpleString())} AS {f.name}"
        for f in table.schema
    ]
    bad_field_exprs = [
        f"CASE WHEN {name} IS NULL AND json_type(doc, '{name}') != 'NULL' THEN '{name}' END"
        for name in table.columns
    ]
    return f"""
    SELECT *, nullif(concat_ws(',', {", ".join(bad_field_exprs)}), '') AS bad_fields
    FROM (
        SELECT *, {", ".join(column_exprs)}
        FROM (
            SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
            FROM (SELECT *, try_cast({text_expr} AS JSON) AS parsed FROM {source})
        )
    )
    """


def _decode_csv_sql(table: TableSpec) -> str:
    """Build SQL that parses a table's CSV records into schema columns, ``fault`` and lineage."""
    column_exprs = [
        f"{read_text(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
        for position, field in enumerate(table.schema, 1)
    ]
    return f"""
    SELECT *,
           CASE WHEN len(fields) != 4 THEN 'field_count'
                WHEN fields[4] IS NOT NULL AND {table.columns[3]} IS NULL THEN 'bad_value'
           END AS fault,
           CASE WHEN fault IS NOT NULL THEN line_text END AS _rescued_data,
           file_name AS _source_file
    FROM (SELECT *, {", ".join(column_exprs)} FROM ({CSV_FIELDS}))
    WHERE table_name = '{table.name}' AND line_no != 1 AND NOT is_blank
    """


CSV_FIELDS = r"""
SELECT *, regexp_full_match(line_text, ' *') AS is_blank, [
    nullif(CASE WHEN field LIKE '"%'
                THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                ELSE field END, '')
    FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)
] AS fields
FROM (SELECT 'customers' AS table_name, * FROM customer_csv
      UNION ALL SELECT 'products', * FROM product_csv)
"""

CUSTOMER_LINES = _decode_csv_sql(CUSTOMERS)
PRODUCT_LINES = _decode_csv_sql(PRODUCTS)

ORDER_LINES = f"""
SELECT *, CASE WHEN doc IS NULL OR bad_fields IS NOT NULL THEN line_text END AS _rescued_data,
       file_name AS _source_file
FROM ({_decode_json_sql("order_jsonl", "line_text", ORDERS)})
WHERE NOT regexp_full_match(line_text, ' *')
"""

DECODED_ORDERS = _decode_json_sql("order_messages", "try(decode(value))", ORDERS)
DECODED_TRANSACTIONS = _decode_json_sql(
    "transaction_messages", "try(decode(value))", TRANSACTIONS
)

ACCEPTED_ORDERS = (
    f"FROM ({DECODED_ORDERS}) WHERE order_id IS NOT NULL AND bad_fields IS NULL"
)
ACCEPTED_TRANSACTIONS = f"""
FROM ({DECODED_TRANSACTIONS}) WHERE transaction_id IS NOT NULL AND bad_fields IS NULL
"""
