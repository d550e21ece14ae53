"""DuckDB SQL equivalents of the queries in :mod:`shopmill.queries.transfers`."""

from shopmill.queries import kpis_sql
from shopmill.queries.dimensions_sql import LOAD_CUSTOMERS, LOAD_PRODUCTS
from shopmill.queries.marts_sql import MEASURES
from shopmill.queries.messages_sql import LOAD_ORDERS, LOAD_TRANSACTIONS
from shopmill.tables import TABLES

_LOADED_TABLE_CTES = f"""
WITH loaded_customers AS MATERIALIZED ({LOAD_CUSTOMERS}),
loaded_products AS MATERIALIZED ({LOAD_PRODUCTS}),
loaded_orders AS MATERIALIZED (FROM silver_orders UNION ALL BY NAME FROM ({LOAD_ORDERS})),
loaded_transactions AS MATERIALIZED (
    FROM silver_transactions UNION ALL BY NAME FROM ({LOAD_TRANSACTIONS})
)
"""

# Key columns of each multi-row mart.
_KEYS = {
    "revenue_by_day": ["transaction_date"],
    "daily_revenue_growth": ["transaction_date"],
    "daily_transaction_volume": ["transaction_date"],
    "monthly_revenue_trend": ["year", "month"],
    "monthly_active_customers": ["year", "month"],
    "new_customers_per_month": ["year", "month"],
    "monthly_orders": ["year", "month"],
    "revenue_by_product": ["product_id"],
    "revenue_by_category": ["category"],
    "revenue_by_customer": ["customer_id"],
    "revenue_per_order": ["order_id"],
    "first_order_per_customer": ["customer_id"],
    "orders_by_status": ["status"],
    "orders_per_customer": ["customer_id"],
    "best_selling_products": ["product_id"],
    "top_categories_by_sales": ["category"],
    "product_price_distribution": ["summary"],
}

# Numeric expressions for change detection in marts with value columns other than their measure.
_VALUES = {
    "daily_revenue_growth": ["daily_revenue", "previous_revenue", "growth_rate"],
    "first_order_per_customer": ["first_order_date - DATE '1970-01-01'"],
}


def _value_changed_sql(value: str) -> str:
    old = f"(o.{value})::DOUBLE"
    new = f"(n.{value})::DOUBLE"
    return f"""
    CASE WHEN isfinite({old}) AND isfinite({new})
         THEN abs({new} - {old}) > 1e-9 * greatest(1, abs({old}))
         ELSE {old} IS DISTINCT FROM {new} END
    """


def _sync_summary_sql(mart: str, measure: str) -> str:
    before_sql = getattr(kpis_sql, mart.upper())
    after_sql = before_sql.replace("silver_", "loaded_")
    join_keys = ["present", *_KEYS.get(mart, [])]
    join_condition = " AND ".join(
        f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in join_keys
    )
    change_condition = " OR ".join(
        map(_value_changed_sql, _VALUES.get(mart, [measure]))
    )
    measure_expr = measure if measure == "NULL" else f"n.{measure}"
    return f"""
    SELECT '{mart}' AS mart_name, count(*) FILTER (o.present IS NULL) AS inserted_rows,
           count(*) FILTER (o.present AND n.present AND ({change_condition})) AS updated_rows,
           count(*) FILTER (n.present IS NULL) AS deleted_rows,
           count(n.present) AS row_count, sum({measure_expr}::DOUBLE) AS measure_total
    FROM (SELECT *, true AS present FROM ({before_sql})) o
    FULL JOIN (SELECT *, true AS present FROM ({after_sql})) n ON {join_condition}
    """


SYNC_MARTS_TO_WAREHOUSE = _LOADED_TABLE_CTES + " UNION ALL ".join(
    _sync_summary_sql(mart, measure)
    for marts in MEASURES.values()
    for mart, measure in marts.items()
)


def _control_totals_sql(table: str, column: str, data_type: str) -> str:
    numeric_exprs = {
        "string": f"strlen({column})",
        "date": f"({column} - DATE '1970-01-01')",
        "timestamp_ntz": f"floor(epoch({column}))",
    }
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, 'orc' AS file_format,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           coalesce(sum({numeric_exprs.get(data_type, column)}::DOUBLE), 0) AS control_total
    FROM loaded_{table}
    """


MIGRATE_SILVER_FORMAT = _LOADED_TABLE_CTES + " UNION ALL ".join(
    _control_totals_sql(table.name, field.name, field.dataType.simpleString())
    for table in TABLES.values()
    for field in table.silver_schema
)
