"""Data-quality and audit reports over an archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmill.operators import quality
from shopmill.operators.rows import union_with_label
from shopmill.plans import audit
from shopmill.plans.rules import count_silver_violations
from shopmill.queries.staging import RUN_TIME, load_star_schema
from shopmill.sources.archive import Archive
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TRANSACTIONS

EARLIEST_PLAUSIBLE_DAY = date(2020, 1, 1)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, duplicate key and row counts for the bronze dimensions and silver facts."""
    archive = Archive(spark, data_dir)
    sources = [(table, archive.bronze(table)) for table in (CUSTOMERS, PRODUCTS)]
    sources += [(table, archive.silver(table)) for table in (ORDERS, TRANSACTIONS)]
    metrics = {
        table.name: quality.compute_quality_metrics(df, table) for table, df in sources
    }
    return union_with_label("table_name", metrics)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (order_id, product_id) pairs that occur in more than one transaction row."""
    transactions_df = load_star_schema(spark, data_dir).transactions
    duplicates_df = quality.find_duplicate_keys(
        transactions_df, ["order_id", "product_id"], "transaction_id"
    )
    return duplicates_df.withColumnRenamed("distinct_ids", "transaction_ids")


def dq_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that contain nulls, each with the names of its null columns."""
    return quality.find_rows_with_nulls(load_star_schema(spark, data_dir).transactions)


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with null or orphaned foreign keys, which inner joins would silently drop."""
    star = load_star_schema(spark, data_dir)
    parents_by_key = {
        "customer_id": star.customers,
        "product_id": star.current_products,
        "order_id": star.orders,
    }

    def count_orphans_by_key(child_df: DataFrame, *foreign_keys: str) -> DataFrame:
        counts_by_key = {
            key: quality.count_orphans(child_df, parents_by_key[key], key)
            for key in foreign_keys
        }
        return union_with_label("column_name", counts_by_key)

    return union_with_label(
        "child_table",
        {
            ORDERS.name: count_orphans_by_key(star.orders, "customer_id", "product_id"),
            TRANSACTIONS.name: count_orphans_by_key(
                star.transactions, "order_id", "product_id"
            ),
        },
    )


def dq_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with a malformed ID, an unknown status or an implausible value."""
    return count_silver_violations(
        load_star_schema(spark, data_dir), EARLIEST_PLAUSIBLE_DAY, RUN_TIME.date()
    )


def rescued_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema mismatches by source file and field."""
    archive = Archive(spark, data_dir)
    rescued_counts = {
        table.name: quality.count_rescued_fields(archive.bronze(table), table)
        for table in (CUSTOMERS, PRODUCTS)
    }
    return union_with_label("table_name", rescued_counts)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, records loaded and final status per table and day."""
    return audit.summarize_daily_runs(Archive(spark, data_dir).audit_log())


def audit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's outages (consecutive failed loads) and their recovery timestamps."""
    return audit.find_outages(Archive(spark, data_dir).audit_log())


def audit_unusual_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a table's load volume was anomalously high or low."""
    return audit.detect_volume_anomalies(Archive(spark, data_dir).audit_log())
