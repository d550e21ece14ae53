"""Data transfers on an archive: sync marts to a warehouse and migrate the silver file format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.jobs import gold
from shopmill.jobs.migration import migrate
from shopmill.jobs.warehouse import build_sync_report, synchronise
from shopmill.operators.controls import compute_control_totals
from shopmill.operators.rows import union_with_label
from shopmill.queries.staging import create_lake_with_silver, load_pending
from shopmill.session import run_concurrently
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import require_success
from shopmill.sources.catalog import get_table_format
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TABLES, TRANSACTIONS, TableSpec


def sync_marts_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the synced changes and resulting warehouse totals for each of the 28 marts.

    The initial warehouse load uses the archived silver tables. Then the bronze data and messages
    are loaded, and the marts are republished and synchronised. The report covers this second sync.
    """
    lake = create_lake_with_silver(spark, data_dir, CUSTOMERS, PRODUCTS)

    def seed_fact_table(table: TableSpec) -> None:
        fact_table = lake.facts(table.name)
        fact_table.declare(table.schema)
        fact_table.write(Archive(spark, data_dir).silver(table), "archived")

    run_concurrently(
        spark, [partial(seed_fact_table, table) for table in (ORDERS, TRANSACTIONS)]
    )
    marts = lake.namespace("gold")
    warehouse = lake.namespace("warehouse")
    require_success(*gold.publish(lake))
    require_success(*synchronise(lake, marts, warehouse))
    load_pending(lake, data_dir)
    require_success(*gold.publish(lake))
    sync_results = synchronise(lake, marts, warehouse)
    require_success(*sync_results)
    return build_sync_report(spark, warehouse, sync_results)


def migrate_silver_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate silver to ORC, load pending data, and return control totals for each column."""
    lake = create_lake_with_silver(spark, data_dir, *TABLES.values())
    for table in (CUSTOMERS, PRODUCTS):
        lake.dimension(table.name).register(lake.table_name("silver", table.name))
    require_success(*migrate(lake, list(TABLES.values()), "orc"))
    load_pending(lake, data_dir)

    def summarize(table: TableSpec) -> DataFrame:
        table_name = lake.table_name("silver", table.name)
        spark.catalog.refreshTable(table_name)
        totals = compute_control_totals(
            spark.table(table_name).select(*table.silver_schema.names)
        )
        file_format = F.lit(get_table_format(spark, table_name)).alias("file_format")
        return totals.select(
            "column_name", file_format, "row_count", "null_count", "control_total"
        )

    return union_with_label(
        "table_name", {name: summarize(table) for name, table in TABLES.items()}
    )
