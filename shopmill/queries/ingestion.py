"""Queries that ingest an archive's landing files into bronze and profile their contents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.jobs.bronze import Feed, ingest, ingest_all, get_inferred_columns
from shopmill.lake import Lake
from shopmill.operators.rows import union_all, union_with_label
from shopmill.operators.schemas import validate_file_schemas, profile_files
from shopmill.queries.staging import file_replay, land_files
from shopmill.session import run_concurrently
from shopmill.sources import landing
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import Outcome, require_success
from shopmill.sources.catalog import empty_table
from shopmill.tables import (
    CUSTOMERS,
    INGEST_TIME,
    ORDERS,
    PRODUCTS,
    RESCUED_DATA,
    SOURCE_FILE,
    TABLES,
    TRANSACTIONS,
    TableSpec,
)


def ingest_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer CSV files into bronze in two batches, restarting in between."""
    return _ingest_with_restart(spark, data_dir, Feed(CUSTOMERS))


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product CSV files into bronze in two batches, restarting in between."""
    return _ingest_with_restart(spark, data_dir, Feed(PRODUCTS))


def ingest_json_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order JSON Lines files into bronze in two batches, restarting in between."""
    return _ingest_with_restart(spark, data_dir, Feed(ORDERS, "json"))


def ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze ingestion twice for all four tables and return each table's status and counts.

    An archive has no transaction files, so that load fails without blocking the others.
    """
    lake = Lake.scratch(spark)
    feeds = [
        Feed(CUSTOMERS),
        Feed(TRANSACTIONS, "json"),
        Feed(PRODUCTS),
        Feed(ORDERS, "json"),
    ]
    land_files(
        lake, data_dir, [feed for feed in feeds if feed.table is not TRANSACTIONS]
    )
    ingest_all(lake, feeds)
    results = ingest_all(lake, feeds)
    return union_all(map(partial(_bronze_counts, lake), feeds, results))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice with quarantine enabled and return the rejected CSV lines with their reasons."""
    lake = Lake.scratch(spark)
    feeds = [Feed(CUSTOMERS, quarantine=True), Feed(PRODUCTS, quarantine=True)]
    land_files(lake, data_dir, feeds)
    for _ in range(2):
        require_success(*ingest_all(lake, feeds))
    quarantined = {
        feed.name: lake.quarantine("bronze", feed.name).read() for feed in feeds
    }
    return union_with_label("table_name", quarantined).drop(INGEST_TIME)


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with schema inference and return the column types persisted for restarts."""
    lake = Lake.scratch(spark)
    feeds = [Feed(CUSTOMERS.name), Feed(PRODUCTS.name)]
    land_files(lake, data_dir, feeds)
    require_success(*ingest_all(lake, feeds))
    inferred_columns = {
        feed.name: get_inferred_columns(lake, feed.name) for feed in feeds
    }
    return union_with_label("table_name", inferred_columns).drop("position")


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing CSV file's schema, reporting missing columns and type mismatches."""
    lake = Lake.scratch(spark)
    tables = (CUSTOMERS, PRODUCTS)
    land_files(lake, data_dir, [Feed(table) for table in tables])

    def validate_files(table: TableSpec) -> DataFrame:
        lines = landing.read_lines(spark, lake.folder("landing", table.name))
        return validate_file_schemas(profile_files(lines), table.schema)

    return union_with_label(
        "table_name", {table.name: validate_files(table) for table in tables}
    )


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive's bronze and silver files as external tables twice and return stats."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)

    def register_and_profile(layer: str, table: TableSpec) -> DataFrame:
        lake.register(layer, table.name, archive.path(layer, table))
        df = spark.table(lake.register(layer, table.name, archive.path(layer, table)))
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_distinct(*table.keys).alias("key_count"),
        )

    bronze_tasks = [
        partial(register_and_profile, "bronze", table)
        for table in (CUSTOMERS, PRODUCTS)
    ]
    silver_tasks = [
        partial(register_and_profile, "silver", table) for table in TABLES.values()
    ]
    return union_all(run_concurrently(spark, bronze_tasks + silver_tasks))


def _ingest_with_restart(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    for _ in file_replay(lake, data_dir, feed).drops(2):
        ingest(lake, feed)
    return lake.bronze(feed.name).read().drop(INGEST_TIME)


def _bronze_counts(lake: Lake, feed: Feed, result: Outcome) -> DataFrame:
    bronze = lake.bronze(feed.name)
    df = (
        bronze.read()
        if bronze.exists()
        else empty_table(lake.spark, feed.table.bronze_schema)
    )
    return df.agg(
        F.lit(feed.name).alias("table_name"),
        F.lit(feed.file_format).alias("file_format"),
        F.lit(result.status).alias("status"),
        F.count_distinct(SOURCE_FILE).alias("file_count"),
        F.count("*").alias("row_count"),
        F.count(RESCUED_DATA).alias("rescued_rows"),
    )
