"""Queries that maintain the customer and product dimensions from an archive's bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import time_literal
from shopmill.jobs.silver import update_dated_history, load_dimension, repair_dimension
from shopmill.lake import Lake
from shopmill.operators import scd1, scd2
from shopmill.queries.staging import RUN_TIME, create_lake_with_silver
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import require_success
from shopmill.tables import CUSTOMERS, INGEST_TIME, PRODUCTS, TableSpec


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze customers into silver (SCD1) and return the updated dimension."""
    return _load(
        create_lake_with_silver(spark, data_dir, CUSTOMERS), data_dir, CUSTOMERS
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze products into silver, versioning changes (SCD2), and return the history."""
    return _load(create_lake_with_silver(spark, data_dir, PRODUCTS), data_dir, PRODUCTS)


def scd1_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from bronze in an empty lake."""
    return _load(Lake.scratch(spark), data_dir, CUSTOMERS)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history from bronze in an empty lake."""
    return _load(Lake.scratch(spark), data_dir, PRODUCTS)


def scd1_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type and changed columns for each bronze customer, without merging."""
    archive = Archive(spark, data_dir)
    latest = scd1.get_latest_records(archive.bronze(CUSTOMERS), CUSTOMERS)
    return scd1.build_change_feed(archive.silver(CUSTOMERS), latest, CUSTOMERS)


def scd2_successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version in bronze with its validity interval.

    The history is built from the earlier batches, then the latest batch is applied twice.
    """
    lake = Lake.scratch(spark)
    bronze = Archive(spark, data_dir).bronze(PRODUCTS)
    latest_ingest_time = bronze.agg(F.max(INGEST_TIME)).first()[0] or RUN_TIME
    is_latest_batch = F.col(INGEST_TIME) == time_literal(latest_ingest_time)
    for batch_filter in (~is_latest_batch, is_latest_batch, is_latest_batch):
        history = update_dated_history(lake, PRODUCTS, bronze.where(batch_filter))
    return history.read()


def scd2_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver product history with a validity interval for each version."""
    return scd2.build_validity_intervals(
        Archive(spark, data_dir).silver(PRODUCTS), PRODUCTS
    )


def scd2_repair_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history, repaired so each product has exactly one current version."""
    lake = create_lake_with_silver(spark, data_dir, PRODUCTS)
    require_success(repair_dimension(lake, PRODUCTS, RUN_TIME))
    return lake.silver(PRODUCTS)


def _load(lake: Lake, data_dir: str, table: TableSpec) -> DataFrame:
    source_path = Archive(lake.spark, data_dir).path("bronze", table)
    require_success(load_dimension(lake, table, source=source_path, run_time=RUN_TIME))
    return lake.silver(table)
