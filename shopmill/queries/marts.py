"""Queries that publish and refresh gold tables from an archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import period_columns
from shopmill.functions.money import line_total
from shopmill.jobs import gold
from shopmill.jobs.bronze import Feed
from shopmill.jobs.medallion import build_inventory, run_medallion
from shopmill.jobs.refresh import refresh_months
from shopmill.lake import Lake
from shopmill.operators.decoding import accepted_messages
from shopmill.plans.star import Star
from shopmill.queries.staging import (
    RUN_TIME,
    create_lake_with_silver,
    land_files,
    publish_messages,
)
from shopmill.session import run_concurrently, materialize
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import require_success
from shopmill.sources.topics import repartition_small_input
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TABLES, TRANSACTIONS, TableSpec


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all 28 KPI marts twice and return the resulting manifest."""
    lake = create_lake_with_silver(spark, data_dir, *TABLES.values())
    for _ in range(2):
        require_success(*gold.publish(lake))
    return gold.build_manifest(lake)


def daily_orders_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gold table of daily order row and distinct customer counts."""
    return _publish_and_read_mart(
        create_lake_with_silver(spark, data_dir, ORDERS), gold.DAILY_ORDERS
    )


def star_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all transactions enriched with order, customer and product attributes."""
    return _publish_and_read_mart(
        create_lake_with_silver(spark, data_dir, *TABLES.values()), gold.WIDE_SALES
    )


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline twice, starting from an empty lake, and return the table inventory."""
    lake = Lake.scratch(spark)
    staging_tasks = [
        lambda: land_files(lake, data_dir, [Feed(CUSTOMERS), Feed(PRODUCTS)]),
        lambda: publish_messages(lake, data_dir, [ORDERS, TRANSACTIONS]),
    ]
    run_concurrently(spark, staging_tasks)
    for _ in range(2):
        require_success(*run_medallion(lake, RUN_TIME))
    return build_inventory(lake)


def mart_refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue mart after refreshing the months affected by new transactions."""

    def daily_revenue(star: Star) -> DataFrame:
        by_day = star.transactions.groupBy("transaction_date")
        return by_day.agg(F.sum(line_total()).alias("daily_revenue"), _count_new_rows())

    mart = gold.Mart.by_month(daily_revenue, "transaction_date")
    return _refresh_and_read_mart(spark, data_dir, mart, TRANSACTIONS)


def mart_refresh_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers mart after refreshing the months affected by new orders."""

    def active_customers(star: Star) -> DataFrame:
        by_month = star.orders.groupBy(*period_columns("order_date"))
        return by_month.agg(
            F.count_distinct("customer_id").alias("active_customers"), _count_new_rows()
        )

    return _refresh_and_read_mart(
        spark, data_dir, gold.Mart.by_month(active_customers), ORDERS
    )


def _publish_and_read_mart(lake: Lake, mart: gold.Mart) -> DataFrame:
    require_success(*gold.publish(lake, [mart]))
    return gold.read_mart(lake, mart)


def _count_new_rows() -> Column:
    """Count fact rows loaded from messages rather than from the archived silver table."""
    return F.count("msg_offset").alias("new_rows")


def _refresh_and_read_mart(
    spark: SparkSession, data_dir: str, mart: gold.Mart, table: TableSpec
) -> DataFrame:
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    existing_df = archive.silver(table).withColumn(
        "msg_offset", F.lit(None).cast("long")
    )
    accepted_df = accepted_messages(
        repartition_small_input(archive.messages(table)), table
    ).select(*existing_df.columns)
    write_initial_mart = partial(
        gold.write_mart, lake, mart, Star.of(**{table.name: existing_df})
    )
    new_df, _ = run_concurrently(
        spark, [partial(materialize, accepted_df), write_initial_mart]
    )
    refresh_months(lake, [mart], table, existing_df.unionByName(new_df), new_df)
    return gold.read_mart(lake, mart)
