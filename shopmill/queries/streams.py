"""Streaming jobs over archived messages. Each job is stopped halfway and restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmill.lake import Lake
from shopmill.queries.staging import consume_with_restart, create_lake_with_silver
from shopmill.sources.archive import Archive
from shopmill.streaming.keyed import CurrentOrders, DeduplicatedTransactions
from shopmill.streaming.payments import ChargedOrders, UnpaidOrders
from shopmill.streaming.quality import WeeklyQuality
from shopmill.streaming.totals import DailyRevenue, HourlyCategoryRevenue, LateArrivals
from shopmill.tables import ORDERS, PRODUCTS, TRANSACTIONS


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts, units and revenue, updated as late transactions arrive."""
    return consume_with_restart(
        DailyRevenue(Lake.scratch(spark)), data_dir, TRANSACTIONS
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction lateness per day, which indicates the lookback window for mart refreshes."""
    return consume_with_restart(
        LateArrivals(Lake.scratch(spark)), data_dir, TRANSACTIONS
    )


def stream_hourly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message counts and revenue per product category."""
    lake = create_lake_with_silver(spark, data_dir, PRODUCTS)
    return consume_with_restart(HourlyCategoryRevenue(lake), data_dir, TRANSACTIONS)


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first message no matter how late a duplicate arrives."""
    return consume_with_restart(
        DeduplicatedTransactions(Lake.scratch(spark)), data_dir, TRANSACTIONS
    )


def orders_cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message per order into silver orders, leaving other orders unchanged."""
    consumer = CurrentOrders(Lake.scratch(spark))
    consumer.table.adopt(Archive(spark, data_dir).path("silver", ORDERS))
    return consume_with_restart(consumer, data_dir, ORDERS)


def stream_order_transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order message to the transactions sent from one day before to one week after it."""
    return consume_with_restart(
        ChargedOrders(Lake.scratch(spark)), data_dir, ORDERS, TRANSACTIONS
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were not charged within a week of their first message."""
    return consume_with_restart(
        UnpaidOrders(Lake.scratch(spark)), data_dir, ORDERS, TRANSACTIONS
    )


def dq_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly null, duplicate ID and row counts for order messages."""
    return consume_with_restart(
        WeeklyQuality(Lake.scratch(spark), ORDERS), data_dir, ORDERS
    )
