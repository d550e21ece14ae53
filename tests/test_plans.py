"""Test physical plans and result properties that unordered row comparisons cannot verify."""

from __future__ import annotations

import inspect
import re

import pytest

from shopmill.jobs.gold import MARTS
from shopmill.plans import customers
from shopmill.plans.purchases import find_purchases
from shopmill.plans.star import SharedStar, Star
from shopmill.queries import dimensions, kpis, quality, reports
from shopmill.sources.archive import Archive
from shopmill.tables import TABLES
from tests.support import assert_rows, get_executed_plan

BATCH_QUERIES = [dimensions.scd1_change_feed, dimensions.scd2_validity_intervals] + [
    query
    for module in (kpis, quality, reports)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda query: query.__name__)
def test_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    shuffling_spark, odd_archive, query
):
    plan = get_executed_plan(query(shuffling_spark, odd_archive))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)


def test_category_revenue_prunes_filters_and_aggregates_before_join(
    shuffling_spark, odd_archive
):
    plan = get_executed_plan(kpis.revenue_by_category(shuffling_spark, odd_archive))
    assert "ReadSchema: struct<product_id:string,quantity:int,price:double>" in plan
    assert "EqualTo(is_current,true)" in plan
    assert "HashAggregate(keys=[product_id" in plan.partition("SortMergeJoin")[2]


def test_quality_report_scans_each_column_once_and_shuffles_only_keys(
    spark, odd_archive
):
    plan = get_executed_plan(quality.dq_report(spark, odd_archive))
    scanned = re.findall(
        r"(\w+)#", "".join(re.findall(r"FileScan parquet (\[.*?\])", plan))
    )
    assert sorted(scanned) == sorted(
        name for table in TABLES.values() for name in table.columns
    )
    partial_aggs = re.findall(
        r"HashAggregate\(keys=\[(\w+)#\d+\], functions=\[(partial_.*?)\]", plan
    )
    assert partial_aggs == [
        (*table.keys, "partial_count(1)") for table in TABLES.values()
    ]


def test_marts_with_same_grain_share_one_aggregate(spark, odd_archive):
    star = SharedStar(Archive(spark, odd_archive).silver)
    for names in (
        ["orders_per_customer", "repeat_customers", "first_order_per_customer"],
        ["revenue_by_day", "total_revenue", "avg_transaction_price"],
    ):
        [input_files] = {
            frozenset(MARTS[name].kpi(star).inputFiles()) for name in names
        }
        assert input_files and not any(odd_archive in path for path in input_files)


def test_top_products_applies_window_group_limit_before_shuffle(spark, odd_archive):
    plan = get_executed_plan(reports.top_products_per_category(spark, odd_archive))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query", [kpis.best_selling_products, kpis.top_categories_by_sales]
)
def test_rankings_are_sorted_with_nulls_last(spark, odd_archive, query):
    rows = query(spark, odd_archive).collect()
    assert rows == sorted(
        rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0])
    )


def test_hot_order_ids_do_not_cause_join_explosion(spark):
    """All customers share order A (products 0-19,999); odd IDs also share B (10,000-29,999)."""
    size = 20_000
    customers_df = spark.range(size).selectExpr(
        "id", "string(id) AS customer_id", "date(NULL) AS day"
    )
    orders_df = customers_df.selectExpr(
        "*", "explode(array('A', if(id % 2 = 1, 'B', 'A'), customer_id)) AS order_id"
    )
    transactions_df = spark.range(size).selectExpr(
        "stack(3, 'A', id, 'B', id + 10000, string(id), id * 2) AS (order_id, product)"
    )
    star = Star.of(
        customers=customers_df.withColumnRenamed("day", "join_date"),
        orders=orders_df.withColumnRenamed("day", "order_date"),
        transactions=transactions_df.selectExpr(
            "*", "string(product) product_id", "1 quantity", "1d price"
        ),
    )
    purchases = find_purchases(star)
    assert purchases.own.count() + purchases.shared.count() == size + 50_000

    def get_expected_row(customer):
        shared_count, revenue = (
            (30_000, 40_001.0) if customer % 2 else (20_000, 20_001.0)
        )
        return str(customer), revenue, shared_count + (customer * 2 >= shared_count)

    summary_df = customers.customer_summary(star).select(
        "customer_id", "revenue", "product_count"
    )
    assert_rows(summary_df, map(get_expected_row, range(size)))


def test_small_shared_orders_do_not_split_hot_order_customer_group(spark):
    orders_df = spark.range(1_000).selectExpr(
        "string(id) AS customer_id", "explode(array('A', string(id % 50))) AS order_id"
    )
    transactions_df = spark.range(500).selectExpr(
        "if(id < 50, string(id), 'A') order_id",
        "string(id) product_id",
        "1 quantity",
        "1d price",
    )
    purchases = find_purchases(Star.of(orders=orders_df, transactions=transactions_df))
    assert (purchases.own.count(), purchases.shared.count()) == (1_000, 450)
