"""Approximate metrics from mergeable sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import PERIOD_COLUMNS, period_columns
from shopmill.functions.money import line_total
from shopmill.plans.star import Star

# 2 ** 14 registers take at most 16 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# This many counters keep the count error below 0.04% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def daily_customer_sketches(star: Star) -> DataFrame:
    """Return the exact ``order_rows`` count and a HyperLogLog sketch of ``customers`` per day."""
    orders = star.orders.dropna(subset=["order_date", "customer_id"])
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias(
        "customers"
    )
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_rows"), customer_sketch
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year using only the daily sketches."""
    periods = F.expr(
        "stack(3, 'day', order_date, 'month', trunc(order_date, 'month'),"
        " 'year', trunc(order_date, 'year')) AS (grain, period_start)"
    )
    return (
        sketches.select(periods, "order_rows", "customers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly order value percentiles, dating each order by its earliest line item."""
    orders = (
        star.transactions.where(F.isnotnull(line_total()))
        .dropna(subset=["order_id", "transaction_date"])
        .groupBy("order_id")
        .agg(F.sum(line_total()).alias("value"), F.min("transaction_date").alias("day"))
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        orders.groupBy(*period_columns("day"))
        .agg(F.count("*").alias("order_count"), quantiles.alias("values"))
        .select("*", F.explode(percentile_map).alias("percentile", "order_value"))
        .select(*PERIOD_COLUMNS, "percentile", "order_count", "order_value")
    )


def frequent_products(star: Star, min_share: float = 0.004) -> DataFrame:
    """Return products estimated to account for at least ``min_share`` of transaction rows.

    Uses a single pass and a fixed number of counters, regardless of product cardinality.
    """
    if min_share < 10 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"Shares below {10 / _MAX_TRACKED_ITEMS} are within the error of the estimate."
        )
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {_MAX_TRACKED_ITEMS})")
    merged_sketch = f"approx_top_k_combine(counters, {_MAX_TRACKED_ITEMS})"
    top_k = F.expr(
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(2 / min_share)})"
    )
    return (
        star.transactions.where(F.isnotnull("product_id"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("counters"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(F.inline("leaders").alias("product_id", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
