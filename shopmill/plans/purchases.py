"""Map customers to purchased products while avoiding join explosion on shared order IDs.

If a faulty client reuses an order ID for thousands of customers, it also accumulates thousands of
products, and a join would produce their Cartesian product. Customers with the same high-fanout
orders are therefore grouped (the ``crowd`` column), and those products are stored once per group.
A customer's purchases are their direct purchases plus their group's. The fanout thresholds affect
only the representation, not the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.money import line_total
from shopmill.operators.joins import lookup, skew_join
from shopmill.plans.star import Star
from shopmill.session import materialize, with_size_stats

# An order is high-fanout if it reaches both thresholds: order rows, and rows after the line item join.
CROWD_SIZE = 10
CROWD_PAIRS = 100_000


@dataclass(frozen=True)
class Purchases:
    """Product ``revenue`` as per-customer line items (``own``) and per-group totals (``shared``).

    ``crowds`` maps customers to groups. Null products are kept because they contribute revenue.
    """

    own: DataFrame
    shared: DataFrame
    crowds: DataFrame


def find_purchases(star: Star) -> Purchases:
    """Join each customer's distinct orders to their transactions."""
    orders = star.orders.select("order_id", "customer_id").dropna()
    line_items = star.transactions.select(
        "order_id", "product_id", line_total().alias("revenue")
    )
    fanout_orders = materialize(_find_high_fanout_orders(orders, line_items))
    # The optimizer prunes relations it knows are empty, along with any joins to them.
    materialize_or_prune = _empty_relation if fanout_orders.isEmpty() else materialize
    fanout_orders = materialize_or_prune(fanout_orders)

    def filter_by_fanout(rows: DataFrame, how: str) -> DataFrame:
        return lookup(rows, fanout_orders, ["order_id"], how)

    low_fanout = (
        filter_by_fanout(orders, "left_anti"),
        filter_by_fanout(line_items, "left_anti"),
    )
    direct = skew_join(
        low_fanout[0].distinct(), low_fanout[1], ["order_id"], skew_of=low_fanout
    )

    # The group key is a 128-bit digest of the group's order IDs, however many there are.
    customer_orders = materialize_or_prune(
        filter_by_fanout(orders, "left_semi").distinct()
    )
    digest_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "order_id")) for seed in range(2)]
    groups = materialize_or_prune(
        customer_orders.groupBy("customer_id").agg(
            F.concat_ws(" ", *digest_parts).alias("crowd")
        )
    )
    representatives = groups.groupBy("crowd").agg(
        F.min("customer_id").alias("customer_id")
    )
    group_orders = materialize_or_prune(
        lookup(customer_orders, representatives, ["customer_id"], "inner")
    )
    product_revenue = materialize_or_prune(
        sum_revenue_by_product(filter_by_fanout(line_items, "left_semi"), "order_id")
    )
    shared = materialize_or_prune(
        sum_revenue_by_product(
            skew_join(group_orders, product_revenue, ["order_id"]), "crowd"
        )
    )
    return Purchases(direct.drop("order_id"), shared, groups)


def sum_revenue_by_product(line_items: DataFrame, group_col: str) -> DataFrame:
    return line_items.groupBy(group_col, "product_id").agg(
        F.sum("revenue").alias("revenue")
    )


def _find_high_fanout_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return high-fanout order IDs. Including cheap-to-join orders would only fragment the groups."""
    row_counts = orders.groupBy("order_id").agg(F.count("*").alias("size"))
    large_orders = with_size_stats(row_counts.where(F.col("size") >= CROWD_SIZE))
    return (
        lookup(line_items.select("order_id"), large_orders, ["order_id"], "inner")
        .groupBy("order_id")
        .agg(F.sum(F.col("size").cast("double")).alias("pairs"))
        .where(F.col("pairs") >= CROWD_PAIRS)
        .select("order_id")
    )


def _empty_relation(rows: DataFrame) -> DataFrame:
    return rows.limit(0)
