"""Compare estimates with exact results, and evaluate models on holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from shopmill.models import recommend, segments
from shopmill.plans import purchases
from shopmill.plans.star import Star
from shopmill.queries.staging import load_star_schema
from shopmill.tables import ORDERS, TRANSACTIONS
from tests.support import assert_rows, create_df, count_shuffled_rows


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, data_root, odd_archive):
    return odd_archive if request.param == "odd" else str(data_root / request.param)


def silver(data_dir, table: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/silver_{table}.parquet")
    for column in df.filter(like="_date"):
        df[column] = pd.to_datetime(df[column])
    return df.assign(total=df.price * df.quantity) if table == "transactions" else df


def filter_before_date(star: Star, cutoff_date: date) -> Star:
    return Star.of(
        products=star.product_history,
        orders=star.orders.where(f"order_date < '{cutoff_date}'"),
        transactions=star.transactions.where(f"transaction_date < '{cutoff_date}'"),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_small_input_yields_one_segment_per_customer(spark, count):
    orders = [(f"O{n}", f"C{n}", None, date(2025, 1, 1), None) for n in range(count)]
    transactions = [(f"T{n}", f"O{n}", None, 1, 10.0**n, None) for n in range(count)]
    star = Star.of(
        orders=create_df(spark, orders, ORDERS.schema),
        transactions=create_df(spark, transactions, TRANSACTIONS.schema),
    )
    actual_df = segments.segment_customers(star, date(2025, 2, 1)).select(
        "customer_id", "segment"
    )
    assert_rows(actual_df, [(f"C{n}", n) for n in range(count)])


def get_products_by_customer(
    orders: pd.DataFrame, transactions: pd.DataFrame
) -> dict[str, set[str]]:
    joined_df = (
        orders[["order_id", "customer_id"]].dropna().merge(transactions, on="order_id")
    )
    pairs_df = pd.concat(
        [df[["customer_id", "product_id"]] for df in (orders, joined_df)]
    ).dropna()
    return defaultdict(
        set, pairs_df.groupby("customer_id").product_id.apply(set).to_dict()
    )


def with_skewed_order_ids(star: Star) -> Star:
    """Assign one hot order ID to a third of all orders, and another to a ninth."""
    skewed_id_expr = """CASE WHEN hash(order_id) % 3 = 0 THEN 'shared' WHEN pmod(hash(order_id), 9) = 1
                THEN 'other' ELSE order_id END AS order_id"""
    return Star.of(
        products=star.product_history,
        orders=star.orders.selectExpr(skewed_id_expr, "customer_id", "product_id"),
        transactions=star.transactions.selectExpr(
            skewed_id_expr, "product_id", "price", "quantity"
        ),
    )


def test_recommendations_are_independent_of_skew_thresholds(
    spark, data_root, monkeypatch
):
    star = with_skewed_order_ids(load_star_schema(spark, str(data_root / "sf0.001")))
    results = []
    for size_threshold, pair_threshold in [(2, 12), (10, 1_000), (10**9, 10**18)]:
        monkeypatch.setattr(purchases, "CROWD_SIZE", size_threshold)
        monkeypatch.setattr(purchases, "CROWD_PAIRS", pair_threshold)
        results.append(recommend.recommend_products(star).collect())
    assert_rows(results[0], results[2])
    assert_rows(results[1], results[2])


@pytest.mark.parametrize("crowded", [False, True])
def test_recommendations_match_brute_force_scoring(spark, data_root, crowded):
    star = load_star_schema(spark, str(data_root / "sf0.001"))
    star = with_skewed_order_ids(star) if crowded else star
    orders = star.orders.toPandas()
    transactions = star.transactions.toPandas()
    categories = {row.product_id: row.category for row in star.catalogue.collect()}
    purchased = get_products_by_customer(orders, transactions)
    buyers = {
        product: 1 + sum(product in items for items in purchased.values())
        for product in categories
    }
    category_buyers = Counter()
    for product, count in buyers.items():
        category_buyers[categories[product]] += count

    expected, prior = [], recommend.PRIOR_PURCHASES
    actual = recommend.recommend_products(star).collect()
    for customer in orders.customer_id.dropna().unique():
        affinity = Counter(
            categories[product]
            for product in purchased[customer]
            if product in categories
        )
        scores = [
            buyers[product]
            * (
                affinity[category] / category_buyers[category]
                + prior / category_buyers.total()
            )
            for product, category in categories.items()
            if product not in purchased[customer]
        ]
        top_scores = enumerate(sorted(scores, reverse=True)[:10], 1)
        expected += [
            (customer, rank, score / (affinity.total() + prior))
            for rank, score in top_scores
        ]
    assert_rows([(row.customer_id, row.rank, row.score) for row in actual], expected)
    assert len({(row.customer_id, row.product_id) for row in actual}) == len(actual)
    assert all(
        row.product_id in categories.keys() - purchased[row.customer_id]
        for row in actual
    )


def shop(
    spark, purchased: dict[str, list[int]], num_products: int, num_categories: int
) -> Star:
    """Build a synthetic star schema with one order per purchase and no transactions."""
    orders = [
        (f"{c}-{n}", c, f"P{n}", None, None)
        for c, items in purchased.items()
        for n in items
    ]
    return Star.of(
        orders=create_df(spark, orders, ORDERS.schema),
        transactions=create_df(spark, [], TRANSACTIONS.schema),
        products=spark.range(num_products).selectExpr(
            "concat('P', id) AS product_id",
            f"string(id % {num_categories}) AS category",
            "1D AS price",
            "true AS is_current",
            "timestamp_ntz'2025-01-01' AS updated_at",
        ),
    )


def test_candidates_are_ranked_without_being_shuffled(spark):
    purchased = {f"C{n}": [n % 7, n % 150] for n in range(300)}
    actual_df = recommend.recommend_products(shop(spark, purchased, 150, 3))
    assert len(actual_df.collect()) == 10 * len(purchased)
    assert count_shuffled_rows(actual_df) <= 3 * len(purchased)


def test_recommends_most_popular_unpurchased_products(spark):
    # Each product has one buyer fewer than the one before it.
    purchased = {f"C{n}": list(range(n)) for n in range(1, 91)} | {
        "gap": [*range(53), 63]
    }
    purchased["rest"] = list(range(53, 63))
    expected = [
        (customer, rank, f"P{product}")
        for customer, items in purchased.items()
        for rank, product in enumerate(sorted({*range(90)} - {*items})[:10], 1)
    ]
    assert_rows(
        recommend.recommend_products(shop(spark, purchased, 90, 1)).drop("score"),
        expected,
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cutoff_date = date(2024, 10, 1)
    star = filter_before_date(load_star_schema(spark, data_dir), cutoff_date)
    train_purchases = get_products_by_customer(
        star.orders.toPandas(), star.transactions.toPandas()
    )
    all_purchases = get_products_by_customer(
        silver(data_dir, "orders"), silver(data_dir, "transactions")
    )
    current_ids = {row.product_id for row in star.catalogue.collect()}
    popularity = Counter(
        product for items in train_purchases.values() for product in items & current_ids
    )
    best_sellers = [product for product, _ in popularity.most_common()]

    recommendations = recommend.recommend_products(star).collect()
    hits = sum(
        row.product_id in all_purchases[row.customer_id] for row in recommendations
    )
    baseline_hits = sum(
        product in all_purchases[customer]
        for customer in {row.customer_id for row in recommendations}
        for product in [
            item for item in best_sellers if item not in train_purchases[customer]
        ][:10]
    )
    assert hits > baseline_hits
