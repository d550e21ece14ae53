"""Product recommendations based on each customer's category preferences.

The model assumes that a customer picks a category, and then a product by its popularity in that
category. A customer's preferences are the share of their purchases in each category, smoothed
towards the global shares, so a customer without purchases gets the best sellers.

Under this model a customer's top products are among the most popular ones they have not bought,
either overall or in a category they have bought from. Scanning those product pools (``shelf``) in
rank order (``place``) to a bounded depth gives the exact top products, in time proportional to the
purchases, not customers x products.

For most customers the top ranks of each pool contain enough candidates. These are small enough to
broadcast, and a bitmask with one bit per rank tracks the customer's purchases, so the candidates
are generated and ranked without being shuffled. Only customers who have bought most of a pool's
top-ranked products fall back to the full rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup
from shopmill.operators.rows import replicate_rows, tie_break_bucket, with_count_rank
from shopmill.plans.purchases import Purchases, find_purchases
from shopmill.plans.star import Star
from shopmill.session import materialize, with_size_stats, shuffle_partitions

# Smoothing strength: the global prior counts as this many of a customer's own purchases.
PRIOR_PURCHASES = 8.0

_ALL_PRODUCTS = "all"
# The number of bits in a long. This selects the scoring path and never affects the results.
_TOP_RANKS = 64
_CANDIDATES_PER_TASK = 2_000_000


def recommend_products(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` unpurchased current products for each customer with an order.

    ``score`` is the model's probability that the product is the customer's next purchase. Ties
    are broken by a hash of the product id.
    """
    purchases = find_purchases(star)
    purchased = materialize(_exclude_cohort_purchases(star, purchases))
    pools = materialize(_build_product_pools(star, purchased, purchases))
    top_ranks = with_size_stats(pools.where(F.col("place") <= _TOP_RANKS))
    prefs = materialize(_compute_preferences(star, purchased, purchases, pools))

    fits_top_ranks = F.col("most_taken") + top_n <= _TOP_RANKS
    recommended = _best(
        _score_from_top_ranks(prefs.where(fits_top_ranks), top_ranks, top_n), top_n
    )
    heavy_buyers = prefs.where(~fits_top_ranks)
    if heavy_buyers.isEmpty():
        return recommended
    fallback = _score_from_full_rankings(
        with_size_stats(heavy_buyers), pools, purchased, purchases, top_n
    )
    return recommended.unionByName(_best(fallback, top_n))


def _score_from_top_ranks(
    prefs: DataFrame, top_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Score candidates for customers with ``top_n`` unpurchased top-ranked products per pool."""
    # Spark would size the partitions by input rows, not by the candidates they explode into.
    num_partitions = max(
        shuffle_partitions(prefs.sparkSession),
        prefs.count() * top_n // _CANDIDATES_PER_TASK,
    )
    depth = (F.bit_count("taken") + top_n).alias("depth")
    scans = prefs.select("customer_id", "shelf", "weight", "taken")
    scans = (
        scans.repartition(num_partitions, "customer_id")
        .select("*", depth)
        .where("depth > 0")
    )
    unpurchased_ranks = (
        _with_score_threshold(scans, top_ranks)
        .withColumn("place", F.explode(F.sequence(F.lit(1), "depth")))
        .where(F.bit_get("taken", F.col("place") - 1) == 0)
    )
    return _score_candidates(
        lookup(unpurchased_ranks, top_ranks, ["shelf", "place"], "inner")
    )


def _score_from_full_rankings(
    prefs: DataFrame,
    pools: DataFrame,
    purchased: DataFrame,
    purchases: Purchases,
    top_n: int,
) -> DataFrame:
    """Score candidates from the full rankings, regardless of how much a customer has bought."""
    customers = prefs.where(F.col("shelf") == _ALL_PRODUCTS).select("customer_id")
    customer_purchases = lookup(purchased, customers, ["customer_id"], "left_semi")
    # Among a pool's first (bought + top_n) products, at least ``top_n`` are unpurchased.
    depth = (F.col("bought") + top_n).alias("depth")
    scans = prefs.select("customer_id", "shelf", "weight", depth)
    if not purchases.crowds.isEmpty():
        scans, pools = _with_cohort_rankings(scans, pools, purchases)
    scored = _score_candidates(
        _join_top_products(_with_score_threshold(scans, pools), pools)
    )
    return scored.join(customer_purchases, ["customer_id", "product_id"], "left_anti")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    score = F.col("weight") * F.col("buyers")
    return (
        candidates.where(score >= F.col("to_beat"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
    )


def _best(candidates: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), tie_break_bucket("product_id"), "product_id"
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .select("customer_id", "rank", "product_id", "score")
    )


def _exclude_cohort_purchases(star: Star, purchases: Purchases) -> DataFrame:
    """Return each customer's distinct products, excluding those of their cohort (``crowd``)."""
    order_products = star.orders.select("customer_id", "product_id")
    purchased = (
        order_products.unionByName(purchases.own.drop("revenue")).dropna().distinct()
    )
    return (
        lookup(purchased, purchases.crowds, ["customer_id"], skew_of=star.orders)
        .join(purchases.shared, ["crowd", "product_id"], "left_anti")
        .select(*order_products.columns)
    )


def _build_product_pools(
    star: Star, purchased: DataFrame, purchases: Purchases
) -> DataFrame:
    """Rank each current product in its category pool and in the global pool.

    Buyer counts use add-one smoothing, so a product that never sold can still be recommended.
    """
    category_pool = F.to_json(F.array("category"))
    cohort_sizes = purchases.crowds.groupBy("crowd").count()
    buyer_counts = (
        lookup(purchases.shared, cohort_sizes, ["crowd"], "inner")
        .select("product_id", "count")
        .union(purchased.select("product_id", F.lit(1)))
        .groupBy("product_id")
        .agg(F.sum("count").alias("count"))
    )
    pool_products = star.catalogue.join(buyer_counts, "product_id", "left").select(
        F.explode(F.array(F.lit(_ALL_PRODUCTS), category_pool)).alias("shelf"),
        "product_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("buyers"),
    )
    return _rank_by_popularity(pool_products)


def _rank_by_popularity(pool_products: DataFrame) -> DataFrame:
    return with_count_rank(pool_products, "shelf", "buyers", "product_id", "place")


def _join_top_products(scans: DataFrame, pools: DataFrame) -> DataFrame:
    """Join each row to the top ``depth`` products of its pool."""
    return lookup(
        replicate_rows(scans, "depth", "place"), pools, ["shelf", "place"], "inner"
    )


def _with_score_threshold(scans: DataFrame, pools: DataFrame) -> DataFrame:
    """Add ``to_beat``, the per-customer score threshold used to prune candidates.

    For any pool that has a product at rank ``depth``, enough candidates score at least as high.
    """
    cutoffs = pools.select("shelf", F.col("place").alias("depth"), "buyers")
    lower_bound = F.col("weight") * F.coalesce("buyers", F.lit(0))
    threshold = F.max(lower_bound).over(Window.partitionBy("customer_id"))
    with_cutoffs = lookup(scans, cutoffs, ["shelf", "depth"])
    return with_cutoffs.select(*scans.columns, threshold.alias("to_beat"))


def _join_product_pools(purchased: DataFrame, pools: DataFrame) -> DataFrame:
    return lookup(purchased, pools.drop("buyers", "place"), ["product_id"], "inner")


def _build_category_masks(pools: DataFrame) -> DataFrame:
    """Return each product's category pool and its category and global top-rank masks, if any."""
    is_global = F.col("shelf") == _ALL_PRODUCTS
    is_top_ranked = F.col("place") <= _TOP_RANKS
    mask = F.when(is_top_ranked, F.expr("shiftleft(1L, int(place) - 1)"))
    global_masks = pools.where(is_global & is_top_ranked).select(
        "product_id", mask.alias("taken_overall")
    )
    category_masks = pools.where(~is_global).select(
        "product_id", "shelf", mask.alias("taken")
    )
    return category_masks.join(F.broadcast(global_masks), "product_id", "left")


def _compute_preferences(
    star: Star, purchased: DataFrame, purchases: Purchases, pools: DataFrame
) -> DataFrame:
    """Compute the preference weight and purchase statistics for each customer and pool.

    ``weight`` is the score per buyer of a product, and ``bought`` counts the customer's own
    products. ``taken`` is the bitmask of their products in the pool's top ranks, and ``most_taken``
    is its highest bit count across their pools. Like the weight, these two include the products of
    the customer's cohort.
    """
    totals = with_size_stats(
        pools.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    )
    is_global = F.col("shelf") == _ALL_PRODUCTS
    total_buyers = totals.agg(F.max("shelf_buyers")).first()[0] or 1

    all_customers = star.orders.where(F.isnotnull("customer_id")).select(
        "customer_id", F.lit(_ALL_PRODUCTS).alias("shelf")
    )
    category_masks = with_size_stats(_build_category_masks(pools))
    mask_aggs = [F.bit_or(name).alias(name) for name in ("taken", "taken_overall")]
    cohort_counts = (
        _join_product_pools(purchases.shared, category_masks)
        .groupBy("crowd", "shelf")
        .agg(F.count("*").alias("count"), *mask_aggs)
    )
    shared_counts = lookup(purchases.crowds, cohort_counts, ["crowd"], "inner")
    counts = (
        _join_product_pools(purchased, category_masks)
        .unionByName(shared_counts, allowMissingColumns=True)
        .unionByName(all_customers, allowMissingColumns=True)
        .groupBy("customer_id", "shelf")
        .agg(
            F.count("product_id").alias("own"),
            F.sum("count").alias("shared"),
            *mask_aggs,
        )
        .withColumn("in_category", F.col("own") + F.coalesce("shared", F.lit(0)))
    )
    window = Window.partitionBy("customer_id")
    total_purchases = F.sum("in_category").over(window)
    affinity = (
        F.col("in_category") / F.col("shelf_buyers") + PRIOR_PURCHASES / total_buyers
    )
    mask = F.when(is_global, F.bit_or("taken_overall").over(window)).otherwise(
        F.col("taken")
    )
    prefs = lookup(counts, totals, ["shelf"], "inner", skew_of=all_customers).select(
        "customer_id",
        "shelf",
        F.when(is_global, F.sum("own").over(window))
        .otherwise(F.col("own"))
        .alias("bought"),
        (affinity / (total_purchases + PRIOR_PURCHASES)).alias("weight"),
        F.coalesce(mask, F.lit(0)).alias("taken"),
    )
    return prefs.withColumn("most_taken", F.max(F.bit_count("taken")).over(window))


def _with_cohort_rankings(
    scans: DataFrame, pools: DataFrame, purchases: Purchases
) -> tuple[DataFrame, DataFrame]:
    """Remap cohort members to per-cohort pools that exclude the cohort's purchases."""
    scans = lookup(scans, purchases.crowds, ["customer_id"])
    cohort_counts = (
        _join_product_pools(purchases.shared, pools).groupBy("crowd", "shelf").count()
    )
    cohort_scans = (
        scans.where(F.isnotnull("crowd"))
        .groupBy("crowd", "shelf")
        .agg(F.max("depth").alias("depth"))
        .join(cohort_counts, ["crowd", "shelf"], "left")
        .withColumn("depth", F.col("depth") + F.coalesce("count", F.lit(0)))
    )
    cohort_pool_key = F.concat_ws(" for ", "shelf", "crowd").alias("shelf")
    unpurchased = (
        _join_top_products(cohort_scans, pools)
        .join(purchases.shared, ["crowd", "product_id"], "left_anti")
        .select(cohort_pool_key, "product_id", "buyers")
    )
    cohort_pools = materialize(_rank_by_popularity(unpurchased))
    return scans.withColumn("shelf", cohort_pool_key).drop("crowd"), pools.unionByName(
        cohort_pools
    )
