"""Customer segmentation using k-means on recency, frequency and revenue (RFM)."""

from __future__ import annotations

import sys
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import time_literal
from shopmill.operators.joins import lookup
from shopmill.plans.kpis import revenue_per_order
from shopmill.plans.star import Star
from shopmill.session import run_concurrently, materialize

MEASURES = ("recency_days", "order_count", "revenue")
RESTARTS = 2
# The width of a grid cell, in standard deviations.
CELL_WIDTH = 0.1


def segment_customers(star: Star, as_of: date, num_segments: int = 5) -> DataFrame:
    """Assign a segment to each customer who ordered before ``as_of``; 0 has the lowest revenue."""
    customers = materialize(compute_customer_measures(star, as_of))
    features = _standardize_measures(customers)
    distances = [
        sum(
            (col - coord) * (col - coord)
            for col, coord in zip(features, centroid, strict=True)
        )
        for centroid in sorted(
            _fit_centroids(customers, features, num_segments), key=lambda c: c[::-1]
        )
    ]
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return customers.withColumn("distances", F.array(*distances)).select(
        *customers.columns, nearest.cast("int").alias("segment")
    )


def compute_customer_measures(star: Star, as_of: date) -> DataFrame:
    """Compute each customer's RFM measures from their distinct orders before ``as_of``."""
    prior_orders = star.orders.where(F.col("order_date") < time_literal(as_of))
    valid_orders = prior_orders.dropna(subset=["customer_id", "order_id"])
    orders = valid_orders.groupBy("order_id", "customer_id").agg(
        F.max("order_date").alias("day")
    )
    return (
        lookup(orders, revenue_per_order(star), ["order_id"], skew_of=valid_orders)
        .groupBy("customer_id")
        .agg(
            F.datediff(time_literal(as_of), F.max("day")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def _standardize_measures(customers: DataFrame) -> list[Column]:
    """Log-transform each measure and scale it to mean 0 and variance 1."""
    log_cols = [
        F.log1p(F.least(F.greatest(name, F.lit(0.0)), F.lit(sys.float_info.max)))
        for name in MEASURES
    ]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Fit k-means on a fine grid of weighted cells instead of on individual customers.

    The customers are scanned once, so the cost of the iterations and restarts is independent of
    the number of customers.
    """
    cell_keys = [
        F.floor(col / CELL_WIDTH).alias(f"cell_{i}") for i, col in enumerate(features)
    ]
    means = [
        F.avg(col).alias(name) for col, name in zip(features, MEASURES, strict=True)
    ]
    grid = materialize(
        customers.groupBy(*cell_keys).agg(*means, F.count("*").alias("weight"))
    )
    first_cells = grid.select(*MEASURES).take(k + 1)
    if len(first_cells) <= k:
        return [list(cell) for cell in first_cells] or [[0.0] * len(MEASURES)]
    cells = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        grid
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="weight", seed=seed, maxIter=40, tol=0.02).fit(
            cells
        )

    models = run_concurrently(
        cells.sparkSession, [partial(fit, seed) for seed in range(RESTARTS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
