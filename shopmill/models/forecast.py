"""Daily revenue forecast per category: recent level x weekly seasonality x growth.

Seasonality and growth are fitted on all categories together, because most categories are too
noisy to estimate them individually. The level is a median, which is robust to outliers such as
one very large order and minimizes absolute error.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import time_literal
from shopmill.functions.money import line_total
from shopmill.plans.star import Star
from shopmill.session import materialize

LEVEL_DAYS = 56
YEAR_DAYS = 364
# Year-over-year growth is clamped to this factor in either direction; beyond it, it is unreliable.
MAX_YEARLY_GROWTH = 2.0


def category_revenue_by_day(star: Star) -> DataFrame:
    """Sum ``revenue`` by ``category`` and ``day``. A product counts toward each of its categories."""
    product_categories = (
        star.current_products.select("product_id", "category").dropna().distinct()
    )
    return (
        star.transactions.where(F.isnotnull("transaction_date"))
        .groupBy("product_id", F.col("transaction_date").alias("day"))
        .agg(F.sum(line_total()).alias("revenue"))
        .join(product_categories, "product_id")
        .groupBy("category", "day")
        .agg(F.sum("revenue").alias("revenue"))
    )


def forecast_revenue(star: Star, start: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier sales, alongside actual revenue."""
    daily_revenue = materialize(category_revenue_by_day(star))
    history = daily_revenue.where(F.col("day") < time_literal(start))
    seasonality = _fit_seasonality(history, start)

    first_day = start - timedelta(LEVEL_DAYS)
    last_day = start + timedelta(days - 1)
    date_spine = F.sequence(time_literal(first_day), time_literal(last_day))
    series = (
        history.select("category")
        .distinct()
        .withColumn("day", F.explode(date_spine))
        .join(daily_revenue, ["category", "day"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    )
    training_revenue = F.when(
        (F.col("day") < time_literal(start)) & _is_finite("revenue"), F.col("revenue")
    )
    level = F.median(training_revenue / seasonality).over(
        Window.partitionBy("category")
    )
    return series.select(
        "category",
        F.col("day").alias("forecast_date"),
        F.col("revenue").alias("actual_revenue"),
        F.greatest(level * seasonality, F.lit(0.0)).alias("forecast_revenue"),
    ).where(F.col("forecast_date") >= time_literal(start))


def _fit_seasonality(history: DataFrame, start: date) -> Column:
    """Fit weekly seasonality and yearly growth, and return a positive multiplier per ``day``."""
    age_days = F.datediff(time_literal(start), "day")

    def median_revenue(condition: Column) -> Column:
        return F.median(F.when(condition, F.col("revenue")))

    in_last_year = age_days <= YEAR_DAYS
    daily_totals = history.groupBy("day").agg(F.sum("revenue").alias("revenue"))
    recent_median, year_ago_median, annual_median, *weekday_medians = (
        daily_totals.where(_is_finite("revenue") & (F.col("revenue") > 0))
        .agg(
            median_revenue(age_days <= LEVEL_DAYS),
            median_revenue(age_days.between(YEAR_DAYS + 1, YEAR_DAYS + LEVEL_DAYS)),
            median_revenue(in_last_year),
            *[
                median_revenue(in_last_year & (F.weekday("day") == weekday))
                for weekday in range(7)
            ],
        )
        .first()
    )
    weekday_factors = [
        revenue / annual_median if revenue else 1.0 for revenue in weekday_medians
    ]
    growth = (
        recent_median / year_ago_median if recent_median and year_ago_median else 1.0
    )
    growth = min(max(growth, 1 / MAX_YEARLY_GROWTH), MAX_YEARLY_GROWTH)
    return F.lit(weekday_factors)[F.weekday("day")] * F.pow(
        F.lit(growth), -age_days / YEAR_DAYS
    )


def _is_finite(column: str) -> Column:
    return F.abs(column) < math.inf
