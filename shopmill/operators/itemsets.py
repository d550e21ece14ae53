"""Frequent itemset mining by pattern growth over projected baskets.

The working table has a ``prefix`` (a frequent itemset), a ``suffix`` (the later items of a basket
that are known to extend the prefix to another frequent itemset) and the number of ``baskets`` with
that projection. Infrequent items are pruned before baskets are built and identical rows are merged,
so the cost scales with the frequent itemsets, not the subsets of a basket. Unlike an in-memory
prefix tree, the table spills to disk and handles very long baskets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup
from shopmill.operators.rows import union_all
from shopmill.session import ScratchTables, materialize, with_size_stats


def find_frequent_itemsets(
    purchases: DataFrame, min_baskets: int, min_share: Fraction
) -> DataFrame:
    """Find all itemsets of two or more items that meet both support thresholds.

    ``purchases`` has two columns: a basket id and an item. The result has the sorted ``items``,
    the number of ``baskets`` that contain them, and their fraction of all baskets as ``support``.
    """
    items = purchases.toDF("basket", "item").dropna()
    total_baskets = items.select("basket").distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(total_baskets * min_share)
    )

    # Row counts are a cheap upper bound on basket counts. At most (rows per basket / min_share)
    # items pass regardless of data size, which bounds the length of every array below.
    candidates = (
        items.groupBy("item").agg(F.count("*").alias("baskets")).where(is_frequent)
    )
    baskets = (
        lookup(items, with_size_stats(candidates.select("item")), ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("suffix"))
        .select(
            F.array().cast("array<string>").alias("prefix"),
            "suffix",
            F.expr("1 AS baskets"),
        )
    )

    levels = []
    with ScratchTables(purchases.sparkSession) as scratch:
        projected = scratch.store(_merge_projections(baskets))
        while not levels or not projected.isEmpty():
            extended = _extend_prefixes(projected)
            itemsets = extended.select(
                "prefix", F.explode("suffix").alias("item"), "baskets"
            )
            levels.append(materialize(_sum_basket_counts(itemsets).where(is_frequent)))
            extensions = (
                levels[-1]
                .groupBy("prefix")
                .agg(F.collect_list("item").alias("allowed"))
            )
            pruned = lookup(extended, extensions, ["prefix"], "inner").select(
                "prefix",
                F.array_intersect("suffix", "allowed").alias("suffix"),
                "baskets",
            )
            previous, projected = projected, scratch.store(_merge_projections(pruned))
            scratch.release(previous)
    return union_all(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per suffix item, appending it to the prefix and keeping the items after it."""
    return projected.select(
        "*", F.posexplode("suffix").alias("position", "item")
    ).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("suffix", F.col("position") + 2, F.size("suffix")).alias("suffix"),
        "baskets",
    )


def _merge_projections(projected: DataFrame) -> DataFrame:
    return _sum_basket_counts(projected.where(F.size("suffix") > 1))


def _sum_basket_counts(df: DataFrame) -> DataFrame:
    keys = [column for column in df.columns if column != "baskets"]
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
