"""Row operators: unions, replication, ranking and nearest-timestamp lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import hour_start
from shopmill.session import shuffle_partitions

_CHUNK_ROWS = 10_000
_TIE_BREAK_BUCKETS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but prepend a column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def replicate_rows(
    df: DataFrame, count_col: str, output_col: str, chunk: int = _CHUNK_ROWS
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``output_col``.

    Copies are generated in chunks to spread large counts across tasks.
    """
    count = F.col(count_col)
    chunk_start = F.col("_first")
    return (
        df.where(count > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .withColumn(
            output_col,
            F.explode(F.sequence(chunk_start, F.least(count, chunk_start + chunk - 1))),
        )
        .drop(count_col, "_first")
    )


def tie_break_bucket(item_col: str) -> Column:
    """Return the hash bucket :func:`with_count_rank` uses to break ties before sorting by item."""
    return F.pmod(F.xxhash64(item_col), F.lit(_TIE_BREAK_BUCKETS))


def with_count_rank(
    df: DataFrame, group_col: str, count_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Rank the items in each group by ``count_col`` descending, starting at 1.

    To avoid sorting a whole group in one task, items are ranked within small (count, hash)
    buckets, each offset by the cumulative size of the preceding ones. Ties are broken by hash.
    """
    bucket_cols = [group_col, count_col, "_tie"]
    bucketed_df = df.withColumn("_tie", tie_break_bucket(item_col))
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy(F.desc(count_col), "_tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed_df.groupBy(*bucket_cols)
        .agg(F.count("*").alias("_size"))
        .select(
            *bucket_cols,
            F.coalesce(F.sum("_size").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    rank = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(item_col)
    )
    return bucketed_df.join(offsets, bucket_cols).select(
        *df.columns, rank.alias(output_col)
    )


def with_nearest_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    *,
    later: bool = False,
    among: Column | None = None,
) -> DataFrame:
    """Add the nearest strictly earlier (or later) timestamp for the same key as ``output_col``.

    ``df`` must be unique on non-null keys and timestamp; only rows matching ``among`` are
    candidates. Partitioning a window by key alone would send all of a key's rows to one task, so
    the search runs within hourly buckets first, then across one aggregated row per hour.
    """
    agg_fn, sort_order = (F.min, F.desc) if later else (F.max, F.asc)

    def preceding_window(partition_cols: Sequence[str], order_col: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_cols = [*keys, "_hour"]
    candidate_time = (
        F.col(time_col) if among is None else F.when(among, F.col(time_col))
    )
    bucketed_df = df.withColumn("_hour", hour_start(time_col))
    nearest_across_hours = (
        bucketed_df.groupBy(*bucket_cols)
        .agg(agg_fn(candidate_time).alias("_edge"))
        .select(
            *bucket_cols,
            agg_fn("_edge").over(preceding_window(keys, "_hour")).alias("_beyond"),
        )
        .where(F.isnotnull("_beyond"))
    )
    nearest_within_hour = agg_fn(candidate_time).over(
        preceding_window(bucket_cols, time_col)
    )
    return (
        bucketed_df.join(nearest_across_hours, bucket_cols, "left")
        .withColumn(output_col, F.coalesce(nearest_within_hour, "_beyond"))
        .select(*df.columns, output_col)
    )
