"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case once one side has been aggregated by the join key. These joins therefore
detect hot keys up front and salt them. Salting affects only partitioning, never which rows match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.columns import any_null, quoted
from shopmill.functions.dates import interval
from shopmill.session import is_broadcastable, shuffle_partitions

# Session config: keys that produce fewer rows than this are not worth salting.
HOT_KEY_ROWS_CONF = "spark.shopmill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# A key that is not among this many largest holds less than a thousandth of the rows.
_MAX_HOT_KEYS = 1_000
# Keep salt buckets small enough that a task can receive several without becoming a straggler.
_SALT_BUCKETS_PER_TASK = 4
_CELLS_PER_TASK = 32

_SALT = "_salt"
_OTHER_SALT = "_other_salt"

# Maps the ``xxhash64`` of each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'; null keys never match. If the table
    is within the session's broadcast threshold, Spark broadcasts it. Otherwise each hot key is
    salted, and the table's rows for that key are replicated to every salt bucket.
    ``skew_of`` is a cheaper DataFrame with the same hot keys as ``rows``, to sample in its place.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    hot_keys = (
        {}
        if is_broadcastable(table)
        else find_hot_keys(rows if skew_of is None else skew_of, keys)
    )
    if not hot_keys:
        return rows.join(table, list(keys), how)
    # Salt by input partition id, which spreads duplicate rows and is stable across task retries.
    salted = rows.withColumn(
        _SALT, F.spark_partition_id() % _salt_bucket_count(keys, hot_keys)
    )
    return salted.join(
        _replicate_for_salts(table, keys, hot_keys, _SALT), [*keys, _SALT], how
    ).drop(_SALT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    skew_of: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    Hot keys are detected by output row count, however small the inputs are. Each is salted on a 2D
    grid: one side is replicated along rows and the other along columns, so every pair of records
    is joined in exactly one cell.
    """
    left_buckets, right_buckets = _plan_salt_grids(*(skew_of or (left, right)), keys)
    if not left_buckets:
        return left.join(right, list(keys))
    left = _replicate_for_salts(
        _add_salt(left, keys, left_buckets, _SALT), keys, right_buckets, _OTHER_SALT
    )
    right = _replicate_for_salts(
        _add_salt(right, keys, right_buckets, _OTHER_SALT), keys, left_buckets, _SALT
    )
    # Fix the partition count, because Spark would size partitions by input rows, not output rows.
    join_keys = [*keys, _SALT, _OTHER_SALT]
    num_tasks = shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys), join_keys
    )
    return joined.drop(_SALT, _OTHER_SALT)


def time_range_join(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Join each anchor to same-key events within ``[time - before, time + after]``, inclusive.

    ``time_cols`` names the time column of each side. Rows are joined within time buckets as long
    as that window, which avoids a cross product over a key's entire history.
    """
    anchor_time, event_time = map(F.col, time_cols)
    start = anchor_time - interval(before)
    end = anchor_time + interval(after)
    bucket_days = max(1, (before + after).days)

    def to_bucket(time: Column) -> Column:
        return F.floor(F.unix_date(time.cast("date")) / bucket_days)

    joined = skew_join(
        events.withColumn("_slot", to_bucket(event_time)),
        anchors.withColumn(
            "_slot", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
        ),
        [*keys, "_slot"],
    )
    return joined.where(event_time.between(start, end)).drop("_slot")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``rows`` for keys that would skew a shuffle and return their salt bucket counts."""
    if is_broadcastable(rows):
        return {}
    spark = rows.sparkSession
    threshold = _get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
    )
    candidates = (
        sample.rollup("key").count().where(F.col("count") >= threshold * fraction)
    )
    sizes = dict(candidates.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS + 1))
    bucket_size = (
        sizes.pop(None, 0) / shuffle_partitions(spark) / _SALT_BUCKETS_PER_TASK
    )
    return {
        key: math.ceil(size / bucket_size)
        for key, size in sizes.items()
        if size > bucket_size
    }


def is_hot_key(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    return F.xxhash64(*keys).isin(list(hot_keys))


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Compute each side's salt bucket counts for the keys with the largest join output.

    Rows are counted in full, by key hash, because a sample would miss a key's smaller side.
    """
    spark = left.sparkSession

    def hash_keys(rows: DataFrame, is_left: bool) -> DataFrame:
        non_null = rows.where(~any_null(keys))
        return non_null.select(
            F.xxhash64(*keys).alias("key"), F.lit(is_left).alias("is_left")
        )

    n_left, n_right = (
        F.expr(f"double(count_if({side}))") for side in ("is_left", "!is_left")
    )
    key_stats = (
        hash_keys(left, True)
        .union(hash_keys(right, False))
        .groupBy("key")
        .agg(n_left.alias("left_rows"), (n_left * n_right).alias("pairs"))
        .withColumn("key", F.explode(F.array(F.lit(None), "key")))
        .where(F.isnull("key") | (F.col("pairs") >= _get_hot_key_threshold(spark)))
        .groupBy("key")
        .agg(F.sum("left_rows"), F.sum("pairs").alias("pairs"))
        .orderBy(F.desc("pairs"), "key")
        .take(_MAX_HOT_KEYS + 1)
    )
    left_buckets, right_buckets = {}, {}
    # The first row has a null key and holds the total pair count across all keys.
    for key, left_rows, pairs in key_stats[1:]:
        num_tasks = shuffle_partitions(spark) * pairs / key_stats[0].pairs
        if num_tasks * _SALT_BUCKETS_PER_TASK > 1:
            num_cells = num_tasks * _CELLS_PER_TASK
            left_buckets[key] = math.ceil(
                min(num_cells, left_rows * math.sqrt(num_cells / pairs))
            )
            right_buckets[key] = math.ceil(num_cells / left_buckets[key])
    return left_buckets, right_buckets


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    """Salt by row content and input partition id, both of which are stable across task retries."""
    hashable_cols = [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    row_hash = F.hash(*hashable_cols, F.spark_partition_id())
    return rows.withColumn(
        salt_col, F.pmod(row_hash, _salt_bucket_count(keys, hot_keys))
    )


def _replicate_for_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    return rows.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), _salt_bucket_count(keys, hot_keys) - 1)),
    )


def _salt_bucket_count(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    buckets_by_hash = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})"
    )
    return F.when(
        is_hot_key(keys, hot_keys), buckets_by_hash[F.xxhash64(*keys)]
    ).otherwise(1)
