"""Compare generic operators with brute-force results on hot keys, nulls and duplicates."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopmill.functions.dates import in_date_ranges
from shopmill.operators.components import connected_components
from shopmill.operators.itemsets import find_frequent_itemsets
from shopmill.operators.joins import find_hot_keys, lookup, skew_join, time_range_join
from shopmill.operators.picking import get_top_row_per_key
from shopmill.operators.rows import replicate_rows, with_count_rank, with_nearest_time
from shopmill.session import materialize, scoped_settings
from tests.support import assert_rows, get_executed_plan, create_df, timestamp_at_hour


def create_skewed_df(spark, hot_key: str):
    """Create 6,000 rows in eight partitions; a third are duplicates with the hot key."""
    return spark.range(0, 6_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


def get_max_partition_share(df) -> float:
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "5000", "NULL"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how, hot):
    df = create_skewed_df(shuffling_spark, hot)
    lookup_df = shuffling_spark.range(600).selectExpr(
        "nullif(id % 500, 3) AS key", "id AS found"
    )
    assert_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(shuffling_spark, hot):
    df = create_skewed_df(shuffling_spark, hot)
    lookup_df = df.groupBy("key").count()
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_share(lookup(df, lookup_df, ["key"])) < 1 / 4


def test_only_hot_keys_get_salt_buckets_in_proportion_to_skew(shuffling_spark):
    df = shuffling_spark.range(3_200).selectExpr(
        "CASE WHEN id < 1000 THEN -1 ELSE id % 50 END k"
    )
    assert list(find_hot_keys(df, ["k"]).values()) == [10]
    assert list(find_hot_keys(df.where("k = -1"), ["k"]).values()) == [32]


def test_lookup_respects_broadcast_threshold(spark, shuffling_spark):
    def get_plan(session):
        return get_executed_plan(
            lookup(
                create_skewed_df(session, "7"), session.range(9).toDF("key"), ["key"]
            )
        )

    assert "BroadcastHashJoin" in get_plan(spark) and "_salt" not in get_plan(spark)
    assert "Broadcast" not in get_plan(shuffling_spark)


@pytest.mark.parametrize("hot_on_the_right", [7, 8])
def test_skew_join_matches_plain_join_with_hot_keys_on_both_sides(
    shuffling_spark, hot_on_the_right
):
    left_df = create_skewed_df(shuffling_spark, "7")
    right_df = shuffling_spark.range(0, 60, 1, 4).selectExpr(
        f"if(id % 3 = 0, {hot_on_the_right}, id) AS key", "id"
    )
    assert_rows(
        skew_join(left_df, right_df, ["key"]), left_df.join(right_df, "key").collect()
    )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
@pytest.mark.parametrize("sizes", [(3_000, 3_000), (150_000, 20)])
def test_skew_join_distributes_high_fanout_key_from_single_file(
    spark, threshold, sizes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    left_df, right_df = (
        materialize(
            session.range(0, size, 1, 1).selectExpr("7 AS key", f"id AS {side}")
        )
        for side, size in zip("ab", sizes)
    )
    joined_df = skew_join(left_df, right_df, ["key"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("sum(a * b)"))
        .collect()
    )
    _, counts, sums = zip(*partition_stats)
    assert sum(counts) == sizes[0] * sizes[1] > 4 * max(counts)
    assert sum(sums) == sum(range(sizes[0])) * sum(range(sizes[1]))


@pytest.mark.parametrize("before, after", [(24, 168), (0, 1), (30, 0)])
def test_time_range_join_bounds_are_inclusive(shuffling_spark, before, after):
    rng = random.Random(3)
    anchors, events = (
        [(rng.choice("aab"), timestamp_at_hour(rng.randrange(600))) for _ in range(200)]
        for _ in range(2)
    )
    before, after = timedelta(hours=before), timedelta(hours=after)
    joined_df = time_range_join(
        create_df(shuffling_spark, anchors, "key string, placed timestamp_ntz"),
        create_df(shuffling_spark, events, "key string, paid timestamp_ntz"),
        ["key"],
        ("placed", "paid"),
        before,
        after,
    )
    expected = [
        (key, placed, paid)
        for (key, placed), (event_key, paid) in itertools.product(anchors, events)
        if key == event_key and placed - before <= paid <= placed + after
    ]
    assert_rows(joined_df.select("key", "placed", "paid"), expected)


def test_top_row_per_key_ranks_nulls_lowest_and_breaks_ties_on_other_columns(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("b", 1, "Z"),
        ("b", 1, "a"),
        (None, 2, "n"),
    ]
    actual_df = get_top_row_per_key(
        create_df(spark, rows, "k string, n int, v string"), ["k"], ["n"]
    )
    assert_rows(actual_df, [("a", 1, None), ("b", 1, "a"), (None, 2, "n")])


def test_rows_are_replicated_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 4, "many": 11}
    actual_df = replicate_rows(
        create_df(spark, counts.items(), "k string, n long"), "n", "copy", chunk=4
    )
    assert_rows(
        actual_df, [(k, copy + 1) for k, n in counts.items() for copy in range(n)]
    )


def test_count_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS shelf", "id % 7 AS sold", "id AS item"
    )
    ranked = (
        with_count_rank(df, "shelf", "sold", "item", "place").orderBy("place").collect()
    )
    for group in (0, 1):
        counts, ranks = zip(
            *[(row.sold, row.place) for row in ranked if row.shelf == group]
        )
        assert list(ranks) == list(range(1, 1_501))
        assert list(counts) == sorted(counts, reverse=True)


@pytest.mark.parametrize("later", [False, True])
def test_finds_nearest_time_within_and_across_hours(spark, later):
    rng = random.Random(5)
    events = sorted(
        {
            (rng.choice("aab"), timestamp_at_hour(rng.randrange(400) / 6))
            for _ in range(300)
        }
    )
    rows = [(key, time, rng.random() < 0.15) for key, time in events]

    def find_nearest(key, time):
        candidates = [
            t
            for k, t, ok in rows
            if k == key and ok and (t > time if later else t < time)
        ]
        return (min if later else max)(candidates, default=None)

    df = create_df(spark, rows, "key string, time timestamp_ntz, ok boolean")
    actual_df = with_nearest_time(
        df, ["key"], "time", "near", later=later, among=F.col("ok")
    )
    assert_rows(
        actual_df, [(key, time, ok, find_nearest(key, time)) for key, time, ok in rows]
    )


def test_in_date_ranges_handles_overlapping_adjacent_or_no_ranges(spark):
    dates_df = spark.range(12).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    filtered_df = dates_df.where(
        in_date_ranges("day", [(9, 10), (2, 6), (3, 4), (6, 7)])
    )
    assert {row.id for row in filtered_df.collect()} == {2, 3, 4, 5, 6, 9}
    assert dates_df.where(in_date_ranges("day", [])).isEmpty()


def test_connected_components_of_long_chain_hub_and_cycle(shuffling_spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *[(999, spoke) for spoke in range(400, 700)]]
    edges += [(801, 802), (802, 803), (803, 801), (802, 801), (900, 900)]
    expected = [(node, 0) for node in range(1, 300)] + [(802, 801), (803, 801)]
    expected += [(node, 400) for node in [*range(401, 700), 999]]
    assert_rows(
        connected_components(create_df(shuffling_spark, edges, "a int, b int")),
        expected,
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 8))) for _ in range(60)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in itertools.combinations(basket, size)
    )
    purchases = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    dirty_rows = [*purchases[:30], (None, "a"), (99, None)]
    df = create_df(spark, purchases + dirty_rows, "basket int, item string")
    expected = [(list(items), n, n / 60) for items, n in counts.items() if n >= 4]
    assert max(len(items) for items, _, _ in expected) >= 6
    assert_rows(find_frequent_itemsets(df, 2, Fraction(1, 15)), expected)


def test_large_basket_does_not_cause_combinatorial_explosion(spark):
    items = [f"p{index:04d}" for index in range(1_500)]
    purchases = [("all", item) for item in items]
    purchases += [(f"pair{index // 2}", item) for index, item in enumerate(items)]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, purchases, "basket string, item string"), 2, Fraction(0)
    )
    assert_rows(
        itemsets_df.select("items"),
        [(items[n : n + 2],) for n in range(0, len(items), 2)],
    )
