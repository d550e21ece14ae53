"""Tests for streaming job fault tolerance: out-of-order messages, restarts and batch replays."""

from __future__ import annotations

import random
from dataclasses import replace
from functools import partial

import pytest

from shopmill.queries import streams_sql
from shopmill.queries.messages import crash_before_commit
from shopmill.session import scoped_settings
from shopmill.sources.archive import Archive
from shopmill.sources.topics import MESSAGE_SCHEMA, StartingOffset
from shopmill.streaming.consumer import MessageLog
from shopmill.streaming.keyed import CurrentOrders, DeduplicatedTransactions
from shopmill.streaming.payments import ChargedOrders, UnpaidOrders
from shopmill.streaming.quality import WeeklyQuality
from shopmill.streaming.totals import DailyRevenue, HourlyCategoryRevenue, LateArrivals
from shopmill.tables import ORDERS, PRODUCTS, TRANSACTIONS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    create_df,
    timestamp_at_hour,
    message,
    publish,
    corrupt_files,
)

CASES = {
    "daily": (DailyRevenue, streams_sql.STREAM_DAILY_REVENUE),
    "late": (LateArrivals, streams_sql.STREAM_LATE_ARRIVALS),
    "hourly": (HourlyCategoryRevenue, streams_sql.STREAM_HOURLY_CATEGORY_REVENUE),
    "unique": (DeduplicatedTransactions, streams_sql.STREAM_DEDUP_TRANSACTIONS),
    "current": (CurrentOrders, streams_sql.ORDERS_CDC_UPSERT),
    "charged": (ChargedOrders, streams_sql.STREAM_ORDER_TRANSACTION_JOIN),
    "unpaid": (UnpaidOrders, streams_sql.STREAM_UNPAID_ORDERS),
    "quality": (partial(WeeklyQuality, table=ORDERS), streams_sql.DQ_STREAMING),
}


@pytest.mark.parametrize("case", CASES)
def test_stream_matches_batch_result_with_out_of_order_messages_and_crash(
    lake, odd_archive, case
):
    consumer_factory, reference_sql = CASES[case]
    archive = Archive(lake.spark, odd_archive)
    lake.dimension("products").adopt(archive.path("silver", PRODUCTS))
    CurrentOrders(lake).table.adopt(archive.path("silver", ORDERS))
    messages_by_topic = {
        table.name: archive.messages(table).collect()
        for table in (ORDERS, TRANSACTIONS)
    }
    for messages in messages_by_topic.values():
        random.Random(11).shuffle(messages)

    for batch_index in range(3):
        for topic, messages in messages_by_topic.items():
            publish(lake, topic, messages[batch_index::3])
        if batch_index == 1:
            crash_before_commit(consumer_factory(lake).job)
        else:
            consumer_factory(lake).drain()
    result_df = consumer_factory(lake).read()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, reference_sql, odd_archive)


def test_unpaid_order_is_flagged_after_deadline_and_cleared_by_late_arriving_charge(
    lake,
):
    def process_charge(offset, hour, order_id):
        charge = {"transaction_id": f"T{offset}", "order_id": order_id}
        publish(
            lake, "transactions", [message(offset, timestamp_at_hour(hour), charge)]
        )
        UnpaidOrders(lake).drain()
        return UnpaidOrders(lake).read()

    publish(
        lake,
        "orders",
        [message(0, timestamp_at_hour(0), {"order_id": "O1", "customer_id": "C1"})],
    )
    assert_rows(process_charge(0, 168, "other"), [])
    assert_rows(
        process_charge(1, 169, None),
        [("O1", "C1", timestamp_at_hour(0), timestamp_at_hour(168))],
    )
    assert_rows(process_charge(2, 168, "O1"), [])


def test_stream_recovers_from_crash_after_compaction(lake):
    class CompactingConsumer(DeduplicatedTransactions):
        @property
        def table(self):
            return replace(super().table, compact_after=1)

    publish(
        lake,
        "transactions",
        [message(0, timestamp_at_hour(2), {"transaction_id": "T1"})],
    )
    crash_before_commit(CompactingConsumer(lake).job)
    publish(
        lake,
        "transactions",
        [message(1, timestamp_at_hour(1), {"transaction_id": "T1"})],
    )
    CompactingConsumer(lake).drain()
    assert_rows(
        CompactingConsumer(lake).read().select("transaction_id", "msg_time"),
        [("T1", timestamp_at_hour(1))],
    )


def test_latest_starting_offset_fails_on_files_outside_segments(lake):
    unsegmented_df = create_df(
        lake.spark,
        [message(0, timestamp_at_hour(0), {"order_id": "O1"})],
        MESSAGE_SCHEMA,
    )
    unsegmented_df.write.parquet(lake.topic("orders").path)
    outcome = MessageLog(lake, ORDERS, start=StartingOffset.LATEST).run()
    assert not outcome.succeeded and "segment" in outcome.message


def test_latest_starting_offset_skips_backlog_only_on_first_start(lake):
    def publish_order(offset):
        publish(
            lake,
            "orders",
            [message(offset, timestamp_at_hour(0), {"order_id": f"O{offset}"})],
        )

    publish_order(0)
    query = MessageLog(lake, ORDERS, start=StartingOffset.LATEST).start()
    try:
        publish_order(1)
        query.processAllAvailable()
    finally:
        query.stop()
    publish_order(2)
    restarted_consumer = MessageLog(lake, ORDERS, start=StartingOffset.LATEST)
    restarted_consumer.drain()
    assert_rows(restarted_consumer.read().select("order_id"), [("O1",), ("O2",)])
    assert not lake.spark.streams.active


def test_record_count_includes_batches_beyond_recent_progress_limit(lake):
    for offset in range(5):
        publish(
            lake,
            "orders",
            [message(offset, timestamp_at_hour(0), {"order_id": "O1"})] * 2,
        )
    rate_limited_topics = {"orders": replace(lake.topic("orders"), batch_bytes=1)}
    with scoped_settings(
        lake.spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    ):
        assert MessageLog(lake, ORDERS, rate_limited_topics).run().record_count == 10


@pytest.mark.parametrize("case", ["charged", "quality"])
def test_micro_batch_skips_state_files_of_unaffected_periods(lake, case):
    consumer_factory, row_counts = CASES[case][0], []
    for offset, msg_time in enumerate(
        [timestamp_at_hour(0), timestamp_at_hour(24 * 30)]
    ):
        if offset:
            corrupt_files(get_parquet_mtimes(lake.folder("state", "")))
        for topic in ("orders", "transactions"):
            publish(
                lake,
                topic,
                [message(offset, msg_time, {"order_id": "O1", "transaction_id": "T"})],
            )
        consumer_factory(lake).drain()
        row_counts.append(consumer_factory(lake).read().count())
    assert row_counts[1] == 2 * row_counts[0] > 0


def test_stream_leaves_session_conf_unchanged(lake):
    conf_before = lake.spark.conf.getAll
    publish(
        lake,
        "transactions",
        [message(0, timestamp_at_hour(0), {"transaction_id": "T1"})],
    )
    assert DailyRevenue(lake).run().record_count == 1
    assert lake.spark.conf.getAll == conf_before
