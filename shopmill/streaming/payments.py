"""Streaming jobs that reconcile orders with their payment transactions."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from shopmill.functions.dates import interval, time_literal
from shopmill.functions.money import line_total
from shopmill.operators.joins import time_range_join
from shopmill.session import cached
from shopmill.sources import files
from shopmill.sources.catalog import empty_table
from shopmill.sources.topics import MESSAGE_ORDER, POSITION
from shopmill.sources.upserts import UpsertTable
from shopmill.streaming.consumer import Consumer
from shopmill.streaming.runner import keyed_state_settings
from shopmill.tables import ORDERS, TRANSACTIONS, build_schema

# How far a charge may precede its order, and how long after the order it is due.
EARLY_CHARGE_TOLERANCE = timedelta(hours=24)
PAYMENT_TERM = timedelta(hours=168)


class OrdersAndCharges(Consumer):
    """Unions the order and transaction topics into one stream with an ``is_order`` flag."""

    def both_topics(self) -> DataFrame:
        orders_df = self.accepted(ORDERS).select(
            F.lit(True).alias("is_order"),
            *POSITION,
            "order_id",
            "customer_id",
            "status",
        )
        charges_df = self.accepted(TRANSACTIONS).select(
            F.lit(False).alias("is_order"),
            *POSITION,
            "order_id",
            "transaction_id",
            line_total().alias("total_price"),
        )
        return orders_df.unionByName(charges_df, allowMissingColumns=True)


class ChargedOrders(OrdersAndCharges):
    """Joins order messages to charges on order ID and time range, appending a row per match.

    A stream-stream join must either drop messages older than the watermark or keep all of them in
    executor state, with each order ID handled by a single task. This job buffers messages in a
    table instead, so late data never causes a missed match. The table is partitioned by day, and
    each micro-batch reads only the partitions that can contain matches.
    """

    name = "charged_orders"

    def rows(self) -> DataFrame:
        messages_df = self.both_topics().where(F.isnotnull("order_id"))
        empty_df = empty_table(self.lake.spark, messages_df.schema)
        self.lake.batches("state", self.name).declare(messages_df.schema)
        self.lake.batches("silver", self.name).declare(
            _join_orders_to_charges(empty_df, empty_df).schema
        )
        return messages_df

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        state_table = self.lake.batches("state", self.name, period="date(msg_time)")
        observation = Observation()
        by_day_df = batch_df.withColumn("day", F.col("msg_time").cast("date")).hint(
            "rebalance", "day"
        )
        distinct_days = F.to_json(F.collect_set(F.unix_date("day"))).alias("days")
        state_table.write(
            by_day_df.observe(observation, distinct_days).drop("day"), batch_label
        )

        batch_days = json.loads(observation.get["days"])
        window_days = max(EARLY_CHARGE_TOLERANCE, PAYMENT_TERM).days + 1
        candidate_days = {
            day + offset
            for day in batch_days
            for offset in range(-window_days, window_days + 1)
        }
        new_df = state_table.read_batch(batch_label, batch_days)
        history_df = state_table.read_without(batch_label, candidate_days)
        matched_df = _join_orders_to_charges(
            new_df, history_df.unionByName(new_df)
        ).unionByName(_join_orders_to_charges(history_df, new_df))
        self.lake.batches("silver", self.name).write(matched_df, batch_label)

    def read(self) -> DataFrame:
        return self.lake.batches("silver", self.name).read()


class UnpaidOrders(OrdersAndCharges):
    """Flags orders that were not charged within the payment term.

    The latest charge timestamp seen acts as the watermark. The state store keeps each order's
    first message and first charge. Unpaid orders that are not yet due are kept in a small table,
    which every micro-batch checks against the watermark. A charge that was sent on time but
    arrives late clears the flag.
    """

    name = "unpaid_orders"
    output_mode = "update"
    schema = build_schema(
        order_id=StringType(),
        customer_id=StringType(),
        first_seen=TimestampNTZType(),
        deadline=TimestampNTZType(),
        unpaid=BooleanType(),
        messages=LongType(),
    )

    @property
    def flags(self) -> UpsertTable:
        return self.lake.upserts(
            "gold", self.name, self.schema, ["order_id"], ["messages"]
        )

    def settings(self) -> dict[str, str]:
        return keyed_state_settings(self.lake.spark)

    def rows(self) -> DataFrame:
        order_message = F.when(
            F.col("is_order"), F.struct(*MESSAGE_ORDER, "customer_id")
        )
        charged_at = F.when(~F.col("is_order"), F.col("msg_time"))
        deadline = F.col("first_order.msg_time") + interval(PAYMENT_TERM)
        return (
            self.both_topics()
            .groupBy("order_id")
            .agg(
                F.min(order_message).alias("first_order"),
                F.min(charged_at).alias("first_charge"),
                F.max(charged_at).alias("last_charge"),
                F.count("*").alias("messages"),
            )
            .select(
                "order_id",
                "first_order.customer_id",
                F.col("first_order.msg_time").alias("first_seen"),
                deadline.alias("deadline"),
                F.coalesce(F.col("first_charge") > deadline, F.lit(True)).alias(
                    "unpaid"
                ),
                "messages",
                "last_charge",
            )
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        pending_table = self.lake.snapshots("state", self.name)
        with cached(batch_df):
            # Consume the batch even on a retry, because doing so commits the state store.
            prev_watermark, watermark = self._advance_clock(
                batch_df.agg(F.max("last_charge")).first()[0]
            )
            if pending_table.last_batch() == batch_label:
                return
            changed_df = batch_df.where(F.isnotnull("first_seen")).drop("last_charge")
            unchanged_df = pending_table.read(if_missing=self.schema).join(
                changed_df, "order_id", "left_anti"
            )
            orders_df = unchanged_df.unionByName(changed_df)
            is_due = F.col("deadline") < time_literal(watermark)
            was_due = F.col("deadline") < time_literal(prev_watermark)
            self.flags.upsert(
                orders_df.where(is_due & F.col("unpaid") | was_due), batch_label
            )
            pending_table.replace(
                orders_df.where(~is_due & F.col("unpaid")), batch_label
            )

    def read(self) -> DataFrame:
        return self.flags.read().where("unpaid").drop("unpaid", "messages")

    def _advance_clock(
        self, max_charge_time: datetime | None
    ) -> tuple[datetime, datetime]:
        """Advance the persisted watermark and return its values before and after the batch."""
        journal = files.Journal(
            self.lake.spark, self.lake.folder("state", f"{self.name}_clock")
        )
        entry = journal.latest()
        watermark = datetime.fromisoformat(entry["clock"]) if entry else datetime.min
        if max_charge_time is None or max_charge_time <= watermark:
            return watermark, watermark
        journal.add({"clock": max_charge_time.isoformat()}, after=entry)
        return watermark, max_charge_time


def _join_orders_to_charges(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the orders in ``left_df`` to the charges in ``right_df`` on order ID and time range."""

    def alias_position_columns(prefix: str) -> list[Column]:
        return [F.col(name).alias(name.replace("msg", prefix)) for name in POSITION]

    orders_df = left_df.where("is_order").select(
        *alias_position_columns("order"), "order_id", "customer_id", "status"
    )
    charges_df = right_df.where("NOT is_order").select(
        *alias_position_columns("transaction"),
        "order_id",
        "transaction_id",
        "total_price",
    )
    time_columns = ("order_time", "transaction_time")
    return time_range_join(
        orders_df,
        charges_df,
        ["order_id"],
        time_columns,
        EARLY_CHARGE_TOLERANCE,
        PAYMENT_TERM,
    ).select(
        "order_partition",
        "order_offset",
        "transaction_partition",
        "transaction_offset",
        "order_id",
        "customer_id",
        "status",
        "transaction_id",
        "total_price",
    )
