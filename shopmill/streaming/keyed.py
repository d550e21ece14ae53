"""Streaming jobs that deduplicate by key, keeping either the earliest or the latest message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shopmill.operators.picking import get_top_row_per_key
from shopmill.sources.topics import MESSAGE_ORDER, POSITION_SCHEMA
from shopmill.sources.upserts import UpsertTable
from shopmill.streaming.consumer import Consumer
from shopmill.streaming.runner import keyed_state_settings
from shopmill.tables import ORDERS, TRANSACTIONS, extend_schema


class DeduplicatedTransactions(Consumer):
    """Deduplicates transactions by ID, keeping the earliest message by producer timestamp.

    ``dropDuplicates`` would keep whichever message is read first. A streaming ``min`` is
    independent of arrival order and partially aggregates hot keys before the shuffle. Seen IDs
    are tracked in the state store, so a micro-batch never scans the table.
    """

    name = "unique_transactions"
    output_mode = "update"

    @property
    def table(self) -> UpsertTable:
        schema = extend_schema(
            StructType([*TRANSACTIONS.schema, *POSITION_SCHEMA]), messages=LongType()
        )
        return self.lake.upserts(
            "silver", self.name, schema, TRANSACTIONS.keys, ["messages"]
        )

    def settings(self) -> dict[str, str]:
        return keyed_state_settings(self.lake.spark)

    def rows(self) -> DataFrame:
        earliest_message = F.min(F.struct(*MESSAGE_ORDER, *TRANSACTIONS.values)).alias(
            "first"
        )
        return (
            self.accepted(TRANSACTIONS)
            .groupBy(*TRANSACTIONS.keys)
            .agg(earliest_message, F.count("*").alias("messages"))
            .select(*TRANSACTIONS.keys, "first.*", "messages")
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.upsert(batch_df, batch_label, is_new=F.col("messages") == 1)

    def read(self) -> DataFrame:
        return self.table.read().select(*TRANSACTIONS.columns, "msg_time")


class CurrentOrders(Consumer):
    """Upserts order messages as CDC records, keeping the latest state of each order.

    Each row stores its message's timestamp, partition and offset, so a late-arriving older
    message never overwrites a newer one.
    """

    name = "current_orders"

    @property
    def table(self) -> UpsertTable:
        schema = StructType([*ORDERS.schema, *POSITION_SCHEMA])
        return self.lake.upserts(
            "silver", self.name, schema, ORDERS.keys, MESSAGE_ORDER
        )

    def rows(self) -> DataFrame:
        return self.accepted(ORDERS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.upsert(
            get_top_row_per_key(batch_df, ORDERS.keys, MESSAGE_ORDER), batch_label
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*ORDERS.columns)
