"""Track consumed messages for reconciliation against the broker's offsets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.lake import Lake
from shopmill.operators.rows import union_with_label
from shopmill.sources.topics import StartingOffset, Topic
from shopmill.streaming.totals import LowCardinalityAggregate
from shopmill.tables import TableSpec


class TopicPartitionStats(LowCardinalityAggregate):
    """Tracks the offset range, message count and payload bytes consumed per topic partition."""

    def __init__(
        self,
        lake: Lake,
        tables: Sequence[TableSpec],
        topics: Mapping[str, Topic] | None = None,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> None:
        super().__init__(lake, topics, start)
        self.name = f"receipts_from_{start.value}"
        self._tables = tables

    def rows(self) -> DataFrame:
        streams_by_topic = {table.name: self.messages(table) for table in self._tables}
        started_from = F.lit(self._start.value).alias("started_from")
        return (
            union_with_label("topic", streams_by_topic)
            .groupBy("topic", started_from, "msg_partition")
            .agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count("*").alias("message_count"),
                F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("payload_bytes"),
            )
        )
