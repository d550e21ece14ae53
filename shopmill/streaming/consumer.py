"""The base class for streaming consumers, and a simple append-only implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopmill.lake import Lake
from shopmill.operators.decoding import accepted_messages, decode_messages
from shopmill.sources.audit_log import Outcome
from shopmill.sources.topics import POSITION, StartingOffset, Topic
from shopmill.streaming.runner import StreamJob, count_input_rows
from shopmill.tables import TableSpec

_LOAD_SUCCESS_MESSAGE = "Loaded from the topic"


class Consumer(ABC):
    """A streaming job that maintains one output table in the lake from message topics.

    ``topics`` maps table names to topics; unmapped tables fall back to the lake's directory-backed
    topics. All progress is checkpointed in the lake, so a new instance resumes where the previous
    one stopped.
    """

    name: str
    output_mode = "append"

    def __init__(
        self,
        lake: Lake,
        topics: Mapping[str, Topic] | None = None,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> None:
        self.lake = lake
        self._topics = topics or {}
        self._start = start

    @abstractmethod
    def rows(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def settings(self) -> Mapping[str, str]:
        """Return the session config overrides that apply only to this stream."""
        return {}

    def run(self, trigger_interval: str | None = None) -> Outcome:
        """Process the backlog, or run until stopped given a trigger interval; audit the outcome."""
        return self.lake.audit.run(
            self.name, lambda: (_LOAD_SUCCESS_MESSAGE, self.consume(trigger_interval))
        )

    def consume(self, trigger_interval: str | None) -> int:
        """Run the query until it terminates and return the number of messages read."""
        return count_input_rows(
            self.lake.spark, lambda: self.run_to_end(trigger_interval)
        )

    def run_to_end(self, trigger_interval: str | None) -> StreamingQuery:
        query = self.start(trigger_interval) if trigger_interval else self.drain()
        query.awaitTermination()
        return query

    def drain(self) -> StreamingQuery:
        """Process all data that has arrived since the last run and return the terminated query."""
        return self.job.drain()

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start and return a query that runs in the background until stopped."""
        return self.job.start(trigger_interval)

    @cached_property
    def job(self) -> StreamJob:
        checkpoint = self.lake.checkpoint(self.name)
        return StreamJob(
            self.rows(), self.store, checkpoint, self.output_mode, self.settings()
        )

    def messages(self, table: TableSpec) -> DataFrame:
        topic = self._topics.get(table.name) or self.lake.topic(table.name)
        return topic.subscribe(
            self.lake.spark, self.lake.checkpoint(self.name), self._start
        )

    def accepted(self, table: TableSpec) -> DataFrame:
        return accepted_messages(self.messages(table), table)


class MessageLog(Consumer):
    """Appends every message in a topic to a bronze table, with any fields that can be decoded."""

    def __init__(
        self,
        lake: Lake,
        table: TableSpec,
        topics: Mapping[str, Topic] | None = None,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> None:
        super().__init__(lake, topics, start)
        self.name = f"{table.name}_messages"
        self._table = table
        self._log = lake.bronze(self.name)

    def rows(self) -> DataFrame:
        decoded_df = decode_messages(self.messages(self._table), self._table)
        output_df = decoded_df.select(*POSITION, *self._table.columns)
        self._log.declare(output_df.schema)
        return output_df

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._log.write(batch_df, batch_label)

    def read(self) -> DataFrame:
        return self._log.read()
