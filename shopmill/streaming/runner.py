"""Run a streaming query until its backlog is processed or until it is stopped."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from queue import Queue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from shopmill.session import SHUFFLE_PARTITIONS, scoped_settings, resolve_settings

# State with one row per calendar day stays small regardless of message volume, and each state
# partition writes files in every micro-batch.
SMALL_STATE_SETTINGS = {SHUFFLE_PARTITIONS: "2"}

_PROGRESS_TIMEOUT_SECONDS = 60


def keyed_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings that keep per-key state on disk in the RocksDB state store."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    return resolve_settings(spark, defaults)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and its ``foreachBatch`` sink function (``store``).

    ``store`` receives each micro-batch and its label. After a crash, the last batch is retried
    with the same label, so ``store`` must be idempotent per label. Labels include the checkpoint's
    query ID, so a stream with a new checkpoint never overwrites an earlier stream's batches.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    checkpoint: str
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def drain(self) -> StreamingQuery:
        """Process all data that has arrived since the last run and return the terminated query."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return query

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start and return a query that runs in the background until stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.store(batch_df, f"{query_id[:8]}-{batch_id:010d}")

        writer = (
            self.rows.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with scoped_settings(spark, self.settings):
            return writer.start()


def count_input_rows(
    spark: SparkSession, run_query: Callable[[], StreamingQuery]
) -> int:
    """Count input rows across all micro-batches while ``run_query`` runs a query to termination."""
    listener = _RowCounter()
    spark.streams.addListener(listener)
    try:
        return listener.total(str(run_query().runId))
    finally:
        spark.streams.removeListener(listener)


class _RowCounter(StreamingQueryListener):
    """Sums input rows from progress events, because a query retains only its last 100 updates."""

    def __init__(self) -> None:
        self._rows: Counter[str] = Counter()
        self._ended: Queue[str] = Queue()

    def total(self, run_id: str) -> int:
        while self._ended.get(timeout=_PROGRESS_TIMEOUT_SECONDS) != run_id:
            pass
        return self._rows[run_id]

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._rows[str(event.progress.runId)] += event.progress.numInputRows

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended.put(str(event.runId))
