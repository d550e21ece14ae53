"""Load silver tables from bronze tables and topics.

Every load validates the schema, records source quality metrics, quarantines invalid rows and
writes an audit record. Failures are returned as a :class:`Outcome` instead of being raised.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from shopmill.functions.columns import any_null
from shopmill.functions.dates import time_literal, utc_now
from shopmill.lake import Lake
from shopmill.operators import scd1, scd2
from shopmill.operators.decoding import (
    BAD_FIELDS_COLUMN,
    ERROR_COLUMN,
    PAYLOAD_COLUMN,
    decode_messages,
)
from shopmill.operators.quality import METRIC_SCHEMA, compute_quality_metrics
from shopmill.operators.schemas import validate_schema
from shopmill.session import cached, run_concurrently, with_size_stats
from shopmill.sources.audit_log import Outcome
from shopmill.sources.batches import BatchTable
from shopmill.sources.catalog import empty_table
from shopmill.sources.snapshots import SnapshotTable
from shopmill.sources.topics import (
    MESSAGE_SCHEMA,
    POSITION,
    POSITION_SCHEMA,
    StartingOffset,
    Topic,
)
from shopmill.streaming.consumer import Consumer
from shopmill.streaming.runner import StreamJob
from shopmill.tables import (
    INGEST_TIME,
    RESCUED_DATA,
    LoadStrategy,
    TableSpec,
    extend_schema,
)

QUALITY_SCHEMA = extend_schema(
    METRIC_SCHEMA, batch=StringType(), measured_at=TimestampNTZType()
)
REJECTED_SCHEMA = extend_schema(
    MESSAGE_SCHEMA, reason=StringType(), bad_fields=StringType()
)


def load_dimension(
    lake: Lake,
    table: TableSpec,
    *,
    source: str | None = None,
    run_time: datetime | None = None,
    reject_rescued: bool = False,
) -> Outcome:
    """Merge unprocessed bronze files into an SCD type 1 or type 2 dimension.

    The dimension is updated atomically and created if it does not exist. Rows with a null key are
    quarantined; with ``reject_rescued``, so are rows that did not match the schema.
    ``source`` overrides the lake's default bronze path. The most recently ingested record for
    each key takes precedence, regardless of which run discovered it.
    """
    if table.strategy is LoadStrategy.APPEND:
        raise ValueError(f"{table.name} is not a dimension.")
    run_time = run_time or utc_now()
    bronze = lake.bronze(table.name)
    bronze = replace(bronze, path=source or bronze.path)
    target = lake.dimension(table.name)
    quarantine = lake.quarantine("silver", table.name)
    reject_reason = F.when(any_null(table.keys), "null_key")
    if reject_rescued:
        reject_reason = reject_reason.when(F.isnotnull(RESCUED_DATA), "rescued")
    source_row_counts = []

    def merge_updates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_df = with_size_stats(
            scd1.get_latest_records(updates_df.where(reject_reason.isNull()), table)
        )
        if table.strategy is LoadStrategy.SCD1:
            return scd1.merge(target_df, latest_df, table)
        return scd2.merge(target_df, latest_df, table, run_time)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        rejected_df = batch_df.where(reject_reason.isNotNull()).withColumn(
            "reason", reject_reason
        )
        actions = [
            batch_df.agg(F.count("*"), F.min(INGEST_TIME).cast("string")).first,
            lambda: quarantine.write(rejected_df, batch_id),
            lambda: store_quality_metrics(
                lake.quality(table.name), table, batch_df, batch_id
            ),
        ]
        row_count, min_ingest_time = run_concurrently(lake.spark, actions)[0]
        source_row_counts.append(row_count)
        # Include all later ingests, even if already merged, so a late batch cannot overwrite them.
        candidates_df = bronze.read().where(
            F.isnull(INGEST_TIME) | (F.col(INGEST_TIME) >= F.lit(min_ingest_time))
        )
        target.update(
            lambda target_df: merge_updates(target_df, candidates_df),
            table.silver_schema,
            batch_id,
        )

    def run_load() -> tuple[str, int]:
        stream_df = bronze.stream()
        validate_schema(stream_df.schema, table.schema)
        quarantine.declare(extend_schema(stream_df.schema, reason=StringType()))
        StreamJob(
            stream_df, process_batch, lake.checkpoint(f"silver_{table.name}")
        ).drain()
        if not target.exists():
            target.replace(empty_table(lake.spark, table.silver_schema))
        target.register(lake.table_name("silver", table.name))
        return f"Loaded with {table.strategy.value}", sum(source_row_counts)

    return lake.audit.run(table.name, run_load)


def repair_dimension(
    lake: Lake, table: TableSpec, run_time: datetime | None = None
) -> Outcome:
    """Repair an SCD type 2 dimension so that each key has exactly one current row."""

    def run_repair() -> tuple[str, int]:
        target = lake.dimension(table.name)
        target.replace(scd2.repair(target.read(), table, run_time or utc_now()))
        target.register(lake.table_name("silver", table.name))
        return "Repaired current versions", target.read().count()

    return lake.audit.run(table.name, run_repair)


def update_dated_history(
    lake: Lake, table: TableSpec, bronze_df: DataFrame
) -> SnapshotTable:
    """Merge ``bronze_df`` into the history table, which tracks each version's validity period."""
    history = lake.dimension(f"{table.name}_history")
    history.update(
        lambda history_df: scd2.extend(history_df, bronze_df, table),
        scd2.validity_schema(table),
    )
    return history


def store_quality_metrics(
    metrics_table: BatchTable, table: TableSpec, batch_df: DataFrame, batch_id: str
) -> None:
    """Compute and write data quality metrics for one batch of source rows."""
    metrics_df = compute_quality_metrics(batch_df, table).withColumns(
        {"batch": F.lit(batch_id), "measured_at": time_literal(utc_now())}
    )
    metrics_table.declare(QUALITY_SCHEMA)
    metrics_table.write(metrics_df, batch_id)


class FactLoad(Consumer):
    """Appends a topic's messages to a silver catalog table with exactly-once semantics.

    Each row retains its message's topic position. Rejected messages are quarantined with their
    raw payload. If columns were added to ``table`` since the last run, the target schema is
    evolved and existing rows return null for the new columns.
    """

    def __init__(
        self,
        lake: Lake,
        table: TableSpec,
        topics: Mapping[str, Topic] | None = None,
        start: StartingOffset = StartingOffset.EARLIEST,
        name: str | None = None,
    ) -> None:
        """Each load into the same table needs a unique ``name`` to get its own checkpoint."""
        super().__init__(lake, topics, start)
        self.name = name or table.name
        self.table = table
        self.target = lake.facts(table.name, table.date_column)
        self.quarantine = lake.quarantine("silver", self.name)
        self._messages = 0

    def consume(self, trigger_interval: str | None) -> int:
        """Consume the topic and return the exact number of messages written or quarantined."""
        self._messages = 0
        self.run_to_end(trigger_interval)
        return self._messages

    def rows(self) -> DataFrame:
        messages_df = self.messages(self.table)
        validate_schema(messages_df.schema, MESSAGE_SCHEMA)
        self.target.declare(StructType([*self.table.schema, *POSITION_SCHEMA]))
        self.quarantine.declare(REJECTED_SCHEMA)
        # Only rejected messages need their raw payload downstream.
        payload = F.when(F.isnotnull(ERROR_COLUMN), F.col(PAYLOAD_COLUMN))
        return decode_messages(messages_df, self.table).withColumn(
            PAYLOAD_COLUMN, payload
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            # count() materializes the cache, so the three writes do not each decode the messages.
            message_count = batch_df.count()
            valid_df = batch_df.where(F.isnull(ERROR_COLUMN)).select(
                *self.table.columns, *POSITION
            )
            rejected_df = batch_df.where(F.isnotnull(ERROR_COLUMN)).select(
                *POSITION, PAYLOAD_COLUMN, ERROR_COLUMN, BAD_FIELDS_COLUMN
            )
            writes = [
                lambda: self.target.write(valid_df, batch_id),
                lambda: self.quarantine.write(
                    rejected_df.toDF(*REJECTED_SCHEMA.names), batch_id
                ),
                lambda: store_quality_metrics(
                    self.lake.quality(self.name), self.table, batch_df, batch_id
                ),
            ]
            run_concurrently(self.lake.spark, writes)
        self._messages += message_count

    def read(self) -> DataFrame:
        return self.lake.silver(self.table)
