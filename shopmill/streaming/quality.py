"""Weekly data quality metrics for a topic."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shopmill.functions.dates import week_start
from shopmill.lake import Lake
from shopmill.operators.decoding import decode_messages
from shopmill.operators.quality import (
    METRIC_SCHEMA,
    sum_quality_counts,
    metrics_from_counts,
    count_rows_and_nulls_by_key,
)
from shopmill.sources.topics import StartingOffset, Topic
from shopmill.streaming.consumer import Consumer
from shopmill.tables import TableSpec

_WEEK = "batch_week"


class WeeklyQuality(Consumer):
    """Counts nulls, duplicate keys and rows per week, including malformed messages.

    A week can span any number of micro-batches. Each batch writes partial counts by week and key,
    then recomputes the metrics for the affected weeks using only those weeks' counts.
    """

    schema = StructType([StructField(_WEEK, DateType()), *METRIC_SCHEMA])

    def __init__(
        self,
        lake: Lake,
        table: TableSpec,
        topics: Mapping[str, Topic] | None = None,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> None:
        super().__init__(lake, topics, start)
        self.name = f"weekly_{table.name}"
        self._table = table

    def rows(self) -> DataFrame:
        decoded_df = decode_messages(self.messages(self._table), self._table)
        return decoded_df.select(
            week_start("msg_time").alias(_WEEK), *self._table.columns
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        counts_table = self.lake.batches("state", self.name, period=_WEEK)
        counts_df = count_rows_and_nulls_by_key(batch_df, self._table, [_WEEK])
        observation = Observation()
        counts_table.declare(counts_df.schema)
        distinct_weeks = F.to_json(F.collect_set(F.unix_date(_WEEK))).alias("weeks")
        counts_table.write(counts_df.observe(observation, distinct_weeks), batch_label)

        batch_weeks = json.loads(observation.get["weeks"])
        is_affected = F.unix_date(_WEEK).isin(batch_weeks)
        totals_df = sum_quality_counts(
            counts_table.read(batch_weeks).where(is_affected), self._table, [_WEEK]
        )
        recomputed_df = metrics_from_counts(totals_df, self._table, [_WEEK])
        self.lake.snapshots("quality", self.name).update(
            lambda df: df.where(~is_affected).unionByName(recomputed_df),
            self.schema,
            batch_label,
        )

    def read(self) -> DataFrame:
        return self.lake.snapshots("quality", self.name).read(if_missing=self.schema)
