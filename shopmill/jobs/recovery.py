"""Recover missing silver facts from repaired messages and file exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.columns import any_null
from shopmill.jobs.silver import FactLoad
from shopmill.lake import Lake
from shopmill.operators.joins import lookup
from shopmill.operators.schemas import validate_schema
from shopmill.session import materialize, with_size_stats
from shopmill.sources.audit_log import Outcome
from shopmill.sources.batches import BatchTable
from shopmill.sources.topics import POSITION, StartingOffset
from shopmill.streaming.runner import StreamJob
from shopmill.tables import RESCUED_DATA, TableSpec

# (pattern, replacement) pairs per type for known producer formatting errors. Dates with slashes are
# day-first. "1,234" is left unchanged because its comma could be a thousands separator.
REPAIR_RULES = {
    "int": [(r'"(-?[0-9]+)(?: pcs)?"', "$1")],
    "double": [
        (r'"\$?(-?[0-9]+(?:\.[0-9]+)?)"', "$1"),
        (r'"(-?[0-9]+),([0-9]{1,2})"', "$1.$2"),
    ],
    "date": [(r'"([0-9]{2})/([0-9]{2})/([0-9]{4})"', '"$3-$2-$1"')],
}


def repair_payload(payload: Column, table: TableSpec) -> Column:
    """Repair a JSON payload by unquoting numbers and converting day-first dates to ISO format."""
    text = payload.cast("string")
    for field in table.schema:
        for pattern, replacement in REPAIR_RULES.get(field.dataType.simpleString(), ()):
            json_key = f'"{field.name}"'
            text = F.regexp_replace(
                text, rf"{json_key}\s*:\s*{pattern}", f"{json_key}:{replacement}"
            )
    return text.cast("binary")


@dataclass(frozen=True)
class RepairedMessages:
    """Topic adapter that repairs and streams messages quarantined for unparseable fields."""

    quarantine: BatchTable
    table: TableSpec

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> DataFrame:
        rejected_df = self.quarantine.stream().where(F.col("reason") == "bad_field")
        return rejected_df.select(
            *POSITION, repair_payload(F.col("value"), self.table).alias("value")
        )


class Recovery(FactLoad):
    """Appends repairable quarantined messages to silver exactly once.

    Repaired messages go through the usual validation and keep their original partition and offset.
    The original quarantine is kept as an audit trail; messages that fail again go to a second one.
    """

    def __init__(self, lake: Lake, table: TableSpec) -> None:
        repaired_topic = RepairedMessages(lake.quarantine("silver", table.name), table)
        super().__init__(
            lake, table, {table.name: repaired_topic}, name=f"recovered_{table.name}"
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Deduplicate and write a batch, since a restarted load can quarantine a message twice."""
        dedup_keys = ["msg_partition", "msg_offset"]
        messages_df = materialize(batch_df.dropDuplicates(dedup_keys))
        months = self.target.periods_of(messages_df) if self.target.period else None
        stored_keys_df = self.target.read_without(batch_label, months).select(
            *dedup_keys
        )
        processed_keys_df = stored_keys_df.union(
            self.quarantine.read_without(batch_label).select(*dedup_keys)
        )
        # Semi-join against the batch first to avoid shuffling the entire silver table.
        matched_keys_df = with_size_stats(
            processed_keys_df.join(
                messages_df.select(*dedup_keys), dedup_keys, "left_semi"
            )
        )
        super().store(
            messages_df.join(matched_keys_df, dedup_keys, "left_anti"), batch_label
        )


def backfill(lake: Lake, table: TableSpec) -> Outcome:
    """Append facts from bronze exports whose keys never reached silver through the topic.

    Exports overlap, so identical rows are deduplicated. Rows with rescued data or a null key remain
    in bronze only. The result reports the number of rows appended.
    """
    target = lake.facts(table.name, table.date_column)
    row_counts = []

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_df = batch_df.where(F.isnull(RESCUED_DATA) & ~any_null(table.keys))
        deduplicated_df = with_size_stats(valid_df.select(*table.columns).distinct())
        # Semi-join against the exported keys first to avoid shuffling the entire silver table.
        stored_keys_df = target.read_without(batch_label).select(*table.keys)
        matched_keys_df = lookup(
            stored_keys_df,
            deduplicated_df.select(*table.keys).distinct(),
            table.keys,
            "left_semi",
        )
        missing_df = lookup(
            deduplicated_df, matched_keys_df.distinct(), table.keys, "left_anti"
        )
        row_counts.append(target.write(missing_df, batch_label))

    def run_backfill() -> tuple[str, int]:
        exports_df = lake.bronze(table.name).stream()
        validate_schema(exports_df.schema, table.bronze_schema)
        target.declare(table.schema)
        StreamJob(
            exports_df, write_batch, lake.checkpoint(f"backfilled_{table.name}")
        ).drain()
        return "Backfilled from exports", sum(row_counts)

    return lake.audit.run(table.name, run_backfill)
