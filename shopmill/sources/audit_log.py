"""Audit log with one row per job result."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from shopmill.functions.dates import time_literal, utc_now
from shopmill.sources import catalog, files
from shopmill.tables import build_schema

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"

# Streaming errors dump the full plan and sources after this marker; the audit log omits them.
_STREAM_DUMP_MARKER = "=== Streaming Query ==="

AUDIT_SCHEMA = build_schema(
    audit_time=TimestampNTZType(),
    table_name=StringType(),
    status=StringType(),
    message=StringType(),
    record_count=LongType(),
)


class JobFailed(RuntimeError):
    """Raised when a job that the caller depends on has failed."""


@dataclass(frozen=True)
class Outcome:
    """The result of a job. ``record_count`` is the number of rows processed, or 0 on failure."""

    table_name: str
    status: str
    message: str = ""
    record_count: int = 0

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS


def run_job(table_name: str, job: Callable[[], tuple[str, int]]) -> Outcome:
    """Run a job that returns ``(message, record_count)``; return a failed result if it raises."""
    try:
        message, record_count = job()
    except Exception as error:
        message = (
            str(error).partition(_STREAM_DUMP_MARKER)[0].strip() or type(error).__name__
        )
        details = [message.splitlines()[0], *getattr(error, "__notes__", ())]
        log.error("The job for %s failed: %s", table_name, "; ".join(details))
        log.debug("Where the job for %s failed:", table_name, exc_info=True)
        return Outcome(table_name, FAILED, message)
    log.info("%s: %s, %d records", table_name, message, record_count)
    return Outcome(table_name, SUCCESS, message, record_count)


def require_success(*results: Outcome) -> None:
    failures = [
        f"{result.table_name}: {result.message}"
        for result in results
        if not result.succeeded
    ]
    if failures:
        raise JobFailed("; ".join(failures))


@dataclass(frozen=True)
class AuditLog:
    """Append-only job log. Each append writes to its own folder, so jobs can log concurrently."""

    spark: SparkSession
    path: str

    def run(self, table_name: str, job: Callable[[], tuple[str, int]]) -> Outcome:
        """Run a job with :func:`run_job`, then record and return its result."""
        result = run_job(table_name, job)
        self.record([result])
        return result

    def record(self, results: Iterable[Outcome]) -> None:
        """Append one row per result with the current UTC timestamp."""
        entries = [
            F.struct(
                time_literal(utc_now()).alias("audit_time"),
                F.lit(result.table_name).alias("table_name"),
                F.lit(result.status).alias("status"),
                F.lit(result.message).alias("message"),
                F.lit(result.record_count).cast("long").alias("record_count"),
            )
            for result in results
        ]
        if entries:
            self.append(
                self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*entries)))
            )

    def append(self, entries_df: DataFrame) -> None:
        """Append rows that match the audit schema, such as a legacy system's audit log."""
        folder = f"{self.path}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        entries_df.select(*AUDIT_SCHEMA.names).write.parquet(folder)

    def read(self) -> DataFrame:
        """Return a snapshot of the audit log that excludes later appends."""
        if not files.exists(self.spark, self.path):
            return catalog.empty_table(self.spark, AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
