"""Bronze ingestion: load each new landing file exactly once, with lineage columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from shopmill.functions.columns import quoted
from shopmill.functions.dates import time_literal, utc_now
from shopmill.lake import Lake
from shopmill.operators.decoding import (
    ERROR_COLUMN,
    decode_csv,
    decode_csv_by_layout,
    decode_json,
    file_layouts,
    reject_reason,
)
from shopmill.operators.joins import lookup
from shopmill.operators.schemas import parse_headers, infer_columns, profile_files
from shopmill.session import cached, run_concurrently, with_size_stats
from shopmill.sources import landing
from shopmill.sources.audit_log import Outcome, run_job
from shopmill.streaming.runner import StreamJob
from shopmill.tables import (
    INGEST_TIME,
    RESCUED_DATA,
    SOURCE_FILE,
    TableSpec,
    build_schema,
)

QUARANTINE_SCHEMA = build_schema(
    file_name=StringType(),
    line_text=StringType(),
    reason=StringType(),
    _ingest_time=TimestampNTZType(),
)

Decoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one landing folder.

    ``table`` is a table spec, or just a table name to infer the schema from CSV files.
    With a spec, CSV fields are matched by position, or by name if ``by_header`` is set.

    Malformed lines are kept in bronze with their raw text in ``_rescued_data``. If ``quarantine``
    is set, they are quarantined instead, along with lines missing a key. ``batch_bytes`` limits
    how much of the backlog each micro-batch reads.
    """

    table: TableSpec | str
    file_format: str = "csv"
    quarantine: bool = False
    by_header: bool = False
    batch_bytes: int | None = None

    @property
    def name(self) -> str:
        return self.table if isinstance(self.table, str) else self.table.name


def ingest_all(
    lake: Lake, feeds: Iterable[Feed], run_time: datetime | None = None
) -> list[Outcome]:
    """Ingest all feeds concurrently and audit each. A failed feed does not stop the others."""
    run_time = run_time or utc_now()

    def ingest_feed(feed: Feed) -> Outcome:
        return run_job(
            feed.name, lambda: ("Loaded into bronze", ingest(lake, feed, run_time))
        )

    results = run_concurrently(
        lake.spark, [partial(ingest_feed, feed) for feed in feeds]
    )
    lake.audit.record(results)
    return results


def ingest(lake: Lake, feed: Feed, run_time: datetime | None = None) -> int:
    """Append unprocessed files to bronze and return the record count, including quarantined rows."""
    lines = landing.stream_lines(
        lake.spark, lake.folder("landing", feed.name), feed.batch_bytes
    )
    table, decode = _build_decoder(lake, feed)
    if not table.columns:
        return 0
    bronze = lake.bronze(feed.name)
    quarantine = lake.quarantine("bronze", feed.name)
    bronze.declare(table.bronze_schema)
    if feed.quarantine:
        quarantine.declare(QUARANTINE_SCHEMA)

    lineage_columns = {
        RESCUED_DATA: F.when(F.isnotnull(ERROR_COLUMN), F.col(landing.LINE)),
        INGEST_TIME: time_literal(run_time or utc_now()),
    }
    columns = [quoted(name) for name in table.bronze_schema.names]
    reason = reject_reason(table)
    row_counts = []

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        parsed_df = landing.with_source_file(decode(batch_df)).withColumns(
            lineage_columns
        )
        if not feed.quarantine:
            row_counts.append(bronze.write(parsed_df.select(*columns), batch_label))
            return
        with cached(parsed_df):
            rejected_df = parsed_df.where(reason.isNotNull()).select(
                SOURCE_FILE, landing.LINE, reason, INGEST_TIME
            )
            row_counts.append(
                bronze.write(
                    parsed_df.where(reason.isNull()).select(*columns), batch_label
                )
            )
            row_counts.append(
                quarantine.write(
                    rejected_df.toDF(*QUARANTINE_SCHEMA.names), batch_label
                )
            )

    StreamJob(lines, write_batch, lake.checkpoint(f"bronze_{feed.name}")).drain()
    return sum(row_counts)


def get_inferred_columns(lake: Lake, table_name: str) -> DataFrame:
    """Return the inferred column names and types for a CSV landing folder.

    The schema is inferred from all files the first time any are present and then persisted, so
    later type mismatches go to rescued data instead of changing the type of a stored column.
    """
    schema_store = lake.snapshots("state", f"inferred_{table_name}")
    if not schema_store.exists():
        lines = landing.read_lines(lake.spark, lake.folder("landing", table_name))
        with cached(infer_columns(profile_files(lines))) as columns_df:
            if columns_df.isEmpty():
                return columns_df
            schema_store.replace(columns_df)
    return schema_store.read()


def _build_decoder(lake: Lake, feed: Feed) -> tuple[TableSpec, Decoder]:
    match feed.table, feed.file_format:
        case str(name), "csv":
            schema, header_names = _get_or_infer_schema(lake, name)
            return TableSpec(name, schema, keys=()), partial(
                _decode_by_header, schema, header_names
            )
        case TableSpec() as table, "csv" if feed.by_header:
            return table, partial(_decode_by_header, table.schema, table.columns)
        case TableSpec() as table, "csv":
            return table, lambda lines: decode_csv(
                landing.drop_headers(lines), table.schema
            )
        case TableSpec() as table, "json":
            text = F.col(landing.LINE)
            return table, lambda lines: decode_json(
                landing.non_blank(lines), text, table.schema
            )
    raise ValueError(f"{feed.name} must be csv, or json with a declared table.")


def _decode_by_header(
    schema: StructType, header_names: list[str], lines: DataFrame
) -> DataFrame:
    """Parse each file using its own header, so columns can appear in any order."""
    layouts_df = with_size_stats(
        file_layouts(parse_headers(landing.first_lines(lines)), header_names)
    )
    records_df = landing.drop_headers(lines)
    joined_df = lookup(records_df, layouts_df, [landing.PATH], skew_of=lines)
    return decode_csv_by_layout(joined_df, schema)


def _get_or_infer_schema(lake: Lake, table_name: str) -> tuple[StructType, list[str]]:
    """Return the storage schema and the CSV header name of each of its columns."""
    columns_df = get_inferred_columns(lake, table_name).orderBy(
        F.desc("file_count"), "position", "column_name"
    )
    columns = columns_df.collect()
    schema = StructType()
    header_names = [column.column_name for column in columns]
    for sanitized_name, column in zip(
        _sanitize_column_names(header_names), columns, strict=True
    ):
        schema.add(sanitized_name, DataType.fromDDL(column.inferred_type))
    return schema, header_names


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Strip leading underscores and make column names unique, ignoring case.

    Leading underscores are reserved for lineage columns, and Spark treats ``Email`` as ``email``.
    """
    used_names: dict[str, str] = {}
    for name in names:
        sanitized_name = name.lstrip("_") or "column"
        while sanitized_name.lower() in used_names:
            sanitized_name += "_"
        used_names[sanitized_name.lower()] = sanitized_name
    return list(used_names.values())
