"""Migrate silver tables to another file format without changing their names."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from shopmill.lake import Lake
from shopmill.operators.controls import verify_copy
from shopmill.session import run_concurrently
from shopmill.sources.audit_log import Outcome, run_job
from shopmill.tables import LoadStrategy, TableSpec


def migrate(lake: Lake, tables: Sequence[TableSpec], file_format: str) -> list[Outcome]:
    """Migrate silver tables concurrently, recording each result and row count in the audit log.

    Each table is copied to a new folder, and its catalog entry is repointed only if the copy has
    the same types and rows. A lossy format such as CSV therefore fails and leaves the table intact.
    The original files are never modified. The lake persists the new format, so later loads resume
    in that format; they must not run during the migration. Tables already in the target format
    are not rewritten, so a failed run is safe to retry.
    """

    def migrate_table(table: TableSpec) -> Outcome:
        migrate_fn = (
            _migrate_fact_table
            if table.strategy is LoadStrategy.APPEND
            else _migrate_dimension
        )
        return run_job(
            table.name, partial(migrate_fn, lake, table, file_format.lower())
        )

    results = run_concurrently(
        lake.spark, [partial(migrate_table, table) for table in tables]
    )
    lake.audit.record(results)
    return results


def _migrate_dimension(
    lake: Lake, table: TableSpec, file_format: str
) -> tuple[str, int]:
    dimension = lake.dimension(table.name)
    if dimension.stored_format() == file_format:
        result = f"Already stored as {file_format}", dimension.read().count()
    else:
        result = f"Converted to {file_format}", dimension.convert(
            file_format, verify_copy
        )
    dimension.register(lake.table_name("silver", table.name))
    return result


def _migrate_fact_table(
    lake: Lake, table: TableSpec, file_format: str
) -> tuple[str, int]:
    source = lake.facts(table.name, table.date_column)
    if source.file_format == file_format:
        return f"Already stored as {file_format}", lake.named_facts(table.name).count()
    folder = f"{table.name}-{uuid.uuid4().hex[:8]}"
    target = replace(
        source, path=lake.folder("silver", folder), file_format=file_format
    )
    target.copy_from(lake.named_facts(table.name))
    # List the source files again so a batch that arrived during the copy is not silently lost.
    row_count = verify_copy(lake.named_facts(table.name), target.read_files())
    # Loads fail on a catalog/folder mismatch, so a crash between these two steps loses no rows.
    target.take_name()
    lake.move_facts(table.name, folder, file_format)
    return f"Converted to {file_format}", row_count
