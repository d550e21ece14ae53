"""Sync gold marts to a warehouse by replicating only the changed rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import utc_now
from shopmill.jobs.gold import SAVE_PLAN, Mart, compute_table_totals
from shopmill.lake import Lake
from shopmill.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    UPDATE,
    apply_changes,
    change_set,
)
from shopmill.session import run_concurrently
from shopmill.sources.audit_log import Outcome, run_job
from shopmill.sources.catalog import Namespace, create_namespace, empty_table
from shopmill.sources.marts import MartTable
from shopmill.sources.snapshots import SnapshotTable

_COUNTS = {"inserted_rows": INSERT, "updated_rows": UPDATE, "deleted_rows": DELETE}


@dataclass(frozen=True)
class SyncOutcome(Outcome):
    """Sync result for one mart, including its change set path and row counts by change type."""

    change_set: str | None = None
    inserted_rows: int = 0
    updated_rows: int = 0
    deleted_rows: int = 0


def synchronise(
    lake: Lake, source: Namespace, target: Namespace, marts: Sequence[Mart] = SAVE_PLAN
) -> list[SyncOutcome]:
    """Sync the marts in ``source`` to ``target`` and record the row counts in the audit log.

    Each mart is diffed against its target table by key. The diff is persisted as a change set,
    and the target's next version is built solely from its previous version and that change set.
    Unchanged tables are not rewritten. The catalog switches to a new version only once it is
    complete, so a failure leaves the previous version readable and other marts unaffected, and
    the next run picks up the remaining changes. Missing namespaces and tables are created in the
    lake's ``warehouse`` zone.
    """
    if source == target:
        raise ValueError(f"{source} cannot be its own warehouse.")
    run_id = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    base_path = lake.folder("warehouse", f"{target.catalog}.{target.name}")

    def sync_mart(mart: Mart) -> SyncOutcome:
        details = {}

        def run_sync() -> tuple[str, int]:
            source_df = mart.as_computed(
                _refresh_and_read_table(lake.spark, source.table(mart.name))
            )
            create_namespace(lake.spark, str(target), base_path)
            path = f"{base_path}/{mart.name}"
            target_table = MartTable(
                lake.spark, target.table(mart.name), path, lake.file_format
            )
            changes_path = f"{path}-changes/{run_id}"
            counts = _sync_table(source_df, target_table, mart.keys, changes_path)
            details.update(counts, change_set=changes_path)
            return f"Synchronised to {target_table.name}", sum(counts.values())

        result = run_job(mart.name, run_sync)
        return SyncOutcome(**asdict(result), **details)

    results = run_concurrently(lake.spark, [partial(sync_mart, mart) for mart in marts])
    lake.audit.record(results)
    return results


def build_sync_report(
    spark: SparkSession, target: Namespace, results: Sequence[SyncOutcome]
) -> DataFrame:
    """Report each mart's counts by change type and its target's row count and measure total."""
    target_dfs = {
        (result.table_name,): spark.table(target.table(result.table_name))
        for result in results
    }
    mart_names = F.lit([result.table_name for result in results])

    def build_count_column(metric: str) -> Column:
        counts = F.map_from_arrays(
            mart_names, F.lit([getattr(result, metric) for result in results])
        )
        return counts[F.col("mart_name")].cast("long").alias(metric)

    totals_df = compute_table_totals(target_dfs, ["mart_name"])
    return totals_df.select(
        "mart_name", *map(build_count_column, _COUNTS), "row_count", "measure_total"
    )


def _sync_table(
    source_df: DataFrame, target: MartTable, keys: Sequence[str], changes_path: str
) -> dict[str, int]:
    spark = target.spark
    snapshots = SnapshotTable(spark, target.path, target.file_format)
    if not target.exists() and snapshots.exists():
        # Without a metastore, table registrations do not persist between runs.
        snapshots.register(target.name)
    is_new = not target.exists()
    target_df = (
        empty_table(spark, source_df.schema)
        if is_new
        else _refresh_and_read_table(spark, target.name)
    )
    if dict(target_df.dtypes) != dict(source_df.dtypes):
        raise ValueError(
            f"{target.name} has the columns {target_df.dtypes}, not {source_df.dtypes}."
        )
    observation = Observation()
    count_exprs = [
        F.count_if(F.col(CHANGE_TYPE_COLUMN) == change_type).alias(name)
        for name, change_type in _COUNTS.items()
    ]
    changes_df = change_set(target_df, source_df, keys)
    changes_df.observe(observation, *count_exprs).write.save(
        changes_path, target.file_format
    )
    if is_new or any(observation.get.values()):
        saved_changes_df = spark.read.load(
            changes_path, target.file_format, changes_df.schema
        )
        target.replace(apply_changes(target_df, saved_changes_df, keys))
    return observation.get


def _refresh_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, since external writes can leave its cached file listing stale."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
