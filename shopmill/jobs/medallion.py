"""End-to-end pipeline from landing files and topics through bronze and silver to the gold marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from shopmill.functions.dates import utc_now
from shopmill.jobs import gold
from shopmill.jobs.bronze import Feed, ingest_all
from shopmill.jobs.silver import FactLoad, load_dimension
from shopmill.lake import Lake
from shopmill.session import run_concurrently
from shopmill.sources.audit_log import Outcome
from shopmill.sources.topics import Topic
from shopmill.tables import TABLES, LoadStrategy, TableSpec


def run_medallion(
    lake: Lake,
    run_time: datetime | None = None,
    topics: Mapping[str, Topic] | None = None,
) -> list[Outcome]:
    """Update all layers and return the result of every step.

    The four tables are loaded into silver concurrently. If any load fails, gold is left unchanged.
    Loads checkpoint their progress and marts are recomputed, so the pipeline is safe to rerun at
    any time. A rerun also repairs corrupted marts.
    """
    run_time = run_time or utc_now()

    def load_silver_table(table: TableSpec) -> list[Outcome]:
        if table.strategy is LoadStrategy.APPEND:
            return [FactLoad(lake, table, topics).run()]
        [ingest_result] = ingest_all(lake, [Feed(table)], run_time)
        if not ingest_result.succeeded:
            return [ingest_result]
        return [
            ingest_result,
            load_dimension(lake, table, run_time=run_time, reject_rescued=True),
        ]

    load_tasks = [partial(load_silver_table, table) for table in TABLES.values()]
    results = list(chain.from_iterable(run_concurrently(lake.spark, load_tasks)))
    if all(result.succeeded for result in results):
        results += gold.publish(lake)
    return results


def build_inventory(lake: Lake) -> DataFrame:
    """Return the row count of every pipeline table, plus the measure total for each mart."""
    tables = {}
    for table in TABLES.values():
        tables["silver", table.name] = lake.silver(table).select(*table.keys)
        if table.strategy is not LoadStrategy.APPEND:
            tables["bronze", table.name] = (
                lake.bronze(table.name).read().select(*table.keys)
            )
    for mart in gold.SAVE_PLAN:
        tables["gold", mart.name] = gold.read_mart(lake, mart)
    return gold.compute_table_totals(tables, ("layer", "table_name"))
