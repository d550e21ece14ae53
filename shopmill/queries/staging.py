"""Helpers for seeding a scratch lake from an archive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmill.jobs.bronze import Feed
from shopmill.jobs.silver import FactLoad, load_dimension
from shopmill.lake import Lake
from shopmill.plans.star import Star
from shopmill.session import run_concurrently
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import Outcome, require_success
from shopmill.sources.replay import FileReplay, MessageReplay, split_time_range
from shopmill.streaming.consumer import Consumer
from shopmill.tables import TABLES, LoadStrategy, TableSpec

# Fixed timestamp for runs over an archive: the day after the archive ends.
RUN_TIME = datetime(2025, 7, 1)


def load_star_schema(spark: SparkSession, data_dir: str) -> Star:
    return Star(Archive(spark, data_dir).silver)


def create_lake_with_silver(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Lake:
    """Create a scratch lake seeded with the archive's silver tables, without copying data."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    for table in tables:
        path = archive.path("silver", table)
        if table.strategy is LoadStrategy.APPEND:
            lake.register("silver", table.name, path, table.silver_schema)
        else:
            lake.dimension(table.name).adopt(path, table.silver_schema)
    return lake


def file_replay(lake: Lake, data_dir: str, feed: Feed) -> FileReplay:
    """Prepare a replay of the feed's archived files into its landing directory."""
    lines_df = Archive(lake.spark, data_dir).lines(TABLES[feed.name])
    landing_dir = lake.folder("landing", feed.name)
    return FileReplay.prepare(lines_df, landing_dir, header=feed.file_format == "csv")


def land_files(lake: Lake, data_dir: str, feeds: Sequence[Feed]) -> None:
    """Replay all archived files for the given feeds into their landing directories."""
    prepare_tasks = [partial(file_replay, lake, data_dir, feed) for feed in feeds]
    for replay in run_concurrently(lake.spark, prepare_tasks):
        replay.drop_all()


def arrivals(
    lake: Lake,
    data_dir: str,
    tables: Sequence[TableSpec],
    groups: int | Sequence[datetime] = 2,
) -> Iterator[object]:
    """Return an iterator that publishes one batch of archived messages per table at each step.

    ``groups`` is either a number of equal time intervals or the timestamps at which new batches start.
    """
    archive = Archive(lake.spark, data_dir)
    boundaries = (
        split_time_range(archive.messages(tables[0]), groups)
        if isinstance(groups, int)
        else groups
    )
    prepare_tasks = [
        partial(
            MessageReplay.prepare,
            archive.messages(table),
            lake.topic(table.name),
            boundaries,
        )
        for table in tables
    ]
    return zip(
        *[replay.arrivals() for replay in run_concurrently(lake.spark, prepare_tasks)],
        strict=True,
    )


def publish_messages(lake: Lake, data_dir: str, tables: Sequence[TableSpec]) -> None:
    """Publish all archived messages for the given tables in a single batch."""
    next(arrivals(lake, data_dir, tables, groups=[]))


def load_pending(lake: Lake, data_dir: str) -> None:
    """Merge the archive's bronze tables into the dimensions, and append its messages as facts."""
    archive = Archive(lake.spark, data_dir)

    def load_table(table: TableSpec) -> Outcome:
        if table.strategy is LoadStrategy.APPEND:
            publish_messages(lake, data_dir, [table])
            return FactLoad(lake, table).run()
        return load_dimension(
            lake, table, source=archive.path("bronze", table), run_time=RUN_TIME
        )

    require_success(
        *run_concurrently(
            lake.spark, [partial(load_table, table) for table in TABLES.values()]
        )
    )


def consume_with_restart(
    consumer: Consumer, data_dir: str, *tables: TableSpec
) -> DataFrame:
    """Run a consumer over the first half of the messages, stop it, and restart it for the rest."""
    for _ in arrivals(consumer.lake, data_dir, tables):
        consumer.drain()
    return consumer.read()
