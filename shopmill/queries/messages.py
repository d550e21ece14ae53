"""Ingestion of archived order and transaction messages across restarts, crashes and schema changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmill.jobs.bronze import Feed, ingest
from shopmill.jobs.recovery import Recovery, backfill
from shopmill.jobs.silver import FactLoad
from shopmill.lake import Lake
from shopmill.operators.decoding import decode_messages
from shopmill.operators.rows import union_all, union_with_label
from shopmill.queries.staging import arrivals, land_files, publish_messages
from shopmill.session import run_concurrently
from shopmill.sources.archive import Archive
from shopmill.sources.audit_log import require_success
from shopmill.sources.topics import StartingOffset, repartition_small_input
from shopmill.streaming.consumer import MessageLog
from shopmill.streaming.receipts import TopicPartitionStats
from shopmill.streaming.runner import StreamJob
from shopmill.tables import ORDERS, TRANSACTIONS, TableSpec

# When the always-on consumer starts, and when the ``channel`` column is added to orders.
CONSUMER_START = datetime(2025, 5, 1)
CHANNEL_RELEASE = datetime(2025, 6, 1)

_SIMULATED_CRASH_MESSAGE = "Recovery drill: failing before the batch is committed."


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver orders in two runs and return one row per valid message."""
    return _load_in_two_runs(spark, data_dir, ORDERS).read()


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver transactions in two runs and return one row per valid message."""
    return _load_in_two_runs(spark, data_dir, TRANSACTIONS).read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined order and transaction messages with their partition, offset and reason."""
    load_tasks = [
        partial(_load_in_two_runs, spark, data_dir, table)
        for table in (ORDERS, TRANSACTIONS)
    ]
    quarantined = {
        load.table.name: load.quarantine.read()
        for load in run_concurrently(spark, load_tasks)
    }
    return (
        union_with_label("topic", quarantined)
        .withColumn("payload_bytes", F.length("value"))
        .drop("msg_time", "value")
    )


def recover_quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined transactions recovered into silver by fixing number and date formats."""
    lake = Lake.scratch(spark)
    publish_messages(lake, data_dir, [TRANSACTIONS])
    load = FactLoad(lake, TRANSACTIONS)
    require_success(load.run(), Recovery(lake, TRANSACTIONS).run())
    join_keys = ["msg_partition", "msg_offset"]
    recovered_df = load.target.read().join(
        load.quarantine.read().drop("msg_time"), join_keys
    )
    return recovered_df.select(*join_keys, *TRANSACTIONS.columns, "bad_fields")


def backfill_orders_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the weekly exports and return the orders the topic load missed."""
    lake = Lake.scratch(spark)
    export_feed = Feed(ORDERS, "json")

    def load_topic() -> None:
        publish_messages(lake, data_dir, [ORDERS])
        require_success(FactLoad(lake, ORDERS).run())

    def load_exports() -> None:
        land_files(lake, data_dir, [export_feed])
        ingest(lake, export_feed)

    run_concurrently(spark, [load_topic, load_exports])
    require_success(backfill(lake, ORDERS))
    return (
        lake.facts(ORDERS.name)
        .read()
        .where(F.isnull("msg_offset"))
        .select(*ORDERS.columns)
    )


def decode_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every transaction message into typed columns, with nulls for unparseable values."""
    messages_df = repartition_small_input(
        Archive(spark, data_dir).messages(TRANSACTIONS)
    )
    decoded_df = decode_messages(messages_df, TRANSACTIONS)
    return decoded_df.select("msg_partition", "msg_offset", *TRANSACTIONS.columns)


def append_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders after a restart adds ``channel``; existing files are not rewritten."""
    lake = Lake.scratch(spark)
    orders_with_channel = ORDERS.widened(channel=StringType())
    batches = arrivals(lake, data_dir, [ORDERS], [CHANNEL_RELEASE])
    for _, table in zip(batches, (ORDERS, orders_with_channel), strict=True):
        require_success(FactLoad(lake, table).run())
    return lake.silver(orders_with_channel)


def stream_always_on_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order messages stored by an always-on consumer that starts at the latest offset."""
    lake = Lake.scratch(spark)
    batches = arrivals(lake, data_dir, [ORDERS], [CONSUMER_START, CHANNEL_RELEASE])
    next(batches)
    consumer = MessageLog(lake, ORDERS, start=StartingOffset.LATEST)
    query = consumer.start()
    try:
        for _ in batches:
            query.processAllAvailable()
        # Wait again: a file listing started before the last batch arrived can end the wait early.
        query.processAllAvailable()
    finally:
        query.stop()
    return consumer.read().drop("msg_time")


def stream_resume_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored rows per topic partition after a simulated crash and restart.

    Transactions are loaded in three batches. The second fails after writing its rows.
    """
    lake = Lake.scratch(spark)
    load = FactLoad(lake, TRANSACTIONS)
    for batch_index, _ in enumerate(arrivals(lake, data_dir, [TRANSACTIONS], groups=3)):
        if batch_index == 1:
            crash_before_commit(load.job)
        else:
            require_success(load.run())

    stored_df = load.target.read().unionByName(
        load.quarantine.read(), allowMissingColumns=True
    )
    return stored_df.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.isnull("reason")).alias("accepted_rows"),
        F.count("reason").alias("quarantined_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
    )


def folder_topic_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition stats for both folder topics, consumed from the earliest and latest offsets.

    The consumers start once half of the archive is published, then restart for the rest. No
    broker is involved; the same job reads from a broker when given ``BrokerTopic`` instances.
    """
    lake = Lake.scratch(spark)
    tables = (ORDERS, TRANSACTIONS)
    consumers = [
        TopicPartitionStats(lake, tables, start=start) for start in StartingOffset
    ]
    for _ in arrivals(lake, data_dir, tables):
        run_concurrently(spark, [consumer.drain for consumer in consumers])
    return union_all(consumer.read() for consumer in consumers)


def crash_before_commit(job: StreamJob) -> None:
    """Run the job's next micro-batch, failing after the write but before the checkpoint commit."""

    def write_and_fail(batch_df: DataFrame, label: str) -> None:
        job.store(batch_df, label)
        raise InterruptedError(_SIMULATED_CRASH_MESSAGE)

    try:
        replace(job, store=write_and_fail).drain()
    except StreamingQueryException as error:
        if _SIMULATED_CRASH_MESSAGE not in str(error):
            raise


def _load_in_two_runs(spark: SparkSession, data_dir: str, table: TableSpec) -> FactLoad:
    lake = Lake.scratch(spark)
    load = FactLoad(lake, table)
    for _ in arrivals(lake, data_dir, [table]):
        require_success(load.run())
    return load
