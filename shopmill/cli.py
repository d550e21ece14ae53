"""Command-line interface with one subcommand per job, for use by a scheduler."""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from shopmill.jobs import gold
from shopmill.jobs.bronze import Feed, ingest_all
from shopmill.jobs.medallion import run_medallion
from shopmill.jobs.migration import migrate
from shopmill.jobs.recovery import Recovery, backfill
from shopmill.jobs.refresh import refresh
from shopmill.jobs.silver import FactLoad, load_dimension, repair_dimension
from shopmill.jobs.warehouse import synchronise
from shopmill.lake import ZONES, Lake
from shopmill.session import build_session
from shopmill.sources.audit_log import Outcome
from shopmill.sources.broker import Broker, BrokerTopic
from shopmill.sources.catalog import Namespace
from shopmill.sources.topics import StartingOffset, Topic
from shopmill.streaming.consumer import MessageLog
from shopmill.streaming.keyed import CurrentOrders, DeduplicatedTransactions
from shopmill.streaming.payments import ChargedOrders, UnpaidOrders
from shopmill.streaming.quality import WeeklyQuality
from shopmill.streaming.receipts import TopicPartitionStats
from shopmill.streaming.totals import DailyRevenue, HourlyCategoryRevenue, LateArrivals
from shopmill.tables import ORDERS, PRODUCTS, TABLES, TRANSACTIONS, LoadStrategy

# Read credentials from the environment to keep them out of process listings.
USERNAME_ENV_VAR = "SHOPMILL_BROKER_USERNAME"
PASSWORD_ENV_VAR = "SHOPMILL_BROKER_PASSWORD"

_FACT_TABLES = (ORDERS, TRANSACTIONS)
_CONSUMERS = (
    ChargedOrders,
    CurrentOrders,
    DailyRevenue,
    HourlyCategoryRevenue,
    LateArrivals,
    DeduplicatedTransactions,
    UnpaidOrders,
)
_STREAMS = {
    **{consumer.name: consumer for consumer in _CONSUMERS},
    **{
        f"{table.name}_messages": partial(MessageLog, table=table)
        for table in _FACT_TABLES
    },
    **{
        f"weekly_{table.name}": partial(WeeklyQuality, table=table)
        for table in _FACT_TABLES
    },
    "receipts": partial(TopicPartitionStats, tables=_FACT_TABLES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its job results. Return exit code 1 if any job failed."""
    options = _build_parser().parse_args(argv)
    lake = Lake(
        build_session(options.master),
        options.root,
        options.name,
        dict(options.zone),
        file_format=options.table_format,
        catalog_name=options.catalog,
    )
    results = options.command(lake, options)
    for result in results:
        summary = result.message.partition("\n")[0]
        print(result.table_name, result.status, result.record_count, summary, sep="\t")
    return 0 if all(result.succeeded for result in results) else 1


def _run(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return run_medallion(lake, options.run_time, _topics(options))


def _ingest(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    tables = [
        name if options.infer else TABLES.get(name, name) for name in options.tables
    ]
    feeds = [
        Feed(table, options.format, options.quarantine, options.by_header)
        for table in tables
    ]
    return ingest_all(lake, feeds, options.run_time)


def _load(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return [
        (
            FactLoad(lake, table, _topics(options), StartingOffset(options.start)).run()
            if table.strategy is LoadStrategy.APPEND
            else load_dimension(lake, table, run_time=options.run_time)
        )
        for table in map(TABLES.get, options.tables)
    ]


def _backfill(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return [backfill(lake, TABLES[name]) for name in options.tables]


def _recover(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return [Recovery(lake, TABLES[name]).run() for name in options.tables]


def _refresh(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return [refresh(lake, TABLES[name]) for name in options.tables]


def _repair(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return [repair_dimension(lake, PRODUCTS, options.run_time)]


def _publish(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    selected_marts = [
        gold.MARTS.get(name, gold.Mart(name, kpi=None)) for name in options.marts
    ]
    return gold.publish(lake, selected_marts or gold.SAVE_PLAN)


def _sync(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    publish_results = gold.publish(lake) if options.publish else []
    source = lake.namespace("gold")
    target = Namespace(options.to_catalog or source.catalog, options.namespace)
    return [*publish_results, *synchronise(lake, source, target)]


def _migrate(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    return migrate(
        lake, [TABLES[name] for name in dict.fromkeys(options.tables)], options.to
    )


def _stream(lake: Lake, options: argparse.Namespace) -> list[Outcome]:
    consumer = _STREAMS[options.job](
        lake, topics=_topics(options), start=StartingOffset(options.start)
    )
    return [consumer.run(options.every)]


def _topics(options: argparse.Namespace) -> dict[str, Topic]:
    if not options.broker:
        return {}
    if not {USERNAME_ENV_VAR, PASSWORD_ENV_VAR} <= os.environ.keys():
        raise SystemExit(
            f"--broker needs {USERNAME_ENV_VAR} and {PASSWORD_ENV_VAR} to be set."
        )
    credentials = os.environ[USERNAME_ENV_VAR], os.environ[PASSWORD_ENV_VAR]
    broker = Broker(options.broker, *credentials, options.mechanism)
    return {
        table.name: BrokerTopic(broker, table.name) for table in (ORDERS, TRANSACTIONS)
    }


def _parse_zone(text: str) -> tuple[str, str]:
    zone, _, folder = text.partition("=")
    if zone not in ZONES or not folder:
        raise argparse.ArgumentTypeError(
            f"expected ZONE=FOLDER with a zone of {', '.join(ZONES)}"
        )
    return zone, folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopmill", description="Data jobs for an online shop."
    )
    parser.add_argument("--root", required=True, help="base folder of the lake")
    parser.add_argument(
        "--name", default="shop", help="prefix of its catalog namespaces"
    )
    parser.add_argument(
        "--zone",
        type=_parse_zone,
        action="append",
        default=[],
        help="ZONE=FOLDER, to move one zone",
    )
    parser.add_argument(
        "--catalog", help="catalog of its tables; default: the current one"
    )
    parser.add_argument(
        "--table-format", default="parquet", help="file format of its tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; default: now"
    )
    parser.add_argument(
        "--broker", help="Kafka servers; default: the lake's folder topics"
    )
    parser.add_argument(
        "--mechanism", default="PLAIN", help="SASL mechanism of the broker"
    )
    parser.add_argument(
        "--start",
        choices=[offset.value for offset in StartingOffset],
        default="earliest",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", help="bring bronze, silver and gold up to date"
    )
    run_parser.set_defaults(command=_run)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load unseen landing files into bronze"
    )
    ingest_parser.add_argument("tables", nargs="+")
    ingest_parser.add_argument("--format", choices=["csv", "json"], default="csv")
    ingest_parser.add_argument(
        "--infer", action="store_true", help="infer even a declared schema"
    )
    ingest_parser.add_argument(
        "--by-header", action="store_true", help="match CSV columns by name"
    )
    ingest_parser.add_argument(
        "--quarantine", action="store_true", help="set misfit lines aside"
    )
    ingest_parser.set_defaults(command=_ingest)

    load_parser = subparsers.add_parser(
        "load", help="load bronze tables or topics into silver"
    )
    load_parser.add_argument("tables", nargs="+", choices=list(TABLES))
    load_parser.set_defaults(command=_load)

    for name, command, help_text in (
        ("backfill", _backfill, "add the facts that only bronze has to silver"),
        ("recover", _recover, "mend quarantined messages and load them"),
        ("refresh", _refresh, "rewrite the months of the marts that new facts touch"),
    ):
        fact_parser = subparsers.add_parser(name, help=help_text)
        fact_parser.add_argument(
            "tables", nargs="+", choices=[table.name for table in _FACT_TABLES]
        )
        fact_parser.set_defaults(command=command)

    repair_parser = subparsers.add_parser(
        "repair", help="give every product one current version"
    )
    repair_parser.set_defaults(command=_repair)

    publish_parser = subparsers.add_parser(
        "publish", help="publish gold marts; default: all KPIs"
    )
    publish_parser.add_argument("marts", nargs="*")
    publish_parser.set_defaults(command=_publish)

    sync_parser = subparsers.add_parser(
        "sync", help="ship the changed rows of the KPI marts to a warehouse"
    )
    sync_parser.add_argument("namespace", help="namespace of the warehouse tables")
    sync_parser.add_argument(
        "--to-catalog", help="catalog of that namespace; default: the lake's"
    )
    sync_parser.add_argument(
        "--publish", action="store_true", help="publish the marts first"
    )
    sync_parser.set_defaults(command=_sync)

    migrate_parser = subparsers.add_parser(
        "migrate", help="move silver tables to another file format"
    )
    migrate_parser.add_argument("tables", nargs="+", choices=list(TABLES))
    migrate_parser.add_argument(
        "--to", required=True, metavar="FORMAT", help="such as orc"
    )
    migrate_parser.set_defaults(command=_migrate)

    stream_parser = subparsers.add_parser(
        "stream", help="run a stream job over the topics"
    )
    stream_parser.add_argument("job", choices=list(_STREAMS))
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream_parser.set_defaults(command=_stream)
    return parser
