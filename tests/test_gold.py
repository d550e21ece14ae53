"""Test mart publishing, mart refreshes and the end-to-end CLI pipeline on synthetic data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from shopmill import cli
from shopmill.jobs import gold
from shopmill.jobs.medallion import run_medallion
from shopmill.jobs.refresh import REFRESHABLE_MARTS, refresh, refresh_months
from shopmill.jobs.silver import FactLoad
from shopmill.lake import Lake
from shopmill.plans.star import Star
from shopmill.queries import kpis_sql
from shopmill.queries.staging import create_lake_with_silver
from shopmill.sources.archive import Archive
from shopmill.tables import ORDERS, TABLES, TRANSACTIONS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    create_df,
    timestamp_at_hour,
    write_landing_file,
    message,
    publish,
    corrupt_files,
)


def publish_transaction(lake, offset, transaction_date, price):
    payload = {
        "transaction_id": "T1",
        "order_id": "O1",
        "product_id": "P1",
        "quantity": 2,
    }
    payload |= {"price": price, "transaction_date": transaction_date}
    publish(lake, "transactions", [message(offset, timestamp_at_hour(offset), payload)])


def seed_all_sources(lake):
    write_landing_file(lake, "customers", "a.csv", "header", "C1,Ann,,2025-01-01")
    write_landing_file(lake, "products", "a.csv", "header", "P1,Mat,Home,5")
    publish(
        lake,
        "orders",
        [message(0, timestamp_at_hour(0), {"order_id": "O1", "customer_id": "C1"})],
    )
    publish_transaction(lake, 0, "2025-04-01", 1.5)


def test_published_marts_match_kpi_sql(spark, odd_archive):
    lake = create_lake_with_silver(spark, odd_archive, *TABLES.values())
    results = gold.publish(lake)
    assert len(results) == lake.audit.read().where("status = 'success'").count() == 28
    for mart in gold.SAVE_PLAN:
        sql = getattr(kpis_sql, mart.name.upper())
        assert_matches_sql(gold.read_mart(lake, mart), sql, odd_archive)


def test_mart_with_missing_kpi_fails_without_blocking_others(spark, odd_archive):
    lake = create_lake_with_silver(spark, odd_archive, ORDERS)
    missing, published = gold.publish(
        lake, [gold.Mart("margin", None), gold.DAILY_ORDERS]
    )
    assert not missing.succeeded and "no KPI for margin" in missing.message
    assert published.record_count == gold.read_mart(lake, gold.DAILY_ORDERS).count() > 0


def test_write_mart_clears_months_with_no_remaining_customers(lake):
    mart = gold.MARTS["new_customers_per_month"]
    for dates in ([date(1970, 1, 1), None], [date(2025, 1, 1)] * 2):
        customers_df = create_df(
            lake.spark, zip(["C1", "C2"], dates), "customer_id string, join_date date"
        )
        gold.write_mart(lake, mart, Star.of(customers=customers_df))
    assert_rows(gold.read_mart(lake, mart), [(2025, 1, 2)])


def test_refresh_rewrites_only_affected_months(lake):
    def load_and_refresh(*orders):
        payloads = [
            {"order_id": "O1", "customer_id": c, "order_date": day} for c, day in orders
        ]
        publish(
            lake,
            "orders",
            [message(0, timestamp_at_hour(0), payload) for payload in payloads],
        )
        FactLoad(lake, ORDERS).run()
        return refresh(lake, ORDERS).record_count

    mart = lake.mart("monthly_active_customers")
    load_and_refresh(("C1", "2024-01-31"), ("C1", "2025-01-01"), ("C1", None))
    original_mtimes = get_parquet_mtimes(f"{mart.path}/year=2024")
    assert (
        load_and_refresh(("C1", "2025-01-31"), ("C2", "9999-12-31"), ("C2", None)) == 10
    )
    assert refresh(lake, ORDERS).record_count == 0
    assert (
        original_mtimes
        and get_parquet_mtimes(f"{mart.path}/year=2024") == original_mtimes
    )
    assert_rows(
        mart.read(), [(1, 2024, 1), (1, 2025, 1), (1, 9999, 12), (2, None, None)]
    )


@pytest.mark.parametrize("table", [ORDERS, TRANSACTIONS], ids=lambda table: table.name)
def test_repeated_refresh_matches_full_rebuild(spark, lake, odd_archive, table):
    facts_df = Archive(spark, odd_archive).silver(table)
    new_df = facts_df.where(f"{table.date_column} = '2025-01-02'")
    marts = [gold.MARTS[name] for name in REFRESHABLE_MARTS[table.name]]
    for mart in marts:
        gold.write_mart(lake, mart, Star.of(**{table.name: facts_df.exceptAll(new_df)}))
    for _ in range(2):
        refresh_months(lake, marts, table, facts_df, new_df)
    for mart in marts:
        assert_rows(
            gold.read_mart(lake, mart),
            mart.kpi(Star.of(**{table.name: facts_df})).collect(),
        )


def test_pipeline_stops_before_gold_on_load_failure(lake):
    publish_transaction(lake, 0, "2025-04-01", 1.5)
    results = run_medallion(lake)
    assert [result.table_name for result in results if result.succeeded] == [
        "transactions"
    ]
    assert not Path(lake.folder("gold", "total_revenue")).exists()


def test_pipeline_restores_truncated_mart_and_propagates_silver_changes(lake):
    seed_all_sources(lake)
    run_medallion(lake)
    mart = lake.mart("total_revenue")
    silver_mtimes = get_parquet_mtimes(lake.folder("silver", ""))
    mart.replace(mart.read().limit(0))
    run_medallion(lake)
    assert_rows(mart.read(), [(3.0,)])
    assert get_parquet_mtimes(lake.folder("silver", "")) == silver_mtimes

    publish_transaction(lake, 1, "2025-05-01", 2.5)
    FactLoad(lake, TRANSACTIONS).run()
    run_medallion(lake)
    assert_rows(mart.read(), [(8.0,)])


def test_pipeline_supports_orc_and_named_catalog(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path), "in_orc", file_format="orc", catalog_name="spark_catalog"
    )
    seed_all_sources(lake)
    assert all(result.succeeded for result in run_medallion(lake))
    assert (
        lake.mart("total_revenue").name == "`spark_catalog`.in_orc_gold.total_revenue"
    )
    assert_rows(spark.table("in_orc_gold.revenue_by_category"), [("Home", 3.0)])
    for layer in ("bronze", "silver", "gold"):
        assert any((tmp_path / layer).rglob("*.orc")) and not get_parquet_mtimes(
            tmp_path / layer
        )


def test_refresh_does_not_read_files_of_unaffected_months(lake):
    for offset, day in enumerate(["2025-03-31", "2025-04-01"]):
        if offset:
            corrupt_files(get_parquet_mtimes(lake.folder("silver", "transactions")))
        publish_transaction(lake, offset, day, 1.5)
        assert FactLoad(lake, TRANSACTIONS).run().succeeded
        assert refresh(lake, TRANSACTIONS).succeeded
    assert_rows(
        lake.mart("monthly_revenue_trend").read(), [(3.0, 2025, 3), (3.0, 2025, 4)]
    )


def test_cli_commands_resume_from_existing_state_in_new_catalog(
    spark, tmp_path, capsys
):
    def run_cli(name, *args):
        return cli.main(["--root", str(tmp_path), "--name", name, *args])

    lake = Lake(spark, str(tmp_path), "tuesday")
    seed_all_sources(lake)
    assert run_cli("monday", "run") == 0

    write_landing_file(lake, "products", "b.csv", "header", "P1,Mat,Garden,5")
    publish_transaction(lake, 1, "2025-05-01", 2.5)
    assert run_cli("tuesday", "ingest", "products") == 0
    assert run_cli("tuesday", "load", "products", "transactions") == 0
    assert run_cli("tuesday", "repair") == 0
    assert run_cli("tuesday", "recover", "transactions") == 0
    assert run_cli("tuesday", "refresh", "orders") == 0
    for job in ("live_daily_revenue", "receipts", "weekly_orders", "orders_messages"):
        assert run_cli("tuesday", "stream", job) == 0
    marts = ["revenue_by_category", "revenue_by_customer", "monthly_revenue_trend"]
    assert run_cli("tuesday", "publish", *marts, "margin") == 1
    assert "margin\tfailed\t0\t" in capsys.readouterr().out
    assert_rows(spark.table("tuesday_gold.revenue_by_category"), [("Garden", 8.0)])
    assert_rows(spark.table("tuesday_gold.revenue_by_customer"), [("C1", 8.0)])
    assert_rows(
        spark.table("tuesday_gold.monthly_revenue_trend"),
        [(3.0, 2025, 4), (5.0, 2025, 5)],
    )


def test_broker_requires_credentials_from_environment(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.PASSWORD_ENV_VAR):
        cli.main(
            [
                "--root",
                str(tmp_path),
                "--broker",
                "broker.example:9092",
                "load",
                "orders",
            ]
        )
