"""Tests for change sets and syncing marts to the warehouse. All data is synthetic."""

from __future__ import annotations

from math import inf, nan

import pytest

from shopmill.jobs import gold, warehouse
from shopmill.jobs.warehouse import synchronise
from shopmill.operators.changes import apply_changes, change_set
from shopmill.sources.catalog import Namespace
from tests.support import assert_rows, get_parquet_mtimes, create_df

REVENUE_SCHEMA = "product_id string, revenue double"
MARTS_TO_EXPORT = [gold.MARTS["revenue_by_product"], gold.MARTS["total_orders"]]


def write_marts(lake, *revenue_rows):
    lake.mart("revenue_by_product").replace(
        create_df(lake.spark, revenue_rows, REVENUE_SCHEMA)
    )
    lake.mart("total_orders").replace(
        create_df(lake.spark, [(7,)], "total_orders long")
    )


def get_target_namespace(lake):
    return Namespace("spark_catalog", f"{lake.name}_reports")


def sync(lake):
    return synchronise(
        lake, lake.namespace("gold"), get_target_namespace(lake), MARTS_TO_EXPORT
    )


def read_target_table(lake):
    return lake.spark.table(get_target_namespace(lake).table("revenue_by_product"))


def test_change_set_ignores_only_differences_within_float_tolerance(spark):
    unchanged = {
        "nan": (nan, nan),
        "null": (None, None),
        "big": (1e12, 1e12 + 1),
        "zero": (0.0, 1e-10),
    }
    changed = {
        None: (1.0, 1.00001),
        "to nan": (1.0, nan),
        "from nan": (nan, 1.0),
        "from inf": (inf, 1.0),
        "to null": (nan, None),
        "from null": (None, 0.0),
    }
    cases = (unchanged | changed).items()
    old_df = create_df(
        spark,
        [("gone", 3.0), *((key, value) for key, (value, _) in cases)],
        REVENUE_SCHEMA,
    )
    new_df = create_df(
        spark,
        [("Gone", None), *((key, value) for key, (_, value) in cases)],
        REVENUE_SCHEMA,
    )
    changes_df = change_set(old_df, new_df, ["product_id"])
    expected_updates = [(key, value, "update") for key, (_, value) in changed.items()]
    assert_rows(
        changes_df,
        [("gone", 3.0, "delete"), ("Gone", None, "insert"), *expected_updates],
    )
    merged_df = apply_changes(old_df, changes_df, ["product_id"])
    assert change_set(merged_df, new_df, ["product_id"]).isEmpty()


def test_change_set_rejects_duplicate_keys(spark):
    duplicates_df = create_df(spark, [("P1", 1.0), ("P1", 2.0)], REVENUE_SCHEMA)
    with pytest.raises(Exception, match="repeat the key"):
        change_set(duplicates_df.limit(0), duplicates_df, ["product_id"]).collect()


def test_sync_exports_only_changes_and_skips_unchanged_tables(lake):
    write_marts(lake, ("P1", 1.0), ("P2", 2.0), (None, 3.0))
    assert [result.inserted_rows for result in sync(lake)] == [3, 1]
    unchanged_table_path = lake.folder(
        "warehouse", f"spark_catalog.{lake.name}_reports/total_orders"
    )
    mtimes_before = get_parquet_mtimes(unchanged_table_path)

    write_marts(lake, ("P1", 1.0), ("P3", 4.0), (None, 5.0))
    revenue_result, _ = sync(lake)
    expected_changes = [
        ("P2", 2.0, "delete"),
        ("P3", 4.0, "insert"),
        (None, 5.0, "update"),
    ]
    assert_rows(lake.spark.read.parquet(revenue_result.change_set), expected_changes)
    assert_rows(read_target_table(lake), [("P1", 1.0), ("P3", 4.0), (None, 5.0)])
    assert mtimes_before and get_parquet_mtimes(unchanged_table_path) == mtimes_before
    assert_rows(lake.audit.read().select("record_count"), [(3,), (1,), (3,), (0,)])

    lake.spark.sql(
        f"DROP TABLE {get_target_namespace(lake).table('revenue_by_product')}"
    )
    assert [(result.status, result.record_count) for result in sync(lake)] == [
        ("success", 0)
    ] * 2


def test_failed_sync_preserves_target_and_succeeds_on_retry(lake, monkeypatch):
    def failing_apply_changes(*args):
        return apply_changes(*args).where("assert_true(product_id != 'P2') IS NULL")

    write_marts(lake, ("P1", 1.0))
    sync(lake)
    write_marts(lake, ("P1", 1.5), ("P2", 2.0))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "apply_changes", failing_apply_changes)
        assert [result.status for result in sync(lake)] == ["failed", "success"]
    assert_rows(read_target_table(lake), [("P1", 1.0)])
    assert [result.record_count for result in sync(lake)] == [2, 0]
    assert_rows(read_target_table(lake), [("P1", 1.5), ("P2", 2.0)])
