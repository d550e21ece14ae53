"""Tests for dimension and fact loads: side effects, failures and restarts. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopmill.jobs.bronze import Feed, ingest
from shopmill.jobs.recovery import Recovery, backfill
from shopmill.jobs.silver import FactLoad, update_dated_history, load_dimension
from shopmill.lake import Lake
from shopmill.operators import scd1, scd2
from shopmill.operators.schemas import SchemaIssue, find_schema_issues
from shopmill.queries.messages import crash_before_commit
from shopmill.session import materialize
from shopmill.sources.archive import Archive
from shopmill.tables import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
    TableSpec,
    build_schema,
)
from tests.support import (
    assert_rows,
    timestamp_at_hour,
    write_landing_file,
    message,
    publish,
)


def land_and_load_dimension(lake, table, hour, *lines, **options):
    write_landing_file(lake, table.name, f"{hour}.csv", "header", *lines)
    ingest(lake, Feed(table), timestamp_at_hour(hour))
    return load_dimension(lake, table, run_time=timestamp_at_hour(hour), **options)


def test_schema_validation_checks_only_declared_names_and_types(spark):
    expected_schema = StructType.fromDDL("id string NOT NULL, n int")
    assert (
        find_schema_issues(
            StructType.fromDDL("extra date, n int, id string"), expected_schema
        )
        == []
    )
    assert find_schema_issues(
        StructType.fromDDL("ID string, n bigint"), expected_schema
    ) == [
        SchemaIssue("id", "missing", "string", None),
        SchemaIssue("n", "type_mismatch", "int", "bigint"),
    ]


def test_scd1_load_upserts_quarantines_and_records_metrics_and_audit_log(lake):
    land_and_load_dimension(
        lake, CUSTOMERS, 1, "C1,Ann,a@x.example,", "C2,Bo,,", "C2,Al,,", ",Nobody,,"
    )
    land_and_load_dimension(
        lake, CUSTOMERS, 2, "C1,Ann,,", "C3,Cy,,someday", reject_rescued=True
    )
    version = lake.dimension("customers").version()
    load_dimension(lake, CUSTOMERS)

    assert lake.dimension("customers").version() == version
    assert_rows(
        lake.silver(CUSTOMERS), [("C1", "Ann", None, None), ("C2", "Bo", None, None)]
    )
    rejected_df = lake.quarantine("silver", "customers").read().select("name", "reason")
    assert_rows(rejected_df, [("Nobody", "null_key"), ("Cy", "rescued")])
    metrics_df = lake.quality("customers").read().where("column_name IS NULL")
    assert [
        row.metric_value for row in metrics_df.sort("batch", "metric").collect()
    ] == [1, 4, 0, 2]
    audit_df = lake.audit.read().select("status", "message", "record_count")
    assert_rows(
        audit_df, [("success", "Loaded with SCD1", count) for count in (4, 2, 0)]
    )


def test_scd2_load_expires_and_inserts_only_on_change(lake):
    land_and_load_dimension(lake, PRODUCTS, 1, "P1,Mat,,5", "P2,Tray,,")
    land_and_load_dimension(lake, PRODUCTS, 2, "P1,Mat,,6", "P2,Tray,,")
    land_and_load_dimension(lake, PRODUCTS, 3, "P1,Mat,,5")
    assert_rows(
        lake.silver(PRODUCTS).drop("product_name", "category"),
        [
            ("P1", 5.0, False, timestamp_at_hour(2)),
            ("P1", 6.0, False, timestamp_at_hour(3)),
            ("P1", 5.0, True, timestamp_at_hour(3)),
            ("P2", None, True, timestamp_at_hour(1)),
        ],
    )


@pytest.mark.parametrize("table", [CUSTOMERS, PRODUCTS], ids=lambda table: table.name)
def test_dimension_load_supports_added_column(lake, table):
    land_and_load_dimension(lake, table, 1, "X1,a,b,")
    assert land_and_load_dimension(
        lake, table.widened(note=StringType()), 2, "X2,a,b,,new"
    ).succeeded
    for df in (
        lake.silver(table),
        lake.spark.table(f"{lake.name}_silver.{table.name}"),
    ):
        assert_rows(df.select(*table.keys, "note"), [("X1", None), ("X2", "new")])


def test_schema_mismatch_is_audited_and_leaves_target_unchanged(lake, tmp_path):
    land_and_load_dimension(lake, PRODUCTS, 1, "P1,Mat,,5")
    source_path = str(tmp_path / "text_prices")
    lake.bronze("products").read().withColumn("price", F.lit("6")).write.parquet(
        source_path
    )
    outcome = load_dimension(lake, PRODUCTS, source=source_path)
    assert (outcome.succeeded, outcome.message) == (False, "Schema validation failed")
    assert (
        lake.audit.read().where("status = 'failed' AND record_count = 0").count() == 1
    )
    assert lake.dimension("products").version() == 1


def test_dimension_load_reprocesses_batch_after_failed_write(lake, monkeypatch):
    land_and_load_dimension(lake, PRODUCTS, 1, "P1,Mat,,5")
    with monkeypatch.context() as patch:
        patch.setattr(
            scd2, "merge", lambda df, *_: df.where(F.raise_error("lost").isNull())
        )
        assert not land_and_load_dimension(
            lake, PRODUCTS, 2, "P1,Mat,,6", ",Keyless,,"
        ).succeeded
    assert_rows(lake.silver(PRODUCTS).select("price", "is_current"), [(5.0, True)])

    assert load_dimension(lake, PRODUCTS).record_count == 2
    assert_rows(
        lake.silver(PRODUCTS).select("price", "is_current"), [(5.0, False), (6.0, True)]
    )
    assert lake.quarantine("silver", "products").read().count() == 1


def test_scd_merge_and_repair_are_idempotent(spark, odd_archive):
    archive = Archive(spark, odd_archive)
    customers_df = scd1.get_latest_records(archive.bronze(CUSTOMERS), CUSTOMERS)
    products_df = scd1.get_latest_records(archive.bronze(PRODUCTS), PRODUCTS)
    transforms = [
        (CUSTOMERS, lambda df, _: scd1.merge(df, customers_df, CUSTOMERS)),
        (
            PRODUCTS,
            lambda df, run_time: scd2.merge(df, products_df, PRODUCTS, run_time),
        ),
        (PRODUCTS, lambda df, run_time: scd2.repair(df, PRODUCTS, run_time)),
    ]
    for table, transform in transforms:
        first_run_df = materialize(
            transform(archive.silver(table), timestamp_at_hour(1))
        )
        assert_rows(
            transform(first_run_df, timestamp_at_hour(2)), first_run_df.collect()
        )


def test_incremental_dated_history_matches_full_load(spark, lake, odd_archive):
    bronze_df = Archive(spark, odd_archive).bronze(PRODUCTS)
    full_load_rows = (
        update_dated_history(Lake.scratch(spark), PRODUCTS, bronze_df).read().collect()
    )
    for (ingest_time,) in sorted(bronze_df.select("_ingest_time").distinct().collect()):
        update_dated_history(
            lake, PRODUCTS, bronze_df.where(f"_ingest_time = '{ingest_time}'")
        )
    assert_rows(update_dated_history(lake, PRODUCTS, bronze_df).read(), full_load_rows)


def test_fact_load_writes_exactly_once_after_crash(lake):
    order = {"order_id": "O1"}
    publish(
        lake,
        "orders",
        [
            message(0, timestamp_at_hour(0), order),
            message(1, timestamp_at_hour(0), None),
        ],
    )
    assert FactLoad(lake, ORDERS).run().record_count == 2
    publish(
        lake,
        "orders",
        [
            message(2, timestamp_at_hour(1), order),
            message(3, timestamp_at_hour(1), b"\xff"),
        ],
    )
    crash_before_commit(FactLoad(lake, ORDERS).job)
    assert lake.silver(ORDERS).count() == 2
    assert [FactLoad(lake, ORDERS).run().record_count for _ in range(2)] == [2, 0]

    stored_df = lake.spark.table(f"{lake.name}_silver.orders")
    assert_rows(stored_df.select("order_id", "msg_offset"), [("O1", 0), ("O1", 2)])
    rejected_df = (
        lake.quarantine("silver", "orders")
        .read()
        .select("msg_offset", "value", "reason")
    )
    assert_rows(rejected_df, [(1, None, "no_payload"), (3, b"\xff", "malformed")])
    metrics_df = lake.quality("orders").read().where("metric = 'row_count'")
    assert_rows(metrics_df.select("metric_value"), [(2,), (2,)])


def test_recovery_loads_repairable_messages_once_and_quarantines_the_rest(lake):
    invalid_fields = [
        {"quantity": "2 pcs", "price": "3,50", "transaction_date": "02/04/2025"},
        {"price": "$4"},
        {"price": "1,234"},
        {"transaction_date": "31/04/2025"},
    ]
    payloads = [
        {"transaction_id": f"T{i}", **fields} for i, fields in enumerate(invalid_fields)
    ]
    publish(
        lake,
        "transactions",
        [
            message(i, timestamp_at_hour(0), payload)
            for i, payload in enumerate(payloads)
        ],
    )
    FactLoad(lake, TRANSACTIONS).run()
    assert [Recovery(lake, TRANSACTIONS).run().record_count for _ in range(2)] == [4, 0]
    assert_rows(
        lake.silver(TRANSACTIONS).drop("order_id", "product_id"),
        [("T0", 2, 3.5, date(2025, 4, 2)), ("T1", None, 4.0, None)],
    )
    assert_rows(
        Recovery(lake, TRANSACTIONS).quarantine.read().select("msg_offset"),
        [(2,), (3,)],
    )


def test_recovery_writes_exactly_once_when_fact_load_replays_batch(lake):
    payloads = [
        {"transaction_id": "T0", "price": "$4", "transaction_date": "2025-04-02"},
        {"transaction_id": "T1", "price": "$5"},
        {"transaction_id": "T2", "price": "free"},
        {"transaction_id": "T3"},
    ]
    publish(
        lake,
        "transactions",
        [
            message(i, timestamp_at_hour(0), payload)
            for i, payload in enumerate(payloads)
        ],
    )
    crash_before_commit(FactLoad(lake, TRANSACTIONS).job)
    assert Recovery(lake, TRANSACTIONS).run().record_count == 3
    assert FactLoad(lake, TRANSACTIONS).run().record_count == 4
    recovery = Recovery(lake, TRANSACTIONS)
    outcome = recovery.run()
    assert (outcome.succeeded, outcome.record_count) == (True, 0)
    assert_rows(recovery.target.read().select("msg_offset"), [(0,), (1,), (3,)])
    assert_rows(recovery.quarantine.read().select("msg_offset"), [(2,)])


def test_recovery_and_fact_load_resume_after_both_crash(lake):
    publish(
        lake,
        "transactions",
        [message(0, timestamp_at_hour(0), {"transaction_id": "T0", "price": "$4"})],
    )
    crash_before_commit(FactLoad(lake, TRANSACTIONS).job)
    crash_before_commit(Recovery(lake, TRANSACTIONS).job)
    assert FactLoad(lake, TRANSACTIONS).run().succeeded
    assert Recovery(lake, TRANSACTIONS).run().succeeded
    assert_rows(
        lake.silver(TRANSACTIONS).select("transaction_id", "price"), [("T0", 4.0)]
    )


@pytest.mark.parametrize("table", [CUSTOMERS, PRODUCTS], ids=lambda table: table.name)
def test_late_arriving_batch_does_not_overwrite_newer_records(lake, table):
    land_and_load_dimension(lake, table, 5, "X1,new,,")
    land_and_load_dimension(lake, table, 2, "X1,old,,", "X2,only,,")
    assert_rows(
        lake.silver(table).select(*table.columns[:2]), [("X1", "new"), ("X2", "only")]
    )


def test_backfill_inserts_only_records_missing_from_silver(lake):
    publish(lake, "orders", [message(0, timestamp_at_hour(0), {"order_id": "O1"})])
    FactLoad(lake, ORDERS).run()
    inserted_counts = []
    for week, order_ids in enumerate((["O1", "O2", "O2"], ["O2", "O3"])):
        write_landing_file(
            lake,
            "orders",
            f"{week}.json",
            "{}",
            *[f'{{"order_id": "{order_id}"}}' for order_id in order_ids],
        )
        ingest(lake, Feed(ORDERS, "json"))
        inserted_counts += [backfill(lake, ORDERS).record_count for _ in range(2)]
    assert inserted_counts == [1, 0, 1, 0]
    assert_rows(lake.silver(ORDERS).select("order_id"), [("O1",), ("O2",), ("O3",)])


def test_column_named_value_does_not_collide_with_raw_payload(lake):
    settings_spec = TableSpec(
        "settings", build_schema(id=StringType(), value=StringType()), keys=("id",)
    )
    payloads = [{"id": "a", "value": "on"}, {"id": "b"}, {"value": "off"}]
    publish(
        lake,
        "settings",
        [
            message(i, timestamp_at_hour(0), payload)
            for i, payload in enumerate(payloads)
        ],
    )
    assert FactLoad(lake, settings_spec).run().succeeded
    assert_rows(lake.silver(settings_spec), [("a", "on"), ("b", None)])
    rejected_df = lake.quarantine("silver", "settings").read()
    assert_rows(
        rejected_df.select("value", "reason"), [(b'{"value": "off"}', "null_key")]
    )


def test_missing_topic_is_audited_as_failure(lake):
    assert not FactLoad(lake, ORDERS).run().succeeded
    assert_rows(
        lake.audit.read().select("table_name", "status"), [("orders", "failed")]
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(spark, tmp_path):
    for run_index in range(2):
        zones = {
            zone: str(tmp_path / f"{zone}{run_index}")
            for zone in ("topics", "checkpoints")
        }
        lake = Lake(spark, str(tmp_path / "lake"), f"moved_{run_index}", zones)
        publish(
            lake,
            "orders",
            [message(0, timestamp_at_hour(0), {"order_id": f"O{run_index}"})],
        )
        FactLoad(lake, ORDERS).run()
    assert_rows(lake.silver(ORDERS).select("order_id"), [("O0",), ("O1",)])
