"""Tests for bronze ingestion of landing files. All customers and malformed lines are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import date

from shopmill.jobs.bronze import Feed, get_inferred_columns, ingest, ingest_all
from shopmill.operators.schemas import validate_file_schemas, profile_files
from shopmill.session import scoped_settings
from shopmill.sources import landing
from shopmill.sources.archive import LINE_SCHEMA
from shopmill.sources.replay import FileReplay
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    get_executed_plan,
    create_df,
    timestamp_at_hour,
    write_landing_file,
    plans_run,
)

HEADER = "customer_id,name,email,join_date"


def test_ingests_each_file_once_with_lineage(lake):
    write_landing_file(
        lake, "customers", "week 1+.csv", HEADER, 'C1,"Ann, A",,2024-01-31', "", HEADER
    )
    assert ingest(lake, Feed(CUSTOMERS), timestamp_at_hour(1)) == 2
    write_landing_file(lake, "customers", "2025/week2.csv", "any header", ",Bo")
    assert ingest(lake, Feed(CUSTOMERS), timestamp_at_hour(2)) == 1

    mtimes_before = get_parquet_mtimes(lake.bronze("customers").path)
    assert ingest(lake, Feed(CUSTOMERS), timestamp_at_hour(3)) == 0
    assert get_parquet_mtimes(lake.bronze("customers").path) == mtimes_before
    assert_rows(
        lake.bronze("customers").read(),
        [
            (
                "C1",
                "Ann, A",
                None,
                date(2024, 1, 31),
                None,
                timestamp_at_hour(1),
                "week 1+.csv",
            ),
            (
                "customer_id",
                "name",
                "email",
                None,
                HEADER,
                timestamp_at_hour(1),
                "week 1+.csv",
            ),
            (None, "Bo", None, None, ",Bo", timestamp_at_hour(2), "week2.csv"),
        ],
    )


def test_ingests_file_with_old_modification_time(lake):
    write_landing_file(lake, "orders", "new.json", '{"order_id": "O1"}')
    ingest(lake, Feed(ORDERS, "json"))
    os.utime(
        write_landing_file(lake, "orders", "old.json", '{"order_id": "O2"}'), (1e9, 1e9)
    )
    assert ingest(lake, Feed(ORDERS, "json")) == 1


def test_drops_only_the_header_from_split_gzip_and_crlf_files(lake):
    lines = [f"C{i},name,,2024-01-01" for i in range(400)]
    landing_dir = write_landing_file(
        lake, "customers", "large.csv", HEADER, *lines
    ).parent
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress("\r\n".join([HEADER, *lines]).encode())
    )
    (landing_dir / "nothing.csv").touch()
    with scoped_settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert ingest(lake, Feed(CUSTOMERS, batch_bytes=5_000)) == 800
    assert lake.bronze("customers").read().where("_rescued_data IS NOT NULL").isEmpty()


def test_scans_files_once_and_splits_large_files_across_partitions(lake):
    write_landing_file(
        lake, "customers", "large.csv", HEADER, *[f"C{i},,," for i in range(1_000)]
    )
    for i in range(20):
        write_landing_file(
            lake, "customers", f"small{i}.csv", "" if i % 2 else HEADER, "C1,,,"
        )
    with scoped_settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = landing.read_lines(lake.spark, lake.folder("landing", "customers"))
    records_df = landing.drop_headers(lines_df)
    assert records_df.count() == 1_020
    file_partitions = (
        lines_df.selectExpr("_path", "spark_partition_id()").distinct().collect()
    )
    assert sum(path.endswith("large.csv") for path, _ in file_partitions) == 4
    for df in (
        records_df,
        validate_file_schemas(profile_files(lines_df), CUSTOMERS.schema),
    ):
        assert get_executed_plan(df).count("FileScan") == 1

    with plans_run(lake.spark) as plans:
        assert ingest(lake, Feed(CUSTOMERS)) == 1_020
    assert sum("Scan text" in plan for plan in plans) == 1
    assert sum("ExistingRDD" in plan for plan in plans) == 1


def test_multipart_replay_is_ingested_as_one_source_file(lake):
    lines = [HEADER, *(f"C{i},,," for i in range(25))]
    lines_df = create_df(
        lake.spark, [("a.csv", *line) for line in enumerate(lines, 1)], LINE_SCHEMA
    )
    landing_dir = lake.folder("landing", "customers")
    FileReplay.prepare(lines_df, landing_dir, header=True, lines_per_part=10).drop_all()
    ingest(lake, Feed(CUSTOMERS))
    bronze_df = lake.bronze("customers").read().select("customer_id", "_source_file")
    assert_rows(bronze_df, [(f"C{i}", "a.csv") for i in range(25)])


def test_strict_feed_routes_each_line_to_bronze_or_quarantine(lake):
    reasons_by_line = {
        "P2,a,b": "field_count",
        ",a,b,free": "bad_value",
        '"",a,b,1': "null_key",
    }
    write_landing_file(
        lake, "products", "a.csv", "header", "P1,a,b,1.5", "P1,a,b,", *reasons_by_line
    )
    assert [ingest(lake, Feed(PRODUCTS, quarantine=True)) for _ in range(2)] == [5, 0]
    assert_rows(lake.bronze("products").read().select("price"), [(1.5,), (None,)])
    quarantine_df = lake.quarantine("bronze", "products").read()
    assert_rows(quarantine_df.select("line_text", "reason"), reasons_by_line.items())


def test_header_mapping_handles_reordered_and_missing_columns(lake):
    write_landing_file(lake, "products", "a.csv", "price,product_id", "1.5,P1")
    write_landing_file(lake, "products", "b.csv", "product_id,brand", "P2,Acme")
    ingest(lake, Feed(PRODUCTS, by_header=True))
    bronze_df = (
        lake.bronze("products").read().select(*PRODUCTS.columns, "_rescued_data")
    )
    assert_rows(
        bronze_df, [("P1", None, None, 1.5, None), ("P2", None, None, None, "P2,Acme")]
    )


def test_failed_feeds_are_reported_without_blocking_other_feeds(lake):
    write_landing_file(lake, "products", "a.csv", "header", "P1,a,b,1")
    write_landing_file(lake, "orders", "a.xml", "<order/>")
    results = ingest_all(lake, [Feed(CUSTOMERS), Feed(ORDERS, "xml"), Feed(PRODUCTS)])
    expected = [
        ("customers", "failed", 0),
        ("orders", "failed", 0),
        ("products", "success", 1),
    ]
    assert [
        (result.table_name, result.status, result.record_count) for result in results
    ] == expected
    assert_rows(
        lake.audit.read().select("table_name", "status", "record_count"), expected
    )


def test_inferred_schema_is_persisted_and_later_mismatches_are_rescued(lake):
    write_landing_file(
        lake, "stores", "a.csv", "id,opened,floor.area", "1,2020-05-01,80"
    )
    write_landing_file(lake, "stores", "b.csv", "floor.area,id,ID", "92.5,2,x")
    ingest(lake, Feed("stores"))
    write_landing_file(lake, "stores", "c.csv", "id,opened", "three,2021-01-01")
    write_landing_file(lake, "stores", "d.csv", "id,manager", "4,Cy")
    ingest(lake, Feed("stores"))

    expected_types = {
        "id": "int",
        "opened": "date",
        "floor.area": "double",
        "ID": "string",
    }
    inferred_columns_df = get_inferred_columns(lake, "stores")
    assert_rows(
        inferred_columns_df.select("column_name", "inferred_type"),
        expected_types.items(),
    )
    assert_rows(
        lake.bronze("stores")
        .read()
        .select("id", "opened", "`floor.area`", "ID_", "_rescued_data"),
        [
            (1, date(2020, 5, 1), 80.0, None, None),
            (2, None, 92.5, "x", None),
            (None, date(2021, 1, 1), None, None, "three,2021-01-01"),
            (4, None, None, None, "4,Cy"),
        ],
    )


def test_ingests_wide_file_with_inferred_schema(lake):
    column_indices = range(2_500)
    write_landing_file(
        lake,
        "wide",
        "a.csv",
        ",".join(f"n {i}" for i in column_indices),
        ",".join(map(str, column_indices)),
    )
    assert ingest(lake, Feed("wide")) == 1
    assert lake.bronze("wide").read().first()[:2_501] == (*column_indices, None)
