"""Tests for Parquet-backed tables: idempotency, failure handling and schema evolution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.lake import Lake
from shopmill.session import (
    ScratchTables,
    materialize,
    scoped_settings,
    get_shared_folder,
)
from shopmill.sources.files import Journal, remove_temporary_folder
from shopmill.sources.upserts import UpsertTable
from tests.support import assert_rows, get_parquet_mtimes, create_df


def test_journal_returns_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "notes"))
    for number in range(1, 10):
        journal.add({"square": number**2}, after=journal.latest())
        assert journal.latest() == {"square": number**2, "number": number}
    with pytest.raises(FileExistsError):
        journal.add({}, after={"number": 8})


def test_failed_replace_preserves_previous_snapshot(spark, lake):
    table = lake.snapshots("silver", "numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id")
        )
    assert_rows(table.read(), [(0,), (1,), (2,)])

    previous_location = table.location()
    table.replace(table.read().where("id > 0"))
    assert_rows(table.read(), [(1,), (2,)])
    assert table.superseded() == [previous_location]


def test_snapshot_update_is_idempotent_per_batch(spark, lake):
    table = lake.snapshots("gold", "totals")
    single_row_df = spark.range(1)
    for batch_id in ("a", "a", "b"):
        table.update(lambda df: df.union(single_row_df), single_row_df.schema, batch_id)
    assert table.read().count() == 2


def test_external_files_are_not_modified_or_marked_superseded(spark, lake, tmp_path):
    external_path = str(tmp_path / "existing")
    spark.range(4).write.parquet(external_path)
    mtimes_before = get_parquet_mtimes(external_path)
    table = lake.dimension("numbers")
    table.adopt(external_path)
    table.replace(table.read().where("id = 3"))
    assert_rows(table.read(), [(3,)])
    assert (
        get_parquet_mtimes(external_path) == mtimes_before and table.superseded() == []
    )


def test_batch_table_writes_are_idempotent_and_schema_evolution_is_additive(
    spark, lake
):
    table = lake.facts("events")
    table.declare(StructType.fromDDL("id long"))
    assert table.read().isEmpty()
    assert [table.write(spark.range(2), "first") for _ in range(2)] == [2, 2]
    mtimes_before = get_parquet_mtimes(table.path)

    table.declare(StructType.fromDDL("note string, id long"))
    table.write(create_df(spark, [("new", 2)], "note string, id long"), "second")
    for df in (table.read(), spark.table(table.name)):
        assert_rows(df, [(0, None), (1, None), (2, "new")])
    assert mtimes_before.items() <= get_parquet_mtimes(table.path).items()
    assert_rows(table.read_without("first"), table.read_batch("second").collect())
    with pytest.raises(ValueError, match="stored as bigint"):
        table.declare(StructType.fromDDL("id string"))


@pytest.mark.parametrize("compact_after", [1, 2, 100])
def test_upsert_keeps_highest_version_across_replays_and_compaction(
    lake, compact_after
):
    schema = StructType.fromDDL("key string, version int")
    table_path = lake.folder("silver", "keyed")
    table = UpsertTable(
        lake.spark, table_path, schema, ["key"], ["version"], compact_after
    )
    batches = [[("a", 1), ("b", 1)], [("a", 5), ("c", 1)], [("a", 3), ("b", 2)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_df(lake.spark, rows, schema),
                str(batch_id),
                F.col("version") == 1,
            )
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 1)])


def test_mart_replace_overwrites_all_partitions_and_rejects_empty_partition_values(
    spark, lake
):
    mart = lake.mart("by_status")
    schema = "total int, status string"
    mart.replace(create_df(spark, [(1, "old"), (2, None)], schema), ["status"])
    assert (
        mart.replace(create_df(spark, [(3, "a/b"), (4, None)], schema), ["status"]) == 2
    )
    assert_rows(mart.read(), [(3, "a/b"), (4, None)])
    with pytest.raises(PySparkException, match="empty status"):
        mart.replace(create_df(spark, [(5, "")], schema), ["status"])


@pytest.mark.parametrize("partition_by", [[], ["parity"]])
def test_failed_mart_replace_preserves_existing_rows(spark, lake, partition_by):
    mart = lake.mart("numbers")
    failing_expr = "if(id < 8, id, raise_error('broken')) AS id"
    mart.replace(spark.range(3).selectExpr("id", "id % 2 AS parity"), partition_by)
    with pytest.raises(PySparkException):
        mart.replace(
            spark.range(0, 9, 1, 2).selectExpr(failing_expr, "id % 2 AS parity"),
            partition_by,
        )
    assert_rows(spark.table(mart.name), [(0, 0), (1, 1), (2, 0)])

    mart.replace(mart.read().where("id = 1"), partition_by)
    assert_rows(spark.table(mart.name), [(1, 1)])
    assert len(mart.superseded()) == 1


@pytest.mark.parametrize("partition_by", [[], ["parity"]])
def test_registered_table_matches_source_files(spark, lake, tmp_path, partition_by):
    source_path = str(tmp_path / "it's here")
    numbers_df = spark.range(5).selectExpr("id", "id % 2 AS parity")
    numbers_df.write.partitionBy(*partition_by).parquet(source_path)
    mtimes_before = get_parquet_mtimes(source_path)
    [table_name] = {lake.register("bronze", "numbers", source_path) for _ in range(2)}
    assert_rows(
        spark.sql(f"SELECT * FROM {table_name}"),
        spark.read.parquet(source_path).collect(),
    )
    assert get_parquet_mtimes(source_path) == mtimes_before


def test_lake_cannot_overwrite_mart_of_another_lake_with_same_name(
    spark, lake, tmp_path
):
    lake.mart("numbers").replace(spark.range(1))
    same_name_lake = Lake(spark, str(tmp_path / "elsewhere"), lake.name)
    with pytest.raises(ValueError, match="already stands for"):
        same_name_lake.mart("numbers").replace(spark.range(5))
    assert_rows(lake.mart("numbers").read(), [(0,)])


def test_lake_accepts_zone_path_overrides_and_rejects_unknown_zones(spark):
    lake = Lake(spark, "/lake/", zones={"landing": "/drop"})
    assert [lake.folder(zone, "x") for zone in ("landing", "gold")] == [
        "/drop/x",
        "/lake/gold/x",
    ]
    with pytest.raises(ValueError, match="platinum"):
        Lake(spark, "/lake", zones={"platinum": "/p"})


def test_materialize_writes_to_shared_folder(spark):
    [output_file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert Path(output_file.removeprefix("file:")).is_relative_to(shared_folder)


def test_materialized_result_survives_shuffle_output_and_cache_loss(spark):
    nondeterministic_expr = "java_method('java.util.UUID', 'randomUUID') AS id"
    df = materialize(spark.range(50).repartition(4).selectExpr(nondeterministic_expr))
    rows_before = df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert_rows(df.select("*"), rows_before)


def test_scratch_tables_are_deleted_on_release_or_exit_unless_kept(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with ScratchTables(spark) as scratch:
        released_df, temporary_df, result_df = (
            scratch.store(spark.range(count)) for count in (1, 2, 3)
        )
        scratch.release(released_df)
        scratch.keep(result_df)
        assert not exists_on_disk(released_df) and exists_on_disk(temporary_df)
    assert not exists_on_disk(temporary_df) and result_df.count() == 3


def test_remove_temporary_folder_rejects_unmanaged_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="not a temporary folder"):
        remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scoped_settings_restores_conf_after_error(spark):
    conf_before = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == conf_before
