"""Test file format migration of silver tables and subsequent loads on synthetic data."""

from __future__ import annotations

import pytest

from shopmill import cli
from shopmill.jobs.migration import migrate
from shopmill.jobs.refresh import refresh
from shopmill.jobs.silver import FactLoad
from shopmill.lake import Lake
from shopmill.operators.controls import CopyMismatchError, verify_copy
from shopmill.queries.messages import crash_before_commit
from shopmill.sources import catalog
from shopmill.tables import CUSTOMERS, TRANSACTIONS
from tests.support import assert_rows, get_parquet_mtimes, create_df
from tests.test_gold import publish_transaction
from tests.test_silver import land_and_load_dimension

SOURCE_TABLES = [CUSTOMERS, TRANSACTIONS]


@pytest.fixture
def loaded(lake):
    land_and_load_dimension(lake, CUSTOMERS, 1, "C1,Ann,,2025-01-01")
    publish_transaction(lake, 0, "2025-03-31", 1.5)
    FactLoad(lake, TRANSACTIONS).run()
    return lake


def stored(lake):
    """Return the file extensions and row count of each table, read through the catalog."""
    dfs = [
        lake.spark.table(lake.table_name("silver", table.name))
        for table in SOURCE_TABLES
    ]
    return [
        ({path.rpartition(".")[2] for path in df.inputFiles()}, df.count())
        for df in dfs
    ]


@pytest.mark.parametrize(
    "copied",
    [
        [("a", None), ("b", "")],
        [("a", None), ("b", ""), ("b", "")],
        [("a", None), (None, "a"), ("b", "")],
        [("a", None), ("a", None), ("b", None)],
    ],
)
def test_verify_copy_rejects_mismatched_duplicates_or_nulls(spark, copied):
    rows = [("a", None), ("a", None), ("b", "")]
    schema = "x string, y string"
    source_df = create_df(spark, rows, schema)
    assert verify_copy(source_df, create_df(spark, reversed(rows), schema)) == 3
    with pytest.raises(CopyMismatchError):
        verify_copy(source_df, create_df(spark, copied, schema))


def test_loads_resume_in_new_format_and_replay_crashed_batch_idempotently(
    loaded, tmp_path
):
    assert refresh(loaded, TRANSACTIONS).succeeded
    publish_transaction(loaded, 1, "2025-04-01", 2.0)
    crash_before_commit(FactLoad(loaded, TRANSACTIONS).job)
    original_mtimes = get_parquet_mtimes(loaded.folder("silver", ""))
    root = str(tmp_path / "lake")
    command = ["migrate", "customers", "transactions", "--to", "orc"]
    assert cli.main(["--root", root, "--name", loaded.name, *command]) == 0
    assert stored(loaded) == [({"orc"}, 1), ({"orc"}, 2)]

    orc_files = set(tmp_path.rglob("*.orc"))
    assert [
        result.record_count for result in migrate(loaded, SOURCE_TABLES, "ORC")
    ] == [1, 2]
    assert set(tmp_path.rglob("*.orc")) == orc_files

    reopened = Lake(loaded.spark, root, f"{loaded.name}_later")
    publish_transaction(reopened, 2, "2025-04-02", 3.0)
    assert FactLoad(reopened, TRANSACTIONS).run().succeeded
    assert land_and_load_dimension(reopened, CUSTOMERS, 2, "C2,Bo,,").succeeded
    assert stored(reopened) == [({"orc"}, 2), ({"orc"}, 3)]
    assert get_parquet_mtimes(loaded.folder("silver", "")) == original_mtimes
    assert refresh(reopened, TRANSACTIONS).succeeded
    assert_rows(
        reopened.mart("monthly_revenue_trend").read(), [(3.0, 2025, 3), (10.0, 2025, 4)]
    )


def test_lossy_format_is_audited_as_failed_and_leaves_catalog_unchanged(loaded):
    assert not any(
        result.succeeded for result in migrate(loaded, SOURCE_TABLES, "json")
    )
    assert loaded.audit.read().where("status = 'failed'").count() == 2
    assert stored(loaded) == [({"parquet"}, 1)] * 2


def test_failed_table_registration_rolls_back_and_succeeds_on_retry(
    loaded, monkeypatch
):
    def raise_unavailable(*args, **kwargs):
        raise OSError("The catalog is unavailable.")

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "register_table", raise_unavailable)
        assert not any(
            result.succeeded for result in migrate(loaded, SOURCE_TABLES, "orc")
        )
    assert stored(loaded) == [({"parquet"}, 1)] * 2
    assert all(result.succeeded for result in migrate(loaded, SOURCE_TABLES, "orc"))
    assert stored(loaded) == [({"orc"}, 1)] * 2
