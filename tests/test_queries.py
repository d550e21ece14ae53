"""Compare each query with its DuckDB reference SQL on realistic, edge-case and empty archives."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql

MODULES = (
    "transfers",
    "marts",
    "streams",
    "messages",
    "ingestion",
    "dimensions",
    "reports",
    "quality",
    "kpis",
)
ARCHIVES = ("realistic", "odd", "empty")

QUERIES = {
    name: (query, sql)
    for module in MODULES
    for name, query in getmembers(
        import_module(f"shopmill.queries.{module}"), isfunction
    )
    if not name.startswith("_")
    and (
        sql := getattr(
            import_module(f"shopmill.queries.{module}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    shuffling_spark: SparkSession,
    data_root: Path,
    odd_archive: str,
    empty_archive: str,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, as a single small query leaves cores idle."""
    setups = {
        "realistic": (spark, str(data_root / "sf0.001")),
        "odd": (shuffling_spark, odd_archive),
        "empty": (spark, empty_archive),
    }

    def compare(name: str, archive: str) -> None:
        (query, sql), (session, data_dir) = QUERIES[name], setups[archive]
        assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("archive", ARCHIVES)
def test_query_matches_its_sql(comparisons, archive, name):
    comparisons[name, archive].result()
