"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmill.lake import Lake
from shopmill.sources.topics import MESSAGE_SCHEMA

BASE_TIME = datetime(2025, 4, 7)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pyarrow.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a JVM-backed DataFrame, so evaluating it does not start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def timestamp_at_hour(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def message(
    offset: int, timestamp: datetime, payload: dict | bytes | None, partition: int = 0
) -> tuple:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return partition, offset, timestamp, value


def publish(lake: Lake, topic: str, messages: Iterable[tuple]) -> None:
    lake.topic(topic).publish(
        create_df(lake.spark, messages, MESSAGE_SCHEMA).coalesce(1)
    )


def write_landing_file(lake: Lake, table: str, filename: str, *lines: str) -> Path:
    path = Path(lake.folder("landing", table), filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of all actions in the ``with`` block."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_id = max((e.executionId() for e in get_recent_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid data so that any job that reads them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"not a table")


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the archive tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
        schema_rows = conn.execute(f"DESCRIBE {sql}").fetchall()
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows(actual, conn.execute(sql).fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(x), round(x, 4)) for x in row if isinstance(x, float)
    ]


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for ``df``, which must already have been collected."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        num_records = metric.get().value() if metric.isDefined() else 0
        return num_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
