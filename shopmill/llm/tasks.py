"""Helpers for running vectorized code on the executors, over Arrow batches of a bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmill.llm.arrays import TextBatch, lengths_to_offsets, run_offsets, chunk_slices
from shopmill.llm.expressions import unique_column_name, with_struct_fields
from shopmill.operators.decoding import evaluate_once
from shopmill.session import create_scratch_folder, resolve_settings
from shopmill.sources import files

Columns = Sequence[np.ndarray | pa.Array | list]

# Spark's default 64 MB batches leave hundreds of megabytes of off-heap buffers on each executor.
BATCH_BYTES = 2**22
SLICE_BYTES = 2**19
# Added to each row's text size, which bounds the number of rows in a slice.
_ROW_OVERHEAD_BYTES = 128

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def with_text_struct(
    docs: DataFrame,
    name: str,
    schema: str,
    compute: Callable[[TextBatch], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the struct column ``name``. ``compute`` maps a slice of texts to one column per field."""
    arrow_schema = _arrow_schema(schema)

    def compute_struct(column: pa.Array) -> pa.Array:
        results = [
            _batch(
                compute(TextBatch.of(column[row_slice])), arrow_schema
            ).to_struct_array()
            for row_slice in text_slices(column, slice_bytes)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    _configure_session(docs.sparkSession)
    # Spark fails if it inlines a lambda expression into the argument of a Python UDF.
    evaluated = evaluate_once(docs, "text", F.col("text"))
    return evaluated.withColumn(name, F.arrow_udf(compute_struct, schema)("text"))


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[TextBatch], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``text``. No other column leaves the JVM."""
    temp_name = unique_column_name(docs, "result")
    return with_struct_fields(
        with_text_struct(docs, temp_name, schema, compute, slice_bytes),
        F.col(temp_name),
    ).drop(temp_name)


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = _arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch(columns, arrow_schema) for columns in compute(batches))

    _configure_session(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def text_slices(column: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return chunk_slices(_byte_offsets(column), slice_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_column: str,
    payload_column: str,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_column`` into blocks that never split a group.

    A block has at most ``block_bytes`` in ``payload_column``, unless it holds a single group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(combined[key_column].to_numpy())
        blocks = [
            combined[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]
            for group_slice in chunk_slices(
                _byte_offsets(combined[payload_column])[group_offsets], block_bytes
            )
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless the user has set one, and distribute this library.

    The setting is not restored afterwards, because plans are evaluated lazily.
    """
    defaults = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    for key, value in resolve_settings(spark, defaults).items():
        spark.conf.set(key, value)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/{package_dir.name}-sources.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _byte_offsets(column: pa.Array) -> np.ndarray:
    return lengths_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
