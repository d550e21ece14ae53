"""Exact substring deduplication across a corpus.

A *window* is a substring of ``min_length`` bytes. Duplicate windows are found with a suffix array
built per block. Windows are partitioned by anchor, so identical ones land in the same block:

1. Count anchors across the corpus to find each document's repeated anchors. Windows with a unique
   anchor have no duplicates, so they are first occurrences and their bytes need no further work.
2. Extract the remaining runs of windows as *fragments* and deduplicate them, keeping the earliest.
3. Handle skew: at the boundary of a common passage, one anchor can have too many fragments for a
   block. Rerun steps 1 and 2 on those with each window as its own anchor, which cannot be skewed.
4. In each block, group identical windows by interval expansion on the Burrows-Wheeler transform.
   The earliest window of each group is its first occurrence.

Every window that is not a first occurrence is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm import bwt
from shopmill.llm.anchors import MAX_WINDOW, find_anchor_runs
from shopmill.llm.arrays import (
    TextBatch,
    run_start_mask,
    build_list_array,
    concat_ranges,
    run_offsets,
)
from shopmill.llm.expressions import remove_spans, let, span, unique_column_name
from shopmill.llm.tasks import Columns, map_batches, text_slices, rebatch_by_key
from shopmill.session import ScratchTables, shuffle_partitions

MIN_LENGTH = 100
BLOCK_BYTES = 2**19

_ANCHOR_LENGTH_RATIO = 0.4
_SCAN_BYTES = 2**23
_ANCHORS_PER_COUNT_BUCKET = 2**19
_COUNT_BUCKETS_PER_TASK = 4
_ANCHORS_PER_KEY_BUCKET = 2**22
_MIN_KEY_BUCKETS = 2**10
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<i4"), ("key", "<i8"), ("repeated", "?")])
_REPEATED_ANCHOR_DTYPE = np.dtype([("anchor", "<i4"), ("key", "<i8")])

_DOCUMENT_KEYS = ["position", "text_key"]
_CORPUS_ORDER = [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
_WINDOW_RUN_SCHEMA = "position long, text_key long, start int, windows int"


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    block_bytes: int = BLOCK_BYTES,
    into: str = "repeated_spans",
) -> DataFrame:
    """Add a column of the maximal byte spans covered by windows that also occur earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Windows may overlap
    but never cross documents. A null or short text has no spans. Rows with a null id sort last,
    and rows that share an id are ordered by a hash of their text. Rows with the same id and text
    count as one document and get the same spans. ``block_bytes`` sizes the suffix arrays and has
    no effect on the result.
    """
    if not 1 <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must be from 1 to {MAX_WINDOW}.")
    if block_bytes > bwt.MAX_BLOCK_BYTES:
        raise ValueError(f"block_bytes must be at most {bwt.MAX_BLOCK_BYTES}.")
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    text_key = F.xxhash64("doc_id", "text")
    num_windows = F.greatest(F.octet_length("text") - min_length + 1, F.lit(0))
    texts = docs.select(
        position.alias("position"),
        text_key.alias("text_key"),
        F.lit(0).alias("start"),
        num_windows.alias("windows"),
        F.col("text").alias("data"),
    )
    with ScratchTables(docs.sparkSession) as scratch:
        first_runs = _find_first_occurrence_runs(
            scratch, texts.where("windows > 0"), min_length, block_bytes
        )
        starts = F.collect_set("start")
        stops = F.collect_set(F.col("start") + F.col("windows"))
        run_bounds = first_runs.groupBy(*_DOCUMENT_KEYS).agg(
            F.array_except(starts, stops).alias("starts"),
            F.array_except(stops, starts).alias("stops"),
        )
        run_bounds = scratch.keep(scratch.store(run_bounds))

    temp_name = unique_column_name(docs, f"{into}_found")
    bounds_col = F.col(temp_name)
    joined = docs.join(
        run_bounds.select(F.struct("*").alias(temp_name)),
        (bounds_col["position"] == position) & (bounds_col["text_key"] == text_key),
        "left",
    )
    return joined.withColumn(
        into, _repeated_spans(bounds_col, num_windows, min_length)
    ).drop(temp_name)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``. Rows left empty are kept."""
    spans_name = unique_column_name(docs, "spans")
    return remove_spans(find_repeats(docs, min_length, into=spans_name), spans_name)


def _find_first_occurrence_runs(
    scratch: ScratchTables, texts: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence in the corpus."""
    unique_runs, fragments = _split_by_anchor_frequency(
        scratch, texts, window, max(1, round(window * _ANCHOR_LENGTH_RATIO))
    )
    fragments = scratch.store(fragments)
    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum(F.col("windows") + window - 1).alias("size")
    )
    skewed_anchors = scratch.store(
        anchor_sizes.where(F.col("size") > block_bytes // 4).select("anchor")
    )
    if not skewed_anchors.isEmpty():
        skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi").select(
            *texts.columns
        )
        extra_unique_runs, single_windows = _split_by_anchor_frequency(
            scratch, scratch.store(skewed_fragments), window, window
        )
        unique_runs = unique_runs.union(extra_unique_runs)
        fragments = fragments.join(skewed_anchors, "anchor", "left_anti").unionByName(
            single_windows
        )
    partitioned = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return unique_runs.union(
        map_batches(
            partitioned,
            _WINDOW_RUN_SCHEMA,
            partial(_find_first_runs_in_blocks, window, block_bytes),
        )
    )


def _split_by_anchor_frequency(
    scratch: ScratchTables, texts: DataFrame, window: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the window runs with a unique anchor, and the deduplicated fragments of the rest."""
    keyed = texts.withColumn("key", F.xxhash64("text_key", "start"))
    annotated = keyed.join(
        scratch.store(_find_repeated_anchors(keyed, window, anchor_length)),
        "key",
        "left",
    )
    annotated = annotated.drop("key").withColumn(
        "data", F.when(F.isnotnull("repeated"), F.col("data"))
    )
    schema = f"{_WINDOW_RUN_SCHEMA}, anchor long, data binary"
    runs = scratch.store(
        map_batches(
            annotated, schema, partial(_extract_fragments, window, anchor_length)
        )
    )
    fragments = (
        runs.where(F.isnotnull("anchor"))
        .groupBy("anchor", "data")
        .agg(F.min(F.struct(*_DOCUMENT_KEYS, "start", "windows")).alias("earliest"))
        .select("earliest.*", "anchor", "data")
    )
    return runs.where(F.isnull("anchor")).drop("anchor", "data"), fragments


def _find_repeated_anchors(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return, for each ``key``, the low 32 bits of its text's anchors that occur more than once.

    Hash collisions only add fragments, whose windows later resolve to first occurrences.
    A text has anchors in many buckets, so emitting one row per text from each block of buckets
    would shuffle texts x blocks rows. Instead, results are packed by ``route``, a key bucket
    shared by many texts.
    """
    estimated_anchors = (
        2
        * (texts.agg(F.sum("windows")).first()[0] or 0)
        // (window - anchor_length + 2)
    )
    buckets = max(
        estimated_anchors // _ANCHORS_PER_COUNT_BUCKET,
        shuffle_partitions(texts.sparkSession) * _COUNT_BUCKETS_PER_TASK,
    )
    # An occurrence's bucket depends on its slice, so task retries need a deterministic row order.
    occurrences = map_batches(
        texts.select("key", "data").sortWithinPartitions("key"),
        "bucket int, sightings binary",
        partial(_bucket_anchor_occurrences, window, anchor_length, buckets),
    )
    repeated_anchors = map_batches(
        occurrences.repartition("bucket").sortWithinPartitions("bucket"),
        "route int, answers binary",
        partial(
            _emit_repeated_anchors,
            max(estimated_anchors // _ANCHORS_PER_KEY_BUCKET, _MIN_KEY_BUCKETS),
        ),
    )
    return map_batches(
        repeated_anchors.repartition("route").sortWithinPartitions("route"),
        "key long, repeated array<int>",
        _group_anchors_by_key,
    )


def _bucket_anchor_occurrences(
    window: int, anchor_length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack the anchor occurrences in each slice of texts into one row per bucket.

    Only an anchor's first occurrence in a slice goes to that anchor's bucket. The rest are
    already known to be repeated, and are spread across all buckets to avoid skew.
    """
    slice_bytes = min(_SCAN_BYTES, 2**19 * (window - anchor_length + 1))
    for batch in batches:
        for row_slice in text_slices(batch["data"], slice_bytes):
            runs = find_anchor_runs(
                TextBatch.of(batch["data"][row_slice]), window, anchor_length
            )
            order = np.argsort(runs.anchor, kind="stable")
            anchors = runs.anchor[order]
            keys = batch["key"][row_slice].to_numpy()[runs.owner[order]]
            occurrences = np.rec.fromarrays(
                [anchors, keys, _duplicate_mask(anchors)], _OCCURRENCE_DTYPE
            )
            bucket_ids = (
                np.where(run_start_mask(anchors), anchors >> 32, keys) % buckets
            )
            distinct_indices = np.flatnonzero(run_start_mask(anchors, keys))
            order = distinct_indices[np.argsort(bucket_ids[distinct_indices])]
            yield _pack_records(bucket_ids[order], occurrences.take(order))


def _emit_repeated_anchors(
    key_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack the occurrences of repeated anchors in each block into one row per key bucket."""
    for block in rebatch_by_key(batches, "bucket", "sightings", _SCAN_BYTES // 2):
        occurrences = TextBatch.of(block["sightings"]).data.view(_OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["anchor"])
        is_repeated = occurrences["repeated"].copy()
        is_repeated[order[_duplicate_mask(occurrences["anchor"][order])]] = True
        keys = occurrences["key"][is_repeated]
        anchors = occurrences["anchor"][is_repeated]
        bucket_ids = keys % key_buckets
        order = np.lexsort((keys, bucket_ids))
        yield _pack_records(
            bucket_ids[order],
            np.rec.fromarrays([anchors[order], keys[order]], _REPEATED_ANCHOR_DTYPE),
        )


def _group_anchors_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Collect distinct anchors into one row per key. All of a key's records share a key bucket."""
    for block in rebatch_by_key(batches, "route", "answers", _SCAN_BYTES // 2):
        records = TextBatch.of(block["answers"]).data.view(_REPEATED_ANCHOR_DTYPE)
        keys, anchors = records["key"], records["anchor"]
        order = np.lexsort((anchors, keys))
        order = order[run_start_mask(keys[order], anchors[order])]
        keys, parent_indices = np.unique(keys[order], return_inverse=True)
        yield keys, build_list_array(
            parent_indices, len(keys), pa.array(anchors[order])
        )


def _pack_records(group_ids: np.ndarray, records: np.ndarray) -> Columns:
    """Serialize ``records`` into one binary row per run of equal ``group_ids``."""
    bounds = run_offsets(group_ids)
    data = np.frombuffer(records.tobytes(), np.uint8)
    return group_ids[bounds[:-1]], TextBatch(data, bounds * records.itemsize).to_arrow()


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def _extract_fragments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield runs with a ``repeated`` anchor as fragments, and the rest with null anchor and data."""
    # Fragments overlap more when an anchor has fewer possible positions in its window.
    slice_bytes = _SCAN_BYTES * min(8, window - anchor_length + 1) // max(window, 64)
    for batch in batches:
        for row_slice in text_slices(batch["data"], slice_bytes):
            chunk = batch[row_slice].sort_by(_CORPUS_ORDER)
            texts = TextBatch.of(chunk["data"])
            repeated_anchors = chunk["repeated"].flatten().to_numpy()
            runs = find_anchor_runs(texts, window, anchor_length).joined()
            runs = runs.where(np.isin(runs.anchor.astype(np.int32), repeated_anchors))
            row_indices, starts, counts = runs.gaps(chunk["windows"].to_numpy())
            yield *_to_corpus_positions(chunk, row_indices, starts), counts, *[
                [None] * len(counts)
            ] * 2

            starts = texts.offsets[runs.owner] + runs.start
            fragments = (
                texts.excerpts(starts, runs.windows + window - 1)
                .to_arrow()
                .dictionary_encode()
            )
            runs = runs.where(
                np.unique(fragments.indices.to_numpy(), return_index=True)[1]
            )
            yield *_to_corpus_positions(
                chunk, runs.owner, runs.start
            ), runs.windows, runs.anchor, fragments.dictionary


def _to_corpus_positions(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> Columns:
    """Convert row-relative offsets to corpus positions."""
    position, text_key, row_start = (
        batch[name].to_numpy()[row_indices] for name in (*_DOCUMENT_KEYS, "start")
    )
    return position, text_key, row_start + starts


def _find_first_runs_in_blocks(
    window: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Apply the BWT to each block of fragments and yield its runs of first-occurrence windows."""
    for block in rebatch_by_key(batches, "anchor", "data", block_bytes):
        block = block.sort_by(_CORPUS_ORDER)
        texts = TextBatch.of(block["data"])
        starts = concat_ranges(texts.offsets[:-1], block["windows"].to_numpy())
        first_starts = bwt.find_first_occurrences(texts.data, starts, window)
        row_indices = texts.owners(first_starts)
        bounds = run_offsets(row_indices, first_starts - np.arange(len(first_starts)))
        row_indices = row_indices[bounds[:-1]]
        first_starts = first_starts[bounds[:-1]]
        yield *_to_corpus_positions(
            block, row_indices, first_starts - texts.offsets[row_indices]
        ), np.diff(bounds)


def _repeated_spans(
    first_run_bounds: Column, num_windows: Column, window: int
) -> Column:
    """Return the byte spans covered by the windows outside a text's first-occurrence runs."""

    def merge_runs(starts: Column, stops: Column) -> Column:
        # Runs of repeated windows that are less than a window apart merge into one byte span.
        def has_gap(stop: Column, start: Column) -> Column:
            return F.coalesce(start - stop >= window, F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda start, i: has_gap(F.get(stops, i - 1), start)),
            F.filter(stops, lambda stop, i: has_gap(stop, F.get(starts, i + 1))),
            lambda start, stop: span(start, stop + window - 1),
        )

    empty_array = F.array().cast("array<int>")
    candidate_starts = F.array_append(
        F.coalesce(first_run_bounds["stops"], empty_array), 0
    )
    candidate_stops = F.array_append(
        F.coalesce(first_run_bounds["starts"], empty_array), num_windows
    )
    starts = F.sort_array(F.array_except(candidate_starts, candidate_stops))
    stops = F.sort_array(F.array_except(candidate_stops, candidate_starts))
    return let(
        starts, lambda sorted_starts: let(stops, partial(merge_runs, sorted_starts))
    )
