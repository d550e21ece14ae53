"""Detect and remove benchmark passages that have leaked into training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item's *windows* are its runs of ``ngram`` words; a shorter item is a single window. Window hashes
are broadcast, documents are scanned without a shuffle, and each hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    run_start_mask,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from shopmill.llm.expressions import (
    remove_spans,
    let,
    span,
    total,
    unique_column_name,
    with_struct_fields,
)
from shopmill.llm.tasks import Columns, with_text_struct
from shopmill.llm.words import ALPHANUMERIC_OR_NOT_ASCII, WordSpans
from shopmill.session import ScratchTables

NGRAM_SIZE = 10
# Maximum bytes of benchmark text per broadcast; its windows take about ten times as much memory.
BROADCAST_TEXT_BYTES = 2**23

_BYTES_PER_ITEM = 32
_SLOTS_PER_WINDOW = 16
_HIT_FIELDS = ["first_word", "stop_word", "start", "stop"]
_HITS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _HIT_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram: int = NGRAM_SIZE,
    *,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words in any matched window), ``hit_spans`` (the byte range of each
    run of matched words), ``item_ids`` (sorted, distinct) and ``contaminated``. Null text has no
    words. Items without words never match; items with a null id can match but are not listed.
    A benchmark over ``broadcast_bytes`` takes one scan per partition, with the same result.
    """

    def build_report(result: Column) -> Column:
        lengths = F.transform(result.hits, lambda hit: hit.stop_word - hit.first_word)
        return F.struct(
            result.n_words.alias("n_words"),
            total(lengths).alias("n_hit"),
            _hit_spans(result).alias("hit_spans"),
            F.sort_array(F.array_distinct(F.array_compact(result.item_ids))).alias(
                "item_ids"
            ),
            (F.size(result.hits) > 0).alias("contaminated"),
        )

    scanned, scan_col = _scan(docs, benchmark, ngram, broadcast_bytes)
    return with_struct_fields(scanned, let(F.col(scan_col), build_report)).drop(
        scan_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the others unchanged."""
    scanned, scan_col = _scan(docs, benchmark, ngram, BROADCAST_TEXT_BYTES)
    return scanned.where(F.size(F.col(scan_col).hits) == 0).drop(scan_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM_SIZE
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, keeping every row."""
    scanned, scan_col = _scan(docs, benchmark, ngram, BROADCAST_TEXT_BYTES)
    return remove_spans(
        scanned.withColumn(scan_col, _hit_spans(F.col(scan_col))), scan_col
    )


@dataclass(frozen=True)
class WindowSet:
    """An index of the distinct windows in a set of benchmark items, sorted by hash.

    Window ``i`` is the ``lengths[i]`` entries of ``words`` from ``starts[i]``, each an index into
    ``vocabulary``. It occurs in the items ``items[item_offsets[i]:item_offsets[i + 1]]``.
    ``slots`` is a bitmap of hash prefixes that rejects most non-matching hashes in one lookup.
    """

    hashes: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: frozenset[int]
    words: np.ndarray
    vocabulary: pa.Array
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: TextBatch, ngram: int) -> WindowSet:
        words = WordSpans.of(texts, ALPHANUMERIC_OR_NOT_ASCII)
        encoded = words.spellings(np.arange(len(words))).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        counts = np.maximum(words.counts - ngram + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        items = np.repeat(np.arange(len(texts)), counts)
        lengths = np.minimum(words.counts, ngram)[items]

        # Two windows share an n-gram id if and only if they have the same word sequence.
        hashes = np.zeros(len(starts), np.uint64)
        ngram_ids = np.zeros(len(starts), np.int64)
        for length, ngram_hashes in _rolling_hashes(words, ngram):
            hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
            word = np.where(
                lengths >= length, word_ids.take(starts + length - 1, mode="clip"), -1
            )
            ngram_ids = np.unique(
                ngram_ids * (len(word_ids) + 1) + word, return_inverse=True
            )[1]
        order = np.lexsort((items, ngram_ids, hashes))
        order = order[run_start_mask(ngram_ids[order], items[order])]
        item_offsets = run_offsets(ngram_ids[order])
        unique_indices = order[item_offsets[:-1]]

        slots = np.zeros(
            2 << (len(unique_indices) * _SLOTS_PER_WINDOW).bit_length(), bool
        )
        slots[_slot(hashes, slots)] = True
        return cls(
            hashes=hashes[unique_indices],
            slots=slots,
            starts=starts[unique_indices].astype(np.int32),
            lengths=lengths[unique_indices].astype(np.int32),
            distinct_lengths=frozenset(np.unique(lengths).tolist()),
            words=word_ids,
            vocabulary=encoded.dictionary,
            item_offsets=item_offsets.astype(np.int32),
            items=items[order].astype(np.int32),
            item_ids=item_ids,
        )

    def scan(self, texts: TextBatch) -> Columns:
        """Return each text's word count, runs of matched words and matched item ids."""
        words = WordSpans.of(texts, ALPHANUMERIC_OR_NOT_ASCII)
        positions, windows = self._verified(words, *self._look_up(words))
        rows = words.owners(positions)

        max_stop = np.maximum.accumulate(positions + self.lengths[windows])
        is_start = run_start_mask(rows) | (positions > np.roll(max_stop, 1))
        starts = positions[is_start]
        stops = max_stop[np.roll(is_start, -1)]
        hit_rows = rows[is_start]
        fields = (
            starts - words.offsets[hit_rows],
            stops - words.offsets[hit_rows],
            words.starts[starts] - texts.offsets[hit_rows],
            words.stops[stops - 1] - texts.offsets[hit_rows],
        )
        hits = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], _HIT_FIELDS
        )
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        items = [
            self._items_of(windows[a:b]) if a < b else rows[:0]
            for a, b in pairwise(bounds)
        ]
        item_ids = pa.ListArray.from_arrays(
            lengths_to_offsets([len(row_items) for row_items in items]).astype(
                np.int32
            ),
            self.item_ids.take(np.concatenate(items)),
        )
        return words.counts, build_list_array(hit_rows, len(texts), hits), item_ids

    def _look_up(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted word positions and window indices for the hash matches within each text."""
        candidates = [np.empty((2, 0), np.int64)]
        for length, ngram_hashes in _rolling_hashes(
            words, max(self.distinct_lengths, default=0)
        ):
            if length in self.distinct_lengths:
                positions = np.flatnonzero(self.slots[_slot(ngram_hashes, self.slots)])
                starts = np.searchsorted(self.hashes, ngram_hashes[positions])
                counts = (
                    np.searchsorted(self.hashes, ngram_hashes[positions], "right")
                    - starts
                )
                positions = np.repeat(positions, counts)
                windows = concat_ranges(starts, counts)
                is_valid = (
                    positions + length <= words.offsets[words.owners(positions) + 1]
                )
                is_valid &= self.lengths[windows] == length
                candidates.append(np.stack((positions[is_valid], windows[is_valid])))
        positions, windows = np.concatenate(candidates, axis=1)
        order = np.argsort(positions)
        return positions[order], windows[order]

    def _verified(
        self, words: WordSpans, positions: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(positions):
            return positions, windows
        lengths = self.lengths[windows]
        expected = self.vocabulary.take(
            self.words[concat_ranges(self.starts[windows], lengths)]
        )
        distinct, inverse = np.unique(
            concat_ranges(positions, lengths), return_inverse=True
        )
        is_equal = pc.equal(words.spellings(distinct).take(inverse), expected)
        is_equal = is_equal.to_numpy(zero_copy_only=False)
        is_match = np.logical_and.reduceat(is_equal, lengths_to_offsets(lengths)[:-1])
        return positions[is_match], windows[is_match]

    def _items_of(self, windows: np.ndarray) -> np.ndarray:
        windows = np.unique(windows)
        starts = self.item_offsets[windows]
        return np.unique(
            self.items[concat_ranges(starts, self.item_offsets[windows + 1] - starts)]
        )


def _rolling_hashes(
    words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length from 1 to ``max_length`` with its hash at every start position."""
    hashes = words.hashes()
    ngram_hashes = np.zeros(len(hashes) + 1, np.uint64)
    for length in range(1, max_length + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[length - 1 :]
        yield length, ngram_hashes


def _slot(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(slots).bit_length())).view(np.int64)


def _scan(
    docs: DataFrame, benchmark: DataFrame, ngram: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of ``WindowSet.scan`` results, and the column's name."""
    if ngram < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    scan_col = unique_column_name(docs, "found")
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    id_type = items.schema[0].dataType.simpleString()
    schema = f"n_words long, hits {_HITS_SCHEMA}, item_ids array<{id_type}>"

    def scan_against(partition: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
        item_ids, texts = (
            column.combine_chunks() for column in partition.toArrow().columns
        )
        windows = spark.sparkContext.broadcast(
            WindowSet.of(item_ids, TextBatch.of(texts), ngram)
        )
        return with_text_struct(
            df, output_col, schema, lambda batch: windows.value.scan(batch)
        )

    first_partition, *remaining_partitions = _partition_items(items, broadcast_bytes)
    scanned = scan_against(first_partition, docs, scan_col)
    if not remaining_partitions:
        return scanned, scan_col
    with ScratchTables(spark) as scratch:
        scanned, tmp_col = scratch.store(scanned), unique_column_name(scanned, scan_col)
        merged = _merge_scan_results(F.col(scan_col), F.col(tmp_col))
        for partition in remaining_partitions:
            rescanned = (
                scan_against(partition, scanned, tmp_col)
                .withColumn(scan_col, merged)
                .drop(tmp_col)
            )
            previous, scanned = scanned, scratch.store(rescanned)
            scratch.release(previous)
        return scratch.keep(scanned), scan_col


def _partition_items(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items until each partition, minus its largest item, fits in ``max_bytes``."""
    size = F.octet_length("text") + _BYTES_PER_ITEM
    n_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
        sizes = items.groupBy(partition_id).agg(F.sum(size) - F.max(size)).collect()
        if all(partition_bytes <= max_bytes for _, partition_bytes in sizes):
            return [items.where(partition_id == index) for index, _ in sizes] or [items]
        n_partitions *= 2


def _merge_scan_results(left: Column, right: Column) -> Column:
    """Combine two scan results for the same text, merging overlapping or adjacent hits."""

    def merge_intervals(starts: Column, stops: Column) -> Column:
        def has_gap(prev_hit: Column, next_hit: Column) -> Column:
            return F.coalesce(next_hit.first_word > prev_hit.stop_word, F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda hit, i: has_gap(F.get(stops, i - 1), hit)),
            F.filter(stops, lambda hit, i: has_gap(hit, F.get(starts, i + 1))),
            lambda first, last: first.withField("stop_word", last.stop_word).withField(
                "stop", last.stop
            ),
        )

    hits = F.concat(left.hits, right.hits)
    by_stop = F.array_sort(hits, lambda a, b: a.stop_word - b.stop_word)
    merged = let(
        F.sort_array(hits), lambda a: let(by_stop, lambda b: merge_intervals(a, b))
    )
    return left.withField("hits", merged).withField(
        "item_ids", F.array_union(left.item_ids, right.item_ids)
    )


def _hit_spans(result: Column) -> Column:
    return F.transform(result.hits, lambda hit: span(hit.start, hit.stop))
