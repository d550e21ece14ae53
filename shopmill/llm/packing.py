"""Pack tokenized documents into fixed-length sequences with little padding or truncation.

Implements best-fit packing from Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
Only documents longer than the context window are split, into full-length chunks and a remainder.
Chunks are placed longest first, each in the open window with the least remaining capacity that fits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import TextBatch, lengths_to_offsets, concat_ranges
from shopmill.llm.tasks import Columns, map_batches, text_slices
from shopmill.llm.tokens import SLICE_BYTES, Vocabulary

CONTEXT_LENGTH = 4096
# Each shard leaves about one window unfilled, and holds its open windows in memory.
SHARD_DOCS = 4096
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_BITS = 32


class OpenWindows:
    """Partially filled windows, tracked in a segment tree indexed by remaining capacity.

    Each node counts the windows in its capacity range, so a best-fit lookup takes O(log size).
    """

    def __init__(self, size: int) -> None:
        self._size = size
        self._leaves = 1 << size.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting window, or a new one; return window id and offset."""
        capacity = self._least_room(length)
        if capacity is None:
            window_id, capacity = self._opened, self._size
            self._opened += 1
        else:
            window_id = self._with_room[capacity].pop()
            self._count(capacity, -1)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._count(capacity - length, 1)
        return window_id, self._size - capacity

    def _least_room(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._tree[node] += delta
            node //= 2


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
    *,
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and pack them; return one row per chunk.

    A chunk has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` as little-endian unsigned 32-bit integers, and its ``offset`` in ``sequence_id``.
    Sequence ids are unique but not consecutive. A null or empty text yields only ``eos_id``. Every
    row is packed, even if its id is null or duplicated. Documents are hash-partitioned by id and
    text into shards of about ``shard_docs``, and ties in length are broken by id, so the result
    does not depend on input partitioning or retries.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    get_encoder = vocabulary.on_executors(docs.sparkSession)

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                token_ids = get_encoder().encode(TextBatch.of(batch["text"][rows]))
                doc_indices, *chunk_cols = _split_into_chunks(token_ids, eos_id, window)
                yield batch["shard"][rows].take(doc_indices), batch["doc_id"][
                    rows
                ].take(doc_indices), *chunk_cols

    n_shards = max(1, math.ceil(docs.count() / shard_docs))
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).alias("shard")
    texts = docs.select(shard, F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = map_batches(
        texts, f"shard long, {_CHUNK_SCHEMA}", tokenize_and_chunk
    ).repartition("shard")
    chunks = chunks.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
    )
    return map_batches(
        chunks,
        f"{_CHUNK_SCHEMA}, sequence_id long, offset long",
        partial(_pack_chunks, window),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``doc_ids``, ``lengths`` and ``ids``. A sequence is padded to
    ``window`` tokens with ``pad_id``, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("used")
    )
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(window - F.col("used"))
        .cast("int")
    )
    padding = F.repeat(
        F.lit(TOKEN_DTYPE.type(pad_id).tobytes()).cast("string"), pad_length
    )
    token_ids = F.concat_ws("", F.col("parts.ids").cast("array<string>"), padding).cast(
        "binary"
    )
    return grouped.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        token_ids.alias("ids"),
    )


def _split_into_chunks(token_ids: pa.ListArray, eos_id: int, window: int) -> Columns:
    """Chunk documents; return each chunk's document index, start, length, document size and ids."""
    doc_ends = token_ids.offsets.to_numpy()[1:]
    tokens = np.insert(token_ids.values.to_numpy(), doc_ends, eos_id).astype(
        TOKEN_DTYPE
    )
    doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
    chunk_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = window * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    chunk_bytes = TextBatch(
        tokens.view(np.uint8), TOKEN_DTYPE.itemsize * lengths_to_offsets(lengths)
    )
    return (
        doc_indices,
        starts,
        lengths,
        doc_lengths[doc_indices],
        chunk_bytes.to_arrow(),
    )


def _pack_chunks(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pack a stream of chunks, which must be sorted by shard and then by descending length."""
    current_shard = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                open_windows = OpenWindows(window)
            window_id, offset = open_windows.place(length)
            sequence_ids.append(shard << _SEQUENCE_BITS | window_id)
            offsets.append(offset)
        yield *batch.columns[1:], sequence_ids, offsets
