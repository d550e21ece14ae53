"""Near-duplicate detection: connected components of documents with similar word shingle sets.

1. Compute a SetSketch for each document in one pass, and deduplicate identical shingle sets.
2. Apply LSH banding: sets that match on every register of a band share a *bucket*.
3. Compare sets in *blocks* of bounded size (keyed by the ``meeting`` column): first by the
   sketches' likelihood estimate, then on their full shingle sets. Each block skips pairs that are
   already connected, and emits each member's group instead of pairs.
4. First, assign every set to one block with the pivot of one of its buckets, which connects a
   large group of duplicates in linear work. Then compare all pairs that share a bucket and are
   still unconnected, tile by tile, so no bucket is ever truncated.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.llm import setsketch
from shopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from shopmill.llm.expressions import unique_column_name
from shopmill.llm.links import find_id_components
from shopmill.llm.tasks import (
    SLICE_BYTES,
    Columns,
    with_text_columns,
    map_batches,
    text_slices,
    rebatch_by_key,
)
from shopmill.llm.words import NOT_SPACE, WordSpans
from shopmill.session import ScratchTables

TILE_DOCS = 512

# A document with more shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 1024
# Skip exact verification if a pair's estimate is this many standard errors below the threshold.
# Skip the estimate too if its fraction of matching registers is below the second, looser bound.
_ESTIMATE_STD_ERRORS = 6
_AGREEMENT_STD_ERRORS = 11

_COMPARISON_RESULT_SCHEMA = (
    "doc_id long, n_shingles long, buckets array<long>, is_home boolean,"
    " former_group long, group long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    Words are split on ASCII whitespace, with A to Z lowercased. Each text is represented by the
    64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is one shingle.
    Two sets match if their Jaccard similarity is at least ``threshold``. LSH misses a pair of
    similarity ``s`` with probability ``(1 - s ** band_registers) ** bands``: with the defaults,
    3 in a million at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_registers) < 1:
            raise ValueError("Shingles and bands cannot be empty.")
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def below_threshold(self, standard_errors: float) -> float:
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        return self.threshold - standard_errors * max(std_error, 2 / self.registers)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that document.
    A text that is null or has no words never matches. Rows that share an id are treated as one
    document with the matches of all its texts. A row with a null id is kept and has no component.
    ``tile_docs`` controls the comparison block size and has no effect on the result.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(docs, config))
        roots = _find_components(scratch, docs, signatures, config, tile_docs)
        shingle_counts = scratch.keep(
            scratch.store(signatures.select("doc_id", "n_shingles"))
        )
    return shingle_counts.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, deduplicated by non-null id."""
    with ScratchTables(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(docs, config))
        roots = _find_components(scratch, docs, signatures, config, TILE_DOCS)
    temp_col = unique_column_name(docs, "copy")
    id_window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    deduplicated = (
        docs.where(F.isnotnull("doc_id"))
        .withColumn(temp_col, F.row_number().over(id_window))
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    duplicate_ids = roots.select(F.col("node").alias(temp_col))
    deduplicated = deduplicated.join(
        duplicate_ids, F.col("doc_id") == F.col(temp_col), "left_anti"
    )
    return deduplicated.union(docs.where(F.isnull("doc_id")))


def build_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = WordSpans.of(texts, NOT_SPACE)
    # Zero-pad between texts so that a text shorter than a shingle still produces one.
    text_starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    padded = np.zeros(len(words) + (shingle_size - 1) * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    rolling_hashes = padded[: len(padded) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(text_starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct = run_start_mask(shingles)
    distinct[offsets[:-1][counts > 0]] = True
    distinct = np.flatnonzero(distinct)
    return shingles[distinct], np.searchsorted(distinct, offsets)


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(texts: TextBatch) -> Columns:
        shingles, offsets = build_shingle_sets(texts, config.shingle_words)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] for a, b in pairwise(offsets)
        ]
        sketches = setsketch.sketch(shingles, offsets, config.registers)
        return np.diff(offsets), digests, [row.tobytes() for row in sketches]

    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_key", "text"
    )
    return with_text_columns(
        keyed, "n_shingles long, digest binary, sketch binary", compute_batch_signatures
    ).drop("text")


def _find_components(
    scratch: ScratchTables,
    docs: DataFrame,
    signatures: DataFrame,
    config: SimilarityConfig,
    tile_docs: int,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    Joins on potentially skewed keys use two materialized tables, so that Spark can split hot keys.
    """
    eligible = signatures.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    canonical_doc = F.min(F.struct("doc_id", "text_key", "n_shingles", "sketch")).alias(
        "first"
    )
    distinct_sets = eligible.groupBy("digest").agg(
        canonical_doc, F.count("*").alias("copies")
    )
    distinct_sets = scratch.store(distinct_sets.select("digest", "copies", "first.*"))
    canonical_ids = distinct_sets.where("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    edges = eligible.join(canonical_ids, "digest").select("doc_id", "original")

    candidates = scratch.store(_find_candidates(scratch, docs, distinct_sets, config))
    members = candidates.withColumn("group", F.col("doc_id"))
    previous_cost = math.inf
    for iteration in count():
        priority = F.xxhash64("doc_id", F.lit(iteration))
        memberships = members.selectExpr(
            "doc_id", "n_shingles", "group", "explode(buckets) AS bucket"
        )
        buckets = scratch.store(
            _find_unresolved_buckets(memberships, priority, tile_docs)
        )
        n_tiles, cost = buckets.selectExpr(
            "sum(tiles)", "sum(double(tiles) * outer_tiles)"
        ).first()
        if not n_tiles:
            break
        # Keep running pivot rounds while they substantially reduce the remaining all-pairs cost.
        is_last = iteration > 0 and (cost <= 2 * n_tiles or cost > previous_cost / 2)
        if is_last:
            memberships = scratch.store(
                _merge_dominated_buckets(memberships.join(buckets, "bucket"))
            )
            buckets = scratch.store(
                _find_unresolved_buckets(memberships, priority, tile_docs)
            )
        assign_blocks = _assign_tile_blocks if is_last else _assign_pivot_blocks
        block_rows = assign_blocks(memberships.join(buckets, "bucket")).join(
            candidates, "doc_id"
        )
        sorted_rows = block_rows.repartition("meeting").sortWithinPartitions(
            "meeting", priority
        )
        results = scratch.store(
            map_batches(
                sorted_rows, _COMPARISON_RESULT_SCHEMA, partial(_compare_blocks, config)
            )
        )
        edges = edges.union(results.select("former_group", "group"))
        if is_last:
            break
        members = results.where("is_home")
        previous_cost = cost
    return find_id_components(scratch, edges)


def _find_candidates(
    scratch: ScratchTables,
    docs: DataFrame,
    distinct_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the shingle sets that share an LSH bucket, with those ``buckets`` and their text.

    A bucket's id is a hash of its members, which deduplicates bands that contain the same sets.
    """
    band_bytes = config.band_registers * setsketch.REGISTER_DTYPE.itemsize
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(config.bands)
    ]
    bands = distinct_sets.select("doc_id", F.explode(F.array(*band_keys)).alias("band"))
    shared_bands = scratch.store(
        bands.groupBy("band")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("bucket")
        )
        .where("size > 1")
    )
    buckets_by_doc = bands.join(shared_bands, "band").groupBy("doc_id")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # Using XOR makes this a post-join filter, which avoids a shuffle on a second join key.
    text_matches = F.col("text_key").bitwiseXOR(F.xxhash64("text")) == 0
    return (
        buckets_by_doc.agg(F.collect_set("bucket").alias("buckets"))
        .join(distinct_sets, "doc_id")
        .join(texts, (F.col("doc_id") == F.col("id")) & text_matches)
        .dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "n_shingles", "buckets", "sketch", "text")
    )


def _find_unresolved_buckets(
    memberships: DataFrame, priority: Column, tile_docs: int
) -> DataFrame:
    """Return the buckets whose members span multiple groups.

    Each has a ``pivot`` (the member with the smallest ``priority`` value) and a ``main`` group (its
    largest). Its members are split into ``pivot_meetings`` pivot blocks, or into ``tiles`` tiles,
    of which the first ``outer_tiles`` hold the members outside the main group. Blocks are only
    large enough to amortize replicating the pivot or those outside members, so that a large group
    is spread over many tasks.
    """
    groups = memberships.groupBy("bucket", "group").agg(
        F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"),
        F.min(F.struct(priority.alias("lot"), "doc_id")).alias("pivot"),
    )
    buckets = groups.groupBy("bucket").agg(
        F.sum("places").alias("places"),
        F.min("pivot").alias("pivot"),
        F.max(F.struct("places", "group")).alias("main"),
    )
    outer_slots = F.col("places") - F.col("main.places")
    outer_tiles = F.ceil(outer_slots / tile_docs)

    def count_splits(slots_col: str, *min_sizes: Column) -> Column:
        target_size = F.greatest(F.lit(tile_docs / 16), F.sqrt(slots_col), *min_sizes)
        return F.ceil(F.col(slots_col) / F.least(target_size, F.lit(tile_docs)))

    return buckets.where(outer_tiles > 0).select(
        "bucket",
        "pivot",
        F.col("main.group").alias("main"),
        (2 * F.col("main.places") > F.col("places")).alias("has_majority"),
        outer_tiles.alias("outer_tiles"),
        (outer_tiles + count_splits("main.places", outer_slots)).alias("tiles"),
        count_splits("places").alias("pivot_meetings"),
    )


def _merge_dominated_buckets(memberships: DataFrame) -> DataFrame:
    """Merge buckets with the same majority group, so it is compared with each non-member once."""
    merged_bucket = F.when(F.col("has_majority"), F.xxhash64("main")).otherwise(
        F.col("bucket")
    )
    return memberships.select(
        "doc_id", "n_shingles", "group", merged_bucket.alias("bucket")
    ).distinct()


def _hash_slot(n_slots: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_slots)


def _assign_pivot_blocks(memberships: DataFrame) -> DataFrame:
    """Assign each set to one primary pivot block, marked by ``is_home``.

    A set uses the pivot with the smallest priority value across its buckets. Each pivot is also
    replicated to as many blocks as its largest bucket needs.
    """
    n_blocks = F.col("pivot_meetings")
    assignments = memberships.groupBy("doc_id").agg(
        F.min("group").alias("group"),
        F.min(F.struct("pivot", _hash_slot(n_blocks).alias("number"))).alias("home"),
        F.max(F.when(F.col("pivot.doc_id") == F.col("doc_id"), n_blocks)).alias(
            "hosted"
        ),
    )
    primary_block = F.xxhash64("home.pivot.doc_id", "home.number")
    pivot_blocks = F.transform(
        F.expr("sequence(0, hosted - 1)"), lambda n: F.xxhash64("doc_id", n)
    )
    blocks = F.coalesce(
        F.array_union(F.array(primary_block), pivot_blocks), F.array(primary_block)
    )
    return assignments.withColumn("meeting", F.explode(blocks)).select(
        "meeting",
        "doc_id",
        "group",
        (F.col("meeting") == primary_block).alias("is_home"),
    )


def _assign_tile_blocks(memberships: DataFrame) -> DataFrame:
    """Create a block for each pair of tiles in a bucket, unless both hold only its main group."""
    tiles = F.col("tiles")
    outer_tiles = F.col("outer_tiles")
    own_tile = F.col("own")
    in_main = F.col("group") == F.col("main")
    tiled = memberships.withColumn(
        "own",
        F.when(in_main, outer_tiles + _hash_slot(tiles - outer_tiles)).otherwise(
            _hash_slot(outer_tiles)
        ),
    )
    candidate_tiles = F.sequence(
        F.lit(0), F.when(in_main, outer_tiles).otherwise(tiles) - 1
    )
    tile_pairs = tiled.withColumn(
        "other", F.explode(F.array_remove(candidate_tiles, own_tile))
    )
    block_id = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return tile_pairs.select(
        block_id.alias("meeting"), "doc_id", "group", F.lit(False).alias("is_home")
    )


def _compare_blocks(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare the sets in each block; yield primary-block rows and rows whose group changed."""
    for batch in rebatch_by_key(batches, "meeting", "text", SLICE_BYTES):
        old_groups = batch["group"].to_numpy()
        new_groups = _merge_matching_groups(batch, config)
        output_mask = (new_groups != old_groups) | batch["is_home"].to_numpy(
            zero_copy_only=False
        )
        rows = batch.select(["doc_id", "n_shingles", "buckets", "is_home"]).filter(
            output_mask
        )
        yield *rows.columns, old_groups[output_mask], new_groups[output_mask]


def _merge_matching_groups(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> np.ndarray:
    """Merge groups connected by a verified match, keeping the group id seen first in the block."""
    groups = batch["group"].to_numpy().copy()
    sizes = batch["n_shingles"].to_numpy()
    sketches = (
        TextBatch.of(batch["sketch"])
        .data.view(setsketch.REGISTER_DTYPE)
        .reshape(len(batch), -1)
    )
    shingle_sets = []
    for rows in text_slices(batch["text"], SLICE_BYTES):
        shingles, offsets = build_shingle_sets(
            TextBatch.of(batch["text"][rows]), config.shingle_words
        )
        shingle_sets += np.split(shingles, offsets[1:-1])
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()
    min_estimate = config.below_threshold(_ESTIMATE_STD_ERRORS)
    min_agreement = config.below_threshold(_AGREEMENT_STD_ERRORS) * config.registers

    def filter_by_sketch(i: int, candidates: np.ndarray) -> np.ndarray:
        agreement = np.count_nonzero(sketches[candidates] == sketches[i], axis=1)
        candidates = candidates[agreement >= min_agreement]
        if not len(candidates):
            return candidates
        estimates = setsketch.estimate_jaccard(
            sketches[i], sizes[i], sketches[candidates], sizes[candidates]
        )
        return candidates[estimates >= min_estimate]

    def is_match(i: int, j: int) -> bool:
        overlap = len(
            np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
        )
        return denominator * overlap >= numerator * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    for start, stop in pairwise(run_offsets(batch["meeting"].to_numpy())):
        block_groups = groups[start:stop]
        for i in range(start, stop - 1):
            candidates = i + np.flatnonzero(groups[i:stop] != groups[i])
            if not len(candidates):
                break
            for j in filter_by_sketch(i, candidates):
                if groups[j] != groups[i] and is_match(i, j):
                    merge_mask = (block_groups == groups[i]) | (
                        block_groups == groups[j]
                    )
                    block_groups[merge_mask] = block_groups[merge_mask.argmax()]
    return groups
