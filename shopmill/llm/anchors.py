"""Assign a content-defined key to every sliding window of bytes.

A window's anchor is the substring whose leading bytes have the lowest hash (a minimizer, as in
Roberts et al., 2004). Identical windows have identical anchors, and adjacent windows usually
share an anchor, so each text splits into a small number of window runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    run_start_mask,
    mix64,
    sliding_int_view,
    concat_ranges,
    run_offsets,
)

MAX_WINDOW = 10_000

# A position within a chunk and its 16-bit hash are packed into one 32-bit integer for comparison.
_CHUNK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_JOINED_WINDOWS = 2**10


class WindowRuns(NamedTuple):
    """Runs of consecutive windows; ``start`` is a byte offset into the text at index ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[selector] for column in self))

    def joined(self) -> WindowRuns:
        """Merge adjacent runs with equal anchors (common in periodic text), up to a size limit."""
        group_starts = np.flatnonzero(
            run_start_mask(self.owner, self.anchor, self.start // _JOINED_WINDOWS)
        )
        return self.where(group_starts)._replace(
            windows=np.add.reduceat(self.windows, group_starts)
        )

    def gaps(
        self, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each uncovered range's text index, start and length, given windows per text."""
        text_indices = np.arange(len(window_counts))
        left_bounds, right_bounds = (
            np.searchsorted(self.owner, text_indices, side)
            for side in ("left", "right")
        )
        gap_text_indices = np.insert(self.owner, left_bounds, text_indices)
        starts = np.insert(self.start + self.windows, left_bounds, 0)
        lengths = np.insert(self.start, right_bounds, window_counts) - starts
        return gap_text_indices[lengths > 0], starts[lengths > 0], lengths[lengths > 0]


def find_anchor_runs(
    texts: TextBatch, window_size: int, anchor_length: int
) -> WindowRuns:
    """Group all windows of the texts into runs that share the same anchor position."""
    anchor_positions = _find_anchor_positions(texts.data, window_size, anchor_length)
    tail_lengths = np.minimum(np.diff(texts.offsets), window_size - 1)
    anchor_positions[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1
    bounds = run_offsets(anchor_positions)
    is_valid = anchor_positions[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    window_counts = np.diff(bounds)[is_valid]
    anchor_hashes = _hash_strings(
        texts.data, anchor_positions[starts].astype(np.int64), anchor_length
    )
    text_indices = texts.owners(starts)
    return WindowRuns(
        text_indices,
        starts - texts.offsets[text_indices],
        window_counts,
        anchor_hashes.view(np.int64),
    )


def _hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    uint64_view = sliding_int_view(data, "<u8")
    hashes = np.full(len(starts), GOLDEN_RATIO_64)
    for offset in range(0, length, 8):
        byte_mask = np.uint64(256 ** min(8, length - offset) - 1)
        hashes = mix64(hashes + (uint64_view[starts + offset] & byte_mask))
    return hashes


def _find_anchor_positions(
    data: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return the start position of each window's anchor, breaking ties by leftmost position."""
    num_candidates = window_size - anchor_length + 1
    uint32_view = sliding_int_view(data, "<u4")
    anchor_mask = np.uint32(256 ** min(anchor_length, 4) - 1)
    chunk_positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
    anchor_positions = np.full(len(data), -1, np.int32)
    num_windows = len(data) - window_size + 1
    step = _CHUNK_SIZE - num_candidates
    for start in range(0, num_windows, step):
        stop = min(num_windows, start + step)
        min_keys = (
            uint32_view[start : stop + num_candidates - 1] & anchor_mask
        ) * _HASH_MULTIPLIER
        min_keys = (min_keys & ~np.uint32(_CHUNK_SIZE - 1)) | chunk_positions[
            : len(min_keys)
        ]
        span = 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            span += shift
        anchor_positions[start:stop] = (
            min_keys & np.uint32(_CHUNK_SIZE - 1)
        ) + np.uint32(start)
    return anchor_positions
