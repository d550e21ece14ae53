"""SetSketch, from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element seeds an ascending sequence of exponentially spaced points, each assigned to a random
register. A register stores the quantized negative logarithm of its minimum point. The sketch of a
union is the register-wise maximum, and the probability that two sets match in a register is at
least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from shopmill.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_parent_indices

REGISTER_DTYPE = np.dtype("<u2")

# The paper's base and rate for 16-bit registers, which support cardinalities from 1 to 10**18.
_BASE = 1.001
_RATE = 20.0

_GRID = np.linspace(0.0, 1.0, 65, dtype=np.float32)
_EPSILON = np.float32(1e-12)


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute a row of registers per set ``elements[offsets[i]:offsets[i + 1]]`` of 64-bit hashes.

    Sampling stops for an element once its points are too large to update any register of its set.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf, np.float32)
    set_indices = offsets_to_parent_indices(offsets)
    last_points = np.zeros(len(elements), np.float32)
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        bits = mix64(elements + (GOLDEN_RATIO_64 * draw_indices)[:, None])
        uniform = ((bits >> 40).astype(np.float32) + np.float32(0.5)) / np.float32(
            2**24
        )
        points = last_points - _cumsum_in_place(np.log(uniform))
        flat_indices = ((bits & 0xFFFFFFFF) * num_registers >> 32).view(
            np.int64
        ) + set_indices * num_registers
        np.minimum.at(minima.reshape(-1), flat_indices.reshape(-1), points.reshape(-1))
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        num_draws += len(draw_indices)
    scaled_minima = np.maximum(minima, _EPSILON).astype(np.float64) / (
        _RATE * num_registers
    )
    register_values = np.floor(1 - np.log(scaled_minima) / np.log(_BASE))
    return register_values.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def estimate_jaccard(
    query_sketch: np.ndarray,
    query_size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of a query set with each other set, given their sizes.

    The estimate maximises the joint likelihood of the numbers of greater, smaller and equal
    registers, over a grid of all similarities that the two sizes allow.
    """
    num_greater = np.count_nonzero(query_sketch > other_sketches, axis=1).astype(
        np.float32
    )[:, None]
    num_smaller = np.count_nonzero(query_sketch < other_sketches, axis=1).astype(
        np.float32
    )[:, None]
    query_share = (query_size / (query_size + other_sizes)).astype(np.float32)[:, None]
    other_share = 1 - query_share
    candidates = (
        np.minimum(query_share / other_share, other_share / query_share) * _GRID
    )
    p_greater = _greater_register_probability(query_share - other_share * candidates)
    p_smaller = _greater_register_probability(other_share - query_share * candidates)
    p_equal = np.maximum(1 - p_greater - p_smaller, _EPSILON)
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_smaller * np.log(p_smaller)
        + (len(query_sketch) - num_greater - num_smaller) * np.log(p_equal)
    )
    return candidates[np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)]


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given its exclusive share of the union."""
    probability = -np.log1p(exclusive_share * np.float32(1 / _BASE - 1)) / np.float32(
        np.log(_BASE)
    )
    return np.maximum(probability, _EPSILON)


def _cumsum_in_place(rows: np.ndarray) -> np.ndarray:
    """Accumulate rows in place. For a few long rows this is several times faster than ``cumsum``."""
    for previous_row, row in zip(rows, rows[1:]):
        row += previous_row
    return rows
