"""Longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT) of a byte block.

Interval expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), and stops at a maximum LCP length.
"""

from __future__ import annotations

import numpy as np

from shopmill.llm.arrays import run_start_mask, concat_ranges

# Two ranks and a position are packed into a single 63-bit sort key.
_POSITION_BITS = 21
_SYMBOL_BITS = 9
MAX_BLOCK_BYTES = 2**_POSITION_BITS - 2


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the earliest position in ``starts`` for each distinct ``length``-byte substring."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    sentinel = len(symbols)
    candidates = np.full(len(symbols), sentinel, np.int32)
    candidates[starts] = starts
    first_positions = np.minimum.reduceat(
        candidates[suffix_array], np.flatnonzero(lcp < length)
    )
    return np.sort(first_positions[first_positions < sentinel])


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    ``symbols`` must end with a unique 0 terminator.
    """
    if len(symbols) > MAX_BLOCK_BYTES + 1:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} bytes.")
    positions = np.arange(len(symbols))
    prefix_length = 2 * _POSITION_BITS // _SYMBOL_BITS
    keys = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        keys <<= _SYMBOL_BITS
        keys[:-offset] |= symbols[offset:]
    ranks = np.empty(len(symbols), np.int32)
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (2**_POSITION_BITS - 1)
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(
            run_start_mask(keys >> _POSITION_BITS), dtype=np.int32
        )
        keys = ranks.astype(np.int64) << _POSITION_BITS
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    ``bwt`` holds the symbol preceding each sorted suffix. Iteration ``n`` takes the intervals of
    rows that share a prefix of length ``n`` and extends each backward by every preceding symbol.
    If the LCP entry at an extended interval's end is unset, it is set to ``n``, and only those
    intervals advance to the next iteration. Rows never reached have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    inverse_lf = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[inverse_lf] = np.arange(size, dtype=np.int32)
    # For each row, find the previous and next rows with the same BWT symbol.
    is_bucket_start = run_start_mask(bwt[inverse_lf])
    prev_occurrence = np.where(is_bucket_start, -1, np.roll(inverse_lf, 1))[lf_mapping]
    next_occurrence = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(inverse_lf, -1)
    )[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int16)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        # The new intervals are disjoint, so sorting starts and stops separately pairs them up.
        starts = np.sort(
            lf_mapping[rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))]
        )
        stops = (
            np.sort(
                lf_mapping[
                    rows.compress(next_occurrence[rows] >= np.repeat(stops, widths))
                ]
            )
            + 1
        )
        is_unset = lcp[stops] == max_lcp
        starts, stops = starts[is_unset], stops[is_unset]
        if not len(stops):
            break
        lcp[stops] = length
    return lcp[:size]
