"""Bounded-depth suffix arrays and longest common prefix (LCP) arrays for a block of symbols.

Blocks are treated as cyclic, so no sentinel is needed. Callers ignore suffixes that extend past
the end of their own text.
"""

import numpy as np

from ordersentry.llm.batches import run_start_mask, concat_ranges


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty block, sorted by their first ``depth`` symbols.

    Each pass packs the ranks of as many consecutive chunks as fit into one 64-bit sort key.
    """
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        offsets = sorted(
            {min(i * prefix_len, depth - prefix_len) for i in range(64 // bits)}
        )
        keys = ranks.copy()
        for offset in offsets[1:]:
            keys <<= np.uint64(bits)
            keys |= np.roll(ranks, -offset)
        order = np.argsort(keys)
        prefix_len += offsets[-1]
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)


def sparse_suffix_array(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix array restricted to ``starts``, without sorting the other suffixes."""
    bits = max(int(symbols.max()).bit_length(), 1)
    keys = np.zeros(len(starts), np.uint64)
    prefix_len = 0
    while True:
        capacity = (64 - int(keys.max(initial=0)).bit_length()) // bits
        for offset in range(
            prefix_len, prefix_len := min(prefix_len + capacity, depth)
        ):
            keys <<= np.uint64(bits)
            keys |= symbols.take(starts + offset, mode="wrap").astype(
                np.uint64, copy=False
            )
        order = np.argsort(keys)
        if prefix_len == depth:
            return starts[order]
        keys[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)


def burrows_wheeler_transform(
    symbols: np.ndarray, suffix_order: np.ndarray
) -> np.ndarray:
    """Return the Burrows-Wheeler transform (BWT): the symbol preceding each sorted suffix."""
    return symbols[suffix_order - 1]


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Step
    ``length`` extends each queued interval backwards by every symbol it contains in the BWT.
    An interval end visited for the first time gets an LCP of ``length``, and only those intervals
    are queued again. Unvisited ends have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    is_bucket_start = run_start_mask(bwt[by_symbol])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size, dtype=np.int32)
    prev_occurrence[by_symbol] = np.where(is_bucket_start, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(by_symbol, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]
