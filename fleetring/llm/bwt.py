"""Find repeated substrings in a block of bytes using its suffix array and Burrows-Wheeler transform.

The longest common prefix (LCP) array is built with the breadth-first interval expansion of Beller,
Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). It finds LCP values in increasing order, so it can stop at a
threshold. The block is treated as cyclic, so it needs no sentinel and may contain any byte value.
"""

import numpy as np

from fleetring.llm import batches

INITIAL_PREFIX_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the rotations of ``data`` by at least their first ``depth`` bytes, using prefix doubling."""
    keys = np.zeros(len(data), np.uint64)
    ranks = np.empty(len(data), np.uint64)
    for offset in range(INITIAL_PREFIX_BYTES):
        keys = keys << np.uint64(8) | np.roll(data, -offset)
    order, keys = batches.sort_with_indices(keys)
    prefix_length = INITIAL_PREFIX_BYTES
    while prefix_length < depth:
        ranks[order] = batches.lengths_to_offsets(keys[1:] != keys[:-1])
        order, keys = batches.sort_with_indices(
            ranks * np.uint64(len(data)) + np.roll(ranks, -prefix_length)
        )
        prefix_length *= 2
    return order


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each row with the previous row, capped at ``max_lcp``.

    The queue holds the row intervals of substrings of the current length. Extending a substring
    backward by one byte gives a new interval. If the LCP of the row just past its end is still
    unset, it equals the current length, and the new interval is queued for the next iteration.
    """
    size = len(bwt)
    # LF mapping: extending row r backward gives row lf[r]; rows with equal bytes keep their order.
    inverse_lf = np.argsort(bwt, kind="stable").astype(np.int32)
    lf = np.empty(size, np.int32)
    lf[inverse_lf] = np.arange(size, dtype=np.int32)
    same_byte = np.diff(bwt[inverse_lf]) == 0
    prev_occurrence = np.append(np.int32(-1), np.where(same_byte, inverse_lf[:-1], -1))[
        lf
    ]
    next_occurrence = np.append(
        np.where(same_byte, inverse_lf[1:], size), np.int32(size)
    )[lf]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = batches.concat_ranges(starts, widths)
        # Each byte's first and last occurrence bound its new interval. Intervals are disjoint, so sorting pairs the bounds.
        first_rows = rows[prev_occurrence.take(rows) < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence.take(rows) >= np.repeat(ends, widths)]
        starts = np.sort(lf.take(first_rows))
        ends = np.sort(lf.take(last_rows)) + 1
        is_unset = lcp[ends] == max_lcp
        lcp[ends[is_unset]] = length
        starts, ends = starts[is_unset], ends[is_unset]
    return lcp[:size]


def min_rank_by_substring(
    data: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum rank over all occurrences of the ``length`` bytes starting there."""
    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(
        compute_bounded_lcp(data[suffix_array - 1], length) < length
    )
    min_ranks = np.empty_like(ranks)
    min_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(ranks[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return min_ranks
