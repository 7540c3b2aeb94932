"""Find repeated substrings in a block of bytes using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward search; see Beller et
al., "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). The search stops at
the requested length, so its cost does not depend on how long the repeats are.
"""

import numpy as np

from airshed.llm.arrays import find_runs

# Each 64-bit sort key packs a position and as many ranks as fit, which must be at least two.
MAX_BLOCK_BYTES = (1 << 21) - 1


def substring_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position of a cyclic block. Ids are equal iff the next ``length`` bytes are equal."""
    suffix_array = build_suffix_array(data, length)
    lcp = build_lcp_array(data[suffix_array - 1], length)
    classes = np.empty(len(data), np.int64)
    classes[suffix_array] = np.cumsum(lcp < length)
    return classes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic block by prefix doubling, sorted on at least the first ``depth`` bytes.

    This is sufficient for a backward search for strings up to that length.
    """
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    positions = np.arange(len(data), dtype=np.uint64)
    position_bits = len(data).bit_length()
    ranks = data.astype(np.uint64)
    rank_bits = 8
    width = 1
    while True:
        n_ranks = (64 - position_bits) // rank_bits
        packed = positions.copy()
        for slot in range(n_ranks):
            packed |= np.roll(ranks, -slot * width) << (
                position_bits + (n_ranks - 1 - slot) * rank_bits
            )
        packed.sort()
        suffix_array = (packed & ((1 << position_bits) - 1)).view(np.int64)
        keys = packed >> position_bits
        rank_bits, width = position_bits, width * n_ranks
        if width >= depth:
            return suffix_array
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP of each sorted suffix and its predecessor, capped at ``max_lcp``, from the BWT alone.

    At level n, each interval contains the suffixes that share an n-byte prefix. Each is extended backward by
    every byte that precedes it. If a new interval ends at an unvisited boundary, the LCP at that boundary is n,
    and only those intervals advance to the next level. Repeated text produces long runs of one byte in the BWT,
    so intervals are scanned run by run.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    occurrences = bwt[byte_order].astype(np.int64) * (2 * size) + byte_order
    # For each row: the end boundary of its LF mapping, and the previous and next rows with the same byte.
    gaps = np.diff(occurrences, prepend=-2 * size, append=1024 * size)
    lf_end, prev_row, next_row = np.empty((3, size), np.int64)
    lf_end[byte_order], prev_row[byte_order], next_row[byte_order] = (
        np.arange(1, size + 1),
        byte_order - gaps[:-1],
        byte_order + gaps[1:],
    )

    run_starts, run_sizes = find_runs(bwt)
    row_to_run = np.repeat(np.arange(len(run_sizes)), run_sizes)
    run_stops = run_starts + run_sizes

    lcp = np.full(size + 1, max_lcp, np.int16)
    lcp[[0, size]] = 0
    left, right = np.array([0]), np.array([size])
    for level in range(max_lcp):
        first_run = row_to_run.take(left)
        n_runs = row_to_run.take(right - 1) - first_run + 1
        interval = np.repeat(np.arange(len(left)), n_runs)
        run = (first_run + n_runs - n_runs.cumsum()).take(interval) + np.arange(
            len(interval)
        )
        stop = right.take(interval)
        rows = np.minimum(run_stops.take(run), stop) - 1
        (unvisited,) = (
            (next_row.take(rows) >= stop) & (lcp.take(lf_end.take(rows)) == max_lcp)
        ).nonzero()
        rows = rows.take(unvisited)
        start = left.take(interval.take(unvisited))
        right = lf_end.take(rows)
        lcp[right] = level

        first = np.maximum(run_starts.take(run.take(unvisited)), start)
        left = right - 1 - (rows - first)
        (multi_run,) = (prev_row.take(first) >= start).nonzero()
        left[multi_run] = occurrences.searchsorted(
            occurrences.take(left.take(multi_run)) - (first - start).take(multi_run)
        )
    return lcp[:size]
