"""Content-defined anchors for grouping identical byte windows (Schleimer et al., "Winnowing", 2003).

A window's anchor is its substring of a fixed shorter length with the minimum hash; ties go to the leftmost.
Identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import iter_bounded_ranges, sizes_to_offsets

# Rolling passes over this many bytes fit in the CPU cache.
_STEP_BYTES = 64 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredChunks(NamedTuple):
    """Maximal runs of windows sharing an anchor: text index, start offset, window count, anchor offset and hash."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the largest power of two that fits in half a window.

    This is long enough for anchors to be rare, and short enough for many windows to share one.
    """
    return 1 << max(window_size.bit_length() - 2, 0)


def split_anchored_chunks(texts: Sequence[bytes], window_size: int) -> AnchoredChunks:
    """Group the windows of each text into anchored chunks. Each text must be at least one window long."""
    batches = []
    for start, stop in iter_bounded_ranges([len(text) for text in texts], _STEP_BYTES):
        chunks = _compute_chunks(texts[start:stop], window_size)
        batches.append(chunks._replace(text=chunks.text + start))
    return AnchoredChunks(*map(np.concatenate, zip(*batches)))


def _compute_chunks(texts: Sequence[bytes], window_size: int) -> AnchoredChunks:
    length = anchor_length(window_size)
    hashes = _rolling_hashes(np.frombuffer(b"".join(texts), np.uint8), length)
    minima = _rolling_minima(
        hashes << 32 | np.arange(len(hashes), dtype=np.uint64), window_size - length + 1
    )

    offsets = sizes_to_offsets([len(text) for text in texts])
    ends = offsets[1:] - window_size + 1
    is_boundary = np.ones(len(minima) + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < ends[text_idx]
    starts = bounds[:-1][is_valid]
    text_idx = text_idx[is_valid]
    anchors = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    return AnchoredChunks(
        text_idx,
        starts - offsets[text_idx],
        np.diff(bounds)[is_valid],
        anchors - starts,
        hashes[anchors],
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (data.astype(np.uint64) + 1) * _HASH_MULTIPLIER
    width = 1
    while width < length:
        left = hashes[:-width]
        hashes = (left ^ left >> 29) * _HASH_MULTIPLIER + hashes[width:]
        width = 2 * width
    return hashes ^ hashes >> 32


def _rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
