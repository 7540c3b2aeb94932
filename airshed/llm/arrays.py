"""NumPy helpers for ragged arrays within a task, and for slicing Arrow batches to a bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for integers from 0 to 2**31. Sorting packed words is faster than ``argsort``."""
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    packed.sort()
    return packed & 0xFFFFFFFF


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split the items into index ranges. Each range's total size, excluding its last item, is below ``limit``."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in slices with about ``max_bytes`` of ``text`` each, to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_bounded_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert string or binary values to bytes. Nulls become empty byte strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose item ``i`` contains the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
