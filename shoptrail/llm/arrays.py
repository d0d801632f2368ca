"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to at most `max_bytes` of `text` and one more text each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for first, end in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(first, end - first)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8. Null gives no bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The strings between consecutive offsets of UTF-8 data, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where consecutive parts of these sizes begin, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(firsts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for values in columns:
        begins[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two consecutive bounds, which cover all rows."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
