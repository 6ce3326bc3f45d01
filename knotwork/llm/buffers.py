"""NumPy views of Arrow columns, for vectorized text processing on the executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets. The last offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the byte offsets. This is the inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(labels: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal labels."""
    boundaries = [
        0,
        *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(),
        len(labels),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int, row_bytes: int = 1
) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling about `batch_bytes`, exceeding it by at most one row.

    Each row counts as its text size plus `row_bytes` of overhead.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return runs(lengths_to_offsets(lengths + row_bytes)[:-1] // batch_bytes)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
