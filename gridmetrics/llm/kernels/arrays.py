"""Utilities for ragged arrays and for processing them in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``, skipping empty ranges.

    Returns the parent range index, start and stop of each chunk.
    """
    counts = np.maximum(-((starts - stops) // max_size), 0)
    parents = parent_indices(counts)
    chunk_starts = starts[parents] + max_size * ragged_range(
        np.zeros_like(counts), counts
    )
    return parents, chunk_starts, np.minimum(chunk_starts + max_size, stops[parents])


def merge_ranges(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each row's ranges and merge overlapping or adjacent ones. Positions must fit in 32 bits."""
    base = rows.astype(np.int64) << 32
    starts = np.sort(base + starts)
    stops = np.sort(base + stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    stops = np.concatenate([stops[gaps], stops[-1:]])
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size, excluding the last item, is below ``target_size``."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes of ``text``. Longer texts are never split."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), chunk_bytes):
            yield batch[chunk]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets. Strings must be non-null."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists with the lengths in ``counts``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), values)


def iter_substrings(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Lazily yield ``data[start:stop]`` for each start and stop, without a Python-level loop."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(stops)))
