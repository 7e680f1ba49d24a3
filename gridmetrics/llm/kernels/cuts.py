"""Encode byte ranges, merge them per document, and remove them from the text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmetrics.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    merge_ranges,
    sizes_to_offsets,
    chunk_text_batches,
)

# `item` packs a range's start into the upper 32 bits and its stop into the lower 32, so ranges sort in text order.
RANGES_SCHEMA = "doc_id long, variant int, item long"
CUT_TEXTS_SCHEMA = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>"


def range_columns(
    doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Encode byte ranges as columns matching :data:`RANGES_SCHEMA`."""
    return {
        "doc_id": doc_ids,
        "variant": variants,
        "item": starts.astype(np.int64) << 32 | stops,
    }


def merge_batch_ranges(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack and merge each row's ranges in ``items``, returning their row indices, starts and stops."""
    packed = batch["items"].flatten().to_numpy()
    return merge_ranges(
        pc.list_parent_indices(batch["items"]).to_numpy(),
        packed >> 32,
        packed & 0xFFFFFFFF,
    )


def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the byte ranges in ``items`` from each row's ``text``."""
    for batch in chunk_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, stops = merge_batch_ranges(batch)
        boundaries = np.column_stack([starts, stops]) + offsets[rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        n_bytes = np.diff(offsets)
        n_removed = np.bincount(rows, stops - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": binary_array(
                    data[keep_mask], sizes_to_offsets(n_bytes - n_removed)
                ),
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "spans": list_array(spans, np.bincount(rows, minlength=len(batch))),
            }
        )
