"""Hash-partition the suffixes of a corpus so that suffixes with the same prefix share a bucket.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the minimum hash over its
shorter, fixed-size substrings. Identical windows have the same anchor, and adjacent windows usually do too, so a
text splits into *passages*: runs of consecutive windows with the same anchor. Passages are shuffled in *blocks*,
with one row per chunk of text and destination bucket.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from gridmetrics.llm.kernels.arrays import (
    CHUNK_BYTES,
    binary_array,
    byte_lengths,
    flatten_bytes,
    merge_ranges,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    ragged_range,
    split_ranges,
    iter_substrings,
)
from gridmetrics.llm.kernels.cuts import merge_batch_ranges, range_columns
from gridmetrics.llm.kernels.suffixes import longest_previous_factors

BLOCKS_SCHEMA = "bucket int, passages binary, text binary"

# A passage covers `count` windows from `start`. `settled` marks duplicates already detected before the shuffle.
_PASSAGE_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("variant", "i4"),
        ("doc_id", "i8"),
        ("settled", "?"),
        ("start", ">i4"),
        ("count", "u1"),
    ]
)
_MAX_WINDOWS_PER_PASSAGE = 255
_SHUFFLE_BUFFER_BYTES = 4 * CHUNK_BYTES
_WINDOWS_PER_CHUNK = 1 << 15
# An odd multiplier (2^64 divided by the golden ratio) mixes low bits into high ones.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Chunks of one bucket's passages, each paired with the text bytes of the passages not marked `settled`.
BucketChunks = Iterator[tuple[np.ndarray, np.ndarray]]


def send_anchors(
    length: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of all passages without their text. Only one passage per anchor and chunk is bucketed by anchor."""
    for batch in batches:
        sizes = byte_lengths(batch["text"])
        full_ranges = np.arange(len(batch)), np.zeros_like(sizes), sizes - length + 1
        for passages, anchors, _, _ in _iter_passages(batch, *full_ranges, length):
            passages["settled"], is_representative = _mark_duplicate_keys(anchors)
            yield _pack_blocks(
                passages,
                np.where(is_representative, anchors, _synthetic_anchors(passages)),
                buckets,
            )


def find_shared_anchors(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of passages with a repeated anchor, bucketed by document. Only these can contain duplicates."""
    return _bucket_by_document(
        homes,
        chain.from_iterable(map(_find_shared_in_bucket, _group_by_bucket(batches))),
    )


def send_passages(
    length: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of the passages within each text's ``items`` ranges.

    Identical passages are deduplicated map-side to limit skew: even one repeated in a third of the corpus reaches
    its bucket only once per chunk of text.
    """
    for batch in batches:
        for passages, anchors, data, offsets in _iter_passages(
            batch, *merge_batch_ranges(batch), length
        ):
            texts = pa.array(
                iter_substrings(
                    data, offsets, offsets + passages["count"] + length - 1
                ),
                pa.binary(),
            )
            passages["settled"] = _has_earlier_duplicate(passages, texts)
            yield _pack_blocks(
                passages,
                np.where(passages["settled"], _synthetic_anchors(passages), anchors),
                buckets,
                texts,
            )


def find_later_copies(
    length: int, homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of the windows that occur in full in an earlier document, bucketed by document."""
    return _bucket_by_document(
        homes,
        chain.from_iterable(
            _find_duplicates_in_bucket(length, chunks)
            for chunks in _group_by_bucket(batches)
        ),
    )


def unite_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the first ``length`` bytes of each window into maximal ranges, given blocks bucketed by document."""
    for chunks in _group_by_bucket(batches):
        for passages, _ in chunks:
            doc_keys = np.unique(passages["doc_id"], return_inverse=True)[
                1
            ] << 32 | passages["variant"].astype("u4")
            _, first_indices, rows = np.unique(
                doc_keys, return_index=True, return_inverse=True
            )
            starts = passages["start"].astype(np.int64)
            rows, starts, stops = merge_ranges(
                rows, starts, starts + passages["count"] + length - 1
            )
            docs = passages.take(first_indices[rows])
            yield pa.record_batch(
                range_columns(
                    docs["doc_id"].copy(), docs["variant"].copy(), starts, stops
                )
            )


def _find_shared_in_bucket(arrivals: BucketChunks) -> Iterator[np.ndarray]:
    """Yield passages that share an anchor. One per anchor is kept for later chunks, its count zeroed once emitted."""
    retained = np.empty(0, _PASSAGE_DTYPE)
    for incoming, _ in arrivals:
        passages = _concat_passages([retained, incoming])
        is_duplicate, is_representative = _mark_duplicate_keys(passages["anchor"])
        is_shared = (is_duplicate | passages["settled"]) & (passages["count"] > 0)
        yield passages.compress(is_shared)
        passages["count"][is_shared] = 0
        retained = passages.compress(is_representative)


def _find_duplicates_in_bucket(
    length: int, arrivals: BucketChunks
) -> Iterator[np.ndarray]:
    """Yield duplicate windows by matching each chunk's suffixes against each other and those from earlier chunks.

    A passage whose windows all have earlier matches is redundant for further matching, so it is not retained, and
    exact duplicates also skip the suffix sort. A passage with a unique anchor is deferred until another passage
    with that anchor is read.
    """
    retained = np.empty(0, _PASSAGE_DTYPE)
    retained_texts = pa.array([], pa.binary())
    for incoming, incoming_data in arrivals:
        yield incoming.compress(incoming["settled"])
        incoming = incoming.compress(~incoming["settled"])
        if not len(incoming):
            continue
        incoming_texts = binary_array(
            incoming_data,
            sizes_to_offsets(incoming["count"].astype(np.int64) + length - 1),
        )
        passages = _concat_passages([retained, incoming])
        texts = pa.concat_arrays([retained_texts, incoming_texts])
        is_exact_duplicate = _has_earlier_duplicate(passages, texts)
        yield passages.compress(is_exact_duplicate)
        passages = passages.compress(~is_exact_duplicate)
        texts = texts.filter(~is_exact_duplicate)

        has_shared_anchor, _ = _mark_duplicate_keys(passages["anchor"])
        counts, (data, offsets) = passages["count"].astype(
            np.int64
        ) * has_shared_anchor, flatten_bytes(texts)
        passage_indices = parent_indices(counts)
        doc_ranks = np.unique(passages["doc_id"], return_inverse=True)[1].astype(
            np.int32
        )
        is_duplicate = (
            longest_previous_factors(
                data,
                ragged_range(offsets[:-1], counts),
                doc_ranks[passage_indices],
                length,
            )
            == length
        )
        starts = ragged_range(passages["start"], counts)[is_duplicate]
        duplicate_indices, starts, stops = merge_ranges(
            passage_indices[is_duplicate], starts, starts + 1
        )
        duplicates = passages.take(duplicate_indices)
        duplicates["start"], duplicates["count"] = starts, stops - starts
        yield duplicates

        has_unmatched_window = (
            np.bincount(passage_indices[is_duplicate], minlength=len(passages))
            < passages["count"]
        )
        retained = passages.compress(has_unmatched_window)
        retained_texts = texts.filter(has_unmatched_window)


def _has_earlier_duplicate(passages: np.ndarray, texts: pa.Array) -> np.ndarray:
    text_codes = texts.dictionary_encode().indices.to_numpy()
    doc_ids = passages["doc_id"].copy()
    min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]


def _iter_passages(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, np.ndarray]]:
    """Yield (passages, anchors, text buffer, passage offsets in the buffer) per chunk of window start ranges."""
    texts, text_offsets = flatten_bytes(batch["text"])
    range_indices, starts, stops = split_ranges(starts, stops, CHUNK_BYTES)
    for chunk in chunk_slices(stops - starts + length, _SHUFFLE_BUFFER_BYTES):
        chunk_rows = rows[range_indices[chunk]]
        chunk_starts = starts[chunk]
        window_counts = stops[chunk] - starts[chunk]
        source_offsets = text_offsets[chunk_rows] + chunk_starts
        data = b"".join(
            iter_substrings(
                memoryview(texts),
                source_offsets,
                source_offsets + window_counts + length - 1,
            )
        )
        offsets = sizes_to_offsets(window_counts + length - 1)[:-1]
        run_starts, anchors = _anchor_runs(data, length)

        is_boundary = np.zeros(len(data), bool)
        is_boundary[run_starts] = is_boundary[offsets] = is_boundary[
            offsets + window_counts
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        # Windows that cross a text boundary get a stop before their start, so they are dropped.
        run_indices, passage_starts, passage_stops = split_ranges(
            boundaries[:-1],
            np.minimum(boundaries[1:], (offsets + window_counts)[segment_indices]),
            _MAX_WINDOWS_PER_PASSAGE,
        )
        segment_indices = segment_indices[run_indices]

        anchor_hashes = ((anchors ^ anchors >> 29) * _HASH_MULTIPLIER)[
            np.searchsorted(run_starts, passage_starts, side="right") - 1
        ]
        passages = np.zeros(len(passage_starts), _PASSAGE_DTYPE)
        passages["anchor"], passages["start"], passages["count"] = (
            anchor_hashes,
            passage_starts + (chunk_starts - offsets)[segment_indices],
            passage_stops - passage_starts,
        )
        for name in ("doc_id", "variant"):
            passages[name] = batch[name].to_numpy()[chunk_rows[segment_indices]]
        yield passages, anchor_hashes, data, passage_starts


def _anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows with the same anchor."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    run_starts, run_anchors = [], []
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        anchors = _window_anchors(
            words[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 8].copy(),
            length,
        )
        run_starts.append(
            chunk_start + np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        )
        run_anchors.append(anchors[run_starts[-1] - chunk_start])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)
    is_new_run = np.append(True, run_anchors[1:] != run_anchors[:-1])
    return run_starts[is_new_run], run_anchors[is_new_run]


def _window_anchors(words: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's anchor from the 64-bit word at each byte. Hashed substrings span about half a window."""
    substring_length = 8 * max(length // 16, 1)
    hashes = (
        words[: len(words) - substring_length + 8] + _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER
    for offset in range(8, substring_length, 8):
        hashes = (
            (hashes ^ hashes >> 32) + words[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    covered = 1
    num_substrings = length - substring_length + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and one representative of each distinct key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    equals_previous = np.concatenate(
        [[False], sorted_keys[1:] == sorted_keys[:-1], [False]]
    )
    is_duplicate, is_representative = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_representative[order] = (
        equals_previous[:-1] | equals_previous[1:],
        ~equals_previous[:-1],
    )
    return is_duplicate, is_representative


def _synthetic_anchors(passages: np.ndarray) -> np.ndarray:
    """Return synthetic anchors that spread passages evenly across buckets when they need not be co-located."""
    return (
        passages["doc_id"].astype(np.uint64) * _HASH_MULTIPLIER
        + (passages["start"] >> 10).astype(np.uint64)
    ) * _HASH_MULTIPLIER


def _pack_blocks(
    passages: np.ndarray,
    anchors: np.ndarray,
    buckets: int,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    sorted_keys = np.sort(
        (anchors >> 32).astype(np.int64) % buckets << 32 | np.arange(len(anchors))
    )
    order = sorted_keys & 0xFFFFFFFF
    bucket_ids = sorted_keys >> 32
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    boundaries = np.append(bucket_starts, len(order))
    passages = passages.take(order)
    data = np.empty(0, np.uint8)
    offsets = np.zeros_like(boundaries)
    if texts is not None:
        data, offsets = flatten_bytes(texts.take(order[~passages["settled"]]))
        offsets = offsets[sizes_to_offsets(~passages["settled"])[boundaries]]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "passages": binary_array(
                passages.view(np.uint8), boundaries * _PASSAGE_DTYPE.itemsize
            ),
            "text": binary_array(data, offsets),
        }
    )


def _group_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[BucketChunks]:
    """Yield an iterator of passage chunks for each bucket. Input blocks must be sorted by bucket."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for bucket, start, count in zip(
                *np.unique(batch["bucket"], return_index=True, return_counts=True)
            ):
                blocks = batch.slice(start, count)
                sizes = byte_lengths(blocks["passages"]) // 4 + byte_lengths(
                    blocks["text"]
                )
                for chunk in chunk_slices(sizes, CHUNK_BYTES):
                    passages, data = (
                        flatten_bytes(blocks[chunk][name])[0]
                        for name in ("passages", "text")
                    )
                    yield bucket, passages.view(_PASSAGE_DTYPE), data

    return (
        map(itemgetter(1, 2), group)
        for _, group in groupby(iter_chunks(), itemgetter(0))
    )


def _bucket_by_document(
    homes: int, passage_chunks: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Buffer passages and hash-partition them by document into ``homes`` buckets."""

    def build_blocks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        passages = _concat_passages(chunks)
        passages["anchor"], passages["settled"] = 0, False
        return _pack_blocks(
            passages,
            (passages["doc_id"] + passages["variant"]).astype(np.uint64)
            * _HASH_MULTIPLIER,
            homes,
        )

    pending, pending_bytes = [], 0
    for passages in passage_chunks:
        pending.append(passages)
        pending_bytes += passages.nbytes
        if pending_bytes > _SHUFFLE_BUFFER_BYTES:
            yield build_blocks(pending)
            pending, pending_bytes = [], 0
    if pending_bytes:
        yield build_blocks(pending)


def _concat_passages(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate passages as raw bytes, which is many times faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        _PASSAGE_DTYPE
    )
