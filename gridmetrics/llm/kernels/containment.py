"""MinHash containment search for short items in long texts.

A containment threshold bounds the Jaccard similarity only if both set sizes are bounded, and tighter size bounds
require fewer hash functions (Zhu et al., "LSH Ensemble", VLDB 2016). Items are therefore partitioned by size, and
for each partition, texts are split into segments no larger than that partition's items.

Suppose an item has q shingles, s of which occur in a text, and each segment has w shingles. For one hash function,
the item shares its MinHash value with some segment with probability at least s / (q + w - 1), regardless of where
the shingles occur in the text. This bound determines the number of hash functions per partition.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmetrics.llm.kernels.arrays import split_ranges, chunk_text_batches
from gridmetrics.llm.kernels.words import LETTERS_AND_DIGITS, Shingles, Words

MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)
# A Bloom-style prefilter rejects most MinHash values that are not indexed. It is kept small to fit in the cache too.
_FILTER_SLOTS_PER_MINHASH = 32
_MAX_FILTER_BITS = 22
# Up to this segment length, vectorizing the minimum across segments is faster than reducing each one separately.
_MAX_STACKED_SEGMENT = 32
# An odd multiplier (2^64 divided by the golden ratio) mixes low bits into high ones.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHashIndex:
    """In-memory index of MinHash signatures and exact shingles for a bounded number of items."""

    def __init__(
        self, items: pa.Table, width: int, threshold: float, miss_rate: float
    ) -> None:
        self._width, self._threshold = width, threshold
        self._ids = items["item_id"].to_pylist()
        self._items = _build_shingles(items["text"].combine_chunks(), width)
        sizes = np.array(
            [len(set(self._items.of_text(item_idx))) for item_idx in range(len(items))],
            np.int64,
        )
        nonempty_items = np.flatnonzero(sizes)
        hashes = _hash_shingles(self._items, width)
        segment_sizes = 1 << np.log2(sizes[nonempty_items]).astype(np.int64)
        collision_prob = np.maximum(threshold * sizes[nonempty_items], 1) / (
            sizes[nonempty_items] + segment_sizes - 1
        )
        required_hashes = np.ceil(
            np.log(miss_rate) / np.log(np.maximum(1 - collision_prob, miss_rate))
        ).astype(np.int64)
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 64, size=required_hashes.max(initial=0), dtype=np.uint64
            )
            | 1
        )
        signatures = np.array(
            [
                np.minimum.reduceat(
                    hashes * multiplier, self._items.first[nonempty_items]
                )
                for multiplier in multipliers
            ]
        )

        self._partitions = []
        filter_bits = min(
            (signatures.size * _FILTER_SLOTS_PER_MINHASH).bit_length(), _MAX_FILTER_BITS
        )
        self._maybe_indexed = np.zeros(1 << filter_bits, bool)
        for segment_size in np.unique(segment_sizes).tolist():
            in_partition = segment_sizes == segment_size
            num_hashes = required_hashes[in_partition].max()
            minhashes = signatures[:num_hashes, in_partition].ravel()
            order = np.argsort(minhashes)
            item_indices = np.tile(nonempty_items[in_partition], num_hashes)
            self._partitions.append(
                (
                    segment_size,
                    multipliers[:num_hashes],
                    minhashes[order],
                    item_indices[order],
                )
            )
            self._maybe_indexed[self._filter_slots(minhashes)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``item_id, containment`` matches with containment at or above the threshold."""
        shingles = _build_shingles(texts, self._width)
        matches = [[] for _ in range(len(texts))]
        for text_idx, pairs in groupby(
            sorted(self._candidates(shingles)), itemgetter(0)
        ):
            text_shingles = set(shingles.of_text(text_idx))
            for _, item_idx in pairs:
                item_shingles = set(self._items.of_text(item_idx))
                if (
                    containment := len(item_shingles & text_shingles)
                    / len(item_shingles)
                ) >= self._threshold:
                    matches[text_idx].append((self._ids[item_idx], containment))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _candidates(self, shingles: Shingles) -> set[tuple[int, int]]:
        """Return the (text index, item index) pairs that share a MinHash value in at least one segment."""
        hashes = _hash_shingles(shingles, self._width)
        candidates = set()
        for (
            segment_size,
            multipliers,
            indexed_minhashes,
            item_indices,
        ) in self._partitions:
            text_indices, starts, stops = split_ranges(
                shingles.first[:-1], shingles.first[1:], segment_size
            )
            prefiltered = map(
                self._filtered, _segment_minima(hashes, starts, stops, multipliers)
            )
            segment_indices, minhashes = map(np.concatenate, zip(*prefiltered))
            left = np.searchsorted(indexed_minhashes, minhashes)
            hits = np.flatnonzero(
                indexed_minhashes.take(left, mode="clip") == minhashes
            )
            right = np.searchsorted(indexed_minhashes, minhashes[hits], "right")
            for text_idx, start, stop in set(
                zip(
                    text_indices[segment_indices[hits]].tolist(),
                    left[hits].tolist(),
                    right.tolist(),
                )
            ):
                candidates.update(
                    (text_idx, item_idx)
                    for item_idx in item_indices[start:stop].tolist()
                )
        return candidates

    def _filtered(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the ``minhashes`` that pass the prefilter."""
        indices = self._maybe_indexed.take(self._filter_slots(minhashes)).nonzero()[0]
        return indices, minhashes[indices]

    def _filter_slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & len(self._maybe_indexed) - 1


def search_texts(
    index: MinHashIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column of each batch with the ``matches`` found in ``index``."""
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        yield batch.drop_columns("text").append_column(
            "matches", index.search(batch["text"])
        )


def _build_shingles(texts: pa.Array, width: int) -> Shingles:
    return Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS).shingles(width)


def _hash_shingles(shingles: Shingles, width: int) -> np.ndarray:
    """Compute a polynomial hash over each shingle's word hashes, padding short shingles with their last word."""
    word_hashes = _hash_words(shingles.data, shingles.word_starts)
    last_word_indices = shingles.after - 1
    hashes = np.zeros(len(last_word_indices), np.uint64)
    for offset in range(width):
        hashes += word_hashes.take(
            np.minimum(shingles.opening + offset, last_word_indices)
        )
        hashes *= _HASH_MULTIPLIER
    return _mix_bits(hashes)


def _hash_words(data: bytes, word_starts: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks. Most words fit in a single block."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).view(np.uint64)
        return _mix_bits(
            _mix_bits(uint64_view[starts] << excess_bits)
            + remaining_bytes.view(np.uint64)
        )

    starts = word_starts[:-1]
    stops = word_starts[1:] - 1
    hashes = hash_blocks(starts, stops - starts)
    long_words = np.flatnonzero(stops - starts > 8)
    parents, block_starts, _ = split_ranges(
        starts[long_words] + 8, stops[long_words], 8
    )
    np.add.at(
        hashes,
        long_words[parents],
        hash_blocks(block_starts, stops[long_words[parents]] - block_starts),
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _segment_minima(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, multipliers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the MinHash values of all segments, one array per hash function."""
    max_length = (stops - starts).max(initial=1)
    if max_length > _MAX_STACKED_SEGMENT:
        return (
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        )
    # One column per segment. A text's last segment is padded with its last shingle.
    columns = hashes[np.minimum(starts + np.arange(max_length)[:, None], stops - 1)]
    return ((columns * multiplier).min(axis=0) for multiplier in multipliers)
