"""Feature counting and text scoring using hashed byte trigrams of each text's letters."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gridmetrics.llm.kernels.arrays import (
    CHUNK_BYTES,
    byte_lengths,
    sizes_to_offsets,
    chunk_slices,
    chunk_text_batches,
)
from gridmetrics.llm.kernels.words import LETTERS, Words

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# An odd multiplier (2^32 divided by the golden ratio) mixes low bits into high ones.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_by_label(
    labels: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences per ``label``, yielding a ``count`` per flattened (label, feature) index ``slot``."""
    counts = np.zeros(labels * NUM_FEATURES, np.int64)
    for batch in chunk_text_batches(batches):
        features, sizes = _extract_features(batch["text"])
        np.add.at(
            counts,
            np.repeat(batch["label"].to_numpy() * NUM_FEATURES, sizes) + features,
            1,
        )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots, "count": counts[slots]})


def sum_weights(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Sum each text's feature weights for every row of ``weights``. Return null for texts with no features."""
    scores = np.zeros((len(texts), len(weights)))
    has_letters = np.zeros(len(texts), bool)
    for chunk in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
        features, sizes = _extract_features(texts[chunk])
        has_letters[chunk] = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        for label, label_weights in enumerate(weights):
            scores[chunk][sizes > 0, label] = np.add.reduceat(
                label_weights.take(features), starts
            )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights)
    return pa.ListArray.from_arrays(
        offsets, scores.ravel(), mask=pa.array(~has_letters)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened features and the feature count per text. Words are padded with a single space."""
    words = Words(texts, LETTERS)
    boundaries = words.starts[words.first]
    trigrams = (
        np.ndarray(len(words.data), "<u4", b" " + words.data + b"   ", strides=1)
        & 0xFFFFFF
    )
    lengths = np.diff(boundaries)
    valid_trigrams = np.delete(trigrams, boundaries[1:][lengths > 0] - 1)
    return (valid_trigrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS).astype(
        np.int64
    ), np.maximum(lengths - 1, 0)
