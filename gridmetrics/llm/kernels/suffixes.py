"""Bounded-depth suffix arrays and their longest previous factor (LPF) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, doc_ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix in ``starts`` with any suffix of a lower document rank.

    Lengths are capped at ``depth``, and every suffix must be at least that long. In suffix array order, common prefix
    length never increases with distance, so the best match is the nearest suffix of a lower document rank on either
    side (Crochemore and Ilie, "Computing longest previous factor in linear time", IPL 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes.take(suffix_array, axis=0)
    doc_ranks = doc_ranks[suffix_array]
    left_indices = previous_smaller(doc_ranks)
    right_indices = len(doc_ranks) - 1 - previous_smaller(doc_ranks[::-1])[::-1]
    factors = np.zeros(len(doc_ranks), np.int64)
    factors[suffix_array] = np.maximum(
        _common_prefix_lengths(prefixes, left_indices),
        _common_prefix_lengths(prefixes, right_indices),
    )
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or -1. Values must be non-negative."""
    # Sparse table: minima[k][i] is the minimum of the 2^k values before index i, or -1 if there are fewer.
    minima = [np.concatenate([[-1], values[:-1]], dtype=values.dtype)]
    while (step := 1 << len(minima) - 1) < len(values):
        minima.append(np.minimum(minima[-1], np.roll(minima[-1], step)))
    positions = np.arange(len(values))
    for level in reversed(range(len(minima))):
        positions -= (minima[level].take(positions) >= values) * (1 << level)
    return positions - 1


def _common_prefix_lengths(
    prefixes: np.ndarray, other_indices: np.ndarray
) -> np.ndarray:
    """Return each row's common prefix length with the row at ``other_indices``, or 0 if that index is out of range."""
    num_rows, depth = prefixes.shape
    is_mismatch = np.ones((num_rows, depth + 1), bool)
    np.not_equal(
        prefixes,
        prefixes.take(other_indices, axis=0, mode="clip"),
        out=is_mismatch[:, :depth],
    )
    return np.where(
        (other_indices >= 0) & (other_indices < num_rows), is_mismatch.argmax(axis=1), 0
    )
