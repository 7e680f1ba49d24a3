"""Vectorized word tokenization and shingling for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from gridmetrics.llm.kernels.arrays import (
    byte_lengths,
    sizes_to_offsets,
    ragged_range,
    iter_substrings,
)

SPACE = ord(" ")
# Matches the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that maps separators to spaces and lowercases A-Z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Three definitions of a word character. Non-ASCII characters count as word characters in all of them.
NON_SPACES = _build_translation_table(b"\t\n\v\f\r")
LETTERS = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)
LETTERS_AND_DIGITS = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Shingles:
    """Word n-grams over ``data``, whose words begin at the byte offsets in ``word_starts``.

    Shingle ``i`` covers words ``opening[i]`` to ``after[i]``, and text ``t`` covers shingles
    ``first[t]`` to ``first[t + 1]``. End indices are exclusive.
    """

    data: bytes
    word_starts: np.ndarray
    opening: np.ndarray
    after: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        digests = map(
            xxhash.xxh64_intdigest, self._spelled(slice(None)), repeat(HASH_SEED)
        )
        return np.fromiter(digests, np.uint64, len(self.opening))

    def of_text(self, text_index: int) -> Iterator[bytes]:
        return self._spelled(slice(self.first[text_index], self.first[text_index + 1]))

    def _spelled(self, indices: slice) -> Iterator[bytes]:
        return iter_substrings(
            self.data,
            self.word_starts[self.opening[indices]],
            self.word_starts[self.after[indices]] - 1,
        )


class Words:
    """A tokenized batch of texts, stored in ``data`` with a single space after each word.

    Word ``i`` starts at ``starts[i]``, and text ``t`` covers words ``first[t]`` to ``first[t + 1]`` (exclusive).
    ``source`` holds the original texts, each followed by a newline. In that buffer, text ``t`` starts at
    ``source_offsets[t]`` and word ``i`` at ``origins[i]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.source = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        self.source_offsets = sizes_to_offsets(byte_lengths(texts) + 1)
        translated = np.frombuffer(self.source.translate(translation_table), np.uint8)
        is_word_byte = translated != SPACE
        prev_is_word_byte = np.roll(is_word_byte, 1)
        self.origins = np.flatnonzero(is_word_byte & ~prev_is_word_byte)
        normalized = translated[is_word_byte | prev_is_word_byte]
        self.data = normalized.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(normalized == SPACE) + 1])
        self.first = np.searchsorted(self.origins, self.source_offsets)

    def shingles(self, width: int) -> Shingles:
        """Return all shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
        n_words = np.diff(self.first)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        start_indices = ragged_range(self.first[:-1], n_shingles)
        end_indices = np.minimum(
            start_indices + width, np.repeat(self.first[1:], n_shingles)
        )
        return Shingles(
            self.data,
            self.starts,
            start_indices,
            end_indices,
            sizes_to_offsets(n_shingles),
        )
