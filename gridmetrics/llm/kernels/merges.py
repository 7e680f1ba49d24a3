"""Byte-level BPE pre-tokenization, encoding and decoding."""

import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gridmetrics.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    chunk_text_batches,
)

# Pre-tokenization pattern for GPT-2 family vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern has no lookbehind, so chunking only affects boundaries within a contraction's length of a chunk edge.
MARGIN = 4

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)

_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_PRETOKEN_BYTES = 64
_IDS_PER_CHUNK = 1 << 18


def build_character_classes() -> np.ndarray:
    """Map every code point to its :data:`SPLIT_PATTERN` character class, using tiktoken's Unicode version."""
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.int8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE_SPACE, r"\s"),
    ):
        # An encoding drops characters that its pattern does not match, so a round trip acts as a filter.
        encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, encoding.decode(encoding.encode_ordinary(characters))))
        ] = char_class
    return char_classes


def split_texts(char_classes: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return the length in characters of each :data:`SPLIT_PATTERN` match in each text.

    Boundary detection is vectorized, which is several times faster than running the regex.
    """
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(
        "".join([*texts.to_pylist(), "\0" * MARGIN]).encode("utf-32-le"), np.uint32
    )
    classes = char_classes.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start | (classes != np.roll(classes, 1))

    # The last whitespace character before a word is its own pre-token, except a plain space, which prefixes the word.
    last_space = np.flatnonzero(
        (classes[:-1] == _WHITE_SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_space], is_boundary[last_space + 1] = True, code_points[
        last_space
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + step] == ord(letter))
                & ~is_text_start[positions + step]
            ]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_boundary)
    return list_array(
        np.diff(boundaries), np.diff(np.searchsorted(boundaries, offsets))
    )


def cut_chunks(
    size: int, overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into chunks of up to ``size + overlap`` characters, with ``start`` offsets ``size`` apart."""
    for batch in chunk_text_batches(batches):
        texts = batch["text"].to_pylist()
        rows, starts = zip(
            *(
                (row, start)
                for row, text in enumerate(texts)
                for start in range(0, len(text) - overlap, size)
            )
        )
        chunks = [
            texts[row][start : start + size + overlap]
            for row, start in zip(rows, starts)
        ]
        parent_rows = batch.drop_columns("text").take(list(rows))
        yield parent_rows.append_column("start", pa.array(starts)).append_column(
            "text", pa.array(chunks)
        )


def split_chunks(
    char_classes: np.ndarray, size: int, overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each chunk's pre-token ``lengths`` and the pre-token boundaries in its ``head`` and ``tail`` overlaps.

    Boundaries are offsets from the start of the document. Those within :data:`MARGIN` of a chunk edge are excluded.
    """
    for batch in chunk_text_batches(batches):
        lengths = split_texts(char_classes, batch["text"])
        rows, ends = _pretoken_rows_and_ends(lengths)
        batch = batch.append_column("lengths", lengths)
        for name, overlap_start in (("head", 0), ("tail", size)):
            in_overlap = (ends >= overlap_start + MARGIN) & (
                ends <= overlap_start + overlap - MARGIN
            )
            boundaries = batch["start"].to_numpy()[rows[in_overlap]] + ends[in_overlap]
            batch = batch.append_column(
                name,
                list_array(
                    boundaries, np.bincount(rows[in_overlap], minlength=len(batch))
                ),
            )
        yield batch


def encode_texts(
    ranks: dict[bytes, int], char_classes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each ``text`` between the boundaries ``first`` and ``stop``, replacing those columns with token ``ids``.

    ``lengths``, which is also dropped, holds the pre-token lengths, or null if the text is not yet pre-tokenized.
    """
    cache = _TokenIdCache(ranks)
    for batch in chunk_text_batches(batches):
        lengths = (
            split_texts(char_classes, batch["text"])
            if batch["lengths"].null_count
            else batch["lengths"]
        )
        rows, ends = _pretoken_rows_and_ends(lengths)
        in_range = (ends > batch["first"].to_numpy()[rows]) & (
            ends <= batch["stop"].to_numpy()[rows]
        )

        data, _ = flatten_bytes(batch["text"])
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        pretokens = binary_array(
            data, character_starts[sizes_to_offsets(lengths.flatten().to_numpy())]
        ).dictionary_encode()
        packed_ids = pa.array(
            map(cache.__getitem__, pretokens.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids, offsets = flatten_bytes(
            packed_ids.take(pretokens.indices.filter(in_range))
        )
        counts = (
            np.diff(offsets[np.searchsorted(rows[in_range], np.arange(len(batch) + 1))])
            // 4
        )
        passthrough = batch.drop_columns(["text", "lengths", "first", "stop"])
        yield passthrough.append_column("ids", list_array(ids.view(np.int32), counts))


def decode_token_ids(vocab: pa.BinaryArray, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes using ``vocab``. Lists with a null or unknown id decode to null."""
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded = [pa.array([], pa.binary())]
    for chunk in chunk_slices(counts, _IDS_PER_CHUNK):
        ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        list_offsets = sizes_to_offsets(counts[chunk])
        tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
        data, offsets = flatten_bytes(tokens)
        all_ids_valid = (
            np.diff(np.searchsorted(np.flatnonzero(tokens.is_null()), list_offsets))
            == 0
        )
        decoded.append(
            pc.if_else(
                pc.and_(all_ids_valid, id_lists[chunk].is_valid()),
                binary_array(data, offsets[list_offsets]),
                None,
            )
        )
    return pa.concat_arrays(decoded)


class _TokenIdCache(dict):
    """Bounded cache that maps pre-tokens to packed 32-bit token ids, encoding them on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # The pattern matches the entire input, so tiktoken only applies BPE merges to a single pre-token.
        encoding = tiktoken.Encoding(
            "merges", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = encoding.encode_ordinary

    def __missing__(self, pretoken: bytes) -> bytes:
        packed_ids = array("i", self._merge(pretoken.decode())).tobytes()
        # Frequent pre-tokens tend to appear early, so entries are never evicted.
        if (
            len(self) < _MAX_CACHE_ENTRIES
            and len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES
        ):
            self[pretoken] = packed_ids
        return packed_ids


def _pretoken_rows_and_ends(lengths: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's row index and its end offset within that row's text."""
    counts = pc.list_value_length(lengths).to_numpy()
    offsets = sizes_to_offsets(lengths.flatten().to_numpy())
    return parent_indices(counts), offsets[1:] - np.repeat(
        offsets[sizes_to_offsets(counts)[:-1]], counts
    )
