"""Pre-tokenization for SentencePiece BPE models: split text into segments that are encoded independently.

A pre-token is either a newline, or a run of spaces plus the following text up to the next space or newline.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gridmetrics.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    parent_indices,
    chunk_text_batches,
)

# SentencePiece's space marker. It is also treated as a space when it appears in input text.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_CHUNK_BYTES = 4 << 20
_MAX_PENDING_PRETOKENS = 1 << 19


def validate_model(model: bytes) -> None:
    """Raise ``ValueError`` unless the token counts of a text's pre-tokens sum to the token count of the text."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any("\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("The model has pieces that span words or hold a line feed")
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t\n "
    if (
        processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
        or "<0x0A>" not in pieces
    ):
        raise ValueError(
            "The model must only put a space before a text, and must fall back on bytes"
        )


def corpus_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated ``pretoken, frequency`` counts for the texts."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(partial_counts)
        dict_encoded = combined["values"].dictionary_encode()
        counts = np.bincount(
            dict_encoded.indices.to_numpy(), combined["counts"].to_numpy()
        )
        return pa.record_batch(
            {"pretoken": dict_encoded.dictionary, "frequency": counts.astype(np.int64)}
        )

    pending = []
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        pending.append(
            pa.RecordBatch.from_struct_array(
                _pretokenize(batch["text"])[0].value_counts()
            )
        )
        if sum(map(len, pending)) > _MAX_PENDING_PRETOKENS:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def count_pieces(
    model: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``pieces`` column with the token count of each ``pretoken``."""
    processor = SentencePieceProcessor(model_proto=model)
    # Prepend a newline so the model's dummy prefix space does not merge with the pre-token.
    overhead = len(processor.encode("\n"))
    for batch in batches:
        encoded = processor.encode(
            [b"\n" + pretoken for pretoken in batch["pretoken"].to_pylist()],
            num_threads=1,
        )
        yield batch.append_column(
            "pieces", pa.array([len(ids) - overhead for ids in encoded], pa.int64())
        )


def join_pretoken_frequencies(
    common_pretokens: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each text's pre-token frequencies to ``common_pretokens``, a ``pretoken, pieces`` lookup table.

    Replace ``text`` with ``n_tokens``, the token count of the matched pre-tokens, and ``rare``, a list of the
    unmatched pre-tokens and their frequencies.
    """
    lookup_keys = common_pretokens["pretoken"].combine_chunks()
    piece_counts = np.append(common_pretokens["pieces"].to_numpy(), 0)
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        pretokens, rows = _pretokenize(batch["text"])
        dict_encoded = pretokens.dictionary_encode()
        pairs, frequencies = np.unique(
            rows << 32 | dict_encoded.indices.to_numpy(), return_counts=True
        )
        rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
        lookup_indices = (
            pc.index_in(dict_encoded.dictionary, lookup_keys)
            .fill_null(-1)
            .to_numpy()[codes]
        )
        n_tokens = np.bincount(
            rows, frequencies * piece_counts[lookup_indices], len(batch)
        ).astype(np.int64)
        is_rare = lookup_indices < 0
        rare = pa.StructArray.from_arrays(
            [dict_encoded.dictionary.take(codes[is_rare]), frequencies[is_rare]],
            ["pretoken", "frequency"],
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(n_tokens))
            .append_column(
                "rare",
                list_array(rare, np.bincount(rows[is_rare], minlength=len(batch))),
            )
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened pre-tokens of all texts and the row index of each pre-token."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), parent_indices(
        np.diff(np.searchsorted(boundaries, offsets))
    )
