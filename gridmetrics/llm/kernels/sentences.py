"""Vectorized sentence segmentation and hashing of spans of consecutive sentences."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from gridmetrics.llm.kernels.arrays import iter_substrings, chunk_text_batches
from gridmetrics.llm.kernels.cuts import RANGES_SCHEMA, range_columns
from gridmetrics.llm.kernels.words import NON_SPACES, Words

SPANS_SCHEMA = f"{RANGES_SCHEMA}, hash_high long, hash_low int, is_repeat boolean"

# Number of spans buffered for duplicate detection before the shuffle (about 17 MB).
_SPANS_PER_BATCH = 1 << 19
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


def hash_spans(
    sentences: int, min_bytes: int, long_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range and 96-bit hash of every sentence span, flagging duplicates found before the shuffle."""
    pending, num_spans = [], 0
    for batch in chunk_text_batches(batches):
        pending.append(_build_hashed_spans(batch, sentences, min_bytes, long_bytes))
        num_spans += len(pending[-1])
        if num_spans >= _SPANS_PER_BATCH:
            yield _mark_duplicate_spans(pa.concat_batches(pending))
            pending, num_spans = [], 0
    if num_spans:
        yield _mark_duplicate_spans(pa.concat_batches(pending))


def _build_hashed_spans(
    batch: pa.RecordBatch, sentences: int, min_bytes: int, long_bytes: int
) -> pa.RecordBatch:
    """Return the hashed spans of a batch. ``is_echo`` flags duplicates of an earlier span in the same text."""
    words = Words(batch["text"], NON_SPACES)
    sentence_starts = _find_sentence_starts(words)
    rows = np.searchsorted(words.first, sentence_starts, side="right") - 1
    boundaries = np.append(words.starts[sentence_starts], len(words.data))
    span_starts, span_stops = _find_span_bounds(
        boundaries,
        np.searchsorted(rows, rows, side="right"),
        sentences,
        min_bytes,
        long_bytes,
    )

    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            iter_substrings(
                words.data, boundaries[span_starts], boundaries[span_stops]
            ),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    # A sentence includes its trailing whitespace, up to the end of its text.
    sentence_offsets = np.append(words.origins[sentence_starts], len(words.source))
    rows = rows[span_starts]
    text_start = words.source_offsets[rows]
    text_stop = words.source_offsets[rows + 1] - 1
    starts = sentence_offsets[span_starts] - text_start
    stops = np.minimum(sentence_offsets[span_stops], text_stop) - text_start
    range_cols = range_columns(
        batch["doc_id"].to_numpy()[rows],
        batch["variant"].to_numpy()[rows],
        starts,
        stops,
    )
    is_duplicate_in_text = np.ones(len(rows), bool)
    is_duplicate_in_text[np.unique(high + rows, return_index=True)[1]] = False
    return pa.record_batch(
        range_cols
        | {
            "hash_high": high.copy(),
            "hash_low": low.astype(np.int32),
            "is_echo": is_duplicate_in_text,
        }
    )


def _mark_duplicate_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Set ``is_repeat`` on spans seen earlier in the same text or under a smaller ``doc_id`` in this batch."""
    order = np.argsort(spans["hash_high"].to_numpy())
    high, low, doc_ids = (
        spans[name].to_numpy()[order] for name in ("hash_high", "hash_low", "doc_id")
    )
    group_starts = np.flatnonzero(
        np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    )
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_repeat = spans["is_echo"].to_numpy(zero_copy_only=False, writable=True)
    is_repeat[order[doc_ids > min_doc_ids]] = True
    return spans.drop_columns("is_echo").append_column("is_repeat", pa.array(is_repeat))


def _find_sentence_starts(words: Words) -> np.ndarray:
    """Return the indices of words that follow a sentence terminator or start a line."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte_offsets = words.starts[1:] - 2
    last_byte_offsets -= np.isin(data[last_byte_offsets], _CLOSING_PUNCTUATION)
    is_sentence_start = np.concatenate(
        [[True], np.isin(data[last_byte_offsets], _SENTENCE_TERMINATORS)]
    )
    newline_offsets = np.flatnonzero(np.frombuffer(words.source, np.uint8) == ord("\n"))
    is_sentence_start[np.searchsorted(words.origins, newline_offsets)] = True
    return np.flatnonzero(is_sentence_start[:-1])


def _find_span_bounds(
    boundaries: np.ndarray,
    text_stops: np.ndarray,
    sentences: int,
    min_bytes: int,
    long_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's [start, stop) sentence indices. ``text_stops`` is the stop index of each sentence's text."""
    starts = np.arange(len(text_stops))
    stops = starts[:, None] + np.arange(1, sentences + 1)
    stops[:, -1] = np.maximum(
        stops[:, -1], np.searchsorted(boundaries, boundaries[:-1] + min_bytes)
    )
    is_valid = stops <= text_stops[:, None]
    is_valid[:, :-1] &= (
        boundaries.take(stops[:, :-1], mode="clip") - boundaries[:-1, None]
        >= long_bytes
    )
    return np.nonzero(is_valid)[0], stops[is_valid]
