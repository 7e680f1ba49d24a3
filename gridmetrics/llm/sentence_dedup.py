"""Corpus-wide deduplication of sentence spans."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.documents import KEY, remove_byte_ranges, select_keyed_texts
from gridmetrics.llm.kernels.sentences import SPANS_SCHEMA, hash_spans
from gridmetrics.sources.scratch import materialize

SENTENCES_PER_SPAN = 3
MIN_SPAN_BYTES = 50
LONG_BYTES = 200


def remove_repeated_sentences(
    docs: DataFrame,
    sentences: int = SENTENCES_PER_SPAN,
    min_bytes: int = MIN_SPAN_BYTES,
    long_bytes: int = LONG_BYTES,
) -> DataFrame:
    """Remove the sentences in duplicate spans, keeping the first occurrence of each span.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed`` and the removed
    ``spans`` as byte offsets. Occurrences are ordered by ``doc_id`` and then by offset, so duplicates within a
    document are also removed.

    A sentence ends at the end of a line, or at a word ending in ``.``, ``!`` or ``?`` and at most one closing quote
    or bracket. A span consists of ``sentences`` consecutive sentences. Very short spans repeat by chance, so a span
    is extended with more sentences until it reaches ``min_bytes``. Fewer sentences also form a span if they reach
    ``long_bytes``. Spans are compared by a 96-bit hash after normalizing ASCII case and whitespace.

    All spans are grouped by hash in a single shuffle. Each task first flags its local duplicates, which are then
    salted by document. This limits skew however common a span is: as in a partial aggregation, the unsalted key
    receives only the earliest occurrence from each batch of half a million spans.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other. A row with
    a null ``doc_id`` is returned unchanged and does not affect other rows. Other columns are ignored, and empty
    input produces empty output.
    """
    if sentences < 1:
        raise ValueError(f"sentences must be at least 1, got {sentences}")
    texts = select_keyed_texts(docs)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    spans = texts_with_id.mapInArrow(
        partial(hash_spans, sentences, min_bytes, long_bytes), SPANS_SCHEMA
    )

    salt = F.when(F.col("is_repeat"), F.col("doc_id"))
    with_first_id = spans.withColumn(
        "first_id",
        F.min("doc_id").over(Window.partitionBy("hash_high", "hash_low", salt)),
    )
    duplicate_spans = with_first_id.filter(
        F.col("is_repeat") | (F.col("doc_id") > F.col("first_id"))
    )

    deduplicated = remove_byte_ranges(
        texts, materialize(duplicate_spans.select(*KEY, "item"))
    )
    return deduplicated.select(
        "doc_id",
        F.col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        "spans",
    )
