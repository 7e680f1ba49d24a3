"""Benchmark decontamination: detect documents that contain test set items."""

import pickle
from collections.abc import Iterator
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.documents import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_by_keys,
)
from gridmetrics.llm.kernels.containment import (
    MATCHES_SCHEMA,
    MinHashIndex,
    search_texts,
)
from gridmetrics.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-9
BLOCK_BYTES = 32 << 20

# Approximate index size per byte of item text, and per item signature.
_INDEX_BYTES_PER_BYTE = 4
_INDEX_BYTES_PER_ITEM = 700


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id, text``) contained in each document.

    Returns one row per input row, with its key and ``matches``, a sorted array of ``item_id, containment``.
    Containment is the fraction of an item's distinct word shingles that occur anywhere in the document. An item
    matches at or above ``threshold``. Text is lowercased and tokenized on whitespace and ASCII punctuation.

    Candidates come from MinHash signatures partitioned by size and are verified against the exact shingles. There
    are no false positives, and the false negative probability is below ``miss_rate`` for any document length.

    Documents are never shuffled. The index is broadcast in blocks with an estimated size of at most
    ``block_bytes``, and each block costs one scan of the documents.

    Null text is treated as empty, and an item with no words never matches. A text with fewer than ``shingle_words``
    words forms a single shingle, so such an item only matches a document of exactly those words. IDs may be null or
    duplicated, and duplicate items are reported once. Other columns are ignored, and either input may be empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "threshold must be in (0, 1], miss_rate in (0, 1) and shingle_words positive"
        )
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    indexes = (
        MinHashIndex(items, shingle_words, threshold, miss_rate)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    matches_df, *remaining_dfs = (_find_matches(texts, index) for index in indexes)
    if remaining_dfs:
        hits = reduce(DataFrame.union, remaining_dfs).select(
            F.struct(*KEY).alias("key"), F.explode("matches").alias("match")
        )
        extra_matches_df = hits.groupBy("key").agg(
            F.collect_set("match").alias("further")
        )
        matches_df = matches_df.join(
            extra_matches_df, F.struct(*KEY) == F.col("key"), "left"
        )
        matches_df = matches_df.withColumn(
            "matches", F.coalesce(F.concat("matches", "further"), "matches")
        )
    return matches_df.select(
        *KEY, F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Drop the rows of ``docs`` for which :func:`find_contamination` finds a match, preserving all columns."""
    return exclude_by_keys(
        docs,
        find_contamination(docs, benchmark, **kwargs).filter(
            F.array_size("matches") > 0
        ),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks. Only a single-item block can exceed ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    estimated_bytes = (
        F.octet_length("text").cast("long") * _INDEX_BYTES_PER_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    num_blocks = 1
    while True:
        block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_stats = (
            items.groupBy(block_col).agg(F.sum(estimated_bytes), F.count("*")).collect()
        )
        max_size = max(
            (size for _, size, num_items in block_stats if num_items > 1), default=0
        )
        if max_size <= block_bytes:
            break
        num_blocks = ceil(num_blocks * 1.2 * max_size / block_bytes)
    for block_id in [row[0] for row in block_stats] or [0]:
        yield items.filter(block_col == block_id).toArrow()


def _find_matches(texts: DataFrame, index: MinHashIndex) -> DataFrame:
    # Use cloudpickle to serialize the class by value, since it is not installed on the executors.
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )
    schema = f"doc_id long, variant int, matches {MATCHES_SCHEMA}"
    matches_df = materialize(
        texts.mapInArrow(
            lambda batches: search_texts(pickle.loads(broadcast_index.value), batches),
            schema,
        )
    )
    broadcast_index.destroy()
    return matches_df
