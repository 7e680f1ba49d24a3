"""Exact substring deduplication across documents using partitioned suffix arrays."""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.documents import (
    remove_byte_ranges,
    select_keyed_texts,
    spread,
    join_ranges,
)
from gridmetrics.llm.kernels import passages
from gridmetrics.llm.kernels.cuts import RANGES_SCHEMA
from gridmetrics.session import session_settings, get_shuffle_partitions
from gridmetrics.sources.scratch import materialize_and_measure

MIN_LENGTH = 50

# The bucket count scales with the input size so that each bucket uses a few megabytes of task memory.
TEXT_BYTES_PER_BUCKET = 1 << 21
SUFFIXES_PER_BUCKET = 1 << 17

# A passage's bucket depends on the texts batched with it, so output from two task attempts must not mix unless
# their input order matches. Spark verifies this for the first shuffle, and a sort-merge join ensures it for the second.
_FULL_RETRY_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}


def remove_repeated_bytes(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining bytes as ``kept``, ``n_bytes``, ``n_removed`` and the
    removed ``spans``. Matches are computed on the original input and never cross document boundaries. A removal
    may split a UTF-8 character.

    No global suffix array is built. Suffixes are bucketed by a hash that depends only on their first
    ``min_length`` bytes, so all matches of that length fall within one bucket. An initial shuffle of just
    the hashes prunes suffixes whose hash is unique. For the remaining candidates, each bucket sorts the
    actual bytes and finds earlier matches using its longest-previous-factor array, so hash collisions
    affect performance but not correctness.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other. A row with
    a null ``doc_id`` is returned unchanged and does not affect other rows. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_length < 8:
        raise ValueError(f"min_length must be at least 8, got {min_length}")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())

    n_buckets = _bucket_count(
        spark,
        texts_with_id.agg(F.sum(F.octet_length("text"))).first()[0],
        TEXT_BYTES_PER_BUCKET,
    )
    anchors = _shuffle_by_bucket(
        texts_with_id, partial(passages.send_anchors, min_length, n_buckets)
    )
    shared_anchors = _shuffle_by_bucket(
        anchors, partial(passages.find_shared_anchors, n_buckets)
    )
    start_ranges = shared_anchors.mapInArrow(
        partial(passages.unite_windows, 1), RANGES_SCHEMA
    )
    range_length = F.col("item").bitwiseAND(0xFFFFFFFF) - F.shiftright("item", 32)
    with session_settings(spark, _FULL_RETRY_SETTINGS):
        start_ranges, n_suffixes = materialize_and_measure(
            start_ranges, F.sum(range_length)
        )

    emit_passages = partial(
        passages.send_passages,
        min_length,
        _bucket_count(spark, n_suffixes, SUFFIXES_PER_BUCKET),
    )
    candidates = _shuffle_by_bucket(
        join_ranges(texts.hint("merge"), start_ranges, "inner"), emit_passages
    )
    duplicates = _shuffle_by_bucket(
        candidates, partial(passages.find_later_copies, min_length, n_buckets)
    )
    return remove_byte_ranges(
        texts,
        duplicates.mapInArrow(
            partial(passages.unite_windows, min_length), RANGES_SCHEMA
        ),
    )


def _bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the bucket count for ``total_size``, rounded up to a multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * ceil((total_size or 1) / (bucket_size * n_partitions))


def _shuffle_by_bucket(df: DataFrame, make_blocks: Callable) -> DataFrame:
    """Map rows to blocks, then repartition and sort the blocks by bucket."""
    return spread(
        df.mapInArrow(make_blocks, passages.BLOCKS_SCHEMA), "bucket"
    ).sortWithinPartitions("bucket")
