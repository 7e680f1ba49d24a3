"""Shared helpers for operators on documents, which are rows with a ``doc_id`` and a ``text``.

Results are joined back to input rows on a composite *key*: ``doc_id`` and ``variant``, a hash of the text.
IDs can therefore be null or duplicated, and no step depends on row order or partitioning, which may change on retry.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.kernels import cuts
from gridmetrics.operators.relational import collect_items
from gridmetrics.session import get_shuffle_partitions
from gridmetrics.sources.scratch import materialize_and_measure

KEY = ("doc_id", "variant")

# Broadcast up to this many keys to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and ``text``, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def seniority() -> Column:
    """Return a sort key that orders rows by ``doc_id`` (nulls last), then by ``variant``."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by an integer ``key``, assigning keys round-robin to balance them across the shuffle partitions."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), key)


def collect_dense_counts(df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``count`` by ``slot`` into a dense array of the given shape, where ``slot`` is the flat index."""
    slots, sums = df.groupBy("slot").sum("count").toArrow().columns
    totals = np.zeros(shape)
    totals.flat[slots.to_numpy()] = sums.to_numpy()
    return totals


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys``, preserving all columns."""
    return _join_on_key(
        docs,
        _broadcast_if_small(*materialize_and_measure(keys.select(*KEY), F.count("*"))),
        "left_anti",
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which holds the key and a ``kept`` flag for each input row.

    At most one row is kept among rows with the same ID and text.
    """
    key_stats = keep_flags.groupBy(*KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    affected_keys, (num_affected, num_duplicated) = materialize_and_measure(
        affected_keys, F.struct(F.count("*"), F.count_if("kept"))
    )
    unaffected_df = _join_on_key(
        docs, _broadcast_if_small(affected_keys, num_affected), "left_anti"
    )
    if not num_duplicated:
        return unaffected_df
    duplicates_df = _join_on_key(
        docs,
        _broadcast_if_small(affected_keys.filter("kept"), num_duplicated),
        "left_semi",
    )
    return unaffected_df.union(
        duplicates_df.groupBy(*key_columns())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def join_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join each keyed text to its byte ranges, collected into the array column ``items``."""
    ranges_by_key = collect_items(ranges, KEY).toDF(
        "owner_id", "owner_variant", "items"
    )
    same_key = F.col("doc_id").eqNullSafe(F.col("owner_id")) & F.col(
        "variant"
    ).eqNullSafe(F.col("owner_variant"))
    return texts.join(ranges_by_key, same_key, how).select(*KEY, "text", "items")


def remove_byte_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove byte ranges from keyed texts.

    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``spans`` (the removed
    ranges after merging, as zero-based byte offsets).
    """
    return join_ranges(texts, ranges, "left").mapInArrow(
        cuts.cut_out, cuts.CUT_TEXTS_SCHEMA
    )


def _broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def _join_on_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_id = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("keys.doc_id"))
    same_text = F.hash(text_or_empty("docs.text")) == F.col("keys.variant")
    return docs.alias("docs").join(keys.alias("keys"), same_id & same_text, how)
