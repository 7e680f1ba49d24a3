"""Exact deduplication by sorting on the full text."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.documents import (
    KEY,
    select_keyed_texts,
    filter_kept_documents,
    seniority,
    spread,
)
from gridmetrics.llm.splitters import Splitters, salted_sort_key, sample_for_ranges
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

_ROUTE_PREFIX_BYTES = 32


def exact_duplicates(docs: DataFrame, ignored_chars: str = WHITE_SPACE) -> DataFrame:
    """Group texts that are identical after removing ``ignored_chars``.

    Returns one row per input row, with its key, ``keep_id`` (the ID of the row kept for its group), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalized text. Each group keeps the row whose original text has the
    most code points, breaking ties by the smallest ``doc_id``.

    Normalized texts are range-partitioned on sampled splitters, and each range is sorted, spilling as needed. A row
    starts a new group unless its full content equals the previous row's. Hashes route rows but never decide equality.
    A skewed group spans several ranges; its parts are merged by sorting and comparing their first rows again.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Exactly one row per group is ``kept``, even if
    that row is duplicated. Other columns are ignored, and empty input produces empty output.
    """
    splitters = Splitters.from_sample(
        _normalize(sample_for_ranges(docs), ignored_chars).select("position")
    )
    normalized_df = (
        _normalize(docs, ignored_chars)
        .withColumn("range", splitters.range_of(F.col("position")))
        .drop("position")
    )

    is_group_start = F.col("opens_group")
    first_range, last_range = splitters.ranges_of_prefix(F.col("route"))
    flagged_df = _mark_group_starts(
        spread(normalized_df, "range"), "range"
    ).withColumns(
        {
            "text_sha256": F.when(is_group_start, F.sha2("content", 256)),
            "content": F.when(
                is_group_start & (first_range < last_range), F.col("content")
            ),
        }
    )
    local_groups = materialize(
        _add_group_stats(flagged_df, "range", F.lit(1)).withColumnRenamed(
            "group", "part"
        )
    )

    boundary_groups = local_groups.filter(F.col("content").isNotNull())
    merged_groups = _add_group_stats(
        _mark_group_starts(boundary_groups, "route"), "route", F.col("group_size")
    )
    group_stats = F.struct("keep_id", "group_size", "opens_group")
    corrections = materialize(
        merged_groups.select("range", "part", group_stats.alias("joined"))
    )
    final_stats = F.coalesce("joined", group_stats)
    return join_dimension(local_groups, corrections, ["range", "part"]).select(
        *KEY,
        final_stats["keep_id"].alias("keep_id"),
        final_stats["group_size"].alias("group_size"),
        (is_group_start & final_stats["opens_group"]).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, exact_duplicates(docs, ignored_chars))


def _normalize(docs: DataFrame, ignored_chars: str) -> DataFrame:
    content = reduce(
        lambda text, char: F.replace(text, F.lit(char)), ignored_chars, F.col("text")
    )
    precedence = F.struct(
        (-F.length("text")).alias("shortness"), seniority().alias("seniority")
    )
    # Append a hash so that texts that only share a prefix are not treated as one key spanning several ranges.
    prefix = F.substring(F.col("content").cast("binary"), 1, _ROUTE_PREFIX_BYTES)
    routing_key = F.concat(prefix, F.unhex(F.hex(F.xxhash64("content"))))
    return (
        select_keyed_texts(docs)
        .select(*KEY, content.alias("content"), precedence.alias("precedence"))
        .withColumn("route", routing_key)
        .withColumn("position", salted_sort_key(F.col("route"), *KEY))
    )


def _mark_group_starts(df: DataFrame, partition_col: str) -> DataFrame:
    """Sort by content within ``partition_col``, and add each row's ``rank`` and ``opens_group`` flag."""
    window = Window.partitionBy(partition_col).orderBy("content", "precedence")
    is_group_start = ~F.lag("content").over(window).eqNullSafe(F.col("content"))
    return df.withColumns(
        {"rank": F.row_number().over(window), "opens_group": is_group_start}
    )


def _add_group_stats(df: DataFrame, partition_col: str, weight: Column) -> DataFrame:
    """Forward-fill the rank, ID and hash of each group's first row, and sum ``weight`` into ``group_size``."""
    window = (
        Window.partitionBy(partition_col)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_fields = F.struct(
        F.col("rank").alias("group"), F.col("doc_id").alias("keep_id"), "text_sha256"
    )
    first_row = F.last(
        F.when(F.col("opens_group"), group_fields), ignorenulls=True
    ).over(window)
    filled_df = (
        df.withColumn("first", first_row)
        .drop("keep_id", "text_sha256")
        .select("*", "first.*")
        .drop("first")
    )
    return filled_df.withColumn(
        "group_size", F.sum(weight).over(Window.partitionBy(partition_col, "group"))
    )
