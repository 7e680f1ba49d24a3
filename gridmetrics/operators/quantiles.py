"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import trunc_div
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize_and_measure

# Number of buckets per doubling of the value in the initial log-scale histogram.
BUCKETS_PER_OCTAVE = 64
# Maximum buckets per group in subsequent histograms, which bounds the work per task.
MAX_BUCKETS = 65_536


def compute_exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Compute the value at rank ``ceil(percent * n / 100)`` per group, returning ``keys``, ``n`` and ``quantile``.

    Keys must be non-null, and values must be finite and non-negative. Groups are never sorted or
    collected. Instead, the histogram bucket containing the target rank is refined iteratively until
    a single value remains. This takes two scans of ``df``, plus one for each additional factor of
    ``max_buckets`` in the size of the largest group.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be in 1..100, got {percent}")
    values = df.select(*keys, F.col(value_col).alias("value"))
    x = F.col("value")
    low = F.col("low")
    high = F.col("high")

    n = F.sum("size").over(Window.partitionBy(*keys))
    histogram = _build_histogram(
        values, keys, F.floor(F.log2(x) * BUCKETS_PER_OCTAVE)
    ).withColumns({"n": n, "rank": trunc_div(n * percent + 99, 100)})
    while True:
        ranges, num_unresolved = materialize_and_measure(
            _find_rank_bucket(histogram, keys), F.count_if(low < high)
        )
        if not num_unresolved:
            return ranges.select(*keys, "n", low.alias("quantile"))
        candidates = join_dimension(values, ranges, keys, "inner").filter(
            x.between(low, high)
        )
        bucket_by_value = (F.col("size") <= max_buckets) | (low == high)
        bucket = F.when(bucket_by_value, x - low).otherwise(
            F.floor((x - low) / (high - low) * max_buckets)
        )
        histogram = _build_histogram(candidates, [*keys, "n", "rank"], bucket)


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_bucket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each group's target ``rank``, with the rank made relative to that bucket."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("low")
    ) - F.col("size")
    ranked = histogram.select(
        *keys,
        "n",
        "low",
        "high",
        "size",
        (F.col("rank") - preceding_count).alias("rank"),
    )
    return ranked.filter(F.col("rank").between(1, F.col("size")))
