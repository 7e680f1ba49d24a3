"""Relational helpers shared by the grid and telemetry operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from gridmetrics.session import get_shuffle_partitions

NUM_SALT_BUCKETS = 32

_SAMPLE_FRACTION = 1 / 32
_MIN_HOT_ROWS = 1000
_MAX_HOT_KEYS = 256


def can_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the optimizer's size estimate is within ``max_bytes`` (default: the auto-broadcast threshold)."""
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_limit: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with one row per join key.

    A small dimension is broadcast. A larger one uses a salted join, which distributes each hot key
    across several tasks; only the dimension rows for those keys are replicated. Hot keys are detected in
    ``facts``, or in its upstream ``source`` if provided, which may be cheaper to scan. Salting also
    prevents downstream steps from reusing a partitioning on the join key alone, so adaptive query
    execution (AQE) can still split tasks further.
    """
    if can_broadcast(dimension, broadcast_limit):
        return facts.join(F.broadcast(dimension), list(on), how)
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType) for name in on)
    )
    hot_keys = _detect_hot_keys(facts if source is None else source, key_hash)
    num_salts = F.when(key_hash.isin(hot_keys), NUM_SALT_BUCKETS).otherwise(1)
    # The salt must be deterministic so a retried task sends each row to the same partition. Arrays are
    # excluded from the hash because their element order can differ between attempts.
    stable_cols = (
        field.name for field in facts.schema if _is_stable_type(field.dataType)
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*stable_cols), num_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _detect_hot_keys(df: DataFrame, key_expr: Column) -> list[int]:
    """Sample ``df`` to find keys that would each fill at least half an average shuffle partition.

    ``key_expr`` must be non-null. Returns an empty list for a streaming DataFrame.
    """
    if df.isStreaming:
        return []
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_expr.alias("value"))
        .rollup("value")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(1 + _MAX_HOT_KEYS))
    threshold = max(
        top_counts.pop(None, 0) / (2 * get_shuffle_partitions(df.sparkSession)),
        _MIN_HOT_ROWS * _SAMPLE_FRACTION,
    )
    return [key for key, count in top_counts.items() if count >= threshold]


def _is_stable_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_stable_type(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType)


def collect_items(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    expands: bool = False,
    dealt_by: str | None = None
) -> DataFrame:
    """Collect ``item`` into an ``items`` array per key, along with ``extra_aggs``. Keys must bound the array size.

    Map-side aggregation does not shrink lists, so rows are shuffled first. The sort-based aggregation
    that follows is faster with a leading hash, because string keys often share a prefix. Set ``expands``
    when a small result feeds expensive downstream work, to stop AQE from coalescing partitions by size.
    If ``df`` is already partitioned by a hash column derived from the keys, pass its name as ``dealt_by``
    to skip the shuffle.
    """
    items = F.collect_list("item").alias("items")
    if dealt_by:
        return df.groupBy(dealt_by, *keys).agg(items, *extra_aggs).drop(dealt_by)
    partition_args = [get_shuffle_partitions(df.sparkSession)] if expands else []
    grouped = df.repartition(*partition_args, *keys).groupBy(
        F.xxhash64(*keys).alias("_hash"), *keys
    )
    return grouped.agg(items, *extra_aggs).drop("_hash")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a projected expression into every filter that references it, which multiplies
    the cost of JSON parsing. Wrapping the expressions in a generator acts as an optimization barrier.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(columns_struct)))
