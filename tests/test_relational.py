import math
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from gridmetrics.operators.quantiles import compute_exact_quantile
from gridmetrics.operators.relational import NUM_SALT_BUCKETS, join_dimension
from gridmetrics.session import session_settings
from tests.support.frames import create_df, collect_sorted_tuples

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_shuffle_row_counts(plan):
    """Yield the number of shuffle records written by each Exchange node in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(index))


@pytest.mark.parametrize(
    ("percent", "max_buckets"), [(50, 32), (95, 65_536), (100, 65_536)]
)
def test_exact_quantile_matches_sort_based_result(spark, percent, max_buckets):
    rng = Random(9)
    groups = {
        "narrow": [60 + rng.random() * 1e-9 for _ in range(2000)],
        "single": [3.5],
        "ties": [0.0] * 50 + [1.0] * 50,
        "wide": [rng.lognormvariate(0, 9) for _ in range(501)],
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    assert collect_sorted_tuples(
        compute_exact_quantile(df, ["name"], "x", percent, max_buckets)
    ) == [
        (name, len(values), sorted(values)[math.ceil(percent * len(values) / 100) - 1])
        for name, values in groups.items()
    ]


def test_join_dimension_salts_hot_key_when_broadcast_is_disabled(spark):
    fact_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") < 7990, 0).otherwise(F.col("id"))
    )
    dimension_df = create_df(
        spark, "key long, label string", [(0, "hot"), (7999, "rare")]
    )
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = join_dimension(fact_df, dimension_df, ["key"])
        assert collect_sorted_tuples(joined_df.groupBy("label").count()) == [
            (None, 9),
            ("hot", 7990),
            ("rare", 1),
        ]
        assert (
            max(
                size
                for _, size in collect_sorted_tuples(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 8000 / 3
        )


def test_join_dimension_replicates_dimension_rows_only_for_hot_keys(spark):
    fact_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    )
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = join_dimension(fact_df, spark.range(1000).toDF("key"), ["key"])
        assert len(joined_df.collect()) == 9000
    assert sorted(
        get_shuffle_row_counts(joined_df._jdf.queryExecution().executedPlan())
    ) == [999 + NUM_SALT_BUCKETS, 9000]


def test_array_element_order_does_not_affect_partitioning(spark):
    fact_df = create_df(
        spark,
        "key long, items array<int>",
        [(0, items) for items in permutations(range(7))],
    )
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = join_dimension(
            fact_df, create_df(spark, "key long, label string", [(0, "hot")]), ["key"]
        )
        assert (
            len(set(collect_sorted_tuples(joined_df.select(F.spark_partition_id()))))
            == 1
        )


def test_aqe_splits_skewed_partitions_of_salted_join(spark, capsys):
    fact_df = spark.range(40_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(1).alias("key")
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with session_settings(spark, low_threshold_conf):
        joined_df = join_dimension(
            fact_df, create_df(spark, "key int, label string", [(0, "hot")]), ["key"]
        )
        counts_df = joined_df.groupBy("key").agg(F.count("label"))
        assert sorted(counts_df.collect()) == [(0, 26_666), (1, 0)]
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out
