from pyspark.sql import functions as F

from gridmetrics.operators.copies import SkewedKeyPartitioner
from tests.support.frames import collect_sorted_tuples
from tests.test_physical_plans import get_shuffled_columns

TOTAL = 100_000


def test_only_skewed_keys_are_split_across_partitions(spark):
    row_id = F.col("id")
    df = spark.range(TOTAL).withColumn(
        "key", F.when(row_id % 2 == 0, 0).otherwise(row_id % 2000)
    )
    partitioner = SkewedKeyPartitioner(df, ["key"])
    partitioned_df = partitioner.count_copies().withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                partitioned_df.groupBy("task").count()
            )
        )
        < TOTAL / 10
    )
    assert collect_sorted_tuples(
        partitioned_df.groupBy("key")
        .agg(F.count_distinct("task").alias("n"))
        .filter("n > 1")
        .select("key")
    ) == [(0,)]
    assert collect_sorted_tuples(
        partitioned_df.select("key", "_part").distinct()
    ) == collect_sorted_tuples(partitioner.parts_of(df.select("key").distinct()))


def test_duplicate_rows_are_preaggregated_before_repartitioning(spark):
    df = spark.range(TOTAL).select(
        F.lit("k").alias("key"), F.when(F.col("id") % 2 > 0, F.col("id")).alias("v")
    )
    counts_df = SkewedKeyPartitioner(df, ["key"]).count_copies()
    assert sorted(
        "count" in columns for columns in get_shuffled_columns(counts_df)
    ) == [False, True]
    assert collect_sorted_tuples(counts_df.groupBy("copies").count()) == [
        (1, TOTAL // 2),
        (TOTAL // 2, 1),
    ]
