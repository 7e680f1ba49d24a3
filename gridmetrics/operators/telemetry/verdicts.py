"""Failure rates of the engines' built-in result verification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_not_null
from gridmetrics.operators.telemetry.metrics import CONFIGURATION_KEY, deduplicate_runs


def compute_failure_rates(clock_marks: DataFrame, z: float) -> DataFrame:
    """Compute the failure rate per configuration over runs that have a verification result.

    ``rate_at_least`` is the lower bound of the Wilson score interval at ``z`` standard deviations. A
    configuration is ``suspect`` if this bound exceeds its engine's overall rate, which avoids false
    positives for configurations with small sample sizes.
    """
    n_runs = F.col("runs")
    n_failed = F.col("failed")
    rate = F.col("failure_rate")
    lower_bound = (
        n_failed + z * z / 2 - z * F.sqrt(n_failed * (1 - rate) + z * z / 4)
    ) / (n_runs + z * z)
    engine_window = Window.partitionBy("engine")
    return (
        deduplicate_runs(
            clock_marks.filter(all_not_null(*CONFIGURATION_KEY, "ok")),
            *CONFIGURATION_KEY,
            "ok"
        )
        .groupBy(*CONFIGURATION_KEY)
        .agg(F.count("*").alias("runs"), F.count_if(~F.col("ok")).alias("failed"))
        .withColumn("failure_rate", n_failed / n_runs)
        .withColumn("rate_at_least", F.when(n_failed > 0, lower_bound).otherwise(0.0))
        .withColumn(
            "suspect",
            F.col("rate_at_least")
            > F.sum(n_failed).over(engine_window) / F.sum(n_runs).over(engine_window),
        )
    )
