"""Helpers for configuring and starting streaming queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridmetrics.session import is_local, session_settings
from gridmetrics.sources.versioned import VersionedTable

# Most of these jobs accept arbitrarily late data, so their state grows with the number of keys.
# Default to on-disk RocksDB state with changelog checkpointing, unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. By default it processes all available data and then stops.

    With an ``every`` interval, such as ``"30 seconds"``, it keeps running. ``files_per_batch`` limits micro-batch size.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_root: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state under ``checkpoint_root``."""
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", f"{checkpoint_root}/checkpoint")
            .trigger(**trigger_kwargs)
            .start()
        )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    key: Sequence[str],
    table: str,
    checkpoint_root: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregate into a :class:`VersionedTable` whenever they change.

    The rows hold totals rather than increments, so replaying a batch after a failure is idempotent.
    """
    spark = aggregate_df.sparkSession
    target_table = VersionedTable(spark, table)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target_table.upsert(batch_df, key)

    return start(
        spark,
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_root,
        trigger_config,
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
