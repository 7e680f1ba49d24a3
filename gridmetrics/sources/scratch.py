"""Shared scratch storage for intermediate results that must survive executor loss."""

from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridmetrics.session import is_local, session_settings
from gridmetrics.sources.files import HadoopPath, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a result is materialized, its upstream shuffle files only waste disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_local_root: str | None = None
_application_folders: dict[tuple[str, str], str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def allow_local_scratch(local_dir: str) -> None:
    """Let single-process sessions that lack ``spark.checkpoint.dir`` use this local folder. Clusters never do."""
    global _local_root
    _local_root = Path(local_dir).resolve().as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir`` that is cleaned up when the application ends."""
    return _new_scratch_folder(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = _new_scratch_folder(spark, "step")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_and_measure(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` on ``df`` and also return the value of ``agg_expr``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("measure")))
    return materialized_df, observation.get["measure"]


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames that will not be read again. Others are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def _new_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    return HadoopPath(
        spark, _get_application_folder(spark, _get_scratch_root(spark))
    ).new_folder(prefix)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if _local_root and is_local(spark):
        return _local_root
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession, root: str) -> str:
    """Return the application's scratch directory, shared across sessions as streams create one per micro-batch."""
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _application_folders:
        folder = HadoopPath(spark, root).new_folder("gridmetrics")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]
