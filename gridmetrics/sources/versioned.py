"""A Parquet table that is replaced or updated atomically."""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmetrics.sources.files import HadoopPath, OwnFolder

# Compact a version once it has more folders than this, to keep reads cheap.
MAX_FOLDERS = 24

VersionMetadata = dict[str, Any]


class VersionedTable:
    """A table of immutable Parquet folders under ``data/``, listed by manifests under ``versions/``.

    A write creates a new folder and then commits a manifest, so readers never see a partial write, and a
    failed job leaves the previous version intact. Spark's overwrite mode guarantees neither.
    The table expects a single writer; a commit fails if a concurrent writer has committed first.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._written: list[OwnFolder] = []

    def exists(self) -> bool:
        return self._latest() is not None

    def is_started(self) -> bool:
        """Return whether any write has started, even if none was committed."""
        return any(
            name.startswith("rows-")
            for name in HadoopPath(self._spark, f"{self.path}/data").names()
        )

    def notes(self) -> VersionMetadata:
        """Return the latest version's metadata, or an empty dict before the first commit."""
        manifest = self._latest()
        return manifest["notes"] if manifest else {}

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        manifest = self._latest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self._rows(manifest)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: VersionMetadata | Callable[[], VersionMetadata] = dict,
    ) -> "VersionedTable":
        """Overwrite the table with ``df``, storing the JSON-serializable ``notes`` as version metadata.

        If ``notes`` is callable, it is called after the data is written to produce the metadata.
        """
        previous = self._latest()
        folders = [self._write(df, partition_by)]
        notes = notes() if callable(notes) else notes
        self._commit(
            {"schema": df.schema.jsonValue(), "folders": folders, "notes": notes},
            previous,
        )
        return self

    def upsert(
        self, df: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> "VersionedTable":
        """Upsert ``df`` on ``key``, which must be unique and non-null in ``df``.

        Only the incoming rows are written. The operation is idempotent.
        """
        previous = self._latest()
        if previous is None:
            return self.replace(df, partition_by)
        manifest = previous | {
            "key": list(key),
            "folders": [*previous["folders"], self._write(df, partition_by)],
        }
        if len(manifest["folders"]) > MAX_FOLDERS:
            manifest["folders"] = self._compact(manifest, partition_by)
        self._commit(manifest, previous)
        return self

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest version, for a retention policy to delete between runs."""
        manifest = self._latest()
        referenced = manifest["folders"] if manifest else []
        names = HadoopPath(self._spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _compact(
        self, manifest: dict[str, Any], partition_by: Sequence[str]
    ) -> list[str]:
        """Compact the deltas into one folder, including the base only once their total size reaches its size."""
        base_size, *delta_sizes = (
            HadoopPath(self._spark, f"{self.path}/data/{name}").size()
            for name in manifest["folders"]
        )
        start_index = 1 if sum(delta_sizes) < base_size else 0
        merged_df = self._rows(
            {**manifest, "folders": manifest["folders"][start_index:]}
        )
        return [
            *manifest["folders"][:start_index],
            self._write(merged_df, partition_by),
        ]

    def _rows(self, manifest: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        df, *delta_dfs = (
            self._spark.read.schema(schema).parquet(f"{self.path}/data/{name}")
            for name in manifest["folders"]
        )
        if delta_dfs:
            df = _apply_changes(df, delta_dfs, manifest["key"])
        return df.select(*schema.names)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = HadoopPath(self._spark, f"{self.path}/data").new_folder("rows")
        self._written.append(folder)
        df.write.partitionBy(*partition_by).parquet(folder.path)
        return folder.name

    def _version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/versions/{number:012d}.json")

    def _latest(self) -> dict[str, Any] | None:
        """Return the latest manifest, if any. Versions are contiguous from 1, so binary search avoids listing them."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            json.loads(self._version_file(latest_number).read_text())
            if latest_number
            else None
        )

    def _commit(
        self, manifest: dict[str, Any], previous: dict[str, Any] | None
    ) -> None:
        previous = previous or {"number": 0, "folders": []}
        number = previous["number"] + 1
        self._version_file(number).create_text(
            json.dumps({**manifest, "number": number})
        )
        # Delete this writer's obsolete folders during long runs, but retain the previous version for in-flight reads.
        referenced = {*manifest["folders"], *previous["folders"]}
        for folder in self._written:
            if folder.name not in referenced:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced
        ]


def _apply_changes(
    base_df: DataFrame, delta_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Merge the deltas into the base, keeping the latest row for each key."""
    numbered_dfs = (
        df.withColumn("_change", F.lit(number)) for number, df in enumerate(delta_dfs)
    )
    changes_df = reduce(DataFrame.unionByName, numbered_dfs)
    recency_rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("_change"))
    )
    latest_df = (
        changes_df.withColumn("_age", recency_rank)
        .filter(F.col("_age") == 1)
        .drop("_change", "_age")
    )
    return base_df.join(changes_df, key, "left_anti").unionByName(latest_df)
