"""Count exact duplicate rows in a single shuffle that also co-locates rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.session import get_shuffle_partitions

_SAMPLE_FRACTION = 1 / 100
# Caps the number of salted keys regardless of input size, which bounds the data collected and broadcast.
_MAX_SPLIT_KEYS = 100_000

# Many small salt buckets balance the load across tasks, but very small ones compress poorly.
_PARTS_PER_TASK = 32
_MIN_PART_ROWS = 500
# A task holds its rows twice (in the partial and final aggregates) and may receive more rows than average.
_TASKS_PER_PARTITION = 4


class SkewedKeyPartitioner:
    """Partitions ``df`` by a non-null key and a salt, ``_part``, that is the same for identical rows.

    Each key has one salt bucket unless sampling shows that it is skewed. The sample only affects partitioning.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._rows, self._on = df, list(on)
        self._key = F.xxhash64(*on)
        self._content = F.xxhash64(*df.columns)
        self._tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        skew_stats = self._measure_large()
        is_key_total = F.col("content").isNull()
        self._split_keys = skew_stats.filter(is_key_total).drop("content")
        hot_row_stats = skew_stats.filter(
            ~is_key_total & (F.col("_parts") > _PARTS_PER_TASK / 2)
        )
        self._hot_rows = [row.content for row in hot_row_stats.collect()]

    def count_copies(self) -> DataFrame:
        """Return the distinct rows with their occurrence count in ``copies``, partitioned by key and ``_part``.

        Only hot rows are pre-aggregated on the map side, so that their duplicates do not all go to one task.
        """
        # Put string columns last: adjacent rows tend to share their values, and they compress best grouped there.
        string_columns = [
            name for name, dtype in self._rows.dtypes if dtype == "string"
        ]
        columns = [*self._rows.drop(*string_columns).columns, *string_columns]
        is_hot = self._content.isin(self._hot_rows)
        hot_row_counts = (
            self._rows.filter(is_hot)
            .groupBy(*columns)
            .agg(F.count("*").alias("copies"))
        )
        other_rows = self._rows.filter(~is_hot).withColumn("copies", F.lit(1))
        salt = F.pmod(self._content, F.col("_parts"))
        return (
            self._with_parts(other_rows.unionByName(hot_row_counts))
            .select(*columns, "_parts", "copies")
            .repartition(self._tasks, *self._on, salt)
            .groupBy(*columns, salt.alias("_part"))
            .agg(F.sum("copies").alias("copies"))
        )

    def parts_of(self, keys: DataFrame) -> DataFrame:
        """Replicate each key of another table once per possible ``_part`` salt value for that key."""
        typed_keys = keys.select(
            *(F.col(name).cast(self._rows.schema[name].dataType) for name in self._on)
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return self._with_parts(typed_keys).select(*self._on, salts.alias("_part"))

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self._split_keys), self._key == F.col("_key"), "left"
        ).fillna({"_parts": 1})

    def _measure_large(self) -> DataFrame:
        """Estimate the bucket count ``_parts`` for each key and row hash (``content``) that exceeds one bucket.

        The result is collected to the driver because recomputing the sample may produce different rows.
        """
        sample = (
            self._rows.sample(_SAMPLE_FRACTION, seed=0)
            .select(self._key, self._content)
            .toDF("_key", "content")
        )
        counts = sample.rollup("_key", "content").count()
        row_count = F.col("count")
        sample_size = counts.select(F.max("count")).scalar()
        bucket_size = F.greatest(
            sample_size / (self._tasks * _PARTS_PER_TASK),
            F.lit(_MIN_PART_ROWS * _SAMPLE_FRACTION),
        )
        skewed_counts = counts.filter(
            (row_count > bucket_size) & (row_count > sample_size / _MAX_SPLIT_KEYS)
        )
        bucket_counts = skewed_counts.select(
            "_key", "content", F.ceil(row_count / bucket_size).alias("_parts")
        )
        return self._rows.sparkSession.createDataFrame(bucket_counts.toArrow())
