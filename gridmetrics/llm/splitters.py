"""Column expressions for range partitioning byte strings using sampled boundaries (splitters).

Spark's range partitioner does not expose its boundaries and collects full keys to the driver. These splitters
use truncated keys and let any row look up the ranges that can contain keys with a given prefix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.session import get_shuffle_partitions

# A row's sort key is a prefix of its key followed by a salt, so that a hot key spans multiple ranges.
KEY_BYTES = 55
POSITION_BYTES = 64
SAMPLES_PER_RANGE = 40

# Sentinel bytes that never occur in UTF-8. They sort after any byte that can follow a prefix.
END_OF_KEY = b"\xfe"
END_OF_PREFIX = b"\xff"


def salted_sort_key(key: Column, *salt_cols: Column | str) -> Column:
    """Build a fixed-width sort key from ``key``. Rows with equal keys are ordered by a hash of ``salt_cols``."""
    salted_key = F.concat(
        _key_prefix(key), F.lit(END_OF_KEY), F.unhex(F.hex(F.xxhash64(*salt_cols)))
    )
    return F.rpad(salted_key, POSITION_BYTES, F.lit(b"\0"))


def sample_for_ranges(df: DataFrame) -> DataFrame:
    """Sample about :data:`SAMPLES_PER_RANGE` rows per shuffle partition."""
    sample_size = SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession)
    return df.sample(min(sample_size / max(df.count(), 1), 1.0), seed=0)


@dataclass(frozen=True)
class Splitters:
    """Sorted boundaries, packed into one byte string, that divide the sort key space into numbered ranges."""

    packed: bytes

    @classmethod
    def from_sample(cls, sampled_keys: DataFrame) -> "Splitters":
        """Choose boundaries that split the sampled sort keys evenly into one range per shuffle partition."""
        n_ranges = get_shuffle_partitions(sampled_keys.sparkSession)
        sorted_keys = sorted(bytes(row[0]) for row in sampled_keys.collect())
        return cls(
            b"".join(
                sorted_keys[len(sorted_keys) * i // n_ranges]
                for i in range(1, n_ranges)
                if sorted_keys
            )
        )

    def range_of(self, sort_key: Column) -> Column:
        """Return the range index of ``sort_key``: the number of splitters at or below it, found by binary search."""
        n_splitters = len(self.packed) // POSITION_BYTES
        steps = [
            1 << power for power in reversed(range(max(n_splitters, 1).bit_length()))
        ]

        def advance(state: Column, step: Column) -> Column:
            candidate = state["passed"] + step
            splitter = F.substring(
                F.lit(self.packed), (candidate - 1) * POSITION_BYTES + 1, POSITION_BYTES
            )
            index = F.when(
                (candidate <= n_splitters) & (splitter <= state["place"]), candidate
            ).otherwise(state["passed"])
            return F.struct(index.alias("passed"), state["place"].alias("place"))

        initial_state = F.struct(F.lit(0).alias("passed"), sort_key.alias("place"))
        return F.aggregate(
            F.lit(steps), initial_state, advance, lambda state: state["passed"]
        )

    def ranges_of_prefix(self, prefix: Column) -> tuple[Column, Column]:
        """Return the first and last range that can contain a key starting with ``prefix``."""
        return self.range_of(_key_prefix(prefix)), self.range_of(
            F.concat(_key_prefix(prefix), F.lit(END_OF_PREFIX))
        )


def _key_prefix(key: Column) -> Column:
    return F.substring(key.cast("binary"), 1, KEY_BYTES)
