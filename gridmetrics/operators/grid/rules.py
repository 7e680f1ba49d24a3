"""Neighbour-count rules that determine when a cell is kept and when an empty position is filled."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_NEIGHBORS = 8


@dataclass(frozen=True)
class Rule:
    """Keeps cells with a neighbour count in ``keep`` and fills empty positions with a count in ``add``."""

    keep: Collection[int]
    add: Collection[int] = ()

    def __post_init__(self) -> None:
        if not self.keep or not set(self.keep) <= set(range(MAX_NEIGHBORS + 1)):
            raise ValueError(
                f"keep must be a non-empty set of counts in 0..8, got {self.keep}"
            )
        if not set(self.add) <= set(range(1, MAX_NEIGHBORS + 1)):
            raise ValueError(
                f"add must hold counts in 1..8, as 0 would fill all empty space; got {self.add}"
            )

    def masks(self) -> tuple[int, int]:
        """Return ``keep`` and ``add`` as bitmasks, where bit n represents n neighbours."""
        return sum(1 << n for n in set(self.keep)), sum(1 << n for n in set(self.add))


# The rule used by both board engines.
STANDARD_RULE = Rule(keep=(2, 3), add=(3,))
# Removes isolated cells and fills holes.
DESPECKLE_RULE = Rule(keep=range(2, 9), add=range(5, 9))


def validate_catalog_rules(grids: DataFrame) -> DataFrame:
    """Validate each catalogued grid's settings and return ``grid_id, valid, keep, add, passes, height, width``.

    Valid settings satisfy the :class:`Rule` constraints and have a non-negative pass count; any null
    fails these checks. ``keep`` and ``add`` are bitmasks, as in :meth:`Rule.masks`.
    """
    is_valid = (
        (F.array_size("keep_counts") > 0)
        & F.forall("keep_counts", lambda n: n.between(0, MAX_NEIGHBORS))
        & F.forall("add_counts", lambda n: n.between(1, MAX_NEIGHBORS))
        & (F.col("passes") >= 0)
    )
    return grids.select(
        "grid_id",
        F.coalesce(is_valid, F.lit(False)).alias("valid"),
        _counts_to_bitmask("keep_counts").alias("keep"),
        _counts_to_bitmask("add_counts").alias("add"),
        "passes",
        "height",
        "width",
    )


def _counts_to_bitmask(counts_col: str) -> Column:
    return F.aggregate(
        counts_col,
        F.lit(0),
        lambda mask, n: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1), n)),
    )
