"""Helpers for building array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_array(values: Iterable[int]) -> Column:
    """Build an array literal in one JVM call; ``lit`` would need several calls per element."""
    return F.expr(f"array({', '.join(map(str, values))})")


def dense_array(entries: Column, length: Column, fill_value: Column) -> Column:
    """Expand sparse entries into an array of size ``length``, filling the gaps with ``fill_value``.

    ``entries`` is an array of ``(slot, v)`` structs in ascending order of ``slot``, the zero-based index of ``v``.
    Each value is emitted with its preceding padding, so the cost is one array copy and no search.
    """

    def prefix_length(entry_count: Column) -> Column:
        return F.coalesce(F.get(entries, entry_count - 1)["slot"] + 1, F.lit(0))

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.array_append(
            F.array_repeat(fill_value, entry["slot"] - prefix_length(index)), entry["v"]
        )

    trailing_padding = F.array_repeat(
        fill_value, length - prefix_length(F.array_size(entries))
    )
    return F.concat(F.flatten(F.transform(entries, pad_entry)), trailing_padding)
