"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.plans import (
    cells,
    estimates,
    gateway,
    heat_maps,
    layers,
    metrics,
    neighborhoods,
    passes,
    performance,
    shapes,
    streams,
)

_MODULES = (
    cells,
    layers,
    neighborhoods,
    passes,
    shapes,
    heat_maps,
    estimates,
    gateway,
    metrics,
    performance,
    streams,
)


@dataclass(frozen=True)
class Plan:
    """A query with its one-line summary and optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_plans() -> dict[str, Plan]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: Plan(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
