"""Regions (connected components of neighboring cells) and their shapes."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.kernels import components
from gridmetrics.operators.graphs import (
    EDGES_PER_TASK,
    find_connected_components,
    map_to_component_roots,
)
from gridmetrics.operators.grid.keys import CELL_KEY, GRID_KEY
from gridmetrics.operators.grid.patches import patch_tiles
from gridmetrics.operators.grid.tiles import map_tiles
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize, materialize_and_measure

TILE_SIZE = 256

_REGION_AGGREGATES = {
    "n_cells": F.sum,
    "total_v": F.sum,
    "max_r": F.max,
    "min_c": F.min,
    "max_c": F.max,
}
_REGION_COLUMNS = [*CELL_KEY, *_REGION_AGGREGATES]
_POSITIONS_TYPE = "array<struct<r: long, c: long>>"
_FRAGMENT_SCHEMA = f"r long, c long, n_cells long, total_v long, max_r long, min_c long, max_c long, seam {_POSITIONS_TYPE}"


def find_connected_regions(
    readings: DataFrame,
    tile_size: int = TILE_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the size, total value and bounds of each region, keyed by its first cell in row-major order.

    Each tile is labeled independently, which resolves all regions contained in a single tile. Only fragments
    that cross a tile boundary are merged afterwards, so no task has to hold an entire large region.
    """
    local_regions, boundary_fragments = _label_fragments(
        readings, _FRAGMENT_SCHEMA, tile_size, links_per_task
    )
    return local_regions.select(*_REGION_COLUMNS).unionByName(
        _merge_fragments(boundary_fragments).select(*_REGION_COLUMNS)
    )


def count_region_shapes(readings: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count regions by shape, ignoring translation, rotation and reflection.

    Each shape is keyed by the minimum first cell ``grid_id, r, c`` of its regions. Its row holds ``n_cells``, the
    ``short_side`` and ``long_side`` of its bounding box, and the number of regions and grids with that shape.

    Regions are compared by signature rather than cell by cell. For each of the eight orientations, the hashes of
    the cells' bounding box offsets are combined with XOR, which is order-independent and allows partial aggregation.
    The eight sorted values are orientation-invariant, so a signature takes 64 bytes regardless of region size.
    """
    local_regions, boundary_fragments = _label_fragments(
        readings,
        f"{_FRAGMENT_SCHEMA}, cells {_POSITIONS_TYPE}",
        tile_size,
        EDGES_PER_TASK,
    )
    # Include each fragment's first cell so that the join can distribute a very large region across partitions.
    fragment_cells = boundary_fragments.select(
        "id", "cells", F.struct("r", "c").alias("piece")
    )
    fragments_with_bounds = join_dimension(
        fragment_cells,
        materialize(_merge_fragments(boundary_fragments)),
        ["id"],
        "inner",
    ).drop("piece")
    cells = local_regions.unionByName(fragments_with_bounds).select(
        *_REGION_COLUMNS, F.inline("cells").alias("row", "col")
    )

    row, col, top, bottom, left, right = map(
        F.col, ("row", "col", "r", "max_r", "min_c", "max_c")
    )
    offsets = [
        (dr, dc) for dr in (row - top, bottom - row) for dc in (col - left, right - col)
    ]
    hashes = [
        F.bit_xor(F.xxhash64(*oriented))
        for offset in offsets
        for oriented in (offset, offset[::-1])
    ]
    side_lengths = bottom - top + 1, right - left + 1
    shape_key = ["signature", "n_cells", "short_side", "long_side"]
    return (
        cells.groupBy(*_REGION_COLUMNS)
        .agg(F.sort_array(F.array(*hashes)).alias("signature"))
        .withColumns(
            {
                "short_side": F.least(*side_lengths),
                "long_side": F.greatest(*side_lengths),
            }
        )
        .groupBy(*shape_key, *GRID_KEY)
        .agg(_min_struct("r", "c"), F.count("*").alias("n_regions"))
        .groupBy(*shape_key)
        .agg(
            _min_struct(*GRID_KEY, "first.r", "first.c"),
            F.sum("n_regions").alias("n_regions"),
            F.count("*").alias("n_grids"),
        )
        .select("first.*", *shape_key[1:], "n_regions", "n_grids")
    )


def _label_fragments(
    readings: DataFrame, schema: str, tile_size: int, links_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return the single-tile regions and the fragments of multi-tile regions, which share an ``id`` per region."""
    labeled = map_tiles(
        patch_tiles(readings, tile_size, halo=1),
        partial(components.fragments, tile_size),
        schema,
    )
    # The IDs are nondeterministic, so only read them from the materialized table, where task retries cannot change them.
    with_ids = labeled.withColumn("id", F.monotonically_increasing_id())
    fragments, boundary_cell_count = materialize_and_measure(
        with_ids, F.sum(F.array_size("seam"))
    )
    crosses_boundary = F.array_size("seam") > 0
    boundary_fragments = fragments.filter(crosses_boundary).drop("seam")
    if boundary_cell_count:
        boundary_fragments = map_to_component_roots(
            boundary_fragments,
            "id",
            find_connected_components(
                _links(fragments), boundary_cell_count, links_per_task
            ),
        )
    return fragments.filter(~crosses_boundary).drop("seam"), boundary_fragments


def _links(fragments: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between fragments that share a tile boundary cell (at most four fragments per cell)."""
    return (
        fragments.select(*GRID_KEY, F.col("id").alias("a"), F.inline("seam"))
        .select("a", F.min("a").over(Window.partitionBy(*CELL_KEY)).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _REGION_AGGREGATES.items()
    )
    merged = fragments.groupBy(*GRID_KEY, "id").agg(_min_struct("r", "c"), *agg_exprs)
    return merged.select(*GRID_KEY, "id", "first.*", *_REGION_AGGREGATES)


def _min_struct(*columns: str) -> Column:
    return F.min(F.struct(*columns)).alias("first")
