"""Tests for regions, k-cores and distances, using small tiles so that most shapes cross a tile boundary."""

from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gridmetrics.operators.grid import cores, distances
from gridmetrics.operators.grid.cores import compute_k_core
from gridmetrics.operators.grid.distances import compute_distance_histogram
from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.regions import (
    find_connected_regions,
    count_region_shapes,
)
from gridmetrics.operators.grid.tiles import Tiling
from tests.support import brute_force
from tests.support.brute_force import translate_cells, make_random_cells
from tests.support.frames import (
    collect_cell_sets,
    create_cells_df,
    collect_sorted_tuples,
)

SQUARE = set(product(range(3), repeat=2))


def make_staircase(steps):
    """Build a diagonal band whose interior cells have four neighbours, but which k-core peeling removes from a free end."""
    return {(step, step + offset) for step in range(steps) for offset in (0, 1)}


def test_regions_merge_across_tiles_and_tasks(spark):
    snake = {
        (r, c)
        for r, c in product(range(41), repeat=2)
        if r % 2 == 0 or c == (40 if r % 4 == 1 else 0)
    }
    shapes = {
        "snake": snake,
        "diagonals": {
            (step, sign * step) for step in range(-30, 30) for sign in (1, -1)
        },
        "soup": make_random_cells(4, range(-25, 25), range(-25, 25), 0.4),
    }
    grids = {
        name: {(r, c): r - 2 * c for r, c in cells} for name, cells in shapes.items()
    }
    actual = collect_sorted_tuples(
        find_connected_regions(
            create_cells_df(spark, grids), tile_size=8, links_per_task=100
        )
    )
    assert actual == sorted(
        (name, *region)
        for name, cells in grids.items()
        for region in brute_force.compute_region_stats(cells)
    )


@pytest.mark.parametrize("min_neighbors", [3, 4])
def test_k_core_peeling_propagates_across_tiles(spark, min_neighbors):
    grids = {
        "loose": make_staircase(90) | SQUARE,
        "held": make_staircase(90) | SQUARE | translate_cells(SQUARE, 88, 88),
        "soup": make_random_cells(
            5, range(-30, 30), range(-30, 30), 0.13 * min_neighbors + 0.1
        ),
    }
    result = compute_k_core(
        create_cells_df(spark, grids),
        min_neighbors,
        Tiling(size=16, halo=8),
        blocks_per_tile=20,
    )
    assert collect_sorted_tuples(result) == sorted(
        (name, *cell, n)
        for name, cells in grids.items()
        for cell, n in brute_force.core(cells, min_neighbors).items()
    )


def test_peel_count_does_not_grow_with_chain_length(spark):
    def count_peel_calls(length):
        with patch.object(cores, "_peel", wraps=cores._peel) as peel_spy:
            assert (
                collect_cell_sets(
                    compute_k_core(
                        create_cells_df(spark, {"g": make_staircase(length)}), 3
                    )
                )
                == {}
            )
        return peel_spy.call_count

    assert count_peel_calls(4_000) == count_peel_calls(16_000) == 2


def test_shapes_match_across_tile_boundaries_and_orientations(spark):
    hook = make_staircase(30) | {(0, -1), (0, -2)}
    grids = {
        "a": hook | translate_cells({(-c, r) for r, c in hook}, 100, 3) | {(50, 0)},
        "B": {(r, -c) for r, c in hook}
        | translate_cells(make_staircase(30) | {(-1, -1), (0, -2)}, 100, 0)
        | {(-9, -9)},
        "soup": make_random_cells(4, range(-25, 25), range(-25, 25), 0.25),
    }
    assert collect_sorted_tuples(
        count_region_shapes(create_cells_df(spark, grids), tile_size=8)
    ) == brute_force.count_shapes(grids)


def test_tile_input_is_bounded_by_tile_size_not_grid_height(spark):
    height, tile_size = 5000, 32
    funnel = {(r, c) for r in range(1, height + 1) for c in (1 + r % 50, 400 - r % 70)}
    with patch.object(
        distances, "map_tiles", wraps=distances.map_tiles
    ) as map_tiles_spy:
        histogram_df = compute_distance_histogram(
            create_cells_df(spark, {"g": funnel}), Extent(height, 400), tile_size
        )
    assert collect_sorted_tuples(histogram_df.agg(F.sum("n_positions"))) == [
        (height * 400,)
    ]
    assert (
        map_tiles_spy.call_args.args[0].agg(F.max(F.array_size("items"))).first()[0]
        <= 4 * tile_size
    )


@pytest.mark.parametrize(
    ("extent", "tile_size"),
    [
        (Extent(37, 61), 8),
        (Extent(170, 9), 16),
        (Extent(1, 300), 64),
        (Extent(63, 33), 256),
    ],
)
def test_distances_propagate_across_tiles(spark, extent, tile_size):
    rows = range(extent.height + 2)
    cols = range(extent.width + 2)
    grids = {
        str(seed): make_random_cells(seed, rows, cols, 0.003 * 2 ** (seed % 6))
        for seed in range(24)
    }
    grids |= {
        "first corner": {(1, 1)},
        "last corner": {tuple(extent)},
        "outside": {(0, 0)},
    }
    assert collect_sorted_tuples(
        compute_distance_histogram(create_cells_df(spark, grids), extent, tile_size)
    ) == sorted(
        (name, distance, count)
        for name, cells in grids.items()
        for distance, count in enumerate(
            brute_force.count_positions_by_distance(cells, extent)
        )
    )
