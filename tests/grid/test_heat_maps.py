from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.errors import PySparkException

from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.heat_maps import (
    KERNEL_TILE_SIZE,
    ZONE_SIZE,
    fill_gaps,
    find_hot_spots,
    smooth_values,
    build_tile_pyramid,
)
from gridmetrics.operators.grid.tiles import Tiling
from gridmetrics.session import session_settings
from gridmetrics.sources.tables import CELL_READINGS, GRIDS
from tests.support.brute_force import neighbor_positions, make_random_cells, within
from tests.support.frames import create_cells_df, create_df, collect_sorted_tuples

# Cells with many tied values around the corner where four tiles meet.
TILE_BOUNDARY = Tiling.around_origin(KERNEL_TILE_SIZE, halo=0).origin + KERNEL_TILE_SIZE
NEAR_TILE_BOUNDARY = range(TILE_BOUNDARY - 14, TILE_BOUNDARY + 14)
VALUES = {
    (r, c): (r * c) % 3 - 1
    for r, c in make_random_cells(10, NEAR_TILE_BOUNDARY, NEAR_TILE_BOUNDARY, 0.45)
}


def test_finds_peaks_across_tile_boundaries(spark):
    sort_keys = {
        cell: (
            -sum(VALUES.get(pos, 0) for pos in neighbor_positions(cell) | {cell}),
            *cell,
        )
        for cell in VALUES
    }
    peaks = sorted(
        key
        for cell, key in sort_keys.items()
        if all(key <= sort_keys.get(pos, key) for pos in neighbor_positions(cell))
    )
    assert collect_sorted_tuples(
        find_hot_spots(create_cells_df(spark, {"g": VALUES}), top=500)
    ) == [
        ("g", rank, r, c, -negated_sum)
        for rank, (negated_sum, r, c) in enumerate(peaks, start=1)
    ]


def test_plateau_has_single_peak(spark):
    plateau_df = create_cells_df(
        spark, {"g": dict.fromkeys(product(NEAR_TILE_BOUNDARY, repeat=2), 0)}
    )
    assert collect_sorted_tuples(find_hot_spots(plateau_df, top=10)) == [
        ("g", 1, NEAR_TILE_BOUNDARY[0], NEAR_TILE_BOUNDARY[0], 0)
    ]


@pytest.mark.parametrize(
    ("passes", "extent"),
    [(0, None), (4, None), (9, Extent(TILE_BOUNDARY + 1, TILE_BOUNDARY + 16))],
)
def test_smoothing_across_tile_boundaries(spark, passes, extent):
    expected = {cell: VALUES[cell] for cell in within(VALUES, extent)}
    for _ in range(passes):
        expected, previous = Counter(), expected
        for cell, value in previous.items():
            for pos in within(neighbor_positions(cell) | {cell}, extent):
                expected[pos] += value
    smoothed_df = smooth_values(create_cells_df(spark, {"g": VALUES}), passes, extent)
    assert collect_sorted_tuples(smoothed_df) == sorted(
        ("g", *cell, value) for cell, value in expected.items()
    )


def test_smoothing_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="too large"):
        smooth_values(
            create_cells_df(spark, {"g": {(1, 1): 2**60}}), passes=3
        ).collect()


@pytest.mark.parametrize("levels", [1, 2, 3, 7])
def test_pyramid_includes_all_tiles_at_every_level(spark, levels):
    values = {
        (r, c): (r * c) % 7 - 5
        for r, c in make_random_cells(11, range(-70, 70), range(-9, 9), 0.2)
    }
    tiles = defaultdict(list)
    for ((r, c), value), level in product(values.items(), range(1, levels + 1)):
        tiles[level, (r - 1) // 2**level, (c - 1) // 2**level].append(value)
    assert collect_sorted_tuples(
        build_tile_pyramid(create_cells_df(spark, {"g": values}), levels)
    ) == sorted(
        ("g", *tile, len(tile_values), sum(tile_values), max(tile_values))
        for tile, tile_values in tiles.items()
    )


def test_fills_gaps_with_four_neighbors_regardless_of_position(spark):
    gaps = list(product((16, 17, 20), repeat=2))
    cases = {
        f"{gap} {offset}": (gap, sorted(neighbor_positions(gap))[offset : offset + 4])
        for gap in gaps
        for offset in (0, 4)
    }
    cells_df = create_cells_df(
        spark,
        {
            name: dict(zip(neighbors, (1, 2, 3, 4)))
            for name, (_, neighbors) in cases.items()
        },
    )
    filled_df = fill_gaps(cells_df, min_neighbors=4).filter("filled")
    assert collect_sorted_tuples(filled_df) == sorted(
        (name, *gap, 2.5, True) for name, (gap, _) in cases.items()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_fills_gaps_across_zone_boundaries_with_edge_case_readings(
    spark, broadcast_limit
):
    origin = Tiling.around_origin(ZONE_SIZE, halo=0).origin
    coords = [
        boundary + offset
        for boundary in (origin, origin + ZONE_SIZE)
        for offset in range(-6, 6)
    ]
    values = {
        (r, c): (r * c) % 5 - 2
        for r, c in make_random_cells(12, coords, coords, 0.65)
        | {(2**31 - 1, -(2**31))}
    }
    extents = {
        "cut": (origin + ZONE_SIZE, origin + ZONE_SIZE - 1),
        "flat": (0, 9),
        "one side": None,
        "unlisted": None,
    }
    rows = [
        (name, *cell, value or None)
        for name in (*extents, None)
        for cell, value in values.items()
    ]
    readings_df = create_df(
        spark,
        CELL_READINGS.schema,
        [*rows, *rows, ("cut", None, 1, 9), ("cut", 1, None, 9)],
    )
    grids_df = create_df(
        spark,
        GRIDS.schema,
        [("cut", *extents["cut"]), ("flat", 0, 9), ("one side", 5), ("unused", 5, 5)],
    )
    expected = []
    for name, extent in extents.items():
        cells = {cell: 2 * values[cell] for cell in within(values, extent)}
        expected += [(name, *cell, value, False) for cell, value in cells.items()]
        for gap in set(product(coords, repeat=2)) - set(cells):
            if (
                len(
                    neighbor_values := [
                        cells[pos] for pos in neighbor_positions(gap) if pos in cells
                    ]
                )
                >= 5
            ):
                expected.append(
                    (name, *gap, sum(neighbor_values) / len(neighbor_values), True)
                )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert collect_sorted_tuples(fill_gaps(readings_df, 5, grids_df)) == sorted(
            expected
        )
        assert collect_sorted_tuples(fill_gaps(readings_df.limit(0), 5, grids_df)) == []
