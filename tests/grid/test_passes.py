from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.operators.grid.dynamics import (
    compute_edge_divergence,
    compute_pass_statistics,
    detect_convergence,
)
from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.passes import (
    PASSES_PER_BATCH,
    TILE_SIZE,
    filter_by_catalog,
    neighborhood_filter,
)
from gridmetrics.operators.grid.rules import (
    DESPECKLE_RULE,
    STANDARD_RULE,
    Rule,
    validate_catalog_rules,
)
from gridmetrics.operators.grid.tiles import Tiling, map_tiles
from gridmetrics.sources.tables import GRIDS
from tests.support.brute_force import (
    GLIDER,
    translate_cells,
    simulate_generations,
    make_random_cells,
    classify_pattern,
)
from tests.support.frames import (
    collect_cell_sets,
    create_cells_df,
    create_df,
    collect_sorted_tuples,
)

BLINKER = {(1, 2), (1, 3), (1, 4)}
SQUARE = {(2, 2), (2, 3), (3, 2), (3, 3)}
SQUARE_3X3 = set(product((1, 2, 3), repeat=2))

# The first row and column of the tile after the one at the origin.
TILE_BOUNDARY = Tiling.around_origin(TILE_SIZE, halo=0).origin + TILE_SIZE


@pytest.mark.parametrize(
    ("cells", "rule", "extent", "passes", "expected"),
    [
        pytest.param(
            GLIDER,
            STANDARD_RULE,
            None,
            1,
            {(2, 1), (2, 3), (3, 2), (3, 3), (4, 2)},
            id="one pass",
        ),
        pytest.param(
            GLIDER,
            STANDARD_RULE,
            None,
            4,
            translate_cells(GLIDER, 1, 1),
            id="chained passes",
        ),
        pytest.param(
            GLIDER,
            STANDARD_RULE,
            Extent(8, 8),
            20,
            translate_cells(GLIDER, 5, 5),
            id="standard run",
        ),
        pytest.param(
            BLINKER,
            STANDARD_RULE,
            Extent(8, 8),
            2,
            set(),
            id="the edge holds in every pass",
        ),
        pytest.param(
            BLINKER, STANDARD_RULE, None, 2, BLINKER, id="unbounded through row zero"
        ),
        pytest.param(SQUARE, STANDARD_RULE, None, 1, SQUARE, id="fixed point"),
        pytest.param({(4, 4)}, STANDARD_RULE, None, 1, set(), id="isolated cell goes"),
        pytest.param(
            {(4, 4)}, Rule([0], [3]), None, 1, {(4, 4)}, id="isolated cell kept"
        ),
        pytest.param(
            SQUARE_3X3,
            STANDARD_RULE,
            Extent(3, 3),
            1,
            set(product((1, 3), repeat=2)),
            id="crowded",
        ),
        pytest.param(
            SQUARE_3X3 - {(2, 2)} | {(7, 7)},
            DESPECKLE_RULE,
            Extent(8, 8),
            1,
            SQUARE_3X3,
            id="hole and speckle",
        ),
        pytest.param(
            SQUARE_3X3,
            STANDARD_RULE,
            Extent(1, 2),
            0,
            {(1, 1), (1, 2)},
            id="no pass only clips",
        ),
    ],
)
def test_known_patterns(spark, cells, rule, extent, passes, expected):
    result = neighborhood_filter(
        create_cells_df(spark, {"g": cells}), rule, extent, passes
    )
    assert collect_cell_sets(result).get("g", set()) == expected


def test_multi_batch_run_across_tile_corners(spark):
    boundary_range = range(TILE_BOUNDARY - 12, TILE_BOUNDARY + 12)
    grids = {
        "soup": make_random_cells(1, boundary_range, boundary_range, 0.4),
        "crossing": translate_cells(GLIDER, TILE_BOUNDARY - 20, TILE_BOUNDARY - 20),
    }
    passes = 2 * PASSES_PER_BATCH + 5
    result = neighborhood_filter(
        create_cells_df(spark, grids), STANDARD_RULE, passes=passes
    )
    assert collect_cell_sets(result) == {
        name: simulate_generations(cells, {2, 3}, {3}, passes)
        for name, cells in grids.items()
    }


def test_stops_early_when_all_grids_converge(spark):
    with patch(
        "gridmetrics.operators.grid.passes.map_tiles", wraps=map_tiles
    ) as map_tiles_spy:
        result = neighborhood_filter(
            create_cells_df(spark, {"g": SQUARE}), STANDARD_RULE, passes=1012
        )
    assert (map_tiles_spy.call_count, collect_cell_sets(result)) == (1, {"g": SQUARE})


def test_skips_converged_grids_in_later_batches(spark):
    with patch(
        "gridmetrics.operators.grid.passes.map_tiles", wraps=map_tiles
    ) as map_tiles_spy:
        cells_df = create_cells_df(
            spark,
            {"still": SQUARE, "gliding": GLIDER | translate_cells(SQUARE, -40, 0)},
        )
        result = neighborhood_filter(
            cells_df, STANDARD_RULE, passes=PASSES_PER_BATCH + 16
        )
    assert collect_cell_sets(result) == {
        "still": SQUARE,
        "gliding": translate_cells(GLIDER, 20, 20) | translate_cells(SQUARE, -40, 0),
    }
    assert collect_sorted_tuples(map_tiles_spy.call_args.args[0].select("grid_id")) == [
        ("gliding",)
    ]


def test_maximum_growth_rate_uses_full_halo(spark):
    radius = PASSES_PER_BATCH
    seeds = {
        "before": (TILE_BOUNDARY - radius, TILE_BOUNDARY - radius),
        "after": (TILE_BOUNDARY + radius - 1, TILE_BOUNDARY + radius - 1),
    }
    cells_df = create_cells_df(spark, {name: {seed} for name, seed in seeds.items()})
    result = neighborhood_filter(cells_df, Rule(range(9), range(1, 9)), passes=radius)
    square = set(product(range(-radius, radius + 1), repeat=2))
    assert collect_cell_sets(result) == {
        name: translate_cells(square, *seed) for name, seed in seeds.items()
    }


position_strategy = st.tuples(*[st.integers(-2, 12)] * 2)
catalog_grid_strategy = st.tuples(
    st.sets(position_strategy, min_size=10, max_size=80),
    st.lists(st.integers(0, 8), min_size=1),
    st.lists(st.integers(1, 8), max_size=3),
    st.integers(0, 10),
    st.none() | st.tuples(st.integers(0, 12), st.integers(0, 12)),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(catalog_grid_strategy, min_size=10, max_size=10))
def test_applies_catalog_rule_per_grid(spark, grid_specs):
    grids, catalog, expected = {}, [], {}
    for name, (cells, keep, add, passes, extent) in zip("abcdefghij", grid_specs):
        grids[name] = cells
        catalog.append((name, *(extent or (None, None)), None, keep, add, passes))
        expected[name] = simulate_generations(cells, keep, add, passes, extent)
    result = filter_by_catalog(
        create_cells_df(spark, grids),
        validate_catalog_rules(create_df(spark, GRIDS.schema, catalog)),
    )
    assert collect_cell_sets(result) == {
        name: cells for name, cells in expected.items() if cells
    }


@pytest.mark.parametrize(
    ("keep", "add"), [([], [3]), ([9], [3]), ([-1], []), ([2], [0])]
)
def test_rejects_invalid_rules(keep, add):
    with pytest.raises(ValueError):
        Rule(keep, add)


def test_pass_statistics_continue_across_batches_and_after_grid_empties(spark):
    passes = PASSES_PER_BATCH + 2
    stats_df = compute_pass_statistics(
        create_cells_df(spark, {"bar": BLINKER, "lone": {(0, 0)}}),
        STANDARD_RULE,
        passes,
    )
    assert collect_sorted_tuples(stats_df) == [
        *(("bar", pass_number, 3, 2, 2) for pass_number in range(1, passes + 1)),
        *(
            ("lone", pass_number, 0, 0, int(pass_number == 1))
            for pass_number in range(1, passes + 1)
        ),
    ]


def test_bounded_and_unbounded_runs_diverge_at_edges(spark):
    cells_df = create_cells_df(
        spark, {"at the edge": BLINKER, "lone": {(5, 5)}, "outside": {(0, 0)}}
    )
    assert collect_sorted_tuples(
        compute_edge_divergence(cells_df, STANDARD_RULE, 3, Extent(8, 8))
    ) == [
        ("at the edge", 0, 3, 1, 2),
        ("lone", 0, 0, 0, 0),
    ]


def test_detects_each_convergence_type(spark):
    grids = {
        "cycle": translate_cells(BLINKER, TILE_BOUNDARY - 1, TILE_BOUNDARY - 3),
        "empty": {(0, 0), (1, 1), (2, 2)},
        "fixed": SQUARE - {(2, 2)},
        "moving": {(-r, c) for r, c in GLIDER},
        "unsettled": GLIDER | translate_cells(SQUARE, -30, 0),
    }
    report = collect_sorted_tuples(
        detect_convergence(create_cells_df(spark, grids), STANDARD_RULE, 8)
    )
    assert report == [
        (name, *classify_pattern(cells, 8)) for name, cells in grids.items()
    ]
    assert all(name == kind for name, kind, *_ in report)
