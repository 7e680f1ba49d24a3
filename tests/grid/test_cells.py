from datetime import UTC, date, datetime
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from gridmetrics.operators.grid import bands, boards, cells, layers, sketches
from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.rules import STANDARD_RULE
from gridmetrics.session import session_settings
from gridmetrics.sources.scratch import materialize
from gridmetrics.sources.tables import CELL_READINGS, GRIDS
from tests.support.brute_force import (
    GLIDER,
    translate_cells,
    simulate_generations,
    make_random_cells,
)
from tests.support.frames import (
    collect_cell_sets,
    create_cells_df,
    create_df,
    collect_sorted_tuples,
)


def test_bins_table_with_arbitrary_schema(spark):
    trips_df = create_df(
        spark,
        "city int, x double, zone int",
        [(7, 0.5, 1), (7, 0.9, 1), (7, -0.5, 1), (7, None, 1)],
    )
    readings_df = cells.as_readings(trips_df, grid="city", row=F.floor("x"), col="zone")
    assert collect_sorted_tuples(cells.bin_cells(readings_df)) == [
        (7, -1, 1, 1, 1),
        (7, 0, 1, 2, 2),
    ]


def test_cell_index_accounts_for_border_padding(spark):
    indexed_df = cells.index_cells(
        create_cells_df(spark, {"g": {(1, 2), (8, 8), (9, 1)}}), Extent(8, 8)
    )
    assert collect_sorted_tuples(indexed_df) == [("g", 1, 2, 12), ("g", 8, 8, 88)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_audit_counts_anomalous_rows_in_large_and_small_grids(spark, broadcast_limit):
    noon = datetime(2026, 2, 2, 12, tzinfo=UTC)
    large_grid_rows = [
        ("large", r, c, 1, "base", noon) for r, c in product(range(100), repeat=2)
    ]
    duplicate_rows = [("large", 200, 1)] * 30000
    edge_case_rows = [
        ("odd", 1, 1, None, layer) for layer in (None, None, "", "base", "base ")
    ]
    edge_case_rows += [
        ("odd",),
        ("odd",),
        ("odd", 9, None),
        ("odd", None, 9),
        ("odd", 1, 1, 0),
        ("ODD", -3, 4),
        (None, 1, 1),
    ]
    readings_df = create_df(
        spark,
        CELL_READINGS.schema,
        large_grid_rows + duplicate_rows + edge_case_rows + large_grid_rows[-300:],
    )
    grids_df = create_df(
        spark, GRIDS.schema, [("large", 99, 99), ("odd", 0, 5), ("unused", 2, None)]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert collect_sorted_tuples(cells.audit_readings(readings_df, grids_df)) == [
            ("ODD", False, 1, 0, 0, 0, -3, -3, 4, 4),
            ("large", True, 40300, 29999 + 300, 0, 199 + 30000 + 3, 0, 200, 0, 99),
            ("odd", True, 10, 2, 4, 6, 1, 1, 1, 1),
            ("unused", True, 0, 0, 0, 0, None, None, None, None),
        ]
        assert (
            collect_sorted_tuples(
                cells.audit_readings(readings_df.limit(0), grids_df).select(
                    "listed", "readings"
                )
            )
            == [(True, 0)] * 3
        )


def test_last_band_includes_remainder_rows(spark):
    cells_df = create_cells_df(spark, {"g": {(r, 1): r for r in range(1, 9)}})
    stats_df = bands.compute_band_stats(
        cells_df, create_df(spark, GRIDS.schema, [("g", 8, 1, 3)])
    )
    assert collect_sorted_tuples(stats_df) == [
        ("g", 0, 2, 1 + 2),
        ("g", 1, 2, 3 + 4),
        ("g", 2, 4, 5 + 6 + 7 + 8),
    ]


def test_balance_counts_idle_bands_and_exchanged_cells(spark):
    skewed_df = create_cells_df(spark, {"g": {(1, 1), (2, 1), (2, 2), (3, 1)}})
    balance_df = bands.compute_band_balance(
        skewed_df, create_df(spark, GRIDS.schema, [("g", 8, 2, 3)])
    )
    assert collect_sorted_tuples(balance_df) == [("g", 3, 4, 1, 2.25, 3)]


def test_grids_split_into_boards_match_whole_grid_simulation(spark):
    extents = {
        "wide": (5, 100),
        "large": (70, 45),
        "full": (32, 32),
        "padded": (2, 3),
        "blank": (40, 8),
    }
    grids = {
        name: make_random_cells(3, range(h + 2), range(w + 2), 0.4)
        for name, (h, w) in extents.items()
        if name != "blank"
    }
    grids["padded"] = {(2, 1), (2, 2), (2, 3)}
    extents_df = create_df(
        spark, GRIDS.schema, [(name, *extent) for name, extent in extents.items()]
    )
    packed_df = boards.pack_boards(
        create_cells_df(spark, grids), extents_df, passes=7, max_pow=5
    )
    packed_df = materialize(
        packed_df.withColumn("board_id", F.monotonically_increasing_id())
    )
    completed_df = boards.run_boards(
        boards.validate_boards(packed_df), STANDARD_RULE
    ).filter("status = 'done'")
    assert completed_df.count() == 7 + 5 * 3 + 1 + 1 + 3
    expected = {
        name: simulate_generations(cells, {2, 3}, {3}, 7, extents[name])
        for name, cells in grids.items()
    }
    assert collect_cell_sets(boards.restore_grids(completed_df, packed_df)) == {
        name: cells for name, cells in expected.items() if cells
    }


def test_layer_pairs_of_one_grid_span_multiple_partitions(spark):
    layer_cells = {
        f"layer {seed:02}": make_random_cells(seed, range(-4, 9), range(-4, 9), 0.05)
        for seed in range(20)
    }
    readings_df = create_df(
        spark,
        CELL_READINGS.schema,
        [("g", *cell, 1, name) for name in layer_cells for cell in layer_cells[name]],
    )
    assert collect_sorted_tuples(
        layers.compute_layer_overlap(readings_df, layers_per_bucket=4)
    ) == [
        (
            "g",
            a,
            b,
            len(cells_a),
            len(cells_b),
            len(cells_a & cells_b),
            len(cells_a & cells_b) / len(cells_a | cells_b),
        )
        for (a, cells_a), (b, cells_b) in combinations(layer_cells.items(), 2)
    ]
    sizes_df = create_df(
        spark,
        "grid_id string, layer string, n long",
        [("g", name, 1) for name in layer_cells],
    )
    pairs_df = layers._build_layer_pairs(
        sizes_df,
        ["grid_id"],
        "n",
        create_df(spark, "grid_id string, buckets long", [("g", 5)]),
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                pairs_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 190 / 2
    )


def test_turnover_compares_each_day_with_previous_day(spark):
    cols_by_day = {1: [1, 2, 2], 2: [2, 3, 4], 4: [2]}
    rows = [
        ("g", 0, c, 1, "base", datetime(2026, 2, day, 23, tzinfo=UTC))
        for day in cols_by_day
        for c in cols_by_day[day]
    ]
    turnover_df = layers.compute_daily_turnover(
        create_df(spark, CELL_READINGS.schema, rows)
    )
    actual = collect_sorted_tuples(
        turnover_df.select(F.day("day"), "appeared", "stayed", "vanished")
    )
    assert actual == [
        (1, 2, 0, 0),
        (2, 2, 1, 1),
        (3, 0, 0, 3),
        (4, 1, 0, 0),
        (5, 0, 0, 1),
    ]


def test_set_operations_on_two_tables(spark):
    a, b = (
        make_random_cells(seed, range(-9, 9), range(-9, 9), 0.5) for seed in (11, 12)
    )
    tables = create_cells_df(spark, {"g": a}), create_cells_df(
        spark, {"g": b, "only b": b}
    )
    assert collect_cell_sets(layers.union_cells(*tables)) == {"g": a | b, "only b": b}
    assert collect_cell_sets(layers.intersect_cells(*tables)) == {"g": a & b}
    assert collect_cell_sets(layers.subtract_cells(*tables)) == {"g": a - b}


def test_verification_fails_for_different_cells_with_equal_counts(spark):
    next_generation = simulate_generations(GLIDER, {2, 3}, {3}, 1)
    result_df = layers.verify_cells(
        create_cells_df(spark, {"g": GLIDER}),
        create_cells_df(spark, {"g": next_generation}),
    )
    assert collect_sorted_tuples(result_df) == [("g", 5, 5, 2, 2, False)]


def test_finds_every_shift_within_radius(spark):
    pattern = make_random_cells(6, range(-6, 6), range(-6, 6), 0.4)
    shifts = {f"{dr} {dc}": (dr, dc) for dr, dc in product(range(-7, 8), repeat=2)}
    observed_df = create_cells_df(spark, dict.fromkeys(shifts, pattern))
    shifted_df = create_cells_df(
        spark,
        {name: translate_cells(pattern, *shift) for name, shift in shifts.items()},
    )
    assert collect_sorted_tuples(
        layers.find_best_shift(observed_df, shifted_df, radius=7)
    ) == sorted((name, *shift, len(pattern), True) for name, shift in shifts.items())


def test_daily_sketches_estimate_coverage_over_date_range(spark):
    rows = [
        ("g", day, c, 1, "base", datetime(2026, 2, day, tzinfo=UTC))
        for day in (1, 2, 3)
        for c in range(10)
    ]
    rows += [("g", 2, 0, 1, "base", datetime(2026, 2, 3, tzinfo=UTC))]
    sketches_df = sketches.build_daily_coverage_sketches(
        create_df(spark, CELL_READINGS.schema, rows)
    )
    assert collect_sorted_tuples(
        sketches.estimate_coverage_between(
            sketches_df, date(2026, 2, 2), date(2026, 2, 9)
        )
    ) == [("base", 20)]


def test_finds_hot_cells_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 300_000, F.col("id")
    r = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 600 == 1, -2)
        .when(row_id % 2400 == 2, -3)
        .otherwise(row_id)
    )
    readings_df = spark.range(num_rows, numPartitions=6).withColumns(
        {"grid_id": F.lit("a,b"), "r": r, "c": F.lit(0)}
    )
    actual = collect_sorted_tuples(
        sketches.estimate_hot_cells(readings_df, one_in=1000)
    )
    assert actual == [("a,b", -2, 0, num_rows // 600), ("a,b", -1, 0, num_rows // 3)]
