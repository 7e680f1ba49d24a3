import pytest

from gridmetrics.operators.grid.extents import Extent
from gridmetrics.operators.grid.layers import union_cells
from gridmetrics.operators.grid.neighborhoods import (
    classify_cells,
    gap_cells,
    neighbor_count,
    supported_cells,
)
from gridmetrics.operators.grid.passes import neighborhood_filter
from gridmetrics.operators.grid.rules import Rule
from tests.support.brute_force import GLIDER, translate_cells, make_random_cells
from tests.support.frames import (
    collect_cell_sets,
    create_cells_df,
    collect_sorted_tuples,
)


def test_neighbor_counts_sum_to_eight_per_cell(spark):
    counts = {
        (r, c): n
        for _, r, c, n in collect_sorted_tuples(
            neighbor_count(create_cells_df(spark, {"g": GLIDER}))
        )
    }
    assert (len(counts), sum(counts.values()), counts[2, 2]) == (22, 40, 5)


def test_neighbor_counts_are_translation_invariant(spark):
    cells = make_random_cells(2, range(12), range(12), 0.5)
    shifts = [0, 1, 5, -7, 2**31, -(2**40)]
    counts = collect_sorted_tuples(
        neighbor_count(
            create_cells_df(
                spark,
                {str(shift): translate_cells(cells, shift, -shift) for shift in shifts},
            )
        )
    )
    unshifted_counts = [
        (r - int(shift), c + int(shift), n) for shift, r, c, n in counts
    ]
    assert len(unshifted_counts) == len(shifts) * len(set(unshifted_counts))


@pytest.mark.parametrize("extent", [None, Extent(9, 14)])
def test_single_pass_equals_union_of_supported_and_gap_cells(spark, extent):
    rule = Rule(keep=[0, 2, 8], add=[1, 4])
    cells_df = create_cells_df(
        spark,
        {
            str(density): make_random_cells(3, range(-3, 18), range(-3, 18), density)
            for density in (0.1, 0.9)
        },
    )
    union_df = union_cells(
        supported_cells(cells_df, rule.keep, extent),
        gap_cells(cells_df, rule.add, extent),
    )
    assert collect_cell_sets(union_df) == collect_cell_sets(
        neighborhood_filter(cells_df, rule, extent)
    )


def test_classifies_cells_with_non_contiguous_keep_only_rule(spark):
    cells_df = create_cells_df(spark, {"g": {(1, 1), (1, 2), (1, 3), (1, 5)}})
    labels_df = classify_cells(cells_df, Rule(keep=[1, 3]), Extent(1, 5))
    assert [row[-1] for row in collect_sorted_tuples(labels_df)] == [
        "kept",
        "crowded",
        "kept",
        "empty",
        "sparse",
    ]


def test_gap_cells_rejects_zero_neighbor_count(spark):
    with pytest.raises(ValueError, match="empty space"):
        gap_cells(create_cells_df(spark, {}), add=[0])
