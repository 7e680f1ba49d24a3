"""Brute-force reference implementations of the grid computations, using Python sets."""

from collections import Counter
from itertools import product
from random import Random

from gridmetrics.sources.tables import CELL_READINGS, InputTable
from tests.support.files import read_rows

# Game of Life glider: a five-cell pattern that repeats every four generations, shifted one cell down and right.
GLIDER = frozenset({(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)})


def load_grids(data_dir: str, table: InputTable = CELL_READINGS) -> dict:
    """Load a readings or snapshots table as ``{grid_id: {(r, c): value}}``."""
    grids = {}
    for row in read_rows(table, data_dir):
        if None not in (row["grid_id"], row["r"], row["c"]):
            cells = grids.setdefault(row["grid_id"], {})
            cells[row["r"], row["c"]] = cells.get((row["r"], row["c"]), 0) + (
                row.get("v") or 0
            )
    return grids


def make_random_cells(seed: int, rows: range, cols: range, density: float) -> set:
    rng = Random(seed)
    return {position for position in product(rows, cols) if rng.random() < density}


def translate_cells(cells, dr: int, dc: int) -> set:
    return {(r + dr, c + dc) for r, c in cells}


def neighbor_positions(position) -> set:
    return translate_cells(product((-1, 0, 1), repeat=2), *position) - {position}


def within(cells, extent) -> set:
    return {
        (r, c)
        for r, c in cells
        if extent is None or (1 <= r <= extent[0] and 1 <= c <= extent[1])
    }


def simulate_generations(
    cells, survival_counts, birth_counts, generations: int, extent=None
) -> set:
    cells = within(cells, extent)
    for _ in range(generations):
        counts = Counter(
            neighbor for cell in cells for neighbor in neighbor_positions(cell)
        )
        survivors = {cell for cell in cells if counts[cell] in survival_counts}
        cells = survivors | within(
            (
                pos
                for pos, n in counts.items()
                if n in birth_counts and pos not in cells
            ),
            extent,
        )
    return cells


def classify_pattern(cells, max_generations: int) -> tuple:
    """Classify a pattern under the standard B3/S23 rule, returning ``(kind, pass_no, period, dr, dc)``."""
    states = [set(cells)]
    for generation in range(1, max_generations + 1):
        state = simulate_generations(states[-1], {2, 3}, {3}, 1)
        if not state:
            return "empty", generation, None, None, None
        for prev_generation, prev_state in enumerate(states):
            dr, dc = (curr - prev for curr, prev in zip(min(state), min(prev_state)))
            if translate_cells(prev_state, dr, dc) == state:
                period = generation - prev_generation
                return (
                    "moving" if dr or dc else "fixed" if period == 1 else "cycle",
                    generation,
                    period,
                    dr,
                    dc,
                )
        states.append(state)
    return "unsettled", None, None, None, None


def core(cells, min_neighbors: int) -> dict:
    """Return ``{position: neighbor_count}`` for the cells in the k-core, where k is ``min_neighbors``."""
    cells, stack = set(cells), list(cells)
    while stack:
        cell = stack.pop()
        if cell in cells and len(neighbor_positions(cell) & cells) < min_neighbors:
            cells.remove(cell)
            stack += neighbor_positions(cell)
    return {cell: len(neighbor_positions(cell) & cells) for cell in cells}


def find_connected_components(cells):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            neighbors = neighbor_positions(cell) & unvisited
            unvisited -= neighbors
            component += neighbors
        yield component


def compute_region_stats(values: dict) -> list[tuple]:
    """Return ``(r, c, n_cells, total_v, max_r, min_c, max_c)`` for each connected region."""
    stats = []
    for region in find_connected_components(values):
        rows, cols = zip(*region)
        stats.append(
            (
                *min(region),
                len(region),
                sum(map(values.get, region)),
                max(rows),
                min(cols),
                max(cols),
            )
        )
    return stats


def count_shapes(grids: dict) -> list[tuple]:
    """Return ``(grid_id, r, c, n_cells, short_side, long_side, n_regions, n_grids)`` for each distinct shape."""

    def iter_orientations(cells):
        for _ in range(4):
            cells = [(c, -r) for r, c in cells]
            for oriented in (cells, [(c, r) for r, c in cells]):
                yield tuple(
                    sorted(
                        translate_cells(
                            oriented, *(-min(axis) for axis in zip(*oriented))
                        )
                    )
                )

    locations_by_shape = {}
    for grid_id, cells in grids.items():
        for region in find_connected_components(cells):
            locations_by_shape.setdefault(min(iter_orientations(region)), []).append(
                (grid_id, *min(region))
            )
    stats = []
    for shape, locations in locations_by_shape.items():
        sides = sorted(max(axis) + 1 for axis in zip(*shape))
        stats.append(
            (
                *min(locations),
                len(shape),
                *sides,
                len(locations),
                len({loc[0] for loc in locations}),
            )
        )
    return sorted(stats)


def count_positions_by_distance(cells, extent) -> list[int]:
    """Count the positions at Chebyshev distance 0, 1, ... from the nearest cell, within ``extent``."""
    visited, frontier, counts = set(), within(cells, extent), []
    while frontier:
        counts.append(len(frontier))
        visited |= frontier
        frontier = (
            within(
                {
                    neighbor
                    for cell in frontier
                    for neighbor in neighbor_positions(cell)
                },
                extent,
            )
            - visited
        )
    return counts


def simulate_board(pow_, generations, cells) -> tuple:
    """Validate and simulate a stored board, returning ``(status, n_start, n_final, final_cells, ok)``."""
    if pow_ not in range(3, 11) or generations not in range(4 * (2**pow_ - 3) + 1):
        return "bad_request", None, None, None, None
    tam = 2**pow_
    initial = {
        divmod(index, tam + 2) for index, value in enumerate(cells or []) if value == 1
    }
    if (
        len(cells or []) != (tam + 2) ** 2
        or set(cells) - {0, 1}
        or within(initial, (tam, tam)) != initial
    ):
        return "bad_board", None, None, None, None
    final = simulate_generations(initial, {2, 3}, {3}, generations, (tam, tam))
    indexes = ",".join(str(r * (tam + 2) + c) for r, c in sorted(final))
    return (
        "done",
        len(initial),
        len(final),
        indexes,
        final == translate_cells(initial, generations // 4, generations // 4),
    )
