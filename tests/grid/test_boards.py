import tracemalloc

import numpy as np
import pyarrow as pa

from gridmetrics.kernels import bitwise
from gridmetrics.operators.grid.rules import STANDARD_RULE
from tests.support.brute_force import simulate_generations, make_random_cells


def to_buffer_indexes(cells, size):
    return sorted(r * (size + 2) + c for r, c in cells)


def make_buffer(cells, size):
    return np.isin(np.arange((size + 2) ** 2), to_buffer_indexes(cells, size)).astype(
        np.int32
    )


def run(buffers, sizes, passes):
    cells = pa.array(buffers, pa.list_(pa.int32()))
    sizes = pa.array(sizes)
    return bitwise.run_buffers(
        *STANDARD_RULE.masks(), cells, sizes, sizes, sizes, pa.array(passes)
    )


def test_working_memory_does_not_grow_with_board_count():
    board = make_buffer(make_random_cells(12, range(1, 129), range(1, 129), 0.4), 128)
    peak_bytes = []
    for count in (64, 512):
        tracemalloc.start()
        try:
            results = run([board] * count, [128] * count, [2] * count)
            peak_bytes.append(tracemalloc.get_traced_memory()[1] - results.nbytes)
        finally:
            tracemalloc.stop()
        assert len(results) == count
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_results_align_with_input_boards_across_batches(monkeypatch):
    monkeypatch.setattr(bitwise, "ENTRIES_PER_CALL", 300)
    boards, expected = [], []
    for passes, size in enumerate([32, 8, 8, 16, 8, 8, 8, 32]):
        initial = make_random_cells(passes, range(1, size + 1), range(1, size + 1), 0.4)
        final = simulate_generations(initial, {2, 3}, {3}, passes, (size, size))
        boards += [(None, 0, 0), (make_buffer(initial, size), size, passes)]
        expected += [
            ([], [], []),
            (
                to_buffer_indexes(initial, size),
                to_buffer_indexes(final, size),
                make_buffer(final, size).tolist(),
            ),
        ]
    assert [tuple(row.values()) for row in run(*zip(*boards)).to_pylist()] == expected
