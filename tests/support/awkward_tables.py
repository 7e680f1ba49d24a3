"""Small edge-case tables covering nulls, duplicates, ties, boundary values and cells on tile boundaries.

All data is synthetic, including the malformed payloads and documents.
"""

import json
from pathlib import Path
from random import Random

from gridmetrics.functions.times import DAY_US, HOUR_US, MINUTE_US, SECOND_US
from gridmetrics.sources import tables
from tests.support.files import write_table

# 2026-03-08 00:00 UTC, a few hours before daylight saving time starts in North America.
START_US = 1_772_928_000 * SECOND_US
INT_MAX = 2**31 - 1

INVALID_PAYLOADS = [
    ("json", '{"engine":"engine1","pow":7.0}'),
    ("json", '{"engine":"engine1","pow":1e1}'),
    ("json", '{"engine":"engine1","pow":2147483648}'),
    ("json", '{"engine":"engine2","pow":"\\t+007 "}'),
    ("json", '{"engine":1,"pow":5}'),
    ("json", '{"Engine":"engine1","meta":{"engine":"engine1"},"pow":5}'),
    ("json", '{"engine":"engine1","pow":5} and more'),
    ("json", '{"engine":"engine1","pow":5,}'),
    ("json", '[{"engine":"engine1","pow":5}]'),
    ("json", "{'engine':'engine1','pow':5}"),
    ("json", '{"engine":"engine1","pow":5'),
    ("json", "engine1,5"),
    ("line", " engine1,5"),
    ("line", "engine1,5,6"),
    ("line", "engine1,٥"),
    ("line", "engine1,-2147483648"),
    ("line", "engine1,35"),
    ("line", "rejected,4"),
    ("line", ",4"),
    ("line", "engine1"),
    ("LINE", "engine1,5"),
]

REPLY_MESSAGES = [
    "Result: OK. Compute time: 0.0001 s.\n",
    "Result: OK. Compute time: 1234567890.0000 s.",
    "Result: FAILED. Compute time: 123456789.9999 s.",
    "Result: OK. Compute time: 0.1",
    "Accepted: job started.",
    "accepted: job started.",
    "Rejected: no.",
    "Unknown engine.",
    "Timeout: no answer.",
    "Unreachable: down",
    "Internal error\nwith more lines",
    "",
]

INVALID_JSON_FIELDS = [
    ("engine", "7"),
    ("tam", "8.0"),
    ("tam", '"8"'),
    ("cpus", "2147483648"),
    ("cpus", "null"),
    ("threads_per_cpu", "1e0"),
    ("time_init", "true"),
    ("time_init", "[1]"),
    ("time_comp", "-nan"),
    ("time_comp", "NaN"),
    ("time_comp", "-1.5"),
    ("time_comp", "1e30"),
    ("time_total", '"1.5"'),
    ("@timestamp", '"2026-02-30T10:00:00Z"'),
    ("@timestamp", '"2026-03-08T24:00:00Z"'),
    ("@timestamp", '"2026-03-08T01:00:00.1234567Z"'),
    ("@timestamp", '"2026-03-08T01:00:00+00:00"'),
    ("@timestamp", '"2026-03-08T02:30:00.5Z"'),
    ("@timestamp", '"2027-01-01T00:00:00Z"'),
    ("@timestamp", '"0001-01-01T00:00:00Z"'),
    ("@timestamp", '"1582-10-10T00:00:00Z"'),
    ("@timestamp", "253402300799999"),
    ("@timestamp", "1772928000"),
    ("@timestamp", "1772928000000.0"),
    ("@timestamp", "-5"),
    ("@timestamp", "253402300800000"),
    ("extra", '{"tam":[1,2]}'),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table. Null injection skips non-nullable columns, such as the leading ID columns."""
    rng = Random(seed)
    requests = _make_requests(rng)
    replies, metrics = _make_replies_and_metrics(rng, requests)
    write_table(tables.GRIDS, output_dir, _make_grids())
    write_table(tables.BOARDS, output_dir, _make_boards(rng))
    write_table(
        tables.ENGINE_LIMITS,
        output_dir,
        [("engine1", "c_mpi_omp", 3, 10), ("engine2", "apache_spark", 3, 12)],
    )
    write_table(tables.METRIC_LINES, output_dir, _make_metric_lines(rng))
    readings = _make_readings(rng)
    for table, rows, non_nullable_indexes in [
        (tables.CELL_READINGS, readings, ()),
        (tables.CELL_EDITS, _make_edits(rng), (0,)),
        (tables.EVENTS, _make_events(rng), (0,)),
        (tables.REQUEST_LOG, requests, (0, 4)),
        (tables.REPLY_LOG, replies, (0, 3)),
        (tables.RUN_METRICS, metrics, ()),
        (tables.CLOCK_MARKS, _make_clock_marks(rng), (0,)),
    ]:
        dirty_rows = _inject_nulls_and_duplicates(rng, rows, non_nullable_indexes)
        write_table(table, output_dir, dirty_rows)
        if table is tables.CELL_READINGS:
            write_table(
                tables.CELL_SNAPSHOTS, output_dir, _make_snapshots(rng, dirty_rows)
            )


def _inject_nulls_and_duplicates(rng, rows, non_nullable_indexes):
    """Set about 2% of nullable values to null, add 10% duplicate rows and randomize the row order."""
    rows = [
        tuple(
            None if index not in non_nullable_indexes and rng.random() < 0.02 else value
            for index, value in enumerate(row)
        )
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_grids():
    return [
        ("plain", 40, 70, 3, [2, 3], [3], 5),
        ("Plain", 32, 32, 32, [3, 2, 3], [6, 3], 70),
        ("plain ", 1, 9, 1, [0, 1], [], 1),
        ("seam", 406, 20, 7, [2, 3, 4, 5, 6, 7, 8], [5, 6, 7, 8], 3),
        ("open", None, 10, 2, [2, 3], [3], 9),
        ("flat", 0, 10, 0, [2, 3], [3], 2),
        ("negative", -4, -4, 1, [2, 3], [3], 0),
        ("far", None, None, None, [2, 3], [3], 0),
        ("", 6, 6, 7, [2, None], [3], 1),
        ("unused", 3, 33, 2, [2, 3], [3], 1),
        ("no keep", 2, 2, 1, [], [3], 1),
        ("add zero", 2, 2, 1, [2], [0], 1),
        ("keep nine", 2, 2, 1, [9], [3], 1),
        ("no add", 2, 2, 1, [2], None, 1),
        ("backwards", 2, 2, 1, [2], [3], -1),
        ("no passes", 2, 2, 1, [2], [3], None),
    ]


def _make_readings(rng):
    patches = [
        ("plain", -2, -2, 45, 0.35),
        ("Plain", 0, 0, 34, 0.5),
        ("plain ", 0, 0, 8, 0.4),
        ("seam", 366, 0, 44, 0.4),
        ("open", -142, -142, 30, 0.45),
        ("flat", 0, 0, 5, 0.5),
        ("negative", -5, -5, 8, 0.5),
        ("far", INT_MAX - 7, -INT_MAX - 1, 8, 0.6),
        ("", 1, 1, 6, 1.0),
        ("unlisted, ü", 185, 185, 15, 0.5),
    ]
    positions = [
        (grid_id, top + row, left + col)
        for grid_id, top, left, side, density in patches
        for row in range(side)
        for col in range(side)
        if rng.random() < density
    ]
    positions += rng.choices(positions, k=1500) + [("plain", 7, 7)] * 2000
    values = [0, 1, 1, 2, -3, INT_MAX]
    layers = ["base", "base", "overlay", "overlay", "Base", "", "～", "😀"]
    timestamps = [START_US - 1, START_US, START_US + HOUR_US, START_US + 2 * DAY_US, -1]
    return [
        (*position, *map(rng.choice, (values, layers, timestamps)))
        for position in positions
    ]


def _make_snapshots(rng, readings):
    offsets = {
        "plain": (0, 0),
        "far": (0, 0),
        "Plain": (-5, 5),
        "open": (2, -1),
        "seam": (0, 6),
        "": (40, 40),
    }
    rows = [
        (grid_id, r + offsets[grid_id][0], c + offsets[grid_id][1])
        for grid_id, r, c, *_ in readings
        if grid_id in offsets
        and None not in (r, c)
        and (grid_id != "open" or rng.random() < 0.8)
    ]
    return [*rows, ("only here", 1, 1), ("plain", None, 1), (None, 1, 1)]


def _make_edits(rng):
    ops = ["set", "set", "set", "clear", "clear", "SET"]
    timestamps = [START_US, START_US + 1, START_US + DAY_US]
    return [
        (edit_id, rng.choice(["plain", "new"]), rng.randint(-3, 6), rng.randint(-3, 6))
        + (rng.choice(ops), rng.randint(-5, 5), rng.choice(timestamps))
        for edit_id in range(-50, 550)
    ]


def _make_boards(rng):
    def make_board(tam, density):
        indexes = range(tam + 2)
        return [
            int(0 < r <= tam and 0 < c <= tam and rng.random() < density)
            for r in indexes
            for c in indexes
        ]

    def make_board_with_cell(index, value):
        return [value if position == index else 0 for position in range(100)]

    valid_boards = [
        (pow_, passes, make_board(2**pow_, 0.35))
        for pow_ in (3, 4, 6)
        for passes in (0, 1, 4, 9, 20)
    ]
    edge_case_boards = [
        (3, 8, make_board(8, 0)),
        (4, 52, make_board(16, 0.4)),
        (3, 21, make_board(8, 0.3)),
        (3, -1, None),
        (3, None, make_board(8, 0.3)),
        (None, 1, make_board(8, 0.3)),
        (35, 1, make_board(8, 0.3)),
        (3, 1, None),
        (3, 1, []),
        (3, 1, make_board(8, 0.3)[:-1]),
        *(
            (3, 1, make_board_with_cell(*invalid_cell))
            for invalid_cell in [
                (11, 255),
                (11, None),
                (11, -1),
                (0, 1),
                (19, 1),
                (95, 1),
            ]
        ),
    ]
    return [
        (board_id, *board)
        for board_id, board in enumerate(valid_boards + edge_case_boards)
    ]


def _make_events(rng):
    base_us = 1_704_067_200 * SECOND_US
    values = [
        -0.1,
        0.0,
        4.999,
        5.0,
        12.5,
        17.0,
        float("nan"),
        float("inf"),
        1e15,
        -9.9e14,
    ]
    return [
        (event_id, base_us + rng.randint(-6, 6) * 6 * HOUR_US - rng.randint(0, 1), 1)
        + (rng.choice(["view", "View"]), rng.choice(values), "{}")
        for event_id in range(150)
    ]


def _make_requests(rng):
    rows = []
    for client_id in (1, 1, 2, 3, 4, None):
        timestamp_us = START_US + rng.randrange(9) * DAY_US
        pow_ = 3
        for _ in range(200):
            timestamp_us += rng.choice(
                [0, 1, 1, SECOND_US, 4 * SECOND_US, 4 * SECOND_US, 75 * SECOND_US]
            )
            timestamp_us += rng.choices([0, 75 * SECOND_US + 1, DAY_US], [30, 1, 1])[0]
            pow_ = rng.choices([pow_ + 1 if pow_ < 11 else 3, 3], [8, 1])[0]
            engine = rng.choices(["engine1", "engine2"], [25, 1])[0]
            payloads = [
                ("line", f"{engine},{pow_}\r\n"),
                ("json", json.dumps({"pow": pow_, "engine": engine})),
            ]
            rows.append((*rng.choice(payloads), client_id, timestamp_us))
    rows += [
        (*payload, 1, rows[index][-1])
        for index, payload in enumerate(INVALID_PAYLOADS * 2)
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _make_replies_and_metrics(rng, requests):
    replies = [(-1, "success", "Accepted: nobody asked.", START_US)]
    metrics = []
    for request_id, *_, timestamp_us in rng.sample(requests, k=len(requests) * 9 // 10):
        timestamp_us += rng.choice(
            [-5, 0, SECOND_US, 60 * SECOND_US, 60 * SECOND_US + 1]
        )
        result = f"Result: {rng.choice(['OK', 'FAILED'])}. Compute time: 0.000{rng.randint(0, 2)} s."
        message = rng.choice(
            [result, result, result, "Timeout: no answer.", rng.choice(REPLY_MESSAGES)]
        )
        replies.append(
            (request_id, rng.choice(["success", "error"]), message, timestamp_us)
        )
        for _ in range(3):
            engine = rng.choices(["c_mpi_omp", "apache_spark", "C_MPI_OMP"], [8, 2, 1])[
                0
            ]
            compute_seconds = rng.choice(
                [
                    0.0,
                    49e-6,
                    50e-6,
                    100e-6,
                    150e-6,
                    151e-6,
                    200e-6,
                    61.5,
                    -1.0,
                    float("nan"),
                ]
            )
            total_seconds = rng.choices(
                [compute_seconds, 59.0 + rng.random() * 1.1, 60.0, float("inf")],
                [2, 8, 1, 1],
            )[0]
            metric_timestamp_us = timestamp_us - rng.choice(
                [-1, 0, SECOND_US, 2 * SECOND_US, 2 * SECOND_US + 1]
            )
            run_config = (
                rng.choice([3, 8, 8, 16, 32, 64, INT_MAX]),
                rng.choice([0, 1, 2, 4]),
                rng.choice([1, 2]),
            )
            metrics.append(
                (
                    engine,
                    *run_config,
                    0.0,
                    compute_seconds,
                    0.0,
                    total_seconds,
                    metric_timestamp_us,
                )
            )
    metrics += [
        ("idle", 8, cpus, 1, 0.0, 0.0, 0.0, 0.0, START_US + cpus * DAY_US)
        for cpus in (1, 1, 2, 2)
    ]
    return replies, metrics


def _make_clock_marks(rng):
    durations_us = [
        0,
        1,
        150,
        300_000,
        SECOND_US,
        10 * MINUTE_US,
        HOUR_US,
        DAY_US,
        DAY_US + 1,
        -40,
    ]
    rows = []
    for run_id in range(1200):
        start = (
            START_US + rng.randrange(40) * 6 * HOUR_US + rng.randrange(-8, 8) * 100_000
        )
        total_us = rng.choices(durations_us, [5, 20, 40, 100, 10, 10, 3, 0.3, 1, 3])[0]
        compute_us = rng.choice(
            [total_us, 1000 + rng.randrange(50), 1000 + rng.randrange(50)]
        )
        engine = rng.choice(["c_mpi_omp", "c_mpi_omp", "apache_spark", "other"])
        run_config = rng.choice([8, 16]), rng.choice([0, 1, 2, 2, 2, INT_MAX]), 2
        rows.append(
            (
                run_id,
                engine,
                *run_config,
                start,
                start + 7,
                start + 7 + compute_us,
                start + total_us,
                run_id % 3 > 0,
            )
        )
    return rows


def _make_metric_lines(rng):
    lines = [
        (text, START_US)
        for text in (None, "", " ", "{}", "[]", "42", '{"engine":"c_mpi_omp","tam":')
    ]
    for name, value in [(None, None)] * 400 + INVALID_JSON_FIELDS:
        timestamp_us = (
            START_US + rng.randrange(60) * 30 * MINUTE_US - rng.choice([0, 1000])
        )
        fields = {
            "engine": rng.choice(
                ['"c_mpi_omp"', '"apache_spark"', '"prot\\u00f3tipo"']
            ),
            "tam": rng.choice(["8", "16"]),
            **dict.fromkeys(
                ["cpus", "threads_per_cpu", "time_init", "time_final", "time_total"],
                "2",
            ),
            "time_comp": rng.choice(["0", "0.1250000", "2.5e-3", "71.42702412605286"]),
            "@timestamp": rng.choice(["{}", '"{}"']).format(timestamp_us // 1000),
        } | ({name: value} if name else {})
        text = (
            "{" + ", ".join(f'"{field}":{raw}' for field, raw in fields.items()) + "}"
        )
        lines.append(
            (
                text,
                timestamp_us
                + rng.choice(
                    [-HOUR_US, 0, 40 * MINUTE_US - 1, 40 * MINUTE_US, 2 * HOUR_US]
                ),
            )
        )
    return [(line_id, *line) for line_id, line in enumerate(lines)]
