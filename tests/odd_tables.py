"""Generators for small edge-case tables. All data, including malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reusetrace.sources.tables import SCHEMAS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

EDGE_CASE_KEYS = ["7", "07", "+7", "-0", "0", "é", "🧊", '"q"', "a\\b", f"{BOM}7"]
EDGE_CASE_KEYS += ["a\xa0b", "\0", "x" * 3000]
INVALID_KEYS = ["", " ", "7 ", "1,2", "a\tb", "\x0b", "7\f"]
EDGE_CASE_NUMBERS = ["+5", "005", "-3", str(LONG_MAX), str(LONG_MIN), "0" * 30 + "9"]
INVALID_NUMBERS = [
    str(LONG_MAX + 1),
    "1.0",
    "1e2",
    "x",
    "+",
    "--1",
    "5L",
    "５",
    "5\x01",
    "5\x85",
    "0x1",
]

EDGE_CASE_TYPES = [None, "", "é", "Z"]
EDGE_CASE_VALUES = [None, 0.0, -0.0, float("nan"), float("-inf"), 0.1 + 0.2, 0.3]

_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in _SCHEMAS[name].split(",")]
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (column, dtype) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write_empty_tables(output_dir: Path) -> None:
    for name in _SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, [])


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    trace = _make_block_trace(rng)
    order_dates = [
        None,
        datetime(1969, 1, 1),
        datetime(1969, 1, 1),
        datetime(1995, 6, 1),
    ]
    tables = {
        "block_trace": trace,
        "range_requests": [
            (i, i % 23, *bounds)
            for i, bounds in enumerate(_make_ranges(rng, trace, 150))
        ],
        "trace_windows": [
            (i - 7, *bounds, rng.choice(["scan", "Scan", "", None]))
            for i, bounds in enumerate(_make_ranges(rng, trace, 40))
        ],
        "trace_segments": _make_segments(rng),
        "range_lines": _make_records(
            rng, lambda: _make_fields(rng, [1, 2, 2, 2, 2, 2, 3, 4])
        ),
        "list_lines": _make_records(
            rng, lambda: f"{_key(rng)}\t{_make_fields(rng, range(6))}"
        ),
        "numbered_lines": _make_records(
            rng, lambda: f"{_make_number(rng)},{_key(rng)}"
        ),
        "cache_log": make_edge_case_log(rng, 500),
        "cache_tenants": [
            (1, "a", 2),
            (-2, None, 5),
            (11, "a", None),
            (4, "b", 0),
            (5, "idle", 1),
        ],
        "events": [
            (rng.randrange(60), rng.choice([None, *range(9)]), event_type, value)
            for event_type, value in zip(EDGE_CASE_TYPES * 50, cycle(EDGE_CASE_VALUES))
        ],
        "orders": [
            (3 * i, rng.choice([None, *range(9)]), rng.choice(order_dates))
            for i in range(200)
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))


def make_mixed_keys(rng: random.Random, n_phases: int) -> list[int]:
    """Generate a key sequence mixing repeated and reverse scans, loops, a hot key and random keys."""
    keys = []
    for _ in range(n_phases):
        start = rng.choice([-40, 100, 130, 5000])
        scan_keys = list(range(start, start + rng.choice([31, 32, 33, 90])))
        loop_keys = rng.sample(range(60), rng.randint(1, 7)) * rng.randint(3, 20)
        skewed_keys = [rng.choice([3, 3, rng.randrange(2000)]) for _ in range(70)]
        keys += rng.choice(
            [
                scan_keys,
                scan_keys,
                scan_keys + scan_keys[::-1],
                loop_keys,
                skewed_keys,
                skewed_keys,
            ]
        )
    return keys


def _make_block_trace(rng: random.Random) -> list[tuple]:
    keys = [
        *make_mixed_keys(rng, 25),
        *range(LONG_MAX - 35, LONG_MAX + 1),
        LONG_MIN,
        LONG_MAX,
    ]
    rows, t = [], -1500
    for key in keys:
        while rng.random() < 0.1:
            rows.append((t := t + 1, None))
        t += rng.choices([1, 2, 900, 10**15], [400, 20, 3, 1])[0]
        rows.append((t, key))
    return [*rows, (t + 1, None)]


def _make_ranges(rng: random.Random, trace: list[tuple], count: int) -> list[tuple]:
    times = [t for t, _ in trace]
    hot_key_times = [t for t, key in trace if key == 3] or times
    ranges = [
        (LONG_MIN, LONG_MAX),
        (None, None),
        (times[0], None),
        (LONG_MAX, LONG_MAX),
    ]
    while len(ranges) < count:
        lo, hi = sorted(rng.choices(rng.choice([times, hot_key_times]), k=2))
        ranges.append(
            rng.choice(
                [(lo, hi), (hot_key_times[0], hi), (hi, lo), (lo, lo), (lo + 1, lo + 9)]
            )
        )
    return ranges


def _key(rng: random.Random) -> str:
    return rng.choice(
        rng.choice(
            [["1"], ["1", "2", "10"], EDGE_CASE_KEYS, EDGE_CASE_KEYS + INVALID_KEYS]
        )
    )


def _make_number(rng: random.Random) -> str:
    return rng.choice([*map(str, range(150)), *EDGE_CASE_NUMBERS, *INVALID_NUMBERS])


def _make_fields(rng: random.Random, field_counts) -> str:
    separators = [" ", "\t", "  ", "\r", "\n", "\x0b\f"]
    return "".join(
        rng.choice(separators) + _make_number(rng)
        for _ in range(rng.choice(field_counts))
    )


def _make_records(rng: random.Random, make_text) -> list[tuple]:
    texts = [make_text() for _ in range(200)]
    texts += [
        None,
        "",
        " \t",
        "lo\thi",
        "5,",
        ",",
        "5,a\n",
        f"{BOM}1 2",
        "1\xa02",
        "3 3\r",
    ]
    return [(5 * i - 20, text) for i, text in enumerate(texts + texts[:20])]


def _make_segments(rng: random.Random) -> list[tuple]:
    texts = [f"{BOM}7\n1", "", "\n", "1\r", "\n1\r\r", "\r\n\r\n2"]
    for _ in range(12):
        lines = [_key(rng) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(20)]
        texts.append("".join(lines) + rng.choice(["", "1"]))
    return [(i**3 - 30, text) for i, text in enumerate(texts)]


def make_edge_case_log(rng: random.Random, count: int) -> list[tuple]:
    """Generate log rows with ties, duplicates and exact lateness and idle boundaries around a DST change."""
    rows = []
    for log_id in rng.sample(range(-50, 10 * count), count):
        accessed_at = datetime(2025, 3, 8, 22) + timedelta(
            days=rng.choice([0, 0, 1, 4]),
            minutes=30 * rng.randrange(12),
            microseconds=rng.choice([0, 0, 1, rng.randrange(10**9)]),
        )
        delay_seconds = rng.choice(
            [0, 0, 0, 900, 3000, 3600, 3600.000001, 90_000, -20_000]
        )
        key = rng.choice(["hot", f"k:{rng.randrange(60)}", _key(rng)])
        row = (
            log_id,
            None if rng.random() < 0.03 else accessed_at,
            accessed_at + timedelta(seconds=delay_seconds),
            rng.choice([1, 1, 1, -2, 11, 4, 99, None]),
            rng.choice(
                ["get", "set", " GET ", "Set", "\tget", "get\n", "ſet", "", None]
            ),
            None if rng.random() < 0.03 else key,
            rng.choice([None, -1, 0, 5, 2**40]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + rows[:1] * (count // 2)
