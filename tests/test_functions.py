"""Compare column expressions and array functions against pure-Python reference implementations."""

import zlib
from bisect import bisect_right, insort
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reusetrace.functions import clock, numeric, text
from reusetrace.functions.arrays import find_previous_occurrences
from reusetrace.functions.dominance import (
    count_contained,
    count_earlier_greater,
    fold_earlier_greater,
)
from reusetrace.functions.frequent import KeyTimes
from tests.odd_tables import INVALID_NUMBERS, LONG_MAX, LONG_MIN, EDGE_CASE_NUMBERS
from tests.support import make_df

VALUES = st.integers(-5, 5) | st.sampled_from([LONG_MIN, LONG_MAX])
BOUNDARY_VALUES = [
    LONG_MIN,
    -1001,
    -1000,
    -1,
    0,
    1,
    255,
    256,
    512,
    65537,
    2**31 - 1,
    2**40 + 7,
    LONG_MAX,
]


def columns(pairs):
    return np.array(pairs, np.int64).reshape(-1, 2).T


def apply(spark, column_fn, values, data_type="long"):
    input_df = make_df(spark, [[value] for value in values], f"value {data_type}")
    return [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]


@given(st.lists(st.tuples(VALUES, st.integers(0, 2**40)), max_size=70))
def test_aggregates_over_earlier_greater_values(pairs):
    values, weights = columns(pairs)
    earlier = [
        [w for v, w in pairs[:i] if v > value] for i, (value, _) in enumerate(pairs)
    ]
    assert count_earlier_greater(values).tolist() == [len(group) for group in earlier]
    assert fold_earlier_greater(values, weights).tolist() == [
        sum(group) for group in earlier
    ]
    maxima = [max(group, default=0) for group in earlier]
    assert fold_earlier_greater(values, weights, np.maximum).tolist() == maxima


def test_aggregates_across_multiple_cache_blocks():
    values = np.random.default_rng(0).integers(0, 50_000, 70_000)
    seen, counts = [], []
    for value in values.tolist():
        counts.append(len(seen) - bisect_right(seen, value))
        insort(seen, value)
    assert count_earlier_greater(values).tolist() == counts
    assert (
        fold_earlier_greater(values, np.full(len(values), 3)) // 3
    ).tolist() == counts
    cummax = np.maximum.accumulate(values)
    assert (
        fold_earlier_greater(values, values, np.maximum) == cummax * (cummax > values)
    ).all()
    assert count_earlier_greater(-np.arange(70_000)).tolist() == list(range(70_000))


@given(st.lists(st.tuples(VALUES, VALUES)), st.lists(st.tuples(VALUES, VALUES)))
def test_count_contained_uses_inclusive_bounds(inner, outer):
    expected = [sum(a <= lo and hi <= b for lo, hi in inner) for a, b in outer]
    assert count_contained(*columns(inner), *columns(outer)).tolist() == expected


def test_finds_previous_occurrences_across_arrow_chunks():
    keys = pa.chunked_array([["a", "b"], ["a", "c", "a", "b"]])
    assert find_previous_occurrences(keys).tolist() == [-1, -1, 0, -1, 2, 1]


def test_checksum_matches_zlib(spark):
    expected = [
        zlib.adler32(value.to_bytes(8, "little", signed=True)[:4])
        for value in BOUNDARY_VALUES
    ]
    assert apply(spark, numeric.adler32, BOUNDARY_VALUES) == expected


def test_floor_division_is_exact(spark):
    assert apply(spark, lambda v: numeric.floor_div(v, 1000), BOUNDARY_VALUES) == [
        v // 1000 for v in BOUNDARY_VALUES
    ]


def test_power_of_two_floor_is_exact(spark):
    values = [0, 1, 2, 3, 4, 2**53 - 1, 2**53, LONG_MAX]
    assert apply(spark, numeric.power_of_two_floor, values) == [
        0,
        1,
        2,
        2,
        4,
        2**52,
        2**53,
        2**62,
    ]


@pytest.mark.parametrize(
    "starts",
    [
        [0],
        [LONG_MIN, -1, 0, 0, LONG_MAX],
        range(-3000, 3000, 7),
        sorted(n * 5 - n % 4 * 5 for n in range(-90, 90)),
        [n**7 for n in range(-99, 99)],
    ],
    ids=["one", "extreme", "even", "bunched", "very_uneven"],
)
def test_interval_index_matches_bisect(spark, starts):
    values = [*BOUNDARY_VALUES, *range(-500, 500)]
    expected = [max(bisect_right(starts, value) - 1, 0) for value in values]
    assert (
        apply(spark, lambda _: numeric.interval_index("value", starts), values)
        == expected
    )


def test_integer_parsing_is_strict(spark):
    invalid = [*INVALID_NUMBERS, " 5", "5 ", "5\n", "", None]
    expected = [int(value) for value in EDGE_CASE_NUMBERS] + [None] * len(invalid)
    assert apply(spark, text.integer, EDGE_CASE_NUMBERS + invalid, "string") == expected


def test_tokens_split_on_ascii_whitespace_only(spark):
    lines = [" a\t\x0bb\f\r\nc ", "a\xa0b\x85c", ""]
    assert apply(spark, text.tokens, lines, "string") == [
        ["a", "b", "c"],
        ["a\xa0b\x85c"],
        [],
    ]


def test_clock_ignores_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    times = [new_york_dst_gap, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    micros = [(ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in times]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in times]
    assert apply(spark, clock.micros, times, "timestamp_ntz") == micros
    assert apply(spark, clock.hour_start, times, "timestamp_ntz") == hours


@given(st.lists(st.integers(0, 5), max_size=20), st.integers(1, 4))
def test_frequent_keys_match_brute_force_for_all_ranges(keys, min_count):
    access_lists = [
        [2 * pos for pos, key in enumerate(keys) if key == k] for k in range(6)
    ]
    key_times = KeyTimes(pa.chunked_array([access_lists], pa.list_(pa.int64())))
    lo, hi = np.triu_indices(2 * len(keys) + 1)
    batches = key_times.frequent(*key_times.places(lo, hi), np.full(len(lo), min_count))
    counts = [
        Counter(keys[(start + 1) // 2 : end // 2 + 1]) for start, end in zip(lo, hi)
    ]
    assert sorted(row for batch in batches for row in zip(*batch)) == sorted(
        (i, key, n)
        for i, freqs in enumerate(counts)
        for key, n in freqs.items()
        if n >= min_count
    )
