"""Tests for range request validation, joins and counts."""

import random

import pytest

import reusetrace as rt
from reusetrace.jobs.range_requests import answer_distinct, answer_irr, request_statuses
from reusetrace.operators.ranges import locate_ranges
from reusetrace.sources.quarantine import RejectedRecordError
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import make_df, measure_max_task_shuffle_rows, rows, make_trace_df

REQUESTS_SCHEMA = "id long, lo long, hi long"


@pytest.fixture
def basic(spark):
    ranges = [(0, 5), (6, 6), (0, 1), (4, 0), (2, 8), (None, 3), (0, 5)]
    requests = make_df(
        spark, [(i, *bounds) for i, bounds in enumerate(ranges)], REQUESTS_SCHEMA
    )
    return requests, make_trace_df(spark, [1, 2, 3, 2, 1, 1, 4, 3])


def test_request_statuses_returns_endpoint_keys_and_first_matching_status(basic):
    assert rows(request_statuses(*basic), "id", "lo_key", "hi_key", "status") == [
        (0, 1, 1, "ok"),
        (1, 4, 4, "ok"),
        (2, 1, 2, "key_mismatch"),
        (3, 1, 1, "inverted"),
        (4, 3, None, "out_of_bounds"),
        (5, None, 2, "incomplete"),
        (6, 1, 1, "ok"),
    ]


def test_invalid_requests_are_quarantined_before_selecting_shortest_range(
    spark, basic, tmp_path
):
    result = answer_irr(*basic, quarantine=f"{tmp_path}/bad")
    assert rows(result) == [(1, 0, 5, 2), (4, 6, 6, 0)]
    assert rows(spark.read.parquet(f"{tmp_path}/bad"), "id", "reason") == [
        (2, "key_mismatch"),
        (3, "inverted"),
        (4, "out_of_bounds"),
        (5, "incomplete"),
    ]


def test_distinct_counts_require_only_valid_bounds(spark, basic, tmp_path):
    result = answer_distinct(*basic, quarantine=f"{tmp_path}/bad")
    assert rows(result, "id", "n_distinct") == [(0, 3), (1, 1), (2, 2), (6, 3)]
    assert rows(spark.read.parquet(f"{tmp_path}/bad"), "id") == [(3,), (4,), (5,)]


def test_strict_mode_error_identifies_invalid_request(basic):
    requests, trace = basic
    for strict_job in (
        answer_irr,
        answer_distinct,
        lambda *args: request_statuses(*args, strict=True),
    ):
        with pytest.raises(
            RejectedRecordError, match="out_of_bounds: id=4, lo=2, hi=8"
        ):
            strict_job(requests.filter("id IN (0, 4)"), trace)
    assert rows(answer_irr(requests.filter("id = 0"), trace)) == [(1, 0, 5, 2)]


@pytest.mark.parametrize("stride", [1, 1000], ids=["dense", "sparse"])
def test_counts_and_joins_with_skewed_range_starts(spark, small_chunks, stride):
    rng = random.Random(stride)
    keys = rng.choices([0] * 20 + list(range(40)), k=250)
    times = sorted(rng.sample(range(0, 300 * stride, stride), 250))
    points = range(-20 * stride, 320 * stride)
    ranges = [sorted([rng.choice([9, *rng.sample(points, 2)]), t]) for t in times]
    ranges += [
        (LONG_MIN, LONG_MAX),
        (LONG_MAX, LONG_MAX),
        (-9, -1),
        *[(t, t) for t in range(30)],
    ]
    matches = [
        [(t, k) for t, k in zip(times, keys) if lo <= t <= hi] for lo, hi in ranges
    ]
    requests = make_df(
        spark, [(i, *bounds) for i, bounds in enumerate(ranges)], REQUESTS_SCHEMA
    )
    trace = make_trace_df(spark, keys, times)

    counts = [
        (i, len(group), len({key for _, key in group}))
        for i, group in enumerate(matches)
    ]
    assert (
        rows(rt.range_distinct(requests, trace), "id", "n_accesses", "n_distinct")
        == counts
    )
    assert rows(locate_ranges(requests, trace), "id", "n_accesses") == [
        row[:2] for row in counts
    ]
    pairs = [(i, *access) for i, group in enumerate(matches) for access in group]
    assert rows(rt.range_accesses(requests, trace), "id", "t", "key") == pairs


def test_range_key_counts_bounds_shuffle_rows_per_task(spark):
    trace = spark.range(40_000).selectExpr("id AS t", "if(id % 2 = 0, -1, id) AS key")
    requests = make_df(spark, [(7, 0, 39_999)], REQUESTS_SCHEMA)
    result = []

    def collect_counts():
        result.extend(rows(rt.range_key_counts(requests, trace), "key", "n_accesses"))

    assert measure_max_task_shuffle_rows(spark, collect_counts) < 8000
    assert result == [(-1, 20_000), *[(key, 1) for key in range(1, 40_000, 2)]]
