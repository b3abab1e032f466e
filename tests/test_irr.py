"""Tests for reuse ranges and IRR against hand-computed and brute-force results."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.plans.chunks import Chunks
from reusetrace.sources.quarantine import filter_valid
from tests.odd_tables import EDGE_CASE_KEYS, make_mixed_keys
from tests.support import make_df, reference_irr, rows, make_trace_df

BASIC_KEYS = [1, 2, 3, 2, 1, 1, 4, 3]

HAND_COMPUTED_CASES = {
    "basic": (BASIC_KEYS, [(0, 4, 2), (1, 3, 1), (2, 7, 3), (4, 5, 0)]),
    "nested": ([1, 2, 3, 3, 2, 1], [(0, 5, 2), (1, 4, 1), (2, 3, 0)]),
    "loop": ([1, 2, 3, 1, 2, 3, 1], [(0, 3, 2), (1, 4, 2), (2, 5, 2), (3, 6, 2)]),
    "disjoint": ([1, 2, 1, 3, 4, 3], [(0, 2, 1), (3, 5, 1)]),
    "one_key": ([7, 7, 7], [(0, 1, 0), (1, 2, 0)]),
    "no_reuse": ([1, 2, 3], []),
    "empty": ([], []),
    "repeat_just_before": (
        [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1, 3],
        [(0, 11, 9), (1, 2, 0), (3, 12, 8)],
    ),
}


@pytest.mark.parametrize("name", HAND_COMPUTED_CASES)
def test_irr_matches_hand_computed_results(spark, name):
    keys, expected = HAND_COMPUTED_CASES[name]
    assert rows(rt.trace_irr(make_trace_df(spark, keys)), "lo", "hi", "irr") == expected


@pytest.mark.parametrize("n_cuts", [0, 1, 7, 40])
def test_irr_is_independent_of_chunk_boundaries(spark, n_cuts):
    rng = random.Random(n_cuts)
    keys = make_mixed_keys(rng, 10)
    times = sorted(rng.sample(range(-1000, 1000), len(keys)))
    chunks = Chunks([-1000, *sorted(rng.choices(times, k=n_cuts))], 1000, len(keys))
    reuses = rt.trace_irr(make_trace_df(spark, keys, times).orderBy("key"), chunks)
    assert rows(reuses, "lo", "hi", "irr") == reference_irr(keys, times)


@pytest.mark.parametrize(
    "keys, times, message",
    [([1, 2, 1], [0, 5, 5], "one time: t=5"), ([1, None], [0, 1], "null")],
)
def test_rejects_duplicate_times_and_null_keys(spark, keys, times, message):
    with pytest.raises(PythonException, match=f"a trace must not have .*{message}"):
        rt.trace_irr(make_trace_df(spark, keys, times)).collect()


def test_string_keys_are_compared_exactly(spark, small_chunks):
    keys = random.Random(0).choices(
        [*EDGE_CASE_KEYS, "", " ", "É", "e\N{COMBINING ACUTE ACCENT}"], k=300
    )
    expected = [(*reuse, keys[reuse[0]]) for reuse in reference_irr(keys)]
    assert (
        rows(rt.trace_irr(make_trace_df(spark, keys)), "lo", "hi", "irr", "key")
        == expected
    )


@pytest.mark.parametrize(
    "key", ["int(key)", "binary(string(key))", "date_from_unix_date(int(key))"]
)
def test_irr_is_independent_of_key_type(spark, key):
    trace = make_trace_df(spark, BASIC_KEYS).withColumn("key", F.expr(key))
    assert rows(rt.trace_irr(trace), "lo", "hi", "irr") == reference_irr(BASIC_KEYS)


def test_weighted_irr_uses_latest_size_of_each_intervening_key(spark, small_chunks):
    rng = random.Random(1)
    keys = rng.choices([0, 0, 0, *range(30)], k=300)
    sizes = rng.choices([0, 1, 2**40], k=300)
    trace = make_df(spark, zip(range(300), keys, sizes), "t long, key long, size long")
    result = rt.reuse_distances(trace, weight="size").dropna()
    assert rows(result, "prev_t", "prev_size", "irr", "weighted_irr") == [
        (
            lo,
            sizes[lo],
            irr,
            sum(dict(zip(keys[lo + 1 : hi], sizes[lo + 1 : hi])).values()),
        )
        for lo, hi, irr in reference_irr(keys)
    ]


def test_irr_is_computed_per_group_even_if_group_is_missing_from_chunk(
    spark, small_chunks
):
    keys = random.Random(2).choices(range(12), k=300)
    lanes = [int(t % 140 < 20) for t in range(300)]
    trace = make_df(spark, zip(range(300), keys, lanes), "t long, key long, lane long")
    expected = []
    for lane in (0, 1):
        times = [t for t in range(300) if lanes[t] == lane]
        expected += reference_irr([keys[t] for t in times], times)
    result = rt.reuse_distances(trace, by=["lane"]).dropna()
    assert rows(result, "prev_t", "t", "irr") == sorted(expected)


def test_range_and_irr_operators_are_consistent(spark, small_chunks):
    keys = make_mixed_keys(random.Random(3), 6)
    trace = make_trace_df(spark, keys)
    expected = reference_irr(keys)
    ranges_df = rt.reuse_ranges(trace).drop("key")
    times = F.split(F.trim("times"), " ").cast("array<long>")
    from_lists = rt.ranges_from_lists(rt.access_lists(trace).withColumn("times", times))
    assert (
        rows(ranges_df)
        == rows(from_lists, "lo", "hi")
        == [reuse[:2] for reuse in expected]
    )
    irr_df = rt.range_irr(filter_valid(rt.validate_ranges(ranges_df, trace)), trace)
    assert rows(irr_df, "lo", "hi", "irr") == expected


def test_sequence_trace_orders_unsorted_table(spark):
    visits = [("tue", 1, "x"), ("mon", 2, "y"), ("mon", 1, "x"), ("mon", 3, None)]
    visits_df = make_df(spark, visits, "day string, n long, page string")
    assert rows(rt.trace_irr(*rt.sequence_trace(visits_df, ["day", "n"], "page"))) == [
        ("x", 0, 2, 1)
    ]


def test_nesting_and_overlap_match_hand_computed_results(spark):
    ranges_df = rt.reuse_ranges(make_trace_df(spark, BASIC_KEYS))
    assert rows(rt.largest_nested_range(ranges_df)) == [(0, 4, 1, 3), (2, 7, 4, 5)]
    assert rows(rt.range_overlap(ranges_df)) == [
        (0, 4, 1, 3, "encloses", 2, 1.0),
        (2, 7, 4, 5, "encloses", 1, 1.0),
        (4, 5, 0, 4, "overlaps", 0, 0.0),
    ]


def test_largest_nested_range_is_found_in_any_chunk(spark, small_chunks):
    keys = random.Random(4).choices([0, 0, 0, *range(150)], k=500)
    ranges = [reuse[:2] for reuse in reference_irr(keys)]
    expected = [
        (lo, hi, *max(candidates, key=lambda inner: (inner[1] - inner[0], -inner[0])))
        for lo, hi in ranges
        if (candidates := [(a, b) for a, b in ranges if lo < a and b < hi])
    ]
    assert (
        rows(rt.largest_nested_range(make_df(spark, ranges, "lo long, hi long")))
        == expected
    )


def test_nested_range_chains_for_forward_then_reverse_scan(spark):
    ranges_df = make_df(
        spark, [(lo, 5999 - lo) for lo in range(3000)], "lo long, hi long"
    )
    expected = [(lo, 5999 - lo, 2999 - lo, 2999, 3000) for lo in range(3000)]
    assert rows(rt.nested_range_chains(ranges_df)) == expected
