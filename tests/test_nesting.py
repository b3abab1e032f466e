"""Tests for nesting and overlap of ranges with shared endpoints, against brute-force results."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.plans.chunks import Chunks
from reusetrace.sources.tables import read_table
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import make_df, rows

RANGES_SCHEMA = "lo long, hi long"


def make_edge_case_ranges() -> list[tuple]:
    """Generate ranges with duplicates, zero lengths, a skewed start and end, and int64 limits."""
    rng = random.Random(0)
    ranges = [tuple(sorted(rng.choices(range(-20, 40), k=2))) for _ in range(200)]
    ranges += [(lo, 30) for lo in range(-100, 31)] + [(5, hi) for hi in range(5, 90)]
    return [
        *ranges,
        (LONG_MIN, 30),
        (LONG_MIN, LONG_MIN),
        (-7, LONG_MAX),
        (LONG_MAX, LONG_MAX),
    ]


def reference_nested(ranges, shared_end=False) -> dict:
    nested = {}
    for lo, hi in ranges:
        if candidates := [
            (a - b, a, b) for a, b in ranges if lo < a < hi and b < hi + shared_end
        ]:
            nested[lo, hi] = min(candidates)[1:]
    return nested


def reference_overlaps(ranges) -> dict:
    overlaps = {}
    for (prev_lo, prev_hi), (lo, hi) in pairwise(
        sorted(set(ranges), key=lambda bounds: bounds[::-1])
    ):
        relation = (
            "encloses" if lo <= prev_lo else "overlaps" if lo <= prev_hi else "disjoint"
        )
        length = max(prev_hi - max(lo, prev_lo), 0)
        ratio = (
            pytest.approx(length / (prev_hi - prev_lo)) if prev_lo < prev_hi else None
        )
        overlaps[lo, hi] = prev_lo, prev_hi, relation, length, ratio
    return overlaps


def as_rows(results: dict) -> list[tuple]:
    return [(*bounds, *results[bounds]) for bounds in sorted(results)]


@pytest.mark.parametrize("shared_end", [False, True])
def test_nesting_with_shared_endpoints(spark, small_chunks, shared_end):
    ranges = make_edge_case_ranges()
    nested = rt.largest_nested_range(
        make_df(spark, ranges, RANGES_SCHEMA), shared_end=shared_end
    )
    assert rows(nested) == as_rows(reference_nested(ranges, shared_end))


def test_overlaps_and_chains_with_shared_endpoints(spark):
    ranges, chains = make_edge_case_ranges(), {}
    assert rows(rt.range_overlap(make_df(spark, ranges, RANGES_SCHEMA))) == as_rows(
        reference_overlaps(ranges)
    )
    nested = reference_nested(ranges)
    for bounds in sorted(ranges, key=lambda r: r[1] - r[0]):
        depth, *innermost = (
            chains[nested[bounds]] if bounds in nested else (-1, *bounds)
        )
        chains[bounds] = depth + 1, *innermost
    assert rows(
        rt.nested_range_chains(make_df(spark, ranges, RANGES_SCHEMA))
    ) == as_rows(chains)


def test_range_relations_match_brute_force_on_sample_requests(
    spark, small_chunks, data_dir
):
    ranges_df = rt.distinct_ranges(
        read_table(spark, str(data_dir / "sf0.001"), "range_requests")
    )
    ranges = rows(ranges_df, "lo", "hi")
    nested = reference_nested(ranges, shared_end=True)
    overlaps = reference_overlaps(ranges)
    assert rows(rt.range_relations(ranges_df)) == [
        (*bounds, *nested.get(bounds, [None] * 2), *overlaps.get(bounds, [None] * 5))
        for bounds in ranges
    ]


def test_skewed_endpoint_is_distributed_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id AS lo", "5000L AS hi")
    nested = rt.largest_nested_range(skewed_df, shared_end=True)
    partition_sizes = [
        size for _, size in rows(nested.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) <= 2000


@pytest.mark.parametrize("operator", [rt.largest_nested_range, rt.range_overlap])
def test_reuse_range_fast_path_rejects_shared_end(spark, operator):
    ranges_df = make_df(spark, [(0, 9), (2, 9)], RANGES_SCHEMA)
    with pytest.raises(Exception, match="must come without chunks"):
        operator(ranges_df, Chunks.dense(spark, 10)).collect()
