"""Tests for the exact operators with enough chunks to form a multi-level tree."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.operators.irr import irr_of_reuse_ranges, get_last_accesses
from reusetrace.operators.ranges import locate_ranges
from reusetrace.plans import chunks as chunking
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING, Chunks
from reusetrace.plans.ordered import renumber
from reusetrace.plans.tree import ChunkTree, compute_cross_group_counts
from tests.support import make_df, reference_irr, rows, settings, make_trace_df

CHUNK_ROWS = 16
RANGES_SCHEMA = "lo long, hi long"


@pytest.fixture(autouse=True)
def tiny_chunks(spark, monkeypatch):
    monkeypatch.setattr(chunking, "MAX_LISTED", 20)
    with settings(spark, {CHUNK_ROWS_SETTING: CHUNK_ROWS}):
        yield


def make_mixed_keys(count: int) -> list[int]:
    """Generate a mix of one hot key, a set of warm keys and rare keys with long reuse distances."""
    rng = random.Random(count)
    return [rng.randrange(rng.choice([1, 30, 30, 1000])) for _ in range(count)]


def test_irr_over_thousands_of_bounded_chunks(spark):
    keys = make_mixed_keys(33_000)
    trace = make_trace_df(spark, keys)
    chunks = Chunks.of(trace)
    assert chunks.count > 2000 and max(chunks.sizes(trace)) <= CHUNK_ROWS
    assert rows(rt.trace_irr(trace, chunks), "lo", "hi", "irr") == reference_irr(keys)


@pytest.mark.parametrize("step", [1, 1000], ids=["dense", "sparse"])
def test_range_counts_nesting_and_irr_match_brute_force(spark, step):
    keys = make_mixed_keys(1500)
    rng = random.Random(0)
    times = range(0, 1500 * step, step)
    trace = make_trace_df(spark, keys, times)
    reuses = reference_irr(keys, times)
    assert max(Chunks.of(trace).sizes(trace)) <= 2 * CHUNK_ROWS

    spans = [sorted(rng.sample(range(1500), 2)) for _ in range(300)]
    ranges_df = make_df(spark, np.multiply(spans, step).tolist(), RANGES_SCHEMA)
    counts = [
        (lo * step, hi * step, hi - lo + 1, len(set(keys[lo : hi + 1])))
        for lo, hi in spans
    ]
    assert rows(rt.range_distinct(ranges_df, trace)) == sorted(counts)

    reuse_ranges_df = make_df(spark, reuses, RANGES_SCHEMA)
    assert rows(irr_of_reuse_ranges(reuse_ranges_df, trace)) == reuses
    expected_nested = []
    for lo, hi, _ in reuses:
        candidates = [(a - b, a, b) for a, b, _ in reuses if lo < a and b < hi]
        expected_nested += [(lo, hi, *min(candidates)[1:])] if candidates else []
    assert rows(rt.largest_nested_range(reuse_ranges_df)) == expected_nested


def test_renumber_when_chunk_count_exceeds_max_listed(spark):
    keys = make_mixed_keys(600)
    renumbered_df, chunks = renumber(make_trace_df(spark, keys, range(0, 6000, 10)))
    assert max(chunks.sizes(renumbered_df)) <= CHUNK_ROWS
    distances_df = rt.reuse_distances(renumbered_df, chunks).filter("irr IS NOT NULL")
    assert rows(distances_df, "prev_t", "t", "irr") == reference_irr(keys)


def test_number_of_partial_counts_scales_linearly_with_trace_size(spark):
    def count_partials(n_accesses: int) -> int:
        trace = make_trace_df(spark, make_mixed_keys(n_accesses))
        chunks = Chunks.of(trace)
        tree = ChunkTree.of(spark, chunks)
        last_df = get_last_accesses(chunks.spread(trace), chunks)
        n_in_group = sum(
            len(tree.later_in_group(chunk)) for chunk in range(chunks.count)
        )
        return (
            n_in_group
            + compute_cross_group_counts(
                tree, last_df, last_df, {"n": (F.lit(1), F.lit(1))}
            ).count()
        )

    assert all(
        count_partials(n_accesses) <= n_accesses * 1.5 for n_accesses in (2000, 16_000)
    )


@pytest.mark.parametrize("step", [1, 1000], ids=["dense", "sparse"])
def test_duplicate_ranges_are_preserved_in_results(spark, step):
    trace = make_trace_df(spark, [1, 2, 3, 2, 1, 1, 4, 3], range(0, 8 * step, step))
    span, n_copies = (0, 4 * step), 5000
    ranges_df = make_df(spark, [span] * n_copies, RANGES_SCHEMA)
    assert rows(rt.range_distinct(ranges_df, trace)) == [(*span, 5, 3)] * n_copies
    assert rows(locate_ranges(ranges_df, trace)) == [(*span, 0, 5)] * n_copies
    assert (
        rows(rt.validate_ranges(ranges_df, trace)) == [(*span, 1, 1, None)] * n_copies
    )
    counts = [(*span, 1, 2), (*span, 2, 2), (*span, 3, 1)]
    assert rows(rt.range_key_counts(ranges_df, trace)) == sorted(counts * n_copies)
