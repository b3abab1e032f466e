"""Tests for the correctness and shuffle volume of backward and forward reuse distances."""

import random

import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.analytics.distribution import access_distances
from reusetrace.plans import chunks as chunking
from tests.odd_tables import LONG_MAX, LONG_MIN, make_mixed_keys
from tests.support import (
    make_df,
    reference_irr,
    rows,
    count_shuffled_rows,
    make_trace_df,
)


def reference_distances(keys, times) -> list[tuple]:
    backward = [(None, None, None)] * len(keys)
    forward = [(None, None)] * len(keys)
    for lo, hi, irr in reference_irr(keys):
        backward[hi], forward[lo] = (times[lo], hi - lo - 1, irr + 1), (times[hi], irr)
    return [
        (t, key, *bwd, *fwd) for t, key, bwd, fwd in zip(times, keys, backward, forward)
    ]


@pytest.mark.parametrize(
    "max_listed", [chunking.MAX_LISTED, 3], ids=["listed", "merged"]
)
def test_distances_within_and_across_chunks(
    spark, small_chunks, monkeypatch, max_listed
):
    monkeypatch.setattr(chunking, "MAX_LISTED", max_listed)
    rng = random.Random(0)
    keys = make_mixed_keys(rng, 8)
    times = sorted(rng.sample(range(-5000, 5000), len(keys)))
    assert rows(
        access_distances(make_trace_df(spark, keys, times))
    ) == reference_distances(keys, times)


def test_distances_of_composite_keys_at_extreme_times(spark):
    keys = [1, 2, 1, 1, 2]
    times = [LONG_MIN, -1, 0, LONG_MAX - 1, LONG_MAX]
    trace = make_trace_df(spark, keys, times).withColumn(
        "key", F.struct(F.col("key").alias("n"))
    )
    result = access_distances(trace).withColumn("key", F.col("key.n"))
    assert rows(result) == reference_distances(keys, times)


def test_distances_skip_null_keys_and_merge_duplicate_timestamps(spark):
    records = [
        (0, 7),
        (1, None),
        (2, 8),
        (2, 8),
        (3, 7),
        (5, 9),
        (8, 8),
        (9, 7),
        (9, 7),
    ]
    trace = rt.as_trace(make_df(spark, records, "t long, key long"), "t", "key")
    assert rows(access_distances(trace)) == [
        (0, 7, None, None, None, 3, 1),
        (2, 8, 2, 0, 1, 8, 2),
        (3, 7, 0, 2, 2, 9, 2),
        (5, 9, None, None, None, None, None),
        (8, 8, 2, 2, 3, None, None),
        (9, 7, 9, 2, 3, 9, 0),
    ]
    assert rows(access_distances(trace.filter("t < 0"))) == []


def test_reuses_within_a_chunk_are_not_shuffled(spark):
    trace = spark.range(40_000).selectExpr("id AS t", "id % 50 AS key")
    assert (
        count_shuffled_rows(spark, lambda: access_distances(trace).toArrow()) < 44_000
    )
