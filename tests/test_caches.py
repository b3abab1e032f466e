"""Test cache analytics against a reference LRU simulation."""

import random
from collections import OrderedDict
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PythonException

from reusetrace.analytics import lru, tenants
from reusetrace.operators.trace import as_trace
from reusetrace.sources.tables import SCHEMAS
from tests.odd_tables import LONG_MAX, LONG_MIN, make_mixed_keys
from tests.support import (
    make_df,
    measure_max_task_shuffle_rows,
    rows,
    count_shuffled_rows,
    make_trace_df,
)


def lru_misses(keys: list, capacity: int) -> list:
    cache, misses = OrderedDict(), []
    for key in keys:
        if cache.pop(key, None) is None:
            misses.append(key)
        cache[key] = True
        if len(cache) > capacity:
            cache.popitem(last=False)
    return misses


def test_miss_ratio_curve_matches_lru_simulation(spark, small_chunks):
    keys = make_mixed_keys(random.Random(0), 8)
    miss_counts = [len(lru_misses(keys, size)) for size in range(len(set(keys)) + 1)]
    expected_steps = [
        (size, n)
        for size, n in enumerate(miss_counts)
        if size and n < miss_counts[size - 1]
    ]
    assert (
        rows(lru.miss_ratio_curve(make_trace_df(spark, keys)), "cache_size", "misses")
        == expected_steps
    )


def test_each_cache_level_receives_previous_level_misses(spark):
    keys = make_mixed_keys(random.Random(1), 20)
    l1_misses = lru_misses(keys, 4)
    l2_misses = lru_misses(l1_misses, 100)
    levels_df = lru.hierarchy_hits(make_trace_df(spark, keys), [4, 100])
    assert rows(levels_df, "cache_level", "n_accesses", "misses") == [
        (1, len(keys), len(l1_misses)),
        (2, len(l1_misses), len(l2_misses)),
    ]


def test_scan_bypass_has_no_effect_without_scans(spark):
    result_df = lru.scan_bypass_hits(make_trace_df(spark, [5] * 100), [1], min_scan=32)
    assert rows(result_df) == [(1, 0, 100, 0, 99, 99)]


LOOP_OF_TWO = ["a", "b"] * 6
LOOP_OF_SIX = list("abcdef") * 8


@pytest.mark.parametrize(
    "traces",
    [
        [LOOP_OF_TWO, LOOP_OF_SIX, LOOP_OF_TWO, []],
        [LOOP_OF_TWO] * 6,
        [["a"], ["a", "a"]],
        [random.Random(seed).choices("aaabbcdefgh", k=40) for seed in range(5)],
    ],
    ids=["greed_fails", "more_tenants_than_steps", "budget_to_spare", "random"],
)
def test_budget_split_maximizes_total_hits(spark, traces):
    unknown_tenant_requests = [(99, "a")] * 99
    requests = [
        (tenant, key) for tenant, keys in enumerate(traces) for key in keys
    ] + unknown_tenant_requests
    timestamp = datetime(2025, 3, 3)
    log_rows = [
        (n, timestamp, timestamp, tenant, "get", key, 1)
        for n, (tenant, key) in enumerate(requests)
    ]
    log_df = make_df(spark, log_rows, SCHEMAS["cache_log"])
    tenants_df = make_df(
        spark, [(n, None, None) for n in range(len(traces))], SCHEMAS["cache_tenants"]
    )

    def count_hits(split):
        return [
            len(keys) - len(lru_misses(keys, size)) for keys, size in zip(traces, split)
        ]

    splits = [
        split for split in product([0, 2, 4, 6], repeat=len(traces)) if sum(split) <= 6
    ]
    best_split = max(splits, key=lambda split: sum(count_hits(split)))
    expected = list(zip(range(len(traces)), best_split, count_hits(best_split)))
    assert rows(tenants.budget_split(log_df, tenants_df, budget=6, step=2)) == expected


def test_cache_residencies_bounds_shuffle_rows_per_task(spark):
    trace_df = spark.range(40_000).selectExpr("id AS t", "id % 50 AS key")
    actual = []
    max_task_rows = measure_max_task_shuffle_rows(
        spark, lambda: actual.extend(rows(lru.cache_residencies(trace_df, 8)))
    )
    assert max_task_rows < 12_000
    evictions = [(t, t % 50) for t in range(8, 40_000)] + [(None, None)] * 8
    assert actual == sorted(
        (t % 50, t, t, 0, *eviction) for t, eviction in enumerate(evictions)
    )


EDGE_CASE_KEYS = random.Random(2).choices(
    [None, LONG_MIN, LONG_MAX, *range(-40, 40)], k=400
)


@pytest.fixture
def awkward_trace(spark):
    trace_rows = zip(range(-600, 600, 3), EDGE_CASE_KEYS)
    return as_trace(make_df(spark, trace_rows, "t long, key long"), "t", "key")


@pytest.mark.parametrize(
    "counts", [[1, 4, 6], [3, LONG_MAX]], ids=["few", "no_common_period"]
)
def test_sharded_hits_matches_lru_simulation(small_chunks, awkward_trace, counts):
    keys = [key for key in EDGE_CASE_KEYS if key is not None]
    expected = []
    for n_shards, shard in sorted(
        {(n_shards, key % n_shards) for n_shards in counts for key in keys}
    ):
        shard_keys = [key for key in keys if key % n_shards == shard]
        hits = len(shard_keys) - len(lru_misses(shard_keys, -(-24 // n_shards)))
        expected.append(
            (
                n_shards,
                shard,
                len(shard_keys),
                len(set(shard_keys)),
                hits,
                hits / len(shard_keys),
            )
        )
    assert rows(lru.sharded_hits(awkward_trace, 24, counts)) == expected


def test_sharded_hits_accepts_empty_trace_and_rejects_duplicate_timestamps(spark):
    assert rows(lru.sharded_hits(make_trace_df(spark, []), 8, [1, 4])) == []
    with pytest.raises(PythonException, match="one time: t=5"):
        lru.sharded_hits(
            make_trace_df(spark, [1, 2, 2], [0, 5, 5]), 8, [1, 4]
        ).collect()


def test_sharded_hits_reuses_key_shuffle_across_shard_counts(spark):
    trace_df = spark.range(20_000).selectExpr("id AS t", "id AS key")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: lru.sharded_hits(trace_df, 64, [1, 4, 16]).collect()
    )
    assert shuffled_rows < 3.1 * 20_000


@pytest.mark.parametrize(
    "sizes", [[1, 4, 6], [1], [2, 1000]], ids=["uneven", "single", "wide"]
)
def test_page_size_sweep_matches_lru_simulation(small_chunks, awkward_trace, sizes):
    expected = []
    for page_size, memory_size in product(sizes, [12, 2000]):
        pages = [key // page_size for key in EDGE_CASE_KEYS if key is not None]
        hits = len(pages) - len(lru_misses(pages, -(-memory_size // page_size)))
        expected.append(
            (page_size, memory_size, len(set(pages)), hits, hits / len(pages))
        )
    assert rows(lru.page_size_sweep(awkward_trace, sizes, [12, 2000])) == expected


def test_page_size_sweep_accepts_empty_trace_and_rejects_duplicate_timestamps(spark):
    assert rows(lru.page_size_sweep(make_trace_df(spark, []), [1, 4], [8])) == []
    with pytest.raises(PythonException, match="one time: t=5"):
        lru.page_size_sweep(
            make_trace_df(spark, [1, 2, 2], [0, 5, 5]), [1, 4], [8]
        ).collect()


def test_page_size_sweep_reuses_key_shuffle_across_page_sizes(spark):
    trace_df = spark.range(20_000).selectExpr("id AS t", "id * 64 AS key")
    result_df = lru.page_size_sweep(trace_df, [1, 4, 16, 64], [256])
    assert count_shuffled_rows(spark, result_df.collect) < 6.1 * 20_000


def test_page_size_sweep_bounds_shuffle_rows_per_task_with_hot_page(spark):
    trace_df = spark.range(40_000).selectExpr(
        "id AS t", "if(id % 2 = 0, id % 64, id * 64) AS key"
    )
    max_task_rows = measure_max_task_shuffle_rows(
        spark, lambda: lru.page_size_sweep(trace_df, [1, 64], [256]).collect()
    )
    assert max_task_rows < 8000
