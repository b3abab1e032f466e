"""Tests for Python task memory usage on large chunks and for correct counts across batches."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

import reusetrace as rt
from reusetrace.functions import dominance
from reusetrace.indexes import range_index
from reusetrace.operators import distinct
from reusetrace.plans.chunks import Chunks, stream_chunks_in_order
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import make_df, rows, settings
from tests.test_indexes import (
    RANGES_SCHEMA,
    make_accesses_and_ranges,
    reference_range_results,
)

N_ACCESSES = 1 << 20
N_KEYS = 50_000

# Keep a reference to each memory pool, since it must outlive every buffer allocated from it.
_pools = []


def measure_peak_bytes_per_access(task: Callable[[], object]) -> float:
    """Return the sum of the task's peak NumPy and Arrow allocations, in bytes per access."""
    # Warm up first so that Arrow's lazy import of pandas is not measured.
    task()
    original_pool = pa.default_memory_pool()
    _pools.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_pools[-1])
    tracemalloc.start()
    try:
        task()
        return (
            tracemalloc.get_traced_memory()[1] + _pools[-1].max_memory()
        ) / N_ACCESSES
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


def test_range_index_bounds_memory_per_access_and_does_not_retain_keys():
    def generate_batches():
        for t in np.split(np.arange(N_ACCESSES), 64):
            hi = t[::8]
            accesses = {
                "t": t,
                "key": pa.FixedSizeListArray.from_arrays(np.repeat(t % N_KEYS, 8), 8),
                "next_t": t + N_KEYS,
                "from_chunk": pa.nulls(len(t), pa.int32()),
                "is_access": np.full(len(t), True),
            }
            endpoints = {
                "t": hi,
                "request": hi,
                "x": 0 * hi,
                "hi": hi,
                "sign": np.ones_like(hi),
            }
            batch = pa.concat_tables(
                map(pa.table, [accesses, endpoints]), promote_options="default"
            )
            yield batch.sort_by("t")

    def count_and_verify():
        n_results = 0
        for counts in range_index._count_in_chunk(generate_batches()):
            hi = counts["request"].to_numpy()
            n_results = n_results + len(counts)
            assert np.array_equal(counts["n_accesses"], hi + 1)
            assert np.array_equal(counts["n_distinct"], np.minimum(hi + 1, N_KEYS))
        assert n_results == N_ACCESSES // 8

    assert measure_peak_bytes_per_access(count_and_verify) < 40


def test_incrementally_built_range_index_is_exact_across_batches(
    spark, small_chunks, tmp_path
):
    accesses, ranges = make_accesses_and_ranges(1, count=720)
    times = list(accesses)
    ranges += [(times[100], hi) for hi in times[100::5]] + list(zip(times, times[9:]))
    for new_times in (times[:400], times[400:]):
        trace = make_df(
            spark, [(t, accesses[t]) for t in new_times], "t long, key long"
        )
        index = rt.RangeIndex.catch_up(trace, str(tmp_path / "index"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert rows(
            index.answer(make_df(spark, ranges, RANGES_SCHEMA))
        ) == reference_range_results(accesses, ranges)


def test_stream_chunks_yields_small_tables_of_whole_record_batches(spark):
    def measure_tables(tables):
        for table in tables:
            yield pa.table(
                {"n_rows": [len(table)], "n_batches": [table["t"].num_chunks]}
            )

    df = spark.range(100_000).selectExpr(
        "id AS t", "if(id % 2 = 0, id, NULL) AS request"
    )
    single_chunk_df = Chunks([0], 99_999, 100_000).spread(df)
    schema = StructType.fromDDL("n_rows long, n_batches long")
    row_counts, batch_counts = zip(
        *rows(stream_chunks_in_order(single_chunk_df, measure_tables, schema))
    )
    assert (
        sum(row_counts) == 100_000
        and max(row_counts) <= 20_000
        and max(batch_counts) <= 2
    )


def test_distinct_counts_do_not_copy_keys_or_full_request_rows():
    t = np.random.default_rng(0).permutation(N_ACCESSES)
    keys = pa.array([f"{n:040}" for n in range(N_KEYS)]).take(t % N_KEYS)
    hi = t[: N_ACCESSES // 2]
    lo = hi - hi // 7
    zeros = np.zeros_like(hi)
    nulls = pa.nulls(len(hi), pa.int64())
    request_cols = {
        "request": hi,
        "lo": lo,
        "hi": hi,
        "leaves": zeros > 0,
        "t": nulls,
        "next_t": nulls,
    }
    request_cols |= dict.fromkeys(["from_chunk", "n_accesses", "n_distinct"], zeros)
    accesses, requests = (
        pa.Table.from_batches(pa.table(columns).to_batches(10_000))
        for columns in ({"t": t, "key": keys}, request_cols)
    )

    def count_and_verify():
        counts = distinct._count_incoming_requests(accesses, requests)
        assert np.array_equal(counts["n_accesses"], hi - lo + 1)
        assert np.array_equal(counts["n_distinct"], np.minimum(hi - lo + 1, N_KEYS))

    assert measure_peak_bytes_per_access(count_and_verify) < 110


def test_contained_pairs_are_counted_across_blocks(monkeypatch):
    monkeypatch.setattr(dominance, "_BLOCK", 16)
    bounds = np.random.default_rng(0).choice(
        [LONG_MIN, *range(-9, 9), LONG_MAX], (4, 500)
    )
    lo, hi, outer_lo, outer_hi = bounds
    expected = ((lo >= outer_lo[:, None]) & (hi <= outer_hi[:, None])).sum(axis=1)
    assert dominance.count_contained(*bounds).tolist() == expected.tolist()
