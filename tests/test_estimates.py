"""Check that each estimate is within its documented error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.analytics import estimates
from reusetrace.operators.sketch import TraceSummary
from reusetrace.operators.trace import sample_by_key
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.queries import estimates as queries
from reusetrace.queries.common_sql import LOG
from reusetrace.sources.tables import read_block_trace, read_table
from tests.support import make_df, rows, run_sql, settings, make_trace_df


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_dir):
    return data_dir / "sf0.01" if request.param == "sample" else odd_dir


def assert_close_curve(curve, trace):
    accesses = rows(rt.reuse_distances(trace), "irr")
    distances = [math.inf if irr is None else irr for (irr,) in accesses]
    sizes, ratios = zip(*rows(curve))
    exact = [1 - bisect_left(distances, size) / len(distances) for size in sizes]
    assert list(ratios) == pytest.approx(exact, abs=0.03)
    assert list(ratios) == sorted(ratios, reverse=True)


def test_sampled_miss_ratio_curve(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    curve = queries.approx_miss_ratio_curve(spark, input_dir)
    assert rows(curve, "cache_size") == [(2**exponent,) for exponent in range(8, 25)]
    assert_close_curve(curve, read_block_trace(spark, input_dir))


@pytest.mark.parametrize(
    "key",
    ["id % 256", "id % 257", "if(id % 3 = 0, -1, pmod(hash(id), 9000))", "id"],
    ids=["loop_that_just_fits", "loop_that_just_misses", "very_hot_key", "no_reuse"],
)
def test_access_sampling_is_accurate_on_adversarial_traces(spark, key):
    trace = spark.range(60_000).selectExpr("id AS t", f"bigint({key}) AS key")
    sizes = [2**exponent for exponent in range(8, 16)]
    assert_close_curve(estimates.estimate_miss_ratios(trace, sizes), trace)


def test_miss_ratios_are_exact_when_all_accesses_are_sampled(spark, folder):
    trace = read_block_trace(spark, str(folder))
    sizes = [1, 2, 3, 17, 256, 1000]
    accesses = rows(rt.reuse_distances(trace), "irr")
    distances = [math.inf if irr is None else irr for (irr,) in accesses]
    exact = [
        (size, 1 - bisect_left(distances, size) / len(distances)) for size in sizes
    ]
    assert (
        rows(estimates.estimate_miss_ratios(trace, sizes, sample_size=10**5)) == exact
    )


def test_irr_estimates(spark, folder):
    exact = rows(rt.trace_irr(read_block_trace(spark, str(folder))))
    estimated = rows(queries.approx_trace_irr(spark, str(folder)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (_, lo, hi, estimate), (*_, irr) in zip(estimated, exact):
        assert 0 <= estimate < hi - lo and abs(estimate - irr) <= max(2, irr / 10)


def test_distinct_estimates(spark, folder):
    times, keys = zip(*rows(read_block_trace(spark, str(folder))))
    valid_requests = run_sql(
        folder, "SELECT request_id, lo, hi FROM range_requests WHERE lo <= hi"
    )
    estimated = rows(queries.approx_range_distinct(spark, str(folder)))
    assert [row[:3] for row in estimated] == rows(valid_requests)
    for _, lo, hi, estimate in estimated:
        exact = len(set(keys[bisect_left(times, lo) : bisect_right(times, hi)]))
        assert abs(estimate - exact) <= (max(2, exact / 20) if exact else 0)


def test_stored_summary_estimates_long_and_short_ranges_without_trace(spark, tmp_path):
    trace = spark.range(2_000_000).selectExpr("id AS t", "id % 1500000 AS key")
    TraceSummary.write(trace, str(tmp_path))
    summary = TraceSummary(spark, str(tmp_path))
    ranges = [(0, 10**12), (7, 9), (7, 9), (100, 1099), (400_000, 1_100_000)]
    results = rows(summary.range_distinct(make_df(spark, ranges, "lo long, hi long")))
    assert [row[2] for row in results] == pytest.approx(
        [1_500_000, 3, 3, 1000, 700_001], rel=0.05
    )
    assert summary.outline.count() < 300_000


def test_summary_is_less_than_half_the_trace_size_on_disk(spark, data_dir, tmp_path):
    TraceSummary.write(read_block_trace(spark, str(data_dir / "sf0.1")), str(tmp_path))
    summary_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
    assert summary_bytes < (data_dir / "sf0.1/block_trace.parquet").stat().st_size / 2


def test_distinct_estimates_are_independent_of_chunk_size(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    with settings(spark, {CHUNK_ROWS_SETTING: 1000}):
        small_chunk_results = rows(queries.approx_range_distinct(spark, input_dir))
    assert small_chunk_results == rows(queries.approx_range_distinct(spark, input_dir))


def test_hot_blocks_are_all_found_with_exact_counts(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    counts = Counter(read_block_trace(spark, input_dir).toArrow()["key"].to_pylist())
    threshold = 0.002 * counts.total()
    heavy_hitters = sorted(
        (key, count) for key, count in counts.items() if count >= threshold
    )
    assert rows(queries.approx_hot_blocks(spark, input_dir)) == heavy_hitters


def test_heavy_hitter_threshold_is_inclusive(spark):
    trace = make_trace_df(spark, [-1] * 7 + [-2] * 6 + list(range(3487)))
    assert rows(estimates.heavy_keys(trace, 0.002)) == [(-1, 7)]


def test_reuse_time_percentiles(spark, folder):
    sql = f"""
    WITH {LOG}, gaps AS (
        SELECT tenant_id, epoch_us(accessed_at)
                   - epoch_us(lag(accessed_at) OVER (PARTITION BY key ORDER BY t)) AS gap
        FROM tenant_log QUALIFY gap IS NOT NULL
    )
    SELECT tenant_id, list(gap ORDER BY gap) FROM gaps GROUP BY tenant_id"""
    exact = dict(rows(run_sql(folder, sql)))
    estimated = rows(queries.approx_reuse_time_quantiles(spark, str(folder)))
    assert [row[:2] for row in estimated] == [
        (tenant, p) for tenant in exact for p in (50, 90, 99)
    ]
    for tenant, pct, n_gaps, gap in estimated:
        gaps = exact[tenant]
        assert n_gaps == len(gaps) and gap in gaps
        assert 100 * bisect_right(gaps, gap) >= (pct - 1) * n_gaps
        assert 100 * bisect_left(gaps, gap) <= (pct + 1) * n_gaps


def test_working_set_rollup(spark, folder):
    sql = f"""
    WITH {LOG}, used AS (SELECT tenant_id, accessed_at::DATE AS day, entry_key FROM tenant_log)
    SELECT tenant_id, days.day,
           count(DISTINCT entry_key) FILTER (used.day = days.day),
           count(DISTINCT entry_key) FILTER (used.day >= days.day - 2),
           count(DISTINCT entry_key)
    FROM (SELECT DISTINCT tenant_id, day FROM used) days JOIN used USING (tenant_id)
    WHERE used.day <= days.day GROUP BY tenant_id, days.day"""
    exact = rows(run_sql(folder, sql))
    estimated = rows(queries.approx_working_set_rollup(spark, str(folder)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_daily_sketches_handle_late_and_duplicate_records(spark, odd_dir, tmp_path):
    log = read_table(spark, str(odd_dir), "cache_log")
    estimates.store_daily_sketches(log.filter("log_id > 1000"), str(tmp_path))
    sketches = estimates.store_daily_sketches(
        log.filter("log_id < 3000"), str(tmp_path)
    )
    expected_df = queries.approx_working_set_rollup(spark, str(odd_dir))
    assert rows(estimates.working_set_rollup(sketches)) == rows(expected_df)


def test_key_sampling_is_consistent_and_keeps_all_accesses_of_sampled_keys(
    spark, folder
):
    trace = read_block_trace(spark, str(folder))
    accesses = rows(trace)
    sample = rows(queries.sample_trace_by_block(spark, str(folder)))
    sampled_keys = {key for _, key, _ in sample}
    n_keys = len({key for _, key in accesses})
    expected_accesses = [access for access in accesses if access[1] in sampled_keys]
    assert sample == [(*access, pos) for pos, access in enumerate(expected_accesses)]
    assert abs(len(sampled_keys) - n_keys / 10) <= 1.5 * math.sqrt(n_keys) + 1
    reversed_sample = sample_by_key(trace.withColumn("t", -F.col("t")), rate=0.1)
    assert {key for _, key, _ in rows(reversed_sample)} == sampled_keys
