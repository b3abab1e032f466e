"""Approximate queries with stated error bounds, based on sampling and sketches."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.analytics import estimates, policies
from reusetrace.operators.ranges import filter_well_formed_ranges
from reusetrace.operators.sketch import TraceSummary, estimate_irr
from reusetrace.operators.trace import sample_by_key
from reusetrace.plans.scratch import create_scratch_dir
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources.tables import read_block_trace, read_table

_POLICY_SIZES = [64, 256, 1024, 4096]


def approx_miss_ratio_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the LRU miss ratio to within 0.03 for caches of 2**8 to 2**24 blocks."""
    sizes = [1 << bits for bits in range(8, 25)]
    return estimates.estimate_miss_ratios(read_block_trace(spark, sf_dir), sizes)


def approx_trace_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the IRR of every reuse, with an error well under 10%."""
    return rename_key_columns(estimate_irr(read_block_trace(spark, sf_dir)))


def approx_range_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct blocks per requested range to within 5% from a stored trace summary."""
    trace = read_block_trace(spark, sf_dir)
    requests = read_table(spark, sf_dir, "range_requests").select(
        "request_id", "lo", "hi"
    )
    summary = TraceSummary.write(trace, create_scratch_dir(spark))
    return summary.range_distinct(filter_well_formed_ranges(requests))


def optimal_cache_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare LRU cache hits with those of an optimal eviction policy."""
    return policies.optimal_hits(read_block_trace(spark, sf_dir), _POLICY_SIZES)


def low_irr_policy_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hits for caches that retain low-IRR blocks instead of the most recently used."""
    return policies.low_irr_policy_hits(read_block_trace(spark, sf_dir), _POLICY_SIZES)


def approx_hot_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.2% of all accesses, without counting every block."""
    return rename_key_columns(
        estimates.heavy_keys(read_block_trace(spark, sf_dir), min_share=0.002)
    )


def approx_reuse_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 wall-clock time between reuses for each tenant."""
    return estimates.reuse_time_percentiles(
        read_table(spark, sf_dir, "cache_log"), [50, 90, 99]
    )


def approx_working_set_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, three-day and cumulative distinct keys per tenant from stored sketches."""
    log = read_table(spark, sf_dir, "cache_log")
    return estimates.working_set_rollup(
        estimates.store_daily_sketches(log, create_scratch_dir(spark))
    )


def sample_trace_by_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of the blocks, keeping every access to each sampled block."""
    return rename_key_columns(sample_by_key(read_block_trace(spark, sf_dir), rate=0.1))
