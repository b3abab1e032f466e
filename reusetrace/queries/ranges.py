"""Queries on requested ranges and marked windows of the block trace."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.jobs import range_requests
from reusetrace.operators import nesting, ranges, trace
from reusetrace.plans.scratch import create_scratch_dir
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources.tables import read_block_trace, read_table


def validate_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's endpoint blocks and whether it is valid for computing IRR."""
    requests = _read_requests(spark, sf_dir)
    accesses = read_block_trace(spark, sf_dir)
    return rename_key_columns(range_requests.request_statuses(requests, accesses))


def distinct_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate requests by start time, keeping the shortest range."""
    return ranges.distinct_ranges(_read_requests(spark, sf_dir))


def requested_range_relations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each deduplicated request's longest nested request and overlap with its predecessor."""
    return nesting.range_relations(
        ranges.distinct_ranges(_read_requests(spark, sf_dir))
    )


def range_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time bounds of each request batch and the number of accesses within them."""
    batch_bounds = ranges.range_bounds(
        read_table(spark, sf_dir, "range_requests"), by=["batch_id"]
    )
    return ranges.locate_ranges(
        batch_bounds, read_block_trace(spark, sf_dir)
    ).selectExpr("batch_id", "n_ranges", "lo AS min_lo", "hi AS max_hi", "n_accesses")


def range_distinct_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact access and distinct block counts for each request within the trace bounds."""
    return range_requests.answer_distinct(
        _read_requests(spark, sf_dir),
        read_block_trace(spark, sf_dir),
        quarantine=f"{create_scratch_dir(spark)}/quarantine",
    )


def requested_range_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the IRR of requests that have the same block at both endpoints."""
    irr_df = range_requests.answer_irr(
        _read_requests(spark, sf_dir),
        read_block_trace(spark, sf_dir),
        quarantine=f"{create_scratch_dir(spark)}/quarantine",
    )
    return rename_key_columns(irr_df)


def range_replay_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's hits in a cold 256-block cache and the size for all reuses to hit."""
    replay_df = range_requests.answer_replay(
        _read_requests(spark, sf_dir),
        read_block_trace(spark, sf_dir),
        cache_size=256,
        quarantine=f"{create_scratch_dir(spark)}/quarantine",
    )
    return replay_df.drop("lo", "hi")


def slice_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the block trace to the overall time span of the marked windows."""
    bounds = ranges.range_bounds(_read_windows(spark, sf_dir)).first()
    return rename_key_columns(
        trace.slice_trace(read_block_trace(spark, sf_dir), bounds.lo, bounds.hi)
    )


def range_accesses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all accesses within each marked window."""
    windows = _read_windows(spark, sf_dir)
    accesses = read_block_trace(spark, sf_dir)
    return rename_key_columns(ranges.range_accesses(windows, accesses))


def range_block_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accesses per block within each marked window."""
    windows = _read_windows(spark, sf_dir)
    accesses = read_block_trace(spark, sf_dir)
    return rename_key_columns(ranges.range_key_counts(windows, accesses))


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "range_requests").select("request_id", "lo", "hi")


def _read_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trace_windows").select("window_id", "lo", "hi")
