"""Exact workload characterization queries on the block trace."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.analytics import (
    distribution,
    patterns,
    popularity,
    recurrence,
    working_set,
)
from reusetrace.queries.blocks import MIN_SCAN_LENGTH, WINDOW, rename_key_columns
from reusetrace.sources.tables import read_block_trace, read_table


def trace_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a one-row summary of trace size, single-access block count and IRR statistics."""
    return rename_key_columns(
        distribution.trace_profile(read_block_trace(spark, sf_dir))
    )


def access_reuse_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute backward and forward reuse distances for every access."""
    return rename_key_columns(
        distribution.access_distances(read_block_trace(spark, sf_dir))
    )


def irr_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an IRR histogram with power-of-two buckets."""
    return distribution.irr_histogram(read_block_trace(spark, sf_dir))


def block_reuse_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each block's lifetime, access count and IRR statistics."""
    return rename_key_columns(
        distribution.key_profiles(read_block_trace(spark, sf_dir))
    )


def irr_transition_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the transition matrix between IRR buckets of consecutive accesses to a block."""
    return distribution.irr_transitions(read_block_trace(spark, sf_dir))


def hot_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 blocks by access count and their share of all accesses."""
    return rename_key_columns(
        popularity.hot_keys(read_block_trace(spark, sf_dir), top=100)
    )


def access_frequency_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blocks by access frequency."""
    return rename_key_columns(
        popularity.frequency_spectrum(read_block_trace(spark, sf_dir))
    )


def popularity_power_law_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law to block popularity; the exponent measures the trace's skew."""
    return rename_key_columns(popularity.power_law_fit(read_block_trace(spark, sf_dir)))


def working_set_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute working set size, growth and turnover in tumbling windows."""
    return rename_key_columns(
        working_set.window_working_sets(read_block_trace(spark, sf_dir), WINDOW)
    )


def sliding_working_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each access, count distinct blocks in the trailing 1,000 and 20,000 accesses."""
    window_sizes = {"ws_short": 1000, "ws_long": 20000}
    return working_set.sliding_working_sets(
        read_block_trace(spark, sf_dir), window_sizes
    )


def footprint_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean distinct block count over all windows of each length."""
    return rename_key_columns(
        working_set.footprint_curve(read_block_trace(spark, sf_dir))
    )


def live_range_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute peak concurrent reuse ranges per window, the size an optimal offline cache needs."""
    return working_set.live_range_peaks(read_block_trace(spark, sf_dir), WINDOW)


def sequential_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect long ascending scans, both first-time and recurring."""
    return rename_key_columns(
        patterns.sequential_scans(read_block_trace(spark, sf_dir), MIN_SCAN_LENGTH)
    )


def repeated_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect loops that repeat an earlier access sequence, with the cache size each requires."""
    return patterns.repeated_sequences(read_block_trace(spark, sf_dir), min_length=16)


def prefetch_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each block, find up to three blocks that frequently follow it within four accesses."""
    trace = read_block_trace(spark, sf_dir)
    rules = patterns.prefetch_rules(
        trace, lookahead=4, min_support=3, min_confidence=0.5, top=3
    )
    return rename_key_columns(rules)


def co_access_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group blocks that are frequently accessed consecutively."""
    return rename_key_columns(
        patterns.co_access_groups(read_block_trace(spark, sf_dir), min_weight=3)
    )


def recurring_working_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of non-overlapping marked windows with block-set Jaccard similarity >= 0.7."""
    windows = read_table(spark, sf_dir, "trace_windows")
    return recurrence.recurring_working_sets(
        windows, read_block_trace(spark, sf_dir), 0.7
    )
