"""Exact cache analyses of the block trace."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.analytics import lru
from reusetrace.queries.blocks import MIN_SCAN_LENGTH, WINDOW, rename_key_columns
from reusetrace.sources.tables import read_block_trace


def lru_miss_ratio_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the LRU miss ratio at every cache size where it changes."""
    return lru.miss_ratio_curve(read_block_trace(spark, sf_dir))


def cache_size_for_hit_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minimum cache size for target hit ratios of 5, 10, ..., 95 and 99 percent."""
    return lru.sizes_for_hit_targets(
        read_block_trace(spark, sf_dir), [*range(5, 100, 5), 99]
    )


def hit_ratio_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hit ratio per time window for three cache sizes."""
    return lru.hit_ratio_timeline(
        read_block_trace(spark, sf_dir), WINDOW, [64, 1024, 16384]
    )


def low_irr_block_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each block's final recency and IRR, and flag the top 256 blocks to retain."""
    return rename_key_columns(
        lru.low_irr_keys(read_block_trace(spark, sf_dir), capacity=256)
    )


def cache_eviction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each residency in a 1,024-block cache with its admission time, hits and eviction."""
    return rename_key_columns(
        lru.cache_residencies(read_block_trace(spark, sf_dir), cache_size=1024)
    )


def page_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits for each combination of four page sizes and three cache capacities."""
    return lru.page_size_sweep(
        read_block_trace(spark, sf_dir), [1, 4, 16, 64], [256, 4096, 65536]
    )


def sharded_cache_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute load and hits per shard for a 1,024-block cache split across 1, 4 or 16 nodes."""
    return rename_key_columns(
        lru.sharded_hits(read_block_trace(spark, sf_dir), 1024, [1, 4, 16])
    )


def cache_hierarchy_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits at each level of a four-level cache hierarchy."""
    return lru.hierarchy_hits(read_block_trace(spark, sf_dir), [64, 256, 1024, 4096])


def scan_bypass_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure cache pollution from scans by comparing hits with and without scan bypass."""
    sizes = [64, 256, 1024, 4096, 16384]
    return lru.scan_bypass_hits(read_block_trace(spark, sf_dir), sizes, MIN_SCAN_LENGTH)
