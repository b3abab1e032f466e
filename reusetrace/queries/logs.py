"""Exact analytics on the request log of a multi-tenant cache."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.analytics import request_log, tenants
from reusetrace.operators import log
from reusetrace.sources.tables import read_table


def sequence_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign dense trace positions to log accesses, globally and per tenant."""
    return log.sequence_log(read_table(spark, sf_dir, "cache_log"))


def tenant_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the IRR of every reuse within each tenant's own trace."""
    return log.tenant_irr(read_table(spark, sf_dir, "cache_log"))


def byte_weighted_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute reuse distances in bytes, for caches with variable-size entries."""
    return request_log.byte_weighted_irr(read_table(spark, sf_dir, "cache_log"))


def byte_miss_ratio_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the LRU miss ratio at every cache size, in bytes, where it changes."""
    return request_log.byte_miss_ratio_curve(read_table(spark, sf_dir, "cache_log"))


def write_back_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count absorbed and flushed writes for write-back caches of 1 to 2**20 entries."""
    cache_sizes = [1 << exponent for exponent in range(21)]
    return request_log.write_back_traffic(
        read_table(spark, sf_dir, "cache_log"), cache_sizes
    )


def ttl_hit_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hits and cache occupancy for idle TTLs from one second to one day."""
    ttl_seconds = [1, 10, 60, 300, 1800, 3600, 21600, 86400]
    return request_log.ttl_hit_curve(
        read_table(spark, sf_dir, "cache_log"), ttl_seconds
    )


def read_write_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize IRR by reuse type (read-after-read, read-after-write, etc.)."""
    return request_log.read_write_reuse(read_table(spark, sf_dir, "cache_log"))


def daily_irr_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure day-over-day drift in each tenant's IRR distribution."""
    return tenants.daily_irr_drift(read_table(spark, sf_dir, "cache_log"))


def shared_vs_private_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each tenant's hits in a private cache and in a shared cache with pooled quotas."""
    return tenants.shared_vs_private(*_read_log_and_tenants(spark, sf_dir))


def cache_budget_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate 1,024 cache entries across tenants to maximize total hits."""
    return tenants.budget_split(
        *_read_log_and_tenants(spark, sf_dir), budget=1024, step=16
    )


def _read_log_and_tenants(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "cache_log"), read_table(
        spark, sf_dir, "cache_tenants"
    )
