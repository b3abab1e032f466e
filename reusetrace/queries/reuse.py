"""Reuse range and IRR queries on the block trace and business tables."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.operators import irr, nesting, reuse, trace
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import number_rows
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources.tables import read_block_trace, read_table


def trace_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact number of distinct blocks between consecutive accesses to each block."""
    return rename_key_columns(irr.trace_irr(read_block_trace(spark, sf_dir)))


def reuse_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each access with the next access to the same block."""
    return rename_key_columns(reuse.reuse_ranges(read_block_trace(spark, sf_dir)))


def paged_access_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each block's access times, paginated to bound row size even for hot blocks."""
    return rename_key_columns(reuse.paged_access_lists(read_block_trace(spark, sf_dir)))


def event_user_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct other users active between each user's consecutive events."""
    sort_cols = ["event_id", "user_id"]
    events = read_table(spark, sf_dir, "events").select(*sort_cols).distinct()
    reuses = irr.trace_irr(*trace.sequence_trace(events, sort_cols, "user_id"))
    return reuses.withColumnRenamed("key", "user_id")


def composite_key_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute event IRR on the composite key (event_type, value), as in a memoization cache."""
    sort_cols = ["event_id", "event_type", "value"]
    events = read_table(spark, sf_dir, "events").select(*sort_cols).distinct()
    numbered_events, chunks = number_rows(events, sort_cols)
    reuses = irr.trace_irr(trace.as_trace(numbered_events, "t", sort_cols[1:]), chunks)
    return reuses.select("key.*", "lo", "hi", "irr")


def order_customer_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct other customers who ordered between a customer's consecutive orders."""
    sort_cols = ["o_orderdate", "o_orderkey"]
    orders = (
        read_table(spark, sf_dir, "orders").select(*sort_cols, "o_custkey").dropna()
    )
    order_trace, chunks = trace.sequence_trace(orders, sort_cols, "o_custkey")
    reuses = irr.reuse_distances(order_trace.drop("o_orderdate"), chunks).filter(
        "irr IS NOT NULL"
    )
    return reuses.selectExpr(
        "key AS o_custkey",
        "prev_o_orderkey AS o_orderkey",
        "prev_t AS lo",
        "t AS hi",
        "irr",
    )


def numbering_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all runs of missing or unreadable lines in the block trace."""
    return trace.find_numbering_gaps(
        read_table(spark, sf_dir, "block_trace").toDF("t", "key")
    )


def largest_nested_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the longest reuse range strictly inside each reuse range."""
    return nesting.largest_nested_range(*_load_reuse_ranges(spark, sf_dir))


def nested_range_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the depth and innermost range of each reuse range's chain of longest nested ranges."""
    return nesting.nested_range_chains(*_load_reuse_ranges(spark, sf_dir))


def range_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each reuse range's overlap with the previous range, ordered by end time."""
    return nesting.range_overlap(*_load_reuse_ranges(spark, sf_dir))


def _load_reuse_ranges(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Chunks]:
    accesses = read_block_trace(spark, sf_dir)
    chunks = Chunks.of(accesses)
    return reuse.reuse_ranges(accesses, chunks), chunks
