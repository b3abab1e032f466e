"""Build traces from tables, and slice, sample and validate them.

A *trace* is a DataFrame with a unique, non-null ``t`` of type bigint and a non-null ``key``.
``t`` only orders the accesses: it may be negative and may have gaps. The key may be of any type
that Spark can group by; a struct is a valid key even if all of its fields are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import (
    NumberedRows,
    find_runs,
    number_rows,
    renumber,
    with_adjacent,
)


def as_trace(df: DataFrame, time: str, key: str | Sequence[str]) -> DataFrame:
    """Convert a table with a unique time column to a trace, dropping rows with a null time or key.

    Multiple key columns are combined into a struct, whose null fields count as ordinary values.
    """
    key = F.col(key) if isinstance(key, str) else F.struct(*key)
    # A redundant alias can survive optimisation in one plan branch and prevent shuffle reuse.
    is_normalized = (time, "bigint") in df.dtypes and time == "t"
    t = F.col(time) if is_normalized else F.col(time).cast("long").alias("t")
    return df.select(t, key.alias("key")).filter("t IS NOT NULL AND key IS NOT NULL")


def sequence_trace(df: DataFrame, order_by: Sequence[str], key: str) -> NumberedRows:
    """Build a trace by numbering the rows with a non-null key. ``order_by`` must have no ties."""
    rows, chunks = number_rows(df.filter(F.col(key).isNotNull()), order_by)
    return NumberedRows(rows.withColumnRenamed(key, "key"), chunks)


def slice_trace(trace: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Filter to ``lo <= t <= hi`` without renumbering. The result is empty if a bound is None."""
    return trace.filter(F.col("t").between(F.lit(lo), F.lit(hi)))


def is_sampled(key: Column, rate: float, seed: int = 0) -> Column:
    """Return a predicate that selects a fraction of keys, based only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 32) < int(rate * 2**32)


def sample_by_key(trace: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Return ``(t, key, sample_t)`` for all accesses to sampled keys, renumbered as ``sample_t``."""
    sample = renumber(
        trace.filter(is_sampled(F.col("key"), rate, seed)), Chunks.of(trace)
    )
    return sample.rows.select(
        F.col("source_t").alias("t"), "key", F.col("t").alias("sample_t")
    )


def find_numbering_gaps(lines: DataFrame) -> DataFrame:
    """Return ``(gap_kind, first_t, last_t, n_lines)`` for each time range without an access.

    A time is ``lost`` when it is missing from ``lines``, and ``unreadable`` when its key is null.
    """
    chunks = Chunks.of(lines)
    lost_ranges = (
        with_adjacent(lines.select("t"), chunks, "prev")
        .filter(F.col("prev_t") + 1 < F.col("t"))
        .select(F.lit("lost"), F.col("prev_t") + 1, F.col("t") - 1)
    )
    unreadable_ranges = find_runs(
        lines.filter(F.col("key").isNull()), chunks, "t", step=1
    )
    return (
        lost_ranges.union(
            unreadable_ranges.select(F.lit("unreadable"), "start_t", "end_t")
        )
        .toDF("gap_kind", "first_t", "last_t")
        .withColumn("n_lines", F.col("last_t") - F.col("first_t") + 1)
    )
