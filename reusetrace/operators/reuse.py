"""Reuse ranges (pairs of consecutive accesses to the same key) and per-key access lists."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.text import join_with_trailing_space
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import with_adjacent
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import explode_series

# Each page of an access list covers 2 ** PAGE_BITS time values, which bounds its length.
PAGE_BITS = 18

# Concatenating a list holds several copies of its text in memory, and Spark limits rows to 2 GB.
MAX_LIST_BYTES = 1 << 29


class ListTooLongError(ValueError):
    """Raised when a key's access list exceeds the size limit for a single line."""


def reuse_ranges(trace: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Return ``(key, lo, hi)``, pairing each access with the next access to the same key."""
    paired = with_adjacent(
        trace.select("key", "t"), chunks or Chunks.of(trace), "next", by=["key"]
    )
    return paired.toDF("key", "lo", "hi").filter(F.col("hi").isNotNull())


def _page_number() -> Column:
    return F.shiftright("t", PAGE_BITS).alias("page")


def build_list_pages(accesses: DataFrame, *, repeats: bool = False) -> DataFrame:
    """Return ``(key, page, times)`` with each key's times, ascending, in pages of bounded length.

    Times are deduplicated per key unless ``repeats`` is set.
    """
    times = F.collect_list("t") if repeats else F.collect_set("t")
    return accesses.groupBy("key", _page_number()).agg(
        F.sort_array(times).alias("times")
    )


def concat_pages(
    pages: DataFrame, *, ordered: bool = False, max_bytes: float = math.inf
) -> DataFrame:
    """Concatenate each key's materialized pages into a string, returning ``(key, n_times, times)``.

    Each time is followed by a space. Pages are sorted and formatted in parallel, so only the final
    concatenation of a hot key runs in a single task. With ``ordered``, the shuffle that groups the
    pages also sorts the keys.

    Raises:
        ListTooLongError: If a string would exceed ``max_bytes`` or ``MAX_LIST_BYTES``. This is
            checked before any pages are concatenated.
    """
    times = F.col("times")
    formatted_pages = pages.select(
        "key",
        "page",
        F.size(times).alias("n_times"),
        join_with_trailing_space(times).alias("text"),
    )
    total_bytes = F.sum(F.octet_length("text")).alias("size")
    is_too_long = F.col("size") > min(max_bytes, MAX_LIST_BYTES)
    if (
        oversized := formatted_pages.groupBy("key")
        .agg(total_bytes)
        .filter(is_too_long)
        .first()
    ):
        raise ListTooLongError(
            f"the times of key {oversized.key!r} take {oversized.size} bytes; use paged lists"
        )
    full_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("page", "text")))["text"], ""
    )
    by_key = (
        formatted_pages.repartitionByRange("key") if ordered else formatted_pages
    ).groupBy("key")
    lists = by_key.agg(F.sum("n_times").alias("n_times"), full_text.alias("times"))
    return lists.sortWithinPartitions("key") if ordered else lists


def access_lists(trace: DataFrame) -> DataFrame:
    """Return ``(key, times)`` with each key's times as a string, including keys accessed once."""
    return concat_pages(materialize(build_list_pages(trace))).drop("n_times")


def paged_access_lists(trace: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Return access lists as ``(key, page, times)`` rows of bounded length, even for hot keys.

    Each page ends with the first time of the key's next page, so the pages yield the same ranges
    as the full list.
    """
    paired = with_adjacent(
        trace.select("key", "t"), chunks or Chunks.of(trace), "next", by=["key"]
    )
    times = F.sort_array(F.array_append(F.collect_list("next_t"), F.min("t")))
    return paired.groupBy("key", _page_number()).agg(
        join_with_trailing_space(times).alias("times")
    )


def ranges_from_lists(lists: DataFrame) -> DataFrame:
    """Sort each ``times`` array and explode it into one ``(lo, hi)`` row per consecutive pair."""
    times = F.col("times")
    n_pairs = F.size("times") - 1
    endpoints = F.slice(times, 1, n_pairs).alias("lo"), F.slice(
        times, 2, n_pairs
    ).alias("hi")
    sorted_lists = lists.filter(n_pairs > 0).withColumn("times", F.sort_array(times))
    return sorted_lists.select("*", F.inline(F.arrays_zip(*endpoints))).drop("times")


def ranges_from_pieces(fragments: DataFrame) -> DataFrame:
    """Return ``(line_id, lo, hi)`` like :func:`ranges_from_lists`, allowing multi-row lists.

    The times of a split list need not be sorted and are paired chunk by chunk.
    """
    unsplit_ranges = ranges_from_lists(
        fragments.filter("is_whole").select("line_id", "times")
    )
    split_times = fragments.filter("NOT is_whole").select(
        "line_id", F.explode("times").alias("t")
    )
    time_counts = materialize(split_times.groupBy("line_id", "t").count())
    paired = with_adjacent(
        time_counts.drop("count"), Chunks.of(time_counts), "next", by=["line_id"]
    )
    duplicates = explode_series(
        time_counts, F.lit(2).cast("long"), F.col("count"), "copy"
    )
    return unsplit_ranges.union(paired.dropna()).union(
        duplicates.select("line_id", "t", "t")
    )


def explode_access_lists(lists: DataFrame) -> DataFrame:
    """Explode each ``times`` array into ``(key, t)`` rows."""
    return lists.select("key", F.explode("times").alias("t"))


def trace_from_lists(lists: DataFrame) -> DataFrame:
    """Return ``(t, key, n_keys)`` per listed time. ``key`` is null if several keys share a time."""
    accesses = explode_access_lists(lists).distinct()
    keys_by_time = accesses.groupBy("t").agg(
        F.min("key").alias("key"), F.count("*").alias("n_keys")
    )
    return keys_by_time.withColumn("key", F.when(F.col("n_keys") == 1, F.col("key")))
