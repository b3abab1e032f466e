"""Working set size metrics: distinct key counts over windows of a trace."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.aggregates import aggregate_per_setting
from reusetrace.functions.arrays import (
    validate_and_sort_by_time,
    find_previous_occurrences,
)
from reusetrace.functions.numeric import floor_div
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import renumber, with_adjacent, with_running_totals
from reusetrace.plans.scratch import materialize


def window_working_sets(trace: DataFrame, window: int) -> DataFrame:
    """Return working set size, growth and turnover per tumbling window of ``window`` time units.

    ``n_kept`` counts the keys shared with the previous window; ``similarity`` is the Jaccard index.
    """
    window_no = floor_div(F.col("t"), window)
    windows_since_prev = window_no - floor_div(F.col("prev_t"), window)
    windows = materialize(
        with_adjacent(trace, Chunks.of(trace), "prev", by=["key"])
        .groupBy(window_no.alias("window_no"))
        .agg(
            F.count("*").alias("n_accesses"),
            F.count_if(~windows_since_prev.eqNullSafe(0)).alias("n_keys"),
            F.count_if(windows_since_prev.isNull()).alias("n_new"),
            F.count_if(windows_since_prev == 1).alias("n_kept"),
        )
    )
    cumulative = with_running_totals(
        windows,
        Chunks.of(windows, "window_no"),
        {"cum_keys": F.col("n_new")},
        time="window_no",
    )
    prev_windows = windows.selectExpr(
        "window_no + 1 AS window_no", "n_keys AS n_before"
    )
    return cumulative.join(prev_windows, "window_no", "left").selectExpr(
        "window_no",
        "n_accesses",
        "n_keys",
        "n_new",
        "cum_keys",
        "n_kept",
        "n_kept / (n_keys + coalesce(n_before, 0) - n_kept) AS similarity",
    )


def sliding_working_sets(trace: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Return ``t`` and the distinct key count of each sliding window ending at ``t``.

    ``windows`` maps output column names to window lengths in accesses. Each task loads one chunk
    plus one window of preceding rows. For windows much longer than a chunk, use
    :func:`~reusetrace.operators.distinct.range_distinct` instead.
    """
    schema = ", ".join(f"{name} long" for name in ("t", *windows))
    slices = SliceHistogram(trace)
    rows = slices.with_margins(
        trace.select("t", "key"), before=max(windows.values()) - 1
    )
    return slices.chunks.apply(
        rows, lambda chunk: _count_sliding_distinct_keys(chunk, windows), schema
    )


def _count_sliding_distinct_keys(
    accesses: pa.Table, windows: Mapping[str, int]
) -> pa.Table:
    """Count distinct keys per window as its accesses minus the reuses fully contained in it."""
    accesses = validate_and_sort_by_time(accesses)
    prev_idx = find_previous_occurrences(accesses["key"])
    idx = np.arange(len(accesses))
    columns = {"t": accesses["t"]}
    for name, length in windows.items():
        entering = (prev_idx >= 0) & (idx - prev_idx < length)
        expiring = np.bincount(prev_idx[entering] + length, minlength=len(idx))[
            : len(idx)
        ]
        columns[name] = np.minimum(idx + 1, length) - np.cumsum(entering - expiring)
    return pa.table(columns).filter(~accesses["is_margin"].to_numpy())


def footprint_curve(trace: DataFrame) -> DataFrame:
    """Return ``(window_len, n_windows, mean_keys)`` over all windows of 1, 2, 4, ... accesses.

    To avoid enumerating windows, count for each access the windows in which it is the first
    occurrence of its key: those that contain it and start after the key's previous access.
    """
    rows, chunks = renumber(trace.select("t", "key"))
    n = chunks.rows
    t = F.col("t")
    prev_t = F.coalesce("prev_t", F.lit(-1))

    def total_keys_expr(length: int) -> Column:
        n_starts = F.least(t, F.lit(n - length)) - F.greatest(prev_t, t - length)
        return F.sum(F.greatest(n_starts, F.lit(0)).cast("double"))

    totals_by_length = aggregate_per_setting(
        "window_len",
        [1 << i for i in range(max(n, 1).bit_length())],
        total=total_keys_expr,
    )
    n_windows = n - F.col("window_len") + 1
    return (
        with_adjacent(rows, chunks, "prev", by=["key"])
        .agg(totals_by_length.alias("lengths"))
        .select(F.inline("lengths"))
        .filter(n_windows > 0)
        .withColumns({"n_windows": n_windows, "mean_keys": F.col("total") / n_windows})
        .drop("total")
    )


def live_range_peaks(trace: DataFrame, window: int) -> DataFrame:
    """Return peak and mean live reuse range counts per tumbling window of ``window`` time units.

    A key's reuse ranges are contiguous, so it has one live range from its first access until its
    last.
    """
    lifetimes = trace.groupBy("key").agg(
        F.min("t").alias("born"), F.max("t").alias("dies")
    )
    deltas = lifetimes.filter("born < dies").selectExpr(
        "stack(2, born, 1, dies, -1) AS (t, change)"
    )
    events = deltas.union(trace.select("t", F.lit(0)))
    live_counts = with_running_totals(
        events, Chunks.of(trace), {"live": F.col("change")}
    )
    highest_then_earliest = F.col("live") * window - F.pmod("t", window)
    return (
        live_counts.filter("change = 0")
        .groupBy(floor_div(F.col("t"), window).alias("window_no"))
        .agg(
            F.max("live").alias("peak_live"),
            F.max_by("t", highest_then_earliest).alias("peak_t"),
            F.avg("live").alias("mean_live"),
        )
    )
