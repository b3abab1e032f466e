"""Segment a trace into phases of stable behaviour using change point detection."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, prefix_sums
from reusetrace.operators.irr import reuse_distances
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import with_running_totals
from reusetrace.plans.scratch import materialize

# The first three are sequential accesses (to an adjacent key), the last three non-sequential.
# Within each group, the key is new, recently used or not recently used, in that order.
BEHAVIOURS = ("first_scan", "loop", "rescan", "cold", "hot", "revisit")
_RECENT_IRR = 256


def detect_phases(
    trace: DataFrame, resolution: int = 48, threshold: float = 30.0
) -> DataFrame:
    """Detect the phases in a trace of integer keys. Every access belongs to exactly one phase.

    At each access, likelihood-ratio (G) tests compare the preceding window with the window starting
    there, by behaviour distribution and by jump distance. A phase starts where the larger statistic
    peaks above ``threshold``. A phase may span the whole trace; chunk boundaries do not affect the
    result.

    Args:
        resolution: Number of accesses compared on each side, and so the minimum phase length.
        threshold: G value above which a peak counts as a change point. A stationary mix of six
            categories exceeds 30 about once in 100,000 independent trials.

    Returns:
        ``phase_no`` from 0, ``start_t``, ``end_t``, ``n_accesses``, the most common ``behaviour``,
        a ``<behaviour>_share`` for each of :data:`BEHAVIOURS`, and ``mean_jump_bits``, the mean
        bit length of the difference between consecutive keys.
    """
    slices = SliceHistogram(trace)
    chunks = slices.chunks
    accesses = reuse_distances(trace.select("t", "key"), chunks).drop("prev_t")
    sum_cols = *BEHAVIOURS, "jump_bits"
    schema = ", ".join(
        f"{name} long" for name in ("start_t", "end_t", "is_change", *sum_cols)
    )
    rows = slices.with_margins(
        accesses, before=2 * resolution + 1, after=2 * resolution
    )
    segments = materialize(
        chunks.apply(
            rows,
            lambda chunk: _split_at_change_points(chunk, resolution, threshold),
            schema,
        )
    )
    phases = (
        with_running_totals(
            segments, chunks, {"phase_no": F.col("is_change")}, time="start_t"
        )
        .groupBy("phase_no")
        .agg(
            F.min("start_t").alias("start_t"),
            F.max("end_t").alias("end_t"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    n_accesses = sum(F.col(name) for name in BEHAVIOURS)
    counts = [
        F.struct(F.col(name).alias("n"), F.lit(name).alias("name"))
        for name in BEHAVIOURS
    ]
    return phases.select(
        "phase_no",
        "start_t",
        "end_t",
        n_accesses.alias("n_accesses"),
        F.greatest(*counts)["name"].alias("behaviour"),
        *[(F.col(name) / n_accesses).alias(f"{name}_share") for name in BEHAVIOURS],
        (F.col("jump_bits") / n_accesses).alias("mean_jump_bits"),
    )


def _split_at_change_points(
    accesses: pa.Table, resolution: int, threshold: float
) -> pa.Table:
    """Split a chunk's non-margin accesses at change points and count behaviours per segment."""
    accesses = accesses.sort_by("t")
    t = to_int64_array(accesses, "t")
    key = to_int64_array(accesses, "key")
    jump_bits = np.frexp(np.diff(key, prepend=key[:1]))[1]
    recency_bucket = np.digitize(accesses["irr"].fill_null(-1), [0, _RECENT_IRR])
    behaviour = np.where(jump_bits == 1, 0, 3) + recency_bucket

    g_stats = [
        _compute_g_statistic(labels, resolution)
        for labels in (behaviour, (jump_bits + 7) // 8)
    ]
    change_points = _find_peaks(np.maximum(*g_stats), resolution, threshold)
    non_margin_indices = np.flatnonzero(~accesses["is_margin"].to_numpy())
    starts = np.union1d(
        change_points[np.isin(change_points, non_margin_indices)],
        non_margin_indices[:1],
    )
    ends = np.append(starts[1:], non_margin_indices[-1:] + 1)

    def sum_per_segment(values: np.ndarray) -> np.ndarray:
        totals = prefix_sums(values)
        return totals[ends] - totals[starts]

    return pa.table(
        {
            "start_t": t[starts],
            "end_t": t[ends - 1],
            "is_change": np.isin(starts, change_points).astype(np.int64),
            **{
                name: sum_per_segment(behaviour == code)
                for code, name in enumerate(BEHAVIOURS)
            },
            "jump_bits": sum_per_segment(jump_bits),
        }
    )


def _compute_g_statistic(labels: np.ndarray, width: int) -> np.ndarray:
    """Compute the G statistic between the ``width`` labels before and starting at each index."""
    n = np.arange(2 * width + 1)
    n_log_n = n * np.log(np.maximum(n, 1))
    statistic = np.zeros(len(labels) + 1)
    statistic[width:-width] = 4 * width * np.log(2)
    for label in np.flatnonzero(np.bincount(labels)):
        totals = prefix_sums(labels == label)
        window_counts = totals[width:] - totals[:-width]
        before = window_counts[:-width]
        after = window_counts[width:]
        statistic[width:-width] += 2 * (
            n_log_n[before] + n_log_n[after] - n_log_n[before + after]
        )
    return statistic


def _find_peaks(statistic: np.ndarray, width: int, threshold: float) -> np.ndarray:
    """Return the indices of local maxima above ``threshold``.

    A peak is the maximum within ``width - 1`` positions on either side. Ties go to the first index.
    """
    rises = statistic > np.roll(statistic, 1)
    falls = statistic >= np.roll(statistic, -1)
    candidates = np.flatnonzero(rises & falls & (statistic > threshold))
    windows = sliding_window_view(np.pad(statistic, width - 1), 2 * width - 1)[
        candidates
    ]
    return candidates[windows.argmax(axis=1) == width - 1]
