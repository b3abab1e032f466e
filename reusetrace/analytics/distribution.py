"""Distribution statistics for irr: per access, per key and per trace."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reusetrace.analytics.popularity import key_counts
from reusetrace.functions.arrays import to_int64_array, find_previous_occurrences
from reusetrace.functions.dominance import count_earlier_greater
from reusetrace.functions.keys import with_encoded_key, restore_original_key
from reusetrace.functions.numeric import power_of_two_floor
from reusetrace.operators.irr import reuse_distances, trace_irr
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.ordered import renumber, with_running_totals


def cumulative_irr(
    accesses: DataFrame, n_accesses: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact cumulative distribution of ``irr``, overall or per group.

    Returns one row per distinct ``irr``, with its count ``n``, the cumulative reuse count
    ``at_most`` and the total reuse count ``at_most_overall``.
    """
    reuses = accesses.filter(F.col("irr").isNotNull())
    counts = reuses.groupBy(*by, "irr").agg(F.count("*").alias("n"))
    irr_chunks = Chunks.dense(accesses.sparkSession, n_accesses)
    return with_running_totals(
        counts, irr_chunks, {"at_most": F.col("n")}, time="irr", by=by
    )


def irr_percentile_expr(percent: int) -> Column:
    """Aggregate :func:`cumulative_irr` rows to the ``ceil(percent * n / 100)``-th smallest irr."""
    return F.min(
        F.when(
            100 * F.col("at_most") >= percent * F.col("at_most_overall"), F.col("irr")
        )
    )


def irr_mean_expr() -> Column:
    """Aggregate :func:`cumulative_irr` rows to the mean irr."""
    return F.try_divide(
        F.sum(F.col("irr").cast("double") * F.col("n")), F.max("at_most_overall")
    )


def with_next_reuse(accesses: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Add ``next_t`` and ``next_irr`` to the output of ``reuse_distances``.

    Each reuse emits an extra row with its irr, keyed by the time of the previous access. Most such
    pairs share a chunk and are combined before the shuffle. If ``chunks`` is given, they are merged
    after the shuffle instead, and the result is partitioned by chunk.
    """
    other_cols = [name for name in accesses.columns if name != "t"]
    is_backfill = F.col("sent_back")
    partial_rows = (
        accesses.withColumn("sent_back", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(~is_backfill | F.col("prev_t").isNotNull())
        .select(
            F.when(is_backfill, F.col("prev_t")).otherwise(F.col("t")).alias("t"),
            *[F.when(~is_backfill, F.col(name)).alias(name) for name in other_cols],
            *[
                F.when(is_backfill, F.col(name)).alias(f"next_{name}")
                for name in ("t", "irr")
            ],
        )
    )
    aggs = {name: F.max(name) for name in partial_rows.drop("t").columns}
    if not chunks:
        return partial_rows.groupBy("t").agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )
    # A window needs only one sort, whereas groupBy would hold the chunk's rows in two hash tables.
    time_window = Window.partitionBy(CHUNK, "t").orderBy("t")
    return (
        chunks.spread(partial_rows)
        .withColumns({name: expr.over(time_window) for name, expr in aggs.items()})
        .withColumn("_half", F.row_number().over(time_window))
        .filter("_half = 1")
        .drop("_half")
    )


def access_distances(trace: DataFrame) -> DataFrame:
    """Return every access with its backward and forward reuse distances.

    Backward: ``prev_t``, the ``gap`` in accesses and the LRU ``stack_distance``, which is irr + 1.
    Forward: ``next_t`` and ``next_irr``.

    Only cross-chunk reuses are shuffled to their two endpoints. Reuses within a chunk are
    recomputed locally, which is cheaper than shuffling every access with its distances.
    """
    trace = trace.select("t", "key")
    chunks = Chunks.of(trace)
    backward = reuse_distances(*renumber(trace, chunks)).selectExpr(
        "source_t AS t", "prev_source_t AS prev_t", "t - prev_t - 1 AS gap", "irr"
    )
    is_cross_chunk = F.isnotnull("prev_t") & (
        chunks.index("prev_t") < chunks.index("t")
    )
    endpoints = with_next_reuse(backward.filter(is_cross_chunk), chunks)
    rows = with_encoded_key(chunks.spread(trace))
    schema = StructType(
        [*rows.drop(CHUNK).schema, *endpoints.drop(CHUNK, "t").schema]
    ).toNullable()
    return restore_original_key(
        cogroup(rows, endpoints, _compute_chunk_distances, schema)
    ).selectExpr(
        "t", "key", "prev_t", "gap", "irr + 1 AS stack_distance", "next_t", "next_irr"
    )


def _compute_chunk_distances(own: pa.Table, ends: pa.Table) -> pa.Table:
    """Compute reuse distances within chunk ``own`` and merge in cross-chunk ones from ``ends``."""
    own = own.drop_columns(CHUNK).sort_by("t")
    t = to_int64_array(own, "t")
    prev_indices = find_previous_occurrences(own["key"])
    hi = np.flatnonzero(prev_indices >= 0)
    lo = prev_indices[hi]
    gap = hi - lo - 1
    irr = gap - count_earlier_greater(lo)

    endpoint_indices = t.searchsorted(to_int64_array(ends, "t"))
    for name, indices, values in (
        ("prev_t", hi, t[lo]),
        ("gap", hi, gap),
        ("irr", hi, irr),
        ("next_t", lo, t[hi]),
        ("next_irr", lo, irr),
    ):
        local = _scatter_with_nulls(values, indices, len(t))
        cross_chunk = _scatter_with_nulls(ends[name], endpoint_indices, len(t))
        own = own.append_column(name, pc.max_element_wise(local, cross_chunk))
    if (t[1:] == t[:-1]).any():
        # Merge rows with duplicate times, consistent with ``with_next_reuse``.
        merged = own.group_by("t").aggregate(
            [(name, "max") for name in own.column_names[1:]]
        )
        return merged.rename_columns(
            [name.removesuffix("_max") for name in merged.column_names]
        )
    return own


def _scatter_with_nulls(
    values: np.ndarray | pa.ChunkedArray, indices: np.ndarray, length: int
) -> pa.Array:
    """Return an array with ``values`` at ``indices`` and nulls elsewhere."""
    source_indices = np.full(length, -1)
    source_indices[indices] = np.arange(len(indices))
    return pc.take(values, pa.array(source_indices, mask=source_indices < 0))


def trace_profile(trace: DataFrame) -> DataFrame:
    """Summarize a trace in one row: its size, single-access key count and irr statistics."""
    chunks = Chunks.of(trace)
    key_stats = key_counts(trace).agg(
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n_accesses") == 1).alias("n_single_keys"),
    )
    reuse_stats = cumulative_irr(reuse_distances(trace, chunks), chunks.rows).agg(
        F.sum(F.when(F.col("irr") == 0, F.col("n"))).alias("n_immediate"),
        irr_mean_expr().alias("mean_irr"),
        irr_percentile_expr(50).alias("median_irr"),
        F.max("irr").alias("max_irr"),
    )
    n_accesses = F.lit(chunks.rows).cast("long")
    return key_stats.unionByName(reuse_stats, allowMissingColumns=True).agg(
        n_accesses.alias("n_accesses"),
        F.max("n_keys").alias("n_keys"),
        (n_accesses - F.max("n_keys")).alias("n_reuses"),
        F.max("n_single_keys").alias("n_single_keys"),
        F.coalesce(F.max("n_immediate"), F.lit(0)).alias("n_immediate"),
        *[F.max(name).alias(name) for name in ("mean_irr", "median_irr", "max_irr")],
    )


def irr_histogram(trace: DataFrame) -> DataFrame:
    """Count reuses per power-of-two irr bucket (0, 1, 2-3, 4-7, ...), with at most 64 buckets."""
    irr_from = F.col("irr_from")
    n_reuses = F.col("n_reuses")
    buckets = (
        trace_irr(trace)
        .groupBy(power_of_two_floor(F.col("irr")).alias("irr_from"))
        .agg(
            F.count("*").alias("n_reuses"),
            F.avg(F.col("hi") - F.col("lo")).alias("mean_span"),
        )
    )
    total = F.sum(n_reuses).over(Window.partitionBy())
    return buckets.select(
        irr_from,
        F.greatest(2 * irr_from - 1, irr_from).alias("irr_to"),
        n_reuses,
        (n_reuses / total).alias("reuse_share"),
        (F.sum(n_reuses).over(Window.orderBy(irr_from)) / total).alias("cum_share"),
        "mean_span",
    )


def key_profiles(trace: DataFrame) -> DataFrame:
    """Return the access count, lifetime and irr statistics for each key.

    A key's ranges do not overlap, so its irr values sum to less than the trace length ``n`` and at
    most ``sqrt(2 n)`` of them are distinct. This bounds the window size even for the hottest key.
    """
    counts = (
        reuse_distances(trace)
        .groupBy("key", "irr")
        .agg(
            F.count("irr").alias("n"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
    )
    key_window = Window.partitionBy("key").orderBy("irr")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "at_most": F.sum("n").over(key_window),
        "at_most_overall": F.sum("n").over(full_window),
    }
    return (
        counts.withColumns(totals)
        .groupBy("key")
        .agg(
            (F.sum("n") + 1).alias("n_accesses"),
            F.min("first_t").alias("first_t"),
            F.max("last_t").alias("last_t"),
            F.min("irr").alias("min_irr"),
            irr_percentile_expr(50).alias("median_irr"),
            F.max("irr").alias("max_irr"),
            irr_mean_expr().alias("mean_irr"),
        )
    )


def irr_transitions(trace: DataFrame) -> DataFrame:
    """Count transitions between a key's consecutive irr buckets. Bucket -1 means no reuse."""

    def to_bucket(name: str) -> Column:
        return F.coalesce(power_of_two_floor(F.col(name)), F.lit(-1))

    transitions = (
        with_next_reuse(reuse_distances(trace))
        .groupBy(
            to_bucket("irr").alias("from_bucket"),
            to_bucket("next_irr").alias("to_bucket"),
        )
        .agg(F.count("*").alias("n_accesses"))
    )
    from_total = F.sum("n_accesses").over(Window.partitionBy("from_bucket"))
    return transitions.withColumn("from_share", F.col("n_accesses") / from_total)
