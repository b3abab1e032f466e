"""Exact inter-reference recency (IRR): the number of distinct keys between two accesses to a key.

A key that occurs between ``lo`` and ``hi`` has exactly one access in that range whose next access
is after ``hi`` or does not exist. IRR therefore equals the number of accesses after ``lo`` that are
still *open* at ``hi``, which avoids a range join. The trace is partitioned into chunks by time:

1. Each chunk is aggregated to the last access per key, and a window partitioned by key finds the
   next access. A hot key has only one row per chunk at this stage.
2. The chunk where a reuse *starts* counts its own later accesses that are open when the reuse's
   final chunk begins. It also emits summary rows with its open access count for later chunks.
3. The chunk where a reuse *ends* adds the counts of the intermediate chunks to its local count.
   Reuses contained in a single chunk are measured entirely in this step.

The trace is shuffled once. The other three shuffles move at most one row per key and chunk. The
last also moves the summary rows, which :mod:`reusetrace.plans.tree` keeps linear in the trace size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reusetrace.functions.arrays import (
    validate_and_sort_by_time,
    to_int64_array,
    prefix_sums,
    find_previous_occurrences,
    split_on_null,
    sum_above,
    with_columns,
)
from reusetrace.functions.dominance import fold_earlier_greater
from reusetrace.functions.keys import (
    ORIGINAL_KEY,
    with_encoded_key,
    restore_original_key,
)
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.tree import ChunkTree, compute_cross_group_counts

# Maps each output column to its weight column, or to None for an unweighted count.
_Measures = dict[str, str | None]


def trace_irr(trace: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Return ``(key, lo, hi, irr)`` for each pair of consecutive accesses to the same key."""
    accesses = reuse_distances(trace.select("t", "key"), chunks)
    return accesses.filter("irr IS NOT NULL").selectExpr(
        "key", "prev_t AS lo", "t AS hi", "irr"
    )


def irr_of_reuse_ranges(
    ranges: DataFrame, trace: DataFrame, chunks: Chunks | None = None
) -> DataFrame:
    """Return ``(lo, hi, irr)`` from all of a trace's reuse ranges. No keys are read or shuffled."""
    chunks = chunks or Chunks.of(trace)
    endpoints = ranges.selectExpr("lo AS t", "hi AS next_t").union(
        trace.selectExpr("t", "NULL")
    )
    rows = (
        chunks.spread(endpoints)
        .groupBy(CHUNK, "t")
        .agg(F.max("next_t").alias("next_t"))
    )
    next_chunk = F.when(F.isnull("next_t"), chunks.count).otherwise(
        chunks.index("next_t")
    )
    lasts = rows.withColumn("next_chunk", next_chunk).filter(
        F.col("next_chunk") > F.col(CHUNK)
    )
    accesses = _measure_reuses(rows, lasts, chunks, ["t"], {"irr": None})
    return accesses.filter("irr IS NOT NULL").selectExpr(
        "prev_t AS lo", "t AS hi", "irr"
    )


def reuse_distances(
    trace: DataFrame,
    chunks: Chunks | None = None,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    lasts: DataFrame | None = None,
) -> DataFrame:
    """Annotate every access with its key's previous access and the IRR since then.

    Adds ``irr``, plus ``prev_<name>`` for ``t`` and each payload column of the trace. All are null
    for a key's first access.

    Args:
        trace: Accesses with a unique, non-null ``t`` (gaps allowed) and a non-null ``key`` of any
            type that Spark can group by. Keys are compared using Spark's grouping semantics.
        chunks: Precomputed chunk boundaries for ``t``, if available.
        by: Columns that identify a few variants of one trace, each measured separately. For many
            independent traces, concatenate them and number them sequentially instead.
        weight: A non-null integer column. Adds ``weighted_irr``, where each intervening key
            contributes the weight of its last access in the range.
        lasts: Precomputed :func:`get_last_accesses` output, without ``n_visits`` and routed to
            ``chunks``. Useful if the caller can compute it for all variants at once.
    """
    chunks = chunks or Chunks.of(trace)
    rows = with_encoded_key(chunks.spread(trace))
    lag_cols = [
        name for name in rows.columns if name not in (CHUNK, "key", ORIGINAL_KEY, *by)
    ]
    measures: _Measures = {"irr": None, **({"weighted_irr": weight} if weight else {})}
    if lasts is None:
        lasts = chunks.route(get_last_accesses(rows, chunks, by).drop("n_visits"))
    return restore_original_key(
        _measure_reuses(rows, lasts, chunks, lag_cols, measures, by)
    )


def _measure_reuses(
    rows: DataFrame,
    lasts: DataFrame,
    chunks: Chunks,
    lag_cols: list[str],
    measures: _Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Measure the reuses of a chunked trace in two passes: by start chunk, then by end chunk."""
    tree = ChunkTree.of(rows.sparkSession, chunks)
    measure_fields = [StructField(name, LongType()) for name in measures]
    lasts = lasts.withColumn("from_chunk", F.col(CHUNK).cast("long"))
    partial_counts = chunks.apply(
        lasts,
        lambda group: _measure_outgoing_reuses(group, tree, measures),
        StructType([*lasts.drop("next_chunk").schema, *measure_fields]).toNullable(),
        by,
    )
    if tree.has_groups:
        weights = {
            name: F.col(weight) if weight else F.lit(1)
            for name, weight in measures.items()
        }
        cross_group_counts = compute_cross_group_counts(
            tree, lasts, lasts, {name: (w, w) for name, w in weights.items()}, by
        )
        partial_counts = partial_counts.unionByName(
            cross_group_counts, allowMissingColumns=True
        )
    prev_fields = [
        StructField(f"prev_{name}", rows.schema[name].dataType) for name in lag_cols
    ]
    return cogroup(
        rows,
        chunks.route(partial_counts),
        lambda local, received: measure_incoming_reuses(
            local, received, lag_cols, measures
        ),
        StructType(
            [*rows.drop(CHUNK).schema, *prev_fields, *measure_fields]
        ).toNullable(),
        by,
    )


def get_last_accesses(
    rows: DataFrame, chunks: Chunks, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last access per key and chunk of a chunked trace, without the key column.

    ``n_visits`` counts the key's accesses in the chunk. ``next_t`` and ``next_chunk`` locate its
    next access. If there is none, ``next_t`` is null and ``next_chunk`` is the number of chunks.
    """
    payload_cols = [
        name
        for name in rows.columns
        if name not in (CHUNK, "key", ORIGINAL_KEY, "t", *by)
    ]
    key_window = Window.partitionBy("key", *by).orderBy(CHUNK)
    return (
        rows.groupBy("key", *by, CHUNK)
        .agg(
            F.count("*").alias("n_visits"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
            *[F.max_by(name, "t").alias(name) for name in payload_cols],
        )
        .select(
            CHUNK,
            *by,
            F.col("last_t").alias("t"),
            *payload_cols,
            "n_visits",
            F.lead("first_t").over(key_window).alias("next_t"),
            F.lead(CHUNK, 1, chunks.count).over(key_window).alias("next_chunk"),
        )
    )


def route_to_later_chunks(
    lasts: pa.Table, tree: ChunkTree
) -> tuple[pa.Table, np.ndarray]:
    """Assign destination chunks to one chunk's last accesses, which must be sorted by time.

    Returns the output rows and the indices of the later chunks in the group. Accesses whose key is
    reused come first, each routed to the chunk of its next access. They are followed by one
    *summary row* per later chunk, with a null ``next_t``, to which the caller adds chunk totals.
    """
    next_chunk = to_int64_array(lasts, "next_chunk")
    reused_indices = np.flatnonzero(next_chunk < tree.leaves)
    later_chunks = tree.later_in_group(
        lasts[CHUNK][0].as_py() if len(lasts) else tree.leaves
    )
    rows = lasts.take(np.concatenate([reused_indices, np.zeros_like(later_chunks)]))
    next_t = rows["next_t"][: len(reused_indices)].chunks + [
        pa.nulls(len(later_chunks), pa.int64())
    ]
    routing_cols = {
        CHUNK: np.concatenate([next_chunk[reused_indices], later_chunks]).astype(
            np.int32
        ),
        "next_t": pa.chunked_array(next_t),
    }
    return with_columns(rows.drop_columns("next_chunk"), routing_cols), later_chunks


def _get_weights(table: pa.Table, weight: str | None) -> np.ndarray:
    return to_int64_array(table, weight) if weight else np.ones(len(table), np.int64)


def _measure_outgoing_reuses(
    lasts: pa.Table, tree: ChunkTree, measures: _Measures
) -> pa.Table:
    """For each outgoing reuse, count the later local accesses still open after its end chunk."""
    lasts = lasts.sort_by("t")
    rows, later_chunks = route_to_later_chunks(lasts, tree)
    next_chunk = to_int64_array(lasts, "next_chunk")
    is_reused = next_chunk < tree.leaves
    for name, weight in measures.items():
        weights = _get_weights(lasts, weight)
        # Count later accesses whose key is never reused, and those reused in a later chunk.
        never_reused = np.cumsum((weights * ~is_reused)[::-1])[::-1][is_reused]
        reused_later = fold_earlier_greater(
            next_chunk[is_reused][::-1], weights[is_reused][::-1]
        )[::-1]
        open_counts = sum_above(next_chunk, weights, later_chunks)
        rows = rows.append_column(
            name, [np.concatenate([never_reused + reused_later, open_counts])]
        )
    return rows


def measure_incoming_reuses(
    local: pa.Table, received: pa.Table, lag_cols: list[str], measures: _Measures
) -> pa.Table:
    """Measure every reuse that ends in a chunk.

    The starting accesses of incoming reuses are prepended to the chunk's local accesses. In that
    sequence, the number of accesses open at ``hi`` is the number of intervening accesses minus the
    number of nested reuses. Local accesses are linked by ``key`` if present, else by ``next_t``.
    """
    local = validate_and_sort_by_time(local.drop_columns(CHUNK))
    incoming, summaries = split_on_null(received.sort_by("t"), "next_t")
    if "key" in local.column_names:
        prev_indices = find_previous_occurrences(local["key"])
    else:
        prev_indices = (
            pc.index_in(local["t"], local["next_t"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
    prev_indices[prev_indices >= 0] += len(incoming)
    prev_indices[
        np.searchsorted(to_int64_array(local, "t"), to_int64_array(incoming, "next_t"))
    ] = np.arange(len(incoming))
    is_first = prev_indices < 0
    end_indices = np.flatnonzero(~is_first)
    lo = prev_indices[end_indices]
    hi = end_indices + len(incoming)

    new_cols = {
        f"prev_{name}": pa.chunked_array(
            incoming[name].chunks + local[name].chunks, local[name].type
        ).take(pa.array(prev_indices, mask=is_first))
        for name in lag_cols
    }
    source_chunks = to_int64_array(summaries, "from_chunk")
    start_chunks = to_int64_array(incoming, "from_chunk")
    for name, weight in measures.items():
        weights = np.concatenate(
            [_get_weights(incoming, weight), _get_weights(local, weight)]
        )
        cum_weights = prefix_sums(weights)
        # Count the keys an incoming reuse spans in earlier chunks, excluding keys also reused here.
        intermediate_counts = sum_above(
            source_chunks, to_int64_array(summaries, name), start_chunks
        )
        prior_counts = np.pad(
            to_int64_array(incoming, name) + intermediate_counts, (0, len(local))
        )
        distance = np.zeros(len(local), np.int64)
        nested_counts = fold_earlier_greater(lo, weights[lo])
        distance[end_indices] = (
            prior_counts[lo] + cum_weights[hi] - cum_weights[lo + 1] - nested_counts
        )
        new_cols[name] = pa.array(distance, mask=is_first)
    return with_columns(local, new_cols)
