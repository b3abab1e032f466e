"""Exact distinct counts for many ranges of any length.

The distinct count of ``[lo, hi]`` is the number of its accesses whose key is not accessed again by
``hi``. A request is therefore routed in the same two stages as a reuse in
:mod:`reusetrace.operators.irr`: to the chunk of ``lo``, then to the chunk of ``hi``. It is never
joined to the rows in between.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reusetrace.functions.arrays import (
    validate_and_sort_by_time,
    to_int64_array,
    to_int64_array_where,
    pair_consecutive_occurrences,
    sum_above,
    dictionary_encode,
    with_columns,
)
from reusetrace.functions.dominance import count_contained
from reusetrace.functions.keys import with_encoded_key
from reusetrace.operators.irr import route_to_later_chunks, get_last_accesses
from reusetrace.operators.ranges import pack_request, distinct_ranges, range_bounds
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.skew import Shards, apply_to_distinct_rows
from reusetrace.plans.tree import ChunkTree, compute_cross_group_counts

_COUNTS = ("n_accesses", "n_distinct")


def range_distinct(
    ranges: DataFrame, trace: DataFrame, chunks: Chunks | None = None
) -> DataFrame:
    """Add ``n_accesses`` and ``n_distinct`` to ranges with ``lo <= hi``.

    Endpoints need not be access times or lie within the trace. Only the span of the trace covered
    by the ranges is read.
    """
    span = range_bounds(ranges).first()
    trace_slice = slice_trace(trace, span.lo, span.hi)
    chunks = chunks or Chunks.of(trace_slice)
    return apply_to_distinct_rows(
        ranges, lambda df: _count(df, span.n_ranges, trace_slice, chunks)
    )


def _count(
    ranges: DataFrame, n_ranges: int, trace: DataFrame, chunks: Chunks
) -> DataFrame:
    tree = ChunkTree.of(trace.sparkSession, chunks)
    shards = Shards(ranges, chunks, ["lo", "hi"], n_requests=n_ranges)
    count_fields = [StructField(name, LongType()) for name in _COUNTS]
    accesses = chunks.label(with_encoded_key(trace).select("t", "key"))
    end_chunk = chunks.index("hi").alias("next_chunk")
    packed_ranges = ranges.select("lo", "hi", pack_request(ranges), end_chunk)
    requests = chunks.label(packed_ranges, "lo").withColumn("from_chunk", F.col(CHUNK))
    crosses_chunks = F.col("next_chunk") > F.col(CHUNK)

    last_accesses = get_last_accesses(chunks.route(accesses), chunks).withColumn(
        "from_chunk", F.col(CHUNK)
    )
    combined = requests.unionByName(last_accesses, allowMissingColumns=True).drop(
        "next_chunk", "n_visits"
    )
    forwarded = cogroup(
        shards.route(last_accesses),
        shards.route(requests.filter(crosses_chunks), "request"),
        lambda local_accesses, outgoing: _count_outgoing_requests(
            local_accesses, outgoing, tree
        ),
        StructType([*combined.schema, *count_fields]).toNullable(),
    )
    if tree.has_groups:
        measures = {
            "n_accesses": (F.col("n_visits"), F.lit(0)),
            "n_distinct": (F.lit(1), F.lit(1)),
        }
        cross_group_counts = compute_cross_group_counts(
            tree, last_accesses, requests, measures
        )
        forwarded = forwarded.unionByName(cross_group_counts, allowMissingColumns=True)
    # Each request is also evaluated in its first chunk, only for ``n_accesses`` if it crosses chunks.
    local_requests = requests.withColumns(
        {**dict.fromkeys(_COUNTS, F.lit(0)), "leaves": crosses_chunks}
    )
    incoming = local_requests.drop("next_chunk").unionByName(
        forwarded, allowMissingColumns=True
    )
    partial_counts = cogroup(
        shards.route(accesses),
        shards.route(incoming, "request"),
        _count_incoming_requests,
        StructType([forwarded.schema["request"], *count_fields]),
    )
    totals = partial_counts.groupBy("request").agg(
        *[F.sum(name).alias(name) for name in _COUNTS]
    )
    return totals.select("request.*", *_COUNTS)


def range_irr(
    ranges: DataFrame, trace: DataFrame, chunks: Chunks | None = None
) -> DataFrame:
    """Return ``(key, lo, hi, irr)`` for the shortest range at each start time.

    ``ranges`` are the rows accepted by :func:`~reusetrace.operators.ranges.validate_ranges`.
    """
    shortest_ranges = distinct_ranges(ranges, by=["lo_key"]).drop("n_requests")
    return range_distinct(shortest_ranges, trace, chunks).select(
        F.col("lo_key").alias("key"), "lo", "hi", (F.col("n_distinct") - 1).alias("irr")
    )


def count_locally(
    accesses: pa.Table, requests: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each request's access count and distinct key count within one task's accesses."""
    lo = to_int64_array(requests, "lo")
    hi = to_int64_array(requests, "hi")
    codes, first, last = _encode_keys_and_bounds(
        accesses if len(requests) else accesses[:0], lo, hi
    )
    n_reuses = count_contained(*pair_consecutive_occurrences(codes), first, last)
    n_accesses = (last - first + 1).astype(np.int64)
    return n_accesses, n_accesses - n_reuses


def _encode_keys_and_bounds(
    accesses: pa.Table, lo: np.ndarray, hi: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the dictionary-encoded keys in time order, and each range's first and last index."""
    encoded = validate_and_sort_by_time(
        pa.table({"t": accesses["t"], "key": dictionary_encode(accesses["key"])})
    )
    t = to_int64_array(encoded, "t")
    first = t.searchsorted(lo).astype(np.int32)
    end = t.searchsorted(hi, "right").astype(np.int32)
    return encoded["key"].to_numpy(), first, end - 1


def _count_outgoing_requests(
    last_accesses: pa.Table, requests: pa.Table, tree: ChunkTree
) -> pa.Table:
    """For each outgoing request, count the accesses not reused by the end of its last chunk."""
    next_chunk = to_int64_array(last_accesses, "next_chunk")
    end_chunk = to_int64_array(requests, "next_chunk")
    n_not_reused = count_contained(
        to_int64_array(last_accesses, "t"),
        -next_chunk,
        to_int64_array(requests, "lo"),
        -(end_chunk + 1),
    )
    forwarded_requests = with_columns(
        requests.drop_columns("next_chunk"),
        {
            CHUNK: requests["next_chunk"],
            "n_accesses": np.zeros_like(n_not_reused),
            "n_distinct": n_not_reused,
        },
    )
    # Last accesses are replicated to all shards of a chunk, so only the first shard forwards them.
    is_first_shard = np.array_equal(
        last_accesses[CHUNK][:1], last_accesses["from_chunk"][:1]
    )
    to_forward = last_accesses if is_first_shard else last_accesses[:0]
    routed, later_chunks = route_to_later_chunks(
        to_forward.drop_columns("n_visits"), tree
    )
    chunk_totals = {
        "n_accesses": np.full(
            len(later_chunks), to_int64_array(last_accesses, "n_visits").sum()
        ),
        "n_distinct": len(last_accesses)
        - np.sort(next_chunk).searchsorted(later_chunks, "right"),
    }
    for name, totals in chunk_totals.items():
        routed = routed.append_column(
            name, [np.pad(totals, (len(routed) - len(later_chunks), 0))]
        )
    return pa.concat_tables([forwarded_requests, routed], promote_options="default")


def _count_incoming_requests(accesses: pa.Table, others: pa.Table) -> pa.Table:
    """Add a chunk's local accesses and the intermediate chunks' totals to its requests' counts."""
    is_request = others["lo"].is_valid()
    is_reuse = others["next_t"].is_valid()
    lo, hi = (to_int64_array_where(others, name, is_request) for name in ("lo", "hi"))
    n_accesses, n_distinct = count_locally(accesses, pa.table({"lo": lo, "hi": hi}))
    # Count incoming reuses that start at or after ``lo`` and end after ``hi``.
    # ``~hi`` is ``-(hi + 1)``.
    n_distinct += count_contained(
        to_int64_array_where(others, "t", is_reuse),
        -to_int64_array_where(others, "next_t", is_reuse),
        lo,
        ~hi,
    )
    chunk_totals = others.filter(pc.invert(pc.or_(is_request, is_reuse)))
    first_chunks = to_int64_array_where(others, "from_chunk", is_request)
    counts = dict(zip(_COUNTS, (n_accesses, n_distinct)))
    for name, count in counts.items():
        count += to_int64_array_where(others, name, is_request)
        count += sum_above(
            to_int64_array(chunk_totals, "from_chunk"),
            to_int64_array(chunk_totals, name),
            first_chunks,
        )
    n_distinct[others["leaves"].filter(is_request).fill_null(False).to_numpy()] = 0
    return pa.table({"request": others["request"].filter(is_request), **counts})
