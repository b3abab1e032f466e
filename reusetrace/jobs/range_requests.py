"""Validate and evaluate externally supplied range requests.

Invalid requests are written to ``quarantine`` with a reason. Without a quarantine path the run is
strict and raises :class:`~reusetrace.sources.quarantine.RejectedRecordError` for one of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.operators.containment import aggregate_contained_reuses
from reusetrace.operators.distinct import range_distinct, range_irr
from reusetrace.operators.irr import trace_irr
from reusetrace.operators.ranges import (
    locate_ranges,
    range_bounds,
    malformed_range_reason,
    validate_bounds,
    validate_ranges,
)
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.scratch import materialize
from reusetrace.plans.tree import MAX, SUM
from reusetrace.sources.quarantine import quarantine_invalid_rows


def request_statuses(
    requests: DataFrame, trace: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add ``lo_key``, ``hi_key`` and ``status`` (``ok``, or the reason the IRR is undefined)."""
    validated = validate_ranges(requests, trace)
    if strict:
        quarantine_invalid_rows(validated, *requests.columns, quarantine=None)
    return validated.withColumn("status", F.coalesce("reason", F.lit("ok"))).drop(
        "reason"
    )


def answer_distinct(
    requests: DataFrame, trace: DataFrame, *, quarantine: str | None = None
) -> DataFrame:
    """Add ``n_accesses`` and ``n_distinct`` to the requests within the trace bounds."""
    chunks = Chunks.of(trace)
    valid_requests = quarantine_invalid_rows(
        validate_bounds(requests, chunks), *requests.columns, quarantine=quarantine
    )
    return range_distinct(valid_requests, trace, chunks)


def answer_irr(
    requests: DataFrame,
    trace: DataFrame,
    chunks: Chunks | None = None,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Return ``(key, lo, hi, irr)`` for the shortest valid request per start time."""
    validated = materialize(validate_ranges(requests, trace))
    return range_irr(
        quarantine_invalid_rows(validated, *requests.columns, quarantine=quarantine),
        trace,
        chunks,
    )


def answer_replay(
    requests: DataFrame,
    trace: DataFrame,
    cache_size: int,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Simulate an initially empty LRU cache for each valid request independently.

    Adds ``n_accesses``, the ``hits`` at ``cache_size``, and ``needed_size``, the smallest cache
    size at which every reuse hits (null if there are no reuses). A reuse has the same IRR within a
    range as in the full trace, so IRR is computed once over the span of all requests instead of
    replaying individual accesses.
    """
    validated = requests.withColumn("reason", malformed_range_reason())
    valid_requests = quarantine_invalid_rows(
        validated, *requests.columns, quarantine=quarantine
    )
    bounds = range_bounds(valid_requests).first()
    trace_slice = slice_trace(trace, bounds.lo, bounds.hi)
    chunks = Chunks.of(trace_slice)
    reuses = trace_irr(trace_slice, chunks).selectExpr(
        "lo", "hi", f"int(irr < {cache_size}) AS hits", "irr + 1 AS needed_size"
    )
    located = locate_ranges(valid_requests, trace_slice, chunks).drop("n_before")
    aggregations = {"hits": SUM, "needed_size": MAX}
    results = aggregate_contained_reuses(
        located, materialize(reuses), chunks, aggregations
    )
    return results.withColumn("needed_size", F.nullifzero("needed_size"))
