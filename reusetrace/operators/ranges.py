"""Operators for querying a trace with closed ranges ``(lo, hi)``.

The ranges are caller-supplied: they may have any length, extend beyond the trace or be heavily
skewed. Extra columns are passed through. Duplicate rows are processed once, and the result is
repeated for each occurrence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.functions.numeric import adler32, long_array
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import (
    CHUNK,
    Chunks,
    chunk_rows,
    repartition_by_row_count,
    tasks_for_rows,
)
from reusetrace.plans.ordered import renumber, cumulative_window
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import (
    TASK,
    Shards,
    explode_series,
    partitioned_salted_join,
    apply_to_distinct_rows,
    salted_join,
)

# The range join matches on bins of 2 ** _BIN_BITS accesses.
_BIN_BITS = 6


def pack_request(ranges: DataFrame) -> Column:
    """Pack all columns into a ``request`` struct that a Python task can pass through unchanged."""
    return F.struct("*").cast(ranges.schema.toNullable()).alias("request")


def filter_well_formed_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges with non-null endpoints and ``lo <= hi``."""
    return ranges.filter(F.col("lo") <= F.col("hi"))


def malformed_range_reason() -> Column:
    """Return the reason a range is malformed, or null. Callers may chain more ``when`` cases."""
    lo, hi = F.col("lo"), F.col("hi")
    return F.when(lo.isNull() | hi.isNull(), "incomplete").when(lo > hi, "inverted")


def distinct_ranges(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(lo, hi, n_requests)``: the shortest well-formed range and range count per start."""
    grouped = filter_well_formed_ranges(ranges).groupBy(*by, "lo")
    return grouped.agg(F.min("hi").alias("hi"), F.count("*").alias("n_requests"))


def range_bounds(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(n_ranges, lo, hi)``: count and span of well-formed ranges, overall or per group."""
    grouped = filter_well_formed_ranges(ranges).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n_ranges"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def scatter_ranges(ranges: DataFrame) -> DataFrame:
    """Add a ``checksum`` of ``lo`` to use as a sort key that separates adjacent ranges."""
    return ranges.withColumn("checksum", adler32(F.col("lo")))


def endpoint_keys(ranges: DataFrame, trace: DataFrame) -> DataFrame:
    """Add ``lo_key`` and ``hi_key``, each null if the trace has no access at that endpoint.

    One inner join looks up both endpoints, so a small set of ranges needs only a single scan of
    the span they cover, without shuffling the trace.
    """
    min_t, max_t = ranges.agg(
        F.min(F.least("lo", "hi")), F.max(F.greatest("lo", "hi"))
    ).first()
    trace_slice = slice_trace(trace, min_t, max_t)
    return apply_to_distinct_rows(
        ranges, lambda unique_ranges: _with_endpoint_keys(unique_ranges, trace_slice)
    )


def _with_endpoint_keys(ranges: DataFrame, trace: DataFrame) -> DataFrame:
    requests = ranges.select(F.struct("*").alias("request"))
    endpoints = requests.withColumn(
        "t", F.explode(F.array("request.lo", "request.hi"))
    ).dropna()
    matched = salted_join(endpoints, trace.select("t", "key"), "t")
    key_aggs = [
        F.max(F.when(F.col("t") == F.col(f"request.{endpoint}"), F.col("key"))).alias(
            f"{endpoint}_key"
        )
        for endpoint in ("lo", "hi")
    ]
    keyed = (
        matched.unionByName(requests, allowMissingColumns=True)
        .groupBy("request")
        .agg(*key_aggs)
    )
    return keyed.select("request.*", "lo_key", "hi_key")


def validate_ranges(ranges: DataFrame, trace: DataFrame) -> DataFrame:
    """Add both endpoint keys and the ``reason`` a range has no IRR (null for valid ranges).

    The endpoints must be accesses to the same key, but need not be consecutive.
    """
    return endpoint_keys(ranges, trace).withColumn("reason", invalid_reason())


def invalid_reason() -> Column:
    """Return the reason a range has no IRR, or null if valid. Needs ``lo_key`` and ``hi_key``."""
    lo_key, hi_key = F.col("lo_key"), F.col("hi_key")
    return (
        malformed_range_reason()
        .when(lo_key.isNull() | hi_key.isNull(), "out_of_bounds")
        .when(lo_key != hi_key, "key_mismatch")
    )


def validate_bounds(ranges: DataFrame, chunks: Chunks) -> DataFrame:
    """Add a ``reason`` for ranges that are malformed or out of bounds (null for valid ranges)."""
    lo, hi = F.col("lo"), F.col("hi")
    is_out_of_bounds = (
        (lo < chunks.first) | (hi > chunks.last) | F.lit(chunks.rows == 0)
    )
    return ranges.withColumn(
        "reason", malformed_range_reason().when(is_out_of_bounds, "out_of_bounds")
    )


def locate_ranges(
    ranges: DataFrame,
    trace: DataFrame,
    chunks: Chunks | None = None,
    offsets: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``n_before`` and ``n_accesses``, access counts before and within each well-formed range.

    Endpoints are sorted together with the accesses and ranked by a running count, so the cost is
    independent of range length. If ``chunks`` and their ``offsets`` are provided, ``trace`` only
    needs to include the chunks that contain an endpoint.
    """
    if offsets is None:
        chunks = (chunks or Chunks.of(trace)).listed
        offsets = chunks.offsets(trace)
    return apply_to_distinct_rows(
        ranges,
        lambda unique_ranges: _rank_endpoints(unique_ranges, trace, chunks, offsets),
    )


def _rank_endpoints(
    ranges: DataFrame, trace: DataFrame, chunks: Chunks, offsets: Sequence[int]
) -> DataFrame:
    endpoints = ranges.selectExpr(
        "struct(*) AS request", "stack(2, lo, -1, hi, 1) AS (t, side)"
    )
    events = chunks.label(endpoints.union(trace.selectExpr("NULL", "t", "0")))
    side = F.col("side")
    offset = F.get(long_array(offsets), F.col(CHUNK))
    running_count = F.count_if(side == 0).over(
        cumulative_window(Window.partitionBy(CHUNK).orderBy("t", "side"))
    )
    return (
        Shards(ranges, chunks, ["lo", "hi"], skip_unasked=True)
        .route(events.withColumn("offset", offset), "request")
        .withColumn("rank", F.col("offset") + running_count)
        .filter(side != 0)
        .groupBy("request")
        .agg(
            F.min("rank").alias("n_before"),
            F.sum(side * F.col("rank")).alias("n_accesses"),
        )
        .select("request.*", "n_before", "n_accesses")
    )


def range_accesses(
    ranges: DataFrame, trace: DataFrame, chunks: Chunks | None = None
) -> DataFrame:
    """Join each well-formed range to the accesses it contains, adding the trace's columns.

    The range join runs as an equi-join on small bins, so its cost is proportional to the output
    size. Dense traces are binned by ``t`` and sparse traces by row position.
    """
    return _join(ranges, trace, chunks or Chunks.of(trace))[0].drop(TASK)


def _join(ranges: DataFrame, trace: DataFrame, chunks: Chunks) -> tuple[DataFrame, int]:
    """Return the range join and a row count bound, adding ``TASK`` if the bound exceeds a chunk."""
    lo, hi = F.col("lo"), F.col("hi")
    query_ranges = filter_well_formed_ranges(ranges).filter(
        (hi >= chunks.first) & (lo <= chunks.last)
    )
    if chunks.is_even:
        positioned = trace.withColumn("place", F.col("t"))
        first_pos = F.greatest(lo, F.lit(chunks.first))
        last_pos = F.least(hi, F.lit(chunks.last))
    else:
        positioned = renumber(trace, chunks).rows.withColumnsRenamed(
            {"t": "place", "source_t": "t"}
        )
        query_ranges = locate_ranges(query_ranges, trace, chunks)
        first_pos = F.col("n_before")
        last_pos = F.col("n_before") + F.col("n_accesses") - 1
    binned_ranges = explode_series(
        query_ranges,
        F.shiftright(first_pos, _BIN_BITS),
        F.shiftright(last_pos, _BIN_BITS),
        "bin",
    )
    binned_trace = positioned.withColumn("bin", F.shiftright("place", _BIN_BITS))
    # Materialize so Spark knows the exploded size, which it cannot estimate from the input ranges.
    binned_ranges = materialize(binned_ranges)
    columns = [*ranges.columns, *trace.columns]
    max_pairs = binned_ranges.count() << _BIN_BITS
    if max_pairs <= chunk_rows(trace.sparkSession):
        pairs = salted_join(binned_ranges, binned_trace, "bin", fan_out=1 << _BIN_BITS)
    else:
        n_tasks = tasks_for_rows(trace.sparkSession, max(max_pairs, chunks.rows))
        pairs = partitioned_salted_join(
            binned_ranges, binned_trace, "bin", n_tasks, fan_out=1 << _BIN_BITS
        )
        columns.append(TASK)
    return pairs.filter(F.col("t").between(lo, hi)).select(*columns), max_pairs


def range_key_counts(ranges: DataFrame, trace: DataFrame) -> DataFrame:
    """Return one row per range and ``key``, with the key's access count as ``n_accesses``.

    The cost is proportional to the total length of the ranges. For long ranges, use
    :class:`~reusetrace.indexes.key_counts.KeyCountIndex`.
    """

    def count_accesses(unique_ranges: DataFrame) -> DataFrame:
        accesses, max_pairs = _join(
            unique_ranges, trace.select("t", "key"), Chunks.of(trace)
        )
        group_cols = [*unique_ranges.columns, "key"]
        if TASK not in accesses.columns:
            return accesses.groupBy(*group_cols).agg(F.count("*").alias("n_accesses"))
        # Pre-aggregate within each join task so a hot key shuffles one row per task and range.
        partial_counts = repartition_by_row_count(
            accesses.groupBy(TASK, *group_cols).agg(F.count("*").alias("_n")),
            max_pairs,
            *group_cols,
        )
        return partial_counts.groupBy(*group_cols).agg(F.sum("_n").alias("n_accesses"))

    return apply_to_distinct_rows(ranges, count_accesses)
