"""Relations between ranges with ``lo <= hi``: nested, overlapping or disjoint.

Any number of ranges may share a start or an end, and identical ranges are deduplicated. All
endpoints are ranked globally, with ties broken by the opposite endpoint. The ranks are unique,
which bounds the ranges that start or end in a chunk and spreads a hot endpoint over many chunks.

The reuse ranges of a trace never share a start or an end, so pass the trace's ``chunks`` to skip
the ranking. In that mode, shared endpoints raise an error wherever they would affect the result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, with_columns
from reusetrace.functions.dominance import fold_earlier_greater
from reusetrace.plans.chunks import CHUNK, Chunks
from reusetrace.plans.graphs import resolve_roots
from reusetrace.plans.ordered import number_rows, with_adjacent
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import salted_join
from reusetrace.plans.tree import MAX, ChunkTree, aggregate_between


class _PositionedRanges(NamedTuple):
    """Ranges with the names of the columns that hold their unique start and end positions."""

    ranges: DataFrame
    chunks: Chunks
    start: str = "lo"
    end: str = "hi"


def largest_nested_range(
    ranges: DataFrame, chunks: Chunks | None = None, *, shared_end: bool = False
) -> DataFrame:
    """Return ``(lo, hi, inner_lo, inner_hi)`` with the longest range strictly inside each range.

    Ranges with no nested range are omitted, and ties are broken by earliest start. With
    ``shared_end``, an inner range that starts strictly inside may share the outer range's end, so
    that (2, 9) is nested in (0, 9).
    """
    nested = _with_largest_nested(_place(ranges, chunks, shared_end))
    return nested.filter(F.isnotnull("inner_lo")).select(
        "lo", "hi", "inner_lo", "inner_hi"
    )


def nested_range_chains(ranges: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Return ``(lo, hi, chain_depth, core_lo, core_hi)`` per chain of longest nested ranges."""
    positioned = _place(ranges, chunks)
    forest = _with_largest_nested(positioned).selectExpr(
        f"{positioned.end} AS node", "lo AS label", f"inner_{positioned.end} AS parent"
    )
    chains = resolve_roots(forest, positioned.chunks)
    for rank_col in () if chunks else ("node", "root"):
        time_lookup = positioned.ranges.selectExpr(f"end AS {rank_col}", "hi")
        chains = (
            salted_join(chains, time_lookup, rank_col)
            .withColumn(rank_col, F.col("hi"))
            .drop("hi")
        )
    return chains.selectExpr(
        "label AS lo",
        "node AS hi",
        "depth AS chain_depth",
        "root_label AS core_lo",
        "root AS core_hi",
    )


def range_overlap(ranges: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Compare each range with the previous one in ``(hi, lo)`` order.

    Adds ``prev_lo``, ``prev_hi``, ``relation`` (``encloses``, ``overlaps`` or ``disjoint``),
    ``overlap_len`` and ``overlap_ratio``. Touching ranges count as overlapping. The ratio is
    relative to the previous range's length and is null if that is 0. The first range is omitted.
    """
    return _with_overlap(ranges, chunks).filter(F.isnotnull("prev_hi"))


def range_relations(ranges: DataFrame) -> DataFrame:
    """Return every range with its overlap and its longest nested range, which may share its end.

    The columns are those of :func:`largest_nested_range` and :func:`range_overlap`, and are null
    where the corresponding function returns no row.
    """
    materialized = materialize(ranges.select("lo", "hi"))
    nested = largest_nested_range(materialized, shared_end=True)
    return nested.join(_with_overlap(materialized, None), ["lo", "hi"], "right")


def _with_overlap(ranges: DataFrame, chunks: Chunks | None) -> DataFrame:
    lo = F.col("lo")
    prev_lo = F.col("prev_lo")
    prev_hi = F.col("prev_hi")
    if chunks:
        paired = with_adjacent(
            ranges.select("lo", "hi"), chunks, "prev", "lo", time="hi"
        )
        shared_end_error = F.raise_error(
            "ranges that share an end must come without chunks"
        )
        paired = paired.filter(
            F.when(prev_hi == F.col("hi"), shared_end_error).otherwise(True)
        )
    else:
        ranked = number_rows(ranges.select("lo", "hi").distinct(), ["hi", "lo"])
        paired = with_adjacent(*ranked, "prev", "lo", "hi")
    relation = F.when(lo <= prev_lo, "encloses").when(lo <= prev_hi, "overlaps")
    overlap_start = F.least(F.greatest(lo, prev_lo), prev_hi)
    ratio = F.try_divide(
        _range_length(overlap_start, prev_hi), _range_length(prev_lo, prev_hi)
    )
    return paired.select(
        lo,
        "hi",
        prev_lo,
        prev_hi,
        relation.when(lo > prev_hi, "disjoint").alias("relation"),
        F.try_subtract(prev_hi, overlap_start).alias("overlap_len"),
        ratio.alias("overlap_ratio"),
    )


def _range_length(lo: Column, hi: Column) -> Column:
    """Return ``hi - lo`` as a double, even if it would overflow a 64-bit integer."""
    return F.coalesce(F.try_subtract(hi, lo).cast("double"), hi.cast("double") - lo)


def _place(
    ranges: DataFrame, chunks: Chunks | None, shared_end: bool = False
) -> _PositionedRanges:
    """Rank endpoints so a range is nested in another iff its ranks lie between the other's."""
    if chunks:
        return _PositionedRanges(ranges.select("lo", "hi"), chunks)
    # For equal starts, the shorter range sorts first, so neither contains the other. For equal
    # ends, the longer sorts first, unless shared_end is set and the shorter has nonzero length.
    end_sort_keys = "1 + int(lo = hi), ~lo" if shared_end else "1, lo"
    endpoints_expr = f"stack(2, lo, 0, hi, hi, {end_sort_keys}) AS (time, side, tie)"
    deduplicated = ranges.select("lo", "hi").distinct()
    ranked, chunks = number_rows(
        deduplicated.selectExpr("lo", "hi", endpoints_expr), ["time", "side", "tie"]
    )
    positioned = ranked.groupBy("lo", "hi").agg(
        F.min("t").alias("start"), F.max("t").alias("end")
    )
    return _PositionedRanges(positioned, chunks, "start", "end")


def _with_largest_nested(positioned: _PositionedRanges) -> DataFrame:
    """Add ``inner_<name>`` for every column, resolving each range in the chunk where it ends.

    A nested range either ends in that same chunk, starts in the outer range's first chunk, or lies
    entirely in the intermediate chunks. Start chunks emit the best candidates for the last two
    cases, so the longest nested range is always available in the end chunk.
    """
    ranges, chunks, start_col, end_col = positioned
    tree = ChunkTree.of(ranges.sparkSession, chunks)
    fields = [f"{c} long" for c in ranges.columns]
    ranges_by_start = chunks.spread(ranges, start_col).withColumn(
        "end_chunk", chunks.index(end_col)
    )
    candidates = chunks.apply(
        ranges_by_start,
        lambda group: _emit_candidates(group, tree, start_col, end_col),
        ", ".join([*fields, f"{CHUNK} int", "is_nominee boolean"]),
    )
    if tree.has_groups:
        candidates = candidates.union(
            _find_cross_group_candidates(ranges_by_start, tree, ranges.columns)
        )
    schema = ", ".join([*fields, *[f"inner_{field}" for field in fields]])
    return chunks.apply(
        chunks.route(candidates),
        lambda group: _select_largest_nested(group, start_col, end_col),
        schema,
    )


def _find_cross_group_candidates(
    ranges_by_start: DataFrame, tree: ChunkTree, columns: list[str]
) -> DataFrame:
    """Find the longest range strictly between each cross-group range's start and end chunks."""
    length = F.col("hi").cast("decimal(20)") - F.col("lo")
    sort_key = F.struct(
        length.alias("length"), F.bitwise_not("lo").alias("earliness"), *columns
    )
    spans = ranges_by_start.select(CHUNK, "end_chunk", sort_key).toDF("x", "y", "best")
    cross_group_spans = spans.filter(F.col("y") > tree.group_end(F.col("x")))
    candidates = aggregate_between(
        tree, spans, cross_group_spans, {"best": MAX}
    ).filter("best IS NOT NULL")
    return candidates.selectExpr(*[f"best.{name}" for name in columns], "y", "true")


def _rank_ranges(ranges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's rank (1 is shortest) and a rank-to-index lookup (-1 for rank 0)."""
    lo = to_int64_array(ranges, "lo")
    hi = to_int64_array(ranges, "hi")
    sort_order = np.lexsort((~lo, (hi - lo).view(np.uint64)))
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.arange(1, len(lo) + 1)
    return ranks, np.append(-1, sort_order)


def _require_unique_endpoints(sorted_endpoints: np.ndarray) -> None:
    if len(
        duplicates := sorted_endpoints[1:][
            sorted_endpoints[1:] == sorted_endpoints[:-1]
        ]
    ):
        raise ValueError(
            f"ranges that share an end must come without chunks: t={duplicates[0]}"
        )


def _emit_candidates(
    ranges: pa.Table, tree: ChunkTree, start_col: str, end_col: str
) -> pa.Table:
    """Route a start chunk's ranges to their end chunks and replicate candidates to later chunks."""
    ranges = ranges.sort_by(end_col)
    starts = to_int64_array(ranges, start_col)
    end_chunk = to_int64_array(ranges, "end_chunk")
    chunk = ranges[CHUNK][0].as_py()
    ranks, index_by_rank = _rank_ranges(ranges)

    # An outgoing range contains all local ranges that start after it, and some outgoing ones.
    is_outgoing = end_chunk > chunk
    latest_first = np.argsort(starts)[::-1]
    _require_unique_endpoints(starts[latest_first])
    best_local = np.empty_like(ranks)
    best_local[latest_first] = np.maximum.accumulate(
        (ranks * ~is_outgoing)[latest_first]
    )
    best_outgoing = fold_earlier_greater(
        starts[is_outgoing], ranks[is_outgoing], np.maximum
    )
    best_nested = np.maximum(best_local[is_outgoing], best_outgoing)

    later_chunks = tree.later_in_group(chunk)
    best_before_chunk = np.maximum.accumulate(np.append(0, ranks))[
        end_chunk.searchsorted(later_chunks)
    ]
    candidate_indices = index_by_rank[np.concatenate([best_nested, best_before_chunk])]
    target_chunks = np.concatenate([end_chunk[is_outgoing], later_chunks])[
        candidate_indices >= 0
    ]

    output_indices = np.concatenate(
        [np.arange(len(ranges)), candidate_indices[candidate_indices >= 0]]
    )
    return with_columns(
        ranges.drop_columns([CHUNK, "end_chunk"]).take(output_indices),
        {
            CHUNK: np.concatenate([end_chunk, target_chunks]).astype(np.int32),
            "is_nominee": np.arange(len(output_indices)) >= len(ranges),
        },
    )


def _select_largest_nested(ranges: pa.Table, start_col: str, end_col: str) -> pa.Table:
    """Select the longest nested range for each range that ends in a chunk."""
    ranges = ranges.sort_by(end_col)
    is_original = ~ranges["is_nominee"].to_numpy()
    ranges = ranges.drop_columns([CHUNK, "is_nominee"])
    _require_unique_endpoints(to_int64_array(ranges, end_col)[is_original])
    ranks, index_by_rank = _rank_ranges(ranges)
    inner_indices = index_by_rank[
        fold_earlier_greater(to_int64_array(ranges, start_col), ranks, np.maximum)[
            is_original
        ]
    ]
    inner = ranges.take(pa.array(inner_indices, mask=inner_indices < 0))
    new_cols = {f"inner_{name}": inner[name] for name in inner.column_names}
    return with_columns(ranges.filter(is_original), new_cols)
