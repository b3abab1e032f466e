"""Tree aggregation over the ranges between chunks, without emitting a row per pair of chunks.

Chunks are the leaves of a tree. Chunks in the same leaf group exchange results directly. Across
groups, only the chunk pairs that occur in the data are computed, using partial aggregates at each
tree level. Shuffle volume therefore scales with the data, not quadratically with the chunk count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reusetrace.functions.numeric import div, long_array
from reusetrace.plans.chunks import CHUNK, Chunks, chunk_rows
from reusetrace.plans.scratch import materialize


class Aggregator(NamedTuple):
    """An aggregate function implemented over rows, columns and arrays. Nulls are ignored."""

    of_rows: Callable[[Column | str], Column]
    of_columns: Callable[..., Column]
    of_arrays: np.ufunc


SUM = Aggregator(
    F.sum, lambda *cols: sum(F.coalesce(col, F.lit(0)) for col in cols), np.add
)
MAX = Aggregator(F.max, lambda *cols: F.greatest(F.lit(None), *cols), np.maximum)


class ChunkTree(NamedTuple):
    """A tree over ``leaves`` chunks with up to ``fan_out`` children per node."""

    leaves: int
    fan_out: int

    @classmethod
    def of(cls, spark: SparkSession, chunks: Chunks) -> "ChunkTree":
        """Build the widest tree in which all pairs of a node's children fit in one task."""
        return cls(chunks.count, max(2, math.isqrt(chunk_rows(spark))))

    @property
    def has_groups(self) -> bool:
        return self.leaves > self.fan_out

    def later_in_group(self, chunk: int) -> np.ndarray:
        """Return the IDs of the chunks that follow ``chunk`` in its leaf group."""
        return np.arange(
            chunk + 1, min(self.leaves, (chunk // self.fan_out + 1) * self.fan_out)
        )

    def group_end(self, chunk: Column) -> Column:
        """Return the highest possible chunk ID in the leaf group of ``chunk``."""
        return (div(chunk, self.fan_out) + 1) * self.fan_out - 1


def aggregate_between(
    tree: ChunkTree,
    spans: DataFrame,
    requests: DataFrame,
    aggregators: Mapping[str, Aggregator],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each distinct requested ``(x, y)``, aggregate spans that start after x and end before y.

    Both DataFrames have chunk ID columns ``x`` and ``y``; ``spans`` also has the columns to
    aggregate. Each span endpoint diverges from the requested endpoint at exactly one tree level.
    For each pair of levels, spans are pre-aggregated into *blocks* of at most ``fan_out`` by
    ``fan_out`` cells and compared with the requests within each block.
    """
    scales = [1]
    while scales[-1] * tree.fan_out < tree.leaves:
        scales.append(scales[-1] * tree.fan_out)
    agg_exprs = [agg.of_rows(name).alias(name) for name, agg in aggregators.items()]
    cell_cols = ["block", "column", "row"]

    def assign_cells(pairs: DataFrame) -> DataFrame:
        for axis in "xy":
            pairs = pairs.withColumn(f"{axis}_scale", F.explode(long_array(scales)))
        x, y = (div(F.col(axis), F.col(f"{axis}_scale")) for axis in "xy")
        block = F.struct(
            *group_cols,
            "x_scale",
            "y_scale",
            div(x, tree.fan_out),
            div(y, tree.fan_out),
        )
        return pairs.withColumns(
            dict(zip(cell_cols, (block, x % tree.fan_out, y % tree.fan_out)))
        )

    def aggregate_preceding(name: str, agg: Aggregator, bit: int) -> Column:
        """Aggregate preceding rows with a larger ``column`` whose top differing bit is ``bit``."""
        is_upper = F.getbit("column", F.lit(bit)) == 1
        prefix_window = Window.partitionBy(
            "block", F.shiftright("column", bit + 1)
        ).orderBy("row")
        preceding = prefix_window.rangeBetween(Window.unboundedPreceding, -1)
        return F.when(
            ~is_upper, agg.of_rows(F.when(is_upper, F.col(name))).over(preceding)
        )

    bits = range(max(1, min(tree.fan_out, tree.leaves) - 1).bit_length())
    request_cells = assign_cells(
        materialize(requests.select(*group_cols, "x", "y").distinct())
    )
    span_cells = assign_cells(spans.groupBy(*group_cols, "x", "y").agg(*agg_exprs))
    cells = (
        span_cells.unionByName(request_cells, allowMissingColumns=True)
        .groupBy(*cell_cols)
        .agg(*agg_exprs)
    )
    cell_results = cells.repartition("block").withColumns(
        {
            name: agg.of_columns(*[aggregate_preceding(name, agg, bit) for bit in bits])
            for name, agg in aggregators.items()
        }
    )
    return (
        request_cells.join(cell_results, cell_cols)
        .groupBy(*group_cols, "x", "y")
        .agg(*agg_exprs)
    )


def compute_cross_group_counts(
    tree: ChunkTree,
    last_accesses: DataFrame,
    intervals: DataFrame,
    measures: Mapping[str, tuple[Column, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each chunk's counts from earlier leaf groups, as ``(CHUNK, from_chunk, *measures)``.

    To get an interval's total, sum the counts whose ``from_chunk`` is after its start chunk.

    Args:
        last_accesses: The last access to each key in a ``CHUNK``, with the key's ``next_chunk``.
        intervals: Intervals from a ``CHUNK`` to a ``next_chunk``, where their counts are needed.
        measures: For each count, the increment per access and the decrement to apply when its key
            is accessed again.
    """
    x = F.col(CHUNK).alias("x")
    crosses_group = F.col("next_chunk") > tree.group_end(F.col(CHUNK))
    increments = [amount.alias(name) for name, (amount, _) in measures.items()]
    decrements = [-amount for _, amount in measures.values()]
    spans = last_accesses.select(
        *group_cols, x, tree.group_end(F.col(CHUNK)).alias("y"), *increments
    ).union(
        last_accesses.select(
            *group_cols,
            x,
            F.greatest(F.col("next_chunk") - 1, tree.group_end(F.col(CHUNK))),
            *decrements,
        )
    )
    requests = intervals.filter(crosses_group & (F.col("next_chunk") < tree.leaves))
    pairs = requests.select(*group_cols, x, F.col("next_chunk").alias("y"))
    totals = aggregate_between(
        tree, spans, pairs, dict.fromkeys(measures, SUM), group_cols
    )
    # Each total applies to a single start chunk, so a negated row cancels it for earlier starts.
    return totals.withColumn("side", F.explode(F.lit([0, 1]))).select(
        F.col("y").alias(CHUNK),
        *group_cols,
        (F.col("x") + F.col("side")).alias("from_chunk"),
        *[((2 * F.col("side") - 1) * F.col(name)).alias(name) for name in measures],
    )
