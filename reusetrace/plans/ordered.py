"""Window functions over a whole table or a hot key, without a single-partition sort.

Each function runs a regular window within every chunk, then corrects the results at chunk
boundaries using a few rows per chunk. A cross-chunk window therefore sorts only a few rows per
million in its group, and can spill.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reusetrace.functions.numeric import long_array
from reusetrace.plans.chunks import CHUNK, Chunks, repartition_by_row_count
from reusetrace.plans.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Rows numbered by ``t``, and the chunks of ``t`` obtained as a by-product of numbering."""

    rows: DataFrame
    chunks: Chunks


def ordered_chunk_window() -> WindowSpec:
    """Return a window partitioned by chunk and ordered by ``t``."""
    return Window.partitionBy(CHUNK).orderBy("t")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from its first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> NumberedRows:
    """Add a zero-based row number ``t``. ``order_by`` must have no ties.

    The sorted rows are materialized because range partitioning samples the data and would choose
    different boundaries if recomputed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn("t", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("t", ROW_BITS)
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    partitions = range(max(sizes, default=0) + 1)
    offsets = list(
        accumulate((sizes.get(partition, 0) for partition in partitions), initial=0)
    )
    position = F.get(long_array(offsets), partition_id) + F.col("t") % (1 << ROW_BITS)
    return NumberedRows(
        materialized.withColumn("t", position),
        Chunks.dense(df.sparkSession, offsets[-1]),
    )


def renumber(df: DataFrame, chunks: Chunks | None = None) -> NumberedRows:
    """Renumber a unique ``t`` consecutively, keeping the original value as ``source_t``.

    The result is partitioned by chunk, so a subsequent per-chunk step needs no shuffle.
    """
    input_chunks = chunks or Chunks.of(df)
    chunks = input_chunks.listed
    if chunks.count < input_chunks.count:
        rows, merged_chunks = renumber(df.drop(CHUNK), chunks)
        dense_chunks = Chunks.dense(df.sparkSession, merged_chunks.rows)
        return NumberedRows(dense_chunks.spread(rows.drop(CHUNK)), dense_chunks)
    *offsets, total = chunks.offsets(df)
    local_index = F.row_number().over(ordered_chunk_window()) - 1
    rows = chunks.spread(df).withColumns(
        {
            "t": F.get(long_array(offsets), F.col(CHUNK)) + local_index,
            "source_t": F.col("t"),
        }
    )
    return NumberedRows(rows, Chunks(offsets, max(total - 1, 0), total))


def with_running_totals(
    df: DataFrame,
    chunks: Chunks,
    totals: Mapping[str, Column],
    *,
    time: str = "t",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each named expression, up to and including the row's time.

    ``<name>_overall`` is the sum over the row's whole group. The input is read twice, so it should
    be cheap to compute or end in an aggregation.
    """
    chunks = chunks.listed
    rows = df.withColumn(CHUNK, chunks.index(time))
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = (
        rows.groupBy(*by, CHUNK)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *[F.col(name).alias(f"_seam{name}") for name in (*by, CHUNK)],
            *[
                F.sum(name).over(preceding_window).alias(f"_seam{name}")
                for name in totals
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in totals
            ],
        )
    )
    if by:
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_seam{name}")) for name in (*by, CHUNK)
        ]
        joined = rows.join(chunk_offsets, join_conditions)
    else:
        joined = chunks.route(rows).join(
            F.broadcast(chunk_offsets), F.col(CHUNK) == F.col(f"_seam{CHUNK}")
        )
    chunk_window = Window.partitionBy(*by, CHUNK).orderBy(time)
    running_sums = {
        name: F.sum(value).over(chunk_window) + F.coalesce(f"_seam{name}", F.lit(0))
        for name, value in totals.items()
    }
    return joined.withColumns(running_sums).drop(
        CHUNK, *[f"_seam{name}" for name in (*by, CHUNK, *totals)]
    )


def with_adjacent(
    df: DataFrame,
    chunks: Chunks | None,
    side: Literal["prev", "next"],
    *columns: str,
    time: str = "t",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``lag`` or ``lead`` over a unique time column, for groups of any size.

    Adds ``<side>_<name>`` for the time column and each of ``columns``. If ``chunks`` is None, the
    input must already have a ``CHUNK`` column that increases with time.
    """
    offset, outer_agg, inner_agg = (
        (1, F.max_by, F.min_by) if side == "next" else (-1, F.min_by, F.max_by)
    )
    added_cols = {f"{side}_{name}": name for name in (time, *columns)}
    rows = chunks.spread(df, time) if chunks else df

    chunk_window = Window.partitionBy(*by, CHUNK).orderBy(time)
    within_chunk = rows.withColumns(
        {new: F.lead(old, offset).over(chunk_window) for new, old in added_cols.items()}
    )

    # A group's last row in one chunk is adjacent to its first row in the next chunk containing it.
    boundary_rows = rows.groupBy(*by, CHUNK).agg(
        *[
            outer_agg(name, time).alias(name)
            for name in rows.columns
            if name not in (*by, CHUNK)
        ],
        *[inner_agg(old, time).alias(new) for new, old in added_cols.items()],
    )
    cross_chunk_window = Window.partitionBy(*by).orderBy(CHUNK)
    cross_chunk = boundary_rows.withColumns(
        {new: F.lead(new, offset).over(cross_chunk_window) for new in added_cols}
    )
    return (
        within_chunk.filter(F.col(f"{side}_{time}").isNotNull())
        .unionByName(cross_chunk)
        .drop(CHUNK)
    )


def with_lags(
    df: DataFrame,
    chunks: Chunks,
    lags: Mapping[str, tuple[str, int]],
    by: Sequence[str],
) -> DataFrame:
    """Add a lag column for each named ``(column, offset)``, ordered by ``t`` within each group."""
    max_lag = max(offset for _, offset in lags.values())
    chunk_window = Window.partitionBy(*by, CHUNK).orderBy("t")

    def add_lags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {name: F.lag(*lag).over(window) for name, lag in lags.items()}
        )

    boundary_exprs = {"_opens": F.lag("t", max_lag), "_closes": F.lead("t", max_lag)}
    rows = chunks.spread(df).withColumns(
        {
            name: expr.over(chunk_window).isNull()
            for name, expr in boundary_exprs.items()
        }
    )
    cross_chunk = add_lags(
        rows.filter("_opens OR _closes"), Window.partitionBy(*by).orderBy("t")
    )
    return (
        add_lags(rows, chunk_window)
        .filter("NOT _opens")
        .union(cross_chunk.filter("_opens"))
        .drop(CHUNK, *boundary_exprs)
    )


def with_preceding_max(
    df: DataFrame, chunks: Chunks, name: str, value: Column, by: Sequence[str]
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows in each group, ordered by ``t``.

    Rows with a null group key are dropped. The input is read twice, so it should be materialized.
    If it has a ``CHUNK`` column, the result is partitioned by chunk.
    """
    rows = chunks.label(df)
    partition_cols = [*by, CHUNK]
    for column in by:
        rows = rows.filter(F.isnotnull(column))

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    prior_chunks_max = F.max("_seam").over(
        preceding_rows(Window.partitionBy(*by).orderBy(CHUNK))
    )
    chunk_maxima = (
        chunks.route(rows).groupBy(*partition_cols).agg(F.max(value).alias("_seam"))
    )
    seed_rows = (
        repartition_by_row_count(chunk_maxima, chunks.rows, *by)
        .withColumn("_seam", prior_chunks_max)
        .filter("_seam IS NOT NULL")
    )
    # A seed row has a null ``t``, so it sorts first within its group and chunk.
    seeded = chunks.route(rows.unionByName(seed_rows, allowMissingColumns=True))
    preceding_max = F.max(F.coalesce("_seam", value)).over(
        preceding_rows(Window.partitionBy(*partition_cols).orderBy("t"))
    )
    passthrough_cols = df.drop(name).columns
    return (
        seeded.withColumn(name, preceding_max)
        .filter("_seam IS NULL")
        .select(*passthrough_cols, name)
    )


def find_runs(
    df: DataFrame,
    chunks: Chunks,
    value: str,
    *,
    step: int,
    min_length: int = 1,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Find the maximal runs, ordered by ``t``, where ``value`` increases by ``step >= 0`` per row.

    Returns ``start_t``, ``end_t``, ``length``, ``first_value``, ``last_value`` and the maximum of
    each column in ``peaks``. A null value forms its own run.
    """

    def is_consecutive(prev_value: Column, next_value: Column) -> Column:
        return F.coalesce(
            F.try_add(prev_value, F.lit(step)) == next_value, F.lit(False)
        )

    def merge_segments(segments: DataFrame, window: WindowSpec, *by: str) -> DataFrame:
        run_start = F.max(F.when(~F.col("joins"), F.col("start_t"))).over(
            cumulative_window(window)
        )
        max_cols = "end_t", "last_value", "opens", "closes", *peaks
        return (
            segments.withColumn("start_t", run_start)
            .groupBy(*by, "start_t")
            .agg(
                F.sum("length").alias("length"),
                F.min("first_value").alias("first_value"),
                *[F.max(name).alias(name) for name in max_cols],
            )
        )

    chunk_window = ordered_chunk_window()
    rows = chunks.spread(df).withColumns(
        {
            **dict.fromkeys(("start_t", "end_t"), F.col("t")),
            **dict.fromkeys(("first_value", "last_value"), F.col(value)),
            "length": F.lit(1),
            "joins": is_consecutive(F.lag(value).over(chunk_window), F.col(value)),
            "is_joined": is_consecutive(F.col(value), F.lead(value).over(chunk_window)),
            "opens": F.lag("t").over(chunk_window).isNull(),
            "closes": F.lead("t").over(chunk_window).isNull(),
        }
    )
    meets_min_length = F.col("length") >= min_length
    at_boundary = F.col("opens") | F.col("closes")
    candidates = rows.filter(
        F.col("joins") | F.col("is_joined") | meets_min_length | at_boundary
    )
    segments = merge_segments(candidates, chunk_window, CHUNK).filter(
        meets_min_length | at_boundary
    )

    # The first and last segments of all chunks share one window partition; the rest are already final.
    cross_chunk_window = Window.partitionBy(F.when(~at_boundary, F.col(CHUNK))).orderBy(
        "start_t"
    )
    continues_run = F.col("opens") & is_consecutive(
        F.lag("last_value").over(cross_chunk_window), F.col("first_value")
    )
    return (
        merge_segments(segments.withColumn("joins", continues_run), cross_chunk_window)
        .filter(meets_min_length)
        .drop("opens", "closes")
    )
