"""Order-preserving text I/O: lines are numbered on read and sorted on write."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, prefix_sums
from reusetrace.plans.chunks import MAX_LISTED, Chunks
from reusetrace.plans.ordered import ROW_BITS, with_running_totals
from reusetrace.plans.scratch import materialize
from reusetrace.sources.joining import write_concatenated

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_NUMBER_WIDTH = 20
_LINE_ENDING = r"\r\n|\n|\r"
_SPLIT = ["file", "split_start"]
_SPLIT_ORDER = ["name", "split_start"]


class NumberedLines(NamedTuple):
    """Lines numbered by ``t``, the line count, and the first and last file (empty if no lines)."""

    rows: DataFrame
    count: int
    outer_files: list[str]


class _SplitOffsets(NamedTuple):
    """The per-split ``shift`` from line IDs to line numbers, plus totals across all splits."""

    rows: DataFrame
    count: int
    outer_files: list[str]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``(file, split_start, line_text, line_id)``.

    Lines end with LF, CRLF or CR. ``line_id`` is unique, and consecutive within a file split.
    """
    return with_line_ids(with_source_metadata(spark.read.text(path)))


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``(file, split_start, line_text)`` from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``line_id``. The lines must come directly from the file scan."""
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def number_lines(lines_df: DataFrame, start: int = 0) -> NumberedLines:
    """Number raw or parsed rows from :func:`read_lines` globally, in file name order.

    Only the per-split line counts are sorted and accumulated, then joined back to the lines. The
    lines are materialized first, because a second scan might assign splits to tasks differently
    and produce different IDs.
    """
    materialized_df = materialize(lines_df)
    aggs = F.min("line_id").alias("first_id"), F.count("*").alias("size")
    splits_df = (
        materialized_df.groupBy(*_SPLIT)
        .agg(*aggs)
        .withColumn("name", file_sort_key(F.col("file")))
    )
    collected_splits = (
        splits_df.orderBy(*_SPLIT_ORDER).limit(MAX_LISTED + 1).drop("name").toArrow()
    )
    if len(collected_splits) <= MAX_LISTED:
        offsets = _compute_offsets_on_driver(lines_df.sparkSession, collected_splits)
    else:
        offsets = _compute_offsets_distributed(splits_df)
    data_cols = materialized_df.drop(*_SPLIT, "line_id").columns
    numbered_df = materialized_df.join(offsets.rows, _SPLIT).selectExpr(
        f"line_id + shift + {start} AS t", *data_cols
    )
    return NumberedLines(numbered_df, offsets.count, offsets.outer_files)


def _compute_offsets_on_driver(spark: SparkSession, splits: pa.Table) -> _SplitOffsets:
    """Compute offsets without an extra Spark job, for splits that are few enough to broadcast."""
    starts = prefix_sums(to_int64_array(splits, "size"))
    files = splits["file"].to_pylist()
    offsets = splits.select(_SPLIT).append_column(
        "shift", [starts[:-1] - to_int64_array(splits, "first_id")]
    )
    offsets_df = F.broadcast(spark.createDataFrame(offsets))
    return _SplitOffsets(offsets_df, int(starts[-1]), files[:1] + files[-1:])


def _compute_offsets_distributed(splits_df: DataFrame) -> _SplitOffsets:
    """Compute offsets for any number of splits, using prefix sums within and across partitions."""

    def exclusive_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    partitioned_df = splits_df.repartitionByRange(*_SPLIT_ORDER)
    materialized_df = materialize(
        partitioned_df.withColumn("run", F.spark_partition_id())
    )
    runs_df = materialized_df.groupBy("run").agg(F.sum("size").alias("size"))
    runs_df = runs_df.select(
        "run", exclusive_sum(Window.orderBy("run")).alias("run_start")
    )
    first_t = F.col("run_start") + exclusive_sum(
        Window.partitionBy("run").orderBy(*_SPLIT_ORDER)
    )
    offset = (first_t - F.col("first_id")).alias("shift")
    # Safe to broadcast: there is at most one run per shuffle partition.
    offsets_df = materialize(
        materialized_df.join(F.broadcast(runs_df), "run").select(*_SPLIT, offset)
    )
    n_lines, *outer_files = materialized_df.agg(
        F.sum("size"), F.min("name").file, F.max("name").file
    ).first()
    return _SplitOffsets(offsets_df, n_lines, outer_files)


def file_sort_key(file_path: Column) -> Column:
    """Return the column equivalent of :func:`~reusetrace.sources.files.file_order`."""
    padded = F.regexp_replace(file_path, "[0-9]+", f"{'0' * _NUMBER_WIDTH}$0")
    aligned = F.regexp_replace(padded, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "\x01$1")
    return F.struct(aligned.alias("aligned"), file_path.alias("file"))


def number_segments(segments_df: DataFrame) -> DataFrame:
    """Split whole files stored as ``(segment_id, file_text)`` into ``(t, line_text)`` rows."""
    text = F.col("file_text")
    lines = F.split(text, _LINE_ENDING)
    n_lines = F.size(lines) - (text.endswith("\n") | text.endswith("\r")).cast("int")
    counts_df = (
        segments_df.filter(text != "")
        .groupBy("segment_id")
        .agg(F.sum(n_lines).alias("n_lines"))
    )
    chunks = Chunks.of(segments_df, "segment_id")
    offsets_df = with_running_totals(
        counts_df, chunks, {"end": F.col("n_lines")}, time="segment_id"
    )
    return (
        segments_df.join(offsets_df.hint("shuffle_hash"), "segment_id")
        .select("end", "n_lines", F.posexplode(lines).alias("place", "line_text"))
        .filter("place < n_lines")
        .selectExpr("end - n_lines + place AS t", "line_text")
    )


def write_lines(
    df: DataFrame,
    line: Column,
    order_by: Sequence[str | Column],
    path: str,
    *,
    files: int | None = None,
    single_file: bool = False,
) -> None:
    """Write one line per row to a new directory, globally sorted across its part files.

    An empty ``order_by`` skips the shuffle; otherwise ``files`` can set the number of files. With
    ``single_file``, parts are still sorted and written in parallel, then concatenated.
    """
    if order_by:
        partition_args = [files] if files else []
        df = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
            *order_by
        )
    lines_df = df.select(
        line.alias("line"), F.monotonically_increasing_id().alias("id")
    )
    escaped_df = lines_df.select(escape_bom(F.col("line"), F.col("id"), single_file))
    write = escaped_df.write.option("maxRecordsPerFile", 0).text
    if single_file:
        write_concatenated(df.sparkSession, path, write, single_file=True)
    else:
        write(path)


def escape_bom(text: Column, row_id: Column, single_file: bool) -> Column:
    """Prepend a byte order mark if a file's data starts with one, as readers strip the first."""
    is_first_row = (row_id if single_file else row_id % (1 << ROW_BITS)) == 0
    needs_escape = is_first_row & text.startswith(BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)
