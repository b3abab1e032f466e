"""Index-backed queries. Each one first builds its index in a scratch directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.indexes.key_counts import KeyCountIndex
from reusetrace.indexes.line_index import LineIndex
from reusetrace.indexes.range_index import RangeIndex
from reusetrace.indexes.trace_store import TraceStore
from reusetrace.jobs import indexed
from reusetrace.jobs.range_requests import request_statuses
from reusetrace.plans.scratch import create_scratch_dir
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources import layouts
from reusetrace.sources.staging import (
    parse_segment_id,
    stage_records,
    stage_segment_files,
    stage_segments,
    split_by_range,
)
from reusetrace.sources.tables import read_block_trace, read_table

_RUNS = 2
_STRETCHES = 3
_ANSWERS = "request_id", "lo_key", "hi_key", "n_distinct", "irr"


def range_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute endpoint blocks, distinct count and IRR per request, in two runs over one index."""
    work_dir = create_scratch_dir(spark)
    requests = read_table(spark, sf_dir, "range_requests")
    RangeIndex.build(read_block_trace(spark, sf_dir), f"{work_dir}/index")
    batches = [
        requests.filter(F.pmod("batch_id", _RUNS) == run) for run in range(_RUNS)
    ]
    results = [
        indexed.answer_ranges(batch, f"{work_dir}/index", f"{work_dir}/answers-{run}")
        for run, batch in enumerate(batches)
    ]
    return rename_key_columns(reduce(DataFrame.union, results).select(*_ANSWERS))


def append_range_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute endpoint blocks, distinct count and IRR per request from an incremental index."""
    work_dir = create_scratch_dir(spark)
    for increment in _split_into_increments(read_block_trace(spark, sf_dir)):
        RangeIndex.catch_up(increment, f"{work_dir}/index")
    requests = read_table(spark, sf_dir, "range_requests")
    results = indexed.answer_ranges(
        requests, f"{work_dir}/index", f"{work_dir}/answers"
    )
    return rename_key_columns(results.select(*_ANSWERS))


def indexed_range_irr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the raw trace files incrementally, then write the IRR for a file of ranges."""
    work_dir = create_scratch_dir(spark)
    segments = read_table(spark, sf_dir, "trace_segments")
    batches = split_by_range(segments, F.col("segment_id"), _RUNS) or [segments]
    for run, batch in enumerate(batches):
        stage_segments(batch, f"{work_dir}/trace/delivery-{run}")
        indexed.index_raw_trace(spark, f"{work_dir}/trace/*", f"{work_dir}/index")
    stage_records(read_table(spark, sf_dir, "range_lines"), f"{work_dir}/ranges")
    indexed.write_indexed_range_irr(
        spark, f"{work_dir}/ranges", f"{work_dir}/index", f"{work_dir}/irr"
    )
    return layouts.read_text_output(spark, f"{work_dir}/irr", layouts.IRR)


def range_heavy_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find blocks with at least 1% of each request's accesses using a key count index."""
    work_dir = create_scratch_dir(spark)
    KeyCountIndex.build(read_block_trace(spark, sf_dir), f"{work_dir}/index")
    return _query_heavy_hitters(read_table(spark, sf_dir, "range_requests"), work_dir)


def append_count_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find blocks with at least 1% of each request's accesses using an incremental count index."""
    work_dir = create_scratch_dir(spark)
    for increment in _split_into_increments(read_block_trace(spark, sf_dir)):
        KeyCountIndex.catch_up(increment, f"{work_dir}/index")
    return _query_heavy_hitters(read_table(spark, sf_dir, "range_requests"), work_dir)


def stored_window_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each window's endpoint blocks from the stored time partitions around them."""
    store = TraceStore.build(
        read_block_trace(spark, sf_dir), f"{create_scratch_dir(spark)}/store"
    )
    windows = read_table(spark, sf_dir, "trace_windows").select("window_id", "lo", "hi")
    return rename_key_columns(request_statuses(windows, store.around_ends(windows)))


def raw_line_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line range's location in the raw trace files, with its first and last lines."""
    work_dir = create_scratch_dir(spark)
    records = read_table(spark, sf_dir, "range_lines")
    stage_segment_files(
        read_table(spark, sf_dir, "trace_segments"), f"{work_dir}/trace"
    )
    LineIndex.build(spark, f"{work_dir}/trace", f"{work_dir}/index", keep_marks=True)
    locations = indexed.locate_line_ranges(
        records, f"{work_dir}/index", f"{work_dir}/located"
    )
    for endpoint in ("lo", "hi"):
        locations = locations.withColumn(
            f"{endpoint}_file", parse_segment_id(F.col(f"{endpoint}_file"))
        )
        locations = locations.withColumnRenamed(
            f"{endpoint}_file", f"{endpoint}_segment"
        ).drop(endpoint)
    return locations


def _split_into_increments(trace: DataFrame) -> list[DataFrame]:
    return split_by_range(trace, F.col("t"), _STRETCHES) or [trace]


def _query_heavy_hitters(requests: DataFrame, work_dir: str) -> DataFrame:
    counts = indexed.count_range_keys(
        requests.drop("batch_id"),
        f"{work_dir}/index",
        f"{work_dir}/counts",
        min_share=0.01,
    )
    return rename_key_columns(counts.drop("lo", "hi"))
