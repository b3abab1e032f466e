"""Queries that run the file-based ETL jobs on the tables in a data directory.

Each query runs its job in a new scratch directory, then reads back and returns the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.jobs import log_export, records, synthesis, text_files
from reusetrace.jobs.incremental import AccessIndex, IrrTable
from reusetrace.operators.irr import trace_irr
from reusetrace.plans.scratch import materialize, create_scratch_dir
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources import layouts
from reusetrace.sources.layouts import read_text_output, parse_trusted_fields
from reusetrace.sources.lines import number_lines, number_segments, read_lines
from reusetrace.sources.long_lists import read_list_pieces
from reusetrace.sources.readers import read_trace
from reusetrace.sources.staging import stage_records, stage_segments, split_by_range
from reusetrace.sources.tables import read_block_trace, read_table

_LIST_SPAN_BYTES = 1 << 16


def number_raw_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign global line numbers across the raw trace files and materialize the result."""
    trace = text_files.materialize_trace(
        spark, _write_raw_trace_files(spark, sf_dir), _create_output_path(spark)
    )
    return trace.toDF("t", "trace_key")


def access_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a text index of each key's access times from the raw trace."""
    output_path = _create_output_path(spark)
    text_files.write_access_lists(
        spark, _write_raw_trace_files(spark, sf_dir), output_path
    )
    return read_text_output(spark, output_path, layouts.LISTS).toDF(
        "trace_key", "times"
    )


def numbered_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a text index of each key's access times from external ``t,key`` files."""
    output_path = _create_output_path(spark)
    text_files.write_numbered_lists(
        spark, _write_record_files(spark, sf_dir, "numbered_lines"), output_path
    )
    n_times = F.regexp_count("times", F.lit(" ")).cast("long").alias("n_times")
    lists = read_text_output(spark, output_path, layouts.LISTS)
    return lists.select(F.col("key").alias("trace_key"), n_times, "times")


def list_ranges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert access list files to a text file of reuse ranges."""
    output_path = _create_output_path(spark)
    text_files.write_list_ranges(
        spark, _write_record_files(spark, sf_dir, "list_lines"), output_path
    )
    return read_text_output(spark, output_path, layouts.RANGES)


def streamed_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw trace's access lists page by page, then aggregate each line's fragments."""
    output_path = _create_output_path(spark)
    text_files.write_access_lists(
        spark, _write_raw_trace_files(spark, sf_dir), output_path, streamed=True
    )
    by_line = read_list_pieces(spark, output_path).groupBy(
        "line_id", F.col("key").alias("trace_key")
    )
    return by_line.agg(
        F.sum(F.size("times")).alias("n_times"),
        F.min(F.array_min("times")).alias("first_t"),
        F.max(F.array_max("times")).alias("last_t"),
    ).drop("line_id")


def split_list_ranges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert access list files to reuse ranges, splitting long lines across tasks."""
    lists_path = _write_record_files(spark, sf_dir, "list_lines")
    output_path = _create_output_path(spark)
    text_files.write_list_ranges(
        spark, lists_path, output_path, span_bytes=_LIST_SPAN_BYTES
    )
    return read_text_output(spark, output_path, layouts.RANGES)


def single_file_irr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the block trace's IRR to a single file, sorted in parallel.

    ``out_pos`` is the line number.
    """
    irr = materialize(trace_irr(read_block_trace(spark, sf_dir)))
    output_path = _create_output_path(spark)
    layouts.write_text(irr, output_path, layouts.IRR, single_file=True)
    lines = number_lines(read_lines(spark, output_path)).rows
    return lines.select(F.col("t").alias("out_pos"), *parse_trusted_fields(layouts.IRR))


def scatter_ranges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort a range file by a checksum of each range's start; ``out_pos`` is the line number."""
    output_path = _create_output_path(spark)
    text_files.write_scattered_ranges(
        spark, _write_record_files(spark, sf_dir, "range_lines"), output_path
    )
    lines = number_lines(read_lines(spark, output_path)).rows
    return lines.select(
        F.col("t").alias("out_pos"), *parse_trusted_fields(layouts.SCATTERED)
    )


def range_irr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the IRR for a file of ranges over the raw trace, parsing trace keys as integers."""
    ranges_path = _write_record_files(spark, sf_dir, "range_lines")
    output_path = _create_output_path(spark)
    text_files.write_range_irr(
        spark, ranges_path, output_path, _write_raw_trace_files(spark, sf_dir)
    )
    return read_text_output(spark, output_path, layouts.IRR)


def raw_trace_irr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the restartable pipeline that computes the IRR of every reuse from raw trace files."""
    output_path = text_files.write_raw_trace_irr(
        spark, _write_raw_trace_files(spark, sf_dir), _create_output_path(spark)
    )
    return read_text_output(spark, output_path, layouts.IRR)


def chained_jobs_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed each file job the output of the one before: lists, ranges, scattered ranges and irr."""
    trace_path = _write_raw_trace_files(spark, sf_dir)
    lists_path, ranges_path, scattered_path, irr_path = (
        _create_output_path(spark) for _ in range(4)
    )
    text_files.write_access_lists(spark, trace_path, lists_path, paged=True)
    text_files.write_list_ranges(spark, lists_path, ranges_path)
    text_files.write_scattered_ranges(spark, ranges_path, scattered_path)
    text_files.write_range_irr(
        spark, scattered_path, irr_path, trace_path, scattered=True, text_keys=True
    )
    return read_text_output(spark, irr_path, layouts.IRR)


def import_numbered_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load external ``t,key`` records into a table, deduplicated on ``t``."""
    return records.import_trace(
        read_table(spark, sf_dir, "numbered_lines"), _create_output_path(spark)
    )


def import_range_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load plain or scattered range records into a typed table."""
    return records.import_ranges(
        read_table(spark, sf_dir, "range_lines"), _create_output_path(spark)
    )


def malformed_record_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every text record that would fail in strict mode, with the reason."""
    table_names = "numbered_lines", "list_lines", "range_lines"
    return records.malformed_records(
        *[read_table(spark, sf_dir, name) for name in table_names]
    )


def key_spelling_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find integer keys with multiple representations in the raw trace, such as 7, 07 and +7."""
    return records.spelling_conflicts(
        number_segments(read_table(spark, sf_dir, "trace_segments"))
    )


def rebuild_trace_from_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a numbered trace from its access lists."""
    trace = records.rebuild_trace(read_table(spark, sf_dir, "list_lines"))
    return trace.withColumnRenamed("key", "trace_key")


def export_log_as_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the request log as a raw trace of dictionary-encoded integer keys."""
    output_path = _create_output_path(spark)
    log_export.export_log(read_table(spark, sf_dir, "cache_log"), output_path)
    return log_export.read_export(spark, output_path)


def synthesize_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a synthetic trace that mimics the block trace's misses from a compact profile."""
    profile_path = _create_output_path(spark)
    output_path = _create_output_path(spark)
    synthesis.write_profile(read_block_trace(spark, sf_dir), profile_path)
    synthesis.write_synthetic_trace(spark, profile_path, output_path)
    return read_trace(spark, output_path, integer_keys=True).rows.toDF("t", "key_no")


def append_trace_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the block trace into a stored IRR table in three incremental batches."""
    table = IrrTable(spark, _create_output_path(spark))
    for increment in split_by_range(read_block_trace(spark, sf_dir), F.col("t"), 3):
        table.append(increment)
    return rename_key_columns(table.read())


def merge_access_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge two batches of access lists into a stored index with one list per key."""
    index = AccessIndex(spark, _create_output_path(spark))
    for batch in split_by_range(
        read_table(spark, sf_dir, "list_lines"), F.col("line_id"), 2
    ):
        index.merge(batch)
    return index.read().withColumnRenamed("key", "trace_key")


def _create_output_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/output"


def _write_raw_trace_files(spark: SparkSession, sf_dir: str) -> str:
    path = f"{create_scratch_dir(spark)}/trace"
    stage_segments(read_table(spark, sf_dir, "trace_segments"), path)
    return path


def _write_record_files(spark: SparkSession, sf_dir: str, name: str) -> str:
    path = f"{create_scratch_dir(spark)}/{name}"
    stage_records(read_table(spark, sf_dir, name), path)
    return path
