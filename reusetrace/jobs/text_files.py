"""File-based jobs that convert a raw trace to access lists, ranges and IRR.

    raw trace --access_lists--> lists --list_ranges--> ranges --range_irr--> irr
        |                                                |  scatter_ranges ^
        +-------------------raw_trace_irr--> irr         +--> scattered ---+

Every job fails if its output path already exists. Output is globally sorted across part files, or
written to one file with ``single_file``. Invalid records go to ``<output>.quarantine``; with
``strict``, the first invalid record fails the job before any output is written.
"""

import warnings
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reusetrace.indexes.line_index import LineIndex
from reusetrace.jobs.range_requests import answer_irr
from reusetrace.operators.irr import irr_of_reuse_ranges
from reusetrace.operators.ranges import range_bounds, scatter_ranges
from reusetrace.operators.reuse import (
    ListTooLongError,
    concat_pages,
    build_list_pages,
    paged_access_lists,
    ranges_from_lists,
    ranges_from_pieces,
    reuse_ranges,
)
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import NumberedRows
from reusetrace.plans.scratch import materialize, scratch_scope
from reusetrace.sources import layouts
from reusetrace.sources.files import (
    get_sibling_path,
    init_work_folder,
    get_next_attempt_path,
    require_path_absent,
    write_once,
)
from reusetrace.sources.layouts import read_text_output, write_text
from reusetrace.sources.long_lists import read_list_pieces, write_list_pages
from reusetrace.sources.quarantine import quarantine_path
from reusetrace.sources.readers import (
    read_access_lists,
    read_numbered_trace,
    read_ranges,
    read_trace,
)

# Maximum size in bytes of an access list written by a single task.
_STREAM_ABOVE = 1 << 25


@scratch_scope()
def materialize_trace(
    spark: SparkSession,
    trace_path: str,
    output_path: str,
    *,
    reuse: bool = False,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Number the rows of a raw trace and write them as ``t,key`` lines.

    Returns the stored trace, which is only committed to its path once complete. With ``reuse``,
    existing complete output is read as is. If the path holds incomplete output, this warns and
    writes to ``<output>.retry-N``, which the library's readers resolve automatically. Each line
    includes its access time, so the output is only sorted when writing a single file.
    """
    if not reuse:
        require_path_absent(spark, output_path)

    def write_trace(folder: str) -> None:
        quarantine = quarantine_path(output_path, "trace_lines", strict)
        layout = layouts.NUMBERED if single_file else layouts.NUMBERED.unsorted()
        trace = read_trace(spark, trace_path, quarantine=quarantine)
        write_text(trace.rows, folder, layout, single_file=single_file)

    folder = write_once(spark, output_path, write_trace)
    if folder != output_path:
        warnings.warn(
            f"{output_path} is unfinished; the trace is stored in {folder}",
            stacklevel=2,
        )
    return read_text_output(spark, folder, layouts.NUMBERED)


def write_access_lists(
    spark: SparkSession,
    trace_path: str,
    output_path: str,
    *,
    numbered_path: str | None = None,
    reuse: bool = False,
    paged: bool = False,
    streamed: bool = False,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write the list of access times for each key in a raw trace.

    The numbered trace is saved to ``numbered_path`` (default ``<output>.numbered``). Later runs
    recompute it unless ``reuse`` is set. ``paged`` splits long lists across multiple lines, for
    readers that cannot handle a hot key's access times on one line. ``streamed`` writes each line
    page by page from multiple tasks, and is enabled automatically if any line exceeds 32 MB.
    """
    require_path_absent(spark, output_path)
    staging_path = numbered_path or get_sibling_path(output_path, "numbered")
    if not reuse:
        staging_path = get_next_attempt_path(spark, staging_path)
    trace = materialize_trace(
        spark, trace_path, staging_path, reuse=reuse, strict=strict
    )
    if paged:
        layout = layouts.LISTS.then_by("page")
        write_text(
            paged_access_lists(trace), output_path, layout, single_file=single_file
        )
    else:
        _write_whole_lists(trace, output_path, single_file, streamed)


def write_numbered_lists(
    spark: SparkSession,
    numbered_path: str,
    output_path: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write the list of access times for each key in externally numbered ``t,key`` files.

    The input is not deduplicated, so duplicate lines produce duplicate access times.
    """
    require_path_absent(spark, output_path)
    quarantine = quarantine_path(output_path, "numbered_lines", strict)
    trace = read_numbered_trace(spark, numbered_path, quarantine=quarantine)
    _write_whole_lists(trace, output_path, single_file)


@scratch_scope()
def _write_whole_lists(
    trace: DataFrame, output_path: str, single_file: bool, streamed: bool = False
) -> None:
    """Stage the access lists as pages in ``<output>.pages``, then write one line per key."""
    pages = build_list_pages(trace, repeats=True)
    folder = get_next_attempt_path(
        trace.sparkSession, get_sibling_path(output_path, "pages")
    )
    pages.write.parquet(folder)
    staged_df = trace.sparkSession.read.schema(pages.schema).parquet(folder)
    try:
        lists = (
            None
            if streamed
            else concat_pages(staged_df, ordered=True, max_bytes=_STREAM_ABOVE)
        )
    except ListTooLongError:
        lists = None
    if lists is None:
        write_list_pages(staged_df, output_path, single_file=single_file)
    else:
        write_text(
            lists, output_path, layouts.LISTS.unsorted(), single_file=single_file
        )


@scratch_scope()
def write_list_ranges(
    spark: SparkSession,
    lists_path: str,
    output_path: str,
    *,
    span_bytes: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write the ranges between consecutive access times in each access list.

    With ``span_bytes``, files are read in splits of that size, so a line too long for one task is
    processed by several.
    """
    require_path_absent(spark, output_path)
    quarantine = quarantine_path(output_path, "list_lines", strict)
    if span_bytes:
        pieces = read_list_pieces(
            spark, lists_path, span_bytes=span_bytes, quarantine=quarantine
        )
        ranges = ranges_from_pieces(pieces)
    else:
        ranges = ranges_from_lists(
            read_access_lists(spark, lists_path, quarantine=quarantine)
        )
    write_text(
        ranges, output_path, layouts.RANGES.then_by("line_id"), single_file=single_file
    )


def write_scattered_ranges(
    spark: SparkSession,
    ranges_path: str,
    output_path: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Reorder ranges deterministically by a checksum of their start time."""
    require_path_absent(spark, output_path)
    quarantine = quarantine_path(output_path, "range_lines", strict)
    ranges = scatter_ranges(read_ranges(spark, ranges_path, quarantine=quarantine))
    write_text(
        ranges,
        output_path,
        layouts.SCATTERED.then_by("line_id"),
        single_file=single_file,
    )


@scratch_scope()
def write_range_irr(
    spark: SparkSession,
    ranges_path: str,
    output_path: str,
    trace_path: str,
    *,
    scattered: bool = False,
    text_keys: bool = False,
    index_path: str | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Compute and write the IRR of the given ranges over a raw trace.

    Both endpoints of a range must have the same key. If several ranges share a start, only the
    shortest is evaluated. Keys are parsed as integers, so 07 equals 7. With ``text_keys`` they are
    compared as exact strings, as in access lists; use this for ranges derived from those lists.

    With ``index_path``, only the lines from the earliest range start to the latest range end are
    read and validated. The first run builds a line index there; later runs add new files to it.
    """
    require_path_absent(spark, output_path)
    bad_lines_path, bad_records_path, bad_ranges_path = (
        quarantine_path(output_path, kind, strict)
        for kind in ("trace_lines", "range_lines", "ranges")
    )
    options = {"integer_keys": not text_keys, "quarantine": bad_lines_path}
    full_trace = None if index_path else read_trace(spark, trace_path, **options)
    ranges = read_ranges(
        spark, ranges_path, scattered=scattered, quarantine=bad_records_path
    )
    ranges = materialize(ranges)
    trace, chunks = full_trace or _read_span(ranges, trace_path, index_path, **options)
    irr = answer_irr(ranges, trace, chunks, quarantine=bad_ranges_path)
    write_text(materialize(irr), output_path, layouts.IRR, single_file=single_file)


def _read_span(
    ranges: DataFrame, trace_path: str, index_path: str, **options
) -> NumberedRows:
    index = LineIndex.catch_up(ranges.sparkSession, trace_path, index_path)
    n_ranges, *span = range_bounds(ranges).first()
    lo, hi = span if n_ranges else (0, -1)
    trace_df = materialize(index.read_trace(lo, hi, **options))
    return NumberedRows(trace_df, Chunks.of(trace_df))


@scratch_scope()
def write_raw_trace_irr(
    spark: SparkSession,
    trace_path: str,
    work_path: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> str:
    """Compute the IRR of every reuse in a raw trace, checkpointing each stage for restarts.

    Writes the tables ``trace (t, key)`` and ``ranges (lo, hi)`` and the text output ``irr`` to the
    work folder, and returns the path of ``irr``. Completed stages are never rerun, so a work folder
    previously used with different input files or options is rejected.
    """
    init_work_folder(
        spark, work_path, trace_path, strict=strict, single_file=single_file
    )

    def write_trace(folder: str) -> None:
        quarantine = quarantine_path(f"{work_path}/trace", "trace_lines", strict)
        read_trace(spark, trace_path, quarantine=quarantine).rows.write.parquet(folder)

    @cache
    def get_trace() -> NumberedRows:
        stage_path = write_once(spark, f"{work_path}/trace", write_trace)
        trace_df = spark.read.schema("t bigint, key string").parquet(stage_path)
        return NumberedRows(trace_df, Chunks.of(trace_df))

    def write_ranges(folder: str) -> None:
        reuse_ranges(*get_trace()).drop("key").write.parquet(folder)

    def write_irr(folder: str) -> None:
        stage_path = write_once(spark, f"{work_path}/ranges", write_ranges)
        ranges = spark.read.schema("lo bigint, hi bigint").parquet(stage_path)
        irr = get_trace().chunks.sort(
            irr_of_reuse_ranges(ranges, *get_trace()).drop("hi"), "lo"
        )
        write_text(irr, folder, layouts.IRR.unsorted(), single_file=single_file)

    return write_once(spark, f"{work_path}/irr", write_irr)
