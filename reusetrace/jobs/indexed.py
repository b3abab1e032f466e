"""Jobs that build trace indexes and run batch queries against them.

Every job fails if its output path already exists. Rejected records are written to
``<output>.quarantine``; with ``strict``, the first one fails the job before any output is written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.indexes.key_counts import KeyCountIndex
from reusetrace.indexes.line_index import LineIndex
from reusetrace.indexes.range_index import RangeIndex
from reusetrace.operators.ranges import (
    invalid_reason,
    malformed_range_reason,
    filter_well_formed_ranges,
)
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.scratch import materialize, scratch_scope
from reusetrace.sources import layouts
from reusetrace.sources.files import (
    find_completed_attempt,
    require_path_absent,
    write_once,
)
from reusetrace.sources.quarantine import quarantine_path, quarantine_invalid_rows
from reusetrace.sources.readers import read_ranges


def answer_ranges(
    requests: DataFrame, index_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write and return endpoint keys, distinct count and IRR for each ``(lo, hi, ...)`` request."""
    index = RangeIndex(requests.sparkSession, index_path)

    def query_ranges() -> DataFrame:
        return index.answer(_filter_valid_requests(requests, output_path, strict))

    return _store(requests, output_path, query_ranges)


def count_range_keys(
    requests: DataFrame,
    index_path: str,
    output_path: str,
    *,
    min_share: float = 0,
    strict: bool = False,
) -> DataFrame:
    """Write and return counts of keys that meet the ``min_share`` of a request's accesses."""
    index = KeyCountIndex(requests.sparkSession, index_path)

    def count_keys() -> DataFrame:
        return index.key_counts(
            _filter_valid_requests(requests, output_path, strict), min_share
        )

    return _store(requests, output_path, count_keys)


def locate_line_ranges(
    records: DataFrame, index_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write and return the raw file locations of the ranges in ``(line_id, line_text)`` records."""
    index = LineIndex(records.sparkSession, index_path)

    def locate() -> DataFrame:
        bad_lines_path = quarantine_path(output_path, "range_lines", strict)
        parsed = quarantine_invalid_rows(
            layouts.parse_ranges(records),
            "line_id",
            "line_text",
            quarantine=bad_lines_path,
        )
        ranges = materialize(parsed.select("line_id", "lo", "hi"))
        return index.locate(
            ranges, quarantine=quarantine_path(output_path, "ranges", strict)
        )

    return _store(records, output_path, locate)


def write_trace_slice(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    *,
    lo: int | None = None,
    hi: int | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write a slice of an indexed raw trace as 't,key', reading only the files that contain it."""
    require_path_absent(spark, output_path)
    index = LineIndex(spark, index_path)
    bad_lines_path = quarantine_path(output_path, "trace_lines", strict)
    trace = index.read_trace(
        lo or 0, index.n_lines if hi is None else hi, quarantine=bad_lines_path
    )
    layouts.write_text(trace, output_path, layouts.NUMBERED, single_file=single_file)


@scratch_scope()
def index_raw_trace(
    spark: SparkSession,
    trace_path: str,
    index_path: str,
    *,
    text_keys: bool = False,
    strict: bool = False,
) -> None:
    """Index raw trace files for range IRR queries, or add new files to an existing index.

    Writes a line index, ``lines``, and a range index, ``ranges``, under ``index_path``. Only new
    files are read, and their names must sort after those already indexed. Rerun the job to resume
    after an interruption. Keys are parsed as integers (07 equals 7) unless ``text_keys`` is set, in
    which case they are compared as exact text. All runs must use the same setting.
    """
    line_index = LineIndex.catch_up(spark, trace_path, f"{index_path}/lines")
    range_index_path = _range_index_path(index_path)
    start_line = (
        RangeIndex(spark, range_index_path).chunks.rows
        if find_completed_attempt(spark, range_index_path)
        else 0
    )
    if start_line and start_line == line_index.n_lines:
        return
    bad_lines_path = quarantine_path(
        index_path, f"trace_lines-from-{start_line}", strict
    )
    trace = line_index.read_trace(
        start_line,
        line_index.n_lines,
        integer_keys=not text_keys,
        quarantine=bad_lines_path,
    )
    RangeIndex.catch_up(
        materialize(trace),
        range_index_path,
        Chunks.dense(spark, line_index.n_lines - start_line, start_line),
    )


@scratch_scope()
def write_indexed_range_irr(
    spark: SparkSession,
    ranges_path: str,
    index_path: str,
    output_path: str,
    *,
    scattered: bool = False,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write the IRR of ranges over an indexed raw trace. The raw files are not required.

    A valid range has the same key at both endpoints. Only the shortest one per start is kept.
    """
    require_path_absent(spark, output_path)
    index = RangeIndex(spark, _range_index_path(index_path))
    bad_lines_path, bad_ranges_path = (
        quarantine_path(output_path, kind, strict) for kind in ("range_lines", "ranges")
    )
    ranges = read_ranges(
        spark, ranges_path, scattered=scattered, quarantine=bad_lines_path
    )
    ranges = materialize(ranges)
    malformed = ranges.filter(malformed_range_reason().isNotNull())
    results = index.answer(filter_well_formed_ranges(ranges)).unionByName(
        malformed, allowMissingColumns=True
    )
    validated = materialize(
        results.select(*ranges.columns, "irr", invalid_reason().alias("reason"))
    )
    valid_ranges = quarantine_invalid_rows(
        validated, *ranges.columns, quarantine=bad_ranges_path
    )
    shortest = valid_ranges.groupBy("lo").agg(F.min_by("irr", "hi").alias("irr"))
    layouts.write_text(shortest, output_path, layouts.IRR, single_file=single_file)


def _range_index_path(index_path: str) -> str:
    return f"{index_path}/ranges"


def _filter_valid_requests(
    requests: DataFrame, output_path: str, strict: bool
) -> DataFrame:
    validated = requests.withColumn("reason", malformed_range_reason())
    bad_ranges_path = quarantine_path(output_path, "ranges", strict)
    return quarantine_invalid_rows(
        validated, *requests.columns, quarantine=bad_ranges_path
    )


def _store(
    requests: DataFrame, output_path: str, run_query: Callable[[], DataFrame]
) -> DataFrame:
    spark = requests.sparkSession
    require_path_absent(spark, output_path)
    with scratch_scope():
        results = run_query()
        folder = write_once(spark, output_path, results.write.parquet)
    return spark.read.schema(results.schema).parquet(folder)
