"""Ingest and audit text records delivered as individual ``(line_id, line_text)`` rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.functions.text import integer
from reusetrace.operators.reuse import trace_from_lists
from reusetrace.sources.files import require_path_absent
from reusetrace.sources.layouts import parse_lists, parse_numbered, parse_ranges
from reusetrace.sources.quarantine import (
    filter_valid,
    quarantine_path,
    filter_rejected,
    quarantine_invalid_rows,
)

TRACE_SCHEMA = "t bigint, trace_key string, n_lines bigint, conflicting boolean"
RANGES_SCHEMA = "line_id bigint, tag bigint, lo bigint, hi bigint"


def import_trace(
    records: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Deduplicate ``t,key`` records by time, write them as a table, and return the table.

    Keeps the record with the lowest ``line_id``; ``conflicting`` flags times with differing keys.
    """
    require_path_absent(records.sparkSession, output_path)
    bad_lines_path = quarantine_path(output_path, "numbered_lines", strict)
    valid_records = quarantine_invalid_rows(
        parse_numbered(records), "line_id", "line_text", quarantine=bad_lines_path
    )
    trace = valid_records.groupBy("t").agg(
        F.min_by("key", "line_id").alias("trace_key"),
        F.count("*").alias("n_lines"),
        (F.min("key") != F.max("key")).alias("conflicting"),
    )
    return _store(trace, output_path, TRACE_SCHEMA)


def import_ranges(
    records: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Write plain or scattered range records as a table, and return the table."""
    require_path_absent(records.sparkSession, output_path)
    bad_lines_path = quarantine_path(output_path, "range_lines", strict)
    valid_records = quarantine_invalid_rows(
        parse_ranges(records, [2, 3]), "line_id", "line_text", quarantine=bad_lines_path
    )
    return _store(
        valid_records.select("line_id", "tag", "lo", "hi"), output_path, RANGES_SCHEMA
    )


def _store(df: DataFrame, path: str, schema: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def malformed_records(
    numbered: DataFrame, lists: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return ``(layout, line_id, reason, line_text)`` for records that would fail a strict run."""
    parsed_by_layout = {
        "numbered": parse_numbered(numbered),
        "list": parse_lists(lists),
        "range": parse_ranges(ranges),
    }
    rejected_dfs = (
        filter_rejected(records, "line_id", "line_text").withColumn(
            "layout", F.lit(layout)
        )
        for layout, records in parsed_by_layout.items()
    )
    return reduce(DataFrame.union, rejected_dfs).select(
        "layout", "line_id", "reason", "line_text"
    )


def rebuild_trace(records: DataFrame) -> DataFrame:
    """Reconstruct the trace as ``(t, key, n_keys)`` from the valid list records."""
    return trace_from_lists(filter_valid(parse_lists(records)))


def spelling_conflicts(lines: DataFrame) -> DataFrame:
    """Return ``(spelling, key_value, n_lines, first_t)`` for integers with multiple text forms.

    These keys yield different IRRs depending on whether they are parsed as text or as integers.
    ``lines`` has columns ``(t, line_text)``. Text forms differ only in sign and padding, so there
    are few per integer.
    """
    spellings = (
        lines.groupBy(F.col("line_text").alias("spelling"))
        .agg(F.count("*").alias("n_lines"), F.min("t").alias("first_t"))
        .select(
            "spelling",
            integer(F.col("spelling")).alias("key_value"),
            "n_lines",
            "first_t",
        )
        .filter(F.col("key_value").isNotNull())
    )
    n_spellings = F.count("*").over(Window.partitionBy("key_value"))
    return spellings.withColumn("n", n_spellings).filter("n > 1").drop("n")
