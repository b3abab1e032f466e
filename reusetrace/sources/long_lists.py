"""Read and write access list files whose lines may be too large for a single task.

A hot key's line is distributed across tasks by page on write and by byte span on read, so no row
has to hold an entire list.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reusetrace.functions.text import integer, join_with_trailing_space, tokens
from reusetrace.plans.ordered import ROW_BITS
from reusetrace.plans.scratch import materialize
from reusetrace.sources.byte_sink import write_bytes
from reusetrace.sources.joining import write_concatenated
from reusetrace.sources.layouts import parse_lists
from reusetrace.sources.lines import escape_bom
from reusetrace.sources.quarantine import quarantine_invalid_rows
from reusetrace.sources.raw_bytes import (
    BYTE_ORDER_MARK,
    CR,
    LF,
    split_into_byte_spans,
    list_files,
    open_with_size_check,
    split_lines,
)

SPAN_BYTES = 1 << 22

_LOOK_AHEAD = 1 << 12
_TOKEN_BORDER = re.compile(rb"\r\n|\s")
_FRAGMENTS = "file string, offset long, line binary, opens boolean, is_whole boolean"


def write_list_pages(
    pages_df: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Write materialized ``(key, page, times)`` pages as one line per key, sorted by key bytes."""
    pages_df = pages_df.withColumn("key", F.col("key").cast("string"))
    page = F.col("page")
    key_window = Window.partitionBy("key")
    continuations_df = (
        pages_df.select("key", page)
        .withColumn("continues", page > F.min(page).over(key_window))
        .withColumn("runs_on", page < F.max(page).over(key_window))
        .filter("continues OR runs_on")
    )
    prefix = F.when(F.col("continues"), "").otherwise(F.concat("key", F.lit("\t")))
    suffix = F.when(F.col("runs_on"), "").otherwise("\n")
    sorted_df = (
        pages_df.join(materialize(continuations_df), ["key", "page"], "left")
        .select(
            "key",
            page,
            F.concat(prefix, join_with_trailing_space(F.col("times")), suffix).alias(
                "text"
            ),
        )
        .repartitionByRange("key", page)
        .sortWithinPartitions("key", page)
        .withColumn("id", F.monotonically_increasing_id())
    )
    file_name = F.format_string("part-%05d.txt", F.shiftright("id", ROW_BITS)).alias(
        "name"
    )
    output_df = sorted_df.select(
        file_name, escape_bom(F.col("text"), F.col("id"), single_file).alias("data")
    )
    write_concatenated(
        pages_df.sparkSession,
        path,
        lambda staging_dir: write_bytes(output_df, staging_dir),
        single_file=single_file,
    )


def read_list_pieces(
    spark: SparkSession,
    path: str,
    *,
    span_bytes: int = SPAN_BYTES,
    quarantine: str | None = None,
) -> DataFrame:
    """Read access lists as ``(line_id, key, times, is_whole)``, one row per line and byte span.

    Files are split every ``span_bytes`` at the next token boundary, even mid-line. Each line is
    validated as a whole: if any fragment is invalid, all of the line's fragments are written to
    ``quarantine``, or an error is raised if that is not set.
    """
    raw_df = split_into_byte_spans(list_files(spark, path), span_bytes).mapInArrow(
        _read_fragments, _FRAGMENTS
    )
    fragments_df = materialize(
        raw_df.withColumns(
            {
                "line_text": F.col("line").cast("string"),
                "line_id": F.monotonically_increasing_id(),
            }
        ).drop("line")
    )
    whole_lines_df = parse_lists(fragments_df.filter("is_whole"))
    parsed_df = whole_lines_df.unionByName(
        _parse_line_fragments(fragments_df.filter("NOT is_whole"))
    )
    valid_df = quarantine_invalid_rows(
        parsed_df, "file", "offset", "line_text", quarantine=quarantine
    )
    return valid_df.select("line_id", "key", "times", "is_whole")


def _parse_line_fragments(fragments_df: DataFrame) -> DataFrame:
    """Parse fragments, deriving each line's ID, ``key`` and ``reason`` from small summary rows."""
    fields, offset = F.col("fields"), F.col("offset")
    tokenized_df = fragments_df.withColumn("fields", tokens(F.col("line_text")))
    remaining_fields = F.slice(fields, 2, F.size(fields))
    line_start_id = F.last(F.when(F.col("opens"), F.col("line_id")), ignorenulls=True)
    summary_df = tokenized_df.select(
        "file",
        offset,
        "opens",
        "line_id",
        F.size(fields).alias("size"),
        F.get(fields, 0).alias("first"),
        F.forall(remaining_fields, lambda field: integer(field).isNotNull()).alias(
            "good"
        ),
    ).withColumn(
        "line_id", line_start_id.over(Window.partitionBy("file").orderBy(offset))
    )

    line_window = Window.partitionBy("file", "line_id")
    nonempty_offset = F.when(F.col("size") > 0, offset)
    has_key = offset == F.min(nonempty_offset).over(line_window)
    n_fields = F.sum("size").over(line_window)
    is_first_valid = (
        F.col("has_key") | F.isnull("first") | integer(F.col("first")).isNotNull()
    )
    reason = (
        F.when(n_fields == 0, "blank")
        .when(n_fields == 1, "field_count")
        .when(
            ~F.bool_and(is_first_valid & F.col("good")).over(line_window), "not_integer"
        )
    )
    validation_df = summary_df.withColumn("has_key", has_key).select(
        "file",
        offset,
        "line_id",
        "has_key",
        F.min_by("first", nonempty_offset).over(line_window).alias("key"),
        reason.alias("reason"),
    )
    times = F.transform(
        F.slice(fields, 1 + F.col("has_key").cast("int"), F.size(fields)), integer
    )
    joined_df = tokenized_df.drop("line_id").join(
        materialize(validation_df), ["file", "offset"]
    )
    return joined_df.withColumn("times", times).drop("fields", "has_key")


def _read_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, file_size, *span in zip(*batch.to_pydict().values()):
            with open_with_size_check(uri, file_size) as file:
                start, end = (
                    _find_next_token_boundary(file, offset) for offset in span
                )
                at_line_start = start == 0 or file.read_at(1, start - 1)[0] in (LF, CR)
                data = file.read_at(end - start, start)
            if data := data if start else data.removeprefix(BYTE_ORDER_MARK):
                lines, line_offsets = split_lines(data)
                starts_line, ends_line = np.ones((2, len(lines)), bool)
                starts_line[0], ends_line[-1] = at_line_start, end == file_size or data[
                    -1
                ] in (LF, CR)
                columns = {
                    "file": pa.repeat(uri, len(lines)),
                    "offset": line_offsets[:-1] + start,
                }
                flags = {"opens": starts_line, "is_whole": starts_line & ends_line}
                yield pa.record_batch({**columns, "line": lines, **flags})


def _find_next_token_boundary(file: pa.NativeFile, offset: int) -> int:
    """Return the first position from ``offset`` that follows whitespace, never splitting a CRLF."""
    while 0 < offset < file.size():
        buffer = file.read_at(_LOOK_AHEAD + 1, offset - 1)
        delimiter = _TOKEN_BORDER.search(buffer)
        if delimiter and delimiter.start() < _LOOK_AHEAD:
            return offset - 1 + delimiter.end()
        offset += _LOOK_AHEAD
    return min(offset, file.size())
