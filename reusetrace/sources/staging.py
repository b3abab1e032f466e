"""Stage archived tables as input files for the file-based and streaming jobs."""

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.sources.byte_sink import write_bytes
from reusetrace.sources.lines import write_lines

# Offset added to segment IDs in file names, because natural sort only handles unsigned numbers.
_ID_SHIFT = Decimal(1 << 63)


def choose_file_count(df: DataFrame) -> int:
    """Choose a file count that uses the cluster's full parallelism and limits file size."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def stage_segments(segments: DataFrame, path: str) -> None:
    """Write ``(segment_id, file_text)`` as raw trace files, preserving lines and their order."""
    text = F.col("file_text")
    # The writer appends LF to each segment. After a trailing CR, this forms a single CRLF ending.
    body = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    n_files = choose_file_count(segments)
    write_lines(segments.filter(text != ""), body, ["segment_id"], path, files=n_files)


def stage_segment_files(segments: DataFrame, path: str) -> None:
    """Write each ``(segment_id, file_text)`` verbatim to its own file, named to sort by ID."""
    unsigned_id = (F.col("segment_id") + F.lit(_ID_SHIFT)).cast("string")
    files_df = segments.select(
        F.format_string("segment-%s.txt", unsigned_id), "file_text"
    )
    write_bytes(files_df.toDF("name", "data"), path)


def parse_segment_id(file_path: Column) -> Column:
    """Extract ``segment_id`` from the name of a file written by :func:`stage_segment_files`."""
    unsigned_id = F.regexp_extract(file_path, r"segment-([0-9]+)\.txt$", 1).cast(
        "decimal(20)"
    )
    return (unsigned_id - F.lit(_ID_SHIFT)).cast("long")


def stage_records(records_df: DataFrame, path: str) -> None:
    """Write ``(line_id, line_text)`` as text files, one line per record.

    Embedded line breaks are replaced with spaces, which every layout treats as equivalent. Nulls
    are written as blank lines.
    """
    line = F.regexp_replace(F.coalesce("line_text", F.lit("")), r"[\r\n]", " ")
    write_lines(
        records_df, line, ["line_id"], path, files=choose_file_count(records_df)
    )


def split_by_range(df: DataFrame, range_col: Column, n_splits: int) -> list[DataFrame]:
    """Split a DataFrame into equal-width ranges of an integer column, in ascending order."""
    lower, upper = df.agg(F.min(range_col), F.max(range_col)).first()
    if lower is None:
        return []
    boundaries = sorted(
        {lower + (upper - lower + 1) * i // n_splits for i in range(n_splits + 1)}
    )
    return [
        df.filter(range_col.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
