"""Read files in each text layout as a typed DataFrame.

Invalid lines are written to the ``quarantine`` path. If it is not set, an invalid line raises
:class:`~reusetrace.sources.quarantine.RejectedRecordError`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import NumberedRows
from reusetrace.sources.files import resolve_read_path
from reusetrace.sources.layouts import (
    parse_lists,
    parse_numbered,
    parse_ranges,
    parse_raw,
)
from reusetrace.sources.lines import number_lines, read_lines
from reusetrace.sources.quarantine import quarantine_invalid_rows


def read_trace(
    spark: SparkSession,
    path: str,
    *,
    integer_keys: bool = False,
    quarantine: str | None = None
) -> NumberedRows:
    """Read raw traces as ``(t, key)``, numbering all lines, valid or not, in file name order."""
    parsed_df = parse_raw(read_lines(spark, path), integer_keys=integer_keys)
    # Numbering materializes every line, so keep the original text only for invalid ones.
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    numbered = number_lines(parsed_df.withColumn("line_text", rejected_text))
    valid_df = quarantine_invalid_rows(
        numbered.rows, "t", "line_text", quarantine=quarantine
    )
    return NumberedRows(
        valid_df.select("t", "key"), Chunks.dense(spark, numbered.count)
    )


def read_numbered_trace(
    spark: SparkSession, path: str, *, quarantine: str | None = None
) -> DataFrame:
    """Read ``t,key`` lines as ``(t, key)`` from plain files or a completed write attempt."""
    parsed_df = parse_numbered(read_lines(spark, resolve_read_path(spark, path)))
    return quarantine_invalid_rows(
        parsed_df, "file", "line_text", quarantine=quarantine
    ).select("t", "key")


def read_access_lists(
    spark: SparkSession, path: str, *, quarantine: str | None = None
) -> DataFrame:
    """Read lines containing a key and its access times as ``(line_id, key, times)``."""
    parsed_df = parse_lists(read_lines(spark, path))
    valid_df = quarantine_invalid_rows(
        parsed_df, "file", "line_text", quarantine=quarantine
    )
    return valid_df.select("line_id", "key", "times")


def read_ranges(
    spark: SparkSession,
    path: str,
    *,
    scattered: bool = False,
    quarantine: str | None = None
) -> DataFrame:
    """Read ranges in the plain or scattered layout as ``(line_id, lo, hi)``."""
    parsed_df = parse_ranges(read_lines(spark, path), [3 if scattered else 2])
    return quarantine_invalid_rows(
        parsed_df, "file", "line_text", quarantine=quarantine
    ).select("line_id", "lo", "hi")
