"""Handle invalid records by quarantining them or failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.sources.files import get_sibling_path, get_next_attempt_path


class RejectedRecordError(ValueError):
    """Raised when an invalid record is found in strict mode."""


def quarantine_path(
    output_path: str, record_type: str, strict: bool = False
) -> str | None:
    """Return a job's quarantine path for a record type, or ``None`` in strict mode."""
    return (
        None
        if strict
        else f"{get_sibling_path(output_path, 'quarantine')}/{record_type}"
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``reason`` and the given columns for rejected rows."""
    return df.filter(F.col("reason").isNotNull()).select("reason", *columns)


def quarantine_invalid_rows(
    df: DataFrame, *columns: str, quarantine: str | None
) -> DataFrame:
    """Quarantine the rejected rows and return the valid ones.

    Rejected rows are written to ``quarantine`` as Parquet, with the given columns. If the path is
    ``None`` (strict mode), the job fails with a sample rejected row. No record is dropped silently.
    """
    rejected_df = filter_rejected(df, *columns)
    if quarantine is not None:
        rejected_df.write.parquet(get_next_attempt_path(df.sparkSession, quarantine))
    elif (sample_row := rejected_df.first()) is not None:
        details = ", ".join(f"{name}={sample_row[name]!r}" for name in columns)
        raise RejectedRecordError(f"{sample_row.reason}: {details}")
    return filter_valid(df)
