"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reusetrace.operators.trace import as_trace

_LINES = "line_id bigint, line_text string"

SCHEMAS = {
    "block_trace": "t bigint, block_id bigint",
    "range_requests": "request_id bigint, batch_id bigint, lo bigint, hi bigint",
    "trace_windows": "window_id bigint, lo bigint, hi bigint, pattern_label string",
    "trace_segments": "segment_id bigint, file_text string",
    "range_lines": _LINES,
    "numbered_lines": _LINES,
    "list_lines": _LINES,
    "cache_log": (
        "log_id bigint, accessed_at timestamp_ntz, received_at timestamp_ntz, tenant_id bigint, "
        "op_code string, entry_key string, size_bytes bigint"
    ),
    "cache_tenants": "tenant_id bigint, tenant_name string, quota_entries bigint",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_block_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid accesses in ``block_trace`` as a trace."""
    return as_trace(read_table(spark, data_dir, "block_trace"), "t", "block_id")
