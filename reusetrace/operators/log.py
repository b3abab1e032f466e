"""Build traces from a timestamped request log with at-least-once delivery.

A log has ``log_id``, ``accessed_at``, ``received_at``, ``tenant_id``, ``op_code``, ``entry_key``
and ``size_bytes``. Rows with the same ``log_id`` are duplicates. Accesses are ordered by
``accessed_at`` and then by ``log_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.clock import HOUR_US, MINUTE_US, micros
from reusetrace.functions.numeric import floor_div
from reusetrace.operators.irr import reuse_distances
from reusetrace.operators.trace import sequence_trace
from reusetrace.plans.chunks import CHUNK
from reusetrace.plans.ordered import (
    NumberedRows,
    number_rows,
    with_adjacent,
    with_running_totals,
)
from reusetrace.plans.skew import salted_join

LOG_ORDER = ("accessed_at", "log_id")
LATE_THRESHOLD_US = HOUR_US


def invalid_reason() -> Column:
    """Return the reason a log row is not a valid access, or null if it is valid."""
    is_key_missing = F.col("entry_key").isNull() | (F.col("entry_key") == "")
    return F.when(F.col("accessed_at").isNull(), "no_time").when(
        is_key_missing, "no_key"
    )


def is_access() -> Column:
    return F.col("accessed_at").isNotNull() & (F.col("entry_key") != "")


def is_late() -> Column:
    """Return true for rows that reached the collector more than an hour after the access."""
    return (
        micros(F.col("received_at")) - micros(F.col("accessed_at")) > LATE_THRESHOLD_US
    )


def filter_known_tenants(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``tenant_id``."""
    return log.filter(F.col("tenant_id").isNotNull())


def extract_accesses(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated accesses: ``(accessed_at, log_id, entry_key)`` and the given columns."""
    return log.filter(is_access()).select(*LOG_ORDER, "entry_key", *columns).distinct()


def build_log_trace(log: DataFrame, *columns: str | Column) -> NumberedRows:
    """Build a single trace from the whole log, keeping ``log_id`` and the given columns."""
    rows, chunks = sequence_trace(
        extract_accesses(log, *columns), LOG_ORDER, "entry_key"
    )
    return NumberedRows(rows.drop("accessed_at"), chunks)


def sequence_log(log: DataFrame) -> DataFrame:
    """Return global and per-tenant positions as ``(log_id, t, tenant_id, tenant_t, entry_key)``."""
    rows, chunks = build_log_trace(log, "tenant_id")
    running_counts = with_running_totals(
        rows, chunks, {"seen": F.lit(1)}, by=["tenant_id"]
    )
    tenant_t = F.when(F.col("tenant_id").isNotNull(), F.col("seen") - 1)
    return running_counts.select(
        "log_id",
        "t",
        "tenant_id",
        tenant_t.alias("tenant_t"),
        F.col("key").alias("entry_key"),
    )


def build_tenant_traces(accesses: DataFrame) -> NumberedRows:
    """Concatenate the traces of all tenants, prefixing each key with its tenant ID.

    Reuses never cross tenant boundaries, so one pass measures all tenants, and a large tenant is
    split across chunks like any other part of the trace. A null ID is treated as its own tenant.
    """
    rows, chunks = number_rows(accesses, ["tenant_id", *LOG_ORDER])
    tenant_prefix = F.coalesce(F.col("tenant_id").cast("string"), F.lit(""))
    keyed = rows.withColumn("key", F.concat(tenant_prefix, F.lit(":"), "entry_key"))
    return NumberedRows(keyed.drop("entry_key"), chunks)


def tenant_irr(log: DataFrame) -> DataFrame:
    """Return ``(log_id, tenant_id, entry_key, lo, hi, irr)`` per reuse in each tenant's trace."""
    rows, chunks = build_tenant_traces(
        extract_accesses(filter_known_tenants(log), "tenant_id")
    )
    tenant_offsets = rows.groupBy("tenant_id").agg(F.min("t").alias("start"))
    rows_with_offsets = salted_join(
        rows.drop("accessed_at"), tenant_offsets, "tenant_id"
    )
    return (
        reuse_distances(rows_with_offsets, chunks)
        .filter(F.col("irr").isNotNull())
        .selectExpr(
            "prev_log_id AS log_id",
            "tenant_id",
            "substr(key, instr(key, ':') + 1) AS entry_key",
            "prev_t - start AS lo",
            "t - start AS hi",
            "irr",
        )
    )


def with_time_to_next_access(log: DataFrame, *by: str) -> DataFrame:
    """Return ``wait_us`` per access: the time until its key's next access, or null if none."""
    accessed_at_us = micros(F.col("accessed_at"))
    key_cols = ["entry_key", *by]
    # Partition by minute to split hot keys. For a key's tied timestamps, all but one wait is 0.
    bucketed = extract_accesses(log, *by).withColumns(
        {"t": accessed_at_us, CHUNK: floor_div(accessed_at_us, MINUTE_US)}
    )
    timestamp_counts = (
        bucketed.repartition(*key_cols, CHUNK).groupBy(*key_cols, CHUNK, "t").count()
    )
    paired = with_adjacent(timestamp_counts, None, "next", by=key_cols)
    waits_expr = "array_append(array_repeat(0L, int(count - 1)), next_t - t)"
    return paired.selectExpr(*by, f"explode({waits_expr}) AS wait_us")
