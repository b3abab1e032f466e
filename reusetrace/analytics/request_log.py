"""Reuse metrics for a full request log, by bytes, wall-clock time and operation type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.analytics.distribution import (
    cumulative_irr,
    irr_mean_expr,
    irr_percentile_expr,
)
from reusetrace.functions.aggregates import aggregate_per_setting
from reusetrace.functions.clock import SECOND_US
from reusetrace.operators.irr import reuse_distances
from reusetrace.operators.log import build_log_trace, with_time_to_next_access
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import renumber, with_preceding_max, with_running_totals
from reusetrace.plans.scratch import materialize


def _size_bytes_expr() -> Column:
    return F.greatest("size_bytes", F.lit(0)).alias("size")


def _is_operation(name: str) -> Column:
    return F.col("op_code").rlike(rf"(?i)\A *{name} *\z")


def byte_weighted_irr(log: DataFrame) -> DataFrame:
    """Return ``(log_id, next_log_id, irr, irr_bytes)`` for each reuse.

    Each intervening key is weighted by the size of its last access in the reuse interval. Unknown
    sizes count as zero.
    """
    accesses = reuse_distances(*build_log_trace(log, _size_bytes_expr()), weight="size")
    return accesses.filter(F.col("irr").isNotNull()).selectExpr(
        "prev_log_id AS log_id",
        "log_id AS next_log_id",
        "irr",
        "weighted_irr AS irr_bytes",
    )


def byte_miss_ratio_curve(log: DataFrame) -> DataFrame:
    """Return miss counts and missed bytes at each ``cache_bytes`` value where they change.

    An access is a hit if its key and all keys accessed since that key's previous access fit in the
    cache together, each at its latest size.
    """
    rows, chunks = build_log_trace(log, _size_bytes_expr())
    required_bytes = (F.col("weighted_irr") + F.col("prev_size")).alias("cache_bytes")
    groups = reuse_distances(rows.drop("log_id"), chunks, weight="size").groupBy(
        required_bytes
    )
    histogram = materialize(
        groups.agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    )
    total_bytes = F.lit(histogram.agg(F.sum("size")).first()[0] or 0)
    steps = histogram.dropna()
    totals = {"hits": F.col("n"), "hit_bytes": F.col("size")}
    curve = with_running_totals(
        steps, Chunks.of(steps, "cache_bytes"), totals, time="cache_bytes"
    )
    misses = chunks.rows - F.col("hits")
    missed_bytes = total_bytes - F.col("hit_bytes")
    return curve.select(
        "cache_bytes",
        "hits",
        misses.alias("misses"),
        (misses / chunks.rows).alias("miss_ratio"),
        missed_bytes.alias("missed_bytes"),
        F.try_divide(missed_bytes, total_bytes).alias("byte_miss_ratio"),
    )


def write_back_traffic(log: DataFrame, cache_sizes: Sequence[int]) -> DataFrame:
    """Return absorbed writes, write-backs, final dirty entries and bytes written per cache size.

    A dirty key is evicted if its LRU stack depth reaches ``cache_size`` before its next write or
    the end of the log, so each write only needs the maximum irr over that interval. The end of the
    log is treated as one more read of every key at its final stack depth.
    """
    is_write = _is_operation("set").eqNullSafe(True).alias("is_write")
    rows, chunks = build_log_trace(log, _size_bytes_expr(), is_write)
    distances = reuse_distances(rows.drop("log_id"), chunks)
    last_accesses = materialize(rows.groupBy("key").agg(F.max("t").alias("t")))
    ranked_keys, rank_chunks = renumber(last_accesses, chunks)
    final_reads = ranked_keys.selectExpr(
        f"{chunks.rows}", "key", f"{rank_chunks.last} - t", "false", "0"
    )
    events = materialize(
        distances.select("t", "key", "irr", "is_write", "size").union(final_reads)
    )
    write = F.when(F.col("is_write"), F.struct("t", "size"))
    write_outcomes = (
        with_preceding_max(events, chunks, "write", write, by=["key"])
        .filter(F.isnotnull("write"))
        .groupBy("write")
        .agg(F.max("irr").alias("depth"), F.bool_or("is_write").alias("is_rewritten"))
    )
    depth = F.col("depth")
    is_rewritten = F.col("is_rewritten")
    metrics = aggregate_per_setting(
        "cache_size",
        cache_sizes,
        absorbed_writes=lambda size: F.count_if((depth < size) & is_rewritten),
        write_backs=lambda size: F.count_if(depth >= size),
        dirty_at_end=lambda size: F.count_if((depth < size) & ~is_rewritten),
        written_bytes=lambda size: F.zeroifnull(
            F.sum(F.when(depth >= size, F.col("write.size")))
        ),
    )
    return write_outcomes.agg(metrics.alias("sizes")).select(F.inline("sizes"))


def ttl_hit_curve(log: DataFrame, ttl_seconds: Sequence[int]) -> DataFrame:
    """Return hits and cache occupancy (``entry_seconds``) per TTL, which resets on each access."""
    idle_us = F.col("wait_us")
    metrics = aggregate_per_setting(
        "ttl_seconds",
        ttl_seconds,
        hits=lambda ttl: F.count_if(idle_us <= ttl * SECOND_US),
        held_us=lambda ttl: F.sum(
            F.least(idle_us, F.lit(ttl * SECOND_US)).cast("double")
        ),
    )
    totals = with_time_to_next_access(log).agg(
        F.count("*").alias("n"), metrics.alias("settings")
    )
    return (
        totals.filter("n > 0")
        .select("n", F.inline("settings"))
        .select(
            "ttl_seconds",
            "hits",
            (F.col("hits") / F.col("n")).alias("hit_ratio"),
            (F.col("held_us") / SECOND_US).alias("entry_seconds"),
        )
    )


def read_write_reuse(log: DataFrame) -> DataFrame:
    """Return the count, median, 90th percentile and mean of irr by earlier and later operation."""
    is_set = _is_operation("set")
    is_get = _is_operation("get")
    is_write = F.when(is_set | is_get, is_set)

    def op_name_expr(flag_col: str) -> Column:
        return (
            F.when(F.col(flag_col), "set")
            .when(~F.col(flag_col), "get")
            .otherwise("other")
        )

    rows, chunks = build_log_trace(log, is_write.alias("is_write"))
    accesses = reuse_distances(rows.drop("log_id"), chunks)
    return (
        cumulative_irr(accesses, chunks.rows, by=["prev_is_write", "is_write"])
        .groupBy(
            op_name_expr("prev_is_write").alias("earlier_op"),
            op_name_expr("is_write").alias("later_op"),
        )
        .agg(
            F.sum("n").alias("n_reuses"),
            irr_percentile_expr(50).alias("median_irr"),
            irr_percentile_expr(90).alias("p90_irr"),
            irr_mean_expr().alias("mean_irr"),
        )
    )
