"""Estimates from samples and mergeable sketches, for when exact analyses are too expensive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.analytics.popularity import key_counts
from reusetrace.functions.arrays import to_int64_array, coalesce_batches
from reusetrace.functions.dominance import count_contained
from reusetrace.functions.numeric import long_array
from reusetrace.operators.log import (
    is_access,
    filter_known_tenants,
    with_time_to_next_access,
)
from reusetrace.operators.trace import is_sampled
from reusetrace.plans.chunks import chunk_rows

# Expected sample count for a key at the reporting threshold. The probability of observing fewer
# than half this many occurrences is below 1e-13.
_EXPECTED_SAMPLE_OCCURRENCES = 256
# 2 ** 14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_BITS = 14


def estimate_miss_ratios(
    trace: DataFrame, cache_sizes: Sequence[int], *, sample_size: int = 20_000
) -> DataFrame:
    """Estimate ``(cache_size, miss_ratio)`` for an LRU cache from a sample of the accesses.

    Samples about ``sample_size`` accesses and computes exact reuse distances for those only. For
    any trace, the probability of an error above ``e`` at any size is below
    ``2 exp(-2 sample_size e**2)`` (Dvoretzky, Kiefer and Wolfowitz, 1956). At the default sample
    size, this is 5e-16 for ``e = 0.03``.
    """
    spark = trace.sparkSession
    rate = sample_size / max(trace.count(), sample_size)
    sample = trace.select("t", "key").filter(is_sampled(F.col("t"), rate)).toArrow()
    sizes = np.array(cache_sizes if len(sample) else [], np.int64)
    irr = []
    if len(sample):
        reuses = _find_previous_accesses(trace, sample)
        lo = to_int64_array(reuses, "lo")
        hi = to_int64_array(reuses, "hi")
        irr = np.zeros(len(reuses), np.int64)
        # A reuse shorter than the smallest cache hits at every size, so skip its distinct count.
        if (is_long := (hi - lo).view(np.uint64) > min(cache_sizes)).any():
            irr[is_long] = _count_distinct_in_ranges(trace, lo[is_long], hi[is_long])
    miss_ratios = 1 - np.sort(irr).searchsorted(sizes) / max(len(sample), 1)
    return spark.createDataFrame(
        pa.table({"cache_size": sizes, "miss_ratio": miss_ratios})
    )


def _assign_slots(trace: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Add ``slot``, the number of sorted ``boundaries`` at or before each access time."""

    def find_slots(times: pa.Array) -> pa.Array:
        return pa.array(boundaries.searchsorted(times.to_numpy(), "right"))

    return trace.withColumn("slot", F.arrow_udf(find_slots, "long")("t"))


def _find_previous_accesses(trace: DataFrame, sample: pa.Table) -> pa.Table:
    """Return the reuse ranges ``(lo, hi)`` that end at sampled accesses.

    Aggregating by slot reduces a hot key to about one row per sampled access.
    """
    sample_df = F.broadcast(trace.sparkSession.createDataFrame(sample))
    accesses = _assign_slots(
        trace.join(sample_df, "key", "semi"), np.sort(to_int64_array(sample, "t"))
    )
    slots = accesses.groupBy("key", "slot").agg(
        F.min("t").alias("t"), F.max("t").alias("last_t")
    )
    lo = F.lag("last_t").over(Window.partitionBy("key").orderBy("slot"))
    reuses = slots.select("t", lo).join(sample_df, "t", "semi").toDF("hi", "lo")
    return reuses.dropna().toArrow()


def _count_distinct_in_ranges(
    trace: DataFrame, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    """Count the distinct keys strictly inside each of a few ranges. The result is unordered.

    The range endpoints split time into slots, and only distinct ``(key, slot)`` pairs are shuffled.
    A range's count is the number of pairs in it, minus those whose key occurs earlier in the range.
    """
    boundaries = np.union1d(lo + 1, hi)
    batch_rows = chunk_rows(trace.sparkSession)
    first_slot = boundaries.searchsorted(lo + 1, "right")
    last_slot = boundaries.searchsorted(hi)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(first_slot), np.int64)
        for batch in coalesce_batches(batches, max(batch_rows, len(first_slot))):
            prev_slot = to_int64_array(batch, "earlier")
            slot = to_int64_array(batch, "slot")
            sorted_slots = np.sort(slot)
            counts += sorted_slots.searchsorted(
                last_slot, "right"
            ) - sorted_slots.searchsorted(first_slot)
            counts -= count_contained(
                prev_slot[prev_slot > 0], slot[prev_slot > 0], first_slot, last_slot
            )
        yield pa.record_batch({"range": np.arange(len(counts)), "keys": counts})

    prev_slot = (
        F.lag("slot", 1, 0)
        .over(Window.partitionBy("key").orderBy("slot"))
        .alias("earlier")
    )
    occurrences = (
        _assign_slots(trace, boundaries)
        .select("key", "slot")
        .distinct()
        .select("slot", prev_slot)
    )
    partial_counts = occurrences.mapInArrow(count_partition, "range long, keys long")
    return to_int64_array(
        partial_counts.groupBy("range").agg(F.sum("keys").alias("keys")).toArrow(),
        "keys",
    )


def heavy_keys(trace: DataFrame, min_share: float) -> DataFrame:
    """Return ``(key, count_estimate)`` for heavy hitters with at least ``min_share`` of accesses.

    Candidates are selected from a fixed-size sample, and only those are counted in the full trace.
    """
    n_accesses = trace.count()
    threshold = min_share * n_accesses
    rate = min(1.0, _EXPECTED_SAMPLE_OCCURRENCES / max(threshold, 1))
    candidates = (
        key_counts(trace.filter(is_sampled(F.col("t"), rate)))
        .filter(F.col("n_accesses") >= rate * threshold / 2)
        .select("key")
    )
    # Each candidate covers at least about min_share / 2 of the sample, bounding the broadcast size.
    counts = key_counts(trace.join(F.broadcast(candidates), "key", "semi"))
    heavy_hitters = counts.filter(F.col("n_accesses") / n_accesses >= min_share)
    return heavy_hitters.withColumnRenamed("n_accesses", "count_estimate")


def reuse_time_percentiles(log: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate per-tenant percentiles of the wall-clock time between reuses.

    Returns ``(tenant_id, pct, n_gaps, gap_us)``, with a rank error of at most 0.1%.
    """
    quantiles = [percent / 100 for percent in percents]
    return (
        with_time_to_next_access(filter_known_tenants(log), "tenant_id")
        .filter(F.col("wait_us").isNotNull())
        .groupBy("tenant_id")
        .agg(
            long_array(percents).alias("pct"),
            F.count("*").alias("n_gaps"),
            F.percentile_approx("wait_us", quantiles, accuracy=1000).alias("gap_us"),
        )
        .select("tenant_id", "n_gaps", F.inline(F.arrays_zip("pct", "gap_us")))
        .select("tenant_id", "pct", "n_gaps", "gap_us")
    )


def store_daily_sketches(log: DataFrame, path: str) -> DataFrame:
    """Append HyperLogLog key sketches per tenant and day to a table, and return the full table.

    Sketch unions are idempotent and order-independent, so replayed or late-arriving data is safe.
    """
    day = F.col("accessed_at").cast("date").alias("access_day")
    grouped = filter_known_tenants(log).filter(is_access()).groupBy("tenant_id", day)
    grouped.agg(F.hll_sketch_agg("entry_key", _HLL_BITS).alias("sketch")).write.parquet(
        path, "append"
    )
    schema = "tenant_id bigint, access_day date, sketch binary"
    return log.sparkSession.read.schema(schema).parquet(path)


def working_set_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate each tenant's daily, rolling 3-day and cumulative distinct keys from sketches."""
    day_window = Window.partitionBy("tenant_id").orderBy(F.unix_date("access_day"))
    sketch_union = F.hll_union_agg("sketch")
    daily_sketches = sketches.groupBy("tenant_id", "access_day").agg(
        sketch_union.alias("sketch")
    )
    return daily_sketches.select(
        "tenant_id",
        "access_day",
        F.hll_sketch_estimate("sketch").alias("keys_day"),
        F.hll_sketch_estimate(sketch_union.over(day_window.rangeBetween(-2, 0))).alias(
            "keys_3_days"
        ),
        F.hll_sketch_estimate(sketch_union.over(day_window)).alias("keys_to_date"),
    )
