"""Exact least-recently-used (LRU) cache metrics derived from irr.

An access hits in a cache of ``C`` entries if and only if its irr is below ``C``, so computing irr
once gives the results for every cache size (Mattson et al., 1970).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.analytics.distribution import cumulative_irr
from reusetrace.analytics.patterns import with_scan_flag
from reusetrace.functions.aggregates import (
    count_first_accesses,
    lru_hits,
    aggregate_per_setting,
)
from reusetrace.functions.numeric import floor_div, long_array
from reusetrace.operators.irr import get_last_accesses, reuse_distances
from reusetrace.plans.chunks import (
    CHUNK,
    Chunks,
    repartition_by_row_count,
    tasks_for_rows,
)
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import renumber, with_preceding_max
from reusetrace.plans.scratch import materialize

# Maximum number of adjacent keys to co-locate in one task. Each has up to two rows per chunk.
_MAX_REGION_KEYS = 256


def _compute_hit_curve(trace: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(cache_size, hits)`` at each size where hits change, and the total access count."""
    chunks = Chunks.of(trace)
    distribution = cumulative_irr(reuse_distances(trace, chunks), chunks.rows)
    return (
        distribution.selectExpr("irr + 1 AS cache_size", "at_most AS hits"),
        chunks.rows,
    )


def miss_ratio_curve(trace: DataFrame) -> DataFrame:
    """Return ``(cache_size, hits, misses, miss_ratio)`` at each size where the ratio changes."""
    curve, n_accesses = _compute_hit_curve(trace)
    misses = n_accesses - F.col("hits")
    return curve.withColumns({"misses": misses, "miss_ratio": misses / n_accesses})


def sizes_for_hit_targets(trace: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Find the smallest cache size that reaches each target hit ratio.

    Returns ``(target_pct, cache_size, hits)``, with null size and hits for unreachable targets.
    """
    curve, n_accesses = _compute_hit_curve(trace)

    def min_at_target(name: str, percent: int) -> Column:
        return F.min(F.when(100 * F.col("hits") >= percent * n_accesses, F.col(name)))

    targets = aggregate_per_setting(
        "target_pct",
        percents,
        cache_size=lambda percent: min_at_target("cache_size", percent),
        hits=lambda percent: min_at_target("hits", percent),
    )
    return curve.agg(targets.alias("targets")).select(F.inline("targets"))


def hit_ratio_timeline(
    trace: DataFrame, window: int, cache_sizes: Sequence[int]
) -> DataFrame:
    """Count hits, cold misses and capacity misses per tumbling time window and cache size."""
    window_stats = (
        reuse_distances(trace)
        .groupBy(floor_div(F.col("t"), window).alias("window_no"))
        .agg(
            F.count("*").alias("n_accesses"),
            count_first_accesses().alias("cold_misses"),
            aggregate_per_setting("cache_size", cache_sizes, hits=lru_hits).alias(
                "sizes"
            ),
        )
    )
    return window_stats.select("*", F.inline("sizes")).selectExpr(
        "window_no",
        "cache_size",
        "n_accesses",
        "hits",
        "cold_misses",
        "n_accesses - hits - cold_misses AS capacity_misses",
        "hits / n_accesses AS hit_ratio",
    )


def low_irr_keys(trace: DataFrame, capacity: int) -> DataFrame:
    """Return ``(key, recency, last_irr, is_low)`` as of the end of the trace.

    ``is_low`` flags the ``capacity`` reused keys with the lowest ``max(last_irr, recency)``. These
    are the keys that the LIRS policy (Jiang and Zhang, 2002) aims to retain.
    """
    chunks = Chunks.of(trace)
    last_accesses = (
        reuse_distances(trace, chunks)
        .groupBy("key")
        .agg(F.max("t").alias("t"), F.max_by("irr", "t").alias("last_irr"))
    )
    stack = renumber(materialize(last_accesses), chunks)
    keys = stack.rows.select(
        "key", (stack.chunks.last - F.col("t")).alias("recency"), "last_irr"
    )
    is_reused = F.col("last_irr").isNotNull()
    sort_key = F.struct(F.greatest("last_irr", "recency").alias("worst"), "recency")
    cutoff = (
        keys.filter(is_reused)
        .orderBy(sort_key)
        .limit(capacity)
        .agg(F.max(sort_key))
        .scalar()
    )
    return keys.withColumn(
        "is_low", F.coalesce(is_reused & (sort_key <= cutoff), F.lit(False))
    )


def cache_residencies(trace: DataFrame, cache_size: int) -> DataFrame:
    """Return ``(key, admitted_t, last_t, hits, evicted_t, evicted_by)`` for each cache residency.

    A residency covers a miss and the key's hits until its next miss. Entries are evicted in order
    of last access, so the n-th residency is ended by the n-th miss after the cache has filled.
    """
    chunks = Chunks.of(trace)
    admission = F.when(~(F.col("irr") < cache_size).eqNullSafe(True), F.col("t")).alias(
        "admission"
    )
    accesses = materialize(reuse_distances(trace, chunks).select("t", "key", admission))
    partial_residencies = (
        with_preceding_max(
            chunks.label(accesses), chunks, "earlier", F.col("admission"), by=["key"]
        )
        .groupBy(CHUNK, "key", F.coalesce("admission", "earlier").alias("admitted_t"))
        .agg(F.max("t").alias("t"), F.count("*").alias("n"))
    )
    residencies = materialize(
        chunks.spread(partial_residencies.drop(CHUNK), "admitted_t")
        .groupBy(CHUNK, "key", "admitted_t")
        .agg(F.max("t").alias("t"), (F.sum("n") - 1).alias("hits"))
        .drop(CHUNK)
    )
    misses = renumber(
        residencies.selectExpr("admitted_t AS t", "key"), chunks
    ).rows.selectExpr(
        f"t - {cache_size} AS t", "source_t AS evicted_t", "key AS evicted_by"
    )
    ranked = repartition_by_row_count(
        renumber(residencies, chunks).rows, chunks.rows, "t"
    )
    with_evictions = ranked.join(
        repartition_by_row_count(misses, chunks.rows, "t"), "t", "left"
    )
    return with_evictions.selectExpr(
        "key", "admitted_t", "source_t AS last_t", "hits", "evicted_t", "evicted_by"
    )


def _replicate_per_setting(
    trace: DataFrame, chunks: Chunks, name: str, settings: Column
) -> DataFrame:
    """Shuffle the trace once, then replicate it for each element of the ``settings`` array."""
    return chunks.spread(trace).withColumn(name, F.explode(settings))


def _get_first_and_last_accesses(rows: DataFrame) -> DataFrame:
    """Return each key's first and last access per chunk of a chunk-partitioned trace."""
    bounds = rows.groupBy("key", CHUNK).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    times = F.array_distinct(F.array("first_t", "last_t"))
    return bounds.select(CHUNK, F.explode(times).alias("t"), "key")


def page_size_sweep(
    trace: DataFrame, page_sizes: Sequence[int], cache_sizes: Sequence[int]
) -> DataFrame:
    """Compare hits across page sizes at equal memory. Keys are integers; all sizes are in keys.

    A page's first or last access in a chunk is also the first or last access to one of its keys.
    Those accesses are shuffled once for all page sizes, partitioned by page-aligned key *regions*.
    If the regions would be too wide to distribute evenly, each page size is shuffled separately.
    """
    chunks = Chunks.of(trace)
    page_blocks = F.col("page_blocks")

    def assign_pages(df: DataFrame, name: str) -> DataFrame:
        replicated = _replicate_per_setting(
            df, chunks, "page_blocks", long_array(page_sizes)
        )
        return replicated.withColumn(name, floor_div(F.col("key"), page_blocks))

    rows = chunks.spread(trace.select("t", "key"))
    last_accesses = None
    if (region_size := math.lcm(*page_sizes)) <= _MAX_REGION_KEYS:
        region = floor_div(F.col("key"), region_size)
        n_partitions = tasks_for_rows(trace.sparkSession, chunks.rows * len(page_sizes))
        boundary_accesses = _get_first_and_last_accesses(rows).repartition(
            n_partitions, region
        )
        # Use the region as the key to link page accesses without another shuffle.
        pages = assign_pages(boundary_accesses, "page").withColumn("key", region)
        linked = get_last_accesses(pages, chunks, ["page_blocks", "page"])
        last_accesses = chunks.route(linked.drop("page", "n_visits"))
    hits_by_size = aggregate_per_setting(
        "cache_blocks", cache_sizes, hits=lambda size: lru_hits(size / page_blocks)
    )
    return (
        reuse_distances(
            assign_pages(rows, "key"), chunks, by=["page_blocks"], lasts=last_accesses
        )
        .groupBy("page_blocks")
        .agg(
            F.count("*").alias("n"),
            count_first_accesses().alias("n_pages"),
            hits_by_size.alias("sizes"),
        )
        .select("*", F.inline("sizes"))
        .selectExpr(
            "page_blocks", "cache_blocks", "n_pages", "hits", "hits / n AS hit_ratio"
        )
    )


def sharded_hits(
    trace: DataFrame, cache_size: int, shard_counts: Sequence[int]
) -> DataFrame:
    """Compute load and hits per shard for an evenly split cache with modulo-sharded integer keys.

    A key's reuse times do not depend on the sharding, so its last accesses are linked only once.
    They are replicated for each shard count after being shuffled back to their chunk.
    """
    chunks = Chunks.of(trace)
    shard_cols = ["n_shards", "shard_no"]
    # The remainder determines the shard for every shard count and compresses better than the key.
    modulus = math.lcm(*shard_counts)
    remainder = F.col("key") % modulus if modulus < 1 << 63 else F.col("key")

    def assign_shards(df: DataFrame) -> DataFrame:
        replicated = _replicate_per_setting(
            df, chunks, "n_shards", long_array(shard_counts)
        )
        return replicated.withColumn("shard_no", F.pmod("remainder", "n_shards")).drop(
            "remainder"
        )

    rows = chunks.spread(trace).withColumn("remainder", remainder)
    last_accesses = chunks.route(
        get_last_accesses(rows, chunks, ["remainder"]).drop("n_visits")
    )
    return (
        reuse_distances(
            assign_shards(rows),
            chunks,
            by=shard_cols,
            lasts=assign_shards(last_accesses),
        )
        .groupBy(*shard_cols)
        .agg(
            F.count("*").alias("n_accesses"),
            count_first_accesses().alias("n_keys"),
            lru_hits(cache_size / F.col("n_shards")).alias("hits"),
        )
        .withColumn("hit_ratio", F.col("hits") / F.col("n_accesses"))
    )


def hierarchy_hits(trace: DataFrame, cache_sizes: Sequence[int]) -> DataFrame:
    """Count hits per cache level, where each level receives only the previous level's misses."""
    chunks = Chunks.of(trace)
    streams = [trace]
    for level, size in enumerate(cache_sizes, start=1):
        is_miss = F.col("irr").isNull() | (F.col("irr") >= size)
        misses = reuse_distances(streams[-1], chunks).filter(is_miss).select("t", "key")
        streams.append(misses if level == len(cache_sizes) else materialize(misses))
    level_dfs = [
        stream.select(F.lit(level).alias("below"))
        for level, stream in enumerate(streams)
    ]
    level_stats = aggregate_per_setting(
        "cache_level",
        range(1, len(streams)),
        cache_size=lambda level: F.lit(cache_sizes[level - 1]).cast("long"),
        n_accesses=lambda level: F.count_if(F.col("below") == level - 1),
        misses=lambda level: F.count_if(F.col("below") == level),
    )
    return (
        reduce(DataFrame.union, level_dfs)
        .agg(level_stats.alias("levels"))
        .select(F.inline("levels"))
        .withColumn("hits", F.col("n_accesses") - F.col("misses"))
        .select("cache_level", "cache_size", "n_accesses", "hits", "misses")
    )


def scan_bypass_hits(
    trace: DataFrame, cache_sizes: Sequence[int], min_scan: int
) -> DataFrame:
    """Count hits inside and outside scans, and ``bypass_hits`` when scans bypass the cache."""
    slices = SliceHistogram(trace)
    in_scan = F.col("in_scan")
    bypass = F.col("bypass")
    flagged = with_scan_flag(trace, slices, min_scan)
    variants = _replicate_per_setting(
        flagged, slices.chunks, "bypass", F.lit([False, True])
    )
    is_baseline_non_scan = ~in_scan & ~bypass
    stats_by_size = aggregate_per_setting(
        "cache_size",
        cache_sizes,
        n_scan=lambda _: F.count_if(in_scan),
        n_other=lambda _: F.count_if(is_baseline_non_scan),
        scan_hits=lambda size: lru_hits(F.when(in_scan, size)),
        other_hits=lambda size: lru_hits(F.when(is_baseline_non_scan, size)),
        bypass_hits=lambda size: lru_hits(F.when(bypass, size)),
    )
    distances = reuse_distances(
        variants.filter(~(bypass & in_scan)), slices.chunks, by=["bypass"]
    )
    return distances.agg(stats_by_size.alias("sizes")).select(F.inline("sizes"))
