"""Access pattern detection: sequential scans, loops and co-occurring keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.operators.irr import reuse_distances
from reusetrace.operators.ranges import locate_ranges
from reusetrace.plans.chunks import CHUNK, Chunks
from reusetrace.plans.graphs import connected_components
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import (
    find_runs,
    ordered_chunk_window,
    renumber,
    cumulative_window,
    with_adjacent,
)
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import salted_join


def sequential_scans(trace: DataFrame, min_length: int) -> DataFrame:
    """Find runs of consecutive ascending integer keys.

    ``n_reused`` counts a scan's keys that were accessed before it, and ``prev_start_t`` points to
    the most recent previous scan with the same ``first_key``.
    """
    chunks = Chunks.of(trace)
    first_accesses = materialize(
        trace.groupBy("key").agg(F.min("t").alias("t")).select("t")
    )
    runs = find_runs(trace, chunks, "key", step=1, min_length=min_length)
    ranges = materialize(runs.withColumnsRenamed({"start_t": "lo", "end_t": "hi"}))
    scans = locate_ranges(ranges, first_accesses, chunks).selectExpr(
        "lo AS start_t",
        "hi AS end_t",
        "first_value AS first_key",
        "length AS n_keys",
        "length - n_accesses AS n_reused",
    )
    return with_adjacent(scans, chunks, "prev", time="start_t", by=["first_key"])


def with_scan_flag(
    trace: DataFrame, slices: SliceHistogram, min_length: int
) -> DataFrame:
    """Return ``(t, key, in_scan)``, flagging accesses in sequential scans.

    A margin of ``min_length`` accesses around each chunk is enough to tell if a run qualifies.
    """
    is_sequential = F.try_subtract(
        "key", F.lag("key").over(ordered_chunk_window())
    ).eqNullSafe(1)
    return (
        slices.with_margins(trace, before=min_length, after=min_length)
        .withColumn("starts_run", ~is_sequential)
        .withColumn(
            "run",
            F.count_if("starts_run").over(cumulative_window(ordered_chunk_window())),
        )
        .withColumn(
            "in_scan", F.count("*").over(Window.partitionBy("run", CHUNK)) >= min_length
        )
        .filter("NOT is_margin")
        .select("t", "key", "in_scan")
    )


def repeated_sequences(trace: DataFrame, min_length: int) -> DataFrame:
    """Find loops: runs in which every key was last accessed ``loop_len`` accesses earlier.

    ``cache_size`` is the smallest LRU cache in which every access in the run hits.
    """
    chunks = Chunks.of(trace)
    lags = reuse_distances(*renumber(trace, chunks)).selectExpr(
        "source_t AS t", "t - prev_t AS lag", "irr"
    )
    runs = find_runs(lags, chunks, "lag", step=0, min_length=min_length, peaks=["irr"])
    return runs.filter(F.col("irr").isNotNull()).selectExpr(
        "start_t",
        "end_t",
        "length AS n_accesses",
        "first_value AS loop_len",
        "irr + 1 AS cache_size",
    )


def _rank_cooccurring_keys(
    trace: DataFrame, offsets: Sequence[int], min_support: int, *, top: int, once: bool
) -> DataFrame:
    """Rank the other keys that most often occur at the given offsets from each key.

    Returns ``(key, n_accesses, rank, partner, support)``. If ``once`` is set, partners are
    deduplicated per access. Each access also emits a null partner, which carries the key's total
    through the ranking. Spark applies the top-N limit before the shuffle, so a hot key's many
    partners are never all sent to one task.
    """
    key = F.col("key")
    max_offset = max(map(abs, offsets))
    nearby_keys = [
        F.coalesce(F.lead(key, offset).over(ordered_chunk_window()), key)
        for offset in offsets
    ]
    other_keys = F.array_remove("nearby", key)
    partners = F.concat(
        F.array_distinct(other_keys) if once else other_keys, F.array(F.lit(None))
    )
    pairs = (
        SliceHistogram(trace)
        .with_margins(trace, before=max_offset, after=max_offset)
        .withColumn("nearby", F.array(*nearby_keys))
        .filter("NOT is_margin")
        .select("key", F.explode(partners).alias("partner"))
        .groupBy("key", "partner")
        .agg(F.count("*").alias("support"))
        .filter(F.col("partner").isNull() | (F.col("support") >= min_support))
    )
    rank_window = Window.partitionBy("key").orderBy(
        F.col("partner").isNotNull(), F.desc("support"), "partner"
    )
    top_pairs = pairs.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top + 1
    )
    return (
        top_pairs.withColumn("n_accesses", F.first("support").over(rank_window))
        .filter("place > 1")
        .selectExpr(
            "key", "n_accesses", "bigint(place - 1) AS rank", "partner", "support"
        )
    )


def prefetch_rules(
    trace: DataFrame,
    *,
    lookahead: int,
    min_support: int,
    min_confidence: float,
    top: int
) -> DataFrame:
    """Mine association rules that predict which keys follow each key.

    Returns ``(key, rule_rank, next_key, support, confidence)``.
    """
    confidence = F.col("support") / F.col("n_accesses")
    return (
        _rank_cooccurring_keys(
            trace, range(1, lookahead + 1), min_support, top=top, once=True
        )
        .filter(confidence >= min_confidence)
        .select("key", "rank", "partner", "support", confidence)
        .toDF("key", "rule_rank", "next_key", "support", "confidence")
    )


def co_access_groups(trace: DataFrame, min_weight: int) -> DataFrame:
    """Return ``(key, group_id, group_size)`` for keys that are frequently accessed consecutively.

    Two keys share an edge when they are adjacent at least ``min_weight`` times and at least half as
    often as each is accessed. An access has two neighbours, so a key has at most four edges.
    """
    endpoints = F.least("key", "partner").alias("a"), F.greatest(
        "key", "partner"
    ).alias("b")
    edges = (
        _rank_cooccurring_keys(trace, [-1, 1], min_weight, top=4, once=False)
        .filter("2 * support >= n_accesses")
        .groupBy(*endpoints)
        .count()
        .filter("count = 2")  # The pair must qualify in both directions.
    )
    members = connected_components(edges.select("a", "b"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = salted_join(members, groups, "component")
    return grouped.select(F.col("node").alias("key"), "group_id", "group_size")
