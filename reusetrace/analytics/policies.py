"""Hit counts for eviction policies that cannot be derived from irr alone.

These policies are stateful, so the trace is split into chunks that are simulated in parallel. Long
chunks or a warm-up period limit the error introduced at chunk boundaries.
"""

import heapq
import math
from collections import OrderedDict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array
from reusetrace.operators.irr import reuse_distances
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import renumber, with_adjacent

_MIN_WARM_UP = 1 << 14


def optimal_hits(
    trace: DataFrame, cache_sizes: Sequence[int], tolerance: float = 0.005
) -> DataFrame:
    """Return ``(cache_size, n_accesses, lru_hits, optimal_hits)`` for each cache size.

    LRU hits are exact. The optimal policy evicts the key whose next use is furthest away (Belady,
    1966). Each chunk starts with a cold cache, which loses at most ``cache_size`` hits. Chunks are
    sized to keep this error within ``tolerance`` of their access count on any trace.
    """
    rows, chunks = renumber(trace.select("t", "key"))
    chunk_size = math.ceil(max(cache_sizes) / tolerance)
    simulation_chunks = Chunks(
        range(0, chunks.last + 1, chunk_size), chunks.last, chunks.rows
    )
    accesses = reuse_distances(rows.drop("source_t"), chunks).drop("key")

    def simulate_chunk(chunk: pa.Table) -> pa.Table:
        reuses = chunk.drop_null()
        start_t = to_int64_array(chunk, "t").min()
        lo = to_int64_array(reuses, "prev_t") - start_t
        hi = to_int64_array(reuses, "t") - start_t
        next_use = np.zeros(len(chunk), np.int64)
        next_use[lo[lo >= 0]] = hi[lo >= 0]
        return pa.table(
            {
                "cache_size": cache_sizes,
                "n_accesses": [len(chunk)] * len(cache_sizes),
                "lru_hits": np.sort(to_int64_array(reuses, "irr")).searchsorted(
                    cache_sizes
                ),
                "hits": [
                    _count_belady_hits(next_use.tolist(), size) for size in cache_sizes
                ],
            }
        )

    schema = "cache_size long, n_accesses long, lru_hits long, hits long"
    return (
        simulation_chunks.apply(
            simulation_chunks.spread(accesses), simulate_chunk, schema
        )
        .groupBy("cache_size")
        .agg(
            F.sum("n_accesses").alias("n_accesses"),
            F.sum("lru_hits").alias("lru_hits"),
            F.greatest(F.sum("hits"), F.sum("lru_hits")).alias("optimal_hits"),
        )
    )


def _count_belady_hits(next_use: list[int], cache_size: int) -> int:
    """Count cache hits under Belady's policy.

    Cached keys are tracked by the index of their next use. A key that is never reused
    (``next_use`` is 0) is treated as evicted.
    """
    is_cached = bytearray(len(next_use))
    eviction_heap = []
    n_cached = 0
    for index, next_index in enumerate(next_use):
        if is_cached[index]:
            n_cached -= 1
        elif n_cached == cache_size:
            is_cached[-heapq.heappop(eviction_heap)] = False
            n_cached -= 1
        if next_index:
            is_cached[next_index] = True
            heapq.heappush(eviction_heap, -next_index)
            n_cached += 1
    return sum(is_cached)


def low_irr_policy_hits(
    trace: DataFrame, cache_sizes: Sequence[int], warm_up: int = 32
) -> DataFrame:
    """Return ``(cache_size, n_accesses, hits)`` for a cache that retains the lowest-irr keys.

    One percent of the cache is a queue for all other keys (LIRS; Jiang and Zhang, 2002). The effect
    of the initial state decays, so each chunk first replays ``warm_up`` earlier accesses per cache
    entry without counting them. Previous access times are computed over the full trace.
    """
    slices = SliceHistogram(trace)
    warm_up_lengths = [max(warm_up * size, _MIN_WARM_UP) for size in cache_sizes]
    with_prev = with_adjacent(
        trace.select("t", "key"), slices.chunks, "prev", by=["key"]
    )

    def simulate_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("t")
        margin = int(chunk["is_margin"].to_numpy().sum())
        accesses = list(
            zip(*[chunk[name].to_pylist() for name in ("t", "key", "prev_t")])
        )
        hits = [
            sum(
                _simulate_lirs(accesses[max(margin - length, 0) :], size)[
                    min(margin, length) :
                ]
            )
            for size, length in zip(cache_sizes, warm_up_lengths)
        ]
        access_counts = [len(chunk) - margin] * len(hits)
        return pa.table(
            {"cache_size": cache_sizes, "n_accesses": access_counts, "hits": hits}
        )

    overlapping = slices.with_margins(with_prev, before=max(warm_up_lengths))
    chunk_hits = slices.chunks.apply(
        overlapping, simulate_chunk, "cache_size long, n_accesses long, hits long"
    )
    totals = [F.sum(name).alias(name) for name in ("n_accesses", "hits")]
    return chunk_hits.groupBy("cache_size").agg(*totals)


def _simulate_lirs(accesses: list[tuple], cache_size: int) -> list[bool]:
    """Simulate a LIRS cache and return a hit flag for each ``(t, key, prev_t)`` access."""
    hir_capacity = math.ceil(cache_size / 100)
    lir_keys = OrderedDict()
    hir_queue = OrderedDict()
    hit_flags = []
    for t, key, prev_t in accesses:
        hit_flags.append(key in lir_keys or hir_queue.pop(key, False))
        if key in lir_keys or len(lir_keys) < cache_size - hir_capacity:
            lir_keys[key] = t
            lir_keys.move_to_end(key)
            continue
        if lir_keys and prev_t is not None and prev_t > next(iter(lir_keys.values())):
            lir_keys[key] = t
            key, _ = lir_keys.popitem(last=False)
        hir_queue[key] = True
        if len(hir_queue) > hir_capacity:
            hir_queue.popitem(last=False)
    return hit_flags
