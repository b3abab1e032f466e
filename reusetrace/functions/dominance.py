"""Two-dimensional dominance queries within a chunk: aggregate over earlier, greater elements.

Elements are ranked by value and stably partitioned on each bit of their rank, most significant
first. Any two elements are separated at exactly one bit, where the greater one contributes to the
smaller one's result if it occurs earlier. Each bit takes a few vectorised passes, giving
O(n log n) overall.
"""

import numpy as np

# Blocks of this size fit in the CPU cache, and a block-local rank and count pack into 32 bits.
_BLOCK = 1 << 15


def count_earlier_greater(values: np.ndarray) -> np.ndarray:
    """For each element, count the earlier elements with a strictly greater value."""
    return fold_earlier_greater(values, np.ones(len(values), np.int8))


def fold_earlier_greater(
    values: np.ndarray, weights: np.ndarray, fold: np.ufunc = np.add
) -> np.ndarray:
    """For each element, ``fold`` over the weights of earlier elements with a greater value.

    Zero must be the identity for ``fold``, as it is for a sum or a maximum of non-negative weights.
    """
    ranks = np.empty(len(values), np.int32)
    ranks[np.argsort(values, kind="stable")] = np.arange(len(values))
    return _fold_ranks(ranks, weights, fold)


def _fold_ranks(ranks: np.ndarray, weights: np.ndarray, fold: np.ufunc) -> np.ndarray:
    if len(ranks) <= _BLOCK:
        is_count = fold is np.add and (weights == 1).all()
        return _count_block(ranks) if is_count else _fold_block(ranks, weights, fold)
    top_bit = 1 << ((len(ranks) - 1).bit_length() - 1)
    is_upper = ranks >= top_bit
    lower = np.flatnonzero(~is_upper)
    upper = np.flatnonzero(is_upper)
    upper_prefix = fold.accumulate(weights * is_upper, dtype=np.int64)
    totals = np.empty(len(ranks), np.int64)
    totals[lower] = fold(
        _fold_ranks(ranks[lower], weights[lower], fold), upper_prefix[lower]
    )
    totals[upper] = _fold_ranks(ranks[upper] - top_bit, weights[upper], fold)
    return totals


def _pad_to_power_of_two(ranks: np.ndarray) -> tuple[np.ndarray, range]:
    """Return ranks padded to a power-of-two length for even splits, and the bits to split on."""
    bits = max(len(ranks) - 1, 0).bit_length()
    return (
        np.append(ranks, np.arange(len(ranks), 1 << bits, dtype=np.int32)),
        range(bits)[::-1],
    )


def _fold_block(ranks: np.ndarray, weights: np.ndarray, fold: np.ufunc) -> np.ndarray:
    order, bits = _pad_to_power_of_two(ranks)
    weight_by_rank, totals = np.zeros((2, len(order)), np.int64)
    weight_by_rank[ranks] = weights
    for bit in bits:
        is_upper = (order & (1 << bit)) != 0
        groups = (weight_by_rank.take(order) * is_upper).reshape(-1, 2 << bit)
        lower = order.compress(~is_upper)
        totals[lower] = fold(
            totals.take(lower), fold.accumulate(groups, axis=1).compress(~is_upper)
        )
        order = np.concatenate([lower, order.compress(is_upper)])
    return totals[ranks]


def _count_block(ranks: np.ndarray) -> np.ndarray:
    """Specialise :func:`_fold_block` for counts, which can be derived from positions alone."""
    order, bits = _pad_to_power_of_two(ranks)
    packed = order << 16
    lowers_before = np.arange(len(packed) // 2, dtype=np.int32)
    for bit in bits:
        is_upper = (packed & (1 << (16 + bit))) != 0
        lower = np.flatnonzero(~is_upper)
        uppers_before = (
            lower.astype(np.int32) - lowers_before - (lowers_before >> bit << bit)
        )
        packed = np.concatenate(
            [packed.take(lower) + uppers_before, packed.compress(is_upper)]
        )
    counts = np.empty(len(packed), np.int64)
    counts[packed >> 16] = packed & 0xFFFF
    return counts[ranks]


def count_contained(
    lo: np.ndarray, hi: np.ndarray, outer_lo: np.ndarray, outer_hi: np.ndarray
) -> np.ndarray:
    """For each outer interval, count the intervals with ``lo >= outer_lo`` and ``hi <= outer_hi``.

    Both sets of intervals are swept in order of end point to keep working arrays block-sized.
    """
    order = np.argsort(np.concatenate([hi, outer_hi]), kind="stable")
    counts = np.empty(len(outer_lo), np.int64)
    seen_starts = SortedRuns()
    for offset in range(0, len(order), _BLOCK):
        block = order[offset : offset + _BLOCK]
        is_outer = block >= len(lo)
        block_starts = lo[block[~is_outer]]
        outer_ids = block[is_outer] - len(lo)
        if len(outer_ids):
            prefix_lengths = np.cumsum(~is_outer)[is_outer]
            counts[outer_ids] = seen_starts.count_from(
                outer_lo[outer_ids], block_starts, prefix_lengths
            )
        seen_starts.add(block_starts)
    return counts


def _count_contained_batch(
    lo: np.ndarray, hi: np.ndarray, outer_lo: np.ndarray, outer_hi: np.ndarray
) -> np.ndarray:
    """Compute :func:`count_contained` for a small batch of intervals."""
    bounds = np.sort(outer_lo)
    # Rank against the outer bounds so that ``lo`` ranks strictly higher when ``lo >= outer_lo``.
    ranks = np.concatenate(
        [bounds.searchsorted(lo, "right"), bounds.searchsorted(outer_lo)]
    )
    order = np.argsort(np.concatenate([hi, outer_hi]), kind="stable")
    is_outer = order >= len(lo)
    total_counts = count_earlier_greater(ranks[order])[is_outer]
    counts = np.empty(len(outer_lo), np.int64)
    counts[order[is_outer] - len(lo)] = total_counts - count_earlier_greater(
        ranks[order][is_outer]
    )
    return counts


class SortedRuns:
    """Integers seen so far in a sweep, stored in a few sorted runs at eight bytes per value."""

    def __init__(self):
        self._runs: list[np.ndarray] = []

    def add(self, values: np.ndarray) -> None:
        run = np.sort(values)
        while self._runs and len(self._runs[-1]) <= 2 * len(run):
            run = np.concatenate([self._runs.pop(), run])
            run.sort(kind="stable")
        self._runs.append(run)

    def count_from(
        self, bounds: np.ndarray, pending: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Count values ``>= bounds[i]`` in the stored runs and ``pending[:prefix_lengths[i]]``."""
        counts = _count_contained_batch(
            pending, np.arange(len(pending)), bounds, prefix_lengths - 1
        )
        for run in self._runs:
            counts += len(run) - run.searchsorted(bounds)
        return counts


def fold_contained(
    lo: np.ndarray,
    hi: np.ndarray,
    outer_lo: np.ndarray,
    outer_hi: np.ndarray,
    weights: np.ndarray,
    fold: np.ufunc,
) -> np.ndarray:
    """Generalise :func:`count_contained` to any fold over the contained intervals' weights."""
    bounds = np.sort(outer_lo)
    ranks = np.concatenate(
        [bounds.searchsorted(lo, "right"), bounds.searchsorted(outer_lo)]
    )
    order = np.argsort(np.concatenate([hi, outer_hi]), kind="stable")
    padded_weights = np.pad(weights, (0, len(outer_lo)))
    totals = np.empty(len(order), np.int64)
    totals[order] = fold_earlier_greater(ranks[order], padded_weights[order], fold)
    return totals[len(lo) :]
