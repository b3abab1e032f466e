"""Count key accesses over many ranges of one chunk without scanning each range.

Accesses are sorted by key and then by position, so each count takes two binary searches. Each range
fits in a *window* less than four times its length, on a grid shared by ranges of similar length.
Only keys that meet the minimum count in the window are counted in the range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reusetrace.functions.arrays import prefix_sums

_PAIRS_PER_BATCH = 1 << 16


class KeyTimes:
    """An ascending list of access times per key. Keys are identified by their list index."""

    def __init__(self, time_lists: pa.ChunkedArray):
        times = pc.list_flatten(time_lists).to_numpy()
        keys = np.repeat(
            np.arange(len(time_lists)), pc.list_value_length(time_lists).to_numpy()
        )
        self._times = np.sort(times)
        self._cells = keys << 32 | self._times.searchsorted(times)

    def places(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert closed time ranges to half-open ranges of access positions."""
        return self._times.searchsorted(lo), self._times.searchsorted(hi, "right")

    def count(self, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Count each key's accesses at positions ``[start, end)``; unknown keys return 0."""
        search = self._cells.searchsorted
        return search(keys << 32 | end) - search(keys << 32 | start)

    def frequent(
        self, start: np.ndarray, end: np.ndarray, min_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded ``(range, key, count)`` batches for counts meeting a positive minimum."""
        widths = np.frexp(end - start - 1)[1]
        grids = np.where(end > start, 2 * widths + (start >> widths & 1), -1)
        for grid in np.unique(grids[grids >= 0]).tolist():
            ranges = np.flatnonzero(grids == grid)
            for local_ids, keys in self._candidates(
                start[ranges], min_counts[ranges], *divmod(grid, 2)
            ):
                range_ids = ranges[local_ids]
                counts = self.count(keys, start[range_ids], end[range_ids])
                is_frequent = counts >= min_counts[range_ids]
                yield range_ids[is_frequent], keys[is_frequent], counts[is_frequent]

    def _candidates(
        self, start: np.ndarray, min_counts: np.ndarray, width: int, is_shifted: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ``(range, key)`` batches from windows of ``2 << width`` positions.

        If ``is_shifted`` is set, the grid is offset by half a window.
        """

        def get_window_id(positions: np.ndarray) -> np.ndarray:
            return (positions + (is_shifted << width)) >> (width + 1)

        run_starts = np.flatnonzero(np.diff(get_window_id(self._cells), prepend=-1))
        counts = np.diff(run_starts, append=len(self._cells))
        is_candidate = counts >= min_counts.min()
        packed = self._cells[run_starts[is_candidate]]
        sort_keys = get_window_id(packed & 0xFFFFFFFF) << 32 | counts[is_candidate]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        keys = packed[order] >> 32
        slice_starts = sort_keys.searchsorted(get_window_id(start) << 32 | min_counts)
        offsets = prefix_sums(
            sort_keys.searchsorted((get_window_id(start) + 1) << 32) - slice_starts
        )
        for batch_start in range(0, offsets[-1], _PAIRS_PER_BATCH):
            pair_ids = np.arange(
                batch_start, min(batch_start + _PAIRS_PER_BATCH, offsets[-1])
            )
            range_ids = offsets.searchsorted(pair_ids, "right") - 1
            yield range_ids, keys[
                slice_starts[range_ids] + pair_ids - offsets[range_ids]
            ]
