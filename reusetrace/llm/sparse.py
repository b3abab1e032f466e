"""Compressed sparse row (CSR) matrices with the transpose and product used by token alignment."""

from typing import NamedTuple

import numpy as np

from reusetrace.functions.arrays import prefix_sums
from reusetrace.llm.batches import index_ranges, owners, slice_by_budget

# Entries multiplied per block, sized so that temporary arrays fit in the CPU cache.
_BLOCK_ENTRIES = 1 << 15


class Csr(NamedTuple):
    """A CSR matrix of positive ``values``. Row ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> "Csr":
        """Build the range-by-element incidence matrix of consecutive ranges starting at 0."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return owners(self.bounds)

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        bounds = prefix_sums(np.bincount(self.columns, minlength=self.width))
        return Csr(bounds, self.rows[order], self.values[order], len(self.bounds) - 1)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (1978), as weighted sums of the rows of ``other``."""
        blocks = list(slice_by_budget(np.diff(self.bounds), _BLOCK_ENTRIES)) or [
            slice(0, 0)
        ]
        products = zip(*(self._rows_times(block, other) for block in blocks))
        row_sizes, columns, values = map(np.concatenate, products)
        return Csr(prefix_sums(row_sizes), columns, values, other.width)

    def _rows_times(
        self, rows: slice, other: "Csr"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds = self.bounds[rows.start : rows.stop + 1]
        other_rows = self.columns[bounds[0] : bounds[-1]]
        factors = self.values[bounds[0] : bounds[-1]]
        other_starts = other.bounds[other_rows]
        lengths = other.bounds[other_rows + 1] - other_starts
        indices = index_ranges(other_starts, lengths)
        columns = other.columns[indices]
        terms = other.values[indices] * np.repeat(factors, lengths)
        row_idx = owners(prefix_sums(lengths)[bounds - bounds[0]])

        # Scatter each row's terms into a dense accumulator that spans only their column range.
        col_start = np.full(len(bounds) - 1, other.width)
        col_end = np.zeros(len(bounds) - 1, np.int64)
        np.minimum.at(col_start, row_idx, columns)
        np.maximum.at(col_end, row_idx, columns + 1)
        starts = prefix_sums(np.maximum(col_end - col_start, 0))
        shifts = starts[:-1] - col_start
        sums = np.bincount(columns + shifts[row_idx], terms, starts[-1])
        is_nonzero = sums != 0
        nonzero_idx = np.flatnonzero(is_nonzero)
        row_sizes = np.diff(prefix_sums(is_nonzero)[starts])
        return (
            row_sizes,
            nonzero_idx - np.repeat(shifts, row_sizes),
            sums[nonzero_idx].astype(np.int32),
        )
