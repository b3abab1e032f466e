"""Helpers for working with Arrow tables and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_int64_array(table: pa.Table, col_name: str) -> np.ndarray:
    """Convert a column to an int64 NumPy array. The column must not contain nulls."""
    return table[col_name].to_numpy().astype(np.int64, copy=False)


def to_int64_array_where(
    table: pa.Table, col_name: str, mask: pa.ChunkedArray
) -> np.ndarray:
    """Apply :func:`to_int64_array` to rows selected by ``mask``, without copying other columns."""
    return to_int64_array(table.select([col_name]).filter(mask), col_name)


def validate_and_sort_by_time(accesses: pa.Table) -> pa.Table:
    """Sort by ``t``, raising on null times or keys and duplicate times to prevent wrong counts."""
    if any(
        accesses[col_name].null_count
        for col_name in {"t", "key"} & set(accesses.column_names)
    ):
        raise ValueError("a trace must not have a null t or key")
    sorted_accesses = accesses.sort_by("t")
    t = to_int64_array(sorted_accesses, "t")
    if len(duplicates := t[1:][t[1:] == t[:-1]]):
        raise ValueError(
            f"a trace must not have two accesses at one time: t={duplicates[0]}"
        )
    return sorted_accesses


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows``; the last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_columns(table: pa.Table, columns: dict) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def split_on_null(table: pa.Table, col_name: str) -> tuple[pa.Table, pa.Table]:
    """Split a table into ``(non-null rows, null rows)`` on the given column."""
    return table.filter(table[col_name].is_valid()), table.filter(
        table[col_name].is_null()
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[:i]`` for each ``i`` from 0 through ``len(values)``."""
    return np.concatenate([[0], np.cumsum(values)])


def sum_above(
    points: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each bound, sum the weights of the points strictly above it."""
    order = np.argsort(points, kind="stable")
    totals = prefix_sums(weights[order])
    return totals[-1] - totals[np.searchsorted(points[order], bounds, side="right")]


def dictionary_encode(values: pa.ChunkedArray) -> pa.ChunkedArray:
    """Dictionary-encode values as int32 codes. Equal values share a code and nulls stay null."""
    encoded = values.dictionary_encode()
    return pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())


def find_previous_occurrences(values: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each element's previous occurrence, or -1 if there is none."""
    prev_indices, next_indices = pair_consecutive_occurrences(
        dictionary_encode(values).to_numpy()
    )
    result = np.full(len(values), -1)
    result[next_indices] = prev_indices
    return result


def pair_consecutive_occurrences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of consecutive occurrences of each :func:`dictionary_encode` code."""
    packed = codes.astype(np.int64)
    packed <<= 32
    packed |= np.arange(len(packed), dtype=np.int32)
    packed.sort()
    indices = packed.astype(np.int32)
    packed >>= 32
    is_repeat = packed[1:] == packed[:-1]
    return indices[:-1][is_repeat], indices[1:][is_repeat]
