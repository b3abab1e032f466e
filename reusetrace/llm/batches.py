"""Helpers for vectorised text processing in size-limited batches within a Spark task.

A *ragged* array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reusetrace.functions.arrays import prefix_sums

SLICE_BYTES = 1 << 21
_SPACE = ord(" ")


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF over slices of non-null texts, creating its transform once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[rows]) for rows in text_slices(texts)]
            )
        # Release memory because the worker is reused for tasks with different memory needs.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``budget``; oversized rows get their own slice."""
    totals, start = prefix_sums(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(totals.searchsorted(totals[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_budget(np.diff(text_bytes(texts)[1]), SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts as a zero-copy ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array at the given start offsets."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of words, lowercasing A-Z.

    ``separators`` must be ASCII and include the space character.
    """
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    data, bounds = text_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != _SPACE
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[bounds] = True
    is_word_start = in_word & follows_boundary[:-1]
    words = byte_strings(normalized[in_word], np.flatnonzero(is_word_start[in_word]))
    return words, np.flatnonzero(is_word_start).searchsorted(bounds)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1``."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
