"""Overlapping chunks for operations that look back or ahead a fixed number of rows."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.numeric import div, long_array
from reusetrace.plans.chunks import CHUNK, Chunks, chunk_count

_SLICES_PER_CHUNK = 32


class SliceHistogram:
    """Row counts over narrow slices of ``t``, used to locate rows without numbering them.

    Attributes:
        chunks: The DataFrame's chunks, each made up of consecutive slices.
    """

    def __init__(self, df: DataFrame):
        self._frame = df
        self._slices = slices = replace(Chunks.of(df, finer=_SLICES_PER_CHUNK), parts=1)
        self._offsets = np.array(slices.offsets(df))
        self._per_chunk = math.ceil(
            slices.count / chunk_count(df.sparkSession, slices.rows)
        )
        self.chunks = Chunks(
            slices.starts[:: self._per_chunk], slices.last, slices.rows
        )

    def time_at(self, position: int) -> int | None:
        """Return the ``t`` of the row at a zero-based position, reading only one slice."""
        slice_index = int(self._slice_at(position))
        bounds = [
            *self._slices.starts[slice_index : slice_index + 2],
            self._slices.last,
        ]
        slice_df = self._frame.filter(F.col("t").between(bounds[0], bounds[1])).select(
            "t"
        )
        row = (
            slice_df.orderBy("t")
            .offset(position - int(self._offsets[slice_index]))
            .first()
        )
        return row and row.t

    def with_margins(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Partition a DataFrame by chunk, replicating the surrounding rows into each chunk.

        ``df`` must have the times that the histogram was built from. A window over ``CHUNK`` whose
        frame stays within ``before`` and ``after`` is exact for rows where ``is_margin`` is false.
        """
        first_chunk = self._slice_at(self._offsets[:-1] - after) // self._per_chunk
        last_chunk = self._slice_at(self._offsets[1:] - 1 + before) // self._per_chunk
        slice_index = F.col("_slice")
        target_chunks = F.sequence(
            long_array(first_chunk)[slice_index], long_array(last_chunk)[slice_index]
        )
        replicated = (
            df.withColumn("_slice", self._slices.index("t"))
            .withColumn(CHUNK, F.explode(target_chunks.cast("array<int>")))
            .withColumn("is_margin", F.col(CHUNK) != div(slice_index, self._per_chunk))
        )
        return self.chunks.route(replicated.drop("_slice"))

    def _slice_at(self, position: np.ndarray | int) -> np.ndarray:
        clamped_position = np.clip(position, 0, max(self.chunks.rows - 1, 0))
        return self._offsets[:-1].searchsorted(clamped_position, "right") - 1
