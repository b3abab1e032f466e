"""Trace storage partitioned into time blocks, so a point lookup reads only one block."""

from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.indexes.storage import Axis, ChunkTable, Index, Part
from reusetrace.operators.ranges import endpoint_keys, validate_ranges
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import Chunks
from reusetrace.sources.files import find_completed_attempt


def get_endpoint_chunks(ranges: DataFrame, chunks: Chunks | Axis) -> DataFrame:
    """Return the ``CHUNK`` of each non-null range endpoint."""
    return chunks.label(
        ranges.select(F.explode(F.array("lo", "hi")).alias("t")).dropna()
    )


class TraceStore(Index):
    """Looks up range endpoints by reading only their blocks, regardless of range length."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.chunks = Axis.of(self._parts)
        self._accesses = self._table("accesses")

    @classmethod
    def build(cls, trace: DataFrame, path: str, chunks: Chunks | None = None) -> Self:
        """Write a trace and open the index. The path must not already contain a committed index."""
        write = partial(cls._write_stretch, trace, chunks or Chunks.of(trace), [])
        return cls._publish(trace.sparkSession, path, write)

    @classmethod
    def catch_up(
        cls, trace: DataFrame, path: str, chunks: Chunks | None = None
    ) -> Self:
        """:meth:`build` the index at ``path``, or :meth:`extend` it if it already exists."""
        if find_completed_attempt(trace.sparkSession, path):
            return cls(trace.sparkSession, path).extend(trace, chunks)
        return cls.build(trace, path, chunks)

    def extend(self, increment: DataFrame, chunks: Chunks | None = None) -> Self:
        """Append the next trace segment without rewriting files, and return the updated index.

        Accesses that are already stored are skipped, so an interrupted run is safe to retry.

        Raises:
            TypeError: The key type does not match the stored schema.
            ValueError: An access at or before the last stored time is not in the stored trace.
            FileExistsError: The index has been extended since it was opened.
        """
        stored_type, input_type = (
            table.schema["key"].dataType for table in (self._accesses, increment)
        )
        if stored_type.simpleString() != input_type.simpleString():
            raise TypeError(
                f"the keys are {stored_type.simpleString()}, not {input_type.simpleString()}"
            )
        chunks = chunks or Chunks.of(increment)
        watermark = self.chunks.last
        if chunks.rows and self.chunks.rows and chunks.first <= watermark:
            overlap = increment.filter(F.col("t") <= watermark)
            existing = self.read(chunks.first, chunks.last)
            if late_access := overlap.join(existing, ["t", "key"], "anti").first():
                raise ValueError(
                    f"access at t={late_access.t} is new, but the trace has reached {watermark}"
                )
            increment = increment.filter(F.col("t") > watermark)
            chunks = Chunks.of(increment)
        if not chunks.rows:
            return self
        return self._append(
            partial(self._write_stretch, increment, chunks, self._parts)
        )

    @classmethod
    def _write_stretch(
        cls, trace: DataFrame, chunks: Chunks, prior_parts: Sequence[Part], folder: str
    ) -> dict:
        axis = Axis.of(prior_parts, chunks)
        tables = cls._write_tables(
            axis.label(trace.select("t", "key")), axis, prior_parts, folder
        )
        return {"chunks": chunks.to_json(), **tables}

    @staticmethod
    def _write_tables(
        rows: DataFrame, axis: Axis, prior_parts: Sequence[Part], folder: str
    ) -> dict:
        chunks = axis.stretches[-1]
        partitioned = chunks.route(rows)
        return {
            "accesses": ChunkTable.write(
                partitioned, f"{folder}/accesses", chunks.count, ["t"]
            )
        }

    def read(self, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """Read ``(t, key)`` rows from ``lo`` to ``hi``, defaulting to the full trace."""
        lo = self.chunks.first if lo is None else lo
        hi = self.chunks.last if hi is None else hi
        blocks = self._accesses.between(*self.chunks.span(self.spark, lo, hi))
        return slice_trace(blocks, lo, hi).select("t", "key")

    def around_ends(self, ranges: DataFrame) -> DataFrame:
        """Read ``(t, key)`` rows from only the blocks that contain a range endpoint."""
        return self._accesses.of_chunks(
            get_endpoint_chunks(ranges, self.chunks)
        ).select("t", "key")

    def endpoint_keys(self, ranges: DataFrame) -> DataFrame:
        """Add ``lo_key`` and ``hi_key``, each null if the trace has no access at that time."""
        return endpoint_keys(ranges, self.around_ends(ranges))

    def validate_ranges(self, ranges: DataFrame) -> DataFrame:
        """Add the endpoint keys and a rejection ``reason`` for ranges whose IRR is undefined."""
        return validate_ranges(ranges, self.around_ends(ranges))
