"""Approximate distinct counts over time ranges, using a small sketch of each chunk.

The sketch is a Flajolet-Martin sketch that stores times instead of bits. Each key hashes to one
*cell*, with cells at each level half as likely as those at the previous level, and each chunk
records the first and last hit time of every cell. For a range that crosses a chunk boundary, the
cells hit are derived from the last hits before the boundary and the first hits after it. The number
of cells hit estimates the distinct key count to within one or two percent.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reusetrace.functions.arrays import to_int64_array, split_on_null, with_columns
from reusetrace.functions.keys import with_encoded_key, restore_original_key
from reusetrace.operators.distinct import count_locally
from reusetrace.operators.irr import get_last_accesses, measure_incoming_reuses
from reusetrace.operators.ranges import pack_request, range_bounds
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import Shards, apply_to_distinct_rows

_HITS_SCHEMA = f"{CHUNK} int, t bigint, key int"
_CHUNKS_SCHEMA = (
    "starts array<bigint>, is_even boolean, last bigint, rows bigint, parts bigint"
)
# IRR estimates depend on chunk boundaries, so fix the core count to match across clusters.
_NOMINAL_CORES = 8


class Sketch(NamedTuple):
    """A sketch with ``2 ** bits`` cells per level; standard error is about ``0.7 / sqrt(2 ** bits)``."""

    bits: int

    def cell(self) -> Column:
        """Return the cell that the ``key`` column hashes to."""
        key_hash = F.xxhash64("key")
        width = 1 << self.bits
        high_bits = F.shiftrightunsigned(key_hash, self.bits)
        trailing_zeros = F.bit_count(F.bitwise_not(high_bits).bitwiseAND(high_bits - 1))
        return (trailing_zeros * width + key_hash.bitwiseAND(width - 1)).cast("int")

    def summarize(self, trace: DataFrame, chunks: Chunks) -> DataFrame:
        """Aggregate to ``(CHUNK, cell, first_t, last_t)``. A million keys fill about ten levels."""
        return (
            chunks.label(trace)
            .groupBy(CHUNK, self.cell().alias("cell"))
            .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
        )

    def estimator(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that estimates distinct key counts from the number of cells hit."""
        key_counts = np.append(0.0, np.geomspace(1, 2.0**56, 2048))
        hit_prob = 0.5 ** np.arange(self.bits + 1, 65)
        expected_cells = (
            -np.expm1(np.outer(key_counts, np.log1p(-hit_prob))).sum(axis=1)
            * 2**self.bits
        )
        return (
            lambda cells_hit: np.interp(cells_hit, expected_cells, key_counts)
            .round()
            .astype(np.int64)
        )


_IRR_SKETCH = Sketch(bits=10)
_STORED_SKETCH = Sketch(bits=12)


def estimate_irr(trace: DataFrame, chunks: Chunks | None = None) -> DataFrame:
    """Return ``(key, lo, hi, irr_estimate)`` for every reuse.

    The part of a reuse interval before its last chunk is estimated from the sketch, which avoids
    the exact operator's pass over every chunk's last accesses. The last chunk is counted exactly.
    """
    chunks = chunks or Chunks.of(trace, cores=_NOMINAL_CORES)
    accesses = with_encoded_key(chunks.spread(trace.select("t", "key")))
    cross_chunk_reuses = get_last_accesses(accesses, chunks).filter(
        F.col("next_t").isNotNull()
    )
    hits = _last_hits_before_chunk(_IRR_SKETCH.summarize(accesses, chunks), chunks)
    boundary_rows = hits.select(CHUNK, "t", F.lit(None).alias("next_t")).union(
        cross_chunk_reuses.select("next_chunk", "t", "next_t")
    )
    reuse_fields = [StructField(name, LongType()) for name in ("prev_t", "irr")]
    schema = StructType([*accesses.drop(CHUNK).schema, *reuse_fields]).toNullable()
    task = partial(_estimate_incoming_reuses, to_keys=_IRR_SKETCH.estimator())
    return restore_original_key(
        cogroup(accesses, chunks.route(boundary_rows), task, schema)
    ).selectExpr(
        "key", "prev_t AS lo", "t AS hi", "least(irr, t - prev_t - 1) AS irr_estimate"
    )


class TraceSummary:
    """A persisted sketch that serves repeated range queries without reading the original trace.

    It is stored at two resolutions. ``outline`` holds each cell's last hit before and first hit
    within every chunk, and serves ranges that cross a chunk boundary. ``detail`` holds the cell of
    each access, and is read only for chunks that contain an entire range. Both count the same
    cells, so estimates are independent of the chunking and the cluster.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.outline = spark.read.schema(_HITS_SCHEMA).parquet(f"{path}/outline")
        self.detail = spark.read.schema(_HITS_SCHEMA).parquet(f"{path}/detail")
        metadata = spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{path}/chunks").first()
        starts = metadata.starts
        if metadata.is_even:
            first, step = starts
            starts = range(first, metadata.last + 1, step)
        self.chunks = Chunks(starts, metadata.last, metadata.rows, metadata.parts)

    @classmethod
    def write(cls, trace: DataFrame, path: str) -> "TraceSummary":
        """Write a summary using one scan and one aggregation, without shuffling the trace itself."""
        spark = trace.sparkSession
        chunks = Chunks.of(trace)
        detail = chunks.label(trace).select(
            CHUNK, "t", _STORED_SKETCH.cell().alias("key")
        )
        _write_hits(detail, f"{path}/detail")
        cells = materialize(_STORED_SKETCH.summarize(trace, chunks))
        outline = _last_hits_before_chunk(cells, chunks).union(
            cells.select(CHUNK, "first_t", "cell")
        )
        _write_hits(chunks.route(outline.toDF(*detail.columns)), f"{path}/outline")
        starts = chunks.starts
        metadata = asdict(chunks) | {
            "starts": [starts.start, starts.step] if chunks.is_even else starts,
            "is_even": chunks.is_even,
        }
        spark.createDataFrame(pa.Table.from_pylist([metadata])).write.parquet(
            f"{path}/chunks"
        )
        return cls(spark, path)

    def range_distinct(self, ranges: DataFrame) -> DataFrame:
        """Add ``distinct_estimate`` to ranges with ``lo <= hi``."""
        spans_chunks = self.chunks.index("lo") < self.chunks.index("hi")
        cross_chunk = apply_to_distinct_rows(
            ranges.filter(spans_chunks), partial(self._estimate, self.outline)
        )
        within_chunk = apply_to_distinct_rows(
            ranges.filter(~spans_chunks), partial(self._estimate, self.detail)
        )
        return cross_chunk.union(within_chunk)

    def _estimate(self, hits: DataFrame, ranges: DataFrame) -> DataFrame:
        """Estimate each range's distinct keys from the cell hits stored for its last chunk."""
        bounds = range_bounds(ranges).first()
        to_keys = _STORED_SKETCH.estimator()

        def estimate_distinct(own: pa.Table, requests: pa.Table) -> pa.Table:
            estimate = to_keys(count_locally(own, requests)[1])
            return pa.table(
                {"request": requests["request"], "distinct_estimate": estimate}
            )

        requests = ranges.select("lo", "hi", pack_request(ranges))
        shards = Shards(ranges, self.chunks, ["hi"], skip_unasked=True)
        sharded_requests = shards.route(self.chunks.label(requests, "hi"), "request")
        fields = [
            sharded_requests.schema["request"],
            StructField("distinct_estimate", LongType()),
        ]
        schema = StructType(fields).toNullable()
        estimates = cogroup(
            shards.route(slice_trace(hits, bounds.lo, bounds.hi)),
            sharded_requests,
            estimate_distinct,
            schema,
        )
        return estimates.select("request.*", "distinct_estimate")


def _write_hits(hits: DataFrame, path: str) -> None:
    """Write hits sorted and delta-encoded, so times take a few bits and cells dominate the size."""
    parquet_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    hits.sortWithinPartitions(CHUNK, "t").write.options(**parquet_options).parquet(
        path, compression="zstd"
    )


def _last_hits_before_chunk(cells: DataFrame, chunks: Chunks) -> DataFrame:
    """Return ``(CHUNK, t, cell)`` with the last hit time of every cell before each chunk."""
    next_hit_chunk = F.lead(CHUNK, 1, chunks.count - 1).over(
        Window.partitionBy("cell").orderBy(CHUNK)
    )
    carried_hits = cells.withColumn("until", next_hit_chunk).filter(
        F.col(CHUNK) < F.col("until")
    )
    target_chunk = F.explode(F.sequence(F.col(CHUNK) + 1, "until"))
    return carried_hits.select(
        target_chunk.alias(CHUNK), F.col("last_t").alias("t"), "cell"
    )


def _estimate_incoming_reuses(
    own: pa.Table, handed: pa.Table, to_keys: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    incoming, hits = split_on_null(handed.sort_by("t"), "next_t")
    distinct_keys = to_keys(
        len(hits)
        - to_int64_array(hits, "t").searchsorted(to_int64_array(incoming, "t"), "right")
    )
    # Of the keys seen since a reuse began, subtract those reused in this chunk: they are counted exactly.
    later_incoming = np.arange(len(incoming))[::-1]
    partial_irr = np.maximum(distinct_keys - later_incoming, 0)
    estimated = with_columns(
        incoming, {"irr": partial_irr, "from_chunk": np.zeros_like(partial_irr)}
    )
    return split_on_null(
        measure_incoming_reuses(own, estimated, ["t"], {"irr": None}), "irr"
    )[0]
