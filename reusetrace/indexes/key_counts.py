"""Exact key counts for long, nested and overlapping ranges, using shared pre-aggregated counts.

Keys are counted in every *node* of a tree: a single trace chunk, a run of eight chunks, eight such
runs, and so on. The lowest nodes, the *leaves*, also store each key's access times to support
partial counts. A range splits into at most three *pieces*: one in each endpoint leaf, and the full
interior chunks, which need at most fourteen nodes per level and are counted once for all ranges.

A key that reaches a given share of a range must reach that share in at least one piece. Each piece
therefore reports its frequent keys, and these few candidates are looked up in the other pieces. In
the interior, each node reports its frequent keys, and those that cannot reach the share are pruned
(after Cao and Wang, PODC 2004). Shuffle volume thus scales with result size, not range length.

An internal node is hash-partitioned by key across several chunks. Each doubling of a count halves
the number of chunks that can store it, so a node's frequent keys are all in its first chunks.

A node is written once it is complete, by the index part that completes it. That part reads the
counts of the node's earlier accesses from the lower-level nodes that cover them.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, with_columns
from reusetrace.functions.frequent import KeyTimes
from reusetrace.functions.keys import with_encoded_key, restore_original_key
from reusetrace.functions.numeric import div, long_array
from reusetrace.indexes.storage import Axis, ChunkTable, Part
from reusetrace.indexes.trace_store import TraceStore, get_endpoint_chunks
from reusetrace.operators.ranges import pack_request, filter_well_formed_ranges
from reusetrace.plans.chunks import (
    CHUNK,
    Chunks,
    repartition_by_row_count,
    stream_requests,
    task_count,
)
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import (
    Shards,
    apply_to_distinct_rows,
    prefilter_by_key_hash,
    salted_join,
)

# A node covers 2 ** width chunks. Its ID encodes its first chunk, with the width in the low 6 bits.
_WIDTH_STEP = 3
_WIDTH, _START = "int(node & 63)", "(node >> 6)"
_KEYS_PER_REPORT = 256
# Chunk IDs reserved per level. A prime stride distributes the levels across different tasks.
_CHUNKS_PER_LEVEL = 100_000_007
# Bit flags for the pieces of a range from chunk ``x`` to chunk ``y``.
_IN_X, _BETWEEN, _IN_Y = 1, 2, 4
_RANGE_COLUMNS = ("request", "x", "y")
_KEY_COUNT_COLUMNS = ("request", "n_total", "key", "n")


class KeyCountIndex(TraceStore):
    """A :class:`TraceStore` with pre-aggregated key counts, at most one row per access and level.

    Raises:
        ValueError: The index uses a legacy layout without leaves and must be rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if "leaves" not in self._manifest:
            raise ValueError(
                f"{path} holds counts in an earlier layout; build a new index"
            )
        self._nodes, self._leaves = _NodeLayout(self.chunks.count), self._table(
            "leaves"
        )
        self._offsets = [
            offset for part in self._parts for offset in part.manifest["offsets"]
        ]

    @classmethod
    def _write_stretch(
        cls,
        trace: DataFrame,
        chunks: Chunks,
        previous_parts: Sequence[Part],
        folder: str,
    ) -> dict:
        return super()._write_stretch(trace, chunks.listed, previous_parts, folder)

    @staticmethod
    def _write_tables(
        accesses: DataFrame, axis: Axis, previous_parts: Sequence[Part], folder: str
    ) -> dict:
        spark = accesses.sparkSession
        chunks = axis.stretches[-1]
        layout = _NodeLayout(axis.count)
        first_chunk = axis.bases[-1]
        end_chunk = axis.count
        times = F.sort_array(F.collect_list("t")).alias("times")
        leaves = (
            chunks.route(accesses)
            .groupBy(CHUNK, "key")
            .agg(F.count("*").alias("n"), times)
        )
        tables = {
            "leaves": ChunkTable.write(leaves, f"{folder}/leaves", chunks.count, ["n"])
        }

        stored_leaves = ChunkTable(spark, [Part(folder, tables)], "leaves").between(
            first_chunk, end_chunk
        )
        partial_counts = stored_leaves.selectExpr(
            f"bigint({CHUNK}) AS position", "key", "n"
        )
        if (node_start := layout.start_of_filled(first_chunk)) < first_chunk:
            partial_counts = partial_counts.union(
                _read_counts_between(
                    spark, previous_parts, layout, node_start, first_chunk
                )
            )
        node_end = F.expr(f"{_START} + (1L << {_WIDTH})")
        n_chunks = layout.chunk_count(node_start)
        n_partitions = task_count(spark, n_chunks)
        counts = (
            partial_counts.withColumn(
                "node", F.explode(layout.above(F.col("position")))
            )
            .filter((node_end > first_chunk) & (node_end <= end_chunk))
            .repartition(n_partitions, "node", "key")
            .groupBy("node", "key")
            .agg(F.sum("n").alias("n"))
            .withColumn(CHUNK, layout.chunk_of_key(_floor_log2(F.col("n"))))
            .repartitionById(n_partitions, CHUNK)
        )
        base_offset = previous_parts[-1].manifest["n_accesses"] if previous_parts else 0
        *offsets, n_accesses = (
            base_offset + offset for offset in chunks.offsets(accesses)
        )
        return {
            **TraceStore._write_tables(accesses, axis, previous_parts, folder),
            **tables,
            "offsets": offsets,
            "n_accesses": n_accesses,
            "counts": ChunkTable.write(
                counts, f"{folder}/counts", n_chunks, ["n", "node"]
            ),
        }

    def key_counts(
        self, ranges: DataFrame, min_share: float | Fraction = 0
    ) -> DataFrame:
        """Return one row per valid range and ``key`` with at least ``min_share`` of its accesses.

        Adds the key's ``n_accesses`` within the range and the range's ``n_total``. The share is
        parsed from its decimal representation and compared exactly; 0 returns every key.
        """
        share = Fraction(str(min_share))
        if not 0 <= share <= 1:
            raise ValueError("min_share must be from 0 to 1")
        valid_ranges = filter_well_formed_ranges(ranges)
        return apply_to_distinct_rows(
            valid_ranges, lambda df: self._count(materialize(df), share)
        )

    def _count(self, ranges: DataFrame, share: Fraction) -> DataFrame:
        shards = Shards(ranges, self.chunks, ["lo", "hi"], n_requests=ranges.count())
        endpoint_counts = materialize(self._frequent_at_ends(ranges, shards, share))
        counts = endpoint_counts.filter("x = y").select(*_KEY_COUNT_COLUMNS)
        if n_cross_chunk := (cross_chunk := endpoint_counts.filter("x < y")).count():
            repartitioned = repartition_by_row_count(
                cross_chunk, n_cross_chunk, "request"
            )
            counts = counts.union(self._count_across(repartitioned, shards, share))
        return counts.selectExpr("request.*", "key", "n AS n_accesses", "n_total")

    def _frequent_at_ends(
        self, ranges: DataFrame, shards: Shards, share: Fraction
    ) -> DataFrame:
        """Return the keys that reach ``share`` in each leaf ``piece``, with the piece's ``n_total``.

        If a range has two endpoint pieces, the first also emits a size-only row with a null ``n``.
        The second does so only if it has no frequent key.
        """
        endpoint_chunks = {"x": self.chunks.index("lo"), "y": self.chunks.index("hi")}
        requests = ranges.select("lo", "hi", pack_request(ranges)).withColumns(
            endpoint_chunks
        )
        leaves = self._leaves.of_chunks(get_endpoint_chunks(ranges, self.chunks)).drop(
            "n"
        )
        combined = _split_ranges_by_leaf(requests.select(*_RANGE_COLUMNS)).unionByName(
            leaves, allowMissingColumns=True
        )
        schema = (
            combined.select(*_RANGE_COLUMNS, "piece", "key")
            .schema.add("n", "long")
            .add("n_total", "long")
        )
        find_frequent = partial(_find_frequent_in_leaf, share=share)
        return stream_requests(shards.route(combined, "request"), find_frequent, schema)

    def _count_across(
        self, endpoint_counts: DataFrame, shards: Shards, share: Fraction
    ) -> DataFrame:
        """Count the keys that reach ``share`` in multi-chunk ranges, given their endpoint counts."""
        is_size_row = F.isnull("n")
        offsets = long_array(self._offsets)
        interior_total = F.get(offsets, F.col("y")) - F.get(offsets, F.col("x") + 1)
        x_total, y_total = (
            F.expr(f"max(if(piece = {piece}, n_total, NULL))").over(
                Window.partitionBy("request")
            )
            for piece in (_IN_X, _IN_Y)
        )
        endpoint_counts = materialize(
            endpoint_counts.withColumn("n_total", x_total + interior_total + y_total)
        )

        long_ranges = endpoint_counts.filter(
            is_size_row & (F.col("piece") == _IN_X) & (interior_total > 0)
        )
        interiors = (
            long_ranges.select("x", "y")
            .distinct()
            .withColumn("needed", _min_count_for_share(interior_total, share))
        )
        frequent_keys = self._frequent_between(interiors)
        interior_counts = _skew_join(
            long_ranges.select(*_RANGE_COLUMNS, "n_total"),
            frequent_keys,
            ["x", "y"],
            _KEYS_PER_REPORT,
        )
        candidates = (
            endpoint_counts.filter(~is_size_row)
            .unionByName(
                interior_counts.withColumn(
                    "piece", F.expr(f"if(n IS NULL, 0, {_BETWEEN})")
                )
            )
            .groupBy(*_RANGE_COLUMNS, "n_total", "key")
            .agg(F.sum("n").alias("n"), F.bit_or("piece").alias("reported"))
        )
        if not share:
            return candidates.select(*_KEY_COUNT_COLUMNS)
        candidates = materialize(candidates)
        is_complete = F.expr(
            f"reported = {_IN_X | _IN_Y} + if(x + 1 < y, {_BETWEEN}, 0)"
        )
        return (
            candidates.filter(~is_complete)
            .select(*_KEY_COUNT_COLUMNS)
            .union(
                self._look_up_at_ends(candidates.drop("n"), shards).select(
                    *_KEY_COUNT_COLUMNS
                )
            )
            .union(
                self._look_up_between(candidates.drop("n")).select(*_KEY_COUNT_COLUMNS)
            )
            .groupBy("request", "n_total", "key")
            .agg(F.sum("n").alias("n"))
            .union(candidates.filter(is_complete).select(*_KEY_COUNT_COLUMNS))
            .filter(F.col("n") >= _min_count_for_share(F.col("n_total"), share))
        )

    def _frequent_between(self, interiors: DataFrame) -> DataFrame:
        """Return keys whose count between two chunks may reach ``needed``; ``n`` is exact or null."""
        min_count = F.col("needed")
        node_threshold = F.col("floor")
        # Nodes omit counts below ``floor``. A key's omitted counts sum to under half of ``needed``.
        spans = materialize(
            interiors.withColumn("n_nodes", F.size(self._nodes.between()))
            .withColumn("floor", div(min_count - 1, 2 * F.col("n_nodes")) + 1)
            .repartition("x", "y")
        )
        max_unreported = (node_threshold - 1) * (F.col("n_nodes") - F.count("*"))
        return (
            self._reports(spans)
            .groupBy(*spans.columns, "key")
            .agg(F.sum("n").alias("n"), max_unreported.alias("unreported"))
            .filter(F.col("n") + F.col("unreported") >= min_count)
            .selectExpr("x", "y", "key", "if(unreported = 0, n, NULL) AS n")
        )

    def _reports(self, spans: DataFrame) -> DataFrame:
        """Return, for each node of each span, the stored counts of at least the span's ``floor``."""
        requests = materialize(
            spans.withColumn("node", F.explode(self._nodes.between()))
            .withColumn("doublings", _floor_log2(F.col("floor")))
            .withColumn(CHUNK, F.explode(self._nodes.chunks_from(F.col("doublings"))))
        )
        log2_buckets = F.explode(F.sequence(F.lit(0), _floor_log2(F.col("n"))))
        # Counts are stored in ascending order, so this predicate lets the scan skip pages.
        is_frequent = F.col("n") >= (spans.agg(F.min("floor")).first()[0] or 1)
        node_counts = (
            _read_node_counts(self._parts, requests)
            .filter(is_frequent)
            .withColumn("doublings", log2_buckets)
        )
        matched = _skew_join(
            requests, node_counts, [CHUNK, "node", "doublings"], _KEYS_PER_REPORT
        )
        return matched.filter("n >= floor")

    def _look_up_at_ends(self, candidates: DataFrame, shards: Shards) -> DataFrame:
        """Count each candidate ``key`` in the endpoint pieces that did not report it."""
        unreported = _split_ranges_by_leaf(candidates).filter("reported & piece = 0")
        requests = unreported.select(CHUNK, "request", "n_total", "key")
        leaves = _filter_to_requested(
            self._leaves.of_chunks(requests).drop("n"), requests, [CHUNK, "key"]
        )
        combined = with_encoded_key(
            requests.unionByName(leaves, allowMissingColumns=True)
        )
        schema = combined.drop(CHUNK, "times").schema.add("n", "long")
        return restore_original_key(
            stream_requests(shards.route(combined, "request"), _count_in_leaf, schema)
        )

    def _look_up_between(self, candidates: DataFrame) -> DataFrame:
        """Count each candidate ``key`` in the interior chunks, unless already reported."""
        unreported = candidates.filter(f"reported & {_BETWEEN} = 0 AND x + 1 < y")
        join_keys = ["x", "y", "key"]
        nodes = F.explode(self._nodes.between())
        requests = materialize(
            unreported.select(*join_keys).distinct().withColumn("node", nodes)
        )
        chunk_ids = requests.select(F.explode(self._nodes.chunks_of_key()).alias(CHUNK))
        matched = _skew_join(
            requests, _read_node_counts(self._parts, chunk_ids), ["node", "key"], 1
        )
        return _skew_join(
            unreported,
            matched.groupBy(*join_keys).agg(F.sum("n").alias("n")),
            join_keys,
            1,
        )


class _NodeLayout:
    """The layout of a tree with ``n_leaves`` leaves. A node uses one chunk per leaf it covers."""

    def __init__(self, n_leaves: int):
        self._widths = range(
            0, max(n_leaves.bit_length() - 1, _WIDTH_STEP) + 1, _WIDTH_STEP
        )
        self._n_leaves = n_leaves
        self._halvings = F.expr(_WIDTH)
        level_start = f"{_WIDTH} DIV {_WIDTH_STEP} * {_CHUNKS_PER_LEVEL}"
        self._first_chunk = F.expr(f"int({level_start} + {_START})")

    def start_of_filled(self, first_leaf: int) -> int:
        """Return the start of the earliest node completed by the leaves from ``first_leaf`` on."""
        completed_widths = [
            width
            for width in self._widths
            if first_leaf >> width < self._n_leaves >> width
        ]
        return first_leaf & -1 << max(completed_widths)

    def chunk_count(self, first_leaf: int) -> int:
        """Estimate the number of chunks used by internal nodes from ``first_leaf`` on."""
        return (self._n_leaves - first_leaf) * len(self._widths[1:])

    def above(self, leaf: Column) -> Column:
        return F.array(
            *[leaf.bitwiseAND(-1 << width) * 64 + width for width in self._widths[1:]]
        )

    def between(self) -> Column:
        """Return the minimal set of nodes covering the leaves strictly between ``x`` and ``y``."""

        def align_end(width: int) -> str:
            return f"(bigint(y) & {-1 << width})"

        def align_start(width: int) -> str:
            return f"((bigint(x) + {1 << width}) & {-1 << width})"

        node_arrays = []
        for width in self._widths:
            # The next level covers this gap, provided at least one of its nodes fits.
            gap_start = f"least({align_start(width + _WIDTH_STEP)}, {align_end(width)})"
            gap_end = f"greatest({align_end(width + _WIDTH_STEP)}, {gap_start})"
            for lo, hi in (
                (align_start(width), gap_start),
                (gap_end, align_end(width)),
            ):
                nodes = f"sequence({lo} * 64 + {width}, {hi} * 64 - 1, {64 << width}L)"
                node_arrays.append(f"if({lo} < {hi}, {nodes}, array())")
        return F.expr(f"concat({', '.join(node_arrays)})")

    def chunk_of_key(self, log2_count: Column) -> Column:
        """Return the chunk where a ``node`` stores a ``key``, given floor(log2) of its count."""
        return self._first_chunk + F.pmod(F.hash("key"), self._spread(log2_count))

    def chunks_of_key(self) -> Column:
        """Return all chunks where a ``node`` may store a ``key``."""
        return F.transform(F.sequence(F.lit(0), self._halvings), self.chunk_of_key)

    def chunks_from(self, log2_count: Column) -> Column:
        """Return the chunks where a ``node`` stores counts of at least ``2 ** log2_count``."""
        return F.sequence(
            self._first_chunk, self._first_chunk + self._spread(log2_count) - 1
        )

    def _spread(self, log2_count: Column) -> Column:
        exponent = F.greatest(self._halvings - log2_count, F.lit(0))
        return F.call_function("shiftleft", F.lit(1), exponent)


def _read_node_counts(parts: Sequence[Part], requests: DataFrame) -> DataFrame:
    """Read ``(CHUNK, node, key, n)`` for the chunks in the ``CHUNK`` column of ``requests``."""
    tables = (
        ChunkTable(requests.sparkSession, parts, name) for name in ("leaves", "counts")
    )
    leaves, internal_nodes = (table.of_chunks(requests) for table in tables)
    return leaves.selectExpr(CHUNK, f"{CHUNK} * 64L AS node", "key", "n").unionByName(
        internal_nodes
    )


def _read_counts_between(
    spark: SparkSession,
    parts: Sequence[Part],
    layout: _NodeLayout,
    start: int,
    end: int,
) -> DataFrame:
    """Read ``(position, key, n)`` from the few stored nodes covering leaves ``[start, end)``."""
    span = spark.sql(f"VALUES ({start - 1}, {end}) AS span(x, y)")
    covering_nodes = span.select(F.explode(layout.between()).alias("node"))
    chunk_ids = covering_nodes.select(
        F.explode(layout.chunks_from(F.lit(0))).alias(CHUNK)
    )
    counts = _read_node_counts(parts, chunk_ids).join(
        F.broadcast(covering_nodes), "node", "semi"
    )
    return counts.selectExpr(f"{_START} AS position", "key", "n")


def _floor_log2(count: Column) -> Column:
    """Return ``floor(log2(count))``. Adding 0.5 avoids rounding errors at powers of two."""
    return F.log2(count + 0.5).cast("int")


def _min_count_for_share(total: Column, share: Fraction) -> Column:
    """Return the smallest positive count that is at least ``share`` of ``total``."""
    scaled = total.cast("decimal(38)") * share.numerator + (share.denominator - 1)
    return F.greatest(div(scaled, share.denominator), F.lit(1))


def _split_ranges_by_leaf(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per endpoint ``piece``, with that leaf's ``CHUNK``."""
    pieces = F.expr(f"explode(if(x < y, array({_IN_X}, {_IN_Y}), array({_IN_X})))")
    chunk = F.expr(f"if(piece = {_IN_X}, x, y)")
    return ranges.withColumn("piece", pieces).withColumn(CHUNK, chunk)


def _get_request_bounds(requests: pa.Table) -> list[np.ndarray]:
    return [
        pc.struct_field(requests["request"], bound).to_numpy() for bound in ("lo", "hi")
    ]


def _find_frequent_in_leaf(
    leaf: pa.Table, requests: pa.Table, share: Fraction
) -> Iterator[pa.Table]:
    key_times = KeyTimes(leaf["times"])
    pieces = requests.select([*_RANGE_COLUMNS, "piece"]).combine_chunks()
    keys = leaf.select(["key"]).combine_chunks()["key"]
    starts, ends = key_times.places(*_get_request_bounds(requests))
    totals = ends - starts
    has_keys = np.zeros(len(pieces), bool)
    # Use Python integers because the products may overflow 64 bits.
    min_counts = -(-totals.astype(object) * share.numerator // share.denominator)
    for request_indices, key_indices, n in key_times.frequent(
        starts, ends, np.maximum(min_counts.astype(np.int64), 1)
    ):
        count_columns = {
            "key": keys.take(key_indices),
            "n": n,
            "n_total": totals[request_indices],
        }
        has_keys[request_indices] = True
        yield with_columns(pieces.take(request_indices), count_columns)
    size_columns = {
        "key": requests["key"],
        "n": pa.nulls(len(totals), pa.int64()),
        "n_total": totals,
    }
    is_cross_chunk = to_int64_array(pieces, "x") < to_int64_array(pieces, "y")
    is_first = to_int64_array(pieces, "piece") == _IN_X
    yield with_columns(pieces, size_columns).filter(
        is_cross_chunk & (is_first | ~has_keys)
    )


def _count_in_leaf(leaf: pa.Table, requests: pa.Table) -> Iterator[pa.Table]:
    key_times = KeyTimes(leaf["times"])
    key_indices = (
        pc.index_in(requests["key"], leaf["key"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    counts = key_times.count(
        key_indices, *key_times.places(*_get_request_bounds(requests))
    )
    yield with_columns(requests.drop_columns([CHUNK, "times"]), {"n": counts}).filter(
        counts > 0
    )


def _filter_to_requested(
    stored: DataFrame, requests: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Prefilter stored rows by join key hash to avoid shuffling unrequested rows."""
    key_hash = F.xxhash64(*join_keys).alias("cell")
    requested_hashes = requests.select(key_hash).distinct()
    return prefilter_by_key_hash(
        stored.select("*", key_hash), requested_hashes, "cell"
    ).drop("cell")


def _skew_join(
    requests: DataFrame, stored: DataFrame, join_keys: list[str], fan_out: int
) -> DataFrame:
    """Inner join with salting for skewed requests, prefiltering ``stored`` to reduce the shuffle."""
    key_hash = F.xxhash64(*join_keys).alias("cell")
    lookup = _filter_to_requested(stored, requests, join_keys).select(
        "*", key_hash, F.struct(*join_keys).alias("stored")
    )
    joined = salted_join(
        requests.select("*", key_hash), lookup.drop(*join_keys), "cell", fan_out=fan_out
    )
    return joined.filter(F.struct(*join_keys) == F.col("stored")).drop("cell", "stored")
