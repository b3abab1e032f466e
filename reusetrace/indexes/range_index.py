"""Exact distinct counts and irr for ad hoc ranges, without the source trace or full range scans.

A range's distinct count is its access count minus the reuses it fully contains. Such a reuse
starts in the range's first chunk, or else ends in its last, or else lies in the interior chunks.
For the first two cases, each stored access records its key's next access time and, if the previous
access was in an earlier chunk, that chunk. The third case uses *totals* per pair of chunks.

The totals form a Fenwick tree indexed by the chunk where reuses end. Each node is a table keyed by
the chunk where they start, so it has at most one row per chunk, and a range needs at most one node
per bit of the chunk count.

The index is extended incrementally in parts. A new part looks up its keys' latest accesses in the
``lasts`` of previous parts, and stores the reuses it completes as ``links`` keyed by start chunk.
Its totals incorporate the few nodes that cover all previous chunks. Appended parts also compact
their ``lasts`` and ``links`` in a Fenwick tree pattern, so only a logarithmic number are ever read.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reusetrace.functions.arrays import (
    validate_and_sort_by_time,
    to_int64_array,
    split_on_null,
)
from reusetrace.functions.dominance import SortedRuns
from reusetrace.indexes.storage import Axis, ChunkTable, Part
from reusetrace.indexes.trace_store import TraceStore, get_endpoint_chunks
from reusetrace.operators.ranges import pack_request
from reusetrace.plans.chunks import CHUNK, Chunks, stream_chunks_in_order
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import (
    Shards,
    apply_to_distinct_rows,
    prefilter_by_key_hash,
    salted_join,
)

_COUNT_COLUMNS = ("n_accesses", "n_distinct")
_KEY_COLUMNS = ("lo_key", "hi_key")
_LINK_COLUMNS = ("next_t", "from_chunk")


class RangeIndex(TraceStore):
    """A :class:`TraceStore` with range counts. Queries read endpoint chunks and a few totals."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = self._table("totals")

    @staticmethod
    def _write_tables(
        accesses: DataFrame, axis: Axis, previous_parts: Sequence[Part], folder: str
    ) -> dict:
        spark = accesses.sparkSession
        chunks = axis.stretches[-1]
        first_chunk = axis.bases[-1]
        visits = materialize(_aggregate_key_visits(accesses, previous_parts))
        cross_chunk_reuses = visits.filter("next_t IS NOT NULL")
        superseded_parts = _get_superseded_parts(previous_parts)

        last_accesses = visits.filter("next_t IS NULL").select("key", CHUNK, "t")
        if superseded_parts:
            last_accesses = _latest(
                last_accesses.union(
                    _read_last_accesses(superseded_parts, like=last_accesses)
                )
            )
        last_accesses.write.parquet(f"{folder}/lasts")

        tables = {
            "accesses": (
                _link_accesses(accesses, cross_chunk_reuses, chunks, first_chunk),
                chunks.count,
                ["t"],
            ),
            "totals": (
                _fenwick_totals(visits, axis, previous_parts),
                chunks.count,
                ["x"],
            ),
        }
        if previous_parts:
            links = cross_chunk_reuses.filter(F.col(CHUNK) < first_chunk).selectExpr(
                CHUNK, "t AS left_t", "next_t"
            )
            if superseded_parts:
                links = links.union(
                    ChunkTable(spark, superseded_parts, "links").between(0, first_chunk)
                )
            tables["links"] = links.repartition(CHUNK), first_chunk, ["left_t"]
        return {
            name: ChunkTable.write(table, f"{folder}/{name}", *layout)
            for name, (table, *layout) in tables.items()
        }

    def answer(self, ranges: DataFrame) -> DataFrame:
        """Add ``lo_key, hi_key, n_accesses, n_distinct, irr`` to ranges with ``lo <= hi``.

        An endpoint that matches no access or lies outside the trace gets a null key. ``irr`` is
        null unless both endpoints access the same key. Each range's result is independent.
        """
        counts = apply_to_distinct_rows(ranges, lambda df: self._count(materialize(df)))
        irr = F.when(F.col("lo_key") == F.col("hi_key"), F.col("n_distinct") - 1)
        return counts.withColumn("irr", irr)

    def _count(self, ranges: DataFrame) -> DataFrame:
        endpoint_chunks = {"x": self.chunks.index("lo"), "y": self.chunks.index("hi")}
        requests = ranges.select("lo", "hi", pack_request(ranges)).withColumns(
            endpoint_chunks
        )
        accesses = self._with_links(get_endpoint_chunks(ranges, self.chunks))
        # Each endpoint chunk contributes its prefix count through ``hi`` minus that before ``lo``.
        endpoints_expr = (
            f"stack(3, x, lo, -1, x, hi, 1, nullif(y, x), hi, 1) AS ({CHUNK}, t, sign)"
        )
        endpoints = requests.selectExpr("request", "x", "hi", endpoints_expr).dropna(
            subset=CHUNK
        )
        shards = Shards(ranges, self.chunks, ["lo", "hi"], n_requests=ranges.count())
        fields = [
            requests.schema["request"],
            *[
                StructField(name, accesses.schema["key"].dataType)
                for name in _KEY_COLUMNS
            ],
            *[StructField(name, LongType()) for name in _COUNT_COLUMNS],
        ]
        partial_counts = stream_chunks_in_order(
            shards.route(
                accesses.unionByName(endpoints, allowMissingColumns=True), "request"
            ),
            _count_in_chunk,
            StructType(fields).toNullable(),
        )
        return (
            partial_counts.unionByName(
                self._count_between(requests), allowMissingColumns=True
            )
            .groupBy("request")
            .agg(
                *[F.any_value(name, True).alias(name) for name in _KEY_COLUMNS],
                *_sum_count_columns(),
            )
            .select("request.*", *_KEY_COLUMNS, *_COUNT_COLUMNS)
        )

    def _with_links(self, chunk_ids: DataFrame) -> DataFrame:
        """Read the given chunks' accesses, flagged ``is_access``, and their outgoing links."""
        accesses = self._accesses.of_chunks(chunk_ids).withColumn(
            "is_access", F.lit(True)
        )
        summary_parts = _get_summary_parts(self._parts)
        if not summary_parts:
            return accesses
        links = ChunkTable(self.spark, summary_parts, "links").of_chunks(chunk_ids)
        links = links.selectExpr(CHUNK, "left_t AS t", "next_t")
        return accesses.unionByName(links, allowMissingColumns=True)

    def _count_between(self, requests: DataFrame) -> DataFrame:
        """Return each request's partial counts for the chunks strictly between ``x`` and ``y``."""
        x, y, node = F.col("x"), F.col("y"), F.col(CHUNK)
        prefixes = F.array(*[y.bitwiseAND(-1 << bit) for bit in _bits(self.chunks)])
        nodes = F.explode(F.array_distinct(prefixes))
        node_requests = requests.withColumn(CHUNK, nodes).filter(node > x + 1)
        suffix_window = (
            Window.partitionBy(node)
            .orderBy(-x)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        join_key = (node.cast("long") * self.chunks.count + x).alias("cell")
        suffix_sums = (
            self._totals.of_chunks(node_requests)
            .unionByName(node_requests.select(node, x), allowMissingColumns=True)
            .groupBy(node, x)
            .agg(*_sum_count_columns())
            .select(
                join_key,
                *[
                    F.sum(name).over(suffix_window).alias(name)
                    for name in _COUNT_COLUMNS
                ],
            )
        )
        return salted_join(
            node_requests.select(join_key, "request"), suffix_sums, "cell"
        ).drop("cell")


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _bits(axis: Axis) -> range:
    return range(axis.count.bit_length())


def _prefix_nodes(count: int) -> list[int]:
    """Return the Fenwick tree nodes that together cover the first ``count`` items."""
    return [count & -1 << bit for bit in range(count.bit_length()) if count >> bit & 1]


def _get_summary_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts whose compacted ``lasts`` and ``links`` cover all appended parts."""
    return [parts[node] for node in _prefix_nodes(len(parts[1:]))]


def _get_superseded_parts(previous_parts: Sequence[Part]) -> list[Part]:
    """Return the summary parts that the next part supersedes."""
    retained_nodes = _prefix_nodes(len(previous_parts))
    return [
        previous_parts[node]
        for node in _prefix_nodes(len(previous_parts[1:]))
        if node not in retained_nodes
    ]


def _read_last_accesses(parts: Sequence[Part], like: DataFrame) -> DataFrame:
    reader = like.sparkSession.read.schema(like.select("key", CHUNK, "t").schema)
    return reader.parquet(*[f"{part.folder}/lasts" for part in parts])


def _latest(last_accesses: DataFrame) -> DataFrame:
    return last_accesses.groupBy("key").agg(
        *[F.max(name).alias(name) for name in (CHUNK, "t")]
    )


def _aggregate_key_visits(
    accesses: DataFrame, previous_parts: Sequence[Part]
) -> DataFrame:
    """Aggregate by key and chunk: access count ``n``, last time ``t`` and the next access, if any.

    The key's last visit in the previous parts is included with a null ``n``. ``key`` is set to null
    for every visit that has a next access.
    """
    aggregations = (
        F.count("*").alias("n"),
        F.min("t").alias("first_t"),
        F.max("t").alias("t"),
    )
    visits = accesses.groupBy("key", CHUNK).agg(*aggregations)
    if previous_parts:
        new_visits = materialize(visits)
        last_accesses = _read_last_accesses(
            [previous_parts[0], *_get_summary_parts(previous_parts)], like=new_visits
        )
        previous_visits = _latest(
            prefilter_by_key_hash(last_accesses, new_visits, "key")
        )
        visits = new_visits.unionByName(previous_visits, allowMissingColumns=True)
    key_window = Window.partitionBy("key").orderBy(CHUNK)
    next_access_columns = {
        "next_t": F.lead("first_t").over(key_window),
        "next_chunk": F.lead(CHUNK).over(key_window),
    }
    linked = visits.withColumns(next_access_columns).drop("first_t")
    return linked.withColumn("key", F.when(F.isnull("next_t"), F.col("key")))


def _link_accesses(
    accesses: DataFrame, cross_chunk_reuses: DataFrame, chunks: Chunks, first_chunk: int
) -> DataFrame:
    """Partition accesses by chunk, adding ``next_t`` and, for cross-chunk reuses, ``from_chunk``."""
    part_reuses = cross_chunk_reuses.filter(F.col(CHUNK) >= first_chunk)
    outgoing = part_reuses.selectExpr(CHUNK, "t", "next_t", "NULL AS from_chunk")
    incoming = cross_chunk_reuses.selectExpr("next_chunk", "next_t", "NULL", CHUNK)
    next_in_chunk = F.lead("t").over(Window.partitionBy(CHUNK, "key").orderBy("t"))
    return (
        chunks.route(
            accesses.unionByName(outgoing.union(incoming), allowMissingColumns=True)
        )
        .groupBy(CHUNK, "t")
        .agg(
            *[
                F.any_value(name, True).alias(name)
                for name in ("key", "next_t", "from_chunk")
            ]
        )
        .withColumn("next_t", F.coalesce(next_in_chunk, "next_t"))
    )


def _fenwick_totals(
    visits: DataFrame, axis: Axis, previous_parts: Sequence[Part]
) -> DataFrame:
    """Build the Fenwick nodes, where node ``CHUNK`` sums chunks ``[CHUNK - lowbit(CHUNK), CHUNK)``.

    A key contributes +1 for every chunk it appears in and -1 for each cross-chunk reuse. Only the
    nodes that end in the last segment of the axis are built.
    """
    new_visits = visits.filter("n IS NOT NULL")
    first_chunk = axis.bases[-1]
    visit_counts = new_visits.selectExpr(
        f"{CHUNK} AS x", f"{CHUNK} AS y", "n AS n_accesses", "1 AS n_distinct"
    )
    reuse_corrections = visits.filter("next_t IS NOT NULL").selectExpr(
        CHUNK, "next_chunk", "0", "-1"
    )
    deltas = visit_counts.union(reuse_corrections)
    if previous_parts:
        previous_totals = ChunkTable(
            visits.sparkSession, previous_parts, "totals"
        ).of_numbers(_prefix_nodes(first_chunk))
        deltas = deltas.union(
            previous_totals.selectExpr("x", f"{CHUNK} - 1", *_COUNT_COLUMNS)
        )
    covering_nodes = F.array(
        *[F.col("y").bitwiseOR((1 << bit) - 1) + 1 for bit in _bits(axis)]
    )
    nodes = (
        deltas.groupBy("x", "y")
        .agg(*_sum_count_columns())
        .withColumn(CHUNK, F.explode(F.array_distinct(covering_nodes)))
        .filter(F.col(CHUNK).between(first_chunk + 1, axis.count))
    )
    return (
        axis.stretches[-1].route(nodes).groupBy(CHUNK, "x").agg(*_sum_count_columns())
    )


def _count_in_chunk(pieces: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield a chunk's prefix counts at each request endpoint, multiplied by its ``sign``."""
    next_times = SortedRuns()
    from_chunks = SortedRuns()
    n_processed = 0
    carryover = []
    for batch in pieces:
        endpoints, stored = split_on_null(
            pa.concat_tables([*carryover, batch]), "request"
        )
        accesses = validate_and_sort_by_time(
            stored.select(["t", "key"]).filter(stored["is_access"])
        )
        outgoing, incoming = (
            stored.select(["t", name]).drop_null() for name in _LINK_COLUMNS
        )
        # Bitwise NOT reverses the sort order of times and, unlike negation, never overflows.
        next_t = ~to_int64_array(outgoing, "next_t")
        from_chunk = to_int64_array(incoming, "from_chunk")
        n_outgoing = next_times.count_from(
            ~to_int64_array(endpoints, "hi"),
            next_t,
            _count_rows_to_bounds(outgoing, endpoints),
        )
        n_incoming = from_chunks.count_from(
            to_int64_array(endpoints, "x") + 1,
            from_chunk,
            _count_rows_to_bounds(incoming, endpoints),
        )
        sign = to_int64_array(endpoints, "sign")
        n_accesses = n_processed + _count_rows_to_bounds(accesses, endpoints)
        access_indices = pc.index_in(endpoints["t"], accesses["t"])
        yield pa.table(
            {
                "request": endpoints["request"],
                "lo_key": accesses["key"].take(
                    pc.if_else(sign < 0, access_indices, None)
                ),
                "hi_key": accesses["key"].take(
                    pc.if_else(sign > 0, access_indices, None)
                ),
                "n_accesses": sign * n_accesses,
                "n_distinct": sign * (n_accesses - n_outgoing - n_incoming),
            }
        )
        # The next batch may have more endpoints at this batch's last time, so carry those rows over.
        last_t = batch["t"][-1].as_py()
        next_times.add(next_t[to_int64_array(outgoing, "t") < last_t])
        from_chunks.add(from_chunk[to_int64_array(incoming, "t") < last_t])
        n_processed += to_int64_array(accesses, "t").searchsorted(last_t)
        carryover = [stored.filter(to_int64_array(stored, "t") == last_t)]


def _count_rows_to_bounds(rows: pa.Table, endpoints: pa.Table) -> np.ndarray:
    """Count the time-sorted rows before each lower bound, or at or before each upper bound."""
    times = to_int64_array(rows, "t")
    bounds = to_int64_array(endpoints, "t")
    return np.where(
        to_int64_array(endpoints, "sign") < 0,
        times.searchsorted(bounds),
        times.searchsorted(bounds, "right"),
    )
